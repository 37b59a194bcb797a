"""Restartable batch jobs that apply operators to a warehouse and publish the results."""
