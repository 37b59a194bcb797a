"""Column expressions for the business rules. All are Spark built-ins and run in the JVM."""
