"""Entry point for ``python -m stockwright`` and for ``spark-submit``."""

from stockwright.cli import main

main()
