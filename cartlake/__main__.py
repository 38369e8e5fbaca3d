"""Entry point for `python -m cartlake` and spark-submit."""

from cartlake.cli import main

main()
