"""CLI entry point for `python -m requestlake` and `spark-submit`."""

from requestlake.cli import main

main()
