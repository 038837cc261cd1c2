"""CLI entry point. Run `python -m kerbside` or pass this file to spark-submit."""

from kerbside.cli import main

main()
