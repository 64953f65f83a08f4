"""Entry point for ``python -m firmlake``. Can also be passed to ``spark-submit``."""

from firmlake.cli import main

main()
