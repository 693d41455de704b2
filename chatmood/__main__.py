"""Entry point for ``python -m chatmood`` and ``spark-submit``."""

from chatmood.cli import main

main()
