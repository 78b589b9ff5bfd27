"""Entry point for ``python -m tidebook``."""

from tidebook.cli import main

main()
