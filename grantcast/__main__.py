"""Entry point of ``python -m grantcast``."""

from grantcast.cli import main

main()
