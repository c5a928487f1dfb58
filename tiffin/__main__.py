"""CLI entry point: ``python -m tiffin --help``."""

from tiffin.cli import main

raise SystemExit(main())
