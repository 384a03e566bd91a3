"""Entry point for ``python -m deskpulse`` and for ``spark-submit``."""

from deskpulse.cli import main

if __name__ == "__main__":
    main()
