"""Entry point for ``python -m wardclock`` and ``spark-submit``."""

from wardclock.cli import main

if __name__ == "__main__":
    main()
