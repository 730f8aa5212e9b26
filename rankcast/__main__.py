"""Entry point for `python -m rankcast` and for spark-submit."""

from rankcast.cli import main

if __name__ == "__main__":
    main()
