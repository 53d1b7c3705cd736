"""Entry point for `python -m outlay` and for `spark-submit`."""

from outlay.cli import main

if __name__ == "__main__":
    main()
