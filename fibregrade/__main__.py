"""Entry point for `python -m fibregrade` and `spark-submit`."""

from fibregrade.cli import main

if __name__ == "__main__":
    main()
