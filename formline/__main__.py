"""CLI entry point for `python -m formline` and `spark-submit`."""

from formline.cli import main

if __name__ == "__main__":
    main()
