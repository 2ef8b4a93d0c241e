"""CLI entry point for `python -m ebbline` and `spark-submit ebbline/__main__.py`."""

from ebbline.cli import main

if __name__ == "__main__":
    main()
