"""Command-line entry point for `python -m sensorlens`."""

from sensorlens.cli import main

if __name__ == "__main__":
    main()
