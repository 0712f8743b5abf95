"""CLI entry point. Run with ``python -m flightlens`` or pass this file to spark-submit."""

from flightlens.cli import main

if __name__ == "__main__":
    main()
