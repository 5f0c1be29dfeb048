"""Command-line entry point."""

from spectadeck.cli import main

if __name__ == "__main__":
    main()
