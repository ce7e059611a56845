"""CLI entry point, also usable with spark-submit."""

from duebook.cli import main

if __name__ == "__main__":
    main()
