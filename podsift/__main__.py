"""CLI entry point, also used as the ``spark-submit`` application script."""

from podsift.cli import main

if __name__ == "__main__":
    main()
