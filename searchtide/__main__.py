"""Entry point for ``python -m searchtide``."""

from searchtide.cli import main

if __name__ == "__main__":
    main()
