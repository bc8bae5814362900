"""Entry point of ``python -m stayrank``."""

from stayrank.cli import main

if __name__ == "__main__":
    main()
