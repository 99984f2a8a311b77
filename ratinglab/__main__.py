"""Entry point for ``python -m ratinglab`` and ``spark-submit ratinglab/__main__.py``."""

from ratinglab.cli import main

if __name__ == "__main__":
    main()
