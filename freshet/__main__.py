"""Entry point for ``python -m freshet`` and ``spark-submit``."""

from freshet.cli import main

if __name__ == "__main__":
    main()
