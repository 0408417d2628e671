"""Entry point for ``python -m leasemill`` and ``spark-submit``."""

from leasemill.cli import main

if __name__ == "__main__":
    main()
