"""Entry point for ``python -m flightlens`` and for ``spark-submit``."""

import logging
import sys

from flightlens.cli import main

if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flightlens").setLevel(logging.INFO)
    sys.exit(main())
