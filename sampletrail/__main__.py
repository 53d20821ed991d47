"""Run the CLI with ``python -m sampletrail`` or ``spark-submit sampletrail/__main__.py``."""

import sys

from sampletrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
