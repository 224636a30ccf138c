"""Launcher for spark-submit: ``spark-submit --py-files loopline.zip scripts/loopline_job.py feature ...``."""

import sys

from loopline.__main__ import main

if __name__ == "__main__":
    sys.exit(main())
