"""Command-line entry point for the corpus jobs: ``python -m millplan.llm JOB SOURCE --output FOLDER``."""

import sys

from millplan.catalog import discover_jobs
from millplan.cli import main
from millplan.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
