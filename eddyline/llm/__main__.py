"""CLI entry point for the corpus jobs: ``python -m eddyline.llm JOB DATA_DIR [options]``."""

from eddyline.cli import discover_jobs, main
from eddyline.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
