"""The command line of the text jobs: `python -m hemarisk.llm JOB DATA_DIR [--output-dir DIR]`."""

from hemarisk.catalog import discover_jobs
from hemarisk.cli import main
from hemarisk.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
