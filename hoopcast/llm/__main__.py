"""Command-line entry point for text jobs: `python -m hoopcast.llm JOB --data DIR [--out DIR]`."""

from hoopcast.__main__ import main
from hoopcast.jobs import discover_jobs
from hoopcast.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
