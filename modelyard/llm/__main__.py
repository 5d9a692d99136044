"""Command-line interface for the corpus jobs: ``python -m modelyard.llm list``, ``describe JOB`` and ``run JOB``."""

from modelyard.cli import main
from modelyard.llm import jobs
from modelyard.plans import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
