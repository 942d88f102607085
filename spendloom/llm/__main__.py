"""Entry point for corpus jobs: `python -m spendloom.llm JOB DATA_DIR`."""

from spendloom.cli import main
from spendloom.llm import jobs

if __name__ == "__main__":
    main(offered={name: getattr(jobs, name) for name in jobs.__all__})
