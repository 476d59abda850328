"""Command-line entry point for the corpus reports: ``python -m tablelearn.llm``."""

from tablelearn.cli import main
from tablelearn.llm.jobs import REPORTS

if __name__ == "__main__":
    main(jobs={report.__name__: report for report in REPORTS})
