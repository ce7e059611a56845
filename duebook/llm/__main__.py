"""CLI: ``python -m duebook.llm <job> <corpus> [options]``, also usable with spark-submit."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from duebook import cli
from duebook.jobs import discover_jobs
from duebook.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query and show or save its result."""
    jobs = {
        name: job
        for name, job in discover_jobs(queries).items()
        if job is not queries.training_labels
    }
    parser = argparse.ArgumentParser(
        prog="duebook.llm", description="Preparing text corpora on Spark."
    )
    cli.add_commands(
        parser, jobs, {"source": "the folder of the corpus's Parquet tables"}
    )
    args = vars(parser.parse_args(argv))
    cli.run_job(jobs[args["job"]], args)


if __name__ == "__main__":
    main()
