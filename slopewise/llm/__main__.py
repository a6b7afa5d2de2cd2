"""Run one corpus job: `python -m slopewise.llm JOB --data DIR --output DIR`."""

from collections.abc import Sequence

from slopewise import cli
from slopewise.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI for the corpus jobs."""
    registry = {
        n: job
        for n, job in cli.jobs([jobs]).items()
        if job is not jobs.read_corpus_table
    }
    cli.run_command("slopewise.llm", "Jobs on text corpora.", registry, argv)


if __name__ == "__main__":
    main()
