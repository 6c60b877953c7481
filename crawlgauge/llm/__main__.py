"""Command-line interface: ``python -m crawlgauge.llm JOB FOLDER OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from crawlgauge.llm import jobs
from crawlgauge.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    registry = {
        name: function
        for name, function in inspect.getmembers(jobs, inspect.isfunction)
        if "data_dir" in inspect.signature(function).parameters
    }
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in registry.items()
    )
    parser = argparse.ArgumentParser(
        prog="crawlgauge.llm",
        description="Prepare training data for language models.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=registry, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("folder", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't name it"
    )
    args = parser.parse_args(argv)
    registry[args.job](build_session(args.master), args.folder).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
