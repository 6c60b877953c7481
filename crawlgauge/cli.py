"""Command-line interface: ``python -m crawlgauge JOB FOLDER [options]``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from crawlgauge import plans, streaming
from crawlgauge.session import build_session
from crawlgauge.streaming.feed import Feed
from crawlgauge.topic import UK_COVID_NEWS

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions that take a session and a directory first."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params in (["spark", "data_dir"], ["spark", "result_dir"]):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show or save its result."""
    jobs = find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    if "feed" in inspect.signature(job).parameters and not (
        args.inbox and args.output_dir
    ):
        parser.error("a streaming job needs --inbox, and --output-dir to resume from")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crawlgauge").setLevel(logging.INFO)
    result = job(
        build_session(args.master), args.folder, **_build_job_options(job, args)
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=80)


def _build_job_options(job: Job, args: argparse.Namespace) -> dict:
    def get_args(*names: str) -> dict:
        return {
            name: value for name in names if (value := getattr(args, name)) is not None
        }

    options = get_args(
        "crawls", "output_dir", "index_dir", "archive_dir", "packed"
    ) | dict(args.set)
    if overrides := get_args("tlds", "url_terms", "text_terms"):
        param = inspect.signature(job).parameters.get("topic")
        options["topic"] = replace(
            param.default if param else UK_COVID_NEWS, **overrides
        )
    if args.inbox:
        options["feed"] = Feed(args.inbox, **get_args("files_per_batch", "interval"))
    return options


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="crawlgauge",
        description="Measure how a topic is covered across web crawls.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("job", choices=jobs, metavar="JOB", help="one of the jobs below")
    add(
        "folder",
        help="the folder of the input tables, or of earlier results for stored_* jobs",
    )
    add("--master", help="the Spark master, if spark-submit doesn't name it")
    add("--crawls", nargs="+", metavar="CRAWL", help="work on these crawls only")
    add("--output-dir", help="where stored results, reports and stream checkpoints go")
    add(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder as Parquet",
    )
    add(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="otherwise print this many of its rows",
    )
    add(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or plain text; may be repeated",
    )

    add = parser.add_argument_group("topic").add_argument
    add("--tlds", nargs="*", metavar="TLD", help="allowed top-level domains")
    add(
        "--url-terms",
        nargs="*",
        metavar="TERM",
        help="terms that a page's URL must hold",
    )
    add(
        "--text-terms",
        nargs="*",
        metavar="TERM",
        help="terms to count in a page's text",
    )

    add = parser.add_argument_group("other inputs").add_argument
    add("--index-dir", help="an index in crawl=/subset= folders")
    add("--archive-dir", help="a folder of packed WARC, WET and WAT files")
    add(
        "--packed",
        action="store_const",
        const=True,
        help="read texts and links from packed files",
    )

    add = parser.add_argument_group("streaming jobs").add_argument
    add("--inbox", help="the folder in which Parquet files arrive")
    add("--files-per-batch", type=int, metavar="N", help="the most files in one batch")
    add(
        "--interval", help="keep running, with a batch this often, such as '10 minutes'"
    )
    return parser
