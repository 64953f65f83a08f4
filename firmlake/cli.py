"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from firmlake import plans, session, streaming
from firmlake.sources.loads import FOLDER_SETTING

_SHARED_OPTIONS = {
    "shards": "most files per table and date",
    "rule_set": "use this set of mandatory_rules, and whitelist_rules, for the built-in rules",
    "upload_dir": "folder of the waiting files",
    "processed_dir": "folder that logged files are moved to",
    "increments": "steps in which the backlog is merged",
    "since": "UTC load time from which rows are merged",
}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming jobs, keyed by name."""
    return {
        name: job
        for package in (plans, streaming)
        for name, job in inspect.getmembers(package, inspect.isfunction)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose options and help come from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="firmlake",
        description="Run one job of the lake. @FILE stands for the arguments in it, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(get_jobs().items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of uploads and given tables"
        )
        subparser.add_argument(
            "--lake-dir", required=True, help="folder that the jobs write to"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; without it, it is shown"
        )
        subparser.add_argument(
            "--folder",
            action="append",
            default=[],
            metavar="NAME=PATH",
            help="where a table, or uploads or processed, lies; may be repeated",
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[3:]:
            param_type = type_hints[parameter.name]
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=(typing.get_args(param_type) or (param_type,))[0],
                default=parameter.default,
                help=_SHARED_OPTIONS.get(parameter.name, "see above")
                + " (default: %(default)s)",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in the arguments. The process exits with a non-zero status on failure."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("firmlake").setLevel(logging.INFO)
    spark = session.builder(f"firmlake {job_name}").getOrCreate()
    overrides = (override.partition("=") for override in options.pop("folder"))
    with session.settings(
        spark, {FOLDER_SETTING + name: path for name, _, path in overrides}
    ):
        result_df = get_jobs()[job_name](spark, **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=False)
