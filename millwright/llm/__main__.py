"""Run a predefined corpus job on a source folder and write its result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from millwright import files
from millwright.llm import queries
from millwright.scratch import temporary_scratch
from millwright.session import build_session, tune_shuffle_partitions


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, source, output_path = (
        options.pop(name) for name in ("job", "source", "result")
    )
    spark = build_session()
    tune_shuffle_partitions(spark, files.get_size_bytes(spark, source))
    with temporary_scratch(spark):
        job(spark, source, **options).write.parquet(output_path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m millwright.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__:
            description = inspect.getdoc(job)
            job_parser = subparsers.add_parser(
                name,
                help=description.splitlines()[0].replace("%", "%%"),
                description=description,
            )
            job_parser.set_defaults(job=job)
            job_parser.add_argument("source")
            job_parser.add_argument("result", help="a new folder")
            for option in list(inspect.signature(job).parameters)[2:]:
                job_parser.add_argument(f"--{option.replace('_', '-')}")
    return parser


if __name__ == "__main__":
    main()
