"""Run a built-in job from the command line: ``python -m riskframe JOB DATA_DIR OUTPUT_DIR``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from riskframe.plans import find_jobs
from riskframe.runtime import create_local_session
from riskframe.sources.catalog import land_delivery
from riskframe.sources.sinks import FILE_FORMATS, save_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job and write its result to ``{OUTPUT_DIR}/{JOB}_result``, alongside any output the job writes itself."""
    jobs = find_jobs()
    jobs_help = "\n".join(
        f"  {name:30} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "riskframe",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "data_dir", help="the folder that holds the tables as {name}.parquet"
    )
    parser.add_argument("output_dir", help="the folder to write to")
    parser.add_argument(
        "--format",
        choices=FILE_FORMATS,
        default="parquet",
        help="format of the job's result",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of as Spark is set up",
    )
    parser.add_argument(
        "--csv",
        action="store_true",
        help="first convert DATA_DIR's CSV files to OUTPUT_DIR/tables",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the job, as JSON or plain text",
    )
    args = parser.parse_args(argv)
    job = jobs[args.job]
    job_kwargs = dict(map(_parse_setting, args.set))
    signature = inspect.signature(job)
    if "output_dir" in signature.parameters:
        job_kwargs["output_dir"] = args.output_dir
    try:
        signature.bind(None, None, **job_kwargs)
    except TypeError as error:
        parser.error(f"{args.job} {error}; it takes {list(signature.parameters)[2:]}")
    for name in job_kwargs.keys() & signature.parameters.keys():
        job_kwargs[name] = _coerce_to_default_type(
            job_kwargs[name], signature.parameters[name].default
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    spark = (
        create_local_session(args.local)
        if args.local
        else SparkSession.builder.appName(args.job).getOrCreate()
    )
    data_dir = f"{args.output_dir}/tables" if args.csv else args.data_dir
    if args.csv:
        land_delivery(spark, args.data_dir, data_dir)
    save_table(
        job(spark, data_dir, **job_kwargs),
        f"{args.output_dir}/{args.job}_result",
        args.format,
    )


def _parse_setting(setting: str) -> tuple[str, Any]:
    name, _, value = setting.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _coerce_to_default_type(value: Any, default: Any) -> Any:
    """Coerce ``value`` to the type of ``default`` for datetimes and dataclasses, which JSON cannot represent."""
    if isinstance(default, datetime):
        return datetime.fromisoformat(value)
    return (
        dataclasses.replace(default, **value)
        if dataclasses.is_dataclass(default)
        else value
    )


if __name__ == "__main__":
    main()
