"""Run a job from the command line: `python -m pulseloom JOB INPUT OUTPUT`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pulseloom.jobs import (
    ads,
    ingest,
    logins,
    orders,
    sensors,
    topics,
    traffic,
    water,
    words,
)
from pulseloom.session import build_session
from pulseloom.sinks.runs import JobRun
from pulseloom.sources.topics import KafkaTopic
from pulseloom.streaming.job import Schedule

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: getattr(package, name)
    for package in (traffic, ads, logins, orders, sensors, topics, water, words, ingest)
    for name in package.__all__
}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Jobs = JOBS,
) -> None:
    """Run the job named in `argv`, creating a session if `spark` is not provided."""
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("pulseloom").setLevel(logging.INFO)
    if spark is not None:
        _run_job(spark, jobs[args.job], args)
        return
    with build_session(args.job) as session:
        _run_job(session, jobs[args.job], args)


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pulseloom", description="Event analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    kv_opts = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "NAME=VALUE",
    }
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=docstring)
        command.add_argument("input", help="folder that holds the input")
        command.add_argument(
            "output", help="folder for the results and the job's state"
        )
        command.add_argument(
            "--set", help="a parameter of the job, as JSON or text", **kv_opts
        )
        if "schedule" in parameters:
            command.add_argument(
                "--every", help="keep running, e.g. every '10 seconds'"
            )
            command.add_argument(
                "--max-files", type=int, help="most files per micro-batch"
            )
            command.add_argument(
                "--end-of-input", action="store_true", help="settle everything"
            )
        if "source" in parameters:
            command.add_argument(
                "--kafka", help="a Kafka option; input is then a topic", **kv_opts
            )
        if "target" in parameters:
            command.add_argument(
                "--publish-to", metavar="TOPIC", help="Kafka topic to write"
            )
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_value(text: str) -> Any:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _run_job(
    spark: SparkSession, job: Callable[..., DataFrame], args: argparse.Namespace
) -> None:
    source = args.input
    parameters = inspect.signature(job).parameters
    job_kwargs = {name: _parse_value(raw_value) for name, raw_value in args.set}
    if "schedule" in parameters:
        job_kwargs["schedule"] = Schedule(args.every, args.max_files, args.end_of_input)
    if "source" in parameters and args.kafka:
        source = KafkaTopic(args.input, dict(args.kafka))
    if "target" in parameters and args.publish_to:
        job_kwargs["target"] = KafkaTopic(args.publish_to, dict(args.kafka))
    if "output_dir" in parameters:
        job(spark, source, args.output, **job_kwargs)
    else:
        with JobRun(spark, args.output) as run:
            run.write("result", job(spark, source, **job_kwargs))
