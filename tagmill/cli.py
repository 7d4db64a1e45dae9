"""The command line: the ingest service, the publisher, and the ready-made jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmill.operators.dimension import ALARM_FIELD
from tagmill.operators.payloads import decode_lenient_payloads, decode_payloads
from tagmill.operators.user_transform import transforming_decoder
from tagmill.plans import (
    ingestion,
    learning,
    monitoring,
    publishing,
    reports,
    signals,
    steps,
    upkeep,
)
from tagmill.session import build_session
from tagmill.sources.datasets import OUTBOX_READINGS, TAG_CACHE
from tagmill.sources.tables import Table
from tagmill.sources.topics import Topic, read_payloads
from tagmill.sources.warehouse import TABLE_NAMES, Warehouse
from tagmill.streaming.ingest import ingest, ingest_into
from tagmill.streaming.publish import publish_payloads

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        ingestion,
        steps,
        publishing,
        upkeep,
        monitoring,
        reports,
        signals,
        learning,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="tagmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, action, add_arguments in (
        ("ingest", _ingest, _ingest_arguments),
        ("publish", _publish, _publish_arguments),
        ("run", _run, _run_arguments),
        ("jobs", _list_jobs, lambda command: None),
    ):
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        add_arguments(command)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.action(args)


def _ingest_arguments(command: argparse.ArgumentParser) -> None:
    add = command.add_argument
    add("--source", help="the folder that messages arrive in")
    add(
        "--format",
        default="topic",
        help="'topic', or a Spark source such as 'text' or 'kafka'",
    )
    add(
        "--option",
        type=_pair,
        action="append",
        default=[],
        help="KEY=VALUE for the source",
    )
    add("--cache", required=True, help="Parquet with a tag_name and a record per tag")
    add_output = command.add_mutually_exclusive_group(required=True).add_argument
    add_output("--warehouse", help="the folder of the three tables")
    add_output(
        "--tables",
        nargs=3,
        metavar=TABLE_NAMES,
        help="or a catalog name or folder for each",
    )
    add("--checkpoint", required=True, help="the folder in which progress is saved")
    add(
        "--schemas",
        help="a folder of schema documents to use in place of the shipped ones",
    )
    add("--interval", help="keep running, with a batch every '1 minute' or so")
    add(
        "--alarm-field",
        default=ALARM_FIELD,
        help="the alarm flag's name in the cache's records",
    )
    add(
        "--lenient",
        action="store_true",
        help="take the wider format of older gateways too",
    )
    add(
        "--transform",
        nargs=2,
        metavar=("FILE", "FUNCTION"),
        help="Python to apply to payloads",
    )


def _ingest(chosen: argparse.Namespace) -> None:
    """Ingest a stream of messages into the warehouse."""
    spark = build_session()
    decode = decode_lenient_payloads if chosen.lenient else decode_payloads
    if chosen.transform:
        decode = transforming_decoder(spark, *chosen.transform, decode)
    source = read_payloads(spark, chosen.source, chosen.format, dict(chosen.option))
    cache = spark.read.schema(TAG_CACHE.schema).parquet(chosen.cache)
    options = {
        "interval": chosen.interval,
        "decode": decode,
        "alarm_field": chosen.alarm_field,
    }
    if chosen.tables:
        tables = dict(zip(TABLE_NAMES, chosen.tables))
        options["schemas"] = chosen.schemas
        ingest_into(
            source, cache, tables, chosen.checkpoint, **options
        ).awaitTermination()
    else:
        warehouse = Warehouse.open(spark, chosen.warehouse, chosen.schemas)
        ingest(
            source, cache, warehouse, chosen.checkpoint, **options
        ).awaitTermination()


def _publish_arguments(command: argparse.ArgumentParser) -> None:
    add = command.add_argument
    add("--outbox", required=True, help="Parquet with the waiting readings")
    add("--topic", required=True, help="the topic's folder")
    add(
        "--unsendable",
        required=True,
        help="the table for readings that JSON can't carry",
    )
    add(
        "--attribute",
        type=_pair,
        action="append",
        default=[],
        help="KEY=VALUE for each message",
    )
    add(
        "--max-readings",
        type=int,
        default=10_000,
        help="larger batches go out in parts",
    )
    add("--load", help="a name under which the outbox is sent only once")


def _publish(chosen: argparse.Namespace) -> None:
    """Send waiting readings to a topic."""
    spark = build_session()
    publish_payloads(
        spark.read.schema(OUTBOX_READINGS.schema).parquet(chosen.outbox),
        Topic(spark, chosen.topic),
        F.create_map(*(F.lit(text) for pair in chosen.attribute for text in pair)),
        Table(spark, chosen.unsendable, OUTBOX_READINGS.schema),
        max_readings=chosen.max_readings,
        load=chosen.load,
    )


def _run_arguments(command: argparse.ArgumentParser) -> None:
    add = command.add_argument
    add("job", choices=JOBS, metavar="job", help="a name that 'tagmill jobs' lists")
    add("data_dir", help="the folder of the input datasets")
    add("--out-dir", help="where the job keeps its tables and progress between runs")
    add(
        "--clock",
        type=datetime.fromisoformat,
        help="stamp rows with this, not the wall time",
    )
    add(
        "--cutoff",
        type=datetime.fromisoformat,
        help="the end of training, or of retired facts",
    )
    add(
        "--save",
        help="write the result to this new Parquet folder instead of showing its start",
    )


def _run(chosen: argparse.Namespace) -> None:
    """Run a ready-made job over a folder of datasets."""
    job = JOBS[chosen.job]
    job_params = inspect.signature(job).parameters
    options = {"clock": None} if "clock" in job_params else {}
    for name in ("out_dir", "clock", "cutoff"):
        if (value := getattr(chosen, name)) is not None:
            if name not in job_params:
                raise SystemExit(f"{chosen.job} takes no {name}")
            options[name] = value
    result = job(build_session(), chosen.data_dir, **options)
    if chosen.save:
        result.write.parquet(chosen.save)
    else:
        result.show()


def _list_jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in JOBS.items():
        print(f"{name:28}{job.__doc__.splitlines()[0]}")


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value
