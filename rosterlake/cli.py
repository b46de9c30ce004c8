"""The command line: one command per job, and ``query`` for any query on a data folder."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from typing import get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rosterlake.model import REMOVAL_SCHEMA, RESPONSE_SCHEMA
from rosterlake.operators.integrity import audit_layers
from rosterlake.operators.new_fields import NewField
from rosterlake.operators.provenance import trace_provenance
from rosterlake.operators.snapshots import EmptyArchiveError
from rosterlake.plans import exporting, loading, retention
from rosterlake.plans.backfill import backfill_fields
from rosterlake.plans.extraction import extract
from rosterlake.plans.medallion import run_all
from rosterlake.plans.notices import logger
from rosterlake.plans.publishing import open_gold, publish_gold
from rosterlake.plans.setup import set_up_layers
from rosterlake.plans.staging import (
    delete_entities,
    insert_staged_abilities,
    upsert_staged_entities,
)
from rosterlake.queries import (
    archive,
    gold,
    history,
    insights,
    jobs,
    reports,
    staging,
    streams,
    upkeep,
)
from rosterlake.queries.workspace import create_lakehouse_in_place
from rosterlake.session import build_session
from rosterlake.sources.lakehouse import Lakehouse
from rosterlake.sources.landing import read_landed_responses
from rosterlake.sources.tables import read_bronze, read_silver, read_staged
from rosterlake.streaming.silver import follow_archive

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

QUERIES = {
    name: function
    for module in (
        jobs,
        upkeep,
        archive,
        staging,
        gold,
        reports,
        history,
        streams,
        insights,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Mistakes in the input or the order of commands, which get a message instead of a traceback.
_USER_ERRORS = (
    AnalysisException,
    EmptyArchiveError,
    FileExistsError,
    FileNotFoundError,
)

# How an option is declared for each type of query parameter; any other type is taken as text.
_PARAMETER_OPTIONS = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    datetime: {"type": datetime.fromisoformat},
}


def _read_responses(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | None:
    if options.landing:
        return read_landed_responses(spark, options.landing, options.source)
    return (
        spark.read.schema(RESPONSE_SCHEMA).parquet(options.responses)
        if options.responses
        else None
    )


def _init(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Create the layer tables, keeping any data, and list them."""
    return set_up_layers(spark, options.root, options.reset).describe()


def _adopt(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Start the layers over from a data folder's bronze and silver tables, without copying them."""
    # Opening the tables fails on a mistyped folder, before the present layers are left behind.
    read_bronze(spark, options.data_dir)
    read_silver(spark, options.data_dir)
    return create_lakehouse_in_place(spark, options.data_dir, options.root).describe()


def _check(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the stored rows that break each key, required-value and length rule."""
    lake = Lakehouse.open(spark, options.root)
    return audit_layers(lake.bronze.read(), lake.catalogue())


def _extract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Archive every new run of responses that has no failure."""
    return extract(
        Lakehouse.open(spark, options.root),
        _read_responses(spark, options),
        options.now,
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the latest snapshot into silver."""
    job = loading.mirror_latest if options.mirror else loading.load_latest
    return job(Lakehouse.open(spark, options.root), options.source).report()


def _replay(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild silver from the whole archive."""
    job = loading.replay_with_quarantine if options.quarantine else loading.replay
    return job(Lakehouse.open(spark, options.root)).report()


def _follow(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge into silver the snapshots that have arrived since the last time."""
    job = follow_archive(Lakehouse.open(spark, options.root), options.every)
    return job.finish().read("load_log")


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge a data folder's staged entities, then its staged abilities, into silver."""
    lake = Lakehouse.open(spark, options.root)
    staged = read_staged(spark, options.data_dir)
    upsert_staged_entities(
        lake, staged.entity, None if options.by_batch else options.now
    )
    insert_staged_abilities(lake, staged, options.now)
    return lake.describe()


def _remove(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Delete the entities that a Parquet table of requests names, and their abilities."""
    lake = Lakehouse.open(spark, options.root)
    delete_entities(lake, spark.read.schema(REMOVAL_SCHEMA).parquet(options.requests))
    return lake.describe()


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the gold views and answer SQL over them; by default, show the dashboard."""
    return publish_gold(Lakehouse.open(spark, options.root)).sql(options.sql)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Answer SQL over the views that were published earlier, writing nothing to the root."""
    open_gold(spark, options.root)
    return spark.sql(options.text)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add columns to silver for keys that the load ignores, and fill them from the archive."""
    lake = Lakehouse.open(spark, options.root)
    backfill_fields(lake, options.fields, options.now)
    return lake.describe()


def _trace(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Find for every stored row the archived pages that show its values."""
    lake = Lakehouse.open(spark, options.root)
    return trace_provenance(lake.catalogue(), lake.bronze.read())


def _purge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the folders that no reader needs any more. Those of other runs are not removed."""
    folders = retention.purge(spark, options.root, options.grace_hours)
    return spark.createDataFrame(folders, retention.PURGED_FOLDER_SCHEMA)


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the datasets behind the charts and the summary report."""
    lake = Lakehouse.open(spark, options.root)
    return exporting.export_reports(lake, options.folder, options.now).read(
        exporting.SUMMARY_TABLE
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write silver as JSON documents of the source's shape."""
    catalogue = Lakehouse.open(spark, options.root).catalogue()
    return exporting.export_catalogue(catalogue, options.folder)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Extract, load, publish and report. Without responses, start at the load."""
    lake = Lakehouse.open(spark, options.root)
    return run_all(lake, _read_responses(spark, options), options.folder, options.now)


def _get_query_parameters(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """What a query takes besides the session and the data folder."""
    return list(inspect.signature(query).parameters.values())[2:]


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of input tables."""
    query = QUERIES[options.name]
    values = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_query_parameters(query)
    }
    return query(spark, options.data_dir, **values)


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=40, help="otherwise, print this many rows"
    )
    parser.add_argument(
        "--spark-log", default="ERROR", help="the level of Spark's own log"
    )
    return parser


def _add_response_options(parser: argparse.ArgumentParser, required: bool) -> None:
    origin = parser.add_mutually_exclusive_group(required=required)
    origin.add_argument("--responses", help="a Parquet table of fetched responses")
    origin.add_argument(
        "--landing", help="a folder of <run_id>/<response_id>.json files"
    )
    parser.add_argument(
        "--source", default="catalog", help="the source of the landed files"
    )


def _add_query_subcommands(parser: argparse.ArgumentParser) -> None:
    """A subcommand per query, with an option for each of its parameters."""
    parser.set_defaults(command=_query)
    names = parser.add_subparsers(required=True, dest="name", metavar="name")
    for name, query in sorted(QUERIES.items()):
        about = inspect.getdoc(query)
        sub = names.add_parser(
            name,
            help=about.splitlines()[0],
            description=about,
            parents=[_build_common_parser()],
        )
        sub.add_argument("data_dir")
        for parameter in _get_query_parameters(query):
            declaration = _PARAMETER_OPTIONS.get(
                get_type_hints(query)[parameter.name], {}
            )
            flag = f"--{parameter.name.replace('_', '-')}"
            sub.add_argument(flag, default=parameter.default, **declaration)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rosterlake")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *positionals: str) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        sub = commands.add_parser(
            name, help=command.__doc__, parents=[_build_common_parser()]
        )
        sub.set_defaults(command=command)
        for positional in positionals:
            sub.add_argument(positional)
        sub.add_argument(
            "--now",
            type=datetime.fromisoformat,
            default=datetime.now(timezone.utc),
            help="the run's clock, in UTC",
        )
        return sub

    add(_init, "root").add_argument(
        "--reset", action="store_true", help="start over, empty"
    )
    add(_adopt, "root", "data_dir")
    add(_check, "root")
    _add_response_options(add(_extract, "root"), required=True)
    load = add(_load, "root")
    load.add_argument("--source", help="take the latest snapshot of this source")
    load.add_argument(
        "--mirror", action="store_true", help="also update and delete stored rows"
    )
    add(_replay, "root").add_argument(
        "--quarantine",
        action="store_true",
        help="set bad records aside, not whole snapshots",
    )
    add(_follow, "root").add_argument(
        "--every", help="keep running at this interval: '1 minute'"
    )
    add(_merge, "root", "data_dir").add_argument(
        "--by-batch",
        action="store_true",
        help="date each entity's changes by their batches",
    )
    add(_remove, "root", "requests")
    add(_publish, "root").add_argument(
        "--sql", default="SELECT * FROM dashboard_summary"
    )
    add(_sql, "root", "text")
    add(_backfill, "root").add_argument(
        "fields", nargs="+", type=NewField.parse, metavar="table.column=key.key:type"
    )
    add(_trace, "root")
    add(_purge, "root").add_argument(
        "--grace-hours",
        type=lambda text: timedelta(hours=float(text)),
        default=retention.GRACE_PERIOD,
    )
    add(_report, "root", "folder")
    add(_export, "root", "folder")
    _add_response_options(add(_run, "root", "folder"), required=False)
    _add_query_subcommands(commands.add_parser("query", help=_query.__doc__))
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and print or store its result. Returns the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session()
    spark.sparkContext.setLogLevel(options.spark_log)
    try:
        result = options.command(spark, options)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(options.show, truncate=60)
    except _USER_ERRORS as error:
        logger.error("%s", error)
        return 1
    return 0
