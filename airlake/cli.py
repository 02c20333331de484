"""Command-line interface with one subcommand per job, for schedulers or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from airlake.operators.arrivals import parse_event_records, find_deleted_files
from airlake.operators.cleaning import clean_readings
from airlake.plans import (
    crawl,
    etl,
    incremental,
    intake,
    maintenance,
    publish,
    refresh,
    views,
)
from airlake.queries import all_queries
from airlake.session import build_session
from airlake.sources import catalog, csv_files, exports
from airlake.sources.tables import stream_parquet
from airlake.streaming import conditions, ingest, monitoring

log = logging.getLogger(__name__)

STREAMS = {
    "load-requests": ingest.request_loads,
    "current-conditions": conditions.track_current_conditions,
    "index-alerts": conditions.raise_index_alerts,
    "daily-top": conditions.track_daily_top,
    "function-minutes": monitoring.track_function_minutes,
    "alarms": monitoring.track_alarms,
}

# Approximate input size per micro-batch. Limits how much of a backlog is reprocessed on failure.
BATCH_BYTES = 32 * 1024**3

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat, int: int}


def _register(spark: SparkSession, database: str, table: str, folder: str) -> None:
    """Register a curated folder as a table, or add its new partitions and columns."""
    catalog.create_database(spark, database)
    changes = catalog.register_dated_table(spark, database, table, folder)
    new_columns = catalog.merge_new_columns(spark, database, table)
    log.info("Added %d partitions and %d columns", len(changes.added), len(new_columns))


def _publish(spark: SparkSession, database: str, extracts: str | None = None) -> None:
    """Publish one dataset per view, either live or materialized under the extracts folder."""
    publish.publish_datasets(spark, database, extracts)


def _load_new(
    spark: SparkSession, raw: str, countries: str, folder: str, progress: str
) -> None:
    """Incrementally append unprocessed deliveries from a raw Parquet table."""
    countries_df = etl.read_country_dimension(spark, countries)
    incremental.load_new_readings(
        spark.read.parquet(raw), countries_df, folder, progress
    )


def _merge(
    spark: SparkSession, batch: str, folder: str, rejects: str, batch_id: str
) -> None:
    """Merge a Parquet batch of raw readings into the table of current measurements."""
    incremental.merge_corrections(spark.read.parquet(batch), folder, rejects, batch_id)


def _update_daily(spark: SparkSession, batch: str, slots: str, summary: str) -> None:
    """Update the stored daily city means from a Parquet batch of raw readings."""
    incremental.update_city_daily(
        clean_readings(spark.read.parquet(batch)), slots, summary
    )


def _rebuild_day(
    spark: SparkSession, raw: str, countries: str, folder: str, day: date
) -> None:
    """Overwrite the curated partition for one local date from a raw Parquet table."""
    countries_df = etl.read_country_dimension(spark, countries)
    maintenance.rebuild_day(spark.read.parquet(raw), countries_df, folder, day)


def _restate(spark: SparkSession, source: str, countries: str, folder: str) -> None:
    """Reload the country dimension from CSV and update the curated rows."""
    maintenance.restate_countries(
        etl.read_source_countries(spark, source), countries, folder
    )


def _retract(spark: SparkSession, messages: str, folder: str) -> None:
    """Delete curated rows whose source files are marked deleted in a Parquet notification table."""
    maintenance.retract_files(
        find_deleted_files(parse_event_records(spark.read.parquet(messages))), folder
    )


def _check_lines(spark: SparkSession, landing: str, quarantine: str) -> None:
    """Quarantine lines in landed files that do not match the declared schema."""
    intake.quarantine_lines(csv_files.read_lines(spark, landing), quarantine)


def _ingest(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Append newly landed files to a table, once or at a trigger interval such as "1 minute"."""
    query = ingest.ingest_files(
        spark, landing, output, checkpoint, every, **_trigger_size_options(batch_bytes)
    )
    query.awaitTermination()


def _stream_curate(
    spark: SparkSession,
    raw: str,
    countries: str,
    curated: str,
    incoherent: str,
    checkpoint: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Stream a raw Parquet table into the curated and incoherent folders."""
    raw_df = stream_parquet(spark, raw, **_trigger_size_options(batch_bytes))
    countries_df = etl.read_country_dimension(spark, countries)
    query = ingest.curate_readings(
        raw_df, countries_df, curated, incoherent, checkpoint, every
    )
    query.awaitTermination()


def _stream(
    spark: SparkSession,
    job: str,
    source: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    allowed_lateness: str | None = None,
) -> None:
    """Run a streaming job on a Parquet table of readings, notifications or metric points.

    The two metric jobs accept an allowed lateness, such as "3 days".
    """
    source_df = stream_parquet(spark, source, **_trigger_size_options(batch_bytes))
    lateness_kwargs = {"allowed_lateness": allowed_lateness} if allowed_lateness else {}
    STREAMS[job](
        source_df, output, checkpoint, every=every, **lateness_kwargs
    ).awaitTermination()


def _trigger_size_options(batch_bytes: int) -> dict[str, str]:
    return {"maxBytesPerTrigger": str(batch_bytes)}


def _dashboards(spark: SparkSession, points: str, as_of: datetime, output: str) -> None:
    """Overwrite both dashboards, the job outcome counts and the alarm incidents."""
    publish.refresh_monitoring(spark.read.parquet(points), output, as_of)


def _query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query and preview the result or write it to a new Parquet folder."""
    result_df = all_queries()[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


COMMANDS: dict[str, Callable[..., object]] = {
    "refresh": refresh.refresh_lake,
    "update": refresh.update_lake,
    "crawl": crawl.crawl_landing,
    "declare-tables": catalog.declare_raw_tables,
    "stage-clean": etl.stage_clean,
    "stage-incoherent": etl.stage_incoherent,
    "stage-countries": etl.stage_countries,
    "stage-country-table": etl.stage_country_table,
    "curate": etl.curate,
    "register": _register,
    "create-views": views.create_views,
    "publish": _publish,
    "save-query": exports.save_query,
    "export": exports.export_query,
    "export-saved": exports.export_saved_query,
    "load-new": _load_new,
    "merge-corrections": _merge,
    "update-daily": _update_daily,
    "rebuild-day": _rebuild_day,
    "restate-countries": _restate,
    "compact": maintenance.compact,
    "remove-copies": maintenance.remove_copies,
    "retract": _retract,
    "check-lines": _check_lines,
    "ingest": _ingest,
    "stream-curate": _stream_curate,
    "stream": _stream,
    "dashboards": _dashboards,
    "query": _query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser that exposes each job's parameters, except the session, as options."""
    parser = argparse.ArgumentParser(
        prog="airlake", description="Run a job of the data lake."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    choices = {(_query, "name"): all_queries(), (_stream, "job"): STREAMS}
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            kwargs = _argument_kwargs(parameter, type_hints[parameter.name])
            if (job, parameter.name) in choices:
                registry = choices[job, parameter.name]
                kwargs.update(choices=sorted(registry), metavar=parameter.name.upper())
                subparser.epilog = "\n".join(
                    f"{key}: {_docstring_summary(registry[key])}" for key in registry
                )
            subparser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job = COMMANDS[options.pop("command")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airlake").setLevel(logging.INFO)
    spark = build_session(
        settings=dict(setting.split("=", 1) for setting in options.pop("conf"))
    )
    try:
        job(spark, **options)
    except (refresh.StageError, publish.PublishError, exports.QueryFailed) as error:
        log.error("%s", error)
        return 1
    return 0


def _docstring_summary(func: Callable[..., object]) -> str:
    return inspect.getdoc(func).partition("\n")[0]


def _argument_kwargs(
    parameter: inspect.Parameter, annotation: object
) -> dict[str, object]:
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction, "default": parameter.default}
    required = parameter.default is inspect.Parameter.empty
    default = None if required else parameter.default
    return {
        "type": _PARSERS.get(annotation, str),
        "required": required,
        "default": default,
    }
