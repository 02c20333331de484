"""Publish reporting datasets for dashboards and BI tools."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airlake.functions.parsing import quote_name
from airlake.operators import alarms, metrics
from airlake.plans.parallel import Job, run_all_collecting_errors
from airlake.plans.views import VIEWS
from airlake.sources import editions, filesystem
from airlake.sources.catalog import table_name

VIEW_DATASETS = {view.dataset: view.name for view in VIEWS}


class PublishError(RuntimeError):
    """Raised when datasets fail to publish. ``reasons`` maps each one to its error message."""

    def __init__(self, reasons: Mapping[str, str]):
        super().__init__(
            "; ".join(f"{name}: {reason}" for name, reason in reasons.items())
        )
        self.reasons = dict(reasons)


def publish_extract(
    df: DataFrame, database: str, dataset: str, folder: str
) -> DataFrame:
    """Write a new version of the dataset, point its view at it, and return the stored rows."""
    spark = df.sparkSession
    version_path = filesystem.qualify_path(spark, editions.store(df, folder))
    _point(spark, database, dataset, f"parquet.{quote_name(version_path)}")
    return spark.read.schema(df.schema).parquet(version_path)


def publish_dataset(
    spark: SparkSession,
    database: str,
    dataset: str,
    view: str,
    extracts: str | None = None,
) -> None:
    """Publish a view or saved query as a dataset, replacing any existing one with that name.

    The dataset is a live view unless ``extracts`` specifies a folder to materialize it in.
    """
    source = table_name(database, view)
    if extracts:
        publish_extract(spark.table(source), database, dataset, f"{extracts}/{dataset}")
    else:
        _point(spark, database, dataset, source)


def publish_datasets(
    spark: SparkSession,
    database: str,
    extracts: str | None = None,
    datasets: Mapping[str, str] = VIEW_DATASETS,
) -> None:
    """Publish each dataset from its view. A failure in one does not block the others."""
    jobs = {
        dataset: partial(publish_dataset, spark, database, dataset, view, extracts)
        for dataset, view in datasets.items()
    }
    _publish_all(spark, jobs)


def refresh_job_dashboard(points: DataFrame, as_of: datetime, folder: str) -> DataFrame:
    """Overwrite the job dashboard data with the seven days before ``as_of`` and return it."""
    return _replace(metrics.job_totals(points, as_of), folder).orderBy("entity")


def refresh_function_dashboard(
    points: DataFrame, as_of: datetime, folder: str
) -> DataFrame:
    """Overwrite the function dashboard data with the seven days before ``as_of`` and return it."""
    return _replace(
        metrics.function_minutes(points.filter(metrics.is_recent(as_of))), folder
    )


def refresh_monitoring(
    points: DataFrame, output: str, as_of: datetime
) -> dict[str, DataFrame]:
    """Refresh both dashboards, the job outcome counts and the alarm incidents.

    Each dataset has a versioned folder under ``output``. A dataset that fails keeps its previous
    version and does not block the others. Returns the stored DataFrames, keyed by dataset name.
    """
    spark = points.sparkSession
    datasets = {
        "job_dashboard": metrics.job_totals(points, as_of),
        "metric_job_outcomes": metrics.job_outcomes(points, as_of),
        "function_dashboard": metrics.function_minutes(
            points.filter(metrics.is_recent(as_of))
        ),
        "alarm_incidents": alarms.group_into_incidents(alarms.firing_periods(points)),
    }
    folders = {name: f"{output}/{name}" for name in datasets}
    jobs = {
        name: partial(editions.store, df, folders[name])
        for name, df in datasets.items()
    }
    _publish_all(spark, jobs)
    return {
        name: editions.read(spark, folders[name], datasets[name].schema)
        for name in datasets
    }


def _replace(df: DataFrame, folder: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(editions.store(df, folder))


def _point(spark: SparkSession, database: str, dataset: str, source: str) -> None:
    spark.sql(
        f"CREATE OR REPLACE VIEW {table_name(database, dataset)} AS SELECT * FROM {source}"
    )


def _publish_all(spark: SparkSession, jobs: Mapping[str, Job]) -> None:
    errors = run_all_collecting_errors(spark, jobs)
    if errors:
        raise PublishError({dataset: str(error) for dataset, error in errors.items()})
