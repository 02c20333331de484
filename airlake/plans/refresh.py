"""End-to-end pipeline from landed CSV files to published datasets, in one Spark application.

`refresh_lake` runs a full refresh and `update_lake` runs an incremental load. Both record a file
manifest and the completed stages of each run, so either can follow the other.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from airlake.functions.object_keys import COUNTRIES_PREFIX
from airlake.operators.cleaning import CLEAN, DESTINATION, INCOHERENT, routed_readings
from airlake.operators.countries import routed_with_country, with_country
from airlake.plans import etl, maintenance
from airlake.plans.parallel import Job, run_all_collecting_errors, run_all
from airlake.plans.publish import publish_datasets
from airlake.plans.views import create_views
from airlake.schemas import STAGED_SCHEMA
from airlake.session import SMALL_FILE_SETTINGS, default_settings
from airlake.sources import catalog, csv_files, dated, editions, filesystem

log = logging.getLogger(__name__)

CURATED_TABLE = "curated"
INCOHERENT_TABLE = "incoherent"

_REFRESH, _UPDATE = "refresh", "update"


@dataclass(frozen=True)
class LakePaths:
    """Directory layout of a data lake under its output root."""

    root: str

    @property
    def clean(self) -> str:
        return f"{self.root}/staging/clean"

    @property
    def incoherent(self) -> str:
        return f"{self.root}/staging/incoherent"

    @property
    def countries(self) -> str:
        return f"{self.root}/staging/countries"

    @property
    def curated(self) -> str:
        return f"{self.root}/curated"

    @property
    def extracts(self) -> str:
        return f"{self.root}/extracts"

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"


class StageError(RuntimeError):
    """Raised when a pipeline stage fails. Downstream stages are not run."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"Stage '{stage}' failed: {cause}")
        self.stage = stage


@dataclass(frozen=True)
class _Run:
    """A pipeline run, backed by a directory with its file manifest and stage completion markers."""

    spark: SparkSession
    folder: str

    @property
    def is_refresh(self) -> bool:
        return self.folder.endswith(_REFRESH)

    def has_finished(self, stage: str) -> bool:
        return filesystem.exists(self.spark, f"{self.folder}/{stage}")

    def record(self, manifest_df: DataFrame) -> None:
        manifest_df.write.mode("overwrite").parquet(f"{self.folder}/files")

    def perform(self, **stages: Job) -> None:
        """Run pending stages concurrently and write a completion marker for each that succeeds."""
        pending = {
            name: job for name, job in stages.items() if not self.has_finished(name)
        }
        errors = run_all_collecting_errors(self.spark, pending)
        for name in pending.keys() - errors.keys():
            filesystem.touch(self.spark, f"{self.folder}/{name}")
            log.info("Stage %s finished", name)
        if errors:
            name, error = next(iter(errors.items()))
            raise StageError(name, error) from error


def refresh_lake(
    spark: SparkSession, landing: str, output: str, database: str, resume: bool = True
) -> LakePaths:
    """Rebuild staging, the tables, the views and the datasets from all landed files.

    Every stage overwrites its output, so reruns are idempotent. After an interruption or failure,
    the next call skips completed stages, unless ``resume`` is false or the landed files have
    changed since.
    """
    lake = LakePaths(output)
    runs = _list_runs(spark, lake)
    if resume and runs and _can_resume(runs[-1], landing):
        run = runs[-1]
    else:
        run = _start_run(spark, lake, _REFRESH)

    def stage_readings() -> None:
        raw_df = csv_files.read_measurements(spark, landing)
        output_paths = {CLEAN: lake.clean, INCOHERENT: lake.incoherent}
        routed_df = routed_readings(raw_df, arrange=dated.grouped)
        with default_settings(spark, SMALL_FILE_SETTINGS):
            run_all(
                spark,
                partial(dated.replace_routed, routed_df, DESTINATION, output_paths),
                partial(run.record, filesystem.get_input_file_keys(raw_df, landing)),
            )

    def curate() -> None:
        clean_df = dated.read_date_partitions(spark, lake.clean, STAGED_SCHEMA)
        countries_df = etl.read_country_dimension(spark, lake.countries)
        dated.overwrite_all_partitions(
            with_country(clean_df, countries_df), lake.curated, regroup=False
        )

    countries_path = f"{landing}/{COUNTRIES_PREFIX}"
    run.perform(
        readings=stage_readings,
        countries=partial(etl.stage_countries, spark, countries_path, lake.countries),
    )
    run.perform(curate=curate)
    run.perform(publish=partial(_publish, spark, landing, lake, database))
    return lake


def update_lake(
    spark: SparkSession, landing: str, output: str, database: str
) -> LakePaths:
    """Incrementally load unprocessed files and update the tables, views and datasets.

    Only those files are opened, and existing data stays available to readers throughout. A run
    writes its manifest first and then appends exactly those files, so the next run completes an
    interrupted one before loading newer files. Changes to the country dimension are also applied
    to existing rows.
    """
    lake = LakePaths(output)

    def load_batches(run: _Run) -> None:
        base_load_id = f"lake/{run.folder.rpartition('/')[2]}"
        for batch_index, file_keys in enumerate(
            csv_files.iter_key_batches(_read_run_manifests(spark, [run]))
        ):
            if run.has_finished(batch_name := f"batch-{batch_index}"):
                continue
            raw_df = csv_files.read_files(spark, landing, file_keys)
            countries_df = etl.read_country_dimension(spark, lake.countries)
            routed_df = routed_with_country(raw_df, countries_df, dated.grouped)
            output_paths = {CLEAN: lake.curated, INCOHERENT: lake.incoherent}
            load_id = f"{base_load_id}-{batch_name}" if batch_index else base_load_id
            with default_settings(spark, SMALL_FILE_SETTINGS):
                dated.append_routed(routed_df, DESTINATION, output_paths, load_id)
            filesystem.touch(spark, f"{run.folder}/{batch_name}")

    def plan_load(run: _Run) -> None:
        csv_files.report_hidden_files(spark, landing)
        landed_df = csv_files.list_files(spark, landing).select("file_key")
        loaded_df = _read_run_manifests(spark, _get_loaded_runs(spark, lake))
        with default_settings(spark, SMALL_FILE_SETTINGS):
            run.record(landed_df.join(loaded_df, "file_key", "left_anti"))

    for last_run in _list_runs(spark, lake)[-1:]:
        if last_run.is_refresh and not last_run.has_finished("curate"):
            refresh_lake(spark, landing, output, database)
        elif last_run.has_finished("plan"):
            last_run.perform(load=partial(load_batches, last_run))

    run = _start_run(spark, lake, _UPDATE)
    run.perform(countries=partial(_update_countries, spark, landing, lake))
    run.perform(plan=partial(plan_load, run))
    run.perform(load=partial(load_batches, run))
    run.perform(publish=partial(_publish, spark, landing, lake, database))
    return lake


def _update_countries(spark: SparkSession, landing: str, lake: LakePaths) -> None:
    source_df = etl.read_source_countries(spark, f"{landing}/{COUNTRIES_PREFIX}")
    if not editions.get_current_version_path(spark, lake.countries):
        etl.write_country_dimension(source_df, lake.countries)
        return
    current_df = etl.read_country_dimension(spark, lake.countries)
    # An earlier run may have stopped between writing the dimension and restating the curated rows.
    was_applied = all(
        run.has_finished("countries") for run in _list_runs(spark, lake)[-2:-1]
    )
    diff_df = source_df.exceptAll(current_df).union(current_df.exceptAll(source_df))
    if not (was_applied and diff_df.isEmpty()):
        maintenance.restate_countries(source_df, lake.countries, lake.curated)


def _publish(spark: SparkSession, landing: str, lake: LakePaths, database: str) -> None:
    def publish_curated() -> None:
        catalog.register_dated_table(spark, database, CURATED_TABLE, lake.curated)
        create_views(spark, database, CURATED_TABLE)
        publish_datasets(spark, database, lake.extracts)

    def register_auxiliary_tables() -> None:
        catalog.declare_raw_tables(spark, database, landing)
        catalog.register_dated_table(
            spark, database, INCOHERENT_TABLE, lake.incoherent, STAGED_SCHEMA
        )

    catalog.create_database(spark, database, f"{lake.root}/database")
    run_all(spark, publish_curated, register_auxiliary_tables)


def _list_runs(spark: SparkSession, lake: LakePaths) -> list[_Run]:
    run_names = filesystem.glob_paths(spark, lake.progress, "run-*")
    return [_Run(spark, f"{lake.progress}/{name}") for name in run_names]


def _start_run(spark: SparkSession, lake: LakePaths, run_type: str) -> _Run:
    run_names = filesystem.glob_paths(spark, lake.progress, "run-*")
    run_number = int(run_names[-1].split("-")[1]) + 1 if run_names else 1
    run = _Run(spark, f"{lake.progress}/run-{run_number:08d}-{run_type}")
    filesystem.touch(spark, f"{run.folder}/begin")
    return run


def _get_loaded_runs(spark: SparkSession, lake: LakePaths) -> list[_Run]:
    """Return the runs whose files are in the lake: the last refresh and updates loaded since."""
    markers = filesystem.glob_paths(spark, lake.progress, "run-*/{curate,load}")
    start = max(
        (i for i, marker in enumerate(markers) if marker.endswith("/curate")), default=0
    )
    return [
        _Run(spark, f"{lake.progress}/{marker.partition('/')[0]}")
        for marker in markers[start:]
    ]


def _read_run_manifests(spark: SparkSession, runs: list[_Run]) -> DataFrame:
    return spark.read.schema("file_key string").parquet(
        *[f"{run.folder}/files" for run in runs]
    )


def _can_resume(run: _Run, landing: str) -> bool:
    """Return whether the run is an incomplete refresh that staged the currently landed files."""
    if (
        not run.is_refresh
        or run.has_finished("publish")
        or not run.has_finished("readings")
    ):
        return False
    spark = run.spark
    staged_df = _read_run_manifests(spark, [run])
    files_df = csv_files.list_files(spark, landing)
    landed_df = filesystem.get_input_file_keys(files_df, landing)
    started_at_ms = filesystem.get_modification_time_ms(spark, f"{run.folder}/begin")
    if run.has_finished("countries"):
        files_df = files_df.union(
            csv_files.list_files(spark, landing, COUNTRIES_PREFIX)
        )
    diff_df = staged_df.exceptAll(landed_df).union(landed_df.exceptAll(staged_df))
    return (
        diff_df.isEmpty()
        and files_df.filter(unix_millis("arrived_at") > started_at_ms).isEmpty()
    )
