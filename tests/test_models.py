"""Tests that the models beat their baselines on a holdout period without data leakage."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from airlake.models import faults, forecasts, imputation, profiles
from airlake.operators import sizing
from airlake.queries import models
from airlake.sources.tables import read_readings
from tests.support import (
    assert_same_rows,
    timestamp_at,
    executed_stages,
    create_df,
    reading,
    run_sql,
    get_sample_data_dir,
)


@pytest.fixture
def tables() -> str:
    return get_sample_data_dir("sf0.01")


def mean_abs_log_error(predicted, actual) -> float:
    return np.abs(np.log(predicted / actual)).mean()


def with_pm25_tripled_from(raw_df, start_time):
    should_scale = (col("parameter") == "pm25") & (col("utc") >= start_time)
    return raw_df.withColumn(
        "value", when(should_scale, col("value") * 3).otherwise(col("value"))
    )


@pytest.mark.parametrize(
    "query, examples, held_out",
    [
        (
            models.forecast_pm25,
            models.HOURLY_EXAMPLES_SQL,
            "hour_start >= '2024-01-01 06:00'",
        ),
        (
            models.predict_high_pm25,
            models.DAILY_EXAMPLES_SQL,
            "utc_date >= '2024-01-01'",
        ),
        (models.impute_pm25, models.GAS_HOURS_SQL, "hour_start >= '2024-01-01'"),
    ],
    ids=["forecast", "exceedance", "imputation"],
)
def test_each_holdout_example_gets_finite_positive_prediction(
    spark, tables, awkward_tables, query, examples, held_out
):
    for folder in (tables, awkward_tables):
        result = query(spark, folder).toArrow()
        prediction_col = result.column_names[-1]
        expected = run_sql(folder, f"FROM ({examples}) WHERE {held_out}")
        assert_same_rows(result.drop_columns(prediction_col), expected)
        assert all(0 < value < math.inf for value in result[prediction_col].to_pylist())


def test_forecast_beats_persistence_baseline(spark, tables):
    pdf = models.forecast_pm25(spark, tables).toArrow().to_pandas()
    assert mean_abs_log_error(pdf.predicted, pdf.actual) <= 0.9 * mean_abs_log_error(
        pdf.baseline, pdf.actual
    )


def test_exceedance_probability_beats_training_base_rate(spark, tables):
    pdf = models.predict_high_pm25(spark, tables).toArrow().to_pandas()
    training = run_sql(
        tables, f"FROM ({models.DAILY_EXAMPLES_SQL}) WHERE utc_date < '2024-01-01'"
    )
    base_rate = np.mean(training["exceeded"].to_pylist())
    assert pdf.probability.between(0, 1).all()
    brier_scores = [
        ((prob - pdf.exceeded) ** 2).mean() for prob in (pdf.probability, base_rate)
    ]
    assert brier_scores[0] <= 0.8 * brier_scores[1]


def test_imputation_beats_city_geometric_mean_baseline(spark, tables):
    pdf = models.impute_pm25(spark, tables).toArrow().to_pandas().dropna()
    training = run_sql(
        tables, f"FROM ({models.GAS_HOURS_SQL}) WHERE hour_start < '2024-01-01'"
    )
    training = (
        training.to_pandas()
        .dropna()
        .assign(level=lambda hourly_pdf: np.log(hourly_pdf.pm25))
    )
    joined_pdf = pdf.join(
        training.groupby(["country", "city"])["level"].mean(), on=["country", "city"]
    )
    baseline = np.exp(joined_pdf.level.fillna(training.level.mean()))
    assert mean_abs_log_error(pdf.estimate, pdf.pm25) <= 0.9 * mean_abs_log_error(
        baseline, pdf.pm25
    )


def test_forecast_ignores_readings_after_baseline_hour(spark, tables):
    def run_forecast(raw_df):
        forecast_df = forecasts.forecast_hourly(raw_df, timestamp_at(0)).where(
            col("hour_start") < timestamp_at(36)
        )
        return forecast_df.select("country", "city", "hour_start", "predicted")

    raw_df = read_readings(spark, tables)
    assert_same_rows(
        run_forecast(with_pm25_tripled_from(raw_df, timestamp_at(30))),
        run_forecast(raw_df),
    )


def test_exceedance_probability_ignores_same_day_readings(spark, tables):
    def predict_probabilities(raw_df):
        daily_df = forecasts.predict_exceedance(raw_df, timestamp_at(0).date()).where(
            "utc_date <= '2024-01-02'"
        )
        return daily_df.select("country", "city", "utc_date", "probability")

    raw_df = read_readings(spark, tables)
    assert_same_rows(
        predict_probabilities(with_pm25_tripled_from(raw_df, timestamp_at(24))),
        predict_probabilities(raw_df),
    )


def test_imputation_ignores_pm25_after_training_cutoff(spark, tables):
    raw_df = read_readings(spark, tables)
    perturbed_df = imputation.impute_pm25(
        with_pm25_tripled_from(raw_df, timestamp_at(0)), timestamp_at(0)
    )
    assert_same_rows(
        perturbed_df.drop("pm25"),
        imputation.impute_pm25(raw_df, timestamp_at(0)).drop("pm25"),
    )


def test_constant_readings_produce_constant_predictions(spark):
    pollutants = ("pm25", "co", "so2")
    rows = [
        reading(hour, parameter=pollutant)
        for hour in range(-960, 48, 3)
        for pollutant in pollutants
    ]
    raw_df = create_df(spark, rows)
    forecast = forecasts.forecast_hourly(raw_df, timestamp_at(0)).first()
    assert forecast.predicted == pytest.approx(10)
    assert imputation.impute_pm25(
        raw_df, timestamp_at(0)
    ).first().estimate == pytest.approx(10)
    assert forecasts.predict_exceedance(
        raw_df, timestamp_at(0).date()
    ).first().probability == pytest.approx(0)


@pytest.mark.parametrize("hours", [1, 19])
def test_imputation_fits_small_training_set_and_logs_when_empty(spark, caplog, hours):
    def make_city_readings(city, hour_offsets):
        values = [("pm25", 80.0), ("co", 1.0), ("so2", 2.0)]
        return [
            reading(t, city=city, parameter=p, value=v)
            for t in hour_offsets
            for p, v in values
        ]

    raw_df = create_df(
        spark,
        [*make_city_readings("Old", range(-hours, 0)), *make_city_readings("New", [1])],
    )
    assert imputation.impute_pm25(
        raw_df, timestamp_at(0)
    ).first().estimate == pytest.approx(80)
    assert "No example" not in caplog.text
    imputation.impute_pm25(raw_df, timestamp_at(-99))
    assert "No example" in caplog.text


def test_clusters_converge_and_beat_peak_quarter_baseline(spark, tables):
    clusters_pdf = models.cluster_city_profiles(spark, tables).toArrow().to_pandas()
    cities_pdf = run_sql(tables, models.HOURLY_LEVELS_SQL).to_pandas()
    pdf = cities_pdf.merge(clusters_pdf, how="outer", validate="1:1")
    levels = np.stack(pdf.levels)
    centered = levels - levels.mean(axis=1, keepdims=True)
    labels = pdf.cluster.to_numpy()

    centroids = np.stack([centered[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(centered[:, None] - centroids, axis=2)
    assert pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(pdf)), labels]
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    quarter_groups = [
        centered[centered.argmax(axis=1) // 6 == quarter] for quarter in range(4)
    ]
    baseline_inertia = sum(
        ((group - group.mean(axis=0)) ** 2).sum()
        for group in quarter_groups
        if len(group)
    )
    assert (pdf.distance**2).sum() <= baseline_inertia


def test_all_clusters_are_used_when_every_city_peaks_at_night(spark):
    hourly_profiles = [np.eye(24)[city % 4].tolist() for city in range(12)]
    cities = pa.table(
        {
            "country": ["QA"] * 12,
            "city": list("ABCDEFGHIJKL"),
            "profile": hourly_profiles,
        }
    )
    assignments = profiles.cluster_profiles(spark.createDataFrame(cities)).collect()
    assert {row.cluster for row in assignments} == {0, 1, 2, 3}
    assert {row.distance for row in assignments} == {0.0}


def test_injected_faults_are_ranked_first(spark):
    rng = random.Random(4)
    shared_signal = [math.sin(hour / 5) + rng.gauss(0, 0.3) for hour in range(120)]
    faulty_stations = {
        "stuck": lambda hour: 20.0,
        "noisy": lambda hour: 20 * rng.lognormvariate(0, 0.8),
        "wrong clock": lambda hour: 20 * math.exp(shared_signal[hour - 9]),
        "wrong unit": lambda hour: 20_000 * math.exp(shared_signal[hour]),
    }
    rows = [
        reading(0, location="alone", city=None),
        reading(1, location="sound 0", value=math.nan),
    ]
    for location in [*faulty_stations, *(f"sound {number}" for number in range(12))]:
        for hour in range(len(shared_signal)):
            for pollutant in ("pm25", "co"):
                value = 20 * math.exp(shared_signal[hour] + rng.gauss(0, 0.15))
                if pollutant == "pm25" and location in faulty_stations:
                    value = faulty_stations[location](hour)
                rows.append(
                    reading(hour, location=location, parameter=pollutant, value=value)
                )

    ranking = faults.score_stations(create_df(spark, rows)).collect()
    assert {row.location: row.parameter for row in ranking[:4]} == dict.fromkeys(
        faulty_stations, "pm25"
    )
    assert ranking[3].fault_score > 3 * ranking[4].fault_score
    assert len(ranking) == 17


def test_stations_are_scored_against_neighbours_for_any_pollutant(spark):
    rng = random.Random(5)
    shared_signal = [math.sin(hour / 5) + rng.gauss(0, 0.3) for hour in range(120)]

    def generate_readings(location, correlated=True, scale=1, **fields):
        for hour, level in enumerate(shared_signal):
            value = 20 * scale * math.exp(level * correlated + rng.gauss(0, 0.15))
            yield reading(
                hour, location=location, parameter="no2", value=value, **fields
            )

    remote_site = {"city": "Pair", "latitude": 40.0}
    rows = [
        *(
            row
            for n in range(6)
            for row in generate_readings(f"sound {n}", latitude=10 + n / 100)
        ),
        *generate_readings("noisy", correlated=False),
        *generate_readings(
            "no city", correlated=False, city=None, country=None, latitude=10.1
        ),
        *generate_readings("wrong unit", scale=1_000, **remote_site),
        *generate_readings("its only neighbour", **remote_site),
        *generate_readings("own unit", scale=1_000, unit="ppb"),
        reading(0, location="alone", city="N/A", parameter="bc", latitude=None),
        reading(0, location="silent", value=None),
    ]
    ranking = faults.score_stations(create_df(spark, rows)).collect()
    expected_reasons = {
        "noisy": "coherence",
        "no city": "coherence",
        "wrong unit": "level",
    }
    assert {row.location: row.reason for row in ranking[:3]} == expected_reasons
    assert ranking[2].fault_score > 3 * ranking[3].fault_score
    assert {row.location: row.reason for row in ranking if row.fault_score is None} == {
        "alone": "nothing_to_compare",
        "silent": "no_usable_readings",
    }


def test_fault_scoring_limits_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    rows = [
        reading(
            hour, location=f"station {n}", latitude=10 + n / 100, value=20.0 + hour % 7
        )
        for n in range(20)
        for hour in range(-240, 240)
    ]
    with executed_stages(spark) as stages:
        ranking = faults.score_stations(create_df(spark, rows)).collect()
    assert [(row.hour_count, round(row.coherence, 9)) for row in ranking] == [
        (480, 1.0)
    ] * 20
    assert max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages) <= 500
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2 * len(rows)


def test_fault_scoring_returns_one_row_per_sample_station(spark, tables):
    stations_sql = (
        "SELECT DISTINCT country, city, location FROM readings WHERE location NOTNULL"
    )
    ranking_df = models.score_faulty_stations(spark, tables).select(
        "country", "city", "location"
    )
    assert_same_rows(ranking_df, run_sql(tables, stations_sql))
