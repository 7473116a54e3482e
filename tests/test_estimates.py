"""Compare sketch estimates with exact results and evaluate models on held-out data."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from kerbflow.analytics.sketches import (
    approx_distinct_flights,
    approx_frequent_origins,
    approx_weather_quantiles,
)
from kerbflow.definitions import load_sql_definition
from kerbflow.models.arrivals import predict_city_arrivals
from kerbflow.models.cancellations import predict_cancellations
from kerbflow.models.feels_like import fill_feels_like
from kerbflow.models.forecasts import correct_temperature_forecasts, predict_wet_blocks
from kerbflow.models.profiles import (
    assign_clusters,
    cluster_city_profiles,
    build_hourly_profiles,
)
from kerbflow.models.rides import predict_ride_demand
from kerbflow.schemas import WEATHER
from tests.support import (
    assert_same_rows,
    march_time,
    make_df,
    to_sorted_rows,
    query_rows,
    read_stored_rows,
    write_inputs,
)

PARAMETRIZE_DATASETS = pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])


def columns(rows: list[tuple], *indexes: int) -> list[np.ndarray]:
    return [np.array([row[index] for row in rows], dtype=float) for index in indexes]


@pytest.fixture(scope="module")
def long_tail(spark, tmp_path_factory) -> str:
    """Write inputs with too many distinct flight numbers and origins for any sketch to track exactly."""
    rng = random.Random(1)
    origins = (
        ["HUBB"] * 30_000
        + ["EDGE"] * 200
        + ["RARE"] * 99
        + [f"T{n}" for n in range(69_701)]
    )
    rng.shuffle(origins)
    flights = [
        (
            n,
            f"XX {n % 60_000}",
            origin,
            march_time("01 10:00") + timedelta(n % 23),
            "AAAA",
            None,
        )
        for n, origin in enumerate(origins)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("long_tail"), flight=flights, airports=[("AAAA", 1)]
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "long_tail"])
def test_approx_distinct_flights_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = query_rows(
        data_dir,
        f"""SELECT city_id, date_trunc('week', arrival_date)::DATE AS week, count(*), count(DISTINCT flight_num)
        FROM ({load_sql_definition("city_flights")}) WHERE flight_num IS NOT NULL AND arrival_time IS NOT NULL
        GROUP BY ROLLUP (city_id, week)""",
    )
    estimated = to_sorted_rows(approx_distinct_flights(spark, data_dir).drop("grain"))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "long_tail"])
def test_approx_frequent_origins_within_error_bounds(
    spark, request, many_partitions, tables
):
    data_dir = request.getfixturevalue(tables)
    exact = dict(
        query_rows(
            data_dir,
            "SELECT departure_icao, count(*) FROM flight WHERE departure_icao NOT IN ('', 'N/D') GROUP BY 1",
        )
    )
    total = sum(exact.values())
    estimated = dict(to_sorted_rows(approx_frequent_origins(spark, data_dir)))
    assert all(
        code in estimated
        for code, flight_count in exact.items()
        if flight_count >= 0.002 * total
    )
    assert all(
        exact[code] >= 0.001 * total
        and abs(flight_count - exact[code]) <= 0.0005 * total + 1
        for code, flight_count in estimated.items()
    )


@PARAMETRIZE_DATASETS
def test_approx_weather_quantiles_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = query_rows(
        data_dir,
        """SELECT country, name, list(value ORDER BY value)
        FROM (UNPIVOT (FROM weather JOIN city USING (city_id)) ON temperature, feels_like, wind_speed) GROUP BY ALL""",
    )
    estimated = to_sorted_rows(approx_weather_quantiles(spark, data_dir))
    assert [row[:3] for row in estimated] == [
        (country, measure, len(values)) for country, measure, values in exact
    ]
    for (_, _, n, *quantiles), (_, _, values) in zip(estimated, exact):
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            ranks = np.flatnonzero(np.array(values) == value) + 1
            assert np.abs(ranks - probability * n).min() <= 0.005 * n + 1


@PARAMETRIZE_DATASETS
def test_predict_city_arrivals(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts_by_city = defaultdict(dict)
    for city_id, day, n in query_rows(
        data_dir,
        f"SELECT city_id, arrival_date, count(*) FROM ({load_sql_definition('city_flights')}) GROUP BY ALL",
    ):
        counts_by_city[city_id].update({day: n} if day else {})
    test_week = [
        max(map(max, counts_by_city.values())) - timedelta(offset)
        for offset in range(6, -1, -1)
    ]
    expected = [
        (
            city_id,
            day,
            counts.get(day, 0),
            sum(n for date, n in counts.items() if date < test_week[0]) / training_days,
        )
        for city_id, counts in counts_by_city.items()
        if (training_days := (test_week[0] - min(counts)).days) >= 14
        for day in test_week
    ]
    rows = to_sorted_rows(predict_city_arrivals(spark, data_dir))
    assert_same_rows([row[:4] for row in rows], expected)
    actual, baseline, predicted = columns(rows, 2, 3, 4)
    assert (predicted >= 0).all()
    if tables == "sample_dir":
        assert (
            np.abs(predicted - actual).mean() <= 0.5 * np.abs(baseline - actual).mean()
        )


def test_holdout_week_is_excluded_from_training(spark, tmp_path):
    times = [
        march_time("01 10:00") + timedelta(day)
        for day in range(28)
        for _ in range(2 if day < 21 else 50)
    ]
    data_dir = write_inputs(
        tmp_path,
        flight=[(n, None, None, time, "AAAA", None) for n, time in enumerate(times)],
        airports=[("AAAA", 1)],
    )
    assert (
        to_sorted_rows(
            predict_city_arrivals(spark, data_dir).select("actual", "predicted")
        )
        == [(50, 2.0)] * 7
    )


def held_out_revisions(data_dir: str, value_col: str, label_expr: str) -> list[tuple]:
    return query_rows(
        data_dir,
        f"""WITH used AS (FROM ({load_sql_definition("flatten_forecasts")}) WHERE {value_col} IS NOT NULL)
        SELECT e.response_id, e.position, city_id, forecast_time, e.{value_col}, {label_expr}
        FROM used e JOIN (
            SELECT DISTINCT ON (city_id, forecast_time) * FROM used
            ORDER BY fetched_at DESC, response_id DESC, position DESC
        ) final USING (city_id, forecast_time)
        WHERE forecast_time - final.fetched_at <= INTERVAL 24 HOUR AND forecast_time - e.fetched_at > INTERVAL 24 HOUR
          AND forecast_time >= (SELECT max(fetched_at)::DATE FROM used)""",
    )


@PARAMETRIZE_DATASETS
def test_correct_temperature_forecasts(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    rows = to_sorted_rows(correct_temperature_forecasts(spark, data_dir, str(tmp_path)))
    assert_same_rows(
        [row[:6] for row in rows],
        held_out_revisions(data_dir, "temperature", "final.temperature"),
    )
    early_temp, final_temp, predicted = columns(rows, 4, 5, 6)
    assert (
        np.isfinite(predicted).all() and (tmp_path / "temperature_bias_model").is_dir()
    )
    if tables == "sample_dir":
        assert np.linalg.norm(predicted - final_temp) <= 0.8 * np.linalg.norm(
            early_temp - final_temp
        )


@PARAMETRIZE_DATASETS
def test_predict_wet_blocks(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = to_sorted_rows(predict_wet_blocks(spark, data_dir))
    assert_same_rows(
        [row[:6] for row in rows],
        held_out_revisions(data_dir, "rain_prob", "final.rain_prob >= 0.5"),
    )
    forecast_prob, is_wet, probability = columns(rows, 4, 5, 6)
    assert ((0 <= probability) & (probability <= 1)).all()
    if tables == "sample_dir":
        assert ((probability - is_wet) ** 2).mean() <= 0.9 * (
            (forecast_prob - is_wet) ** 2
        ).mean()


@PARAMETRIZE_DATASETS
def test_predict_cancellations(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = query_rows(
        data_dir,
        f"""SELECT flight_num, arrival_icao, arrival_date, (element ->> 'status') = 'Cancelled'
        FROM ({load_sql_definition("latest_listings")}) WHERE (element ->> 'status') IN ('Cancelled', 'Expected')
        QUALIFY arrival_date = max(arrival_date) OVER ()""",
    )
    rows = to_sorted_rows(predict_cancellations(spark, data_dir))
    assert_same_rows([row[:4] for row in rows], expected)
    is_cancelled, probability = columns(rows, 3, 4)
    assert ((0 <= probability) & (probability <= 1)).all()
    if tables == "sample_dir":
        concordance = np.sign(
            probability[is_cancelled == 1, None] - probability[is_cancelled == 0]
        )
        assert (concordance.mean() + 1) / 2 >= 0.65


def test_clusters_are_compact_and_independent_of_partitioning(
    spark, sample_dir, tmp_path
):
    rows = to_sorted_rows(cluster_city_profiles(spark, sample_dir, str(tmp_path)))
    eligible_cities_sql = f"SELECT city_id, count(arrival_time) AS n FROM ({load_sql_definition('city_flights')}) GROUP BY 1 HAVING n >= 100"
    assert [row[:2] for row in rows] == query_rows(sample_dir, eligible_cities_sql)
    profiles, cluster_ids = columns(rows, 2, 3)
    assert profiles.shape[1] == 24 and profiles.sum(axis=1) == pytest.approx(1)
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).all()
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    assert columns(
        to_sorted_rows(spark.read.parquet(str(tmp_path / "cluster_centres"))), 2
    )[0] == pytest.approx(centroids)
    assert (
        to_sorted_rows(
            assign_clusters(build_hourly_profiles(spark, sample_dir).repartition(5), 4)
        )
        == rows
    )


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_cluster_count_is_capped_by_distinct_profiles(spark, distinct):
    rows = [
        (n, [min(n, distinct - 1) / 4, 1 - min(n, distinct - 1) / 4]) for n in range(40)
    ]
    clustered_df = assign_clusters(
        make_df(spark, "city_id bigint, profile array<double>", rows), 4
    )
    assert to_sorted_rows(clustered_df.select("cluster_id").distinct()) == [
        (i,) for i in range(distinct)
    ]


def test_clustering_raises_when_not_converged(spark):
    profiles_df = make_df(
        spark,
        "city_id bigint, profile array<double>",
        [(n, [n / 40]) for n in range(40)],
    )
    with pytest.raises(ArithmeticError, match="not settled"):
        assign_clusters(profiles_df, 3, most_passes=1)


@PARAMETRIZE_DATASETS
def test_ride_demand_is_predicted_for_last_reported_week(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = to_sorted_rows(predict_ride_demand(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in rows],
        query_rows(data_dir, load_sql_definition("ride_test_week")),
    )
    actual, baseline, predicted = columns(rows, 3, 4, 5)
    assert len(rows) and np.isfinite(predicted).all() and (predicted >= 0).all()
    assert (
        len(rows) < 300
        or np.abs(predicted - actual).mean() <= 0.4 * np.abs(baseline - actual).mean()
    )


@PARAMETRIZE_DATASETS
def test_feels_like_matches_least_squares_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    training, missing = defaultdict(list), []
    for weather_id, city_id, _, _, temperature, feels_like, wind, _ in read_stored_rows(
        data_dir, WEATHER
    ):
        if None not in (temperature, wind):
            (missing if feels_like is None else training[city_id]).append(
                (weather_id, city_id, [1, temperature, wind], feels_like)
            )
    fits = {
        city_id: np.linalg.lstsq(*columns(rows, 2, 3))
        for city_id, rows in training.items()
        if len(rows) >= 10
    }
    weights = {
        city_id: solution
        for city_id, (solution, _, rank, _) in fits.items()
        if rank == 3
    }
    expected = [
        (
            weather_id,
            city_id,
            len(training[city_id]),
            float(weights[city_id] @ features) if city_id in weights else None,
        )
        for weather_id, city_id, features, _ in missing
    ]
    assert_same_rows(fill_feels_like(spark, data_dir), expected, 1e-7)


def test_feels_like_is_null_when_fit_is_rank_deficient(spark, tmp_path):
    wind_fn_by_city = {
        1: lambda n: 0.1,
        2: lambda n: 2.0 * n + 1,
        3: lambda n: float(n * n),
    }
    weather = [
        (
            100 * city_id + n,
            city_id,
            march_time("01 00:00") + timedelta(n),
            None,
            float(n),
            n - wind_fn(n) if n else None,
            wind_fn(n),
            None,
        )
        for city_id, wind_fn in wind_fn_by_city.items()
        for n in range(12)
    ]
    assert_same_rows(
        fill_feels_like(spark, write_inputs(tmp_path, weather=weather)),
        [(100, 1, 11, None), (200, 2, 11, None), (300, 3, 11, 0.0)],
    )
