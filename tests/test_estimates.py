"""Tests that sketches meet their error bounds and samples keep all rows of each sampled viewer."""

from __future__ import annotations

import math

import pytest

from spectadeck.definitions import get_sql_definition
from spectadeck.plans.queries import viewer_sample
from spectadeck.reports import queries
from spectadeck.reports.sketches import (
    MAX_COUNT_ERROR,
    daily_viewer_sketches,
    find_heavy_hitters,
    unique_viewers_by_period,
)
from tests.helpers import run_sql, collect_sorted


@pytest.fixture(params=["awkward", "sf0.01"])
def data_dir(request, awkward_dir, data_root) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def test_unique_viewers_within_error_bound(spark, data_dir):
    exact_sql = f"""
        SELECT game_id, grain, period_start, count(*), count(DISTINCT user_id)
        FROM (
            SELECT *, unnest(['day', 'week', 'all']) AS grain,
                   unnest([utc_date, date_trunc('week', utc_date)::DATE, NULL]) AS period_start
            FROM ({get_sql_definition("timed_events")}) WHERE game_id IS NOT NULL
        )
        GROUP BY ALL
    """
    assert collect_sorted(queries.approx_unique_viewers(spark, data_dir)) == [
        (*row, pytest.approx(viewer_count, rel=0.03, abs=1))
        for *row, viewer_count in collect_sorted(run_sql(data_dir, exact_sql))
    ]


def test_unique_viewers_within_error_bound_at_high_cardinality(spark):
    events = spark.range(600_000).selectExpr(
        "1L AS game_id",
        "id % 200000 AS user_id",
        "timestamp_seconds(id * 3) AS timestamp_utc",
    )
    total = unique_viewers_by_period(daily_viewer_sketches(events)).where(
        "grain = 'all'"
    )
    assert total.first().viewers_estimate == pytest.approx(200_000, rel=0.03)


def test_duration_quantiles_within_rank_error_bound(spark, data_dir):
    definition_names = {"session": "true_sessions", "round": "round_spans"}
    durations_by_group = {}
    for measure, name in definition_names.items():
        rows = run_sql(data_dir, get_sql_definition(name))
        for game_id, duration_s in collect_sorted(rows, "game_id", "duration_s"):
            durations_by_group.setdefault((measure, game_id), []).append(duration_s)

    estimates = collect_sorted(queries.approx_duration_quantiles(spark, data_dir))
    assert len(estimates) == 3 * len(durations_by_group)
    for measure, game_id, pct, value_count, estimate_s in estimates:
        durations = durations_by_group[measure, game_id]
        assert value_count == len(durations) and estimate_s in durations
        assert 100 * sum(value <= estimate_s for value in durations) >= (pct - 1) * len(
            durations
        )
        assert 100 * sum(value < estimate_s for value in durations) <= (pct + 1) * len(
            durations
        )


def test_heavy_hitters_within_error_bound(spark, data_dir):
    exact_sql = """
        SELECT 'viewer', user_id, count(*), sum(count(*)) OVER ()::INT FROM viewer_events GROUP BY 2
        UNION ALL
        SELECT 'card', card_id, count(*), sum(count(*)) OVER ()::INT FROM card_hands GROUP BY 2
    """
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted(queries.approx_heavy_keys(spark, data_dir))
    }
    for kind, key, row_count, total in collect_sorted(run_sql(data_dir, exact_sql)):
        if row_count >= 0.005 * total:
            assert estimates[kind, key] == (
                pytest.approx(row_count, abs=0.001 * total),
                total,
            )
        elif row_count < 0.004 * total:
            assert (kind, key) not in estimates


def test_heavy_hitters_within_error_bound_at_high_cardinality(spark):
    df = spark.range(1_000_000).selectExpr(
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END AS key"
    )
    expected_count = pytest.approx(5000, abs=MAX_COUNT_ERROR * 1_000_000)
    assert collect_sorted(find_heavy_hitters(df, "key")) == [
        (-1, expected_count, 1_000_000)
    ]


def test_sample_keeps_all_rows_for_ten_percent_of_viewers(spark, data_dir):
    exact_sql = """
        SELECT user_id, count(DISTINCT event_id), count(card_id)
        FROM viewer_events LEFT JOIN card_hands USING (event_id) GROUP BY user_id
    """
    population = collect_sorted(run_sql(data_dir, exact_sql))
    sample = collect_sorted(viewer_sample(spark, data_dir))
    assert set(sample) <= set(population)
    assert abs(len(sample) - len(population) / 10) <= 1 + 1.5 * math.sqrt(
        len(population)
    )
    assert collect_sorted(viewer_sample(spark, data_dir)) == sample
