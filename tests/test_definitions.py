"""Tests that each named query with a SQL definition returns the same rows as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from spectadeck.definitions import list_definition_names, get_sql_definition
from spectadeck.operators.slicing import MIN_SLICE_ROWS_SETTING
from spectadeck.registry import get_named_queries
from tests.helpers import assert_same_rows, run_sql, settings, write_dataset

QUERIES = get_named_queries()
DEFINED_QUERY_NAMES = [name for name in QUERIES if name in list_definition_names()]


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    """Return the selected queries' results as futures, with slicing forced even for small keys.

    Query planning dominates the runtime on data this small, so the queries run concurrently.
    """
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "awkward_results" in item.fixturenames
    ]

    def run_query(name: str):
        return QUERIES[name](spark, awkward_dir).toArrow()

    with settings(spark, {MIN_SLICE_ROWS_SETTING: "1"}), ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_query, name) for name in selected_names}


@pytest.mark.parametrize("name", DEFINED_QUERY_NAMES)
def test_query_matches_sql_on_edge_case_data(awkward_results, awkward_dir, name):
    expected = run_sql(awkward_dir, get_sql_definition(name))
    assert expected.num_rows, "the data does not exercise this query"
    assert_same_rows(awkward_results[name].result(), expected)


@pytest.mark.parametrize(
    "name", ["load_events", "viewing_sessions", "prediction_rounds"]
)
def test_query_matches_sql_on_realistic_data(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, get_sql_definition(name))
    )


@pytest.mark.parametrize(
    "name",
    [
        "load_events",
        "viewing_sessions",
        "prediction_rounds",
        "frequent_card_sets",
        "approx_heavy_keys",
        "stream_stalled_deals",
        "viewer_skill_ratings",
        "card_preference_strength",
        "viewer_segments",
    ],
)
def test_query_returns_no_rows_on_empty_tables(spark, tmp_path, name):
    assert QUERIES[name](spark, write_dataset(tmp_path, {})).isEmpty()
