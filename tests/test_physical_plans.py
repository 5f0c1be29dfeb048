"""Tests for the physical plan properties that matter at scale: scans, shuffles, joins and pruning."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from spectadeck.functions.totals import count_aggregate, sum_aggregate
from spectadeck.operators.rounds import prediction_rounds, round_facts
from spectadeck.operators.sequences import event_session_tags, next_event_gap
from spectadeck.operators.sessions import viewing_sessions
from spectadeck.operators.slicing import SLICE
from spectadeck.operators.timeline import Timeline
from spectadeck.plans import lookups
from spectadeck.plans.queries import clustered_hand_lookup
from spectadeck.reports.audience import viewer_funnel
from spectadeck.schema import EVENTS, HANDS
from spectadeck.sources.dataset import read_events, create_dataset_warehouse
from tests.helpers import assert_same_rows, make_event, write_dataset


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def test_sessions_scan_four_columns_once_without_joins(spark, awkward_dir):
    plan = get_physical_plan(viewing_sessions(read_events(spark, awkward_dir)))
    assert plan.count("FileScan") == 1 and "event_id" not in plan
    assert "Join" not in plan
    assert plan.rindex("partial_min") > plan.rindex(
        "Exchange"
    ), "events are folded map-side"


def test_rounds_use_one_scan_and_one_shuffle(spark, awkward_dir):
    plan = get_physical_plan(prediction_rounds(read_events(spark, awkward_dir)))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "Join" not in plan


@pytest.mark.usefixtures("small_slices")
def test_rounds_use_one_shuffle_when_guest_account_is_sliced(spark, data_root):
    plan = get_physical_plan(
        prediction_rounds(read_events(spark, str(data_root / "sf0.01")))
    )
    (shuffle,) = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert "segment" in shuffle


@pytest.mark.usefixtures("small_slices")
def test_summaries_filter_to_hot_keys_before_shuffle(spark):
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    timeline = (
        Timeline.of(df, ["key"], ["id"])
        .up_to(n=count_aggregate())
        .up_to(total=sum_aggregate("n"))
    )
    plan = get_physical_plan(timeline.rows)
    key_joins = [line for line in plan.splitlines() if "Join [coalesce(key" in line]
    assert len(key_joins) > 1
    assert sum("LeftOuter" in line for line in key_joins) == 1


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize(
    "build", [next_event_gap, event_session_tags, viewer_funnel, round_facts]
)
def test_chained_operators_on_sliced_key_scan_events_once(spark, tmp_path, build):
    long_round_events = [make_event(n, n, n % 2) for n in range(600)] + [
        make_event(600, 600, 2)
    ]
    result_df = build(
        read_events(spark, write_dataset(tmp_path, {EVENTS.name: long_round_events}))
    )
    plan = get_physical_plan(result_df)
    assert plan.count("FileScan") == 1
    assert any(
        "Exchange hashpartitioning" in line and SLICE in line
        for line in plan.splitlines()
    )


def test_lookup_reads_one_bucket_and_pushes_down_filter(spark, awkward_dir):
    warehouse = create_dataset_warehouse(spark, awkward_dir, EVENTS)
    lookup = lookups.cluster_table(warehouse, EVENTS, "message_type", "reason")
    for column in lookup.columns:
        result_df = lookups.look_up(warehouse, lookup, column, "")
        assert_same_rows(result_df, warehouse.read(EVENTS).where(f"{column} = ''"))
        assert (
            len(result_df.inputFiles())
            < len(warehouse.read(lookup.copy).inputFiles()) / 3
        )
        assert f"EqualTo({column}," in get_physical_plan(result_df)


def test_hand_lookup_has_low_read_amplification(spark, data_root):
    result_df = clustered_hand_lookup(spark, str(data_root / "sf0.01"))
    scanned_files = [path for path in result_df.inputFiles() if HANDS.name in path]
    assert (
        spark.read.parquet(*scanned_files, recursiveFileLookup=True).count()
        < 4 * result_df.count()
    )


def test_lookup_prunes_buckets_regardless_of_value_count(spark, awkward_dir):
    warehouse = create_dataset_warehouse(spark, awkward_dir, HANDS)
    lookup = lookups.cluster_table(warehouse, HANDS, "card_id")
    result_df = lookups.look_up_all(
        warehouse, lookup, spark.range(5000).selectExpr("5L AS card_id")
    )
    assert_same_rows(result_df, warehouse.read(HANDS).where("card_id = 5"))
    assert len({path.rpartition("/")[0] for path in result_df.inputFiles()}) == 1
    result_df = lookups.look_up_all(
        warehouse, lookup, spark.range(5, 2000).toDF("card_id")
    )
    assert_same_rows(result_df, warehouse.read(HANDS).where("card_id >= 5"))
