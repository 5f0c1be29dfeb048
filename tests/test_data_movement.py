"""Tests that jobs avoid unnecessary shuffles, sorts and writes. All test data is synthetic."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from spectadeck.operators import key_sets
from spectadeck.operators.integrity import mark_key_violations, filter_rejected
from spectadeck.operators.rounds import prediction_rounds
from spectadeck.plans import deliveries, lookups, publishing, purge
from spectadeck.plans.exporting import export_tables
from spectadeck.plans.loading import load_table, get_quarantine_table
from spectadeck.schema import CARDS, EVENTS, GAME_SEASONS, HANDS, ROUNDS
from spectadeck.sources.dataset import create_scratch_warehouse
from spectadeck.sources.scratch import ScratchDir
from spectadeck.sources.stage import HAND_FILES, Stage
from spectadeck.sources.warehouse import MIN_FILE_ROWS_SETTING, SORT_ROWS_SETTING
from spectadeck.streaming.feeds import replay_as_stream
from spectadeck.streaming.models import LIVE_ROUNDS_HISTORY, live_rounds
from tests.helpers import (
    assert_same_rows,
    make_df,
    write_stage_file,
    settings,
    collect_sorted,
)

EVENT_COUNT = 4000


@pytest.fixture(autouse=True)
def as_if_large(spark) -> Iterator[None]:
    """Force small tables through the code paths used for tables too large to broadcast."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        key_sets.BROADCAST_KEYS_SETTING: "3",
    }
    with settings(spark, overrides):
        yield


def make_events_df(spark, count: int = EVENT_COUNT) -> DataFrame:
    """Build alternating deal and outcome events, 20 per viewer, with the first 200 in season 2."""
    exprs = {
        "event_id": "id",
        "user_id": "id div 20",
        "message_type_id": "id % 2 * 2",
        "timestamp_utc": "timestamp_seconds(1741000000 + id * 250)",
        "reason": "id % 3",
        "season_id": "if(id < 200, 2, 1)",
        "game_id": "1",
    }
    columns = EVENTS.columns.items()
    casts = (
        f"CAST({exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in columns
    )
    return spark.range(count).selectExpr(*casts)


def make_hands_df(spark) -> DataFrame:
    """Build a four-card hand for each of the first `EVENT_COUNT / 4` events."""
    hands = spark.range(EVENT_COUNT).selectExpr("id % 4", "id % 7", "id div 4", "true")
    return hands.toDF(*HANDS.columns)


def as_receipts(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        "event_id AS receipt_id", "timestamp_utc AS received_at", "*"
    )


@pytest.fixture
def filled(spark, warehouse):
    seasons = [
        {"season_id": 1, "game_id": 1},
        {"season_id": 2, "game_id": 1, "name": "trial"},
    ]
    warehouse.replace(GAME_SEASONS, make_df(spark, GAME_SEASONS, seasons))
    warehouse.replace(
        CARDS, make_df(spark, CARDS, [{"card_id": card} for card in range(7)])
    )
    warehouse.replace(EVENTS, make_events_df(spark))
    warehouse.replace(HANDS, make_hands_df(spark))
    return warehouse


def get_executed_plan(df: DataFrame) -> str:
    df.toArrow()
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffle_row_counts(df: DataFrame) -> list[float]:
    """Execute `df` and return the row count of each shuffle stage."""
    row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_executed_plan(df)
    )
    return list(map(float, row_counts))


@contextmanager
def shuffles_of_writes(folder: str = "") -> Iterator[list[float]]:
    """Record shuffle row counts for the block's Parquet writes to paths containing `folder`."""
    original_write = DataFrameWriter.parquet
    shuffle_counts = []

    def measure_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        if folder in path:
            shuffle_counts.extend([0, *get_shuffle_row_counts(writer._df)])
        original_write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", measure_and_write)
        yield shuffle_counts


def read_parquet_footers(df: DataFrame) -> list[pq.FileMetaData]:
    return [pq.read_metadata(unquote(urlparse(uri).path)) for uri in df.inputFiles()]


@pytest.mark.parametrize("max_words", [1, 1000])
def test_key_set_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(key_sets, "MAX_WORDS", max_words)
    df = spark.range(900).selectExpr(
        "id", "nullif(id % 300, 0) AS a", "string(id % 2) AS b"
    )
    keys = key_sets.KeySet.of(df.where("id < 60").selectExpr("b", "int(a) AS a"))
    unshuffled, shuffled = keys.without(df)
    assert collect_sorted(keys.matching(df)) == collect_sorted(
        df.where("id % 300 < 60")
    )
    assert collect_sorted(unshuffled.union(shuffled)) == collect_sorted(
        df.where("id % 300 >= 60")
    )


def test_merge_and_purge_do_not_shuffle_unaffected_rows(spark, filled):
    clustered_lookups = [
        lookups.cluster_table(filled, EVENTS, "reason"),
        lookups.cluster_table(filled, HANDS, "card_id"),
    ]
    corrected = (
        make_events_df(spark)
        .where("event_id % 100 = 0")
        .replace(["0", "1", "2"], "late")
    )
    with shuffles_of_writes() as shuffle_counts:
        deliveries.merge_events(filled, as_receipts(corrected), "corrections")
        purge.purge_season(filled, "trial")

    assert max(shuffle_counts) < EVENT_COUNT / 4
    assert lookups.look_up(filled, clustered_lookups[0], "reason", "late").count() == 38
    assert collect_sorted(filled.read(HANDS)) == collect_sorted(
        make_hands_df(spark).where("event_id >= 200")
    )
    for lookup in clustered_lookups:
        assert_same_rows(filled.read(lookup.copy), filled.read(lookup.source))


def test_key_check_avoids_full_shuffle_of_new_or_existing_keys(spark, filled):
    new_hands = make_hands_df(spark).selectExpr(
        *HANDS.key[:2], "event_id + 1000 AS event_id", "1 AS turn"
    )
    existing = make_hands_df(spark).where("event_id = 999").selectExpr(*HANDS.key, "1")
    duplicate = new_hands.where("event_id = 1500 AND card_position = 0").selectExpr(
        *HANDS.key, "2"
    )
    incoming = (
        new_hands.union(existing)
        .union(duplicate)
        .selectExpr("*", "string(NULL) AS fault")
    )
    with shuffles_of_writes() as shuffle_counts:
        marked = mark_key_violations(
            incoming, filled.read(HANDS), HANDS.key, ["turn"], ScratchDir(spark)
        )

    assert max(shuffle_counts) < EVENT_COUNT * 0.9
    assert collect_sorted(filter_rejected(marked), "event_id", "turn", "fault") == [
        *[(999, 1, "already_stored")] * 4,
        (1500, 2, "repeated_key"),
    ]


def test_writes_use_zstd_without_changing_session_config(spark, warehouse):
    original_conf = spark.conf.getAll
    warehouse.replace(EVENTS, make_events_df(spark))
    codecs = {
        footer.row_group(0).column(0).compression
        for footer in read_parquet_footers(warehouse.read(EVENTS))
    }
    assert codecs == {"ZSTD"} and spark.conf.getAll == original_conf


def test_compressed_export_round_trips(spark, tmp_path, filled):
    stage = Stage(spark, str(tmp_path), [HAND_FILES.delimited_by("\t").compressed()])
    export_tables(filled, stage)
    filled.reset(HANDS)
    load_table(stage, filled, HANDS)

    assert collect_sorted(filled.read(HANDS)) == collect_sorted(make_hands_df(spark))
    contents = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("log/*/part-*")
    ]
    assert {content.decode().splitlines()[0] for content in contents} == {
        "\t".join(HANDS.columns)
    }


def test_event_foreign_key_check_does_not_shuffle_hand_lines(spark, tmp_path, filled):
    filled.replace(EVENTS, make_events_df(spark, 200_000))
    filled.reset(HANDS)
    lines = [f"{n % 8},{n % 7},{n // 8 - 1},no" for n in range(EVENT_COUNT)]
    write_stage_file(tmp_path, "log/card_hands.csv", *lines)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        with shuffles_of_writes() as shuffle_counts:
            load_table(Stage(spark, str(tmp_path)), filled, HANDS)

    assert (
        sum(count > EVENT_COUNT / 2 for count in shuffle_counts) == 1
    ), "only storing them in order shuffles them"
    faults = collect_sorted(
        filled.read(get_quarantine_table(HANDS)), "line_no", "line_text", "fault"
    )
    assert faults == [(n + 2, lines[n], "unknown_event") for n in range(8)]


def test_round_durations_view_shuffles_events_once(spark, filled):
    publishing.publish_round_durations(filled)
    view = spark.table(filled.full_name(publishing.ROUND_DURATIONS_VIEW))
    assert sum(count >= EVENT_COUNT for count in get_shuffle_row_counts(view)) == 1
    assert_same_rows(view, prediction_rounds(filled.read(EVENTS)).select(*view.columns))


def test_copy_table_shuffles_only_to_avoid_small_files(spark, filled):
    for min_rows, expected_count in [(100, 0), (EVENT_COUNT, EVENT_COUNT)]:
        staging = create_scratch_warehouse(spark)
        with settings(
            spark, {MIN_FILE_ROWS_SETTING: str(min_rows)}
        ), shuffles_of_writes() as shuffle_counts:
            publishing.copy_table(EVENTS, filled, staging)
        assert max(shuffle_counts) == expected_count
        assert_same_rows(staging.read(EVENTS), filled.read(EVENTS))


def test_refresh_shuffles_only_affected_viewers(spark, filled):
    publishing.publish(filled, publishing.ROUNDS_MODEL)
    corrected = (
        make_events_df(spark)
        .where("event_id % 400 = 1")
        .fillna("late", ["message_type"])
    )
    deliveries.merge_events(filled, as_receipts(corrected), "corrections")
    with shuffles_of_writes() as shuffle_counts:
        publishing.refresh(filled, publishing.ROUNDS_MODEL)

    assert max(shuffle_counts) < EVENT_COUNT / 8
    assert filled.read(ROUNDS).where("outcome = 'late'").count() == 10
    assert_same_rows(filled.read(ROUNDS), prediction_rounds(filled.read(EVENTS)))


def test_prediction_rounds_does_not_shuffle_derived_columns(filled):
    plan = get_executed_plan(prediction_rounds(filled.read(EVENTS)))
    shuffled_columns = re.search(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)[1]
    assert set(re.findall(r"(\w+)#", shuffled_columns)) == set(
        publishing.ROUNDS_MODEL.reads
    )


def test_live_rounds_micro_batch_does_not_shuffle_earlier_rounds(spark, warehouse):
    job = live_rounds(
        replay_as_stream(make_events_df(spark), EVENTS, EVENTS.key, ScratchDir(spark)),
        warehouse,
    )
    with settings(spark, {MIN_FILE_ROWS_SETTING: "10"}):
        with shuffles_of_writes(
            f"/{LIVE_ROUNDS_HISTORY.name}/"
        ) as history_shuffle_counts:
            with shuffles_of_writes(f"/{job.table.name}/") as round_shuffle_counts:
                result = job.catch_up()

    assert (
        max(history_shuffle_counts) == 0 and max(round_shuffle_counts) < EVENT_COUNT / 4
    )
    assert collect_sorted(result) == collect_sorted(
        prediction_rounds(make_events_df(spark))
    )


def test_rows_sorted_per_task_are_bounded_under_key_skew(spark, warehouse):
    hands = make_hands_df(spark).replace(list(range(7)), 5, ["card_id"])
    warehouse.replace(HANDS, hands)
    with settings(spark, {SORT_ROWS_SETTING: "100"}):
        lookup = lookups.cluster_table(warehouse, HANDS, "card_id")

    assert (
        max(
            footer.num_rows
            for footer in read_parquet_footers(warehouse.read(lookup.copy))
        )
        <= 200
    )
    assert collect_sorted(
        lookups.look_up(warehouse, lookup, "card_id", 5)
    ) == collect_sorted(hands)
