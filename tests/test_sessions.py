"""Tests with hand-computed results for the rules and quirks of published and corrected sessions."""

from __future__ import annotations

from datetime import UTC, datetime, time

import pytest

from spectadeck.operators.sessions import (
    match_published_to_true_sessions,
    viewing_sessions,
    viewing_sessions_corrected,
)
from spectadeck.schema import EVENTS
from tests.helpers import START, timestamp_at, make_event, make_df, collect_sorted

# Each case holds the event times, the expected published rows and the expected corrected rows.
# Rows use the format "start end seconds", and "-" means null.
CASES = {
    "a middle session reports the pause before it": (
        "10:00 10:10 11:00 11:05 12:00 12:20",
        ["10:00 10:10 600", "11:00 11:05 3000", "12:00 12:20 1200"],
        ["10:00 10:10 600", "11:00 11:05 300", "12:00 12:20 1200"],
    ),
    "a single session is published as nulls": (
        "10:00 10:10",
        ["- - -"],
        ["10:00 10:10 600"],
    ),
    "a single event": ("10:00", ["- - -"], ["10:00 10:00 0"]),
    "a first event that is a break stretches the first row": (
        "10:00 11:00 11:05 12:00",
        ["10:00 11:05 3900", "11:00 11:05 3600", "12:00 12:00 0"],
        ["10:00 10:00 0", "11:00 11:05 300", "12:00 12:00 0"],
    ),
    "a first event that is the only break gives a null row": (
        "10:00 11:00 11:05",
        ["11:00 11:05 300", "- - -"],
        ["10:00 10:00 0", "11:00 11:05 300"],
    ),
    "1799 seconds join and 1800 split": (
        "10:00 10:29:59 10:59:59",
        ["10:00 10:29:59 1799", "10:59:59 10:59:59 0"],
        ["10:00 10:29:59 1799", "10:59:59 10:59:59 0"],
    ),
    "times are truncated first, and a resume keeps the break's fraction": (
        "10:00 10:00:10.9 10:30:10.1 12:00:00.5",
        [
            "10:00 10:00:10.9 10",
            "10:30:10.9 10:30:10.1 1800",
            "12:00:00.1 12:00:00.5 0",
        ],
        ["10:00 10:00:10.9 10", "10:30:10.1 10:30:10.1 0", "12:00:00.5 12:00:00.5 0"],
    ),
    "tied times": (
        "10:00 10:10 10:10 11:00 11:00",
        ["10:00 10:10 600", "11:00 11:00 0"],
        ["10:00 10:10 600", "11:00 11:00 0"],
    ),
    "no season": ("10:00 10:10 11:00", ["- - -"], ["10:00 10:10 600", "11:00 11:00 0"]),
    "only an untimed event": ("-", ["- - -"], []),
    "an untimed event among others": (
        "- 10:00 10:10 11:00",
        ["10:00 10:10 600", "11:00 11:00 0"],
        ["10:00 10:10 600", "11:00 11:00 0"],
    ),
}
VIEWERS = {name: user_id for user_id, name in enumerate(CASES)}
COLUMNS = ("user_id", "session_start", "session_end", "duration_s")


def parse_time(text: str) -> datetime | None:
    return (
        None if text == "-" else datetime.combine(START, time.fromisoformat(text), UTC)
    )


def expected_rows(case: str, rows: list[str]) -> list[tuple]:
    return [
        (
            VIEWERS[case],
            parse_time(start),
            parse_time(end),
            None if seconds == "-" else int(seconds),
        )
        for start, end, seconds in map(str.split, rows)
    ]


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        {
            "user_id": VIEWERS[case],
            "game_id": 1,
            "season_id": None if case == "no season" else 1,
            "timestamp_utc": parse_time(text),
        }
        for case, (times, _, _) in CASES.items()
        for text in times.split()
    ]
    return make_df(spark, EVENTS, reversed(rows))


@pytest.fixture(scope="module")
def published(events):
    return collect_sorted(viewing_sessions(events), *COLUMNS)


@pytest.fixture(scope="module")
def corrected(events):
    return collect_sorted(viewing_sessions_corrected(events), *COLUMNS)


@pytest.mark.parametrize("case", CASES)
def test_published_sessions(published, case):
    rows = [row for row in published if row[0] == VIEWERS[case]]
    assert rows == expected_rows(case, CASES[case][1])


@pytest.mark.parametrize("case", CASES)
def test_corrected_sessions(corrected, case):
    rows = [row for row in corrected if row[0] == VIEWERS[case]]
    assert rows == expected_rows(case, CASES[case][2])


def test_gap_keys_and_time_column_are_configurable(spark):
    rows = [
        make_event(1, 0, game_id=1),
        make_event(2, 9, game_id=2),
        make_event(3, 19, game_id=1),
    ]
    events = make_df(spark, EVENTS, rows).withColumnRenamed("timestamp_utc", "seen")
    sessions_df = viewing_sessions_corrected(
        events, gap_s=10, keys=["user_id"], time="seen"
    )
    assert collect_sorted(sessions_df, *COLUMNS) == [
        (1, timestamp_at(0), timestamp_at(9), 9),
        (1, timestamp_at(19), timestamp_at(19), 0),
    ]


def test_pre_epoch_timestamps_are_floored(spark):
    epoch_offset_s = -START.timestamp()
    events = make_df(
        spark,
        EVENTS,
        [make_event(1, epoch_offset_s - 0.5), make_event(2, epoch_offset_s + 1799)],
    )
    assert viewing_sessions_corrected(events).count() == 2


def test_gap_under_one_second_is_rejected(events):
    with pytest.raises(ValueError, match="at least one second"):
        viewing_sessions(events, gap_s=0)


def test_null_season_key_has_single_marker_at_first_timestamp(spark):
    events = [
        make_event(n, offset_s, season_id=None)
        for n, offset_s in enumerate([9000, None, 5, 60])
    ]
    events += [make_event(9, None, user_id=2, game_id=None)]
    markers_df = match_published_to_true_sessions(make_df(spark, EVENTS, events))
    null_columns = (
        "gap_s",
        "next_marker_at",
        "session_start",
        "session_end",
        "first_seen",
        "last_seen",
    )
    assert collect_sorted(markers_df, "marker_at", "is_open", *null_columns) == [
        (timestamp_at(5), True, *[None] * 6),
        (None, True, *[None] * 6),
    ]
