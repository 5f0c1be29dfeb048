"""Report and audit tests with hand-computed results, covering ties, nulls and boundary values."""

from __future__ import annotations

from datetime import date

import pytest

from spectadeck.audits.cards import find_selections_outside_hand
from spectadeck.audits.events import find_late_events
from spectadeck.reports.audience import viewer_funnel
from spectadeck.reports.gameplay import abandoned_rounds
from spectadeck.reports.viewers import burst_viewers, winning_streaks
from spectadeck.reports.watch_time import (
    daily_watch_time,
    peak_concurrent_sessions,
    session_mode_comparison,
    viewer_net_watch_time,
)
from spectadeck.schema import DEAL, EVENTS, FAILURE, HANDS, SELECTION, SUCCESS
from tests.helpers import timestamp_at, make_event, make_df, collect_sorted

DAY_S = 86400
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
OTHER_MESSAGE_TYPE = 7


def make_viewer_events(
    *event_specs: float | None | tuple[float | None, int], **columns
) -> list[dict]:
    """Build events for one viewer key from offsets in seconds or (offset, message type) tuples."""
    return [
        make_event(None, *(spec if isinstance(spec, tuple) else (spec,)), **columns)
        for spec in event_specs
    ]


@pytest.fixture
def log(spark):
    """Return a factory that combines event lists into a DataFrame, with IDs from 1 in input order."""

    def make_events_df(*histories: list[dict]):
        rows = (row for history in histories for row in history)
        return make_df(
            spark,
            EVENTS,
            [row | {"event_id": event_id} for event_id, row in enumerate(rows, 1)],
        )

    return make_events_df


def test_abandoned_rounds(log):
    events_df = log(
        make_viewer_events(
            (5, DEAL), (5, DEAL), (5, SELECTION), (1805, SUCCESS), user_id=1
        ),
        make_viewer_events((5, DEAL), (1804, SUCCESS), (1804, DEAL), user_id=2),
        make_viewer_events(
            (0, SELECTION),
            (1, 6),
            (2, DEAL),
            (None, SUCCESS),
            user_id=3,
            season_id=None,
        ),
    )
    assert collect_sorted(abandoned_rounds(events_df)) == [
        (1, 1, 1, timestamp_at(5), 2, 1, timestamp_at(5), True),
        (None, 1, 3, timestamp_at(0), 1, 10, timestamp_at(2), False),
    ]


def test_peak_concurrent_sessions(log):
    events_df = log(
        make_viewer_events(0, 10.1, 5000, user_id=1),
        make_viewer_events(10.9, 20, 5000, user_id=2),
        make_viewer_events(21, None, user_id=3),
        make_viewer_events(DAY_S - 1, DAY_S, user_id=4, game_id=None),
        make_viewer_events(DAY_S + 100, DAY_S + 1900, user_id=5),
        make_viewer_events(DAY_S + 1000, user_id=6),
    )
    assert collect_sorted(peak_concurrent_sessions(events_df)) == [
        (1, MONDAY, 2, timestamp_at(10)),
        (1, TUESDAY, 1, timestamp_at(DAY_S + 100)),
        (None, MONDAY, 1, timestamp_at(DAY_S - 1)),
        (None, TUESDAY, 1, timestamp_at(DAY_S)),
    ]


def test_burst_viewers(log):
    events_df = log(
        make_viewer_events(*[0] * 29, 60, None, user_id=1),
        make_viewer_events(*[0] * 29, 59.999999, user_id=2),
        make_viewer_events(*[500] * 20, *[900] * 31, user_id=3),
        make_viewer_events(*[500] * 11, user_id=3, game_id=None),
    )
    assert collect_sorted(burst_viewers(events_df)) == [
        (2, 30, timestamp_at(59.999999), 1),
        (3, 31, timestamp_at(500), 62),
    ]


def test_viewer_funnel(log):
    simultaneous_events = [(9, SUCCESS), (9, SELECTION), (9, DEAL)]
    events_df = log(
        make_viewer_events(
            *simultaneous_events, (9 + DAY_S, OTHER_MESSAGE_TYPE), user_id=1
        ),
        make_viewer_events(
            *simultaneous_events,
            (8.999999 + DAY_S, OTHER_MESSAGE_TYPE),
            user_id=2,
            season_id=None,
        ),
        make_viewer_events(
            (1, DEAL), (2, SUCCESS), (3, SELECTION), (None, SUCCESS), user_id=3
        ),
        make_viewer_events((1, SELECTION), (2, DEAL), (3, SUCCESS), user_id=4),
        make_viewer_events((-0.000001, DEAL), (0, DEAL), user_id=5),
        make_viewer_events(*simultaneous_events, user_id=6, game_id=None),
    )
    assert collect_sorted(viewer_funnel(events_df)) == [
        (1, date(2025, 2, 24), 1, 0, 0, 0),
        (1, MONDAY, 4, 3, 2, 1),
    ]


def test_winning_streaks(log):
    tied_streaks = [
        (0, SUCCESS),
        (1, 4),
        (DAY_S, SUCCESS),
        *((DAY_S, message_type) for message_type in (3, 2, 2, 3, 2)),
    ]
    events_df = log(
        make_viewer_events(*tied_streaks, (None, FAILURE), user_id=1),
        make_viewer_events((0, FAILURE), (None, SUCCESS), user_id=2, season_id=None),
        make_viewer_events((0, DEAL), user_id=3),
    )
    assert collect_sorted(winning_streaks(events_df)) == [
        (1, 1, 1, 2, timestamp_at(0), timestamp_at(DAY_S), 1),
        (None, 1, 2, 0, None, None, 0),
    ]


def test_session_mode_comparison(log):
    events_df = log(
        make_viewer_events(0, 100, 100, 1900, 1950, 9000, 9007, user_id=1),
        make_viewer_events(0, 1799, user_id=2),
        make_viewer_events(0, 30, 5000, user_id=3, season_id=None),
        make_viewer_events(None, user_id=4, season_id=2),
    )
    assert collect_sorted(session_mode_comparison(events_df)) == [
        (1, 1, 4, 1, 100 + 1800 + 7, 4, 100 + 50 + 7 + 1799, 2),
        (2, 1, 1, 1, 0, 0, 0, 0),
        (None, 1, 1, 1, 0, 2, 30, 0),
    ]


def test_selections_outside_hand(spark, log):
    events_df = log(
        make_viewer_events(
            (4.999999, SELECTION),
            (5, SELECTION),
            (5, DEAL),
            (5, DEAL),
            selected_card_id=8,
        ),
        make_viewer_events(
            (DAY_S, SELECTION),
            (DAY_S + 1, DEAL),
            (DAY_S + 1, SELECTION),
            selected_card_id=9,
        ),
        make_viewer_events((6, SELECTION)),
        make_viewer_events((None, SELECTION), selected_card_id=8),
        make_viewer_events((6, SELECTION), selected_card_id=8, season_id=None),
    )
    hands = [
        {"card_position": 1, "card_id": card_id, "event_id": card_id - 5}
        for card_id in (8, 9)
    ]
    assert collect_sorted(
        find_selections_outside_hand(events_df, make_df(spark, HANDS, hands))
    ) == [
        (1, 1, 8, None, "no_deal"),
        (2, 1, 8, 4, "not_in_hand"),
        (7, 1, 9, 6, "no_hand"),
    ]


def test_late_events(log):
    events_df = log(
        make_viewer_events(5.5, 5.5, None, 5.499999, 9, 4.9, season_id=None),
        make_viewer_events(0),
    )
    assert collect_sorted(find_late_events(events_df)) == [
        (4, 1, timestamp_at(5.5), 0),
        (6, 1, timestamp_at(9), 5),
    ]


def test_daily_watch_time(log):
    events_df = log(
        make_viewer_events(DAY_S - 10.5, DAY_S, DAY_S, None),
        make_viewer_events(DAY_S - 1800, DAY_S, DAY_S + 7, season_id=None),
    )
    columns = ("watch_date", "sessions", "viewers", "watch_seconds")
    assert collect_sorted(daily_watch_time(events_df), *columns) == [
        (MONDAY, 2, 1, 11),
        (TUESDAY, 2, 1, 7),
    ]


def test_viewer_net_watch_time(log):
    events_df = log(
        make_viewer_events(0, 100, 1900),
        make_viewer_events(0, 40, game_id=None),
        make_viewer_events(100, 130, game_id=2),
        make_viewer_events(None, user_id=2),
    )
    assert collect_sorted(viewer_net_watch_time(events_df)) == [(1, 4, 170, 130, 40)]
