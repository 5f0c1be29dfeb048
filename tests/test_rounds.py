"""Tests with hand-computed results for each prediction round rule and for hot viewer keys."""

from __future__ import annotations

import pytest

from spectadeck.operators.rounds import RoundRules, prediction_rounds, round_facts
from spectadeck.schema import EVENTS
from tests.helpers import make_event, make_df, collect_sorted

# Events use the format "id@second:type", followed by ":hand" for a deal or ":card" for a selection.
# Expected rows list their values in COLUMNS order. In both, "-" means null.
COLUMNS = (
    "start_event_id",
    "end_event_id",
    "last_redeal_event_id",
    "duration_s",
    "redeal_count",
    "first_hand",
    "final_hand",
    "selected_card_id",
)
CASES = {
    "plain": ("1@0:0:A 2@5:1:11 3@20:2", ["1 3 - 20 0 A A 11"]),
    "two re-deals": (
        "11@0:0:A 12@3:0:B 13@6:0:C 14@9:1:12 15@30:3",
        ["11 15 13 30 2 A C 12"],
    ),
    "no selection": ("21@0:0:A 22@40:4", ["21 22 - 40 0 A A -"]),
    "each selection repeats the round": (
        "31@0:0:A 32@1:1:11 33@2:1:11 34@3:1:- 35@10:5",
        ["31 35 - 10 0 A A 11", "31 35 - 10 0 A A 11", "31 35 - 10 0 A A -"],
    ),
    "unsettled": ("41@0:2 42@5:0:A 43@9:7", []),
    "a deal at the outcome's instant is a re-deal": (
        "51@0:0:A 52@10:2 53@10:0:B 54@15:1:13 55@20:6",
        ["51 52 53 10 1 A B -"],
    ),
    "the end is picked by id": (
        "61@0:0:A 64@10:2 62@15:0:B 63@30:3",
        ["61 63 62 30 1 A B -"],
    ),
    "the start is picked by id": (
        "72@0:0:A 73@2:1:11 71@5:0:B 74@20:2",
        ["71 74 - 15 0 B B -"],
    ),
    "no season": ("81@0:0:A 82@5:2", []),
    "a null final hand stays null": (
        "91@0:0:A 92@4:0:- 93@8:2",
        ["91 93 92 8 1 A - -"],
    ),
    "a spare outcome, and bounds that include their ends": (
        "101@0:0:A 102@5:2 103@6:3 104@10:0:B 105@10:1:14 106@10:6",
        ["101 102 - 5 0 A A -", "104 106 - 0 0 B B 14"],
    ),
    "untimed events": ("111@-:0:A 112@0:0:B 113@-:2 114@5:3", ["112 114 - 5 0 B B -"]),
}


def parse_event(text: str, **columns) -> dict:
    event_id, offset_s, message_type, *payload = (
        None if part == "-" else part for part in text.replace("@", ":").split(":")
    )
    if message_type == "0":
        columns["hand_shuffled_card_ids"] = payload[0]
    if message_type == "1":
        columns["selected_card_id"] = payload[0] and int(payload[0])
    return make_event(
        int(event_id), offset_s and int(offset_s), int(message_type), **columns
    )


@pytest.fixture(scope="module")
def rounds(spark):
    events = [
        parse_event(spec, user_id=user_id, season_id=None if case == "no season" else 1)
        for user_id, (case, (event_specs, _)) in enumerate(CASES.items())
        for spec in event_specs.split()
    ]
    return collect_sorted(
        prediction_rounds(make_df(spark, EVENTS, events)), "user_id", *COLUMNS
    )


@pytest.mark.parametrize(("viewer", "case"), list(enumerate(CASES)))
def test_prediction_rounds(rounds, viewer, case):
    rows = [row[1:] for row in rounds if row[0] == viewer]
    assert [
        " ".join("-" if v is None else str(v) for v in row) for row in rows
    ] == CASES[case][1]


def test_keys_and_type_codes_are_configurable(spark):
    events = [
        make_event(1, 0, 10, game_id=1),
        make_event(2, 1, 2),
        make_event(3, 5, 30, game_id=2),
    ]
    rules = RoundRules(keys=("user_id",), deal=10, selection=20, outcomes=(30,))
    rounds_df = round_facts(make_df(spark, EVENTS, events), rules)
    assert collect_sorted(
        rounds_df, "start_event_id", "end_event_id", "duration_s"
    ) == [(1, 3, 5)]


@pytest.mark.usefixtures("small_slices")
def test_hot_key_is_sliced_at_round_boundaries(spark):
    events = [make_event(i, i, kind=i % 3) for i in range(900)]
    rounds_df = round_facts(make_df(spark, EVENTS, events))
    assert collect_sorted(
        rounds_df, "start_event_id", "end_event_id", "selection_count"
    ) == [(start, start + 2, 1) for start in range(0, 900, 3)]


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize("seconds_apart", [1, 0])
def test_single_round_can_contain_nearly_all_events(spark, seconds_apart):
    events = [make_event(i, i * seconds_apart, kind=i % 2) for i in range(600)]
    rounds_df = round_facts(
        make_df(spark, EVENTS, [*events, make_event(600, 600 * seconds_apart, 2)])
    )
    columns = (
        "start_event_id",
        "redeal_count",
        "last_redeal_event_id",
        "selection_count",
    )
    assert collect_sorted(rounds_df, *columns) == [(0, 299, 598, 300)]
