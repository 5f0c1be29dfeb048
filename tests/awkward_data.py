"""Generate a small synthetic dataset with a high rate of edge cases.

All data is generated for the tests, and malformed lines and values are intentional. Timestamps
cluster around thresholds, id order differs from event-time order, one hot viewer key has over a
third of the events, and nulls appear wherever they are allowed.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from random import Random

from spectadeck.schema import CARDS, EVENTS, HANDS, Table
from tests.helpers import write_dataset

GAMES = [(1, "harbour_run"), (2, None), (3, "vallée_d'été")]
SEASONS = [
    (1, "opening", 1),
    (2, "warmup", 1),
    (1, None, 2),
    (3, "Warmup", 2),
    (4, "stray", 9),
]
SEASON_PAIRS = [(1, 1)] * 6 + [
    (2, 1),
    (1, 2),
    (1, 2),
    (3, 2),
    (2, 2),
    (None, 1),
    (1, None),
]
CARD_IDS = list(range(1, 13))

# Each is shortly before midnight UTC, in most cases at a week boundary.
BASE_TIMESTAMPS = [
    datetime(2025, month, day, 23, 40, tzinfo=UTC)
    for month, day in [
        (2, 2),
        (2, 26),
        (3, 2),
        (3, 9),
        (3, 30),
        (4, 6),
        (4, 13),
        (4, 20),
    ]
]
OFFSETS_S = [
    0,
    0,
    1,
    59,
    60,
    300,
    599,
    600,
    601,
    1199,
    1200,
    2999,
    3000,
    3001,
    4801,
    9000,
    86400,
]
FRACTIONS_US = [0, 0, 0, 1, 500_000, 999_999]

LABELS = [
    "hand_dealt",
    "card_voided",
    "card_voided",
    "Card_Voided",
    " card_voided",
    "",
    None,
]
REASONS = [
    "disconnect",
    " Disconnect ",
    "DÉLAI",
    "",
    "  ",
    'a "b", c',
    "\\N",
    "x" * 12,
    None,
]
CARD_LISTS = ["1,2,3", " 4 , 5", "2,?,2", "", ",7", "007,-1", "1" * 19, "\t3", None]
MALFORMED_FIELDS = [
    "n/a",
    " 1",
    "1 ",
    "+1",
    "1.5",
    "1.00",
    "1e3",
    "٣",
    "2147483648",
    "9223372036854775808",
    '""',
    '"1"',
    '"1',
    'a"b',
    '"a"b',
    '"\\N"',
    "t",
    "YES",
    "2025-02-30 10:00:00",
    "2025-03-01 24:00:00",
    "2025-03-01 10:00:60",
    "2025-03-01 10:00",
    "2025-03-01",
    "2025-03-01 10:00:00.1234567",
    "2025-03-01 10:00:00+18:01",
    "2025-03-01 10:00:00-18:00",
    "2025-03-01 10:00:00+01:60",
    "2025-03-01t10:00:00z",
    "2025-03-01 10:00:00 ",
    "y" * 41,
    '"' + 'a""' * 3000 + '"',
]


def write_edge_case_dataset(folder: Path, seed: int) -> str:
    rng = Random(seed)
    events = _generate_events(rng, range(1000, 2500))
    hands = _generate_hands(rng, events)
    receipts = _generate_receipts(rng, events)
    staged_events = _generate_events(rng, range(5000, 5400))
    # Sort unknown seasons into the first quarter of the rows, which is corrupted anyway.
    staged_events.sort(key=lambda row: (row["season_id"], row["game_id"]) != (2, 2))
    staged_hands = _generate_hands(rng, staged_events)
    return write_dataset(
        folder,
        {
            "games": [dict(zip(("game_id", "name"), game)) for game in GAMES],
            "game_seasons": [
                dict(zip(("season_id", "name", "game_id"), s)) for s in SEASONS
            ],
            "cards": _generate_cards(rng),
            "viewer_events": events,
            "card_hands": hands,
            "incoming_events": receipts,
            "incoming_hands": _generate_incoming_hands(rng, receipts, hands),
            "stage_card_lines": _generate_stage_lines(
                rng, "cards_export", CARDS, _generate_cards(rng) * 3
            ),
            "stage_log_lines": _generate_stage_lines(
                rng, "viewer_events", EVENTS, staged_events
            )
            + _generate_stage_lines(rng, "card_hands", HANDS, staged_hands),
        },
    )


def _generate_timestamp(rng: Random) -> datetime:
    offset = timedelta(
        seconds=rng.choice(OFFSETS_S), microseconds=rng.choice(FRACTIONS_US)
    )
    return rng.choice(BASE_TIMESTAMPS) + offset


def _generate_event(rng: Random) -> dict:
    season_id, game_id = rng.choice(SEASON_PAIRS)
    card_ids = [*CARD_IDS, 99, None]
    return {
        "user_id": rng.choice([7, 7, 7, 7, -3, 11, 12, 13, rng.randrange(20, 60)]),
        "message_type": rng.choice(LABELS),
        "message_type_id": rng.choice(
            [0, 0, 0, 0, 0, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, -1, None]
        ),
        "timestamp_utc": _generate_timestamp(rng) if rng.random() < 0.96 else None,
        "hand_shuffled_card_ids": rng.choice(CARD_LISTS),
        "match_end_card_ids": rng.choice(CARD_LISTS),
        "selected_card_id": rng.choice(card_ids),
        "failed_card_id": rng.choice(card_ids),
        "reason": rng.choice(REASONS),
        "active_card_failed_card_id_points": rng.choice([50, -20, None]),
        "succeeded_card_id": rng.choice(card_ids),
        "active_card_id_succeeded_points": rng.choice(
            [100, 100, -150, 2**31 - 1, None]
        ),
        "season_id": season_id,
        "game_id": game_id,
    }


def _generate_events(rng: Random, ids: range) -> list[dict]:
    """Generate events with ids in rough time order, resends and one large group of duplicates."""
    rows = [_generate_event(rng) for _ in range(len(ids) - 60)]
    rows += (
        rng.choices(rows, k=25) + [rows[0] | {"timestamp_utc": BASE_TIMESTAMPS[1]}] * 35
    )

    def sample_arrival_time(row: dict) -> datetime:
        delay_s = rng.choice([0] * 30 + [2, 700, 700, 5000, 3_000_000]) * rng.random()
        return (row["timestamp_utc"] or _generate_timestamp(rng)) + timedelta(
            seconds=delay_s
        )

    rows = [
        row | {"event_id": event_id}
        for row, event_id in zip(sorted(rows, key=sample_arrival_time), ids)
    ]
    return rng.sample(rows, len(rows))


def _generate_hands(rng: Random, events: list[dict]) -> list[dict]:
    deal_event_ids = [
        row["event_id"] for row in events if row["message_type_id"] in (0, 7)
    ] + [1]
    keys = {
        (rng.randint(1, 3), rng.choice([*CARD_IDS, 1, 1, 1, 99]), event_id)
        for event_id in deal_event_ids
        for _ in range(rng.choice([0, 3, 4, 5]))
    }
    flags = [False, False, True, None]
    return [dict(zip(HANDS.columns, (*key, rng.choice(flags)))) for key in sorted(keys)]


def _generate_cards(rng: Random) -> list[dict]:
    return [
        dict(zip(("season_id", "game_id"), rng.choice(SEASON_PAIRS[4:])))
        | {
            "card_id": card_id,
            "game_name": rng.choice(["harbour_run", "Harbour_Run", None]),
            "season_name": rng.choice(["opening", "warmup", None]),
            "card_index": card_id,
            "card_level": rng.choice([1, 2, None]),
            "card_type": rng.choice(
                ["photo_finish", "Photo_Finish", "ambush", "", None]
            ),
            "match_end_card": rng.choice([True, False, None]),
        }
        for card_id in [*CARD_IDS, 50]
    ]


def _generate_receipts(rng: Random, stored_events: list[dict]) -> list[dict]:
    rows = _generate_events(rng, range(3000, 3200)) + rng.sample(stored_events, 30)
    rows += [
        _generate_event(rng) | {"event_id": row["event_id"]}
        for row in rng.choices(rows, k=80)
    ]
    rows += [
        _generate_event(rng) | {"event_id": row["event_id"]}
        for row in rng.sample(stored_events, 60)
    ]
    overrides = [
        {"event_id": None},
        {"user_id": None},
        {"reason": "é" * 13},
        {"reason": "🂡" * 12},
    ]
    rows += [
        row | rng.choice(overrides) | rng.choice(overrides)
        for row in rng.sample(rows, 40)
    ]
    rows = [
        row | {"receipt_id": receipt_id, "received_at": _generate_timestamp(rng)}
        for receipt_id, row in enumerate(rng.sample(rows, len(rows)))
    ]
    return rows + rng.choices(rows, k=40)


def _generate_incoming_hands(
    rng: Random, receipts: list[dict], stored_hands: list[dict]
) -> list[dict]:
    received_at_by_event = {row["event_id"]: row["received_at"] for row in receipts}
    receipts_with_event_id = [row for row in receipts if row["event_id"] is not None]
    rows = _generate_hands(rng, receipts_with_event_id) + rng.sample(stored_hands, 20)
    rows += [
        row | {rng.choice(list(HANDS.columns)): None} for row in rng.sample(rows, 60)
    ]
    rows += [row | {"match_end_card": True} for row in rng.choices(rows, k=200)]
    delays_s = [0, 0, 5, -5, 600, -600, 600.000001, -601, 1300, 7200]
    rows = [
        row
        | {
            "received_at": received_at_by_event.get(row["event_id"], BASE_TIMESTAMPS[0])
            + timedelta(seconds=rng.choice(delays_s))
        }
        for row in rows
    ]
    return rows + rng.choices(rows, k=30)


def _generate_stage_lines(
    rng: Random, prefix: str, table: Table, rows: list[dict]
) -> list[dict]:
    """Generate archive lines for one table's valid, malformed, resent, empty and unrelated files."""
    records = [
        [_format_csv_value(rng, row[name]) for name in table.columns] for row in rows
    ]
    chunk_size = len(records) // 4
    to_corrupt, first, second, third = (
        records[i * chunk_size :][:chunk_size] for i in range(4)
    )
    files = {
        f"{prefix}_1.csv": first,
        f"{prefix}_1_resend.csv": first + second[:2],
        f"{prefix}/day=1/part [2]+é 50%.csv": [
            _corrupt_fields(rng, fields) for fields in to_corrupt * 3
        ],
        f"{prefix}_3.csv": second,
        f"{prefix}_4/_late 10:00.gz": third + third[:1],
        f"{prefix}_5.csv": [],
        f"old/{prefix}.csv": to_corrupt,
        f"{prefix.title()}.tmp": to_corrupt,
    }
    header = list(reversed(table.columns))
    lines = [
        {"file_path": path, "line_no": line_no, "line_text": ",".join(fields)}
        for path, content in files.items()
        for line_no, fields in enumerate([header, *content], start=1)
    ]
    return rng.sample(lines, len(lines))


def _format_csv_value(rng: Random, value: object) -> str:
    """Return a randomly chosen valid CSV representation of `value`."""
    if value is None:
        return rng.choice(["", "\\N"])
    if isinstance(value, bool):
        return rng.choice(["true", "Yes", "1"] if value else ["FALSE", "no", "0"])
    if isinstance(value, int):
        return rng.choice([f"{value}", f"{value}.0", f"{value:025}"])
    if isinstance(value, datetime):
        aware = value.astimezone(timezone(timedelta(minutes=rng.choice([345, -420]))))
        naive = value.replace(tzinfo=None)
        return rng.choice(
            [aware.isoformat(" "), naive.isoformat(" "), f"{naive.isoformat()}Z"]
        )
    text = str(value)
    needs_quoting = text in ("", "\\N") or "," in text or '"' in text
    return (
        '"' + text.replace('"', '""') + '"'
        if needs_quoting or rng.random() < 0.3
        else text
    )


def _corrupt_fields(rng: Random, fields: list[str]) -> list[str]:
    index = rng.choice([rng.randrange(len(fields)), min(4, len(fields) - 1)])
    corrupted = [*fields[:index], rng.choice(MALFORMED_FIELDS), *fields[index + 1 :]]
    return rng.choice([fields] * 3 + [corrupted] * 8 + [fields[:-1], [*fields, ""], []])
