"""Warehouse table definitions: column types, constraints and physical layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Identifies a viewer within a game season. The most selective column comes first because Spark
# sorts fastest when the leading column decides most comparisons.
VIEWER_KEY = ("user_id", "game_id", "season_id")
SEASON_KEY = ("season_id", "game_id")
EVENT_TIME = "timestamp_utc"

# Values of message_type_id. A deal starts a prediction round, a selection picks a card from the
# hand, and any outcome ends the round.
DEAL = 0
SELECTION = 1
SUCCESS = 2
FAILURE = 3
OUTCOMES = (2, 3, 4, 5, 6)


@dataclass(frozen=True)
class ForeignKey:
    """A reference to the primary key of `parent`, using the same column names.

    Null key values are not validated.
    """

    parent: Table
    fault: str

    @property
    def columns(self) -> tuple[str, ...]:
        return self.parent.key


@dataclass(frozen=True)
class Table:
    """A table definition.

    `columns` maps column names to SQL types, in CSV field order. `partition_by` maps partition
    column names to SQL expressions that return a non-null number or date. `sorted_by` sets the sort
    order of each write within and across a partition's files. Later changes preserve these sorted
    runs.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_by: Mapping[str, str] = field(default_factory=dict)
    sorted_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def value_columns(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.columns if name not in self.key]

    def pick(self, *names: str) -> dict[str, str]:
        """Return the given columns and their SQL types, for reuse in another table definition."""
        return {name: self.columns[name] for name in names}


UNDATED_WEEK = "0001-01-01"


def partition_by_date_week(date_expr: str) -> dict[str, str]:
    """Return a weekly partition spec keyed by Monday's date, with a sentinel for null dates."""
    return {"week": f"coalesce(trunc({date_expr}, 'week'), DATE '{UNDATED_WEEK}')"}


def partition_by_timestamp_week(timestamp_expr: str) -> dict[str, str]:
    """Return a partition spec with one partition per UTC week, keyed by Monday's date."""
    return partition_by_date_week(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_expr}) / 86400) AS int))"
    )


# One partition per season. Rows with a null season_id go to a sentinel partition that sorts last.
PARTITION_BY_SEASON = {"season": f"coalesce(season_id, {2**63 - 1})"}

GAMES = Table(
    "games",
    {"game_id": "bigint", "name": "string"},
    key=("game_id",),
    not_null=("game_id",),
    max_lengths={"name": 16},
)

GAME_SEASONS = Table(
    "game_seasons",
    {"season_id": "bigint", "name": "string", "game_id": "bigint"},
    key=SEASON_KEY,
    not_null=SEASON_KEY,
    max_lengths={"name": 13},
    foreign_keys=(ForeignKey(GAMES, "unknown_game"),),
)

CARDS = Table(
    "cards",
    {
        "card_id": "bigint",
        "game_id": "bigint",
        "game_name": "string",
        "season_id": "bigint",
        "season_name": "string",
        "card_index": "int",
        "card_level": "int",
        "card_type": "string",
        "match_end_card": "boolean",
    },
    key=("card_id",),
    not_null=("card_id",),
    max_lengths={"game_name": 16, "season_name": 13, "card_type": 36},
    foreign_keys=(ForeignKey(GAME_SEASONS, "unknown_season"),),
)

# The selected, failed and succeeded card IDs are deliberately not foreign keys, so that an event
# is retained even when the card it references arrives late in the catalogue.
EVENTS = Table(
    "viewer_events",
    {
        "event_id": "bigint",
        "user_id": "bigint",
        "message_type": "string",
        "message_type_id": "int",
        "timestamp_utc": "timestamp",
        "hand_shuffled_card_ids": "string",
        "match_end_card_ids": "string",
        "selected_card_id": "bigint",
        "failed_card_id": "bigint",
        "reason": "string",
        "active_card_failed_card_id_points": "int",
        "succeeded_card_id": "bigint",
        "active_card_id_succeeded_points": "int",
        "season_id": "bigint",
        "game_id": "bigint",
    },
    key=("event_id",),
    not_null=("event_id", "user_id"),
    max_lengths={
        "message_type": 19,
        "hand_shuffled_card_ids": 40,
        "match_end_card_ids": 20,
        "reason": 12,
    },
    foreign_keys=(ForeignKey(GAME_SEASONS, "unknown_season"),),
    partition_by=partition_by_timestamp_week(EVENT_TIME),
)

HANDS = Table(
    "card_hands",
    {
        "card_position": "bigint",
        "card_id": "bigint",
        "event_id": "bigint",
        "match_end_card": "boolean",
    },
    key=("card_position", "card_id", "event_id"),
    not_null=("card_position", "card_id", "event_id"),
    foreign_keys=(
        ForeignKey(CARDS, "unknown_card"),
        ForeignKey(EVENTS, "unknown_event"),
    ),
    sorted_by=("event_id",),
)

# Listed in dependency order: parent tables must be loaded before their children.
SEEDED_TABLES = (GAMES, GAME_SEASONS)
STAGED_TABLES = (CARDS, EVENTS, HANDS)
BASE_TABLES = (*SEEDED_TABLES, *STAGED_TABLES)

# Incoming data is typed but not validated. Rows sharing a receipt_id are replays of one receipt.
RECEIPT_COLUMNS = {"receipt_id": "bigint", "received_at": "timestamp"}
INCOMING_EVENTS = Table("incoming_events", {**RECEIPT_COLUMNS, **EVENTS.columns})
INCOMING_HANDS = Table("incoming_hands", {**HANDS.columns, "received_at": "timestamp"})

SESSIONS = Table(
    "viewing_sessions",
    {
        "season_id": "bigint",
        "game_id": "bigint",
        "user_id": "bigint",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "duration_s": "bigint",
    },
    key=("season_id", "game_id", "user_id", "session_start"),
    partition_by=PARTITION_BY_SEASON,
    sorted_by=("season_id", "game_id", "user_id", "session_start"),
)

CORRECTED_SESSIONS = Table(
    "viewing_sessions_corrected",
    {**SESSIONS.columns, "event_count": "bigint"},
    key=SESSIONS.key,
)

ROUNDS = Table(
    "prediction_rounds",
    {
        "user_id": "bigint",
        "game_id": "bigint",
        "season_id": "bigint",
        "start_event_id": "bigint",
        "end_event_id": "bigint",
        "last_redeal_event_id": "bigint",
        "round_start": "timestamp",
        "round_end": "timestamp",
        "duration_s": "bigint",
        "redeal_count": "bigint",
        "first_hand": "string",
        "first_special_hand": "string",
        "final_hand": "string",
        "final_special_hand": "string",
        "selected_card_id": "bigint",
        "outcome": "string",
    },
    partition_by=partition_by_timestamp_week("round_end"),
)
