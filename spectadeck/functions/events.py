"""Predicates and derived values over the columns of the event log."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from spectadeck.schema import FAILURE, SELECTION, SUCCESS


def has_type(*type_ids: int) -> Column:
    """Return whether the event's type is in `type_ids`, or null if the type is null."""
    return expr(
        f"message_type_id IN ({', '.join(str(int(type_id)) for type_id in type_ids)})"
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all `columns` are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true")


def played_card() -> Column:
    """Return the card id of a selection, success or failure event, or null for other events."""
    return (
        when(has_type(SELECTION), col("selected_card_id"))
        .when(has_type(SUCCESS), col("succeeded_card_id"))
        .when(has_type(FAILURE), col("failed_card_id"))
    )


def points_won() -> Column:
    """Return the points earned by a success event, or 0 for other events."""
    return _points_for_event_type(SUCCESS, "active_card_id_succeeded_points")


def points_missed() -> Column:
    """Return the points forfeited by a failure event, or 0 for other events."""
    return _points_for_event_type(FAILURE, "active_card_failed_card_id_points")


def _points_for_event_type(type_id: int, column: str) -> Column:
    return coalesce(when(has_type(type_id), col(column)), lit(0)).cast("bigint")
