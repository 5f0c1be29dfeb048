"""Incremental warehouse updates: load new files and refresh the affected downstream tables."""

from __future__ import annotations

from functools import partial

from spectadeck.plans.loading import load_new_files
from spectadeck.plans.publishing import (
    ROUNDS_MODEL,
    SESSIONS_MODEL,
    copy_table,
    publish_round_durations,
    refresh,
)
from spectadeck.schema import EVENTS, HANDS, ROUNDS
from spectadeck.session import run_concurrently
from spectadeck.sources.stage import Stage
from spectadeck.sources.warehouse import Warehouse


def update_warehouse(stage: Stage, warehouse: Warehouse, staging: Warehouse) -> None:
    """Load new event and hand files, refresh sessions and rounds, and publish the view and copy.

    Each step derives its pending work from table state, so a restart after an interruption at any
    point produces the same result, and a run with no new data leaves all tables unchanged.
    """
    for table in (EVENTS, HANDS):
        load_new_files(stage, warehouse, table)
    refresh_steps = (
        partial(refresh, warehouse, model) for model in (SESSIONS_MODEL, ROUNDS_MODEL)
    )
    run_concurrently(warehouse.spark, refresh_steps)
    publish_round_durations(warehouse)
    copy_table(ROUNDS, warehouse, staging)
