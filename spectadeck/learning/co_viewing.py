"""Infer co-viewing groups from prediction outcomes that share a game and exact timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from spectadeck.functions.events import all_not_null, has_type
from spectadeck.operators.components import connected_components
from spectadeck.operators.joins import join_null_safe
from spectadeck.schema import EVENT_TIME, OUTCOMES

_CO_VIEWING_KEY = (EVENT_TIME, "game_id")


def find_co_viewing_groups(events: DataFrame) -> DataFrame:
    """Return each viewer's `group_id` (the group's minimum `user_id`) and `group_size`."""
    outcomes = events.where(has_type(*OUTCOMES) & all_not_null(_CO_VIEWING_KEY))
    # Linking viewers to one anchor per key gives the same connected components as all-pairs edges.
    anchors = (
        outcomes.groupBy(*_CO_VIEWING_KEY)
        .agg(F.min("user_id").alias("anchor"), F.max("user_id").alias("last_viewer"))
        .where("anchor < last_viewer")
    )
    edges = join_null_safe(outcomes, anchors, _CO_VIEWING_KEY).select(
        "user_id", "anchor"
    )
    non_root_members = connected_components(edges).toDF("user_id", "group_id")
    sizes = non_root_members.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    members = (
        events.select("user_id")
        .distinct()
        .join(non_root_members, "user_id", "left")
        .withColumn("group_id", coalesce("group_id", "user_id"))
    )
    return join_null_safe(members, sizes, ["group_id"], "left").fillna(
        1, subset=["group_size"]
    )
