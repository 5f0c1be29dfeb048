"""Build prediction rounds from deal, re-deal, selection and outcome events.

A deal's closing outcome is the outcome with the smallest id among those at or after the deal's
timestamp. Deals with the same closing outcome form one round, opened by the deal with the smallest
id. Timestamps therefore determine which events can belong to a round, and ids determine its bounds.

To avoid a range join between deals and later events, every event is tagged with its closing
outcome. For an event between a deal and its outcome, the candidate outcomes are a subset of the
deal's that still includes that outcome, so both get the same tag. A round is thus a run of equal
tags starting at the opening deal, and a single sort of each viewer's events finds all rounds.

Event ids must be unique, but do not have to increase with time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    struct,
    when,
)

from spectadeck.functions.events import all_not_null, has_type
from spectadeck.functions.time import seconds_between
from spectadeck.functions.totals import count_aggregate, max_aggregate, min_aggregate
from spectadeck.operators.slicing import IS_HOT_KEY, SLICE, SliceBoundaries
from spectadeck.operators.timeline import Timeline
from spectadeck.schema import DEAL, EVENT_TIME, OUTCOMES, SELECTION, VIEWER_KEY

_HAND_COLUMNS = ("hand_shuffled_card_ids", "match_end_card_ids")
_OPENS_UNPLAYED_ROUND = "event_id = opening.event_id AND selection_count = 0"


@dataclass(frozen=True)
class RoundRules:
    """Key columns, timestamp column and event type codes that define a round."""

    keys: tuple[str, ...] = VIEWER_KEY
    time: str = EVENT_TIME
    deal: int = DEAL
    selection: int = SELECTION
    outcomes: tuple[int, ...] = OUTCOMES

    def is_placed(self) -> Column:
        """Check that the timestamp and all key columns are non-null, as rounds require."""
        return all_not_null([*self.keys, self.time])

    def is_play(self) -> Column:
        """Check that an event is a deal, selection or outcome with non-null keys and timestamp."""
        return has_type(self.deal, self.selection, *self.outcomes) & self.is_placed()


STANDARD_RULES = RoundRules()


def prediction_rounds(
    events: DataFrame, rules: RoundRules = STANDARD_RULES
) -> DataFrame:
    """Build the published rounds table, with one row per round and selection.

    A round without selections gets one row with a null card. The final hand comes from the re-deal
    with the largest id, even if that hand is null, or from the opening deal if there is no re-deal.
    """
    is_selection = has_type(rules.selection)
    return (
        _add_round_stats(events, rules, deal_details=_HAND_COLUMNS)
        .where(is_selection | expr(_OPENS_UNPLAYED_ROUND))
        .select(
            *_round_columns(rules),
            *_hand_columns(),
            when(is_selection, col("selected_card_id")).alias("selected_card_id"),
            col("closing.message_type").alias("outcome"),
        )
    )


def round_facts(
    events: DataFrame, rules: RoundRules = STANDARD_RULES, with_hands: bool = False
) -> DataFrame:
    """Return one row per round, regardless of the number of selections.

    Includes the published bounds and re-deal columns, plus `outcome`, `outcome_type`,
    `selection_count` and `first_selection_at`. `with_hands` adds the first and final hands.
    """
    return (
        _add_round_stats(
            events, rules, deal_details=_HAND_COLUMNS if with_hands else ()
        )
        .where("event_id = opening.event_id")
        .select(
            *_round_columns(rules),
            col("closing.message_type").alias("outcome"),
            col("closing.message_type_id").alias("outcome_type"),
            "selection_count",
            "first_selection_at",
            *(_hand_columns() if with_hands else ()),
        )
    )


def get_final_deal_picks(
    events: DataFrame, rules: RoundRules = STANDARD_RULES
) -> DataFrame:
    """Return the `event_id` of each round's final deal and the round's distinct `picked_cards`."""
    is_selection = has_type(rules.selection)
    selected_card = when(is_selection, col("selected_card_id"))
    return (
        _add_round_stats(events, rules)
        .where(is_selection | expr(_OPENS_UNPLAYED_ROUND))
        .groupBy(coalesce("last_redeal.event_id", "opening.event_id").alias("event_id"))
        .agg(collect_set(selected_card).alias("picked_cards"))
    )


def match_next_outcome(
    events: DataFrame, rules: RoundRules = STANDARD_RULES
) -> DataFrame:
    """Return each deal with its closing outcome and wait time, or nulls if it has no outcome."""
    tagged = _tag_closing(events.where(has_type(rules.deal, *rules.outcomes)), rules)
    return tagged.rows.where(has_type(rules.deal)).select(
        "event_id",
        col("closing.event_id").alias("end_event_id"),
        col("closing.message_type").alias("outcome"),
        seconds_between(rules.time, f"closing.{rules.time}").alias("wait_s"),
    )


def event_round_tags(
    events: DataFrame, rules: RoundRules = STANDARD_RULES
) -> DataFrame:
    """Tag each event with its round's `start_event_id` and its role in that round."""
    is_in_round = coalesce(_is_in_round(rules), lit(False))
    role = (
        when(~is_in_round, "outside")
        .when(expr("event_id = opening.event_id"), "start")
        .when(expr("event_id = closing.event_id"), "end")
        .when(has_type(rules.deal), "redeal")
        .when(has_type(rules.selection), "selection")
        .otherwise("other")
    )
    return _tag_opening(_tag_closing(events, rules), rules).rows.select(
        "event_id",
        when(is_in_round, col("opening.event_id")).alias("start_event_id"),
        role.alias("event_role"),
    )


def _tag_closing(events: DataFrame, rules: RoundRules) -> Timeline:
    """Add `closing`: the outcome with the smallest id at or after each event's timestamp."""
    # For equal timestamps, sort outcomes last and by descending id, so that the outcome with
    # the smallest id is in every event's forward-looking window.
    tie_breakers = {
        "settles": coalesce(has_type(*rules.outcomes) & rules.is_placed(), lit(False)),
        "falling_id": bitwise_not("event_id"),
    }
    outcome = struct("event_id", rules.time, "message_type_id", "message_type")
    timeline = _split_at_round_boundaries(
        events.withColumns(tie_breakers), rules.keys, (rules.time, *tie_breakers)
    )
    # Recomputing the tie-breakers is cheaper than shuffling them.
    timeline = timeline.distributed().with_columns(**tie_breakers)
    tagged = timeline.onward(closing=min_aggregate(when(col("settles"), outcome)))
    return tagged.with_columns(closing=when(all_not_null([rules.time]), col("closing")))


def _split_at_round_boundaries(
    events: DataFrame, keys: tuple[str, ...], order_by: tuple[str, ...]
) -> Timeline:
    """Split hot keys at round boundaries, so no partial aggregates need merging across segments.

    An outcome is a safe boundary if no later outcome has a smaller id, because earlier events
    then do not depend on later ones.
    """
    quantile_boundaries = SliceBoundaries.at_quantiles(events, keys, order_by)
    if not quantile_boundaries:
        return Timeline(events, keys, order_by)
    round_boundaries = quantile_boundaries.at_low_points(
        events.where("settles"), "event_id"
    )
    segments = (
        round_boundaries.assign(events)
        .drop(IS_HOT_KEY)
        .withColumnRenamed(SLICE, "segment")
    )
    if round_boundaries.cut_count == quantile_boundaries.slice_count:
        return Timeline(segments, (*keys, "segment"), order_by)
    # Some slices contain no round boundary. Slice any oversized segments like other hot keys.
    return Timeline.of(segments, (*keys, "segment"), order_by).for_chaining()


def _tag_opening(
    timeline: Timeline, rules: RoundRules, deal_details: Sequence[str] = ()
) -> Timeline:
    """Add `opening`: the deal with the smallest id among those with the same `closing`."""
    is_closed_deal = has_type(rules.deal) & all_not_null(["closing"])
    return timeline.with_columns(
        end_event_id=col("closing.event_id"),
        deal=when(is_closed_deal, struct("event_id", rules.time, *deal_details)),
    ).per_run("end_event_id", opening=min_aggregate("deal"))


def _add_round_stats(
    events: DataFrame, rules: RoundRules, deal_details: Sequence[str] = ()
) -> DataFrame:
    """Return the deals and selections that belong to a round, with round-level aggregates."""
    deals_and_selections = _tag_closing(events.where(rules.is_play()), rules).where(
        "NOT settles"
    )
    round_events = _tag_opening(deals_and_selections, rules, deal_details).where(
        _is_in_round(rules)
    )

    is_redeal = expr("deal.event_id != opening.event_id")
    is_selection = has_type(rules.selection)
    return round_events.per_run(
        "end_event_id",
        redeal_count=count_aggregate(is_redeal),
        last_redeal=max_aggregate(when(is_redeal, col("deal"))),
        selection_count=count_aggregate(is_selection),
        first_selection_at=min_aggregate(when(is_selection, col(rules.time))),
    ).rows


def _is_in_round(rules: RoundRules) -> Column:
    return expr(f"`{rules.time}` >= opening.`{rules.time}`")


def _round_columns(rules: RoundRules) -> list[Column | str]:
    start = f"opening.{rules.time}"
    end = f"closing.{rules.time}"
    return [
        *rules.keys,
        col("opening.event_id").alias("start_event_id"),
        "end_event_id",
        col("last_redeal.event_id").alias("last_redeal_event_id"),
        col(start).alias("round_start"),
        col(end).alias("round_end"),
        seconds_between(start, end).alias("duration_s"),
        "redeal_count",
    ]


def _hand_columns() -> list[Column]:
    deals_by_prefix = {"first": "opening", "final": "coalesce(last_redeal, opening)"}
    return [
        expr(f"{deal}.{source_column} AS {prefix}_{hand}")
        for prefix, deal in deals_by_prefix.items()
        for hand, source_column in zip(("hand", "special_hand"), _HAND_COLUMNS)
    ]
