"""Named queries that run the reports against a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spectadeck.operators.joins import union_all
from spectadeck.reports import audience, cards, gameplay, sketches, viewers, watch_time
from spectadeck.schema import CARDS, EVENTS, HANDS
from spectadeck.sources.dataset import (
    read_events,
    read_table,
    read_tables,
    create_scratch_warehouse,
)


def daily_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watch time, session counts and viewer counts per game and day."""
    return watch_time.daily_watch_time(read_events(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak session concurrency per game and day, and when it was reached."""
    return watch_time.peak_concurrent_sessions(read_events(spark, data_dir))


def viewer_net_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer's watch time, counting time in overlapping sessions once."""
    return watch_time.viewer_net_watch_time(read_events(spark, data_dir))


def session_gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts and watch time per game across inactivity timeouts."""
    return watch_time.session_gap_sensitivity(read_events(spark, data_dir))


def session_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare watch time between published and corrected sessions, per season and game."""
    return watch_time.session_mode_comparison(read_events(spark, data_dir))


def rounds_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rounds, wins and re-deals in each session."""
    return gameplay.rounds_per_session(read_events(spark, data_dir))


def abandoned_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that ended with a deal still awaiting an outcome."""
    return gameplay.abandoned_rounds(read_events(spark, data_dir))


def round_outcome_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up rounds by game, season and outcome, with subtotals and a grand total."""
    return gameplay.round_outcome_rollup(read_events(spark, data_dir))


def redeal_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the round success rate per game and re-deal count."""
    return gameplay.redeal_success_rates(read_events(spark, data_dir))


def time_to_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and 90th percentile of the time taken to select a card."""
    return gameplay.time_to_selection(read_events(spark, data_dir))


def event_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-session event type transition counts and probabilities per game."""
    return gameplay.event_type_transitions(read_events(spark, data_dir))


def outcome_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcome events per game, week and reason."""
    return gameplay.outcome_reasons(read_events(spark, data_dir))


def card_pick_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate at which each card is picked when offered."""
    return cards.card_pick_rates(*read_tables(spark, data_dir, EVENTS, HANDS))


def hand_position_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how pick rate varies with a card's position in the hand."""
    return cards.hand_position_bias(*read_tables(spark, data_dir, EVENTS, HANDS))


def card_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction success rate and points awarded for each card."""
    return cards.card_success_rates(*read_tables(spark, data_dir, EVENTS, CARDS))


def frequent_card_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of cards dealt together."""
    return cards.frequent_card_sets(read_table(spark, data_dir, HANDS))


def season_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 viewers by points per season and game."""
    return viewers.season_leaderboard(read_events(spark, data_dir))


def running_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer's cumulative season points after every win."""
    return viewers.running_points(read_events(spark, data_dir))


def winning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer's longest and current streaks of correct predictions."""
    return viewers.winning_streaks(read_events(spark, data_dir))


def burst_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find viewers who sent at least 30 events within a minute."""
    return viewers.burst_viewers(read_events(spark, data_dir))


def viewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per viewer."""
    return viewers.viewer_profiles(read_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-by-week viewer retention per game and weekly cohort."""
    return audience.retention_cohorts(read_events(spark, data_dir))


def rolling_active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, 7-day and 28-day active viewer counts per game."""
    return audience.rolling_active_viewers(read_events(spark, data_dir))


def season_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the viewers shared by each pair of game seasons."""
    return audience.season_audience_overlap(read_events(spark, data_dir))


def viewer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the viewer funnel: first deal, first selection, first win and a later return."""
    return audience.viewer_funnel(read_events(spark, data_dir))


def approx_unique_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewers per game by day, week and all time from stored daily sketches."""
    warehouse = create_scratch_warehouse(spark)
    daily_sketches = sketches.daily_viewer_sketches(read_events(spark, data_dir))
    warehouse.replace(sketches.DAILY_SKETCHES, daily_sketches)
    return sketches.unique_viewers_by_period(warehouse.read(sketches.DAILY_SKETCHES))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of session and round durations per game."""
    return sketches.duration_quantiles(read_events(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate heavy hitters with a share of at least 0.5%: viewers in events, cards in hands."""
    return union_all(
        sketches.find_heavy_hitters(
            read_table(spark, data_dir, table), key_col
        ).selectExpr(f"'{key_kind}' AS key_kind", "*")
        for key_kind, table, key_col in (
            ("viewer", EVENTS, "user_id"),
            ("card", HANDS, "card_id"),
        )
    )
