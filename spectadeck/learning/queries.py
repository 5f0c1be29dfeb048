"""Named queries that run the models on a dataset. Data from a cutoff on is held out for testing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spectadeck.functions.time import utc_midnight
from spectadeck.learning import (
    automation,
    card_success,
    churn,
    co_viewing,
    forecast,
    ratings,
    recommendations,
    segments,
    session_gap,
)
from spectadeck.schema import CARDS, EVENT_TIME, EVENTS, HANDS
from spectadeck.sources.dataset import (
    read_events,
    read_tables,
    create_scratch_warehouse,
)
from spectadeck.sources.scratch import ScratchDir, saved


def co_viewing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of viewers who watch the same broadcasts."""
    return co_viewing.find_co_viewing_groups(read_events(spark, data_dir))


def card_preference_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate viewer preference for each card, controlling for the other cards offered."""
    return ratings.card_preference_strength(
        *read_tables(spark, data_dir, EVENTS, HANDS)
    )


def viewer_skill_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit viewer skill and card ease ratings."""
    return ratings.viewer_skill_ratings(read_events(spark, data_dir))


def predict_card_success(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 4, 7)
) -> DataFrame:
    """Train on trials before `cutoff` and predict the success probability of each later trial."""
    events, cards = read_tables(spark, data_dir, EVENTS, CARDS)
    warehouse = create_scratch_warehouse(spark)
    card_success.train(events, cards, cutoff, warehouse)
    holdout = ratings.extract_card_trials(
        events.where(col(EVENT_TIME) >= utc_midnight(cutoff))
    )
    trials = holdout.select("event_id", "user_id", "card_id", "succeeded")
    return card_success.score(trials, warehouse)


def predict_viewer_churn(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 31)
) -> DataFrame:
    """Return each viewer's churn probability and actual label for the four weeks from `cutoff`."""
    scratch = ScratchDir(spark)
    activity = scratch.save(
        churn.aggregate_daily_activity(read_events(spark, data_dir))
    )
    model_path = str(scratch / "churn_model")
    churn.train(activity, cutoff, model_path)
    return churn.score(activity, cutoff, model_path)


def recommend_cards(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 4, 7)
) -> DataFrame:
    """Recommend five cards to each viewer that they had not picked before `cutoff`."""
    events, cards = read_tables(spark, data_dir, EVENTS, CARDS)
    warehouse = create_scratch_warehouse(spark)
    recommendations.publish_recommendations(events, cards, cutoff, warehouse)
    return warehouse.read(recommendations.RECOMMENDATIONS)


def viewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer's features and their assignment to one of four play-style segments."""
    viewers = saved(segments.build_viewer_features(read_events(spark, data_dir)))
    warehouse = create_scratch_warehouse(spark)
    segments.train(viewers, warehouse)
    return segments.assign(viewers, warehouse)


def forecast_daily_audience(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 4, 14)
) -> DataFrame:
    """Return daily forecast, baseline and actual viewers by game for two weeks from `first_day`."""
    daily_viewers = saved(forecast.count_daily_viewers(read_events(spark, data_dir)))
    return forecast.backtest(daily_viewers, first_day)


def detect_automated_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for scripted play and account sharing."""
    return automation.detect_automated_viewers(
        *read_tables(spark, data_dir, EVENTS, HANDS)
    )


def learn_session_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the session inactivity threshold for each game."""
    return session_gap.learn_session_gap(read_events(spark, data_dir))
