"""Tests fitted values against their defining equations and predictions against held-out events."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from spectadeck.definitions import get_sql_definition
from spectadeck.learning import queries
from spectadeck.learning.automation import detect_automated_viewers
from spectadeck.learning.segments import FEATURES
from spectadeck.learning.session_gap import learn_session_gap
from spectadeck.learning.solver import minimize
from spectadeck.operators.components import connected_components
from spectadeck.schema import EVENTS, HANDS
from tests.helpers import (
    assert_same_rows,
    make_event,
    make_df,
    run_sql,
    collect_sorted,
    write_dataset,
)

TRIALS_SQL = """
    SELECT event_id, user_id, timestamp_utc, message_type_id = 2 AS succeeded,
           if(succeeded, succeeded_card_id, failed_card_id) AS card_id
    FROM viewer_events WHERE message_type_id IN (2, 3) AND card_id IS NOT NULL
"""
PICKS_SQL = """
    SELECT DISTINCT user_id, card_id, timestamp_utc >= '2025-04-07' AS is_later
    FROM viewer_events JOIN cards ON card_id = selected_card_id
    WHERE message_type_id = 1 AND timestamp_utc IS NOT NULL
"""


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def write_dataset_with_events(data_dir: str, events_sql: str, folder: Path) -> str:
    """Write a dataset with the cards from `data_dir` and the events returned by `events_sql`."""
    sql_by_table = {"viewer_events": events_sql, "cards": "FROM cards"}
    rows = {
        name: run_sql(data_dir, sql).to_pylist() for name, sql in sql_by_table.items()
    }
    return write_dataset(folder, rows)


def log_loss(y_true: pd.Series, y_prob: pd.Series) -> float:
    return -np.log(np.where(y_true, y_prob, 1 - y_prob)).mean()


def roc_auc(y_true: pd.Series, y_score: pd.Series) -> float:
    return (y_score.rank()[y_true].mean() - (y_true.sum() + 1) / 2) / (~y_true).sum()


def test_connected_components_handles_long_chains(spark):
    nodes = Random(2).sample(range(300), 300)
    chains = [nodes[:200], nodes[200:]]
    edges = [{"a": a, "b": b} for chain in chains for a, b in zip(chain, chain[1:])]
    components = connected_components(
        spark.createDataFrame(pa.Table.from_pylist(edges))
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert collect_sorted(components) == sorted(expected)


def test_solver_converges_with_poor_curvature_estimate(spark):
    cards = spark.range(4).selectExpr("id AS card_id", "0.2D + id AS curvature")
    solution = minimize(
        cards, lambda values: values.selectExpr("card_id", "value - card_id AS slope")
    )
    assert collect_sorted(solution) == [
        (card, pytest.approx(card, abs=1e-8)) for card in range(4)
    ]


def test_skill_ratings_match_ridge_regression_solution(spark, awkward_dir):
    trials = run_sql(awkward_dir, TRIALS_SQL).to_pandas()
    design = pd.get_dummies(
        trials[["user_id", "card_id"]].astype(str), prefix=["viewer", "card"]
    )
    x = design.to_numpy(float)
    y = trials.succeeded.to_numpy(float)
    effects = np.linalg.solve(x.T @ x + 10 * np.eye(x.shape[1]), x.T @ (y - y.mean()))

    rows = collect_sorted(queries.viewer_skill_ratings(spark, awkward_dir))
    assert {f"{entity}_{entity_id}": rest for entity, entity_id, *rest in rows} == {
        name: [
            x[:, index].sum(),
            x[:, index] @ y,
            pytest.approx(1 + effects[index], abs=1e-8),
        ]
        for index, name in enumerate(design.columns)
    }


def test_card_strengths_maximize_likelihood(spark, awkward_dir):
    offers = run_sql(awkward_dir, get_sql_definition("round_offers")).to_pandas()
    pairwise_wins = Counter(
        (winner, loser)
        for _, hand in offers.groupby("event_id")
        for winner in set(hand.card_id[hand.is_picked])
        for loser in set(hand.card_id[~hand.is_picked])
    )
    rows = collect_sorted(queries.card_preference_strength(spark, awkward_dir))
    strengths = {card: strength for card, _, _, strength in rows}

    assert set(strengths) == {card for pair in pairwise_wins for card in pair}
    for card, wins, losses, card_strength in rows:
        assert wins == sum(
            count for (winner, _), count in pairwise_wins.items() if winner == card
        )
        assert losses == sum(
            count for (_, loser), count in pairwise_wins.items() if loser == card
        )
        # At the maximum likelihood, expected wins equal observed wins, including pseudo-counts.
        expected_wins = 20 * card_strength / (card_strength + 1) + sum(
            count * card_strength / (strengths[a] + strengths[b])
            for (a, b), count in pairwise_wins.items()
            if card in (a, b)
        )
        assert expected_wins == pytest.approx(wins + 10, abs=1e-6)


def test_success_predictions_beat_per_card_rate_baseline(spark, large_dir):
    trials = run_sql(large_dir, TRIALS_SQL).to_pandas()
    train_outcomes = (
        trials[trials.timestamp_utc < "2025-04-07"].groupby("card_id").succeeded
    )
    scored = queries.predict_card_success(spark, large_dir).toPandas()
    baseline = scored.card_id.map(
        (train_outcomes.sum() + 1) / (train_outcomes.size() + 2)
    ).fillna(0.5)

    assert sorted(scored.event_id) == sorted(
        trials.event_id[trials.timestamp_utc >= "2025-04-07"]
    )
    assert scored.probability.between(0, 1, inclusive="neither").all()
    assert log_loss(scored.succeeded, scored.probability) < log_loss(
        scored.succeeded, baseline
    )


def test_success_predictions_have_no_label_leakage(spark, awkward_dir, tmp_path):
    flipped_labels_sql = """
        SELECT * EXCLUDE (flip) REPLACE (
            if(flip, 5 - message_type_id, message_type_id) AS message_type_id,
            if(flip, failed_card_id, succeeded_card_id) AS succeeded_card_id,
            if(flip, succeeded_card_id, failed_card_id) AS failed_card_id
        )
        FROM (
            SELECT *, timestamp_utc >= '2025-04-07' AND message_type_id IN (2, 3) AS flip
            FROM viewer_events
        )
    """
    datasets = awkward_dir, write_dataset_with_events(
        awkward_dir, flipped_labels_sql, tmp_path
    )
    assert_same_rows(
        *(queries.predict_card_success(spark, d).drop("succeeded") for d in datasets)
    )


def test_churn_auc_is_no_worse_than_idle_days_baseline(spark, large_dir):
    expected_sql = """
        SELECT user_id,
               min(DATE '2025-03-31' - utc_date) FILTER (utc_date < '2025-03-31')::INT AS idle_days,
               NOT bool_or(utc_date BETWEEN '2025-03-31' AND '2025-04-27') AS churned
        FROM (SELECT *, timestamp_utc::DATE AS utc_date FROM viewer_events)
        GROUP BY user_id HAVING idle_days IS NOT NULL
    """
    result = queries.predict_viewer_churn(spark, large_dir).toArrow()
    assert_same_rows(
        result.drop_columns("churn_probability"), run_sql(large_dir, expected_sql)
    )
    scored = result.to_pandas()
    model_auc = roc_auc(scored.churned, scored.churn_probability)
    assert model_auc >= roc_auc(scored.churned, scored.idle_days)


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    picks = run_sql(large_dir, PICKS_SQL).to_pandas()
    train = picks[~picks.is_later]
    holdout = picks[picks.is_later]
    picks_by_viewer = train.groupby("user_id").card_id.agg(set)
    popular = (
        train.groupby("card_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline = {
        (viewer, card)
        for viewer, viewer_picks in picks_by_viewer.items()
        for card in [
            card
            for card in popular[: len(viewer_picks) + 5]
            if card not in viewer_picks
        ][:5]
    }
    rows = collect_sorted(queries.recommend_cards(spark, large_dir))
    recommended = {(viewer, card) for viewer, _, card in rows}
    relevant = set(zip(holdout.user_id, holdout.card_id))

    assert [row[:2] for row in rows] == [
        (v, rank) for v in picks_by_viewer.index for rank in range(1, 6)
    ]
    assert len(recommended) == len(rows)
    assert all(
        card in popular and card not in picks_by_viewer[viewer]
        for viewer, card in recommended
    )
    assert len(recommended & relevant) > len(baseline & relevant)


def test_recommendation_count_is_capped_by_unpicked_cards(spark, awkward_dir):
    train = run_sql(awkward_dir, PICKS_SQL).to_pandas().query("not is_later")
    expected_counts = (train.card_id.nunique() - train.groupby("user_id").size()).clip(
        upper=5
    )
    actual_counts = Counter(
        viewer
        for viewer, _, _ in collect_sorted(queries.recommend_cards(spark, awkward_dir))
    )
    assert expected_counts.min() < 5
    assert actual_counts == Counter(expected_counts.to_dict())


def test_segments_converge_and_beat_activity_quartiles(spark, large_dir):
    viewers = queries.viewer_segments(spark, large_dir).toPandas()
    viewers = viewers.sort_values(["activity", "user_id"])
    features = viewers[list(FEATURES)]
    points = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(viewers.segment).mean().to_numpy()
    nearest = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(
        axis=1
    ) + 1
    assert list(viewers.groupby("segment").user_id.min().sort_values().index) == [
        1,
        2,
        3,
        4,
    ]
    assert (nearest == viewers.segment).mean() >= 0.99
    assert compute_inertia(viewers.segment) < compute_inertia(
        np.arange(len(viewers)) * 4 // len(viewers)
    )


def test_segment_features_exclude_events_with_null_timestamps(spark, awkward_dir):
    features_sql = """
        SELECT user_id, ln(count(*)) AS activity,
               ln(count(*) / count(DISTINCT timestamp_utc::DATE)) AS intensity,
               count(*) FILTER (message_type_id = 0) / count(*) AS deal_share,
               count(*) FILTER (message_type_id = 1) / count(*) AS selection_share
        FROM viewer_events WHERE timestamp_utc IS NOT NULL GROUP BY user_id
    """
    segmented = queries.viewer_segments(spark, awkward_dir)
    assert_same_rows(segmented.drop("segment"), run_sql(awkward_dir, features_sql))


@pytest.mark.parametrize(
    ("event_counts", "expected"),
    [([1, 1], [1, 1]), ([1] * 20 + [5, 20, 90], [1] * 20 + [2, 3, 4])],
    ids=["all alike", "three starting groups alike"],
)
def test_segments_handle_viewers_with_identical_features(
    spark, tmp_path, event_counts, expected
):
    events = [
        make_event(viewer * 100 + index, index, user_id=viewer)
        for viewer, count in enumerate(event_counts)
        for index in range(count)
    ]
    segmented = queries.viewer_segments(
        spark, write_dataset(tmp_path, {EVENTS.name: events})
    )
    assert collect_sorted(segmented, "user_id", "segment") == list(enumerate(expected))


def test_forecast_is_no_worse_than_seasonal_naive_baseline(spark, large_dir):
    daily_viewers_sql = """
        SELECT game_id, timestamp_utc::DATE, count(DISTINCT user_id) FROM viewer_events GROUP BY ALL
    """
    viewer_counts = {
        (game, day): count
        for game, day, count in collect_sorted(run_sql(large_dir, daily_viewers_sql))
    }
    forecast = queries.forecast_daily_audience(spark, large_dir).toPandas()

    assert set(forecast.groupby("game_id").forecast_date.nunique()) == {14}
    for game, day, actual, baseline, _ in forecast.itertuples(index=False):
        assert actual == viewer_counts.get((game, day), 0)
        assert baseline == viewer_counts.get(
            (game, day.replace(day=7 + day.weekday())), 0
        )
    errors = (
        forecast[["forecast_viewers", "baseline_viewers"]]
        .sub(forecast.actual_viewers, axis=0)
        .abs()
    )
    assert errors.forecast_viewers.sum() <= errors.baseline_viewers.sum()


@pytest.mark.parametrize(
    ("query", "cutoff", "outcomes"),
    [
        (queries.predict_viewer_churn, datetime(2025, 3, 31, tzinfo=UTC), ["churned"]),
        (queries.recommend_cards, datetime(2025, 4, 7, tzinfo=UTC), []),
        (
            queries.forecast_daily_audience,
            datetime(2025, 4, 14, tzinfo=UTC),
            ["actual_viewers"],
        ),
    ],
    ids=["churn", "recommendations", "forecast"],
)
def test_predictions_ignore_events_after_cutoff(
    spark, awkward_dir, tmp_path, query, cutoff, outcomes
):
    pre_cutoff_sql = f"FROM viewer_events WHERE timestamp_utc < '{cutoff}'"
    datasets = awkward_dir, write_dataset_with_events(
        awkward_dir, pre_cutoff_sql, tmp_path
    )
    assert_same_rows(*(query(spark, data_dir).drop(*outcomes) for data_dir in datasets))


def test_flags_bots_and_shared_accounts_but_not_humans(spark):
    # Synthetic accounts: a human, a bot that picks slot 1 immediately, and a login active all day.
    rng = Random(4)
    behaviors = {
        1: lambda n: (n * 90, rng.lognormvariate(1.5, 0.6), rng.randint(1, 4)),
        2: lambda n: (n * 90, 0.6, 1),
        3: lambda n: (n * 2000, rng.lognormvariate(1.5, 0.6), rng.randint(1, 4)),
    }
    events = [make_event(-1, None, user_id=4)]
    hands = []
    for viewer, behavior in behaviors.items():
        for dealt_at, reaction_s, slot in map(behavior, range(40)):
            deal_id = len(events)
            pick = make_event(
                deal_id + 1,
                dealt_at + reaction_s,
                1,
                user_id=viewer,
                selected_card_id=slot,
            )
            events += [make_event(deal_id, dealt_at, user_id=viewer), pick]
            hands += [
                {"event_id": deal_id, "card_position": n, "card_id": n}
                for n in range(1, 5)
            ]

    scores = detect_automated_viewers(
        make_df(spark, EVENTS, events), make_df(spark, HANDS, hands)
    )
    assert collect_sorted(scores, "user_id", "needs_review", "reasons") == [
        (1, False, ""),
        (2, True, "too_fast,too_regular,same_slot"),
        (3, True, "round_the_clock"),
        (4, False, ""),
    ]


def test_learned_threshold_separates_intra_and_inter_session_gaps(spark):
    rng = Random(6)
    gap_ranges = {
        1: ((2, 60), (600, 9000)),
        2: ((200, 5000), (50_000, 900_000)),
        3: ((5, 5), (5, 5)),
    }
    events = []
    for game, (intra_session, inter_session) in gap_ranges.items():
        elapsed_s = 0
        for index in range(401):
            events.append(make_event(len(events), elapsed_s, game_id=game))
            elapsed_s += rng.randint(
                *(inter_session if index % 10 == 0 else intra_session)
            )
    events += [make_event(-second, second, game_id=4) for second in (1, 11, 9011)]

    thresholds = learn_session_gap(make_df(spark, EVENTS, events))
    fast, slow, constant, sparse = collect_sorted(
        thresholds, "game_id", "breaks", "threshold_s"
    )
    assert fast[:2] == (1, 40) and 60 < fast[2] <= 600
    assert slow[:2] == (2, 40) and 5000 < slow[2] <= 50_000
    assert constant == (3, None, None)
    assert sparse[:2] == (4, 1) and 10 < sparse[2] <= 9000
