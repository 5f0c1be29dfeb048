"""Segment viewers by play style using k-means on four standardized features.

Centroids are initialized from activity quantiles rather than at random, which MLlib's k-means
does not support. This makes the segments deterministic and guarantees a fit no worse than the
initial quantile split.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    log,
)

from spectadeck.functions.events import all_not_null, has_type
from spectadeck.functions.time import utc_date
from spectadeck.functions.totals import count_aggregate
from spectadeck.operators.timeline import Timeline
from spectadeck.schema import DEAL, EVENT_TIME, SELECTION, Table
from spectadeck.sources.warehouse import Warehouse

FEATURES = ("activity", "intensity", "deal_share", "selection_share")

# Viewers are assigned to the nearest `centre`; `mean` is the average of the assigned viewers.
SEGMENT_MODEL = Table(
    "viewer_segment_model",
    {
        "segment": "int",
        "centre": "array<double>",
        "mean": "array<double>",
        "feature_means": "array<double>",
        "feature_scales": "array<double>",
    },
    key=("segment",),
)

# Stop when at most this fraction of viewers would be reassigned. Convergence is guaranteed because
# every iteration that reassigns a viewer lowers the sum of squared distances.
CONVERGENCE_THRESHOLD = 0.005

Centroids = Sequence[Sequence[float]]

_FEATURE_VECTOR_SQL = f"array({', '.join(f'z_{name}' for name in FEATURES)})"
_MEAN_VECTOR_SQL = f"array({', '.join(f'avg(z_{name})' for name in FEATURES)}) AS mean"


@dataclass(frozen=True)
class _FeatureScaler:
    """Standardize features as (value - mean) * scale. Constant features have scale 0."""

    means: list[float]
    scales: list[float]

    @classmethod
    def fit(cls, viewers: DataFrame) -> _FeatureScaler:
        scales = (
            f"if(min({name}) < max({name}), 1 / stddev_pop({name}), 0)"
            for name in FEATURES
        )
        return cls(
            *viewers.agg(array(*map(avg, FEATURES)), array(*map(expr, scales))).first()
        )

    def apply(self, viewers: DataFrame) -> DataFrame:
        stats = zip(FEATURES, self.means, self.scales)
        scaled = (
            f"({name} - {mean!r}D) * {scale!r}D AS z_{name}"
            for name, mean, scale in stats
        )
        return viewers.selectExpr("*", *scaled)


def build_viewer_features(events: DataFrame) -> DataFrame:
    """Compute per-viewer log event count, log events per active day, and deal/selection shares."""
    return (
        events.where(all_not_null([EVENT_TIME]))
        .groupBy("user_id")
        .agg(
            log(count("*")).alias("activity"),
            log(count("*") / count_distinct(utc_date(EVENT_TIME))).alias("intensity"),
            (count_if(has_type(DEAL)) / count("*")).alias("deal_share"),
            (count_if(has_type(SELECTION)) / count("*")).alias("selection_share"),
        )
    )


def train(viewers: DataFrame, warehouse: Warehouse, num_segments: int = 4) -> None:
    """Cluster the output of `build_viewer_features`, and store the scaler and the segments.

    Each iteration runs one aggregation over `viewers`, so save or cache it first. Segments are
    numbered in order of their minimum `user_id`.
    """
    viewer_count = viewers.count()
    if not viewer_count:
        warehouse.reset(SEGMENT_MODEL)
        return
    scaler = _FeatureScaler.fit(viewers)
    points = scaler.apply(viewers)

    centroids = _init_centroids_by_activity(points, viewer_count, num_segments)
    clusters = _assign_and_summarize_clusters(points, centroids, centroids)
    while True:
        new_centroids = _update_centroids(points, centroids, clusters)
        new_clusters = _assign_and_summarize_clusters(points, new_centroids, centroids)
        num_reassigned = sum(cluster.newcomers for cluster in new_clusters)
        if num_reassigned <= CONVERGENCE_THRESHOLD * viewer_count and len(
            new_clusters
        ) == len(clusters):
            break
        centroids, clusters = new_centroids, new_clusters

    model = [
        {
            "segment": segment_id,
            "centre": centroids[cluster.nearest],
            "mean": cluster.mean,
            "feature_means": scaler.means,
            "feature_scales": scaler.scales,
        }
        for segment_id, cluster in enumerate(
            sorted(clusters, key=lambda c: c.first_viewer), start=1
        )
    ]
    warehouse.replace(
        SEGMENT_MODEL, warehouse.spark.createDataFrame(pa.Table.from_pylist(model))
    )


def assign(viewers: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Assign each viewer a `segment` using the stored model."""
    model = sorted(warehouse.read(SEGMENT_MODEL).collect(), key=lambda row: row.segment)
    if not model:
        return viewers.withColumn("segment", lit(None).cast("int"))
    points = _FeatureScaler(model[0].feature_means, model[0].feature_scales).apply(
        viewers
    )
    nearest_sql = _nearest_centroid_sql([row.centre for row in model])
    return points.selectExpr(*viewers.columns, f"{nearest_sql} + 1 AS segment")


def _init_centroids_by_activity(
    points: DataFrame, viewer_count: int, num_segments: int
) -> Centroids:
    with_constant_key = points.withColumn("everyone", lit(True))
    ranked = Timeline.of(
        with_constant_key, ["everyone"], ["activity", "user_id"]
    ).before(rank=count_aggregate())
    buckets = ranked.rows.groupBy(
        expr(f"rank * {num_segments} div {viewer_count}").alias("part")
    )
    return [
        bucket.mean for bucket in sorted(buckets.agg(expr(_MEAN_VECTOR_SQL)).collect())
    ]


def _assign_and_summarize_clusters(
    points: DataFrame, centroids: Centroids, prev_centroids: Centroids
) -> list[Row]:
    """Return one summary row per non-empty cluster, with its count of newly assigned viewers."""
    return (
        points.withColumn("nearest", expr(_nearest_centroid_sql(centroids)))
        .groupBy("nearest")
        .agg(
            expr(_MEAN_VECTOR_SQL),
            F.min("user_id").alias("first_viewer"),
            expr(
                f"count_if(nearest != {_nearest_centroid_sql(prev_centroids)}) AS newcomers"
            ),
        )
        .collect()
    )


def _update_centroids(
    points: DataFrame, centroids: Centroids, clusters: Sequence[Row]
) -> Centroids:
    """Set each centroid to its cluster mean, reseeding empty clusters with the farthest point."""
    means = {cluster.nearest: cluster.mean for cluster in clusters}
    farthest_point = None
    if len(means) < len(centroids):
        farthest_sql = f"max_by({_FEATURE_VECTOR_SQL}, (array_min({_centroid_distances_sql(means.values())}), user_id))"
        farthest_point = points.selectExpr(farthest_sql).first()[0]
    return [means.get(index, farthest_point) for index in range(len(centroids))]


def _nearest_centroid_sql(centroids: Centroids) -> str:
    """Build a SQL expression for the zero-based index of the centroid nearest to a point."""
    return f"int(array_position({_centroid_distances_sql(centroids)}, array_min({_centroid_distances_sql(centroids)})) - 1)"


def _centroid_distances_sql(centroids: Iterable[Sequence[float]]) -> str:
    squared_distances = (
        " + ".join(
            f"pow(z_{name} - {value!r}D, 2)" for name, value in zip(FEATURES, centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(squared_distances)})"
