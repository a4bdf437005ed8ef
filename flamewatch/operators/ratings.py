"""Select the latest rating for each comment and join labels to features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flamewatch.functions.labels import LABELS, LABELS_SCHEMA

RATING_TYPE = f"struct<rated_at timestamp_ntz, rating_id bigint, {LABELS_SCHEMA}>"


def rating_struct() -> Column:
    """Build a rating struct that sorts by ``rated_at`` (nulls first), then by ``rating_id``.

    The latest rating is the maximum, so it is unaffected by duplicates or arrival order.
    """
    return F.struct("rated_at", "rating_id", *LABELS).alias("rating")


def latest_ratings(ratings_df: DataFrame) -> DataFrame:
    """Return the latest ``(comment_id, rating)`` rows. Partial aggregation keeps one rating per comment in each task."""
    return ratings_df.groupBy("comment_id").agg(F.max(rating_struct()).alias("rating"))


def join_features_labels(
    features_df: DataFrame, labels_df: DataFrame, key: str = "comment_id"
) -> DataFrame:
    """Full outer join on a unique key, with ``has_features`` and ``has_labels`` flagging which sides are present."""
    left_df = features_df.withColumn("has_features", F.lit(True))
    right_df = labels_df.withColumn("has_labels", F.lit(True))
    return left_df.join(right_df, key, "full").fillna(
        False, ["has_features", "has_labels"]
    )
