"""User segmentation by response count, response length and number of distinct models."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, expr, lit, log1p, stddev_pop

from meterlake.learning import convergence
from meterlake.session import cached
from meterlake.sources.workspace import stage

PROFILE_FEATURES = ("responses", "mean_tokens_out", "model_count")
# K-means converges when no centroid moves by more than this many standard deviations.
TOLERANCE = 1e-4


def build_user_profiles(responses: DataFrame) -> DataFrame:
    """Aggregate response count, mean output tokens and distinct model count per user."""
    return responses.groupBy("user_id").agg(
        expr("count(*) AS responses"),
        expr("avg(greatest(tokens_out, 0)) AS mean_tokens_out"),
        expr("count(DISTINCT model) AS model_count"),
    )


def segment_users(
    responses: DataFrame, n_segments: int = 4, n_init: int = 3
) -> DataFrame:
    """Assign each user profile a ``segment`` using k-means on standardized log features.

    K-means can converge to a poor local optimum, so the lowest-cost of ``n_init`` runs is used.
    """
    profiles = stage(build_user_profiles(responses))
    log_features = [log1p(name) for name in PROFILE_FEATURES]
    stats = profiles.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    )
    means, stddevs = stats.first()
    if not any(stddevs):
        return profiles.withColumn("segment", lit(0))

    scaled = (
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    )
    features_df = profiles.withColumn("features", array_to_vector(array(*scaled)))
    with cached(features_df):
        kmeans = KMeans(k=n_segments, predictionCol="segment", tol=TOLERANCE)
        kmeans.setMaxIter(convergence.GIVE_UP_AFTER)
        models = [kmeans.setSeed(seed).fit(features_df) for seed in range(n_init)]
        convergence.require_convergence(
            "K-means", max(model.summary.numIter for model in models)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
