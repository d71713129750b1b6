"""Customer segmentation with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.star import Star
from martwright.reports.customers import with_recency
from martwright.scratch import cached, materialize

MEASURES = ("recency_days", "active_days", "units")


def segment_buyers(star: Star, segments: int = 5, seed: int = 1) -> DataFrame:
    """Cluster buyers by the standardised logarithms of their recency, active days and units.

    Segments are numbered from least to most engaged. The model is fitted on the distinct points,
    weighted by buyer count, which gives the same centroids from far fewer rows.
    """
    buyers = (
        star.dated_facts()
        .filter("quantity > 0")
        .groupBy("user_sk")
        .agg(
            F.expr("max(order_date) AS last_day"),
            F.expr("count(DISTINCT order_date) AS active_days"),
            F.expr("sum(quantity) AS units"),
        )
    )
    buyers = with_recency(materialize(buyers, "buyers"))
    with cached(buyers.groupBy(*MEASURES).count()) as points:
        moments = points.selectExpr(*map(_weighted_moments_sql, MEASURES)).first()
        if moments[0].mean is None:
            return buyers.selectExpr("*", "0 AS segment")
        zscores = [
            _zscore_sql(name, *moment) for name, moment in zip(MEASURES, moments)
        ]
        vectors = points.select(
            array_to_vector(F.expr(f"array({', '.join(zscores)})")).alias("features"),
            "count",
        )
        centres = sorted(_fit_centroids(vectors, segments, seed), key=_engagement_score)
    distances = (
        " + ".join(
            f"pow({zscore} - ({coord!r}D), 2)" for zscore, coord in zip(zscores, centre)
        )
        for centre in centres
    )
    distance_structs = ", ".join(
        f"struct({distance}, {segment} AS segment)"
        for segment, distance in enumerate(distances)
    )
    return buyers.selectExpr(
        "*", f"array_min(array({distance_structs})).segment AS segment"
    )


def _fit_centroids(vectors: DataFrame, segments: int, seed: int) -> list[list[float]]:
    """Fit the centroids. Spark's k-means fails with fewer points than segments, so each point then becomes a centroid."""
    first_rows = vectors.take(segments + 1)
    if len(first_rows) <= segments:
        return [row.features.toArray().tolist() for row in first_rows]
    model = KMeans(k=segments, seed=seed, weightCol="count", maxIter=50, tol=5e-3).fit(
        vectors
    )
    return [centre.tolist() for centre in model.clusterCenters()]


def _weighted_moments_sql(name: str) -> str:
    return f"""struct(sum(count * log1p({name})) / sum(count) AS mean,
                      sum(count * pow(log1p({name}), 2)) / sum(count) AS mean_square,
                      min({name}) < max({name}) AS varies)"""


def _zscore_sql(name: str, mean: float, mean_square: float, varies: bool) -> str:
    variance = mean_square - mean**2
    return (
        f"(log1p({name}) - {mean!r}D) / {variance**0.5!r}D"
        if varies and variance > 0
        else "0D"
    )


def _engagement_score(centre: list[float]) -> float:
    recency, active_days, units = centre
    return active_days + units - recency
