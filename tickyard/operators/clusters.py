"""Peer clusters of symbols by their latest valuation ratios (Spark MLlib k-means)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, functions as F

from tickyard.functions.json_codec import is_special
from tickyard.operators.snapshot import latest_by_time

CLUSTER_RATIOS = ["peRatio", "pbRatio", "dividendYield", "beta", "debtToEquity"]


def ratio_clusters(staged: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster id per symbol from standardised latest ratios.

    Symbols whose latest row lacks a finite value for any ratio are listed
    with a null cluster rather than dropped.
    """
    latest = latest_by_time(staged).select("symbol", *CLUSTER_RATIOS)
    complete = F.lit(True)
    for c in CLUSTER_RATIOS:
        complete = complete & F.col(c).isNotNull() & ~is_special(F.col(c))
    usable = latest.where(complete)
    rest = latest.where(~complete).withColumn("cluster", F.lit(None).cast("int"))
    n = usable.count()
    if n == 0:
        return rest.select("symbol", "cluster", *CLUSTER_RATIOS)
    features = VectorAssembler(inputCols=CLUSTER_RATIOS, outputCol="_raw").transform(usable)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True) \
        .fit(features).transform(features)
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="_features", predictionCol="cluster").fit(scaled)
    assigned = model.transform(scaled).select("symbol", F.col("cluster").cast("int"), *CLUSTER_RATIOS)
    return assigned.unionByName(rest.select("symbol", "cluster", *CLUSTER_RATIOS))
