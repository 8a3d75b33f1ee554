"""Service areas: k-means clusters of geocoded providers.

Points are mapped to 3-D unit vectors so that Euclidean k-means respects the sphere (no
seam at the antimeridian, no stretching of longitude). Spark ML's k-means aggregates the
per-cluster sums on the executors each round; only the k centres reach the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.functions.geo import haversine_km, unit_vector
from carecost.schema import NPI


def provider_clusters(placed: DataFrame, k: int = 12, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Cluster placed providers (with ``latitude`` and ``longitude``) into ``k`` areas.

    Returns each provider with ``cluster_id``, the cluster centre and the distance to it.
    Providers that could not be placed are left out.
    """
    pts = placed.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    x, y, z = unit_vector("latitude", "longitude")
    pts = pts.select(NPI, "latitude", "longitude", x.alias("_x"), y.alias("_y"), z.alias("_z"))
    vec = VectorAssembler(inputCols=["_x", "_y", "_z"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster_id").fit(vec)
    assigned = model.transform(vec)
    centres = [(i, *c.tolist()) for i, c in enumerate(model.clusterCenters())]
    spark = placed.sparkSession
    cdf = spark.createDataFrame(centres, "cluster_id int, cx double, cy double, cz double")
    norm = F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2 + F.col("cz") ** 2)
    cdf = cdf.select(
        "cluster_id",
        F.degrees(F.asin(F.col("cz") / norm)).alias("centre_latitude"),
        F.degrees(F.atan2("cy", "cx")).alias("centre_longitude"),
    )
    out = assigned.join(F.broadcast(cdf), "cluster_id")
    return out.select(
        NPI, "latitude", "longitude", F.col("cluster_id").cast("int"), "centre_latitude",
        "centre_longitude",
        haversine_km("latitude", "longitude", "centre_latitude", "centre_longitude").alias("distance_km"),
    )
