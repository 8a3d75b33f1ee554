"""Estimate prices for requested (ZIP, code) pairs that have no stored price.

For each such pair the first available estimate wins:

1. ``nearby``: stored prices of the same code at ZIPs whose centroid lies within
   ``radius_km`` of the requested ZIP's centroid, weighted by provider count and by
   ``1 / (1 + distance_km)``;
2. ``national``: the code's national mean over all cleaned service rows;
3. ``similar_codes``: the national mean over codes sharing the first four characters of the
   requested code (requests are sometimes cut to four characters);
4. otherwise no estimate (``method`` is ``none``).

The nearby search is a grid-cell radius join, so it never forms a cross product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.operators.geo import zips_within
from carecost.operators.lookup import distinct_requests
from carecost.schema import AMOUNTS, CODE, ZIP

_PREFIX = 4


def estimate_missing_prices(stats: DataFrame, kept_rows: DataFrame, requests: DataFrame,
                            zip_centroids: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """One row per requested (zip, code) without a stored price, with an estimate."""
    wanted = (distinct_requests(requests, ["request_id", "zip", "code"])
              .where(F.col("zip").isNotNull() & F.col("code").isNotNull())
              .groupBy("zip", "code").agg(F.count(F.lit(1)).alias("n_requests")))
    # Distance depends on the ZIPs alone, so the streets of a ZIP are summed up before the search.
    table = stats.groupBy(F.col(ZIP).alias("near_zip"), F.col(CODE).alias("code")).agg(
        *[F.sum(F.col(a) * F.col("provider_count")).alias(a) for a in AMOUNTS],
        F.sum("provider_count").alias("_providers"), F.count(F.lit(1)).alias("_streets"))
    priced = table.select(F.col("near_zip").alias("zip"), "code")
    gaps = wanted.join(priced, ["zip", "code"], "left_anti")

    near = zips_within(gaps.select("zip"), zip_centroids, radius_km)
    local = gaps.select("zip", "code").join(near, "zip").join(table, ["near_zip", "code"])
    closeness = 1.0 / (1.0 + F.col("distance_km"))
    nearby = local.groupBy("zip", "code").agg(
        *[(F.sum(F.col(a) * closeness) / F.sum(F.col("_providers") * closeness)).alias(f"near_{a}") for a in AMOUNTS],
        F.sum("_streets").alias("near_n"), F.max("distance_km").alias("max_distance_km"))

    national = kept_rows.groupBy(F.col(CODE).alias("code")).agg(
        *[F.avg(a).alias(f"nat_{a}") for a in AMOUNTS], F.count(F.lit(1)).alias("nat_n"))
    # Means over a code prefix, derived from the per-code means weighted by their rows, so
    # the service rows are aggregated only once.
    similar = (national.groupBy(F.substring("code", 1, _PREFIX).alias("_prefix"))
               .agg(*[(F.sum(F.col(f"nat_{a}") * F.col("nat_n")) / F.sum("nat_n")).alias(f"sim_{a}")
                      for a in AMOUNTS],
                    F.sum("nat_n").alias("sim_n")))

    joined = (gaps.join(nearby, ["zip", "code"], "left")
                  .join(national, "code", "left")
                  .withColumn("_prefix", F.substring("code", 1, _PREFIX))
                  .join(similar, "_prefix", "left"))
    method = (F.when(F.col("near_n").isNotNull(), F.lit("nearby"))
               .when(F.col("nat_n").isNotNull(), F.lit("national"))
               .when(F.col("sim_n").isNotNull(), F.lit("similar_codes"))
               .otherwise(F.lit("none")))
    pick = {
        a: (F.when(F.col("near_n").isNotNull(), F.col(f"near_{a}"))
             .when(F.col("nat_n").isNotNull(), F.col(f"nat_{a}"))
             .when(F.col("sim_n").isNotNull(), F.col(f"sim_{a}")))
        for a in AMOUNTS
    }
    n_sources = F.coalesce("near_n", "nat_n", "sim_n", F.lit(0)).cast("long")
    return joined.select(
        "zip", "code", "n_requests", method.alias("method"), *[pick[a].alias(a) for a in AMOUNTS],
        n_sources.alias("n_sources"),
        F.when(F.col("near_n").isNotNull(), F.col("max_distance_km")).alias("max_distance_km"),
    )
