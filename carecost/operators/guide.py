"""Guidance for patients: spending, related procedures, best offers nearby, and a price map."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecost.operators.geo import zips_within
from carecost.operators.lookup import distinct_requests
from carecost.schema import ALLOWED, CODE, NPI, PATIENT, SERVICES, SRC_LINE, STREET, ZIP

# Tasks that count pairs of codes. The code system bounds the pairs: some 50 million for 10,000 codes.
PAIR_TASKS = 200


def patient_spending(rows: DataFrame) -> DataFrame:
    """Estimated patient spending per procedure, ranked, with its share of all spending.

    Copies of a row count once. Sums are exact decimals, so they don't depend on the order of
    the rows. The ranking window runs over one row per procedure code, which the code system
    bounds to some ten thousand rows.
    """
    spent = (F.col(SERVICES) * F.col(PATIENT)).cast("decimal(28,9)")
    per_code = (rows.select(SRC_LINE, CODE, SERVICES, PATIENT).distinct().groupBy(CODE)
                    .agg(F.sum(F.col(SERVICES).cast("decimal(28,9)")).cast("double").alias("total_services"),
                         F.sum(spent).cast("double").alias("total_patient")))
    ranked = Window.orderBy(F.col("total_patient").desc(), CODE)
    whole = F.sum("total_patient").over(Window.partitionBy())
    share = F.when(whole > 0, F.col("total_patient") / whole)
    so_far = ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_code.withColumn("share", share)
                    .select(CODE, F.row_number().over(ranked).cast("long").alias("rank"), "total_services",
                            "total_patient", "share", F.sum("share").over(so_far).alias("running_share")))


def related_procedures(rows: DataFrame, k: int = 10, min_shared: int = 3) -> DataFrame:
    """For each procedure the ``k`` others that most of the same providers offer.

    ``similarity`` is the share of providers offering both among those offering either. Codes
    with fewer than ``min_shared`` providers can't qualify and are dropped before codes meet.
    What a provider adds is bounded by the codes it offers, not by its rows. Each of its codes
    goes, with those that come after it, to the task that counts all pairs of that first code.
    So a task holds the pairs of its own codes only, however many providers there are.
    """
    offers = rows.select(NPI, CODE).distinct()
    sizes = offers.groupBy(CODE).agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") >= min_shared)
    codes = (offers.join(sizes, CODE, "left_semi").where(F.col(NPI).isNotNull())
                   .groupBy(NPI).agg(F.sort_array(F.collect_list(CODE)).alias("_codes")))
    after = F.slice("_codes", F.col("_at") + 2, F.size("_codes"))
    firsts = codes.select("_codes", F.posexplode("_codes").alias("_at", "_a")).select("_a", after.alias("_after"))
    shared = (firsts.where(F.size("_after") > 0).repartition(PAIR_TASKS, "_a").select("_a", F.explode("_after").alias("_b"))
                 .groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("n_shared"))
                 .where(F.col("n_shared") >= min_shared)
                 .join(sizes.select(F.col(CODE).alias("_a"), F.col("_size").alias("_size_a")), "_a")
                 .join(sizes.select(F.col(CODE).alias("_b"), F.col("_size").alias("_size_b")), "_b")
                 .withColumn("similarity", F.col("n_shared") / (F.col("_size_a") + F.col("_size_b") - F.col("n_shared"))))
    directions = F.array(F.struct(F.col("_a").alias(CODE), F.col("_b").alias("related_code")),
                         F.struct(F.col("_b").alias(CODE), F.col("_a").alias("related_code")))
    best = Window.partitionBy(CODE).orderBy(F.col("similarity").desc(), "related_code")
    return (shared.select(F.inline(directions), "n_shared", "similarity")
                  .withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
                  .select(CODE, "rank", "related_code", "n_shared", "similarity"))


def best_offers(stats: DataFrame, requests: DataFrame, zip_centroids: DataFrame,
                radius_km: float = 50.0) -> DataFrame:
    """The cheapest stored location near each request's ZIP, next to the area's mean cost.

    Streets are first reduced to one row per (ZIP, code), and each asked (ZIP, code) pair is
    answered once however often it was asked. Requests without an offer give no row.
    """
    offer = F.struct(F.col(PATIENT).alias("cost"), F.col(STREET).alias("street"), F.col(ZIP).alias("zip"))
    per_zip = stats.groupBy(F.col(ZIP).alias("near_zip"), F.col(CODE).alias("code")).agg(
        F.min(offer).alias("_offer"), F.sum(PATIENT).alias("_cost"), F.count(F.lit(1)).alias("_n"))
    asked = distinct_requests(requests, ["request_id", "zip", "code"]).where(
        F.col("zip").isNotNull() & F.col("code").isNotNull())
    pairs = asked.select("zip", "code").distinct()
    near = zips_within(pairs, zip_centroids, radius_km)
    answers = pairs.join(near, "zip").join(per_zip, ["near_zip", "code"]).groupBy("zip", "code").agg(
        F.min(F.struct("_offer", "distance_km")).alias("_best"), F.sum("_cost").alias("_cost"),
        F.sum("_n").alias("n_offers"))
    return asked.join(answers, ["zip", "code"]).select(
        "request_id", F.col("_best._offer.street").alias(STREET), F.col("_best._offer.zip").alias(ZIP),
        F.col("_best._offer.cost").alias("best_patient"), F.col("_best.distance_km").alias("distance_km"),
        (F.col("_cost") / F.col("n_offers")).alias("area_patient"), "n_offers")


def price_map(rows: DataFrame, placed: DataFrame, levels: int = 5, widest: float = 8.0) -> DataFrame:
    """Mean costs per procedure and map cell at several zoom levels.

    A cell is ``widest`` degrees wide at level 0 and half as wide at each further level.
    ``placed`` gives the providers' coordinates. Rows are reduced to one per provider and code
    before they are placed, so each level adds that many rows and providers count without a
    distinct.
    """
    per_provider = rows.groupBy(NPI, CODE).agg(
        F.sum(PATIENT).alias("_patient"), F.sum(ALLOWED).alias("_allowed"), F.count(F.lit(1)).alias("_rows"))
    places = placed.where(F.col("latitude").isNotNull()).select(NPI, "latitude", "longitude")
    cells = F.array(*[F.struct(F.lit(z).alias("zoom"),
                               F.floor(F.col("latitude") / (widest / 2**z)).alias("cell_lat"),
                               F.floor(F.col("longitude") / (widest / 2**z)).alias("cell_lon"))
                      for z in range(levels)])
    return (per_provider.join(places, NPI).select(CODE, "_patient", "_allowed", "_rows", F.inline(cells))
                        .groupBy("zoom", "cell_lat", "cell_lon", CODE)
                        .agg((F.sum("_patient") / F.sum("_rows")).alias("avg_patient"),
                             (F.sum("_allowed") / F.sum("_rows")).alias("avg_allowed"),
                             F.count(F.lit(1)).alias("n_providers"), F.sum("_rows").alias("service_rows")))


__all__ = ["best_offers", "patient_spending", "price_map", "related_procedures"]
