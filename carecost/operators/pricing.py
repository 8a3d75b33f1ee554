"""Price statistics per location and procedure code.

``price_stats`` aggregates with map-side partial aggregation, so a hot location or code is
combined inside each map task before any shuffle and no group is ever collected row by row
into one task. The earliest row's attributes come from ``min`` over a struct that starts with
the file position, which is exact and merges associatively across partial aggregates.

Distinct providers are counted in one of two ways. For fine keys (street or ZIP and code) a
group holds the providers of one address, so the set of provider ids per group is small and
one shuffle suffices (``distinct="set"``). For coarse keys (state and code) the sets could be
large, so the rows are first reduced to (keys, provider) partials and the provider count is
the number of those (``distinct="two_level"``), at the cost of a second shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecost.operators.ranking import group_ranks, value_positions
from carecost.schema import (
    ALLOWED,
    AMOUNTS,
    CHARGE,
    CITY,
    CODE,
    NAME,
    NPI,
    PATIENT,
    PRICE_STATS_COLUMNS,
    SRC_LINE,
    STATE,
    STREET,
    ZIP,
)

_ATTRIBUTES = [ZIP, CITY, STATE, NAME, STREET]


def _exact_sum(amount: str) -> Column:
    """A sum of amounts that doesn't depend on the order of the rows, to nine decimals."""
    return F.sum(F.col(amount).cast("decimal(20,9)"))


def _mean(total: Column, count: Column) -> Column:
    return F.try_divide(total.cast("double"), count)


def price_stats(rows: DataFrame, keys: Sequence[str] = (STREET, CODE),
                attributes: Sequence[str] | None = None, service_rows: bool = False,
                distinct: str = "set") -> DataFrame:
    """Unweighted mean prices, distinct providers and first-row attributes per key.

    ``rows`` are cleaned service rows with ``src_line`` (file order) and the patient payment.
    ``attributes`` are taken from the group's row with the least ``src_line``; by default the
    ZIP, city, state, name and street columns that are not keys. With ``service_rows`` the
    group's row count is added. ``distinct`` is ``"set"`` or ``"two_level"`` (see above).
    """
    keys = list(keys)
    attrs = [a for a in (attributes if attributes is not None else _ATTRIBUTES) if a not in keys]
    first = F.struct(F.col(SRC_LINE).alias("_pos"), *[F.col(a) for a in attrs])
    if distinct == "set":
        per_key = rows.groupBy(*keys).agg(
            *[_mean(_exact_sum(a), F.count(a)).alias(a) for a in AMOUNTS],
            F.size(F.collect_set(NPI)).cast("long").alias("provider_count"),
            F.count(F.lit(1)).alias("service_rows"),
            *([F.min(first).alias("_first")] if attrs else []),
        )
    elif distinct == "two_level":
        per_provider = rows.groupBy(*keys, NPI).agg(
            *[_exact_sum(a).alias(f"_s_{a}") for a in AMOUNTS],
            *[F.count(a).alias(f"_n_{a}") for a in AMOUNTS],
            F.count(F.lit(1)).alias("_rows"),
            *([F.min(first).alias("_first")] if attrs else []),
        )
        per_key = per_provider.groupBy(*keys).agg(
            *[_mean(F.sum(f"_s_{a}"), F.sum(f"_n_{a}")).alias(a) for a in AMOUNTS],
            F.count(F.lit(1)).alias("provider_count"),
            F.sum("_rows").alias("service_rows"),
            *([F.min("_first").alias("_first")] if attrs else []),
        )
    else:
        raise ValueError(f"unknown distinct method {distinct!r}")
    out = [*keys, *AMOUNTS, "provider_count", *[F.col(f"_first.{a}").alias(a) for a in attrs]]
    if service_rows:
        out.append("service_rows")
    return per_key.select(*out)


def street_code_stats(rows: DataFrame) -> DataFrame:
    """The stored price table: one row per (street, code), in the loader's column order."""
    return price_stats(rows, (STREET, CODE)).select(*PRICE_STATS_COLUMNS)


def zip_code_stats(rows: DataFrame) -> DataFrame:
    """The same statistics per cleaned ZIP and code, computed from service rows."""
    cols = [ZIP, CODE, *AMOUNTS, "provider_count", STREET, CITY, STATE, NAME]
    return price_stats(rows, (ZIP, CODE)).select(*cols)


def state_code_stats(rows: DataFrame) -> DataFrame:
    """Statistics per state and code, with the group's row count."""
    stats = price_stats(rows, (STATE, CODE), attributes=[], service_rows=True, distinct="two_level")
    return stats.select(STATE, CODE, *AMOUNTS, "provider_count", "service_rows")


def with_min_providers(stats: DataFrame, n: int = 3) -> DataFrame:
    """Price rows offered by at least ``n`` distinct providers (three or more by default)."""
    return stats.where(F.col("provider_count") >= n)


def code_price_summary(rows: DataFrame) -> DataFrame:
    """National figures per code: mean prices, rows, distinct providers and streets.

    Codes are coarse keys, so both distinct counts are two-level: rows are reduced to
    (code, provider) partials, which also carry the sums and counts of the means, and to
    distinct (code, street) pairs, each with map-side combining, so a hot code is spread over
    many tasks by its second column before the per-code step.
    """
    per_code = price_stats(rows, (CODE,), attributes=[], service_rows=True, distinct="two_level")
    streets = (rows.select(CODE, STREET).distinct()
                   .groupBy(CODE).agg(F.count(F.lit(1)).alias("n_streets")))
    return (per_code.join(streets, CODE, "left")
                    .select(CODE, *AMOUNTS, "service_rows", F.col("provider_count").alias("n_providers"),
                            F.coalesce("n_streets", F.lit(0)).cast("long").alias("n_streets")))


def price_spread_by_code(stats: DataFrame) -> DataFrame:
    """Spread of the patient's cost for each code across stored locations."""
    lo, hi = F.min(ALLOWED), F.max(ALLOWED)
    return stats.groupBy(CODE).agg(
        F.count(F.lit(1)).alias("n_locations"),
        F.min(PATIENT).alias("min_patient"),
        F.max(PATIENT).alias("max_patient"),
        F.avg(PATIENT).alias("avg_patient"),
        F.when(lo > 0, hi / lo).alias("allowed_ratio"),
    )


def cheapest_locations(stats: DataFrame, k: int = 5) -> DataFrame:
    """For each code, its ``k`` stored locations with the lowest patient cost.

    Ties break by street in binary order. The top-k runs as a window over the code with a
    rank limit, which Spark plans as a per-partition top-k before the sort, so a hot code
    never materialises all of its rows in one task.
    """
    w = Window.partitionBy(CODE).orderBy(F.col(PATIENT).asc_nulls_last(), F.col(STREET).asc())
    ranked = stats.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(CODE, F.col("rank").cast("int"), STREET, ZIP, CITY, STATE, PATIENT,
                         ALLOWED, "provider_count")


def exact_medians(df: DataFrame, group: str, values: Sequence[str]) -> DataFrame:
    """Exact medians of several value columns per group, without gathering a group in one task.

    The value columns are unpivoted to (group, metric, value) rows and counted per value
    (``ranking.value_positions``). The median is the mean of the values that cover the one or
    two middle positions. Null values are ignored.
    """
    metrics = F.array(*[F.struct(F.lit(v).alias("m"), F.col(v).cast("double").alias("x"))
                        for v in values])
    places = value_positions(df.select(F.col(group).alias("g"), F.inline(metrics)), ["g", "m"], "x")

    def covers(position: Column) -> Column:
        return ((position >= F.col("_before")) & (position < F.col("_before") + F.col("_n"))).cast("int")

    hits = covers(F.floor((F.col("_total") - 1) / 2)) + covers(F.floor(F.col("_total") / 2))
    middle = places.withColumn("_hits", hits).where(F.col("_hits") > 0)
    med = middle.groupBy("g", "m").agg((F.sum(F.col("x") * F.col("_hits")) / 2).alias("median"))
    pivoted = med.groupBy("g").pivot("m", list(values)).agg(F.first("median"))
    return pivoted.withColumnRenamed("g", group)


def median_patient_cost(rows: DataFrame) -> DataFrame:
    """Exact median patient cost and allowed amount per code, over service rows."""
    med = exact_medians(rows, CODE, [PATIENT, ALLOWED])
    n = rows.groupBy(CODE).agg(F.count(F.lit(1)).alias("service_rows"))
    return n.join(med, CODE, "left").select(
        CODE, "service_rows", F.col(PATIENT).alias("median_patient"),
        F.col(ALLOWED).alias("median_allowed"))


def charge_outliers(rows: DataFrame, factor: float = 10.0) -> DataFrame:
    """Service rows charging at least ``factor`` times their code's median charge."""
    med = exact_medians(rows, CODE, [CHARGE]).select(CODE, F.col(CHARGE).alias("code_median"))
    joined = rows.select(SRC_LINE, NPI, CODE, CHARGE).join(med, CODE)
    return (joined.where((F.col("code_median") > 0) & (F.col(CHARGE) >= factor * F.col("code_median")))
                  .select(SRC_LINE, NPI, CODE, CHARGE, "code_median",
                          (F.col(CHARGE) / F.col("code_median")).alias("ratio")))


def approx_distinct_providers(rows: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct providers per (state, code) from HyperLogLog sketches.

    The sketches (Apache DataSketches HLL, ``2**lg_config_k`` buckets, relative standard
    error about ``1.04 / 2**(lg_config_k / 2)``: 0.8% at the default) merge map-side. Small
    groups stay in the sketch's sparse list mode, so they cost a few bytes and are counted
    almost exactly; a large group never costs more than the fixed sketch size.
    """
    sketch = F.hll_sketch_agg(NPI, lg_config_k)
    return rows.groupBy(STATE, CODE).agg(
        F.hll_sketch_estimate(sketch).cast("long").alias("approx_providers"))


def approx_charge_quantiles(rows: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 90th percentile of the submitted charge per code.

    ``percentile_approx`` keeps a mergeable quantile sketch per group; ``accuracy`` bounds the
    rank error to ``n / accuracy``.
    """
    q = F.percentile_approx(CHARGE, [0.5, 0.9], accuracy)
    return (rows.groupBy(CODE).agg(F.count(F.lit(1)).alias("service_rows"), q.alias("_q"))
                .select(CODE, "service_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


__all__ = [
    "approx_charge_quantiles", "approx_distinct_providers", "charge_outliers",
    "cheapest_locations", "code_price_summary", "exact_medians", "median_patient_cost",
    "price_spread_by_code", "price_stats", "provider_price_rank", "state_code_stats",
    "state_price_index", "street_code_stats",
    "with_min_providers", "zip_code_stats",
]


def state_price_index(rows: DataFrame) -> DataFrame:
    """How much each state's allowed amounts differ from the nation's for the same codes.

    For every (state, code) the ratio of the state's mean allowed amount to the national
    mean of that code is weighted by the state's rows of the code; the index is the weighted
    mean ratio (1.0 means national prices). ``patient_index`` does the same for the patient
    cost, over codes whose national mean patient cost is positive. Both inputs of the ratio
    are per-code aggregates, so the join is on a table with one row per code.
    """
    state = rows.groupBy(STATE, CODE).agg(
        F.avg(ALLOWED).alias("_allowed"), F.avg(PATIENT).alias("_patient"), F.count(F.lit(1)).alias("_n"))
    nation = rows.groupBy(CODE).agg(F.avg(ALLOWED).alias("_nat_allowed"), F.avg(PATIENT).alias("_nat_patient"))
    joined = state.join(nation, CODE)
    allowed_ok = F.col("_nat_allowed") > 0
    patient_ok = F.col("_nat_patient") > 0
    return joined.groupBy(STATE).agg(
        F.count(F.lit(1)).alias("n_codes"),
        F.sum("_n").alias("service_rows"),
        F.try_divide(F.sum(F.when(allowed_ok, F.col("_n") * F.col("_allowed") / F.col("_nat_allowed"))),
                     F.sum(F.when(allowed_ok, F.col("_n")))).alias("allowed_index"),
        F.try_divide(F.sum(F.when(patient_ok, F.col("_n") * F.col("_patient") / F.col("_nat_patient"))),
                     F.sum(F.when(patient_ok, F.col("_n")))).alias("patient_index"),
    )


def provider_price_rank(rows: DataFrame) -> DataFrame:
    """Where each provider's patient cost ranks among the providers of its state and code.

    A provider's cost is the mean patient cost of its rows for that state and code. ``rank``
    is 1 for the cheapest (ties share a rank), ``percent_rank`` runs from 0 to 1, and
    ``group_size`` is the number of providers compared. Costs are exact decimal means, so equal
    costs tie. Ranks come from counts per cost, so a code with many providers is not ranked in
    one task.
    """
    per_provider = rows.groupBy(STATE, CODE, NPI).agg(
        _mean(_exact_sum(PATIENT), F.count(PATIENT)).alias("patient_cost"),
        F.count(F.lit(1)).alias("service_rows"))
    return group_ranks(per_provider, [STATE, CODE], "patient_cost")
