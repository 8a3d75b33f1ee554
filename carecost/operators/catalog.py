"""Reconcile the codes in use with the code catalog and generated descriptions.

Codes are compared exactly everywhere: case and blanks count. Set differences are anti joins
of distinct code lists, so each side is reduced map-side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.schema import CODE, DESCRIPTION, PRICE_STATS_COLUMNS


def distinct_codes(df: DataFrame, column: str, alias: str = "code") -> DataFrame:
    """The distinct non-null values of a code column."""
    return df.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def missing_codes(stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Codes in use that no non-null catalog code equals: the codes to generate text for."""
    return distinct_codes(stats, CODE).join(distinct_codes(catalog, "HCPC"), "code", "left_anti")


def unused_codes(stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog codes that no stored price row uses."""
    return distinct_codes(catalog, "HCPC").join(distinct_codes(stats, CODE), "code", "left_anti")


def code_coverage(stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row: codes in use, those the catalog lacks, and those it describes."""
    used = distinct_codes(stats, CODE)
    known = distinct_codes(catalog, "HCPC").withColumn("_known", F.lit(1))
    flagged = used.join(known, "code", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("codes_used"),
        F.count_if(F.col("_known").isNull()).alias("missing"),
    ).select("codes_used", "missing", (F.col("codes_used") - F.col("missing")).alias("described"))


def describe_catalog(catalog: DataFrame, generated: DataFrame) -> DataFrame:
    """Each catalog row with one description: long, else short, else the generated one.

    ``generated`` has one row per code (``HCPCS_Cd``, ``short_description``). An empty string
    counts as a description. A null catalog code never finds a generated description.
    """
    gen = generated.select(F.col(CODE).alias("HCPC"), F.col("short_description").alias("_gen"))
    joined = catalog.join(gen, "HCPC", "left")
    return joined.select(
        F.col("HCPC").alias("hcpcs_cd"),
        F.coalesce("long_description", "short_description", "_gen").alias("descr"),
    )


def catalog_has_null_code(catalog: DataFrame) -> bool:
    """Whether any catalog row has a null code (one small probe job, stops at the first)."""
    return len(catalog.where(F.col("HCPC").isNull()).select("HCPC").limit(1).collect()) > 0


def generated_only(generated: DataFrame, catalog: DataFrame, null_aware: bool = True) -> DataFrame:
    """Generated descriptions for codes the catalog lacks.

    With ``null_aware`` this follows SQL ``NOT IN``: one null catalog code empties the result.
    The null check is a probe that stops at the first null, and the difference itself is an
    ordinary anti join, so the catalog side never needs a nested-loop join.
    """
    out = generated.select(F.col(CODE).alias("hcpcs_cd"), F.col("short_description").alias("descr"))
    if null_aware and catalog_has_null_code(catalog):
        return out.where(F.lit(False))
    codes = distinct_codes(catalog, "HCPC", "hcpcs_cd")
    return out.join(codes, "hcpcs_cd", "left_anti")


def merge_descriptions(catalog: DataFrame, generated: DataFrame) -> DataFrame:
    """Distinct (code, description) pairs of the catalog and of the generated-only codes."""
    return (describe_catalog(catalog, generated)
            .unionByName(generated_only(generated, catalog, null_aware=True))
            .distinct())


def chosen_descriptions(pairs: DataFrame) -> DataFrame:
    """One description per code: the least non-null one in binary order (null if none)."""
    return (pairs.where(F.col("hcpcs_cd").isNotNull())
                 .groupBy("hcpcs_cd").agg(F.min("descr").alias("_descr")))


def ensure_column(df: DataFrame, name: str, dtype: str = "string") -> DataFrame:
    """Add a null column ``name`` unless the frame already has it."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(dtype))


def attach_descriptions(stats: DataFrame, pairs: DataFrame, column: str = DESCRIPTION) -> DataFrame:
    """Update by join: a price row whose code matches takes the chosen description (even
    null); an unmatched row keeps its current value. The row count never changes because the
    description side has one row per code."""
    base = ensure_column(stats, column)
    chosen = chosen_descriptions(pairs).withColumn("_matched", F.lit(True))
    joined = base.join(chosen, base[CODE] == chosen["hcpcs_cd"], "left")
    value = F.when(F.col("_matched"), F.col("_descr")).otherwise(base[column])
    return joined.select(*[base[c] if c != column else value.alias(column) for c in base.columns])


def described_price_table(stats: DataFrame, pairs: DataFrame) -> DataFrame:
    """The price table with ``HCPCS_Description`` as its last column."""
    return attach_descriptions(stats, pairs).select(*PRICE_STATS_COLUMNS, DESCRIPTION)


def catalog_conflicts(pairs: DataFrame) -> DataFrame:
    """Codes whose merged descriptions disagree, with the one the price table receives."""
    return (pairs.where(F.col("hcpcs_cd").isNotNull() & F.col("descr").isNotNull())
                 .groupBy("hcpcs_cd")
                 .agg(F.count_distinct("descr").alias("n_descriptions"), F.min("descr").alias("chosen"))
                 .where(F.col("n_descriptions") >= 2))


def last_per_key(df: DataFrame, key: str, value: str, order: str | list[str]) -> DataFrame:
    """A dictionary in which the value of the greatest ``order`` wins for each key."""
    orders = [order] if isinstance(order, str) else list(order)
    pos = F.struct(*[F.col(o) for o in orders]) if len(orders) > 1 else F.col(orders[0])
    return df.groupBy(key).agg(F.max_by(value, pos).alias(value))


def code_list_map(code_list: DataFrame) -> DataFrame:
    """The short code list as a dictionary: the description on the last line of each code."""
    return last_per_key(code_list, "code", "description", "line_no")


__all__ = [
    "attach_descriptions", "catalog_conflicts", "catalog_has_null_code", "chosen_descriptions",
    "code_coverage", "code_list_map", "describe_catalog", "described_price_table",
    "distinct_codes", "ensure_column", "generated_only", "last_per_key", "merge_descriptions",
    "missing_codes", "unused_codes",
]
