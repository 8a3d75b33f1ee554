"""Data quality reports on the service extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.schema import CODE, NAME, NPI, SRC_LINE, STREET, ZIP


def duplicate_rows(services: DataFrame) -> DataFrame:
    """Rows of the extract that occur two or more times, with their number of copies.

    The extract promises that rows sharing a file position (``src_line``) are exact copies,
    so copies are found by grouping on the position with the provider and code that identify
    the row; the shuffle carries three columns instead of the whole row.
    """
    return (services.groupBy(SRC_LINE, NPI, CODE).agg(F.count(F.lit(1)).alias("copies"))
                    .where(F.col("copies") >= 2))


def duplicate_rows_by_value(services: DataFrame) -> DataFrame:
    """The same report comparing every column (nulls equal), for extracts without positions."""
    cols = services.columns
    return (services.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
                    .where(F.col("copies") >= 2))


def attribute_variants(rows: DataFrame) -> DataFrame:
    """Providers with more than one distinct name, street or cleaned ZIP across their rows.

    The three attributes are unpivoted into (provider, attribute, value) rows and made
    distinct with map-side combining, then counted per provider in one aggregate: two
    shuffles, however many attributes are compared.
    """
    pairs = F.array(
        F.struct(F.lit("n").alias("attr"), F.col(NAME).alias("value")),
        F.struct(F.lit("s").alias("attr"), F.col(STREET).alias("value")),
        F.struct(F.lit("z").alias("attr"), F.col(ZIP).alias("value")),
    )
    distinct = (rows.select(NPI, F.inline(pairs)).where(F.col("value").isNotNull()).distinct())
    counts = distinct.groupBy(NPI).agg(
        F.count_if(F.col("attr") == "n").alias("n_names"),
        F.count_if(F.col("attr") == "s").alias("n_streets"),
        F.count_if(F.col("attr") == "z").alias("n_zips"),
    )
    return counts.where((F.col("n_names") > 1) | (F.col("n_streets") > 1) | (F.col("n_zips") > 1))


def preview(df: DataFrame, order: list[str] | str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (binary string order), planned as a top-k."""
    cols = [order] if isinstance(order, str) else list(order)
    return df.orderBy(*cols).limit(n)
