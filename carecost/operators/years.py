"""Compare two yearly extracts: prices, like-for-like inflation, providers, column profiles.

Every comparison first reduces each year to one row per key with map-side combining and then
joins the two reduced tables, so the raw rows of the years never meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecost.functions.text import strip
from carecost.schema import (
    ALLOWED,
    CHARGE,
    CODE,
    LOADED_COLUMNS,
    NPI,
    PATIENT,
    PAYMENT,
    SERVICES,
    SRC_LINE,
    STATE,
    STREET,
)

_PRICES = {"charge": CHARGE, "allowed": ALLOWED, "payment": PAYMENT, "patient": PATIENT,
           "providers": "provider_count"}
_PLACE_PARTS = ["street", "city", "state", "zip"]


def _both_years(prior: DataFrame, current: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """Full outer join of two keyed tables; ``columns`` maps short names to source columns,
    which come out as ``prior_<name>`` and ``current_<name>``."""
    def side(df: DataFrame, year: str) -> DataFrame:
        return df.select(*keys, F.lit(True).alias(f"_in_{year}"),
                         *[F.col(source).alias(f"{year}_{name}") for name, source in columns.items()])

    return side(prior, "prior").join(side(current, "current"), keys, "full")


def price_drift(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Street and code prices of two years side by side, with ratios of the later to the earlier.

    ``prior`` and ``current`` are street and code price tables. ``status`` says whether a pair
    is priced in both years, is new or is gone. The patient's amount may be negative, so it
    gets a difference instead of a ratio.
    """
    both = _both_years(prior, current, [STREET, CODE], _PRICES)
    status = (F.when(F.col("_in_prior").isNull(), "new").when(F.col("_in_current").isNull(), "gone")
               .otherwise("both"))

    def ratio(name: str) -> Column:
        earlier = F.col(f"prior_{name}")
        return F.when(earlier > 0, F.col(f"current_{name}") / earlier).alias(f"{name}_ratio")

    return both.select(
        STREET, CODE, status.alias("status"),
        *[f"{year}_{name}" for name in _PRICES for year in ("prior", "current")],
        ratio("charge"), ratio("allowed"), ratio("payment"),
        (F.col("current_patient") - F.col("prior_patient")).alias("patient_change"))


def like_for_like_inflation(prior: DataFrame, current: DataFrame, place: str) -> DataFrame:
    """Price indexes per state, and for all states together, of services billed in both years.

    A service is a provider's code at one kind of place (column ``place``). Its mean prices are
    weighted by the services rendered in the earlier year, so a changed mix of services does
    not count as a price change. Copies of a row count once.
    """
    service = [NPI, CODE, place]
    means = [F.avg(ALLOWED).alias("allowed"), F.avg(PATIENT).alias("patient")]
    columns = [SRC_LINE, *service, ALLOWED, PATIENT]
    before = (prior.select(*columns, SERVICES).distinct().groupBy(*service)
                   .agg(*[m.alias(f"prior_{n}") for m, n in zip(means, ("allowed", "patient"))],
                        F.sum(SERVICES).alias("weight")))
    now = (current.select(*columns, STATE).distinct().groupBy(*service)
                  .agg(*means, F.min(F.struct(SRC_LINE, STATE))[STATE].alias("state")))

    def index(price: str) -> Column:
        base = F.sum(F.col("weight") * F.col(f"prior_{price}"))
        return F.when(base > 0, F.sum(F.col("weight") * F.col(price)) / base).alias(f"{price}_index")

    return now.join(before, service).rollup("state").agg(
        index("allowed"), index("patient"), F.count(F.lit(1)).alias("n_services"),
        F.count_distinct(NPI).alias("n_providers"))


def provider_changes(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Providers of two yearly directories: new, gone, moved, renamed or the same.

    Case and outer white space don't make a difference, nor does anything after the first five
    characters of a ZIP; another spelling does.
    """
    columns = {name: name for name in ["name", *_PLACE_PARTS]}
    both = _both_years(prior, current, [NPI], columns)

    def differs(name: str) -> Column:
        old, new = (F.lower(strip(f"{year}_{name}")) for year in ("prior", "current"))
        if name == "zip":
            old, new = F.substring(old, 1, 5), F.substring(new, 1, 5)
        return ~old.eqNullSafe(new)

    moved = differs("street") | differs("city") | differs("state") | differs("zip")
    change = (F.when(F.col("_in_prior").isNull(), "new").when(F.col("_in_current").isNull(), "gone")
               .when(moved, "moved").when(differs("name"), "renamed").otherwise("same"))
    return both.select(NPI, change.alias("change"), *[f"prior_{c}" for c in columns],
                       *[f"current_{c}" for c in columns])


def _value_counts(typed: DataFrame, year: str) -> DataFrame:
    """(column, value as text) of every cell of the loaded columns; a number's text is unique."""
    cells = [F.struct(F.lit(c).alias("column_name"),
                      (F.col(c) + F.lit(0.0) if dict(typed.dtypes)[c] == "double" else F.col(c))
                      .cast("string").alias("value")) for c in LOADED_COLUMNS]
    return typed.select(F.inline(F.array(*cells))).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias(year))


def compare_columns(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Missing, distinct and previously unseen values per loaded column of a new extract.

    Both inputs are typed service rows. Cells are counted per (column, value) inside the map
    tasks, so a common value is one row before the years are put together. Every loaded column
    gets a row, also for empty extracts.
    """
    none = F.lit(0).cast("long")
    new, old = F.col("new"), F.col("old")
    columns = current.sparkSession.createDataFrame([(c, None) for c in LOADED_COLUMNS],
                                                   "column_name string, value string")
    counts = (_value_counts(current, "new").withColumn("old", none)
              .unionByName(_value_counts(prior, "old").withColumn("new", none))
              .unionByName(columns.withColumn("new", none).withColumn("old", none))
              .groupBy("column_name", "value").agg(F.sum("new").alias("new"), F.sum("old").alias("old")))
    missing = F.col("value").isNull()
    return counts.groupBy("column_name").agg(
        F.sum(F.when(missing, new).otherwise(0)).alias("new_missing"),
        F.sum(F.when(missing, old).otherwise(0)).alias("prior_missing"),
        F.count_if(~missing & (new > 0)).alias("new_distinct"),
        F.count_if(~missing & (old > 0)).alias("prior_distinct"),
        F.sum(F.when(~missing & (old == 0), new).otherwise(0)).alias("unseen_rows"))


__all__ = ["compare_columns", "like_for_like_inflation", "price_drift", "provider_changes"]
