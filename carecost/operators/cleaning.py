"""Cleaning of raw service rows: typing, missing values, ZIP normalisation, code filters.

All steps are narrow projections and filters, so they fuse into the scan's whole-stage
codegen; only the code-list filter is a join, against a list of a few dozen codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecost.functions.text import null_if_missing, pad_zip, strip
from carecost.schema import (
    ALLOWED,
    CODE,
    LOADED_COLUMNS,
    LOADED_TYPES,
    PATIENT,
    PAYMENT,
    PLACEHOLDER_ZIPS,
    SRC_LINE,
    TYPED_SERVICE_COLUMNS,
    ZIP,
)


def _typed(df: DataFrame, name: str, target: T.DataType) -> Column:
    source = df.schema[name].dataType
    col = F.col(name)
    if isinstance(source, T.StringType):
        col = null_if_missing(col)
        if not isinstance(target, T.StringType):
            col = col.try_cast(target)
    elif source != target:
        col = col.cast(target)
    return col.alias(name)


def with_patient_payment(df: DataFrame) -> DataFrame:
    """Add ``Estimated_Average_Payment``: allowed amount minus Medicare payment (may be < 0)."""
    return df.withColumn(PATIENT, F.col(ALLOWED) - F.col(PAYMENT))


def typed_services(raw: DataFrame, keep_order_column: str | None = SRC_LINE,
                   carry: dict[str, str] | None = None) -> DataFrame:
    """The thirteen loaded columns chosen by name, typed, with missing-value tokens as null.

    Text equal to a missing-value token (exact match) becomes null; everything else stays as
    typed, ZIPs included. Numeric columns read as text are cast with ``try_cast``. The patient
    payment is added. ``keep_order_column`` (file order) is carried in front when present;
    ``carry`` maps further output names to source columns copied untouched.
    """
    cols = []
    if keep_order_column and keep_order_column in raw.columns:
        cols.append(F.col(keep_order_column).cast("long").alias(keep_order_column))
    cols += [_typed(raw, name, t) for name, t in LOADED_TYPES.items()]
    cols += [F.col(src).alias(out) for out, src in (carry or {}).items()]
    return with_patient_payment(raw.select(*cols))


def _nan_free(df: DataFrame, columns: list[str]) -> Column:
    """True when no column is null (nor a floating NaN, which pandas also counts as missing)."""
    conds = [F.col(c).isNotNull() for c in columns]
    conds += [~F.isnan(F.col(c)) for c in columns
              if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any loaded column, used later or not."""
    return df.where(_nan_free(df, subset or LOADED_COLUMNS))


def clean_zip(c: Column | str = ZIP) -> Column:
    """The stripped ZIP (placeholder values are tested on this form)."""
    return strip(c)


def clean_zips(df: DataFrame, values: tuple[str, ...] = PLACEHOLDER_ZIPS,
               raw_column: str | None = None) -> DataFrame:
    """Strip ZIPs, drop placeholder values, then zero-pad short ZIPs to five characters.

    ``raw_column`` keeps the value before cleaning under that name.
    """
    out = df
    if raw_column:
        out = out.withColumn(raw_column, F.col(ZIP))
    out = out.withColumn(ZIP, clean_zip(ZIP)).where(~F.col(ZIP).isin(list(values)))
    return out.withColumn(ZIP, pad_zip(ZIP))


def listed_codes(code_list: DataFrame, column: str = "code") -> DataFrame:
    """The distinct non-null codes of the short code list, as column ``HCPCS_Cd``."""
    return code_list.select(F.col(column).alias(CODE)).where(F.col(CODE).isNotNull()).distinct()


def filter_codes(df: DataFrame, code_list: DataFrame, keep: bool = False) -> DataFrame:
    """Drop (default) or keep service rows whose code is on the code list, compared exactly.

    The loader drops listed codes although its comments say to keep them; ``keep=True``
    gives the documented intent. Both are semi/anti joins, so a code listed twice never
    doubles a row, and together they split the input.
    """
    return df.join(listed_codes(code_list), on=CODE, how="left_semi" if keep else "left_anti")


def clean_services(raw: DataFrame, code_list: DataFrame | None = None) -> DataFrame:
    """Rows the price statistics aggregate: typed, complete, cleaned ZIP, listed codes dropped."""
    rows = clean_zips(drop_incomplete(typed_services(raw)))
    return filter_codes(rows, code_list) if code_list is not None else rows


def reject_reasons(raw: DataFrame, code_list: DataFrame) -> DataFrame:
    """Every typed service row with the first reason the load drops it, or null when kept.

    Order of checks: ``missing``, ``placeholder_zip``, ``listed_code``. The code-list check
    is a left join against the distinct listed codes (a few dozen rows, broadcast by size).
    """
    typed = typed_services(raw, carry={"raw_zip": ZIP, "_raw_code": CODE})
    listed = listed_codes(code_list).select(F.col(CODE).alias("_raw_code"), F.lit(True).alias("_listed"))
    flagged = typed.join(listed, on="_raw_code", how="left")
    reason = (
        F.when(~_nan_free(typed, LOADED_COLUMNS), F.lit("missing"))
        .when(clean_zip(ZIP).isin(list(PLACEHOLDER_ZIPS)), F.lit("placeholder_zip"))
        .when(F.col("_listed").isNotNull(), F.lit("listed_code"))
    )
    return flagged.withColumn("reason", reason).drop("_listed")


def cleaning_rejects(raw: DataFrame, code_list: DataFrame) -> DataFrame:
    """Rows the load drops, each with its first failing reason."""
    flagged = reject_reasons(raw, code_list)
    return flagged.where(F.col("reason").isNotNull()).select(
        SRC_LINE, "reason", "Rndrng_NPI", "raw_zip", F.col("_raw_code").alias(CODE))


__all__ = [
    "TYPED_SERVICE_COLUMNS", "clean_services", "clean_zip", "clean_zips", "cleaning_rejects",
    "drop_incomplete", "filter_codes", "listed_codes", "reject_reasons", "typed_services",
    "with_patient_payment",
]
