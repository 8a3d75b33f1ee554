"""Readers for the inputs of the price, catalog and text jobs.

Columns are always chosen by name, so extra columns or another column order in the source do
not matter. CSV and text inputs are read as strings and typed afterwards, because an explicit
CSV schema binds by position and type inference drops the leading zeros of ZIP codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecost.functions.text import null_if_missing
from carecost.operators.ranking import global_rank
from carecost.schema import LOADED_COLUMNS, SRC_LINE
from carecost.sources.csvfiles import read_csv


def table_path(base_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(base_dir, name))


def read_services(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Raw service rows from a Parquet table or headed CSV files.

    CSV columns all arrive as strings; ``operators.cleaning.typed_services`` picks the loaded
    columns by name and casts them. A CSV file without a ``src_line`` column gets one: the
    row's place in file order, from 0. One large file is read by many tasks, also if its fields
    hold line breaks; a file that lacks a loaded column is an error.
    """
    kind = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    return read_csv(spark, path, LOADED_COLUMNS) if kind == "csv" else spark.read.parquet(path)


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """The short code list as ``line_no``, ``code``, ``description``.

    A Parquet table must carry ``line_no``; a CSV file with the columns ``HCPCS Code`` and
    ``Description`` gets it from the order of its rows.
    """
    if path.lower().endswith(".csv"):
        return read_csv(spark, path, ["HCPCS Code", "Description"]).select(
            F.col(SRC_LINE).alias("line_no"), F.col("`HCPCS Code`").alias("code"), F.col("Description").alias("description"))
    return spark.read.parquet(path).select("line_no", "code", "description")


def _file_order() -> Column:
    """An orderable position that follows file order across files and splits."""
    return F.struct(
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id(),
    )


def read_code_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a tab-separated code list as ``line_no``, ``value``.

    A Parquet table is used as it is. A text file gets a 1-based line number from its file
    position, ranked with a range-partitioned sort rather than a one-task window.
    """
    if path.lower().endswith(".parquet"):
        return spark.read.parquet(path).select("line_no", "value")
    lines = spark.read.text(path).select(_file_order().alias("pos"), "value")
    ranked = global_rank(lines, ["pos"], "_rank")
    return ranked.select((F.col("_rank") + 1).cast("long").alias("line_no"), "value")


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """A dictionary stored as one JSON object (``{"abbr": "expansion", ...}``) or a table.

    Parquet tables must have the columns ``abbr`` and ``expansion``.
    """
    if path.lower().endswith(".parquet"):
        return spark.read.parquet(path).select("abbr", "expansion")
    text = spark.read.text(path, wholetext=True)
    as_map = F.from_json("value", T.MapType(T.StringType(), T.StringType()))
    return text.select(F.explode(as_map).alias("abbr", "expansion"))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Procedure code catalog rows: ``HCPC``, ``long_description``, ``short_description``.

    Reads a Parquet table, or a folder of ``.xlsx`` workbooks whose first sheet has the
    headers ``HCPC``, ``LONG DESCRIPTION`` and ``SHORT DESCRIPTION``. Workbooks are decoded
    on the executors, one task per file, since a zip archive cannot be split. Cells that hold a
    missing-value token are null; a workbook without one of the headers is an error.
    """
    if path.lower().endswith(".parquet"):
        return spark.read.parquet(path).select("HCPC", "long_description", "short_description")
    from carecost.sources.workbook import catalog_from_workbooks

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    rows = catalog_from_workbooks(files)
    return rows.select(*[null_if_missing(name).alias(name) for name in rows.columns])


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Scan a database table through JDBC, split into ranges of ``partition_column`` when given.

    Filters and column choices on the result are pushed into the database's query.
    """
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})
