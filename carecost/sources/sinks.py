"""Writers: versioned tables and the exported files of the jobs.

Parquet has no in-place update, and a plan cannot overwrite the files it reads. So a stored
table is a folder of versions with a log: every write goes to a new version folder, and an entry
of the log then makes it the current one. An entry is a small file whose number no other entry
has, and it appears in one step, so readers find the old version or the new one, never none and
never a mix. Nothing is deleted (old versions are for a retention policy to remove). Every
writer here refuses to write into an existing path.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.session import warehouse_dir

_VERSION_PREFIX = "version="


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, hpath = _jvm_fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Folders directly under ``root`` whose names start with ``prefix``, in no certain order."""
    fs, path = _jvm_fs(spark, root)
    return [status.getPath().toString() for status in fs.listStatus(path)
            if status.isDirectory() and status.getPath().getName().startswith(prefix)]


def list_versions(spark: SparkSession, table_root: str) -> list[str]:
    """Committed version folders of a table (those with a ``_SUCCESS`` marker), oldest first."""
    fs, root = _jvm_fs(spark, table_root)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(status.getPath().toString())
    return sorted(found)


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """A digest of the names, sizes and times of all files under ``paths``: new if one changes."""
    found = []
    for path in paths:
        fs, root = _jvm_fs(spark, path)
        files = fs.listFiles(root, True)
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


class Log:
    """Numbered entries in a folder; each is a small file that appears in one step, whole or not at all."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def numbers(self) -> list[int]:
        fs, folder = _jvm_fs(self.spark, self.folder)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(name) for name in names if name.isdigit())

    def newest(self) -> int:
        """The greatest number, 0 if there is no entry."""
        return max(self.numbers(), default=0)

    def read(self, number: int) -> dict[str, str] | None:
        """One entry, found by its name without listing the others; None if there is none."""
        fs, path = _jvm_fs(self.spark, f"{self.folder}/{number:012d}")
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def append(self, number: int, entry: dict[str, str]) -> bool:
        """Add an entry under ``number``; False if the log has that number already."""
        fs, draft = _jvm_fs(self.spark, f"{self.folder}/.draft-{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(entry).encode()))
        stream.close()
        sc = self.spark.sparkContext
        hadoop = sc._jvm.org.apache.hadoop.fs
        keep = sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
        keep[0] = getattr(hadoop, "Options$Rename").NONE
        try:
            hadoop.FileContext.getFileContext(draft.toUri(), sc._jsc.hadoopConfiguration()).rename(
                draft, hadoop.Path(f"{self.folder}/{number:012d}"), keep)
        except Py4JJavaError as error:
            fs.delete(draft, False)
            if "FileAlreadyExists" in error.java_exception.getClass().getName():
                return False
            raise
        return True


class OutdatedWriter(RuntimeError):
    """Someone else published a version after the one this writer started from."""


class TableStore:
    """Named, versioned Parquet tables under one root folder.

    ``root`` defaults to ``<spark.sql.warehouse.dir>/carecost``. With ``register`` (by default
    for that root only) SQL finds the current version as a view of the table's name. A table or
    view that this store did not make is never replaced.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, register: bool | None = None):
        self.spark = spark
        self.root = (root or f"{warehouse_dir(spark)}/carecost").rstrip("/")
        self.register = root is None if register is None else register

    def table_root(self, name: str) -> str:
        return f"{self.root}/{name}"

    def log(self, name: str) -> Log:
        """The log of a table: each entry has a version's ``folder`` and what its ``inputs`` were."""
        return Log(self.spark, f"{self.table_root(name)}/_log")

    def current(self, name: str) -> int:
        """The number of the newest log entry, 0 if nothing is published."""
        return self.log(name).newest()

    def _newest(self, name: str) -> dict[str, str]:
        log = self.log(name)
        return log.read(log.newest()) or {}

    def publish(self, name: str, folder: str, based_on: int | None = None, inputs: str = "") -> None:
        """Make a version folder the current version; also an earlier one, to return to it.

        ``based_on`` is the entry that the writer started from. If another has been published
        since, the writer is refused. Without it the version replaces whatever is current.
        """
        log = self.log(name)
        while not log.append((log.newest() if based_on is None else based_on) + 1, {"folder": folder, "inputs": inputs}):
            if based_on is not None:
                raise OutdatedWriter(f"{name} has a newer version than entry {based_on}")
        if self.register:
            self._show(name)

    def _show(self, name: str) -> None:
        """Point the view at the current version, in one step if it is there already."""
        query = f"SELECT * FROM parquet.`{self._newest(name)['folder']}`"
        if not self.spark.catalog.tableExists(name):
            self.spark.sql(f"CREATE VIEW {name} AS {query}")
            return
        about = {r.col_name: r.data_type for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if f"`{self.table_root(name)}/" not in about.get("View Text", ""):
            raise RuntimeError(f"{name} exists and is not a view of this store; drop or rename it first")
        self.spark.sql(f"ALTER VIEW {name} AS {query}")

    def exists(self, name: str) -> bool:
        return self.current(name) > 0

    def replace(self, df: DataFrame, name: str, sort_by: Sequence[str] = (), based_on: int | None = None,
                inputs: str = "", row_group_bytes: int = 16 << 20) -> DataFrame:
        """Store ``df`` as the new current version of ``name`` and return it read back.

        With ``sort_by`` equal and neighbouring values lie together, so that a filter on those
        columns reads few row groups. A failed write leaves the current version in place.
        """
        folder = f"{self.table_root(name)}/{_VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by).write if sort_by else df.write
        writer.option("parquet.block.size", row_group_bytes).mode("errorifexists").parquet(folder)
        self.publish(name, folder, based_on, inputs)
        return self.spark.read.parquet(folder)

    def create(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` as table ``name``; fails when the table already exists."""
        if self.exists(name) or (self.register and self.spark.catalog.tableExists(name)):
            raise RuntimeError(f"table {name} already exists")
        return self.replace(df, name, based_on=0)

    def inputs(self, name: str) -> str | None:
        """What the writer of the current version noted as its inputs; None without a version."""
        return self._newest(name).get("inputs")

    def read(self, name: str) -> DataFrame:
        """The current version of ``name``."""
        if not self.exists(name):
            raise FileNotFoundError(f"table {name} has no stored version under {self.root}")
        return self.spark.read.parquet(self._newest(name)["folder"])


def write_records(df: DataFrame, path: str) -> None:
    """Write rows as JSON records (JSON Lines files); fails if ``path`` exists."""
    df.write.mode("errorifexists").json(path)


def write_lines(df: DataFrame, column: str, path: str, order: str) -> None:
    """Write one text column as a single file, one value per line, ordered by ``order``.

    One task sorts and writes the file, which suits line lists such as the description list
    this is used for.
    """
    (df.select(F.col(column).cast("string").alias("value"), F.col(order).alias("_order"))
       .repartition(1).sortWithinPartitions("_order").select("value").write.mode("errorifexists").text(path))


def write_mapping(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write one JSON object from ``key`` to ``value`` as a single text file, keys sorted.

    Keys must be unique. Each pair becomes one line (``"key": "value"``, a comma before every
    pair but the first) between a line ``{`` and a line ``}``, so the object is never built in
    memory: the sorted pairs stream through the one task that writes the file.
    """
    pair = F.regexp_replace(F.to_json(F.create_map(F.col(key).cast("string"), F.col(value).cast("string"))),
                            r"^\{|\}$", "")
    pairs = df.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias("_k"), pair.alias("_p"))
    first = pairs.agg(F.min("_k")).first()[0]
    lines = pairs.select(F.lit(1).alias("_section"), "_k",
                         F.when(F.col("_k") == F.lit(first), F.col("_p")).otherwise(F.concat(F.lit(","), "_p")).alias("value"))
    spark = df.sparkSession
    frame = spark.createDataFrame([(0, "", "{"), (2, "", "}")], "_section int, _k string, value string")
    (lines.unionByName(frame).repartition(1).sortWithinPartitions("_section", "_k").select("value")
          .write.mode("errorifexists").text(path))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "errorifexists") -> None:
    """Store ``df`` in a database table through JDBC. ``mode="overwrite"`` replaces the table
    (as the loader does); the default refuses to touch an existing one."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})
