"""Turn raw documents into packed training sequences, one stage after another.

Each stage gets the documents that the one before it kept, written as Parquet and read again,
so a stage can be repeated by itself. Every stage but the last returns the columns of
``documents``. Every row is judged by itself, also rows that share an id or have none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.llm.batches import held_out, stored
from carecost.llm.exact import exact_groups
from carecost.llm.language import identify_language
from carecost.llm.packing import pack
from carecost.llm.passages import remove_repeated_passages
from carecost.llm.queries import tokenizer_file
from carecost.llm.simhash import near_duplicates
from carecost.operators.ranking import global_rank
from carecost.sources.tables import read_table


def _with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_key`` that no two rows share, in the order of their ids.

    That is the id itself where ids are unique. Otherwise rows are numbered, those without an id
    first, and written, so that a row has the same number on every use.
    """
    repeated = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
    if repeated.isEmpty():
        return docs.withColumn("row_key", F.col("doc_id"))
    return stored(global_rank(docs, ["doc_id"], "row_key"), "keyed")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs``, which have keys, without the rows whose key is the ``doc_id`` of ``rejected``.

    The keys are written first: Spark then knows whether they are few enough to be sent to the
    documents, or whether both have to be shuffled.
    """
    keys = stored(rejected.select(F.col("doc_id").alias("row_key")), "rejected")
    return docs.join(keys, "row_key", "left_anti").drop("row_key")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a text in some language; texts that are null or have no letter go.

    All others stay, also if there are no labels to tell their language by.
    """
    keyed = _with_keys(docs)
    found = identify_language(keyed, docs.where(~held_out("doc_id")), id_col="row_key")
    return _without(keyed, found.where(F.col("score") == 0))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts: the one with the largest id."""
    keyed = _with_keys(docs)
    return _without(keyed, exact_groups(keyed, id_col="row_key").where(~F.col("kept")))


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    keyed = _with_keys(docs)
    groups = near_duplicates(keyed, shingle=3, distance=2, id_col="row_key")
    return _without(keyed, groups.where("doc_id != component_id"))


def own_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 13 words or more that an earlier one has.

    A text that loses words has the others joined by one space; any other stays as it is.
    """
    others = [column for column in docs.columns if column != "text"]
    cut = remove_repeated_passages(docs, window=13, keep=others)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[(new[c] if c in new else F.col("kept")[c]).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 4096 tokens."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"), remembered=100_000)  # workers still hold memory of earlier stages


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("repeated passages", own_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
