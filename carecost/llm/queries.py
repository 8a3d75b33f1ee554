"""Each corpus operator applied to the tables of a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.llm import edits, exact, language, packing, passages, phrases, quality, simhash, subwords, toxicity, warc
from carecost.llm.batches import held_out, stored
from carecost.session import checkpoint_dir
from carecost.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return packing.pack(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents for toxicity; a fifth of the labels is held out for measuring."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    scored = toxicity.toxicity(docs, labels.where(~held_out("doc_id")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint all documents and group those that differ in at most two bits."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 13 words or more that an earlier document has."""
    kept = passages.remove_repeated_passages(read_table(spark, sf_dir, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of all documents; a fifth of the labels is held out for measuring."""
    docs = read_table(spark, sf_dir, "documents")
    found = language.identify_language(docs, docs.where(~held_out("doc_id")))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z."""
    return exact.exact_groups(read_table(spark, sf_dir, "documents"))


def edit_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint all documents and an edited copy of each, and group near copies."""
    found = edits.edited_fingerprints(read_table(spark, sf_dir, "documents"))
    prints = stored(found.select("*", F.sha2("edited_text", 256).alias("edited_sha256")).drop("edited_text"), "edits")
    near = stored(edits.near_copies(prints), "near-copies")
    return prints.join(near, "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
        F.coalesce("near_id", "doc_id").alias("near_id"))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as WARC archives under the shared checkpoint folder and read them back."""
    path = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, sf_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents as SentencePiece ids and decode them again."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = subwords.encode(read_table(spark, sf_dir, "documents"), model)
    return subwords.decode(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", F.sha2("text", 256).alias("decoded_sha256"))


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count what shows the quality of all documents and decide which to keep."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    judged = quality.quality(docs, labels.where(~held_out("doc_id")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "score")


def mine_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 most strongly associated phrases of each language of the documents."""
    return phrases.collocations(read_table(spark, sf_dir, "documents"))
