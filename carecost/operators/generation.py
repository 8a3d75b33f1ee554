"""Generate descriptions for undescribed codes with a language model, and parse the answers.

The codes to describe are cut into sorted batches, each batch becomes one prompt, and a
caller-supplied ``complete(prompt) -> str`` runs on the executors (one call per batch, batches
spread over tasks). A model call is neither free nor repeatable, and Spark may rerun a task, so
each answer can be recorded as soon as it is there, and is then never asked for again.

Answers are repaired (fences and outer square brackets), parsed as one strict JSON object,
and merged so that a later batch or attempt replaces an earlier one. Answers that fail to
parse go to a rejects table with the start of their text.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.functions.jsontext import parse_json_object, repair_json
from carecost.operators.catalog import last_per_key
from carecost.operators.ranking import global_rank
from carecost.schema import CODE
from carecost.sources.sinks import is_directory

# Python workers may not have this package on their path, so the functions that run inside
# them are shipped by value rather than by module reference.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROMPT_TEMPLATE = (
    "You are helping to label medical procedure codes. For each HCPCS code listed below, "
    "write a plain-language description of at most 15 words. Answer with a single JSON "
    "object that maps each code to its description, and nothing else. Codes: %s"
)


def batch_codes(codes: DataFrame, size: int = 100, column: str = "code") -> DataFrame:
    """Cut the codes, sorted by code point, into consecutive batches of ``size``.

    One row per batch: ``batch_id`` from 0, ``codes`` in order, ``n_codes``. Every batch but
    the last is full. Ranks come from a range-partitioned sort, not a one-task window.
    """
    ranked = global_rank(codes.select(F.col(column).alias("code")), ["code"], "_pos")
    batches = ranked.withColumn("batch_id", F.floor(F.col("_pos") / size).cast("long"))
    return (batches.groupBy("batch_id")
                   .agg(F.sort_array(F.collect_list("code")).alias("codes"))
                   .select("batch_id", "codes", F.size("codes").cast("int").alias("n_codes")))


def build_prompts(batches: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """One prompt per batch that lists every code of the batch."""
    return batches.select("batch_id", "codes",
                          F.format_string(template, F.array_join("codes", ", ")).alias("prompt"))


def _calls(complete: Callable[[str], str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Call the model once for each ``prompt`` of a task; a failed call gives its error instead."""

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            responses, errors = [], []
            for prompt in batch["prompt"]:
                try:
                    responses.append(complete(prompt))
                    errors.append(None)
                except Exception as exc:  # the error text is the result for this batch
                    responses.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield batch.assign(response=responses, error=errors)

    return call


def generate_descriptions(prompts: DataFrame, complete: Callable[[str], str], partitions: int = 8,
                          record: str | None = None) -> DataFrame:
    """Call ``complete`` once per prompt on the executors.

    Returns ``batch_id``, ``attempt`` (1), ``response`` and ``error``: a failed call records
    its error and the other batches go on. ``partitions`` is the number of concurrent calls.

    With ``record``, a folder that all machines share, every answer is written there as soon as
    its call is over, and a prompt that has an answer is not asked again: neither by a task that
    Spark repeats nor by a later run. Without it the result is computed anew on every use, so
    store it before reading it twice.
    """
    src = prompts.select("batch_id", "prompt")
    if record is None:
        answers = src.repartition(partitions).mapInPandas(
            _calls(complete), "batch_id long, prompt string, response string, error string")
        return answers.select("batch_id", F.lit(1).alias("attempt"), "response", "error")
    answers = _ask_once(src.select("prompt").distinct(), complete, partitions, record)
    return src.join(answers, "prompt", "left").select("batch_id", F.lit(1).alias("attempt"), "response", "error")


def _ask_once(prompts: DataFrame, complete: Callable[[str], str], partitions: int, record: str) -> DataFrame:
    """Ask the prompts that ``record`` has no answer to, and return one row per recorded prompt.

    A task makes one call, and its file reaches the record when the task ends, whatever happens
    to the others (version 2 of Hadoop's file committer).
    """
    spark = prompts.sparkSession
    schema = "prompt string, response string, error string"

    def recorded() -> DataFrame:
        rows = spark.read.schema(schema).parquet(record) if is_directory(spark, record) else spark.createDataFrame([], schema)
        return rows.groupBy("prompt").agg(F.max("response").alias("response"), F.max("error").alias("error"))

    answered = recorded().where("response IS NOT NULL")
    pending = sorted(r.prompt for r in prompts.join(answered, "prompt", "left_anti").collect())  # one per hundred codes
    for at in range(0, len(pending), partitions):
        wave = spark.createDataFrame([(prompt,) for prompt in pending[at:at + partitions]], "prompt string")
        (wave.coalesce(1).repartition(min(partitions, len(pending) - at)).mapInPandas(_calls(complete), schema).write
             .option("mapreduce.fileoutputcommitter.algorithm.version", "2").mode("append").parquet(record))
    return recorded().withColumn("error", F.when(F.col("response").isNull(), F.col("error")))


def repair_responses(responses: DataFrame) -> DataFrame:
    """The repaired text of every answer that has one."""
    return (responses.where(F.col("response").isNotNull())
                     .select("batch_id", "attempt", repair_json("response").alias("repaired")))


def _parsed(responses: DataFrame) -> DataFrame:
    repaired = repair_responses(responses)
    return repaired.withColumn("_parsed", parse_json_object("repaired"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Code and description pairs of every answer that is one strict JSON object."""
    parsed = _parsed(responses).where(F.col("_parsed.ok"))
    return parsed.select("batch_id", "attempt", F.inline("_parsed.pairs")).select(
        "batch_id", "attempt", F.col("name").alias(CODE), F.col("value").alias("short_description"))


def parse_failures(responses: DataFrame, snippet_chars: int = 200) -> DataFrame:
    """Failed calls (with their error) and answers that do not parse (with a snippet)."""
    failed_calls = responses.where(F.col("response").isNull()).select(
        "batch_id", "attempt", F.col("error").alias("reason"), F.lit(None).cast("string").alias("snippet"))
    bad = _parsed(responses).where(~F.col("_parsed.ok")).select(
        "batch_id", "attempt", F.lit("invalid JSON").alias("reason"),
        F.substring("repaired", 1, snippet_chars).alias("snippet"))
    return failed_calls.unionByName(bad)


def generated_descriptions(pairs: DataFrame) -> DataFrame:
    """One description per code: the one from the greatest batch, then the greatest attempt."""
    return last_per_key(pairs, CODE, "short_description", ["batch_id", "attempt"]).select(
        CODE, "short_description")


__all__ = [
    "PROMPT_TEMPLATE", "batch_codes", "build_prompts", "generate_descriptions",
    "generated_descriptions", "parse_failures", "parse_responses", "repair_responses",
]
