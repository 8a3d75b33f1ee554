"""The whole jobs: load prices, describe codes, build the code mapping, geocode providers.

Each job reads a folder of input tables, stores its results as new versions of named tables
in a ``TableStore`` and returns the main result read back from storage.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.operators import catalog, cleaning, codelines, generation, geo
from carecost.plans.inputs import Inputs
from carecost.schema import CODE, PATIENT, ZIP
from carecost.sources.sinks import TableStore, fingerprint, write_lines, write_mapping, write_records
from carecost.sources.tables import read_catalog, read_code_lines, read_dictionary

PRICE_TABLE = "zip_stats_df"
QUARANTINE_TABLE = "service_rejects"
REFERENCE_TABLE = "hcpcs_reference"
RESPONSES_TABLE = "hcpcs_responses"
PARSE_REJECTS_TABLE = "hcpcs_parse_failures"
GENERATED_TABLE = "hcpcs_generated"
FULL_TABLE = "hcpcs_full"
DESCRIBED_TABLE = "zip_stats_described"
LOCATIONS_TABLE = "provider_locations"
PROCEDURES_TABLE = "procedure_list"


def export_path(store: TableStore, name: str) -> str:
    """A fresh folder for one export, never an existing path."""
    return f"{store.root}/exports/{name}/run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def store_rejects(src: Inputs, store: TableStore | None = None) -> DataFrame:
    """Store the service rows that a load drops, with their first reason, as ``service_rejects``."""
    return (store or TableStore(src.spark)).replace(
        cleaning.cleaning_rejects(src.services, src.code_list), QUARANTINE_TABLE,
        inputs=fingerprint(src.spark, src.price_files))


def load_prices(src: Inputs, store: TableStore | None = None) -> DataFrame:
    """Clean the service rows, quarantine the rejects and store the street and code prices.

    Rejected rows (with their first reason) go to ``service_rejects``; accepted rows are
    aggregated into ``zip_stats_df``, sorted by ZIP and code for lookups. Both are new table
    versions, so a rerun replaces them. With ``inputs.RawFiles`` the load starts from CSV files.
    """
    store = store or TableStore(src.spark)
    store_rejects(src, store)
    return store.replace(src.price_stats, PRICE_TABLE, sort_by=[ZIP, CODE], inputs=fingerprint(src.spark, src.price_files))


def current_load(src: Inputs, store: TableStore | None = None) -> tuple[DataFrame, DataFrame]:
    """The stored price table and the stored rejects of ``src``.

    They are loaded first if there are none yet, or if the stored ones come from other files or
    from files that have changed since.
    """
    store = store or TableStore(src.spark)
    files = fingerprint(src.spark, src.price_files)
    if not files == store.inputs(PRICE_TABLE) == store.inputs(QUARANTINE_TABLE):
        load_prices(src, store)
    return store.read(PRICE_TABLE), store.read(QUARANTINE_TABLE)


def price_versions(store: TableStore) -> DataFrame:
    """What each stored version of the price table holds, and whether readers find it now.

    A version keeps the number it was first published under, also after a return to it.
    """
    log = store.log(PRICE_TABLE)
    folders = {number: log.read(number)["folder"] for number in log.numbers()}
    first = {folder: number for number, folder in reversed(folders.items())}
    versions = [store.spark.read.parquet(folder).agg(
        F.lit(number).alias("version"), F.count(F.lit(1)).alias("n_prices"), F.count_distinct(CODE).alias("n_codes"),
        F.coalesce(F.sum("provider_count"), F.lit(0)).alias("n_offers"), F.avg(PATIENT).alias("mean_patient"),
        F.lit(folder == folders[max(folders)]).alias("is_current")) for folder, number in first.items()]
    return reduce(DataFrame.unionByName, versions)


def load_price_stats(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """:func:`load_prices` from a folder of tables."""
    return load_prices(Inputs(spark, base_dir), store)


def load_catalog(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the catalog's three description columns as ``hcpcs_reference``."""
    store = store or TableStore(spark)
    return store.replace(Inputs(spark, base_dir).catalog, REFERENCE_TABLE)


def generated_dictionary(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Parse the recorded model answers and store the generated code dictionary."""
    store = store or TableStore(spark)
    pairs = generation.parse_responses(Inputs(spark, base_dir).responses)
    return store.replace(generation.generated_descriptions(pairs), GENERATED_TABLE)


def enrich_descriptions(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                        complete: Callable[[str], str] | None = None,
                        batch_size: int = 100) -> DataFrame:
    """Whole description job.

    Stores the catalog (``hcpcs_reference``), the model's raw answers (``hcpcs_responses``,
    stored once before parsing), the answers that fail to parse, the generated dictionary
    (``hcpcs_generated`` plus a JSON records export), the merged descriptions
    (``hcpcs_full``) and finally the price table with descriptions under a new name
    (``zip_stats_described``). With ``complete`` the model is called for the batches of
    missing codes; without it the recorded answers in ``model_responses`` are used. Every answer
    is kept in ``model_answers`` beside the tables, and its prompt is not asked again by a rerun.
    """
    store = store or TableStore(spark)
    src = Inputs(spark, base_dir)
    prices, _ = current_load(src, store)
    reference = store.replace(src.catalog, REFERENCE_TABLE)
    if complete is not None:
        batches = generation.batch_codes(catalog.missing_codes(prices, reference), batch_size)
        answers = generation.generate_descriptions(generation.build_prompts(batches), complete,
                                                   record=f"{store.root}/model_answers")
    else:
        answers = src.responses.select("batch_id", "attempt", "response", "error")
    answers = store.replace(answers, RESPONSES_TABLE)
    store.replace(generation.parse_failures(answers), PARSE_REJECTS_TABLE)
    generated = store.replace(
        generation.generated_descriptions(generation.parse_responses(answers)), GENERATED_TABLE)
    write_records(generated, export_path(store, GENERATED_TABLE))
    full = store.replace(catalog.merge_descriptions(reference, generated), FULL_TABLE)
    return store.replace(catalog.described_price_table(prices, full), DESCRIBED_TABLE)


def build_code_mapping(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Whole text job: write the raw description lines, expand abbreviations and write one
    JSON object from code to expanded description. Returns the mapping as rows."""
    store = store or TableStore(spark)
    src = Inputs(spark, base_dir)
    split = codelines.split_code_lines(src.code_lines)
    write_lines(split, "description", export_path(store, "description_lines"), "line_no")
    mapping = codelines.code_mapping(src.code_lines, src.abbreviations)
    write_mapping(mapping, "code", "description", export_path(store, "code_mapping"))
    return mapping


def build_procedure_list(prices: DataFrame, workbooks: str, code_lines: str, dictionary: str,
                         store: TableStore | None = None) -> DataFrame:
    """Store every priced procedure in plain words as ``procedure_list``, for patients to choose from.

    ``prices`` is the street and code price table. The texts come from raw files: a folder of
    ``.xlsx`` code workbooks, tab-separated code lines, and a JSON object of abbreviations.
    """
    spark = prices.sparkSession
    abbreviations = read_dictionary(spark, dictionary)
    mapping = codelines.code_mapping(read_code_lines(spark, code_lines), abbreviations)
    found = codelines.procedure_list(prices, mapping, read_catalog(spark, workbooks), abbreviations)
    return (store or TableStore(spark)).replace(found, PROCEDURES_TABLE)


def geocode_providers(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Place every provider and store the result as ``provider_locations``."""
    store = store or TableStore(spark)
    src = Inputs(spark, base_dir)
    placed = geo.geocode(geo.provider_directory(src.located), src.address_points, src.zip_centroids)
    return store.replace(placed, LOCATIONS_TABLE)
