"""Whole jobs: what they store and write, and that a rerun replaces rather than appends."""

from __future__ import annotations

import glob
import json
import os
import re
import tempfile

from pyspark.sql import functions as F

from carecost.operators import catalog
from carecost.plans import jobs
from carecost.plans import queries as q
from carecost.sources.sinks import TableStore


def _fake_model(prompt: str) -> str:
    # A made-up model for the test: it describes every listed code, inside a code fence.
    codes = re.search(r"Codes: (.*)\Z", prompt, flags=re.S).group(1).split(", ")
    return "```json\n" + json.dumps({c: f"Made-up text for {c}" for c in codes}) + "\n```"


def test_enrichment_with_a_model_call_stores_every_step(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="jobs-enrich-"))
    described = jobs.enrich_descriptions(spark, small_dir, store, complete=_fake_model, batch_size=50)
    for name in (jobs.PRICE_TABLE, jobs.REFERENCE_TABLE, jobs.RESPONSES_TABLE, jobs.PARSE_REJECTS_TABLE,
                 jobs.GENERATED_TABLE, jobs.FULL_TABLE, jobs.DESCRIBED_TABLE):
        assert store.exists(name), name
    missing = q.missing_codes(spark, small_dir)
    generated = store.read(jobs.GENERATED_TABLE)
    assert generated.count() == missing.count()
    assert store.read(jobs.PARSE_REJECTS_TABLE).count() == 0
    # Every price row is kept. Generated-only text reaches the price rows only when no catalog
    # code is null (SQL NOT IN semantics); these tables have null catalog codes.
    assert described.count() == q.build_price_stats(spark, small_dir).count()
    made_up = described.where(F.col("HCPCS_Description").startswith("Made-up text for "))
    has_null = catalog.catalog_has_null_code(q.Inputs(spark, small_dir).catalog)
    assert made_up.select("HCPCS_Cd").distinct().count() == (0 if has_null else missing.count())
    exports = glob.glob(os.path.join(store.root, "exports", jobs.GENERATED_TABLE, "run=*", "part-*.json"))
    assert exports


def test_rerun_replaces_the_price_table(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="jobs-rerun-"))
    first = jobs.load_price_stats(spark, small_dir, store).count()
    second = jobs.load_price_stats(spark, small_dir, store).count()
    assert first == second == store.read(jobs.PRICE_TABLE).count()
    assert store.read(jobs.QUARANTINE_TABLE).count() == q.cleaning_rejects(spark, small_dir).count()


def test_code_mapping_job_writes_lines_and_object(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="jobs-text-"))
    mapping = {r.code: r.description for r in jobs.build_code_mapping(spark, small_dir, store).collect()}
    [lines_file] = glob.glob(os.path.join(store.root, "exports", "description_lines", "run=*", "part-*"))
    with open(lines_file, encoding="utf-8") as fh:
        written = fh.read().split("\n")
    expected = [r.description for r in q.split_code_lines(spark, small_dir).orderBy("line_no").collect()]
    assert written == expected + [""]
    [map_file] = glob.glob(os.path.join(store.root, "exports", "code_mapping", "run=*", "part-*"))
    with open(map_file, encoding="utf-8") as fh:
        assert json.loads(fh.read()) == mapping


def test_stored_prices_are_loaded_again_only_after_a_change(spark, small_dir):
    store, folder = (TableStore(spark, tempfile.mkdtemp(prefix="jobs-current-")), tempfile.mkdtemp(prefix="jobs-inputs-"))
    for name in ("provider_services", "code_list"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    src = q.Inputs(spark, folder)
    before = jobs.current_load(src, store)[0].count()
    assert jobs.current_load(src, store)[0].count() == before and store.current(jobs.PRICE_TABLE) == 1
    src.kept.limit(1).selectExpr("src_line").join(src.services, "src_line").withColumn(
        "Rndrng_Prvdr_St1", F.lit("1 New Street")).select(*src.services.columns).write.mode("append").parquet(f"{folder}/provider_services.parquet")
    assert jobs.current_load(src, store)[0].count() == before + 1 and store.current(jobs.PRICE_TABLE) == 2
