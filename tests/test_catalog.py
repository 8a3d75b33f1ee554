"""Catalog reconciliation against plain-Python restatements, plus the null-code cases."""

from __future__ import annotations

import os

import duckdb
import pytest

from carecost.operators import catalog
from carecost.plans import queries as q


def _catalog(base: str) -> list[tuple]:
    path = os.path.join(base, "code_catalog.parquet")
    return duckdb.sql(f"SELECT HCPC, long_description, short_description FROM '{path}'").fetchall()


def _generated(spark, base) -> dict:
    return {r.HCPCS_Cd: r.short_description for r in q.generated_descriptions(spark, base).collect()}


def _merged(spark, base) -> set:
    gen = _generated(spark, base)
    cat = _catalog(base)
    described = {(c, l if l is not None else (s if s is not None else gen.get(c) if c is not None else None))
                 for c, l, s in cat}
    codes = {c for c, _, _ in cat}
    only = set() if None in codes else {(k, v) for k, v in gen.items() if k not in codes}
    return described | only


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_describe_catalog(spark, request, folder):
    base = request.getfixturevalue(folder)
    gen = _generated(spark, base)
    want = sorted(((c, l if l is not None else s if s is not None else (gen.get(c) if c is not None else None))
                   for c, l, s in _catalog(base)), key=repr)
    got = sorted((tuple(r) for r in q.describe_catalog(spark, base).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_merge_attach_conflicts(spark, request, folder):
    base = request.getfixturevalue(folder)
    merged = _merged(spark, base)
    assert {tuple(r) for r in q.merge_descriptions(spark, base).collect()} == merged
    assert q.merge_descriptions(spark, base).count() == len(merged)

    chosen: dict = {}
    for c, d in merged:
        if c is None:
            continue
        chosen.setdefault(c, set())
        if d is not None:
            chosen[c].add(d)
    stats = {(r.Rndrng_Prvdr_St1, r.HCPCS_Cd) for r in q.build_price_stats(spark, base).collect()}
    want = {(st, cd, (min(chosen[cd]) if chosen.get(cd) else None)) for st, cd in stats}
    got = [tuple(r) for r in q.attach_descriptions(spark, base).collect()]
    assert len(got) == len(stats) and set(got) == want

    conflicts = {(c, len(ds), min(ds)) for c, ds in chosen.items() if len(ds) >= 2}
    assert {tuple(r) for r in q.catalog_conflicts(spark, base).collect()} == conflicts

    enriched = q.enrich_descriptions(spark, base)
    assert enriched.columns[-1] == "HCPCS_Description"
    assert {(r.Rndrng_Prvdr_St1, r.HCPCS_Cd, r.HCPCS_Description) for r in enriched.collect()} == want


def test_generated_only_follows_not_in(spark):
    # Made-up codes and descriptions for the test.
    gen = spark.createDataFrame([("A", "a"), ("B", "b")], "HCPCS_Cd string, short_description string")
    with_null = spark.createDataFrame([("A", None, None), (None, "x", "y")],
                                      "HCPC string, long_description string, short_description string")
    assert catalog.generated_only(gen, with_null, null_aware=True).count() == 0
    assert [tuple(r) for r in catalog.generated_only(gen, with_null, null_aware=False).collect()] == [("B", "b")]


def test_attach_keeps_old_value_when_unmatched_and_takes_null_when_matched(spark):
    # Made-up price rows and descriptions for the test.
    stats = spark.createDataFrame([("s1", "A", "old"), ("s2", "B", "keep")],
                                  "Rndrng_Prvdr_St1 string, HCPCS_Cd string, HCPCS_Description string")
    pairs = spark.createDataFrame([("A", None)], "hcpcs_cd string, descr string")
    got = {r.HCPCS_Cd: r.HCPCS_Description for r in catalog.attach_descriptions(stats, pairs).collect()}
    assert got == {"A": None, "B": "keep"}


def test_describe_prefers_long_then_short_then_generated(spark):
    # Made-up catalog rows for the test.
    cat = spark.createDataFrame([("A", None, "s"), ("B", None, None), ("C", "", "s"), (None, None, None)],
                                "HCPC string, long_description string, short_description string")
    gen = spark.createDataFrame([("B", "g"), ("A", "g2")], "HCPCS_Cd string, short_description string")
    got = sorted((tuple(r) for r in catalog.describe_catalog(cat, gen).collect()), key=repr)
    assert got == sorted([("A", "s"), ("B", "g"), ("C", ""), (None, None)], key=repr)
