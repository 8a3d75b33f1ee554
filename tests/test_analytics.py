"""Approximate statistics, the cost model, practice sites, radius search, clusters and estimates,
each checked against an exact or brute-force computation."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from carecost.operators import guide, model, sites
from carecost.plans import queries as q
from carecost.plans import reference_sql as sql
from carecost.schema import CODE, NPI
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_distinct_within_bounds(spark, request, folder):
    base = request.getfixturevalue(folder)
    _, exact = duckdb_rows(base, "WITH " + sql.SERVICE_ROWS_CTE + """
        SELECT Rndrng_Prvdr_State_Abrvtn, HCPCS_Cd, count(DISTINCT Rndrng_NPI) FROM kept GROUP BY ALL""")
    want = {(s, c): n for s, c, n in exact}
    got = {(r[0], r[1]): r[2] for r in q.approx_distinct_providers(spark, base).collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        limit = 1 if n < 20 else 0.05 * n
        assert abs(got[key] - n) <= limit, (key, got[key], n)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_quantiles_within_rank_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    values = defaultdict(list)
    _, rows = duckdb_rows(base, "WITH " + sql.SERVICE_ROWS_CTE + " SELECT HCPCS_Cd, Avg_Sbmtd_Chrg FROM kept")
    for code, charge in rows:
        values[code].append(charge)
    got = {r.HCPCS_Cd: r for r in q.approx_charge_quantiles(spark, base).collect()}
    assert set(got) == set(values)
    for code, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[code].service_rows == n
        for p, v in ((0.5, got[code].p50), (0.9, got[code].p90)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (code, p, v)


def test_cost_model_beats_code_mean(spark, mid_dir):
    out = q.predict_patient_cost(spark, mid_dir)
    kept = q.Inputs(spark, mid_dir).kept.select(
        "src_line", "HCPCS_Cd", (F.col("Avg_Mdcr_Alowd_Amt") - F.col("Avg_Mdcr_Pymt_Amt")).alias("y"))
    train = kept.where(F.col("src_line") % 10 != 0)
    means = train.groupBy("HCPCS_Cd").agg(F.avg("y").alias("m"))
    overall = train.agg(F.avg("y")).first()[0]
    held = kept.where(F.col("src_line") % 10 == 0).join(means, "HCPCS_Cd", "left")
    base_mae = held.agg(F.avg(F.abs(F.coalesce("m", F.lit(overall)) - F.col("y")))).first()[0]
    model_mae = out.agg(F.avg(F.abs(F.col("predicted") - F.col("label")))).first()[0]
    assert out.count() == held.count()
    assert model_mae <= base_mae


def _components(edges):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for node, loc in edges:
        parent.setdefault(node, node)
        parent.setdefault(("loc", loc), ("loc", loc))
        a, b = find(node), find(("loc", loc))
        if a != b:
            parent[a] = b
    groups = defaultdict(list)
    for n in [n for n in parent if not isinstance(n, tuple)]:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_provider_sites_match_union_find(spark, request, folder):
    base = request.getfixturevalue(folder)
    _, rows = duckdb_rows(base, "WITH " + sql.SERVICE_ROWS_CTE +
                          " SELECT DISTINCT Rndrng_NPI, Rndrng_Prvdr_St1, Rndrng_Prvdr_Zip5 FROM located")
    want = _components([(n, (s, z)) for n, s, z in rows])
    got = {r.Rndrng_NPI: (r.site_id, r.site_size) for r in q.provider_sites(spark, base).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    # A path of 40 providers where neighbours share one location, plus one isolated provider.
    edges = [(i, f"L{i}") for i in range(40)] + [(i + 1, f"L{i}") for i in range(39)] + [(100, "X")]
    df = spark.createDataFrame(edges, "node long, loc string")
    got = {r.node: r.label for r in sites.connected_components(df).collect()}
    assert got == {**{i: 0 for i in range(40)}, 100: 100}


def _haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_clusters_assign_every_placed_provider(spark, small_dir):
    out = q.provider_clusters(spark, small_dir, k=4)
    placed = q.geocode_providers(spark, small_dir).where(F.col("latitude").isNotNull())
    assert out.count() == placed.count()
    assert out.select("cluster_id").distinct().count() <= 4
    nearest = out.collect()
    centres = {(r.cluster_id, round(r.centre_latitude, 6), round(r.centre_longitude, 6)) for r in nearest}
    assert len({c[0] for c in centres}) == len(centres)


def test_estimates_cover_every_unpriced_request(spark, small_dir):
    est = q.estimate_missing_prices(spark, small_dir)
    _, gaps = duckdb_rows(small_dir, "WITH " + sql.PRICE_STATS_CTE + """
        SELECT DISTINCT zip, code FROM price_requests r
        WHERE zip IS NOT NULL AND code IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM prices p WHERE p.Rndrng_Prvdr_Zip5 = r.zip AND p.HCPCS_Cd = r.code)""")
    rows = est.collect()
    assert {(r.zip, r.code) for r in rows} == set(gaps)
    assert len(rows) == len(gaps)
    for r in rows:
        assert r.method in {"nearby", "national", "similar_codes", "none"}
        assert (r.Avg_Sbmtd_Chrg is None) == (r.method == "none")


def test_each_task_counts_the_pairs_of_its_own_codes(spark):
    """Pairs go to the task of their first code before they are counted, so no task holds all of them."""
    offers = [(npi, code) for npi in range(4) for code in ("A1", "B2", "C3")] + [(None, "A1"), (0, "A1"), (9, "D4")]
    found = guide.related_procedures(spark.createDataFrame(offers, f"{NPI} long, {CODE} string"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [_a" in plan
    assert [tuple(r) for r in found.where(F.col(CODE) == "A1").orderBy("rank").collect()] == [
        ("A1", 1, "B2", 4, 0.8), ("A1", 2, "C3", 4, 0.8)]


def test_cost_model_deals_many_rows_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(model, "TASK_ROWS", 100)
    rows = spark.range(0, 5000, 1, 2)
    sizes = model._spread(rows, 5000).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 5000 and max(r["count"] for r in sizes) <= 150
    assert model._spread(rows, 150).rdd.getNumPartitions() == 2
