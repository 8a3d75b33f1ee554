"""Laws the operators keep on any input: filters split their input, updates keep row counts,
and results do not depend on how the rows are partitioned."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from carecost.operators import catalog, cleaning, pricing

CODES = st.sampled_from(["99213", "99212", "0001U", " 99213", "g0008", "A0425"])


@settings(max_examples=25, deadline=None)
@given(st.lists(CODES, max_size=30), st.lists(CODES, min_size=1, max_size=6))
def test_keep_and_exclude_split_the_rows(spark, row_codes, listed):
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(row_codes)], "src_line long, HCPCS_Cd string")
    code_list = spark.createDataFrame([(i, c, "d") for i, c in enumerate(listed)],
                                      "line_no int, code string, description string")
    kept = {r.src_line for r in cleaning.filter_codes(rows, code_list, keep=True).collect()}
    dropped = {r.src_line for r in cleaning.filter_codes(rows, code_list, keep=False).collect()}
    assert kept | dropped == set(range(len(row_codes))) and not kept & dropped
    assert kept == {i for i, c in enumerate(row_codes) if c in set(listed)}


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(CODES, st.one_of(st.none(), st.sampled_from(["a", "b", "", "B"]))), max_size=12),
       st.lists(CODES, max_size=10))
def test_attach_never_changes_the_row_count(spark, pairs, stat_codes):
    stats = spark.createDataFrame([(f"s{i}", c) for i, c in enumerate(stat_codes)],
                                  "Rndrng_Prvdr_St1 string, HCPCS_Cd string")
    desc = spark.createDataFrame(pairs, "hcpcs_cd string, descr string")
    out = catalog.attach_descriptions(stats, desc).collect()
    assert len(out) == len(stat_codes)
    chosen = {}
    for c, d in pairs:
        chosen.setdefault(c, [])
        if d is not None:
            chosen[c].append(d)
    for r in out:
        want = min(chosen[r.HCPCS_Cd]) if chosen.get(r.HCPCS_Cd) else None
        assert r.HCPCS_Description == want


def test_price_stats_do_not_depend_on_partitioning(spark, small_dir):
    from carecost.plans.inputs import Inputs

    rows = Inputs(spark, small_dir).kept
    one = pricing.street_code_stats(rows.coalesce(1))
    many = pricing.street_code_stats(rows.repartition(7))
    key = ["Rndrng_Prvdr_St1", "HCPCS_Cd"]
    a = {tuple(r[k] for k in key): r for r in one.collect()}
    b = {tuple(r[k] for k in key): r for r in many.collect()}
    assert a.keys() == b.keys()
    for k in a:
        ra, rb = a[k], b[k]
        assert ra.provider_count == rb.provider_count and ra.Rndrng_Prvdr_Zip5 == rb.Rndrng_Prvdr_Zip5
        assert ra.Rndrng_Prvdr_Last_Org_Name == rb.Rndrng_Prvdr_Last_Org_Name
        assert abs(ra.Avg_Sbmtd_Chrg - rb.Avg_Sbmtd_Chrg) <= 1e-9 * max(1.0, abs(ra.Avg_Sbmtd_Chrg))


def test_group_ranks_across_partitions_match_sql_rank(spark):
    from carecost.operators.ranking import group_ranks

    # One hot group spread over every range partition, one small group, many ties.
    rows = [("hot", i, float(i % 37)) for i in range(3000)] + [("small", i, float(i)) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, id long, x double").repartition(5)
    got = {(r.g, r.id): (r.rank, r.group_size) for r in group_ranks(df, ["g"], "x").collect()}
    want = {}
    for g in ("hot", "small"):
        xs = sorted(x for gg, _, x in rows if gg == g)
        for gg, i, x in rows:
            if gg == g:
                want[(g, i)] = (xs.index(x) + 1, len(xs))
    assert got == want


def test_exact_median_of_a_hot_group(spark):
    rows = [("hot", float(v)) for v in range(10_001)] + [("even", 1.0), ("even", 4.0)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(6)
    got = {r.g: r.x for r in pricing.exact_medians(df, "g", ["x"]).collect()}
    assert got == {"hot": 5000.0, "even": 2.5}


def test_global_rank_keeps_every_row(spark):
    from carecost.operators.ranking import global_rank

    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        for rows in (50_000, 400_000):
            df = spark.range(rows).selectExpr("hash(id) * 4294967296 + id AS k", "concat('v', id) AS v")
            ranked = global_rank(df, ["k"], "r").selectExpr("count(*) n", "count(DISTINCT r) d", "min(r) a", "max(r) b", "count(v) v")
            assert tuple(ranked.first()) == (rows, rows, 0, rows - 1, rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_prices_do_not_depend_on_partitioning(spark, small_dir):
    from carecost.operators.pricing import street_code_stats
    from carecost.plans.inputs import Inputs

    kept = Inputs(spark, small_dir).kept
    one, other = street_code_stats(kept.repartition(1)), street_code_stats(kept.repartition(7, "src_line"))
    assert sorted(map(str, one.collect())) == sorted(map(str, other.collect()))
