"""Model answer repair and strict parsing, batching and prompts, checked against plain Python."""

from __future__ import annotations

import json
import os
import tempfile
import time

import duckdb
import pytest

from carecost.functions.jsontext import parse_object
from carecost.operators import generation
from carecost.plans import queries as q


def _responses(base: str) -> list[tuple]:
    path = os.path.join(base, "model_responses.parquet")
    return duckdb.sql(f"SELECT batch_id, attempt, response, error FROM '{path}'").fetchall()


def _repair(text: str) -> str:
    s = text.strip()
    if s.startswith("```json"):
        s = s[len("```json"):]
    if s.endswith("```"):
        s = s[:-3]
    s = s.strip()
    if s.startswith("["):
        s = "{" + s[1:]
    if s.endswith("]"):
        s = s[:-1] + "}"
    return s


def _strict(text: str):
    def reject(token):
        raise ValueError(token)

    try:
        obj = json.loads(text, parse_constant=reject)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_repair_matches_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {(r.batch_id, r.attempt): r.repaired for r in q.repair_responses(spark, base).collect()}
    want = {(b, a): _repair(t) for b, a, t, _ in _responses(base) if t is not None}
    assert got == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_parse_and_failures_match_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    want_pairs, want_fail = set(), set()
    for b, a, t, err in _responses(base):
        if t is None:
            want_fail.add((b, a, err, None))
            continue
        fixed = _repair(t)
        obj = _strict(fixed)
        if obj is None:
            want_fail.add((b, a, "invalid JSON", fixed[:200]))
        else:
            want_pairs |= {(b, a, k, v) for k, v in obj.items()}
    got_pairs = {tuple(r) for r in q.parse_responses(spark, base).collect()}
    got_fail = {tuple(r) for r in q.parse_failures(spark, base).collect()}
    assert got_pairs == want_pairs
    assert got_fail == want_fail


def test_generated_dictionary_takes_latest_batch_and_attempt(spark, small_dir):
    best: dict[str, tuple] = {}
    for b, a, t, _ in _responses(small_dir):
        obj = _strict(_repair(t)) if t is not None else None
        for k, v in (obj or {}).items():
            if k not in best or (b, a) > best[k][0]:
                best[k] = ((b, a), v)
    got = {r.HCPCS_Cd: r.short_description for r in q.generated_descriptions(spark, small_dir).collect()}
    assert got == {k: v for k, (_, v) in best.items()}


@pytest.mark.parametrize("text,ok,pairs", [
    ('{"A":"x"}', True, [("A", "x")]),
    ('{"A":"x","A":"y"}', True, [("A", "y")]),
    ("{}", True, []),
    ("{'A':'x'}", False, []),
    ('{"A":"x"} junk', False, []),
    ('[{"A":"x"}]', False, []),
    ('{"A": NaN}', False, []),
    ('{"A": 1}', True, [("A", "1")]),
    ("", False, []),
])
def test_parse_object_cases(text, ok, pairs):
    assert parse_object(text) == (ok, pairs)


def test_repair_edge_cases(spark):
    # Made-up model answers for the test, in the broken shapes the repair must handle.
    rows = [(1, 1, '["A":"x"]', None), (2, 1, "[]", None), (3, 1, '```{"A":"x"}```', None),
            (4, 1, '  ```json\n{"A":"x"}\n```  ', None), (5, 1, None, "timeout")]
    df = spark.createDataFrame(rows, "batch_id long, attempt int, response string, error string")
    repaired = {r.batch_id: r.repaired for r in generation.repair_responses(df).collect()}
    assert repaired == {1: '{"A":"x"}', 2: "{}", 3: '```{"A":"x"}', 4: '{"A":"x"}'}
    pairs = {tuple(r) for r in generation.parse_responses(df).collect()}
    assert pairs == {(1, 1, "A", "x"), (4, 1, "A", "x")}
    fails = {(r.batch_id, r.reason) for r in generation.parse_failures(df).collect()}
    assert fails == {(3, "invalid JSON"), (5, "timeout")}


@pytest.mark.parametrize("n,sizes", [(0, []), (100, [100]), (201, [100, 100, 1])])
def test_batch_sizes(spark, n, sizes):
    codes = spark.createDataFrame([(f"{i:05d}",) for i in range(n)], "code string")
    batches = generation.batch_codes(codes, 100).orderBy("batch_id").collect()
    assert [b.n_codes for b in batches] == sizes
    flat = [c for b in batches for c in b.codes]
    assert flat == sorted(f"{i:05d}" for i in range(n))
    assert [b.batch_id for b in batches] == list(range(len(sizes)))


def test_batches_follow_code_point_order(spark, small_dir):
    missing = sorted(r.code for r in q.missing_codes(spark, small_dir).collect())
    batches = q.batch_codes(spark, small_dir, 7).orderBy("batch_id").collect()
    assert [c for b in batches for c in b.codes] == missing
    prompts = q.build_prompts(spark, small_dir).collect()
    for p in prompts:
        assert all(code in p.prompt for code in p.codes)
        assert "15 words" in p.prompt and "JSON" in p.prompt


def test_a_failing_call_does_not_stop_the_others(spark):
    # Made-up prompts and a made-up model that times out on one of them.
    prompts = spark.createDataFrame([(0, "Codes: A"), (1, "Codes: B")], "batch_id long, prompt string")

    def flaky(prompt: str) -> str:
        if prompt.endswith("B"):
            raise TimeoutError("deadline exceeded")
        return '{"A": "ok"}'

    rows = {r.batch_id: r for r in generation.generate_descriptions(prompts, flaky).collect()}
    assert rows[0].response == '{"A": "ok"}' and rows[0].error is None
    assert rows[1].response is None and "deadline exceeded" in rows[1].error


def test_a_run_after_a_crash_repeats_no_answered_call(spark):
    # Made-up prompts and a made-up model whose process dies on one of them, the first time.
    folder = tempfile.mkdtemp(prefix="carecost-calls-")
    prompts = spark.createDataFrame([(i, f"Codes: {i}") for i in range(6)], "batch_id long, prompt string")

    def model(prompt: str) -> str:
        with open(f"{folder}/calls", "a") as calls:
            calls.write(f"{prompt}\n")
        if prompt.endswith("3") and not os.path.exists(f"{folder}/died"):
            open(f"{folder}/died", "w").close()
            time.sleep(5)  # the other call of the wave ends first
            os._exit(1)
        return "{}"

    run = lambda: generation.generate_descriptions(prompts, model, partitions=2, record=f"{folder}/record")
    with pytest.raises(Exception):
        run()
    assert {r.batch_id: r.response for r in run().collect()} == dict.fromkeys(range(6), "{}")
    with open(f"{folder}/calls") as calls:
        assert sorted(calls.read().split("\n")[:-1]) == sorted([f"Codes: {i}" for i in range(6)] + ["Codes: 3"])
