"""Round trips of web archives, and tool calls linked in small made-up conversations."""

from __future__ import annotations

import hashlib
import tempfile

from carecost.llm import toolcalls, warc


def test_archives_round_trip(spark):
    long = "<p>" + "same " * 50
    rows = [(i, f"http://a.example/{i}", f"<html>{i} {'word ' * i}</html>", "extra") for i in range(200)]
    rows += [(300, "u", long, ""), (299, "v", long, ""), (301, None, long, ""), (302, "w", None, ""), (303, "x", "é\r\n\r\nü", ""), (304, "y", "ab", ""), (305, "z", "ab", ""), (306, "q", "x" * 3_000_000, "")]
    path = tempfile.mkdtemp(prefix="archives-") + "/out"
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3)
    warc.write_archives(pages, path)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert set(got) == {r[0] for r in rows}
    for i, url, html, _ in rows:
        payload = (html or "").encode()
        first = 299 if html == long and i != 299 else None
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].refers_to) == (len(payload), hashlib.sha256(payload).hexdigest(), first)
        assert got[i].record_type == ("revisit" if first else "response") and got[i].url == url
        assert got[i].payload is None if first else bytes(got[i].payload) == payload


def test_tool_calls(spark):
    schemas = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}}}
    calls = spark.createDataFrame([
        (1, "x", 1, 0, "add", '{"b": 2, "a": 1}'), (1, "y", 1, 1, "add", '{"a": {"$result": "x"}}'),
        (1, "z", 2, 0, "add", '{"a": [{"$result": "y"}]}'), (1, "p", 3, 0, "add", '{"a": {"$result": "q"}}'),
        (1, "q", 3, 1, "add", '{"a": {"$result": "p"}}'), (2, "x", 1, 0, "sub", "{"), (2, "x", 2, 0, "add", '{"a": 5}'), (None, None, 1, 0, None, None),
    ], "conv_id long, call_id string, turn long, place long, name string, arguments string")
    results = spark.createDataFrame([(1, "x", 2, "old"), (1, "x", 3, "3"), (1, "w", 2, "lost")], "conv_id long, call_id string, turn long, content string")
    got = {(r.conv_id, r.call_id): r for r in toolcalls.link_tool_calls(calls, results, schemas).collect()}
    assert {k: (r.status, r.depth) for k, r in got.items()} == {
        (1, "x"): ("linked", 0), (1, "y"): ("unanswered", 1), (1, "z"): ("unanswered", 2), (1, "p"): ("circular", None),
        (1, "q"): ("circular", None), (2, "x"): ("unanswered", 0), (1, "w"): ("orphan", None), (None, None): ("unanswered", None)}
    assert got[1, "x"].record == '{"arguments":{"a":1,"b":2},"id":"x","name":"add","result":"3"}'
    assert got[1, "z"].error == "$.a: not integer" and got[2, "x"].error == "$: not JSON"
    assert toolcalls.link_tool_calls(calls.limit(0), results.limit(0), schemas).count() == 0
