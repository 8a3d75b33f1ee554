"""Link tool calls with their results and write each as one canonical JSON record.

Calls and results meet through a hash join on conversation and call id. A call may use results
of other calls, named in its arguments as ``{"$result": "<call id>"}``; its ``depth`` is the
longest chain of such uses below it, so ordering a conversation by depth (then turn and place)
runs every call after those it needs. Arguments are checked against the tool's JSON schema.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.llm.batches import stored

RESULT = "$result"
# JSON types and the Python values that json.loads gives for them.
TYPES = {"object": dict, "array": list, "string": str, "number": (int, float), "integer": int, "boolean": bool, "null": type(None)}


def canonical(value: Any) -> str:
    """JSON with sorted keys and no white space, so that equal values are equal texts."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def uses(value: Any) -> list[str]:
    """The ids of the calls whose results ``value`` refers to."""
    if isinstance(value, dict):
        if set(value) == {RESULT}:
            return [str(value[RESULT])]
        return [found for part in value.values() for found in uses(part)]
    return [found for part in value for found in uses(part)] if isinstance(value, list) else []


def problems(value: Any, schema: dict, at: str = "$") -> list[str]:
    """Where ``value`` departs from a JSON schema: type, enum, bounds, required, properties, items.

    A reference to another call's result is accepted in any place.
    """
    if isinstance(value, dict) and set(value) == {RESULT}:
        return []
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
        return [f"{at}: not {' or '.join(kinds)}"]
    found = [f"{at}: not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if not schema.get("minimum", value) <= value <= schema.get("maximum", value):
            found.append(f"{at}: out of bounds")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name, part in value.items():
            if name in known:
                found += problems(part, known[name], f"{at}.{name}")
            elif schema.get("additionalProperties", True) is False:
                found.append(f"{at}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        found += [p for i, part in enumerate(value) for p in problems(part, schema["items"], f"{at}[{i}]")]
    return found


def _checked(calls: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for name, text in zip(batch.column("name").to_pylist(), batch.column("arguments").to_pylist()):
                try:
                    value = json.loads(text)
                    wrong = problems(value, schemas[name]) if name in schemas else ["$: unknown tool"]
                    rows.append((canonical(value), sorted(set(uses(value))), "; ".join(wrong) or None))
                except (TypeError, ValueError, RecursionError):
                    rows.append((None, [], "$: not JSON"))
            made = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.string(), pa.list_(pa.string()), pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["arguments"]).columns, *made],
                                             ["conv_id", "call_id", "turn", "place", "name", "arguments", "uses", "error"])

    return calls.mapInArrow(check, "conv_id long, call_id string, turn long, place long, name string, "
                                   "arguments string, uses array<string>, error string")


def depths(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``depth``; calls in a circle, or above one, have no row.

    Every round settles the calls whose needs are all settled, until a round settles none.
    Needs that name no call of the conversation are left out of account.
    """
    key = ["conv_id", "call_id"]
    nodes = calls.select(*key).distinct()
    needs = calls.select(*key, F.explode("uses").alias("need")).distinct()
    needs = stored(needs.join(nodes.withColumnRenamed("call_id", "need"), ["conv_id", "need"]), "needs")
    settled = stored(nodes.join(needs, key, "left_anti").withColumn("depth", F.lit(0)), "depths")
    while True:
        below = settled.select("conv_id", F.col("call_id").alias("need"), "depth")
        ready = (needs.join(settled, key, "left_anti").join(below, ["conv_id", "need"], "left").groupBy(*key)
                      .agg((F.max("depth") + 1).alias("depth"), F.count_if(F.col("depth").isNull()).alias("open"))
                      .where("open = 0").drop("open"))
        ready = stored(ready, "depths")
        if ready.isEmpty():
            return settled
        settled = settled.unionByName(ready)


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call, and one per result that answers no call.

    ``calls`` has ``conv_id``, ``call_id``, ``turn``, ``place`` (within the turn), ``name`` and
    ``arguments`` (JSON text); ``results`` has ``conv_id``, ``call_id``, ``turn`` and
    ``content``. Other columns are ignored. Of repeated calls with one id the earliest counts,
    of repeated results the latest.

    Returns ``conv_id``, ``depth``, ``turn``, ``place``, ``call_id``, ``status``, ``error`` (how
    the arguments depart from the tool's schema) and ``record``, the canonical JSON. ``status``
    is ``linked``, ``unanswered``, ``circular`` (no order exists; depth null) or ``orphan`` (a
    result without a call). A null id links to nothing.
    """
    key = ["conv_id", "call_id"]
    order = F.struct("turn", "place", "name", "arguments")
    asked = calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*key).agg(F.min(order).alias("c"))
    unnamed = calls.where("conv_id IS NULL OR call_id IS NULL").select(*key, order.alias("c"))
    columns = [F.col("conv_id").cast("long"), F.col("call_id").cast("string"), F.col("c.turn").cast("long").alias("turn"),
               F.col("c.place").cast("long").alias("place"), "c.name", "c.arguments"]
    checked = stored(_checked(asked.unionByName(unnamed).select(*columns), schemas), "tool-calls")
    answers = results.groupBy(*key).agg(F.max(F.struct("turn", "content")).alias("r"))
    linked = checked.withColumn("called", F.lit(True)).join(answers, key, "full").join(depths(checked), key, "left")
    status = (F.when(F.col("called").isNull(), "orphan").when(F.col("depth").isNull() & F.col("call_id").isNotNull() & F.col("conv_id").isNotNull(), "circular")
               .when(F.col("r").isNull(), "unanswered").otherwise("linked"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [canonical({k: v for k, v in {
                "id": call_id, "name": name, "arguments": json.loads(arguments) if arguments else None, "result": content,
            }.items() if v is not None}) for call_id, name, arguments, content in
                zip(*[batch.column(c).to_pylist() for c in ("call_id", "name", "arguments", "content")])]
            yield batch.drop_columns(["name", "arguments", "content"]).append_column("record", pa.array(records, pa.string()))

    out = linked.select("conv_id", "depth", F.coalesce("turn", "r.turn").cast("long").alias("turn"), "place", "call_id",
                        status.alias("status"), "error", "name", "arguments", F.col("r.content").alias("content"))
    return out.mapInArrow(write, "conv_id long, depth int, turn long, place long, call_id string, status string, "
                                 "error string, record string")
