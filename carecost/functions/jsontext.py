"""Repair and strict parsing of model answers that should hold one JSON object.

The repair is a chain of anchored regular expressions (JVM side). Strict parsing needs an
RFC 8259 parser with "last duplicate name wins" semantics, which Spark's lenient JSON reader
does not offer (it accepts single quotes and trailing text); it runs as an Arrow-batched
pandas UDF around Python's ``json`` module.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecost.functions.text import strip

# Python workers may not have this package on their path, so the functions that run inside
# them are shipped by value rather than by module reference.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_TYPE = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
)
PARSED_TYPE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("pairs", PAIRS_TYPE),
])


def repair_json(c: Column | str) -> Column:
    """Strip; drop one leading ```` ```json ```` and one trailing ```` ``` ````; strip again;
    then turn a leading ``[`` into ``{`` and, separately, a trailing ``]`` into ``}``."""
    col = F.col(c) if isinstance(c, str) else c
    text = strip(col)
    text = F.regexp_replace(text, r"^```json", "")
    text = F.regexp_replace(text, r"```\z", "")
    text = strip(text)
    text = F.regexp_replace(text, r"^\[", "{")
    return F.regexp_replace(text, r"\]\z", "}")


def _reject_constant(token: str):
    raise ValueError(f"non-standard JSON constant {token}")


def _as_text(value) -> str | None:
    import json

    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False)


def parse_object(text: str | None) -> tuple[bool, list[tuple[str, str | None]]]:
    """Parse ``text`` as exactly one strict JSON object.

    Returns ``(ok, pairs)`` with one pair per distinct member name, in first-seen order, the
    later value winning for a repeated name. Non-string values are kept as JSON text.
    """
    import json

    if text is None:
        return False, []
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, []
    if not isinstance(obj, dict):
        return False, []
    merged = {name: _as_text(value) for name, value in obj.items()}
    try:
        for name, value in merged.items():
            name.encode("utf-8")
            if value is not None:
                value.encode("utf-8")
    except UnicodeEncodeError:
        # Escaped lone surrogates parse in Python but are not valid text.
        return False, []
    return True, list(merged.items())


@F.pandas_udf(PARSED_TYPE)
def parse_json_object(texts: pd.Series) -> pd.DataFrame:
    """Vectorised :func:`parse_object`: a struct of ``ok`` and the ``pairs`` array."""
    oks, pairs = [], []
    for t in texts:
        ok, kv = parse_object(t)
        oks.append(ok)
        pairs.append([{"name": k, "value": v} for k, v in kv])
    return pd.DataFrame({"ok": oks, "pairs": pairs})
