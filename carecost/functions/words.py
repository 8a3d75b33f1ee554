"""Whole-word abbreviation expansion as one column expression.

Split, look up each word, rejoin: nothing per row leaves the JVM. The dictionary is either a
short mapping written into the plan or a map column that holds the entries a row needs
(``operators.codelines.with_expansion`` builds one from a dictionary table of any size).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _map_literal(mapping: Mapping[str, str]) -> Column:
    if not mapping:
        return F.create_map().cast("map<string,string>")
    items = sorted(mapping.items())
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k, _ in items]),
        F.array(*[F.lit(v) for _, v in items]),
    )


def expand_words(text: Column | str, mapping: Mapping[str, str] | Column, leading_space: bool = True,
                 ignore_case: bool = False) -> Column:
    """Replace each whole word found in ``mapping`` by its expansion, in one pass.

    Words are the pieces of the text split on single spaces, so double spaces give empty
    words and spacing survives the rejoin. A word matches when it equals a key exactly, or,
    with ``ignore_case``, when its lower-case form does. Attached punctuation blocks a match.
    With ``leading_space`` the result starts with one space.
    """
    col = F.col(text) if isinstance(text, str) else text
    table = mapping if isinstance(mapping, Column) else _map_literal(mapping)

    def swap(word: Column) -> Column:
        probe = F.lower(word) if ignore_case else word
        return F.coalesce(F.try_element_at(table, probe), word)

    joined = F.array_join(F.transform(F.split(col, " ", -1), swap), " ")
    return F.concat(F.lit(" "), joined) if leading_space else joined
