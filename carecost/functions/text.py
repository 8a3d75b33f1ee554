"""Column expressions for text cleaning. All run inside the JVM with whole-stage codegen."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from carecost.schema import MISSING_TOKENS

# The characters Python's str.strip removes (those for which str.isspace is true), in code
# point order: tab, line feed, vertical tab, form feed, carriage return, the four ASCII
# separators, space, next line, no-break space, ogham space, the en quad to hair space block,
# line and paragraph separators, narrow no-break space, medium mathematical space, ideographic
# space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove white space (Unicode, tabs and line breaks included) at both ends.

    ``btrim`` with an explicit character set avoids a regular expression per row.
    """
    return F.btrim(_col(c).cast("string"), F.lit(WHITESPACE))


def null_if_missing(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Null when the text equals one of the missing-value tokens exactly."""
    col = _col(c)
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def pad_zip(c: Column | str, width: int = 5) -> Column:
    """Left-pad with zeros to ``width`` characters, after a leading sign; never truncate.

    ``'2100'`` gives ``'02100'``, ``'-12'`` gives ``'-0012'``, ``'021001234'`` is unchanged.
    """
    col = _col(c)
    signed = col.startswith("-") | col.startswith("+")
    return (
        F.when(F.length(col) >= width, col)
        .when(signed, F.concat(F.substring(col, 1, 1),
                               F.lpad(F.substring(col, 2, width), width - 1, "0")))
        .otherwise(F.lpad(col, width, "0"))
    )


def join_nonempty(parts: Iterable[Column | str], sep: str = ", ") -> Column:
    """Join the parts with ``sep``, leaving out null and empty parts ('' when none is left)."""
    return F.concat_ws(sep, *[F.nullif(_col(p), F.lit("")) for p in parts])
