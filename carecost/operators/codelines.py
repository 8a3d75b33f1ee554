"""The tab-separated code list: split lines, expand abbreviations, publish a code mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.functions.words import expand_words
from carecost.operators.catalog import last_per_key
from carecost.schema import CODE


def split_code_lines(lines: DataFrame) -> DataFrame:
    """Code and description of every line that has a tab; text after a second tab is dropped.

    Nothing is trimmed and empty pieces stay empty strings.
    """
    parts = F.split(F.col("value"), "\t", 3)
    return (lines.where(F.instr("value", "\t") > 0)
                 .select("line_no", F.get(parts, 0).alias("code"), F.get(parts, 1).alias("description")))


def with_expansion(df: DataFrame, column: str, abbreviations: DataFrame, name: str = "expanded",
                   leading_space: bool = True, ignore_case: bool = False) -> DataFrame:
    """Add ``name``: the text in ``column`` with its abbreviated words expanded in one pass.

    The distinct (text, word) pairs are joined with the dictionary (``abbr``, ``expansion``),
    and every text gets back a map of just the entries it uses, so neither side has to be
    small. Of entries that share a key the one with the least expansion counts.
    """
    texts = df.select(F.col(column).alias("_text")).distinct()
    probe = F.lower("_text") if ignore_case else F.col("_text")
    words = texts.select("_text", F.explode(F.array_distinct(F.split(probe, " ", -1))).alias("abbr"))
    entries = abbreviations.groupBy("abbr").agg(F.min("expansion").alias("expansion"))
    used = (words.join(entries, "abbr").groupBy("_text")
                 .agg(F.map_from_entries(F.collect_list(F.struct("abbr", "expansion"))).alias("_used")))
    expanded = expand_words("_text", F.col("_used"), leading_space, ignore_case)
    changed = used.select("_text", expanded.alias("_expanded"))
    unchanged = F.concat(F.lit(" "), F.col(column)) if leading_space else F.col(column)
    return (df.join(changed, F.col(column) == F.col("_text"), "left")
              .select(*df.columns, F.coalesce("_expanded", unchanged).alias(name)))


def expand_descriptions(lines: DataFrame, abbreviations: DataFrame, leading_space: bool = True,
                        ignore_case: bool = False) -> DataFrame:
    """Each split line with its description's abbreviations expanded (one pass)."""
    return with_expansion(lines, "description", abbreviations, "expanded", leading_space,
                          ignore_case).select("line_no", "code", "expanded")


def code_mapping(lines: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """One expanded description per code: that of the code's last line."""
    expanded = expand_descriptions(split_code_lines(lines), abbreviations)
    return last_per_key(expanded, "code", "expanded", "line_no").select(
        "code", F.col("expanded").alias("description"))


def procedure_list(stats: DataFrame, mapping: DataFrame, catalog: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Every priced procedure in plain words: ``HCPCS_Cd``, ``description``, ``source``, ``n_locations``.

    The text comes from ``mapping`` (:func:`code_mapping`) where it has the code, without the
    blank in front. Otherwise each catalog row of the code offers its long description, or the
    short one if that is missing; the least of them is taken and its abbreviations expanded.
    Codes are compared exactly; a code that neither side describes has a null text and source.
    """
    priced = stats.groupBy(CODE).agg(F.count(F.lit(1)).alias("n_locations"))
    listed = mapping.select(F.col("code").alias(CODE), F.substring("description", 2, 1 << 30).alias("_listed"))
    offered = catalog.select(F.col("HCPC").alias(CODE), F.coalesce("long_description", "short_description").alias("offered"))
    chosen = with_expansion(offered.groupBy(CODE).agg(F.min("offered").alias("offered")), "offered", abbreviations, "_described",
                            leading_space=False)
    found = priced.join(listed, CODE, "left").join(chosen.select(CODE, "_described"), CODE, "left")
    source = F.when(F.col("_listed").isNotNull(), "code list").when(F.col("_described").isNotNull(), "catalog")
    return found.select(CODE, F.coalesce("_listed", "_described").alias("description"), source.alias("source"), "n_locations")


def unknown_words(lines: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Lower-cased words of the descriptions that are not dictionary keys, with counts.

    ``n_lines`` counts lines containing the word, ``n_words`` all occurrences. The dictionary
    side is joined, so its size is not limited.
    """
    split = split_code_lines(lines)
    words = (split.select("line_no", F.explode(F.split("description", " ", -1)).alias("w"))
                  .where(F.col("w") != "")
                  .select("line_no", F.lower("w").alias("word")))
    per_line = words.groupBy("word", "line_no").agg(F.count(F.lit(1)).alias("_n"))
    keys = abbreviations.select(F.col("abbr").alias("word")).distinct()
    return (per_line.join(keys, "word", "left_anti")
                    .groupBy("word").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("_n").alias("n_words")))


def code_line_repeats(lines: DataFrame) -> DataFrame:
    """Codes on two or more lines, the winning (last) line, and whether the texts differ."""
    split = split_code_lines(lines)
    return (split.groupBy("code")
                 .agg(F.count(F.lit(1)).alias("n_lines"), F.max("line_no").alias("winning_line"),
                      (F.count_distinct("description") > 1).alias("differs"))
                 .where(F.col("n_lines") >= 2))


__all__ = ["code_line_repeats", "code_mapping", "expand_descriptions", "procedure_list", "split_code_lines",
           "unknown_words", "with_expansion"]
