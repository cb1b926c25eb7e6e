"""Removing lines that repeat an earlier passage of three lines.

Every run of three consecutive non-blank lines is a window. The first place a
window occurs, in order of document id and line, keeps it; every later place
loses all lines the window covers. Only hashes and positions are shuffled to
find the windows; the text moves once, when the removals meet their documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.rows import ROW_ID, ROW_TEXT, attach, identified


def _windows(docs: DataFrame, text_column: str, length: int) -> DataFrame:
    """(key, first, last, a, b): one row per window with its line range and 96-bit hash."""
    lines = F.filter(
        F.transform(F.split(text_column, "\n"), lambda line, i: F.struct(i.alias("i"), F.trim(line).alias("line"))),
        lambda x: x["line"] != "")
    places = docs.select(ROW_ID, ROW_TEXT, lines.alias("lines")).filter(F.size("lines") >= length)

    def window(i):
        run = [F.get("lines", i + k)["line"] for k in range(length)]
        return F.struct(F.get("lines", i)["i"].alias("first"), F.get("lines", i + length - 1)["i"].alias("last"),
                        F.xxhash64(*run).alias("a"), F.hash(*run).alias("b"))

    starts = F.sequence(F.lit(0), F.size("lines") - length)
    return places.select(ROW_ID, ROW_TEXT, F.inline(F.transform(starts, window)))


def drop_repeated_line_windows(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 3
) -> DataFrame:
    """``docs`` without lines that repeat an earlier window of ``length`` lines.

    The text column holds the kept lines; ``n_lines`` and ``n_removed`` are
    added, in place of columns of that name. Lines compare without surrounding
    blanks; blank lines count in no window but go with the lines around them.
    Each removed line still stands in an earlier place. Texts with fewer than
    ``length`` lines and null or empty texts stay as they are. Rows that repeat
    an id and its text count as one document.
    """
    docs = identified(docs, id_column, text_column)
    windows = _windows(docs, text_column, length)
    place = F.struct(ROW_ID, ROW_TEXT, "first")
    origins = windows.groupBy("a", "b").agg(F.min(place).alias("origin"), F.max(place).alias("latest")).filter(
        ~F.col("origin").eqNullSafe(F.col("latest"))).drop("latest")
    later = windows.join(origins, ["a", "b"]).filter(~place.eqNullSafe(F.col("origin")))
    removed = later.groupBy(ROW_ID, ROW_TEXT).agg(F.collect_set(F.struct("first", "last")).alias("__ranges"))

    lines = F.split(text_column, "\n")
    gone = F.array_distinct(F.flatten(F.transform("__ranges", lambda r: F.sequence(r["first"], r["last"]))))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    out = attach(docs, removed).withColumn("__kept", kept)
    return out.withColumns({
        "n_lines": F.when(F.col(text_column).isNull(), 0).otherwise(F.size(lines)).cast("long"),
        "n_removed": F.coalesce(F.size(lines) - F.size("__kept"), F.lit(0)).cast("long"),
        text_column: F.when(F.col("__ranges").isNull(), F.col(text_column)).otherwise(
            F.array_join(F.transform("__kept", lambda i: F.get(lines, i)), "\n")),
    }).drop(ROW_ID, ROW_TEXT, "__ranges", "__kept")
