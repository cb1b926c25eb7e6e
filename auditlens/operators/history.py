"""Rebuilding daily state from a log of changes.

A change log holds rows (key, time, state). The daily history holds one row
per key and day on which the state is active. Instead of building every key x
day row and filling states forward with windows over that large relation, the
operators here keep one change per key and day, turn consecutive changes into
validity intervals, and only then expand the active intervals into days. Every
shuffle therefore moves changes, whose number is bounded by keys x days with a
change, and the expansion itself needs no shuffle.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_one_per_day(changes: DataFrame, keys: list[str], day: str, order: list[Column]) -> DataFrame:
    """Keep the first row of each (keys, day) under ``order``.

    Partitioning by the day as well keeps even a very busy key spread over
    many tasks; Spark limits each group to its top row before the shuffle.
    """
    w = Window.partitionBy(*keys, day).orderBy(*order)
    return changes.withColumn("_day_rank", F.row_number().over(w)).filter(F.col("_day_rank") == 1).drop("_day_rank")


def validity_intervals(kept: DataFrame, keys: list[str], day: str, end: date | Column) -> DataFrame:
    """Add ``valid_from`` (the change day) and ``valid_to`` (the day before the next change, or ``end``).

    ``kept`` must hold at most one change per key and day, so a key's window
    holds at most one row per day of history.
    """
    w = Window.partitionBy(*keys).orderBy(day)
    end_col = end if isinstance(end, Column) else F.lit(end)
    nxt = F.lead(day).over(w)
    return kept.withColumn("valid_from", F.col(day)).withColumn(
        "valid_to", F.coalesce(F.date_sub(nxt, 1), end_col)
    )


def clamp_intervals(df: DataFrame, start: date | Column, end: date | Column) -> DataFrame:
    """Clip ``valid_from``/``valid_to`` to [start, end] and drop empty intervals."""
    s = start if isinstance(start, Column) else F.lit(start)
    e = end if isinstance(end, Column) else F.lit(end)
    return (
        df.withColumn("valid_from", F.greatest("valid_from", s))
        .withColumn("valid_to", F.least("valid_to", e))
        .filter(F.col("valid_from") <= F.col("valid_to"))
    )


def expand_days(df: DataFrame, out_col: str, partition_keys: list[str] | None = None) -> DataFrame:
    """One row per day of each [valid_from, valid_to] interval (both ends included).

    The interval table is small and would be packed into few tasks, while its
    expansion is large, so it is dealt out first: by month, so that a day's rows
    are in few tasks and can be written by day without another shuffle, and
    within a month by ``partition_keys``.
    """
    if partition_keys:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        shares = max(1, n // 12)
        month = F.explode(F.sequence(F.trunc("valid_from", "month"), F.trunc("valid_to", "month"), F.expr("interval 1 month")))
        df = df.withColumn("_month", month).withColumns({
            "valid_from": F.greatest("valid_from", "_month"), "valid_to": F.least("valid_to", F.last_day("_month"))})
        place = (F.year("_month") * 12 + F.month("_month")) * shares + F.pmod(F.xxhash64(*partition_keys), F.lit(shares))
        df = df.repartitionById(n, F.pmod(place, F.lit(n)).cast("int")).drop("_month")
    return df.withColumn(out_col, F.explode(F.sequence("valid_from", "valid_to"))).drop("valid_from", "valid_to")


def runs_of_days(df: DataFrame, keys: list[str], day: str) -> DataFrame:
    """Collapse consecutive days per key into runs (valid_from, valid_to, days).

    Gaps-and-islands: a day minus its rank within the key is constant along a
    run. The window is partitioned by key; a key holds at most one row per day.
    """
    w = Window.partitionBy(*keys).orderBy(day)
    marked = df.select(*keys, day).withColumn(
        "_island", F.date_sub(F.col(day), F.row_number().over(w).cast("int"))
    )
    out = marked.groupBy(*keys, "_island").agg(F.min(day).alias("valid_from"), F.max(day).alias("valid_to"))
    return out.drop("_island").withColumn("days", (F.datediff("valid_to", "valid_from") + 1).cast("int"))


def merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """The unbroken runs (keys, valid_from, valid_to) of days that spans cover, which may touch or overlap."""
    w = Window.partitionBy(*keys).orderBy("valid_from", "valid_to")
    reached = F.max("valid_to").over(w.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("valid_from") > F.date_add(reached, 1), F.lit(False))
    marked = spans.select(*keys, "valid_from", "valid_to").withColumn("_apart", apart.cast("int"))
    runs = marked.withColumn("_run", F.sum("_apart").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return runs.groupBy(*keys, "_run").agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")).drop(
        "_run")


def count_by_day(spans: DataFrame, by: list[str], counts: dict[str, str], day: str) -> DataFrame:
    """Per ``by`` and day, how many values of each column the spans covering that day hold.

    ``counts`` maps output names to columns; the first column is never null.
    Only the starts and ends of spans are summed, at most one row per ``by``
    and day, so no span is expanded into days. Days without a span are left out.
    """
    steps = []
    for name, column in counts.items():
        held = spans.filter(F.col(column).isNotNull()).select(*by, F.col(column).alias("_value"), "valid_from", "valid_to")
        runs = merge_spans(held.distinct(), [*by, "_value"])
        ends = [("valid_from", 1), (F.date_add("valid_to", 1), -1)]
        steps.append(runs.select(*by, F.inline(F.array(*[
            F.struct((F.col(at) if isinstance(at, str) else at).alias("_from"),
                     *[F.lit(step if other == name else 0).alias(other) for other in counts])
            for at, step in ends]))))
    changes = reduce(DataFrame.unionByName, steps).groupBy(*by, "_from").agg(*[F.sum(n).alias(n) for n in counts])
    w = Window.partitionBy(*by).orderBy("_from")
    level = changes.select(
        *by, "_from", F.date_sub(F.lead("_from").over(w), 1).alias("_to"),
        *[F.sum(n).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(n) for n in counts])
    return level.filter(F.col(next(iter(counts))) > 0).select(
        F.explode(F.sequence("_from", "_to")).alias(day), *by, *counts)


def opening_state(
    changes: DataFrame, keys: list[str], seq_col: str, state_col: str, off_value: str, on_value: str,
    at, extra: dict[str, Column] | None = None,
) -> DataFrame:
    """An ``on`` row at ``at`` for every key whose first change (``seq_col`` == 1) turns it off.

    A key first seen being switched off must have been on before; the log
    cannot say since when, so it is taken as on from the start of the log.
    """
    first_off = changes.filter((F.col(seq_col) == 1) & (F.col(state_col) == off_value))
    return first_off.withColumn(state_col, F.lit(on_value)).withColumn("change_time", F.lit(at)).withColumns(
        extra or {}
    )


def seed_unchanged(current: DataFrame, changes: DataFrame, keys: list[str], state_col: str, on_value: str,
                   at, extra: dict[str, Column] | None = None) -> DataFrame:
    """An ``on`` row at ``at`` for every current row whose keys never appear among ``changes``."""
    return (
        current.join(changes.select(*keys).distinct(), keys, "left_anti")
        .withColumn(state_col, F.lit(on_value))
        .withColumn("change_time", F.lit(at))
        .withColumns(extra or {})
    )


def anchor_current(current: DataFrame, state_col: str, on_value: str, as_of,
                   extra: dict[str, Column] | None = None) -> DataFrame:
    """An ``on`` row at ``as_of`` for every current row: the state the repository shows now."""
    return current.withColumn(state_col, F.lit(on_value)).withColumn("change_time", F.lit(as_of)).withColumns(
        extra or {}
    )


def flag_day(day: Column, on: date | Column, member: Column, lowest: Column) -> Column:
    """1 on ``on`` for the row whose ``member`` is the key's ``lowest``; 0 elsewhere."""
    target = on if isinstance(on, Column) else F.lit(on)
    return ((day == target) & (member == lowest)).cast("int")
