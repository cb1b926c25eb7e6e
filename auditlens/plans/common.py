"""Pieces shared by several plans: the as-of moment and the deduplicated log."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.config import Settings
from auditlens.sources.tables import Tables


def resolve_as_of(tables: Tables, settings: Settings) -> datetime:
    """The configured ``as_of``, or the midnight after the last logged event."""
    if settings.as_of is not None:
        return settings.as_of
    last = tables.log_bounds()[1]
    if last is None:
        raise ValueError("the audit log is empty; set Settings.as_of explicitly")
    return datetime.combine(last.date() + timedelta(days=1), time())


def as_of_date(tables: Tables, settings: Settings) -> date:
    return resolve_as_of(tables, settings).date()


def distinct_events(tables: Tables, *columns: str) -> DataFrame:
    """The log with repeated deliveries removed (one row per id), pruned to ``columns``.

    Copies of one id are identical, so distinct rows are one per id. Every
    column is a grouping key, so a caller's filters move below the shuffle and
    into the scan.
    """
    cols = ["id", *[c for c in columns if c != "id"]]
    return tables.historical_events.select(*cols).distinct()


def log_start(tables: Tables) -> datetime:
    """Earliest ``created_at`` of the whole log, over every site and type."""
    start = tables.log_bounds()[0]
    if start is None:
        raise ValueError("the audit log is empty")
    return start


def sorted_output(df: DataFrame, *columns: str) -> DataFrame:
    """Order rows ascending with nulls last, as the original statements present them.

    Opt-in: sorting is a global range shuffle, worth paying only when a
    consumer needs ordered files or an ordered listing.
    """
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in columns])


PERIODS = ("day", "week", "month", "quarter", "all")


def period_start(day, period: str):
    """The first day of the reporting period holding ``day`` (a date column)."""
    col = F.col(day) if isinstance(day, str) else day
    if period == "day":
        return col.cast("date")
    if period in ("week", "month", "quarter"):
        return F.trunc(col.cast("date"), period)
    if period == "all":
        return F.lit(None).cast("date")
    raise ValueError(f"period must be one of {PERIODS}")


def periods_of_spans(spans: DataFrame, *periods: str) -> DataFrame:
    """Each person's spans cut at the borders of every period, as ``in_period`` (period, period_start).

    Spans are few and would be packed into few tasks, so they are spread first: by person and
    start, as spans that already lie by person would be left where they are.
    """
    n = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = spans.repartition(n, "system_user_id", "valid_from")

    def starts(period: str):
        first, last = period_start("valid_from", period), period_start("valid_to", period)
        if period == "all":
            return F.array(F.struct(F.lit(period).alias("period"), first.alias("period_start")))
        steps = {"day": "1 day", "week": "7 days", "month": "1 month", "quarter": "3 months"}
        return F.transform(F.sequence(first, last, F.expr(f"interval {steps[period]}")), lambda day: F.struct(
            F.lit(period).alias("period"), day.alias("period_start")))

    cut = spans.withColumn("in_period", F.explode(F.concat(*[starts(p) for p in periods])))
    start, period = F.col("in_period.period_start"), F.col("in_period.period")
    following = (F.when(period == "day", F.date_add(start, 1)).when(period == "week", F.date_add(start, 7))
                 .when(period == "month", F.add_months(start, 1)).when(period == "quarter", F.add_months(start, 3)))
    return cut.withColumns({"valid_from": F.greatest("valid_from", start), "valid_to": F.least("valid_to", F.date_sub(following, 1))})


def shared(tables: Tables, settings: Settings, plan):
    """``plan(tables, settings)`` written once per job and reused by every later caller.

    Metrics that relate the same dataset to itself (a licence history joined
    to accesses matched through the same history) would otherwise plan and
    run it once per use. The first call checkpoints it to the shared folder.
    """
    from auditlens.session import materialize

    key = (plan.__module__, plan.__qualname__, repr(settings))
    memo = tables.__dict__.setdefault("_shared", {})
    if key not in memo:
        memo[key] = materialize(plan(tables, settings))
    return memo[key]
