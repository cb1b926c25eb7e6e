"""Daily histories that advance night by night.

The licence and membership histories are kept as timelines: the spans of days
on which each key (an e-mail, or an e-mail and group) was in a state. A run reads
only the log rows that came since the run before, and writes anew the whole
timelines of the keys they change; the newest timeline of a key counts. What
moves every night without a change is not stored but settled on reading: the
last day, the calendar's first day, the current-day flag and everything the
current accounts and memberships say.

A run writes its changes, then its timelines, then a mark with the last log id
it covers. Only marked runs count, and repeating a run replaces its own folders,
so a stopped run is simply started again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.config import Settings
from auditlens.operators.history import keep_one_per_day, validity_intervals
from auditlens.plans import groups, users
from auditlens.sources.tables import Tables


@dataclass(frozen=True)
class History:
    """What is kept: the change rows, their key, the column with the state and its two values."""

    changes: Callable[[Tables, Settings], DataFrame]
    event_types: Callable[[Settings], list[int]]
    key: tuple[str, ...]
    identity: tuple[str, ...]
    state: str
    on: str
    off: str


LICENCES = History(users.licence_events, lambda s: [s.licence_event_type], ("user_email",),
                   ("user_email", "system_user_id", "user_id"), "licence_status", users.LICENSED, users.UNLICENSED)
MEMBERSHIPS = History(groups.membership_events, lambda s: [s.group_add_type, s.group_remove_type], tuple(groups.KEY),
                      tuple(groups.IDENTITY), "update_type", groups.ADDED, groups.REMOVED)

_TYPES = {"system_user_id": "bigint", "user_id": "bigint", "group_id": "bigint"}
MARKS = "run date, up_to bigint, log_start timestamp_ntz"


def _columns(names) -> str:
    return ", ".join(f"{n} {_TYPES.get(n, 'string')}" for n in names)


def _change_schema(h: History) -> str:
    return f"event_id bigint, change_time timestamp_ntz, change_date date, {h.state} string, {_columns(h.identity)}"


def _timeline_schema(h: History) -> str:
    return f"{_columns(h.key)}, {h.state} string, change_time timestamp_ntz, valid_from date, valid_to date"


def _stored(spark: SparkSession, store: str, part: str, schema: str, last: date | None = None) -> DataFrame:
    """Rows of one part of the store with the ``run`` that wrote them, up to run ``last``."""
    path = f"{store.rstrip('/')}/{part}"
    if "run date" not in schema:
        schema += ", run date"
    rows = spark.read.schema(schema).option("basePath", path).option("pathGlobFilter", "*.parquet").parquet(path)
    return rows if last is None else rows.filter(F.col("run") <= F.lit(last))


def _write(rows: DataFrame, store: str, part: str, run: date) -> None:
    rows.write.mode("overwrite").parquet(f"{store.rstrip('/')}/{part}/run={run}")


def start(spark: SparkSession, h: History, store: str) -> None:
    """Prepare an empty store."""
    first = date(1, 1, 1)
    for part, schema in (("changes", _change_schema(h)), ("timelines", _timeline_schema(h)),
                         ("marks", MARKS.replace("run date, ", ""))):
        _write(spark.createDataFrame([], schema), store, part, first)


def last_run(spark: SparkSession, store: str, before: date | None = None):
    """The (run, up_to, log_start) of the newest finished run, optionally before a day; null in an empty store."""
    marks = _stored(spark, store, "marks", MARKS)
    if before is not None:
        marks = marks.filter(F.col("run") < F.lit(before))
    return marks.agg(F.max("run").alias("run"), F.max("up_to").alias("up_to"), F.min("log_start").alias("log_start")).first()


def _sorted_joins(tables: Tables, *names: str) -> Tables:
    """``tables`` whose tables ``names`` are joined by sorting: they grow, and a broadcast would pass through the driver."""
    for name in names:
        tables = tables.with_table(name, tables.table(name).hint("merge"))
    return tables


def _timelines(changes: DataFrame, h: History) -> DataFrame:
    """The spans of every state of every key; the last one has no end.

    A key first seen being switched off was on before, since whenever the log
    began: that span has no beginning.
    """
    key = list(h.key)
    kept = keep_one_per_day(changes, key, "change_date", [F.desc("change_time"), F.desc("event_id")])
    columns = [*key, h.state, "change_time", "valid_from", "valid_to"]
    spans = validity_intervals(kept, key, "change_date", F.lit(None).cast("date")).select(*columns)
    first = changes.groupBy(*key).agg(F.min(F.struct("change_time", "event_id", h.state)).alias("first"))
    opened = first.filter(F.col(f"first.{h.state}") == h.off).select(
        *key, F.lit(h.on).alias(h.state), F.lit(None).cast("timestamp_ntz").alias("change_time"),
        F.lit(None).cast("date").alias("valid_from"), F.date_sub(F.col("first.change_time").cast("date"), 1).alias("valid_to"))
    return spans.unionByName(opened)


def advance(h: History, tables: Tables, settings: Settings, store: str, run: date, up_to: int,
            keep_from: date | None = None) -> None:
    """Merge the log rows after the previous run's, up to id ``up_to``, as the run of day ``run``.

    Spans that ended before ``keep_from`` are left out of the timelines written.
    A run may cover any number of days since the one before.
    """
    spark = tables.spark
    before = last_run(spark, store, run)
    fresh = tables.historical_events.filter(F.col("id") <= up_to)
    if before["up_to"] is not None:
        fresh = fresh.filter(F.col("id") > before["up_to"])
    seen = fresh.agg(F.min("created_at").alias("log_start"),
                     F.count_if(F.col("historical_event_type_id").isin(h.event_types(settings))).alias("changes")).first()
    if seen["changes"]:
        known = F.lit(True)
        for column in h.key:
            known = known & F.col(column).isNotNull()
        read = _sorted_joins(tables.with_table("historical_events", fresh), "hist_users", "system_users")
        changes = h.changes(read, settings).filter(known)
        _write(changes.select("event_id", "change_time", "change_date", h.state, *h.identity), store, "changes", run)
        log = _stored(spark, store, "changes", _change_schema(h), run)
        touched = log.filter(F.col("run") == F.lit(run)).select(*h.key).distinct().hint("merge")
        rows = _timelines(log.drop("run").join(touched, list(h.key), "left_semi"), h)
        if keep_from is not None:
            rows = rows.filter(F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(keep_from)))
        _write(rows, store, "timelines", run)
    mark = [(up_to, seen["log_start"])]
    _write(spark.createDataFrame(mark, "up_to bigint, log_start timestamp_ntz").coalesce(1), store, "marks", run)


def _current(h: History, spark: SparkSession, store: str, run: date) -> tuple[DataFrame, DataFrame]:
    """(timelines, changes) as of a run: the newest timeline of every key, and all its identities."""
    rows = _stored(spark, store, "timelines", _timeline_schema(h), run)
    newest = rows.groupBy(*h.key).agg(F.max("run").alias("run")).hint("merge")
    identities = _stored(spark, store, "changes", _change_schema(h), run).select(*h.identity).distinct()
    return rows.join(newest, [*h.key, "run"], "left_semi"), identities


def read_users_daily(tables: Tables, settings: Settings, store: str) -> DataFrame:
    """The daily licence history as of the midnight that begins the last run's day.

    Current accounts count as licensed at that moment, and since the log began
    where their person never changed.
    """
    done = last_run(tables.spark, store)
    end, log_start = done["run"], done["log_start"].date()
    as_of = datetime.combine(end, time())
    spans, changed = _current(LICENCES, tables.spark, store, end)
    accounts = users.licensed_accounts(tables, settings).filter(F.col("user_email").isNotNull())
    people = changed.select("system_user_id", F.lit(True).alias("changed")).distinct()
    held = accounts.join(people, "system_user_id", "left").groupBy("user_email").agg(
        F.bool_or(F.col("changed").isNull()).alias("unchanged"))

    licensed = F.col("licence_status") == users.LICENSED
    today, first_day = F.lit(end), F.lit(log_start)
    covers = (F.coalesce("valid_from", first_day) <= today) & (F.coalesce("valid_to", today) >= today)
    stated = spans.groupBy("user_email").agg(
        F.min("valid_from").alias("first_change"), F.bool_or(F.col("valid_from").isNull()).alias("opened"),
        # Today's state is that of the current accounts, unless the log holds a later change of today.
        F.bool_or(covers & (licensed | ((F.col("valid_from") == today) & (F.col("change_time") > F.lit(as_of))))).alias("settled"))
    known = held.join(stated, "user_email", "left")
    seeded = F.col("unchanged") & ~F.coalesce("opened", F.lit(False))
    until = F.coalesce(F.date_sub("first_change", 1), today)
    seeds = known.filter(seeded).select("user_email", first_day.alias("valid_from"), until.alias("valid_to"))
    anchors = known.filter(~F.coalesce("settled", F.lit(False)) & ~(seeded & (until >= today))).select(
        "user_email", today.alias("valid_from"), today.alias("valid_to"))
    stored = spans.filter(licensed).select(
        "user_email", F.coalesce("valid_from", first_day).alias("valid_from"), F.coalesce("valid_to", today).alias("valid_to"))
    identities = changed.unionByName(accounts.select(*LICENCES.identity)).distinct()
    return users.licensed_days(stored.unionByName(seeds).unionByName(anchors), identities, settings, end)


def read_user_groups_daily(tables: Tables, settings: Settings, store: str) -> DataFrame:
    """The daily membership history over the calendar that ends with the last run's day.

    Current memberships that the log never mentions count since it began.
    """
    done = last_run(tables.spark, store)
    end, first_day = done["run"], F.lit(done["log_start"].date())
    spans, changed = _current(MEMBERSHIPS, tables.spark, store, end)
    members = groups.current_memberships(_sorted_joins(tables, "users", "system_users"), settings)
    seeds = members.join(changed.select(*groups.KEY).distinct().hint("merge"), groups.KEY, "left_anti")
    stored = spans.filter(F.col("update_type") == groups.ADDED).select(
        *groups.KEY, F.coalesce("valid_from", first_day).alias("valid_from"),
        F.coalesce("valid_to", F.lit(end)).alias("valid_to"))
    spans = stored.unionByName(seeds.select(*groups.KEY).distinct().withColumns(
        {"valid_from": first_day, "valid_to": F.lit(end)}))
    identities = changed.unionByName(seeds.select(*MEMBERSHIPS.identity)).distinct()
    return groups.membership_days(spans, identities.hint("merge"), settings, end)
