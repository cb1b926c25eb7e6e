"""The metrics broken down by period and by dimension.

Every job first reduces its rows to small cells, such as a person's days of one
week within one month, and counts people and items for all periods and levels
from these cells. People are counted anew for each row of a result, as they
don't add up over periods or groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.config import Settings
from auditlens.functions.time import month_start
from auditlens.plans.common import period_start, periods_of_spans, shared
from auditlens.plans.content import content_map
from auditlens.plans.events import access_kinds, access_rows, acted_events, sessionize
from auditlens.plans.model import domain_audience, member_spans, on_days_of
from auditlens.plans.users import licensed_people, users_daily
from auditlens.session import materialize
from auditlens.sources.tables import Tables

COUNTS = ["accesses", "views", "exports", "subscriptions"]


def _in_periods(rows: DataFrame, day: str, *periods: str) -> DataFrame:
    """``rows`` once for each period that holds their day, as ``in_period`` (period, period_start).

    The pair is one column, so rows of the whole range, whose start is null,
    group and join like any other.
    """
    holding = [F.struct(F.lit(p).alias("period"), period_start(day, p).alias("period_start")) for p in periods]
    return rows.withColumn("in_period", F.explode(F.array(*holding)))


def _kind_counts() -> list[Column]:
    kinds = [F.count_if(F.col("access_kind") == kind).alias(f"{kind}s") for kind in ("view", "export", "subscription")]
    return [F.count(F.lit(1)).alias("accesses"), *kinds]


def _with_folders(tables: Tables, settings: Settings) -> DataFrame:
    """Access rows with the domain and sub-domain of their project, null outside the folder map."""
    folders = content_map(tables, settings).select("project_id", "project_domain", "project_sub_domain")
    return access_rows(tables, settings).join(folders, "project_id", "left")


def _percent(part: str, whole: str) -> Column:
    return 100.0 * F.col(part) / F.col(whole)


def engagement_breakdown(tables: Tables, settings: Settings) -> DataFrame:
    """Engaged share of licensed people by week, month, quarter and whole range.

    For everyone (level ``all``), each department and each group. A person is
    engaged if they accessed content on a day on which they were licensed and,
    for a department or group, its member.
    """
    periods = ("week", "month", "quarter", "all")
    everyone = licensed_people(tables, settings).select(
        "system_user_id", F.lit("all").alias("level"), F.lit(None).cast("string").alias("name"), "valid_from", "valid_to")
    levels = F.array(*[F.struct(F.lit(level).alias("level"), F.col(name).alias("name")) for level, name in (
        ("department", "group_domain"), ("group", "group_name"))])
    members = member_spans(tables, settings).select("system_user_id", F.inline(levels), "valid_from", "valid_to").filter(
        F.col("name").isNotNull())
    spans = materialize(everyone.unionByName(members))
    active = access_rows(tables, settings).select("system_user_id", "event_date").distinct()
    on_days = on_days_of(active, spans, "event_date").select("system_user_id", "level", "name", "event_date").distinct()
    key = ["in_period", "level", "name", "system_user_id"]
    people = periods_of_spans(spans, *periods).select(*key, F.lit(False).alias("active")).unionByName(
        _in_periods(on_days, "event_date", *periods).select(*key, F.lit(True).alias("active"))
    ).groupBy(*key).agg(F.bool_or("active").alias("active"))
    counted = people.groupBy("in_period", "level", "name").agg(
        F.count(F.lit(1)).alias("members"), F.count_if("active").alias("engaged"))
    return counted.select("in_period.*", "level", "name", "members", "engaged",
                          _percent("engaged", "members").alias("engagement_pct"))


def access_breakdown(tables: Tables, settings: Settings) -> DataFrame:
    """Accesses and users by day, week, month, quarter and whole range.

    In total and by event type, content domain and the actor's site. The users
    of a day are bitmaps, one bit per person in blocks of consecutive ids.
    Those of longer periods are merged from them, so the accesses are read
    once and users stay exact.
    """
    kinds = _with_folders(tables, settings).groupBy(
        "event_date", "event_type", "project_domain", "actor_site_id", "system_user_id").agg(*_kind_counts())
    dimensions = F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in (
        ("total", F.lit(None).cast("string")), ("event_type", F.col("event_type")),
        ("project_domain", F.col("project_domain")), ("actor_site", F.col("actor_site_id").cast("string")))])
    block = F.bitmap_bucket_number("system_user_id")
    # Dealt out by day and block, the rows of a bitmap meet before it is built.
    dealt = kinds.withColumn("block", block).repartition("event_date", "block")
    daily = materialize(
        dealt.select("event_date", "block", "system_user_id", *COUNTS, F.inline(dimensions))
        .groupBy("event_date", "block", "dimension", "value")
        .agg(*[F.sum(c).alias(c) for c in COUNTS],
             F.bitmap_construct_agg(F.bitmap_bit_position("system_user_id")).alias("people")))

    def merged(rows: DataFrame, period: str) -> DataFrame:
        return rows.groupBy(period_start("start", period).alias("start"), "block", "dimension", "value").agg(
            *[F.sum(c).alias(c) for c in COUNTS], F.bitmap_or_agg("people").alias("people"))

    periods = {"day": daily.withColumnRenamed("event_date", "start")}
    for period, parts in (("week", "day"), ("month", "day"), ("quarter", "month"), ("all", "quarter")):
        periods[period] = merged(periods[parts], period)
    users = F.coalesce(F.sum(F.when(F.col("block").isNotNull(), F.bitmap_count("people"))), F.lit(0))
    out = None
    for period, rows in periods.items():
        counted = rows.groupBy("start", "dimension", "value").agg(*[F.sum(c).alias(c) for c in COUNTS], users.alias("users"))
        part = counted.select(F.lit(period).alias("period"), F.col("start").alias("period_start"), "dimension", "value",
                              *COUNTS, "users")
        out = part if out is None else out.unionByName(part)
    return out


def domain_content_usage(tables: Tables, settings: Settings) -> DataFrame:
    """Accesses, users and workbooks in use per content domain and sub-domain, monthly and over the whole range.

    Folders are told apart by name; content directly in a top folder has a null
    sub-domain of its own, which ``level`` tells from the total of the domain.
    """
    cells = _with_folders(tables, settings).groupBy(
        month_start("event_date").alias("month"), "project_domain", "project_sub_domain", "system_user_id", "workbook_id"
    ).agg(*_kind_counts())
    month, domain, folder = "month", "project_domain", "project_sub_domain"
    counted = cells.groupingSets(
        [[month, domain, folder], [month, domain], [domain, folder], [domain]], month, domain, folder
    ).agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.count_distinct("system_user_id").alias("users"),
        F.count_distinct("workbook_id").alias("workbooks"), F.grouping(month).alias("all_months"),
        F.grouping(folder).alias("whole_domain"))
    return counted.select(
        F.when(F.col("all_months") == 1, "all").otherwise("month").alias("period"), F.col(month).alias("period_start"),
        F.when(F.col("whole_domain") == 1, "domain").otherwise("sub_domain").alias("level"), domain, folder,
        *COUNTS, "users", "workbooks")


def workbook_penetration(tables: Tables, settings: Settings) -> DataFrame:
    """Share of each department's licensed audience reached by its content as a whole and by each workbook.

    By month, quarter and whole range. Only days with accesses are related to
    the audience; the audience itself is counted apart, once per domain.
    """
    periods = ("month", "quarter", "all")
    audience = materialize(domain_audience(tables, settings))
    sizes = _in_periods(
        audience.select(month_start("view_date").alias("month"), "domain", "user_id").distinct(), "month", *periods
    ).groupBy("in_period", "domain").agg(F.count_distinct("user_id").alias("audience")).filter("audience > 0")

    used = materialize(
        _with_folders(tables, settings).filter(F.col("project_domain").isNotNull())
        .select(F.col("event_date").alias("view_date"), "system_user_id", F.col("project_domain").alias("domain"), "workbook_id")
        .distinct())
    accounts = shared(tables, settings, users_daily).select("system_user_id", "view_date", "user_id").distinct()
    hits = used.join(accounts, ["system_user_id", "view_date"]).join(audience, ["view_date", "user_id", "domain"], "left_semi")
    hits = hits.select(month_start("view_date").alias("month"), "domain", "workbook_id", "user_id").distinct()
    # Every hit counts for its domain (no item) and for its workbook.
    items = F.array_distinct(F.array(F.lit(None).cast("long"), F.col("workbook_id")))
    reached = _in_periods(hits.withColumn("workbook_id", F.explode(items)), "month", *periods).groupBy(
        "in_period", "domain", "workbook_id").agg(F.count_distinct("user_id").alias("reached"))

    workbooks = used.filter(F.col("workbook_id").isNotNull()).select(
        month_start("view_date").alias("month"), "domain", "workbook_id").distinct()
    listed = _in_periods(workbooks, "month", *periods).select("in_period", "domain", "workbook_id").distinct()
    rows = sizes.join(listed, ["in_period", "domain"]).unionByName(sizes.withColumn("workbook_id", F.lit(None).cast("long")))
    found = reached.withColumnRenamed("workbook_id", "item")
    same = (rows["in_period"] == found["in_period"]) & (rows["domain"] == found["domain"]) & (
        rows["workbook_id"].eqNullSafe(found["item"]))
    out = rows.join(found, same, "left").select(
        rows["in_period"], rows["domain"], "workbook_id", "audience", F.coalesce("reached", F.lit(0)).alias("reached"))
    return out.select("in_period.*", "domain", "workbook_id", "audience", "reached",
                      _percent("reached", "audience").alias("penetration_pct"))


def user_activity_by_period(tables: Tables, settings: Settings) -> DataFrame:
    """Accesses, sessions and active days of each licensed person per week, month and quarter, idle people included."""
    periods, key = ("week", "month", "quarter"), ["in_period", "system_user_id"]
    # A person's spans don't overlap, so their days add up.
    licensed = periods_of_spans(licensed_people(tables, settings), *periods).groupBy(*key).agg(
        F.sum(F.datediff("valid_to", "valid_from") + 1).alias("licensed_days"))
    # Content plays no part, so sessions are numbered over the actors' columns alone.
    acted = acted_events(tables, settings).select(
        "event_id", "system_user_id", "user_email", "event_type_id", "event_type", "event_time")
    events = access_kinds(sessionize(acted, settings), settings)
    is_access = F.col("access_kind").isNotNull()
    sessions = events.groupBy("system_user_id", "event_date", "login_count").agg(
        F.count_if(is_access).alias("accesses"), F.max(F.when(is_access, F.col("event_time"))).alias("last_access"))
    activity = _in_periods(sessions, "event_date", *periods).groupBy(*key).agg(
        F.sum("accesses").alias("accesses"), F.count_distinct("login_count").alias("sessions"),
        F.count_distinct(F.when(F.col("accesses") > 0, F.col("event_date"))).alias("active_days"),
        F.max("last_access").alias("last_access"))
    none = F.lit(0).cast("long")
    return licensed.join(activity, key, "left").select(
        "in_period.*", "system_user_id", *[F.coalesce(c, none).alias(c) for c in ("accesses", "sessions", "active_days")],
        "last_access", "licensed_days")
