"""Engagement, access and content metrics over the usage model.

Access rows are the sessionized events whose type is a view, export or
subscription (logins are not accesses). Every metric reduces events to its
reporting grain, e.g. one row per (person, day), before relating them to the
licence or membership histories, so that joins never multiply event counts.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.config import Settings
from auditlens.functions.time import month_start, week_start
from auditlens.plans.common import as_of_date, log_start, period_start, periods_of_spans, shared
from auditlens.plans.content import content_map
from auditlens.plans.events import access_events, access_kinds, access_rows, sessionized_events
from auditlens.plans.model import domain_audience, on_days_of, users_with_groups
from auditlens.plans.users import licensed_people, users_daily
from auditlens.session import materialize
from auditlens.sources.tables import Tables


def _ratio(num: str, den: str, scale: float = 1.0) -> F.Column:
    return F.try_divide(F.col(num).cast("double") * F.lit(scale), F.col(den).cast("double"))


def _person_days(acc: DataFrame) -> DataFrame:
    """Access rows reduced to (system_user_id, event_date) with their count."""
    return acc.filter(F.col("system_user_id").isNotNull()).groupBy("system_user_id", "event_date").agg(
        F.count(F.lit(1)).alias("accesses")
    )


def daily_access_counts(
    tables: Tables, settings: Settings, by: tuple[str, ...] = (), period: str = "day"
) -> DataFrame:
    """Accesses per period (and per ``by`` columns) split into views, exports and subscriptions.

    Needs no sessions: the access events are deduplicated by id and counted,
    so the same function serves the batch KPI and the incremental one. The
    period column is ``event_date`` for days and ``period_start`` otherwise;
    ``by`` may name any column of the access events (project_id, workbook_id,
    view_id, actor_site_id, ...).
    """
    acc = access_kinds(access_events(tables, settings), settings).filter(F.col("access_kind").isNotNull())
    acc = acc.dropDuplicates(["event_id"])
    label = "event_date" if period == "day" else "period_start"
    acc = acc.withColumn(label, period_start(F.col("event_time"), period))
    return acc.groupBy(label, *by).agg(
        F.count(F.lit(1)).alias("accesses"),
        F.count_if(F.col("access_kind") == "view").alias("views"),
        F.count_if(F.col("access_kind") == "export").alias("exports"),
        F.count_if(F.col("access_kind") == "subscription").alias("subscriptions"),
        F.count_distinct("system_user_id").alias("users"),
    )


def access_count(tables: Tables, settings: Settings, by: tuple[str, ...] = (), period: str = "day") -> DataFrame:
    """Access KPI: views, exports and subscriptions on the main site, daily by default."""
    return daily_access_counts(tables, settings, by, period)


def engagement_pct(tables: Tables, settings: Settings) -> DataFrame:
    """Monthly share of licensed people who accessed content on a licensed day."""
    licensed = materialize(licensed_people(tables, settings))
    active = access_rows(tables, settings).select("system_user_id", "event_date").distinct()
    engaged = on_days_of(active, licensed, "event_date")
    den = periods_of_spans(licensed, "month").groupBy(F.col("in_period.period_start").alias("month")).agg(
        F.count_distinct("system_user_id").alias("licensed_users")
    )
    num = engaged.groupBy(month_start("event_date").alias("month")).agg(
        F.count_distinct("system_user_id").alias("engaged_users")
    )
    out = den.join(num, "month", "left").withColumn("engaged_users", F.coalesce("engaged_users", F.lit(0)))
    return out.select(
        "month", "licensed_users", F.col("engaged_users").cast("long").alias("engaged_users"),
        _ratio("engaged_users", "licensed_users", 100.0).alias("engagement_pct"),
    )


def user_activity(tables: Tables, settings: Settings) -> DataFrame:
    """Accesses, sessions, active days and last access per licensed person, idle ones included."""
    licensed = shared(tables, settings, users_daily).groupBy("system_user_id").agg(
        F.count_distinct("view_date").alias("licensed_days")
    )
    acc = access_rows(tables, settings).groupBy("system_user_id").agg(
        F.count(F.lit(1)).alias("accesses"),
        F.count_distinct("event_date").alias("active_days"),
        F.max("event_time").alias("last_access"),
    )
    sessions = shared(tables, settings, sessionized_events).groupBy("system_user_id").agg(
        F.count_distinct("login_count").alias("sessions")
    )
    out = licensed.join(acc, "system_user_id", "left").join(sessions, "system_user_id", "left")
    return out.select(
        "system_user_id",
        F.coalesce("accesses", F.lit(0)).cast("long").alias("accesses"),
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"),
        "last_access",
        "licensed_days",
    )


def user_day_engagement(tables: Tables, settings: Settings) -> DataFrame:
    """Per licensed person-day: accesses, sessions touched and whether they engaged."""
    licensed = shared(tables, settings, users_daily).select("view_date", "system_user_id").distinct()
    acc = _person_days(access_rows(tables, settings)).withColumnRenamed("event_date", "view_date")
    sessions = (
        shared(tables, settings, sessionized_events)
        .filter(F.col("system_user_id").isNotNull())
        .groupBy("system_user_id", F.col("event_date").alias("view_date"))
        .agg(F.count_distinct("login_count").alias("sessions"))
    )
    out = licensed.join(acc, ["system_user_id", "view_date"], "left").join(
        sessions, ["system_user_id", "view_date"], "left"
    )
    accesses = F.coalesce("accesses", F.lit(0)).cast("long")
    return out.select(
        "view_date", "system_user_id", accesses.alias("accesses"),
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"), (accesses > 0).alias("active"),
    )


def content_usage(
    tables: Tables, settings: Settings, level: str = "workbook_id", period: str = "month"
) -> DataFrame:
    """Accesses and distinct users per content item (``level``) and period, with its domain.

    ``level`` is workbook_id, view_id, project_id or datasource_hist_id. When
    an item's rows carry several projects in a period, the domain is that of
    its most frequent project (ties to the smaller project id).
    """
    label = "month" if period == "month" else "period_start"
    acc = access_rows(tables, settings).filter(F.col(level).isNotNull()).withColumn(
        label, period_start("event_date", period)
    )
    totals = acc.groupBy(label, level).agg(
        F.count(F.lit(1)).alias("accesses"), F.count_distinct("system_user_id").alias("users")
    )
    by_project = acc.groupBy(label, level, "project_id").agg(F.count(F.lit(1)).alias("n"))
    top = Window.partitionBy(label, level).orderBy(F.col("n").desc(), F.col("project_id").asc_nulls_last())
    main = by_project.withColumn("_r", F.row_number().over(top)).filter(F.col("_r") == 1)
    cmap = content_map(tables, settings).select(F.col("project_id").alias("_pid"), "project_domain")
    main = main.join(cmap, main["project_id"] == cmap["_pid"], "left").select(
        F.col(label).alias("_start"), F.col(level).alias("_item"), "project_domain")
    # The whole range has no first day.
    same = totals[label].eqNullSafe(main["_start"]) & (totals[level] == main["_item"])
    return totals.join(main, same).select(label, level, "project_domain", "accesses", "users")


def _access_domains(tables: Tables, settings: Settings) -> DataFrame:
    """(system_user_id, event_date, project_domain) of access rows in mapped folders."""
    cmap = content_map(tables, settings).select("project_id", "project_domain")
    return (
        access_rows(tables, settings)
        .filter(F.col("system_user_id").isNotNull() & F.col("project_id").isNotNull())
        .select("system_user_id", "event_date", "project_id")
        .distinct()
        .join(cmap, "project_id")
        .select("system_user_id", "event_date", "project_domain")
        .distinct()
    )


def _monthly_share(
    people: DataFrame, active: DataFrame, on: list[str], group: str, total: str, part: str, share: str
) -> DataFrame:
    """Distinct people per month and ``group``, how many of them ``active`` lists on any day, and their share.

    People are marked once and reduced to a row per month, group and person
    before counting, so their daily rows are read a single time.
    """
    marked = people.join(active.select(*on).distinct().withColumn("_active", F.lit(1)), on, "left")
    persons = marked.groupBy(month_start("view_date").alias("month"), group, "user_id").agg(
        F.max("_active").alias("_active"))
    return persons.groupBy("month", group).agg(
        F.count("user_id").alias(total), F.count(F.when(F.col("user_id").isNotNull(), F.col("_active"))).alias(part)
    ).withColumn(share, _ratio(part, total, 100.0))


def domain_penetration(tables: Tables, settings: Settings) -> DataFrame:
    """Monthly share of each department's licensed audience that used the department's content."""
    audience = domain_audience(tables, settings)
    accounts = shared(tables, settings, users_daily).select("system_user_id", "view_date", "user_id").distinct()
    used = (
        _access_domains(tables, settings)
        .withColumnRenamed("event_date", "view_date")
        .join(accounts, ["system_user_id", "view_date"])
        .select("view_date", "user_id", F.col("project_domain").alias("domain"))
    )
    return _monthly_share(
        audience, used, ["view_date", "user_id", "domain"], "domain", "audience", "reached", "penetration_pct")


def department_engagement(tables: Tables, settings: Settings) -> DataFrame:
    """Monthly engaged share of licensed department members."""
    members = (
        users_with_groups(tables, settings)
        .filter(F.col("group_domain").isNotNull())
        .select("view_date", "user_id", "system_user_id", "group_domain")
        .distinct()
    )
    active = _person_days(access_rows(tables, settings)).select(
        "system_user_id", F.col("event_date").alias("view_date")
    )
    return _monthly_share(
        members, active, ["system_user_id", "view_date"], "group_domain", "members", "engaged", "engagement_pct")


def access_by_department(tables: Tables, settings: Settings) -> DataFrame:
    """Monthly accesses and users per department of the accessing person."""
    per_day = access_rows(tables, settings).groupBy("system_user_id", "event_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    depts = (
        users_with_groups(tables, settings)
        .filter(F.col("group_domain").isNotNull())
        .select("system_user_id", F.col("view_date").alias("event_date"), "group_domain")
        .distinct()
    )
    rows = per_day.join(depts, ["system_user_id", "event_date"], "left")
    return rows.groupBy(month_start("event_date").alias("month"), "group_domain").agg(
        F.sum("n").cast("long").alias("accesses"), F.count_distinct("system_user_id").alias("users")
    )


def idle_licences(tables: Tables, settings: Settings, window_days: int = 90) -> DataFrame:
    """People licensed on the as_of day without any access in the last ``window_days`` days."""
    end = as_of_date(tables, settings)
    start = end - timedelta(days=window_days)
    daily = shared(tables, settings, users_daily)
    today = daily.filter(F.col("view_date") == F.lit(end)).select("user_email", "system_user_id").distinct()
    acc = access_rows(tables, settings).filter(F.col("system_user_id").isNotNull())
    recent = acc.filter(F.col("event_date").between(F.lit(start), F.lit(end))).select("system_user_id").distinct()
    last = acc.groupBy("system_user_id").agg(F.max("event_time").alias("last_access"))
    days = daily.groupBy("system_user_id").agg(F.count_distinct("view_date").alias("licensed_days"))
    return (
        today.join(recent, "system_user_id", "left_anti")
        .join(last, "system_user_id", "left")
        .join(days, "system_user_id", "left")
        .select("user_email", "system_user_id", "last_access", "licensed_days")
    )


def _calendar(spark, start: date, end: date, name: str) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))


def activity_calendar(tables: Tables, settings: Settings) -> tuple[date, date]:
    """First day of the log and the last day before as_of."""
    first = log_start(tables).date()
    return first, as_of_date(tables, settings) - timedelta(days=1)


def _window_deltas(active_days: DataFrame, width: int) -> DataFrame:
    """Distinct people active in the ``width`` days ending each day.

    Each person-day covers [day, day + width - 1], cut short where the person's
    next active day begins, so the spans of one person never overlap; a
    running sum of span starts and ends then counts people per day without
    expanding any span.
    """
    w = Window.partitionBy("system_user_id").orderBy("event_date")
    spans = active_days.withColumn("_next", F.lead("event_date").over(w)).select(
        F.col("event_date").alias("_from"),
        F.least(F.date_add("event_date", width - 1), F.coalesce(F.date_sub("_next", 1), F.lit(date(9999, 12, 30))))
        .alias("_to"),
    )
    deltas = spans.select(F.col("_from").alias("day"), F.lit(1).alias("d")).unionByName(
        spans.select(F.date_add("_to", 1).alias("day"), F.lit(-1).alias("d"))
    ).groupBy("day").agg(F.sum("d").alias("d"))
    return deltas


def daily_active_users(tables: Tables, settings: Settings) -> DataFrame:
    """Daily, weekly (7-day) and monthly (28-day) active people, and their ratio."""
    first, last = activity_calendar(tables, settings)
    active = (
        access_rows(tables, settings)
        .filter(F.col("system_user_id").isNotNull())
        .select("system_user_id", "event_date")
        .distinct()
    )
    cal = _calendar(tables.spark, first, last, "day")
    dau = active.groupBy(F.col("event_date").alias("day")).agg(F.count(F.lit(1)).alias("dau"))
    out = cal.join(dau, "day", "left")
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    for width, name in ((7, "wau"), (28, "mau")):
        deltas = _window_deltas(active, width)
        # The calendar is one row per day of the report, so a single ordered
        # window over it is small and bounded.
        series = (
            _calendar(tables.spark, first - timedelta(days=width), last, "day")
            .join(deltas, "day", "left")
            .withColumn(name, F.sum(F.coalesce("d", F.lit(0))).over(running))
            .select("day", name)
        )
        out = out.join(series, "day", "left")
    return out.select(
        "day",
        F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
        F.coalesce("wau", F.lit(0)).cast("long").alias("wau"),
        F.coalesce("mau", F.lit(0)).cast("long").alias("mau"),
    ).withColumn("stickiness", F.when(F.col("mau") > 0, F.col("dau").cast("double") / F.col("mau")))


def retention_cohorts(tables: Tables, settings: Settings) -> DataFrame:
    """Of the people first active in a month, how many are active n months later."""
    last_month = month_start(F.lit(as_of_date(tables, settings) - timedelta(days=1)))
    months = (
        access_rows(tables, settings)
        .filter(F.col("system_user_id").isNotNull())
        .select("system_user_id", month_start("event_date").alias("month"))
        .distinct()
    )
    cohorts = months.groupBy("system_user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        months.join(cohorts, "system_user_id")
        .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_after"))
        .groupBy("cohort_month", "months_after")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(last_month, "cohort_month").cast("int"))).alias(
            "months_after"),
    )
    out = grid.join(active, ["cohort_month", "months_after"], "left").withColumn(
        "active", F.coalesce("active", F.lit(0)).cast("long")
    )
    return out.select("cohort_month", F.col("months_after").cast("int"), "cohort_size", "active",
                      _ratio("active", "cohort_size").alias("retention"))


def new_vs_returning_users(tables: Tables, settings: Settings) -> DataFrame:
    """Weekly active people split into first-time and returning, plus anonymous accesses."""
    acc = access_rows(tables, settings).withColumn("week_start", week_start("event_date"))
    known = acc.filter(F.col("system_user_id").isNotNull())
    weeks = known.select("system_user_id", "week_start").distinct()
    first = weeks.groupBy("system_user_id").agg(F.min("week_start").alias("first_week"))
    active = weeks.groupBy("week_start").agg(F.count(F.lit(1)).alias("active"))
    new = first.groupBy(F.col("first_week").alias("week_start")).agg(F.count(F.lit(1)).alias("new_users"))
    anon = acc.filter(F.col("system_user_id").isNull()).groupBy("week_start").agg(
        F.count(F.lit(1)).alias("anonymous_accesses")
    )
    out = active.join(new, "week_start", "left").join(anon, "week_start", "left")
    new_users = F.coalesce("new_users", F.lit(0)).cast("long")
    return out.select(
        "week_start", "active", new_users.alias("new_users"), (F.col("active") - new_users).alias("returning"),
        F.coalesce("anonymous_accesses", F.lit(0)).cast("long").alias("anonymous_accesses"),
    )


def access_heatmap(tables: Tables, settings: Settings) -> DataFrame:
    """Accesses by weekday (1 = Monday) and hour, all 168 cells present."""
    acc = access_rows(tables, settings).select(
        (((F.dayofweek("event_time") + 5) % 7) + 1).alias("weekday"),
        F.hour("event_time").alias("hour"),
        "access_kind",
        "system_user_id",
    )
    counts = acc.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("accesses"),
        F.count_if(F.col("access_kind") == "subscription").alias("subscriptions"),
        F.count_distinct("system_user_id").alias("users"),
    )
    cells = tables.spark.range(7 * 24).select(
        ((F.col("id") / 24).cast("int") + 1).alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    out = cells.join(counts, ["weekday", "hour"], "left")
    return out.select(
        F.col("weekday").cast("int"), F.col("hour").cast("int"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("accesses", "subscriptions", "users")],
    )


def top_views_per_domain(tables: Tables, settings: Settings, top_n: int = 10) -> DataFrame:
    """The ``top_n`` most accessed views of each content domain."""
    cmap = content_map(tables, settings).select("project_id", "project_domain")
    acc = (
        access_rows(tables, settings)
        .filter(F.col("view_id").isNotNull())
        .join(cmap, "project_id")
    )
    per_view = acc.groupBy("project_domain", "view_id").agg(
        F.count(F.lit(1)).alias("accesses"), F.count_distinct("system_user_id").alias("users")
    )
    names = acc.filter(F.col("view_name").isNotNull()).groupBy("project_domain", "view_id", "view_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    pick = Window.partitionBy("project_domain", "view_id").orderBy(F.col("n").desc(), F.col("view_name").asc())
    names = names.withColumn("_r", F.row_number().over(pick)).filter("_r = 1").select(
        "project_domain", "view_id", "view_name"
    )
    rank = Window.partitionBy("project_domain").orderBy(
        F.col("accesses").desc(), F.col("users").desc(), F.col("view_id").asc()
    )
    top = per_view.withColumn("view_rank", F.row_number().over(rank)).filter(F.col("view_rank") <= top_n)
    return top.join(names, ["project_domain", "view_id"], "left").select(
        "project_domain", F.col("view_rank").cast("int"), "view_id", "view_name", "accesses", "users"
    )


def view_reach(tables: Tables, settings: Settings) -> DataFrame:
    """Per view: first and last access, accesses, users and the share of users who came back."""
    acc = access_rows(tables, settings).filter(F.col("view_id").isNotNull())
    per_user = acc.groupBy("view_id", "system_user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("event_date").alias("days"),
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
    )
    out = per_user.groupBy("view_id").agg(
        F.min("first").alias("first_access"),
        F.max("last").alias("last_access"),
        F.sum("n").cast("long").alias("accesses"),
        F.count("system_user_id").alias("users"),
        F.count_if(F.col("system_user_id").isNotNull() & (F.col("days") >= 2)).alias("repeat_users"),
    )
    return out.withColumn(
        "repeat_share", F.when(F.col("users") > 0, F.col("repeat_users").cast("double") / F.col("users"))
    )


def unused_workbooks(tables: Tables, settings: Settings, since: date) -> DataFrame:
    """Known workbooks without an access since ``since``, with their latest name."""
    acc = access_rows(tables, settings).filter(F.col("workbook_id").isNotNull())
    recent = acc.filter(F.col("event_date") >= F.lit(since)).select("workbook_id").distinct()
    stats = acc.groupBy("workbook_id").agg(F.max("event_time").alias("last_access"), F.count(F.lit(1)).alias("n"))
    named = tables.hist_workbooks.filter(F.col("name").isNotNull()).groupBy("workbook_id").agg(
        F.max_by("name", "id").alias("name")
    )
    known = tables.hist_workbooks.select("workbook_id").distinct()
    return (
        known.join(recent, "workbook_id", "left_anti")
        .join(named, "workbook_id", "left")
        .join(stats, "workbook_id", "left")
        .select("workbook_id", "name", "last_access", F.coalesce("n", F.lit(0)).cast("long").alias("accesses"))
    )
