"""Log-level statistics, data quality and reconciliation of the repository.

These read the audit log directly (one row per distinct event id) rather than
the sessionized access table: they cover every site, type and actor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.config import Settings
from auditlens.functions.time import hour_start, micros_between, month_start
from auditlens.plans.common import distinct_events
from auditlens.plans.content import content_map
from auditlens.plans.events import access_rows
from auditlens.plans.groups import ADDED, REMOVED, group_change_log
from auditlens.plans.users import LICENSED, UNLICENSED, licence_change_log
from auditlens.sources.tables import Tables

EVENT_COLUMNS = [
    "id", "created_at", "historical_event_type_id", "hist_actor_user_id", "hist_actor_site_id",
    "hist_target_user_id", "hist_target_site_id", "hist_project_id", "hist_workbook_id", "hist_view_id",
    "hist_datasource_id", "hist_group_id", "duration_in_ms", "is_failure", "worker", "details",
]


def dedupe_events(tables: Tables, settings: Settings) -> DataFrame:
    """The whole log with repeated deliveries removed, one row per event id."""
    return distinct_events(tables, *EVENT_COLUMNS).select(*EVENT_COLUMNS)


def event_type_mix(tables: Tables, settings: Settings) -> DataFrame:
    """Monthly events per type and target site, unknown types included."""
    ev = distinct_events(
        tables, "created_at", "historical_event_type_id", "hist_target_site_id", "is_failure", "hist_actor_user_id"
    )
    counts = ev.groupBy(
        month_start("created_at").alias("month"),
        F.col("historical_event_type_id").alias("type_id"),
        F.col("hist_target_site_id").alias("target_site_id"),
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_failure")).alias("failures"),
        F.count_distinct("hist_actor_user_id").alias("actors"),
    )
    types = tables.historical_event_types.select(
        "type_id", F.col("name").alias("type_name"), "action_type"
    )
    return counts.join(types, "type_id", "left").select(
        "month", "type_id", "type_name", "action_type", "target_site_id", "events", "failures", "actors"
    )


def _site_or_none(settings: Settings) -> F.Column:
    return (F.col("hist_target_site_id") == settings.site_id) | F.col("hist_target_site_id").isNull()


def failure_rate_by_view(tables: Tables, settings: Settings) -> DataFrame:
    """Share of failed accesses per view."""
    ev = distinct_events(
        tables, "historical_event_type_id", "hist_target_site_id", "hist_view_id", "is_failure"
    ).filter(F.col("historical_event_type_id").isin(settings.access_type_ids) & _site_or_none(settings))
    views = tables.hist_views.select(F.col("id").alias("hist_view_id"), "view_id")
    out = ev.join(views, "hist_view_id").groupBy("view_id").agg(
        F.count("is_failure").alias("attempts"), F.count_if(F.col("is_failure")).alias("failures")
    )
    return out.withColumn(
        "failure_rate", F.when(F.col("attempts") > 0, F.col("failures").cast("double") / F.col("attempts"))
    )


def view_load_rows(tables: Tables, settings: Settings, view_type: int = 2) -> DataFrame:
    """(view_id, duration_in_ms) of distinct Access View events with a duration."""
    ev = distinct_events(
        tables, "historical_event_type_id", "hist_target_site_id", "hist_view_id", "duration_in_ms"
    ).filter(
        (F.col("historical_event_type_id") == view_type) & _site_or_none(settings)
        & F.col("duration_in_ms").isNotNull()
    )
    views = tables.hist_views.select(F.col("id").alias("hist_view_id"), "view_id")
    return ev.join(views, "hist_view_id").select("view_id", "duration_in_ms")


def view_load_percentiles(tables: Tables, settings: Settings, percents=(50, 90, 99)) -> DataFrame:
    """Exact nearest-rank load-time percentiles per view.

    Durations are first counted per (view, duration), so the ordered window per
    view runs over distinct durations, not over every access: a view that
    takes a third of all traffic still sorts only its distinct values.
    """
    rows = view_load_rows(tables, settings)
    hist = rows.groupBy("view_id", "duration_in_ms").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("view_id").orderBy("duration_in_ms").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("cum", F.sum("c").over(w)).withColumn("n", F.sum("c").over(Window.partitionBy("view_id")))
    aggs = [F.max("n").cast("long").alias("n")]
    for p in percents:
        # Nearest rank: the smallest duration whose cumulative count reaches ceil(p% of n).
        rank = F.ceil(F.col("n") * F.lit(p) / F.lit(100))
        aggs.append(F.min(F.when(F.col("cum") >= rank, F.col("duration_in_ms"))).alias(f"p{p}"))
    aggs.append(F.max("duration_in_ms").alias("max_ms"))
    return cum.groupBy("view_id").agg(*aggs)


def approx_view_load_percentiles(tables: Tables, settings: Settings, accuracy: int = 10_000) -> DataFrame:
    """Approximate load-time percentiles per view with one mergeable sketch per view."""
    rows = view_load_rows(tables, settings)
    q = F.percentile_approx("duration_in_ms", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("view_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("view_id", "n", *[F.col("q")[i].cast("long").alias(f"p{p}") for i, p in enumerate((50, 90, 99))])


def subscription_load(tables: Tables, settings: Settings) -> DataFrame:
    """Hourly subscription e-mails and exports, failures and total run time, any site."""
    export_types, subscription_types = [5, 6], [7]
    ev = distinct_events(
        tables, "created_at", "historical_event_type_id", "is_failure", "duration_in_ms"
    ).filter(F.col("historical_event_type_id").isin(export_types + subscription_types))
    return ev.groupBy(hour_start("created_at").alias("hour_start")).agg(
        F.count_if(F.col("historical_event_type_id").isin(subscription_types)).alias("subscriptions"),
        F.count_if(F.col("historical_event_type_id").isin(export_types)).alias("exports"),
        F.count_if(F.col("is_failure")).alias("failures"),
        F.coalesce(F.sum("duration_in_ms"), F.lit(0)).cast("long").alias("total_ms"),
    )


def admin_activity(tables: Tables, settings: Settings) -> DataFrame:
    """Monthly administrative actions per actor and action type."""
    types = tables.historical_event_types.filter(
        F.col("action_type").isin("Update", "Create", "Delete", "Publish")
    ).select(F.col("type_id").alias("historical_event_type_id"), "action_type")
    ev = distinct_events(
        tables, "created_at", "historical_event_type_id", "hist_actor_user_id", "hist_target_user_id"
    ).join(types, "historical_event_type_id")
    actors = tables.hist_users.select(F.col("id").alias("hist_actor_user_id"), "system_user_id")
    ev = ev.join(actors, "hist_actor_user_id", "left")
    return ev.groupBy(month_start("created_at").alias("month"), "system_user_id", "action_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("hist_target_user_id").alias("targets"),
        F.count_if(F.col("historical_event_type_id") == settings.licence_event_type).alias("role_changes"),
        F.count_if(
            F.col("historical_event_type_id").isin(settings.group_add_type, settings.group_remove_type)
        ).alias("membership_changes"),
    )


def extract_refresh_health(tables: Tables, settings: Settings) -> DataFrame:
    """Runs, failures, last run and median duration of extract refreshes per data source."""
    types = tables.historical_event_types.filter(F.col("action_type") == "Refresh").select(
        F.col("type_id").alias("historical_event_type_id"), F.col("name").alias("type_name")
    )
    ev = distinct_events(
        tables, "created_at", "historical_event_type_id", "hist_datasource_id", "is_failure", "duration_in_ms"
    ).filter(F.col("hist_datasource_id").isNotNull()).join(types, "historical_event_type_id")
    failed = (F.col("type_name") == "Refresh Extract Failed") | F.coalesce(F.col("is_failure"), F.lit(False))
    out = ev.groupBy(F.col("hist_datasource_id").alias("datasource_hist_id")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(failed).alias("failed_runs"),
        F.max("created_at").alias("last_run"),
        F.max(F.when(failed, F.col("created_at"))).alias("last_failure"),
        # Lower median: the smallest value with at least half of the values at or below it.
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_in_ms)").cast("long").alias("median_ms"),
    )
    return out


def publish_activity(tables: Tables, settings: Settings, publish_types=(10, 11)) -> DataFrame:
    """Monthly publications and publishers per content domain, next to the accesses it sees."""
    cmap = content_map(tables, settings).select("project_id", "project_domain")
    pubs = distinct_events(
        tables, "created_at", "historical_event_type_id", "hist_target_site_id", "hist_project_id",
        "hist_actor_user_id",
    ).filter(F.col("historical_event_type_id").isin(list(publish_types)) & _site_or_none(settings))
    projects = tables.hist_projects.select(F.col("id").alias("hist_project_id"), "project_id")
    actors = tables.hist_users.select(F.col("id").alias("hist_actor_user_id"), "system_user_id")
    pubs = pubs.join(projects, "hist_project_id").join(cmap, "project_id").join(actors, "hist_actor_user_id", "left")
    supply = pubs.groupBy(month_start("created_at").alias("month"), "project_domain").agg(
        F.count(F.lit(1)).alias("publications"), F.count_distinct("system_user_id").alias("publishers")
    )
    demand = (
        access_rows(tables, settings)
        .join(cmap, "project_id")
        .groupBy(month_start("event_date").alias("month"), "project_domain")
        .agg(F.count(F.lit(1)).alias("accesses"))
    )
    out = supply.join(demand, ["month", "project_domain"], "full")
    return out.select(
        "month", "project_domain",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("publications", "publishers", "accesses")],
    )


def late_arrivals(tables: Tables, settings: Settings, tolerance_seconds: int = 3600) -> DataFrame:
    """Per event day: rows, rows that arrived late, and the largest lateness in seconds.

    Arrival order is id order. A row is late when its time is more than the
    tolerance earlier than the latest time among rows with smaller ids. The
    running maximum over ids is computed per id range: each range's local
    running maximum is combined with the maximum of all earlier ranges, which
    is a small table of one row per range.
    """
    ev = distinct_events(tables, "created_at")
    n_ranges = int(tables.spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = ev.repartitionByRange(n_ranges, "id").withColumn("_range", F.spark_partition_id())
    w = Window.partitionBy("_range").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_prior_max", F.max("created_at").over(w))
    per_range = ranged.groupBy("_range").agg(F.max("created_at").alias("_range_max"), F.min("id").alias("_first_id"))
    earlier = Window.orderBy("_first_id").rowsBetween(Window.unboundedPreceding, -1)
    per_range = per_range.select("_range", F.max("_range_max").over(earlier).alias("_before"))
    rows = local.join(F.broadcast(per_range), "_range")
    prior = F.greatest(F.col("_prior_max"), F.col("_before"))
    lateness = micros_between("created_at", prior)
    rows = rows.select(
        F.col("created_at").cast("date").alias("event_date"),
        F.when(lateness > F.lit(tolerance_seconds * 1_000_000), lateness).alias("_late_us"),
    )
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("_late_us").alias("late_rows"),
        F.coalesce(F.floor(F.max("_late_us") / F.lit(1_000_000)), F.lit(0)).cast("long").alias("max_lateness_seconds"),
    )


QUARANTINE_RULES = [
    ("dangling_actor", "hist_actor_user_id", "hist_users"),
    ("dangling_target", "hist_target_user_id", "hist_users"),
    ("dangling_project", "hist_project_id", "hist_projects"),
    ("dangling_workbook", "hist_workbook_id", "hist_workbooks"),
    ("dangling_view", "hist_view_id", "hist_views"),
    ("dangling_group", "hist_group_id", "hist_groups"),
]


def flag_bad_events(events: DataFrame, tables: Tables) -> DataFrame:
    """Add ``reasons``: the rules each event breaks (an empty array when none).

    ``events`` is any set of log rows (a batch or the whole log). Unknown types
    and snapshot ids that resolve to nothing break a rule; null ids do not.
    """
    types = tables.historical_event_types.select(
        F.col("type_id").alias("historical_event_type_id"), F.lit(True).alias("_known_type")
    )
    out = events.join(types, "historical_event_type_id", "left")
    checks = [F.when(F.col("_known_type").isNull(), F.lit("unknown_type"))]
    for reason, column, table in QUARANTINE_RULES:
        ok = f"_ok_{reason}"
        ids = tables.table(table).select(F.col("id").alias(column), F.lit(True).alias(ok))
        out = out.join(ids, column, "left")
        checks.append(F.when(F.col(column).isNotNull() & F.col(ok).isNull(), F.lit(reason)))
    reasons = F.filter(F.array(*checks), lambda r: r.isNotNull())
    helper = ["_known_type"] + [f"_ok_{r}" for r, _, _ in QUARANTINE_RULES]
    return out.withColumn("reasons", reasons).drop(*helper)


def quarantine_bad_events(tables: Tables, settings: Settings) -> DataFrame:
    """One row per (event, broken rule) of the distinct log."""
    flagged = flag_bad_events(dedupe_events(tables, settings), tables)
    return flagged.select(F.col("id").alias("event_id"), F.explode("reasons").alias("reason"))


def split_clean_and_quarantined(tables: Tables, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """The distinct log split into clean rows and quarantined rows (all columns plus reason)."""
    flagged = flag_bad_events(dedupe_events(tables, settings), tables)
    clean = flagged.filter(F.size("reasons") == 0).select(*EVENT_COLUMNS)
    bad = flagged.filter(F.size("reasons") > 0).select(*EVENT_COLUMNS, F.explode("reasons").alias("reason"))
    return clean, bad


def data_quality_report(tables: Tables, settings: Settings) -> DataFrame:
    """Counts of each known kind of dirt, one row per check."""
    ev = tables.historical_events
    distinct = distinct_events(tables, "historical_event_type_id", "hist_actor_user_id", "hist_target_site_id")
    types = tables.historical_event_types.select(F.col("type_id").alias("historical_event_type_id"))
    su = tables.system_users
    norm = F.lower(F.trim(F.col("email")))
    checks = {
        "repeated_rows": ev.agg((F.count(F.lit(1)) - F.count_distinct("id")).alias("n")),
        "unknown_type": distinct.join(types, "historical_event_type_id", "left_anti").agg(F.count(F.lit(1)).alias("n")),
        "null_actor": distinct.agg(F.count_if(F.col("hist_actor_user_id").isNull()).alias("n")),
        "null_target_site": distinct.agg(F.count_if(F.col("hist_target_site_id").isNull()).alias("n")),
        "null_email": su.agg(F.count_if(F.col("email").isNull()).alias("n")),
        "shared_email": su.filter(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("c"))
        .agg(F.count_if(F.col("c") > 1).alias("n")),
        "email_case_clash": su.filter(F.col("email").isNotNull()).groupBy(norm.alias("e"))
        .agg(F.count_distinct("email").alias("c")).agg(F.count_if(F.col("c") > 1).alias("n")),
        "accounts_without_system_user": tables.users.join(
            su.select(F.col("id").alias("system_user_id")), "system_user_id", "left_anti"
        ).agg(F.count(F.lit(1)).alias("n")),
        "orphan_projects": tables.projects.filter(F.col("parent_project_id").isNotNull())
        .join(tables.projects.select(F.col("id").alias("parent_project_id")), "parent_project_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("n")),
        "cross_site_projects": tables.projects.alias("c")
        .join(tables.projects.alias("p"), F.col("c.parent_project_id") == F.col("p.id"))
        .agg(F.count_if(F.col("c.site_id") != F.col("p.site_id")).alias("n")),
        "memberships_without_account": tables.group_users.join(
            tables.users.select(F.col("id").alias("user_id")), "user_id", "left_anti"
        ).agg(F.count(F.lit(1)).alias("n")),
        "unnamed_groups": tables.site_groups.agg(F.count_if(F.col("name").isNull()).alias("n")),
    }
    parts = [df.select(F.lit(name).alias("check_name"), F.col("n").cast("long").alias("n")) for name, df in checks.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def licence_reconciliation(tables: Tables, settings: Settings) -> DataFrame:
    """Site accounts whose current role disagrees with their last logged licence change."""
    log = licence_change_log(tables, settings)
    last = log.groupBy("user_id").agg(
        F.max_by(F.struct("licence_status", "change_time"), F.struct("change_time", "event_id")).alias("_last")
    )
    role = F.col("site_role_id")
    current = (
        F.when(role.isNull(), "Unknown").when(role.isin(list(settings.unlicensed_role_ids)), UNLICENSED)
        .otherwise(LICENSED)
    )
    accounts = tables.users.filter(F.col("site_id") == settings.site_id).select(
        F.col("id").alias("user_id"), "system_user_id", current.alias("current_status")
    )
    out = accounts.join(last, "user_id").select(
        "user_id", "system_user_id", "current_status",
        F.col("_last.licence_status").alias("last_change_status"),
        F.col("_last.change_time").alias("last_change_time"),
    )
    return out.filter(F.col("current_status") != F.col("last_change_status"))


def membership_reconciliation(tables: Tables, settings: Settings) -> DataFrame:
    """Memberships where the current table and the last logged add or remove disagree."""
    log = group_change_log(tables, settings)
    last = log.groupBy("user_id", "group_id").agg(
        F.max_by(F.struct("update_type", "change_time"), F.struct("change_time", "event_id")).alias("_last")
    )
    current = tables.group_users.filter(F.col("site_id") == settings.site_id).select(
        "user_id", "group_id", F.lit(True).alias("_member")
    ).distinct()
    rows = last.join(current, ["user_id", "group_id"], "left")
    kind = (
        F.when(F.col("_member") & (F.col("_last.update_type") == REMOVED), "member_after_remove")
        .when(F.col("_member").isNull() & (F.col("_last.update_type") == ADDED), "missing_after_add")
    )
    return rows.select("user_id", "group_id", kind.alias("kind"), F.col("_last.change_time").alias(
        "last_change_time")).filter(F.col("kind").isNotNull())


def login_reconciliation(tables: Tables, settings: Settings) -> DataFrame:
    """Each account's stored last login against the last Login event in the log."""
    logins = distinct_events(tables, "created_at", "historical_event_type_id", "hist_actor_user_id").filter(
        F.col("historical_event_type_id") == settings.login_type_id
    )
    snaps = tables.hist_users.select(F.col("id").alias("hist_actor_user_id"), "user_id")
    logged = logins.join(snaps, "hist_actor_user_id").groupBy("user_id").agg(F.max("created_at").alias("logged_login"))
    accounts = tables.users.select(F.col("id").alias("user_id"), F.col("login_at").alias("stored_login"))
    rows = accounts.join(logged, "user_id", "left")
    s, g = F.col("stored_login"), F.col("logged_login")
    status = (
        F.when(s.isNull() & g.isNull(), "match")
        .when(g.isNull(), "no_event")
        .when(s.isNull(), "no_stored")
        .when(s == g, "match")
        .when(s > g, "stored_later")
        .otherwise("logged_later")
    )
    return rows.select("user_id", "stored_login", "logged_login", status.alias("status"))


def user_identity_map(tables: Tables, settings: Settings) -> DataFrame:
    """People across identifiers: e-mails, system users and accounts, with shared e-mails."""
    su = tables.system_users.select(F.col("id").alias("system_user_id"), "email").withColumn(
        "email_norm", F.lower(F.trim(F.col("email")))
    )
    exact = su.filter(F.col("email").isNotNull()).groupBy("email").agg(
        F.count(F.lit(1)).alias("system_users_with_email")
    )
    normed = su.filter(F.col("email_norm").isNotNull()).groupBy("email_norm").agg(
        F.count(F.lit(1)).alias("system_users_with_norm")
    )
    accounts = tables.users.groupBy("system_user_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_distinct("site_id").alias("sites")
    )
    out = su.join(exact, "email", "left").join(normed, "email_norm", "left").join(accounts, "system_user_id", "left")
    return out.select(
        "system_user_id", "email", "email_norm",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("system_users_with_email", "system_users_with_norm", "accounts", "sites")],
    )


def group_rename_history(tables: Tables, settings: Settings) -> DataFrame:
    """Groups that carried several names, with the membership changes each name received."""
    hg = tables.hist_groups
    renamed = (
        hg.filter(F.col("name").isNotNull()).groupBy("group_id").agg(F.count_distinct("name").alias("k"))
        .filter(F.col("k") >= 2).select("group_id")
    )
    pairs = hg.join(renamed, "group_id").select("group_id", "name").distinct()
    changes = distinct_events(tables, "created_at", "historical_event_type_id", "hist_group_id").filter(
        F.col("historical_event_type_id").isin(settings.group_add_type, settings.group_remove_type)
    ).join(hg.select(F.col("id").alias("hist_group_id"), "group_id", "name"), "hist_group_id")
    stats = changes.groupBy("group_id", "name").agg(
        F.count(F.lit(1)).alias("changes"), F.min("created_at").alias("first_change"),
        F.max("created_at").alias("last_change"),
    )
    current = tables.site_groups.select(F.col("id").alias("group_id"), F.col("name").alias("current_name"))
    out = pairs.join(current, "group_id", "left").join(stats, ["group_id", "name"], "left")
    return out.select(
        "group_id", "name", "current_name",
        F.coalesce(F.col("name") == F.col("current_name"), F.lit(False)).alias("is_current"),
        F.coalesce("changes", F.lit(0)).cast("long").alias("changes"), "first_change", "last_change",
    )
