"""Runnable jobs: each takes a SparkSession and the folder of an extract.

``location`` is the folder holding one Parquet file per repository table
(``historical_events.parquet`` and so on). Every job reads what it needs with
declared schemas and returns a DataFrame. Most work runs when the caller writes
or collects it; jobs whose steps share rows store those rows first, and jobs
that publish tables write them before they return. Jobs use the default ``Settings`` (main site 5, as_of at
the midnight after the last logged event) unless given others.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.config import DEFAULT, Settings
from auditlens.plans import approximate as ap
from auditlens.plans import audience as ad
from auditlens.plans import audit as au
from auditlens.plans import breakdowns as bd
from auditlens.plans import content as ct
from auditlens.plans import events as ev
from auditlens.plans import groups as gr
from auditlens.plans import learning as ml
from auditlens.plans import metrics as mt
from auditlens.plans import model as md
from auditlens.plans import publish as pb
from auditlens.plans import releases as rl
from auditlens.plans import sessions as ss
from auditlens.plans import supply as sp
from auditlens.plans import trends as tr
from auditlens.plans import users as us
from auditlens.plans.common import as_of_date, sorted_output
from auditlens.session import output_dir
from auditlens.sources.tables import Tables, load_report


def _months_before(d: date, months: int) -> date:
    """The same day ``months`` calendar months earlier, clamped to the month's end."""
    y, m = divmod(d.year * 12 + d.month - 1 - months, 12)
    m += 1
    last = [31, 29 if (y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
    return date(y, m, min(d.day, last[m - 1]))


def _tables(spark: SparkSession, location: str) -> Tables:
    return Tables(spark, location)


def event_sessions(
    spark: SparkSession, location: str, settings: Settings = DEFAULT, ordered: bool = False
) -> DataFrame:
    """Sessionized fact table: each distinct main-site access event with its session."""
    df = ev.event_sessions(_tables(spark, location), settings)
    return sorted_output(df, "system_user_id", "event_time") if ordered else df


def sessionize_by_user(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Sessions numbered per system user, restarting at logins."""
    return ev.sessionize_by_user(_tables(spark, location), settings).drop("event_type_id")


def session_summary(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """One row per session with span, length and counts."""
    return ev.session_summary(_tables(spark, location), settings)


def session_length_distribution(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Session counts per duration band, people versus the service account."""
    return ev.session_length_distribution(_tables(spark, location), settings)


def peak_concurrency(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """The most sessions open at the same time on each day, and when."""
    return ss.peak_concurrency(_tables(spark, location), settings)


def session_funnel(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per session, the way from login to the first view and the first export."""
    return ss.session_funnel(_tables(spark, location), settings)


def release_impact(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Accesses and users of a workbook in the four weeks before and after each publication."""
    return rl.release_impact(_tables(spark, location), settings)


def view_transitions(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Which view people open next within a session, and where sessions end."""
    return ss.view_transitions(_tables(spark, location), settings)


def creator_impact(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per content creator, how much other people use their workbooks."""
    return sp.creator_impact(_tables(spark, location), settings)


def orphaned_workbooks(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Workbooks in use whose creator lost their licence, with the co-author who could take over."""
    return sp.orphaned_workbooks(_tables(spark, location), settings)


def events_with_sources(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each access event with its actor's site name and its data source."""
    return md.events_with_sources(_tables(spark, location), settings)


def content_catalogue(
    spark: SparkSession, location: str, settings: Settings = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """Publish the catalogue of workbooks and data sources; returns the table as written."""
    tables = _tables(spark, location)
    return pb.publish_table(tables, settings, "content_catalogue", sp.content_catalogue, None, out_dir or output_dir(spark))


def user_directory(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Current main-site accounts with e-mail, group count and account times."""
    return us.user_directory(_tables(spark, location), settings)


def licence_change_log(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Cleaned site-role change events as licence states."""
    return us.licence_change_log(_tables(spark, location), settings)


def users_daily(
    spark: SparkSession, location: str, settings: Settings = DEFAULT, ordered: bool = False
) -> DataFrame:
    """Daily licence history: one row per licensed identity and day."""
    df = us.users_daily(_tables(spark, location), settings)
    return sorted_output(df, "user_email", "view_date") if ordered else df


def licence_intervals(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Unbroken runs of licensed days per identity."""
    return us.licence_intervals(_tables(spark, location), settings)


def licence_state_as_of(
    spark: SparkSession, location: str, settings: Settings = DEFAULT, day: date | None = None
) -> DataFrame:
    """Who held a licence on ``day`` (default: six months before as_of) and since when."""
    t = _tables(spark, location)
    if day is None:
        end = as_of_date(t, settings)
        day = _months_before(end, 6)
    return us.licence_state_as_of(t, settings, day)


def daily_licence_counts(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Licensed e-mails and accounts per day, with grants and revocations."""
    return us.daily_licence_counts(_tables(spark, location), settings)


def group_domain_map(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Department of each main-site group named '<department> - <role>'."""
    return gr.group_domain_map(_tables(spark, location), settings)


def group_change_log(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Cleaned membership change events with the group name valid at the time."""
    return gr.group_change_log(_tables(spark, location), settings)


def user_groups_daily(
    spark: SparkSession, location: str, settings: Settings = DEFAULT, ordered: bool = False
) -> DataFrame:
    """Daily group memberships of the lookback calendar, as documented."""
    df = gr.user_groups_daily(_tables(spark, location), settings)
    return sorted_output(df, "user_email", "group_name", "view_date") if ordered else df


def user_groups_daily_as_written(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Daily group memberships as the original statement computes them."""
    return gr.user_groups_daily_as_written(_tables(spark, location), settings)


def content_map(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Main-site folder tree down to five levels with domain and sub-domain."""
    return ct.content_map(_tables(spark, location), settings)


def project_paths(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every folder's full path at any depth, with whether its chain stays on one site."""
    return ct.project_paths(_tables(spark, location), settings)


def project_subtree_usage(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Accesses of each folder and of its whole subtree."""
    return ct.project_subtree_usage(_tables(spark, location), settings)


def unused_content(
    spark: SparkSession, location: str, settings: Settings = DEFAULT, since: date | None = None
) -> DataFrame:
    """Mapped folders without access since ``since`` (default: three months before as_of)."""
    t = _tables(spark, location)
    return ct.unused_content(t, settings, since or _months_before(as_of_date(t, settings), 3))


def group_history(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Daily memberships with the group's current name and department."""
    return md.group_history(_tables(spark, location), settings)


def user_history(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Licensed user-days with the account's directory entry."""
    return md.user_history(_tables(spark, location), settings)


def events_with_content(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Sessionized events with the domain, sub-domain and level of their folder."""
    return md.events_with_content(_tables(spark, location), settings)


def events_with_users(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Sessionized events marked with whether the person held a licence that day."""
    return md.events_with_users(_tables(spark, location), settings)


def users_with_groups(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Licensed user-days joined to that day's memberships."""
    return md.users_with_groups(_tables(spark, location), settings)


def domain_audience(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Licensed people per day in a department that owns a top-level folder."""
    return md.domain_audience(_tables(spark, location), settings)


def access_count(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Access KPI: daily views, exports and subscriptions."""
    return mt.access_count(_tables(spark, location), settings)


def engagement_pct(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Engagement KPI: monthly share of licensed people who accessed content."""
    return mt.engagement_pct(_tables(spark, location), settings)


def user_activity(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Accesses, sessions, active days and last access per licensed person."""
    return mt.user_activity(_tables(spark, location), settings)


def user_day_engagement(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per licensed person-day: accesses, sessions and whether they engaged."""
    return mt.user_day_engagement(_tables(spark, location), settings)


def content_usage(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Accesses and users per workbook and month, with its domain."""
    return mt.content_usage(_tables(spark, location), settings)


def domain_penetration(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly share of a department's audience that used its content."""
    return mt.domain_penetration(_tables(spark, location), settings)


def department_engagement(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly engaged share of licensed department members."""
    return mt.department_engagement(_tables(spark, location), settings)


def access_by_department(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly accesses and users per department of the person."""
    return mt.access_by_department(_tables(spark, location), settings)


def engagement_breakdown(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Engagement by week, month, quarter and whole range, for everyone, each department and each group."""
    return bd.engagement_breakdown(_tables(spark, location), settings)


def access_breakdown(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Accesses and users from day to whole range, in total and by event type, content domain and actor site."""
    return bd.access_breakdown(_tables(spark, location), settings)


def domain_content_usage(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Accesses, users and workbooks in use per content domain and sub-domain."""
    return bd.domain_content_usage(_tables(spark, location), settings)


def workbook_penetration(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Share of each department's audience reached by its content and by each workbook."""
    return bd.workbook_penetration(_tables(spark, location), settings)


def user_activity_by_period(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Accesses, sessions and active days per licensed person and week, month and quarter."""
    return bd.user_activity_by_period(_tables(spark, location), settings)


def idle_licences(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """People licensed on the as_of day without access in the last 90 days."""
    return mt.idle_licences(_tables(spark, location), settings)


def daily_active_users(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Daily, 7-day and 28-day active people."""
    return mt.daily_active_users(_tables(spark, location), settings)


def retention_cohorts(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly retention of first-activity cohorts."""
    return mt.retention_cohorts(_tables(spark, location), settings)


def new_vs_returning_users(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Weekly first-time versus returning people."""
    return mt.new_vs_returning_users(_tables(spark, location), settings)


def access_heatmap(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Accesses by weekday and hour."""
    return mt.access_heatmap(_tables(spark, location), settings)


def top_views_per_domain(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """The ten most accessed views of each content domain."""
    return mt.top_views_per_domain(_tables(spark, location), settings)


def view_reach(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per view: span of use, accesses, users and returning share."""
    return mt.view_reach(_tables(spark, location), settings)


def unused_workbooks(
    spark: SparkSession, location: str, settings: Settings = DEFAULT, since: date | None = None
) -> DataFrame:
    """Known workbooks without access since ``since`` (default: three months before as_of)."""
    t = _tables(spark, location)
    return mt.unused_workbooks(t, settings, since or _months_before(as_of_date(t, settings), 3))


def dedupe_events(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """The audit log with repeated deliveries removed."""
    return au.dedupe_events(_tables(spark, location), settings)


def event_type_mix(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly events per type and target site, unknown types included."""
    return au.event_type_mix(_tables(spark, location), settings)


def failure_rate_by_view(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Share of failed accesses per view."""
    return au.failure_rate_by_view(_tables(spark, location), settings)


def view_load_percentiles(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Exact nearest-rank load-time percentiles per view."""
    return au.view_load_percentiles(_tables(spark, location), settings)


def approx_view_load_percentiles(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Approximate load-time percentiles per view."""
    return au.approx_view_load_percentiles(_tables(spark, location), settings)


def subscription_load(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Hourly load of subscription e-mails and exports."""
    return au.subscription_load(_tables(spark, location), settings)


def admin_activity(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly administrative actions per actor."""
    return au.admin_activity(_tables(spark, location), settings)


def extract_refresh_health(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Extract refresh runs, failures and median duration per data source."""
    return au.extract_refresh_health(_tables(spark, location), settings)


def publish_activity(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly publications per content domain next to its accesses."""
    return au.publish_activity(_tables(spark, location), settings)


def late_arrivals(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per event day: rows that arrived after newer rows, and how late."""
    return au.late_arrivals(_tables(spark, location), settings)


def quarantine_bad_events(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Events that break a validation rule, one row per rule."""
    return au.quarantine_bad_events(_tables(spark, location), settings)


def data_quality_report(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Counts of each known kind of dirt in the log and repository."""
    return au.data_quality_report(_tables(spark, location), settings)


def licence_reconciliation(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Accounts whose role disagrees with the last logged licence change."""
    return au.licence_reconciliation(_tables(spark, location), settings)


def membership_reconciliation(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Memberships that disagree with the last logged add or remove."""
    return au.membership_reconciliation(_tables(spark, location), settings)


def login_reconciliation(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stored last login against the last logged Login per account."""
    return au.login_reconciliation(_tables(spark, location), settings)


def user_identity_map(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """People across e-mails, system users and accounts."""
    return au.user_identity_map(_tables(spark, location), settings)


def group_rename_history(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Groups that carried several names, with changes per name."""
    return au.group_rename_history(_tables(spark, location), settings)


def membership_intervals(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Unbroken runs of membership days per member and group."""
    return gr.membership_intervals(_tables(spark, location), settings)


def group_size_daily(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Members per group name and day over the lookback calendar."""
    return gr.group_size_daily(_tables(spark, location), settings)


def approx_daily_active_users(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Estimated distinct active people per day."""
    return ap.approx_daily_active_users(_tables(spark, location), settings)


def approx_view_reach(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Estimated distinct people per view, with exact accesses."""
    return ap.approx_view_reach(_tables(spark, location), settings)


def heavy_hitter_views(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Views taking at least 0.1% of all view accesses."""
    return ap.heavy_hitter_views(_tables(spark, location), settings)


def load_sources(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Read the twelve repository tables with declared schemas, expose each as a view, report counts."""
    t = _tables(spark, location)
    t.register()
    return load_report(t)


def register_views(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Expose every model dataset as a named view; returns the list of views."""
    return pb.register_views(_tables(spark, location), settings)


def nightly_refresh(
    spark: SparkSession, location: str, settings: Settings = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """Recompute and publish the whole usage model; returns each dataset's published row count."""
    return pb.nightly_refresh(_tables(spark, location), settings, out_dir or output_dir(spark))


def publish_event_sessions(
    spark: SparkSession, location: str, settings: Settings = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """Publish the sessionized fact table, in files by day; returns the table as written."""
    return pb.publish_dataset(_tables(spark, location), settings, "event_sessions", out_dir or output_dir(spark))


def publish_users_daily(
    spark: SparkSession, location: str, settings: Settings = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """Publish the daily licence history, in files by day; returns the table as written."""
    return pb.publish_dataset(_tables(spark, location), settings, "users_daily", out_dir or output_dir(spark))


def publish_user_groups_daily(
    spark: SparkSession, location: str, settings: Settings = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """Publish the daily group memberships, in files by day; returns the table as written."""
    return pb.publish_dataset(_tables(spark, location), settings, "user_groups_daily", out_dir or output_dir(spark))


def publish_content_map(
    spark: SparkSession, location: str, settings: Settings = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """Publish the folder map; returns the table as written."""
    return pb.publish_dataset(_tables(spark, location), settings, "content_map", out_dir or output_dir(spark))


def publish_distinct_log(
    spark: SparkSession, location: str, settings: Settings = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """Publish the audit log without repeated deliveries; returns the table as written."""
    return pb.publish_table(
        _tables(spark, location), settings, "distinct_log", au.dedupe_events, None, out_dir or output_dir(spark))


def publish_checked_log(
    spark: SparkSession, location: str, settings: Settings = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """Publish the log split into clean and quarantined events; returns each quarantined event's broken rules."""
    bad = pb.publish_checked_log(_tables(spark, location), settings, out_dir or output_dir(spark))
    return bad.select(F.col("id").alias("event_id"), "reason")


def department_extracts(
    spark: SparkSession, location: str, settings: Settings = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """Write one folder of access events per content domain; returns the rows as written."""
    return pb.department_extracts(_tables(spark, location), settings, out_dir or output_dir(spark))


def usage_extract(
    spark: SparkSession, location: str, settings: Settings = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """Publish every access event with its folders, licence and departments; returns the table as written."""
    return pb.usage_extract(_tables(spark, location), settings, out_dir or output_dir(spark))


def workbook_co_usage(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Workbook pairs sharing at least three people, with Jaccard similarity."""
    return ad.workbook_co_usage(_tables(spark, location), settings)


def similar_workbooks(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Workbook pairs with strongly overlapping audiences, found by MinHash banding."""
    return ad.similar_workbooks(_tables(spark, location), settings)


def content_communities(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Communities of workbooks connected through shared audiences."""
    return ad.content_communities(_tables(spark, location), settings)


def access_anomalies(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Domain-days whose accesses spike above the previous four weeks."""
    return tr.access_anomalies(_tables(spark, location), settings)


def access_forecast(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Daily accesses per content domain for the last month, forecast from the months before it."""
    return tr.access_forecast(_tables(spark, location), settings)


def licence_churn_prediction(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Churn risk of active licensed people for the last quarter."""
    return ml.licence_churn_prediction(_tables(spark, location), settings)


def workbook_recommendations(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Ten unopened workbooks per active person, from co-usage."""
    return ml.workbook_recommendations(_tables(spark, location), settings)


def user_segments(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Usage segments of licensed people by k-means on activity profiles."""
    return ml.user_segments(_tables(spark, location), settings)
