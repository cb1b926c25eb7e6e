"""Daily access series per content domain: spikes and a next-month forecast."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.config import Settings
from auditlens.plans.common import as_of_date, log_start
from auditlens.plans.content import content_map
from auditlens.plans.events import access_rows
from auditlens.sources.tables import Tables


def domain_daily_counts(tables: Tables, settings: Settings, first: date, last: date) -> DataFrame:
    """Accesses per (project_domain, day) for every day of [first, last], 0 when none.

    The grid is (domains with accesses) x (days of the range): one row per
    domain and day, however many accesses there are.
    """
    cmap = content_map(tables, settings).select("project_id", "project_domain")
    counts = (
        access_rows(tables, settings)
        .join(cmap, "project_id")
        .groupBy("project_domain", F.col("event_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("accesses"))
    )
    days = tables.spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    # Every domain gets every day of the calendar, a table of (domains x days) rows.
    domains = counts.select("project_domain").distinct().withColumn("_all", F.lit(1))
    grid = domains.join(F.broadcast(days.withColumn("_all", F.lit(1))), "_all").drop("_all")
    return grid.join(counts, ["project_domain", "day"], "left").select(
        "project_domain", "day", F.coalesce("accesses", F.lit(0)).cast("long").alias("accesses")
    )


def access_anomalies(tables: Tables, settings: Settings, baseline_days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Domain-days whose accesses exceed the mean of the previous ``baseline_days`` by ``sigmas`` deviations."""
    first = log_start(tables).date()
    last = as_of_date(tables, settings) - timedelta(days=1)
    daily = domain_daily_counts(tables, settings, first, last)
    # One domain holds one row per day, so this window is bounded by the calendar.
    w = Window.partitionBy("project_domain").orderBy("day").rowsBetween(-baseline_days, -1)
    stats = daily.select(
        "project_domain", "day", "accesses",
        F.avg("accesses").over(w).alias("baseline_mean"),
        F.stddev_samp("accesses").over(w).alias("baseline_sd"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    flagged = stats.filter(
        (F.col("_n") == baseline_days)
        & (F.col("baseline_sd") > 0)
        & (F.col("accesses") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_sd"))
    )
    return flagged.select(
        "project_domain", "day", "accesses", "baseline_mean", "baseline_sd",
        ((F.col("accesses") - F.col("baseline_mean")) / F.col("baseline_sd")).alias("z"),
    )


def _months_back(d: date, months: int) -> date:
    y, m = divmod(d.year * 12 + d.month - 1 - months, 12)
    return date(y, m + 1, 1) if d.day == 1 else date(y, m + 1, min(d.day, 28))


def access_forecast(
    tables: Tables, settings: Settings, level_days: int = 140, profile_weeks: int = 26, median_shift: float = 0.5
) -> DataFrame:
    """Daily accesses per domain for the month before as_of, learned from the days before it.

    Each domain's forecast is its mean daily accesses over the last
    ``level_days`` training days, scaled by a weekday profile pooled over all
    domains (the last ``profile_weeks`` weeks), less ``median_shift``: daily
    counts are skewed, and the median of a count distribution lies below its
    mean, which minimises absolute error. The defaults were chosen on
    backtests of earlier months (train before month m, score month m). Only days before the
    forecast month are read for training. Domains are those with accesses in
    the last training month.
    """
    end = as_of_date(tables, settings)
    start = _months_back(end, 1)
    first = log_start(tables).date()
    train = domain_daily_counts(tables, settings, first, start - timedelta(days=1))
    level = (
        train.filter(F.col("day") >= F.lit(start - timedelta(days=level_days)))
        .groupBy("project_domain").agg(F.avg("accesses").alias("level"))
    )
    recent = train.filter(F.col("day") >= F.lit(start - timedelta(days=7 * profile_weeks)))
    total = recent.agg((F.sum("accesses") / F.lit(7.0)).alias("per_weekday")).withColumn("_all", F.lit(1))
    profile = (
        recent.groupBy(F.dayofweek("day").alias("wd")).agg(F.sum("accesses").alias("n"))
        .withColumn("_all", F.lit(1)).join(F.broadcast(total), "_all")
        .select("wd", F.when(F.col("per_weekday") > 0, F.col("n") / F.col("per_weekday")).otherwise(1.0).alias("factor"))
    )
    active = train.filter(F.col("day") >= F.lit(_months_back(start, 1))).groupBy("project_domain").agg(
        F.sum("accesses").alias("n")
    ).filter(F.col("n") > 0).select("project_domain")
    days = tables.spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end - timedelta(days=1)))).alias("day"))
    grid = active.withColumn("_all", F.lit(1)).join(F.broadcast(days.withColumn("_all", F.lit(1))), "_all").drop("_all")
    out = grid.withColumn("wd", F.dayofweek("day")).join(level, "project_domain").join(
        F.broadcast(profile), "wd", "left"
    )
    point = F.col("level") * F.coalesce("factor", F.lit(1.0)) - F.lit(median_shift)
    return out.select("project_domain", "day", F.greatest(F.lit(0.0), point).cast("double").alias("forecast"))
