"""Approximate and learned queries against exact counts and held-out outcomes."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from auditlens import jobs
from auditlens.config import DEFAULT
from auditlens.plans.audience import workbook_audiences
from auditlens.plans.events import access_rows
from auditlens.plans.trends import domain_daily_counts
from auditlens.sources.tables import Tables


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_approximate_counts_within_bounds(spark, data_dir, extract):
    location = f"{data_dir}/{extract}"
    exact = jobs.daily_active_users(spark, location).select("day", "dau")
    approx = jobs.approx_daily_active_users(spark, location)
    joined = exact.join(approx, "day")
    assert joined.count() == exact.count() == approx.count()
    bad = joined.filter(
        (F.abs(F.col("approx_dau") - F.col("dau")) > 0.1 * F.col("dau"))
        | ((F.col("dau") == 0) & (F.col("approx_dau") != 0))
    )
    assert bad.count() == 0
    reach = jobs.view_reach(spark, location).select("view_id", "users", F.col("accesses").alias("exact"))
    est = jobs.approx_view_reach(spark, location).join(reach, "view_id")
    assert est.filter(
        (F.abs(F.col("approx_users") - F.col("users")) > F.greatest(0.1 * F.col("users"), F.lit(2)))
        | (F.col("accesses") != F.col("exact"))
    ).count() == 0


def test_heavy_hitters_match_exact_shares(spark, data_dir):
    location = f"{data_dir}/sf0.001"
    acc = access_rows(Tables(spark, location), DEFAULT).filter(F.col("view_id").isNotNull())
    total = acc.count()
    exact = {r.view_id: r.n for r in acc.groupBy("view_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.view_id: r.approx_accesses for r in jobs.heavy_hitter_views(spark, location).collect()}
    assert {v for v, n in exact.items() if n >= 0.001 * total} <= set(got)
    assert all(exact[v] >= 0.0005 * total and abs(got[v] - exact[v]) <= 0.0005 * total for v in got)


def test_approximate_percentiles_within_rank_error(spark, data_dir):
    location = f"{data_dir}/sf0.01"
    from auditlens.plans.audit import view_load_rows

    rows = view_load_rows(Tables(spark, location), DEFAULT).toPandas()
    approx = jobs.approx_view_load_percentiles(spark, location).toPandas().set_index("view_id")
    for view_id, group in rows.groupby("view_id"):
        values = sorted(group.duration_in_ms)
        n = len(values)
        assert approx.loc[view_id, "n"] == n
        for p in (50, 90, 99):
            target = -(-p * n // 100)
            got = approx.loc[view_id, f"p{p}"]
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            tol = -(-n // 100)
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_similar_workbooks_against_all_pairs(spark, data_dir):
    location = f"{data_dir}/sf0.01"
    aud = workbook_audiences(Tables(spark, location), DEFAULT).toPandas()
    users = aud.groupby("workbook_id").system_user_id.apply(set)
    users = users[users.apply(len) >= 5]
    exact = {}
    ids = sorted(users.index)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            common = len(users[a] & users[b])
            exact[(a, b)] = common / (len(users[a]) + len(users[b]) - common)
    target = {k for k, j in exact.items() if j >= 0.5}
    out = {(r.workbook_a, r.workbook_b): r.est_jaccard for r in jobs.similar_workbooks(spark, location).collect()}
    assert len(target & set(out)) >= 0.9 * len(target)
    assert all(exact[k] >= 0.4 and abs(exact[k] - j) <= 0.1 for k, j in out.items())


def test_churn_score_ranks_held_out_outcome(spark, data_dir):
    location = f"{data_dir}/sf0.01"
    scores = jobs.licence_churn_prediction(spark, location).toPandas()
    assert scores.system_user_id.is_unique
    assert scores.churn_score.between(0, 1).all()
    later = access_rows(Tables(spark, location), DEFAULT).filter(F.col("event_date") >= F.lit(date(2024, 10, 1)))
    active = {r[0] for r in later.select("system_user_id").distinct().collect()}
    churned = ~scores.system_user_id.isin(active)
    ranks = scores.churn_score.rank()
    pos, neg = churned.sum(), (~churned).sum()
    auc = (ranks[churned].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert auc >= 0.65


def test_recommendations_beat_popularity(spark, data_dir):
    location = f"{data_dir}/sf0.1"
    acc = access_rows(Tables(spark, location), DEFAULT).filter(
        F.col("system_user_id").isNotNull() & F.col("workbook_id").isNotNull()
    )
    train = acc.filter(F.col("event_date") < F.lit(date(2024, 12, 1))).select("system_user_id", "workbook_id").distinct()
    december = acc.filter(F.col("event_date") >= F.lit(date(2024, 12, 1))).select(
        "system_user_id", "workbook_id").distinct()
    recs = jobs.workbook_recommendations(spark, location)
    people = train.select("system_user_id").distinct()
    assert recs.join(train, ["system_user_id", "workbook_id"]).count() == 0
    assert recs.groupBy("system_user_id").count().filter("count <> 10").count() == 0
    hits = recs.join(december, ["system_user_id", "workbook_id"]).select("system_user_id").distinct().count()
    popular = train.groupBy("workbook_id").count()
    w = Window.partitionBy("system_user_id").orderBy(F.col("count").desc(), F.col("workbook_id"))
    baseline = (
        people.join(popular, how="cross").join(train, ["system_user_id", "workbook_id"], "left_anti")
        .withColumn("r", F.row_number().over(w)).filter("r <= 10")
        .join(december, ["system_user_id", "workbook_id"]).select("system_user_id").distinct().count()
    )
    assert hits >= 0.9 * baseline


def test_forecast_error_on_held_out_month(spark, data_dir):
    location = f"{data_dir}/sf0.1"
    forecast = jobs.access_forecast(spark, location)
    actual = domain_daily_counts(Tables(spark, location), DEFAULT, date(2024, 1, 1), date(2024, 12, 31)).filter(
        F.col("day") >= F.lit(date(2024, 12, 1))
    )
    r = forecast.join(actual, ["project_domain", "day"], "left").fillna(0, ["accesses"]).agg(
        F.sum(F.abs(F.col("forecast") - F.col("accesses"))).alias("err"), F.sum("accesses").alias("n"),
        F.min("forecast").alias("lowest"),
    ).first()
    assert r.lowest >= 0 and r.err / r.n <= 0.35
