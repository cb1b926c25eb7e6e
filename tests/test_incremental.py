"""Incremental merges: batches in any split end equal to the batch job, and replays change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from auditlens import jobs
from auditlens.config import DEFAULT
from auditlens.sources.tables import Tables
from auditlens.streaming import incremental as inc
from auditlens.streaming import streams


def test_sessions_merge_in_batches_and_replay(spark, data_dir, scratch):
    location = f"{data_dir}/sf0.001"
    tables = Tables(spark, location)
    log = tables.historical_events
    # Late rows land in a later batch than their neighbours: split by id, not by time.
    batches = [log.filter(F.col("id") % 3 == k) for k in range(3)]
    for i, batch in enumerate(batches):
        inc.merge_sessions(tables, DEFAULT, batch, i, f"{scratch}/log", f"{scratch}/sessions", buckets=8)
    want = sorted(jobs.event_sessions(spark, location).collect())
    assert sorted(inc.read_sessions(spark, f"{scratch}/sessions").collect()) == want
    inc.merge_sessions(tables, DEFAULT, batches[1], 1, f"{scratch}/log", f"{scratch}/sessions", buckets=8)
    assert sorted(inc.read_sessions(spark, f"{scratch}/sessions").collect()) == want


def test_sessions_continue_without_rewriting_earlier_months(spark, data_dir, scratch):
    location = f"{data_dir}/sf0.001"
    tables = Tables(spark, location)
    log = tables.historical_events
    cuts = [-1, *log.approxQuantile("id", [0.3, 0.6, 0.8], 0.0), 1e18]

    def january():
        return sorted(f for f in spark.read.parquet(f"{scratch}/sessions/rows").inputFiles() if "month=2024-01" in f)

    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        batch = log.filter((F.col("id") > low) & (F.col("id") <= high))
        inc.merge_sessions(tables, DEFAULT, batch, i, f"{scratch}/log", f"{scratch}/sessions", buckets=4)
        first = january() if i == 0 else first
    assert january() == first
    want = sorted(jobs.event_sessions(spark, location).collect())
    assert sorted(inc.read_sessions(spark, f"{scratch}/sessions").collect()) == want
    # A batch that comes again, and one with rows of every month.
    inc.merge_sessions(tables, DEFAULT, batch, 3, f"{scratch}/log", f"{scratch}/sessions", buckets=4)
    inc.merge_sessions(tables, DEFAULT, log.filter("id % 50 = 0"), 4, f"{scratch}/log", f"{scratch}/sessions", buckets=4)
    assert sorted(inc.read_sessions(spark, f"{scratch}/sessions").collect()) == want


def test_quarantine_passes_each_id_once(spark, data_dir, scratch):
    location = f"{data_dir}/odd"
    tables = Tables(spark, location)
    log = tables.historical_events
    halves = [log.filter(F.col("id") % 2 == 0), log]
    for i, batch in enumerate(halves):
        inc.merge_quarantine(tables, batch, i, f"{scratch}/log", f"{scratch}/clean", f"{scratch}/bad")
    bad = sorted(inc.read_quarantine(spark, f"{scratch}/bad").collect())
    assert bad == sorted(jobs.quarantine_bad_events(spark, location).collect())
    clean_ids = spark.read.parquet(f"{scratch}/clean").select("id")
    assert clean_ids.count() == clean_ids.distinct().count()
    bad_ids = spark.read.parquet(f"{scratch}/bad").select("id").distinct()
    total = log.select("id").distinct().count()
    assert clean_ids.count() + bad_ids.count() == total
    assert clean_ids.join(bad_ids, "id").count() == 0


def test_several_files_make_one_batch_of_the_stream(spark, data_dir, scratch):
    location = f"{data_dir}/odd"
    tables = Tables(spark, location)
    tables.historical_events.repartition(4).write.parquet(f"{scratch}/incoming")
    streams.stream_quarantine(tables, f"{scratch}/incoming", scratch, files_per_batch=4).awaitTermination()
    assert spark.read.parquet(f"{scratch}/log").select("batch_id").distinct().count() == 1
    bad = sorted(inc.read_quarantine(spark, f"{scratch}/quarantine").collect())
    assert bad == sorted(jobs.quarantine_bad_events(spark, location).collect())


def test_late_rows_and_repeats_count_once_in_their_own_day(spark, data_dir, scratch):
    location = f"{data_dir}/odd"
    tables = Tables(spark, location)
    log = tables.historical_events
    for i, batch in enumerate([log.filter(F.col("id") % 2 == 0), log]):
        inc.merge_access_counts(tables, DEFAULT, batch, i, f"{scratch}/log", f"{scratch}/counts")
    want = sorted(jobs.access_count(spark, location).select("event_date", "accesses", "views", "exports",
                                                            "subscriptions", "users").collect())
    assert sorted(inc.read_access_counts(spark, f"{scratch}/counts").collect()) == want
