"""General operators against brute-force versions on small random inputs."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from auditlens.operators.history import count_by_day, expand_days, merge_spans, runs_of_days
from auditlens.operators.ordered import neighbour_times, running_row_number, running_starts


def _random_events(spark, seed: int, n: int = 400):
    rng = random.Random(seed)
    base = datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        key = rng.choice(["a", "b", "c", None])  # null keys form one group
        # Coarse times make ties and bucket borders common.
        at = base + timedelta(minutes=15 * rng.randrange(0, 300))
        rows.append((i, key, at, rng.random() < 0.2))
    return spark.createDataFrame(rows, "id long, k string, ts timestamp_ntz, flag boolean")


def test_neighbour_times_equal_plain_window(spark):
    for seed in range(3):
        df = _random_events(spark, seed)
        w = Window.partitionBy("k").orderBy("ts", "id")
        want = df.select("id", F.lag("ts").over(w).alias("p"), F.lead("ts").over(w).alias("n"))
        for bucket in (600, 3600, 86_400):
            got = neighbour_times(df, "k", "ts", "id", bucket, "p", "n").select("id", "p", "n")
            assert sorted(got.collect()) == sorted(want.collect())


def test_repeated_rows_are_dropped_where_they_meet(spark):
    df = _random_events(spark, 5)
    doubled = df.unionByName(df.filter(F.col("id") % 3 == 0))
    got = neighbour_times(doubled, "k", "ts", "id", 3600, "p", "n", drop_repeated=True)
    want = neighbour_times(df, "k", "ts", "id", 3600, "p", "n")
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_starts_equal_range_window(spark):
    for seed in range(3):
        df = _random_events(spark, seed)
        w = Window.partitionBy("k").orderBy("ts")
        cnt = F.count(F.when(F.col("flag"), 1)).over(w)
        want = df.withColumn("c", cnt).withColumn(
            "s", F.min("ts").over(Window.partitionBy("k", "c"))
        ).select("id", "c", "s")
        for bucket in (900, 7200):
            got = running_starts(df, "k", "ts", F.col("flag"), bucket, "c", "s").select("id", "c", "s")
            assert sorted(got.collect()) == sorted(want.collect())


def test_running_row_number_equals_row_number(spark):
    df = _random_events(spark, 11)
    want = df.select("id", F.row_number().over(Window.partitionBy("k").orderBy("ts", "id")).alias("r"))
    got = running_row_number(df, "k", "ts", "id", 3600, "r").select("id", "r")
    assert sorted(got.collect()) == sorted(want.collect())


def test_runs_of_days(spark):
    from datetime import date

    days = [date(2024, 1, d) for d in (1, 2, 3, 5, 6, 9)]
    df = spark.createDataFrame([("x", d) for d in days], "k string, d date")
    got = sorted((r.valid_from.day, r.valid_to.day, r.days) for r in runs_of_days(df, ["k"], "d").collect())
    assert got == [(1, 3, 3), (5, 6, 2), (9, 9, 1)]


def test_spans_merge_and_count_by_day_as_their_days_do(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(120):
        start = date(2024, 1, 1) + timedelta(days=rng.randrange(60))
        rows.append((rng.choice("ab"), rng.randrange(8), rng.choice([None, 1, 2]), start, start + timedelta(days=rng.randrange(6))))
    spans = spark.createDataFrame(rows, "g string, k int, v int, valid_from date, valid_to date")
    days = {}
    for g, k, v, start, end in rows:
        for n in range((end - start).days + 1):
            held = days.setdefault((start + timedelta(days=n), g), (set(), set()))
            held[0].add(k)
            held[1].update([v] if v else [])
    got = count_by_day(spans, ["g"], {"ks": "k", "vs": "v"}, "day").collect()
    assert sorted(map(tuple, got)) == sorted((*key, len(ks), len(vs)) for key, (ks, vs) in days.items())

    runs = merge_spans(spans, ["g", "k"]).collect()
    covered = [(r.valid_from + timedelta(days=n), r.g, r.k) for r in runs for n in range((r.valid_to - r.valid_from).days + 1)]
    assert sorted(covered) == sorted((*key, k) for key, (ks, _) in days.items() for k in ks)
    ends = {(r.g, r.k, r.valid_to + timedelta(days=1)) for r in runs}
    assert not ends & {(r.g, r.k, r.valid_from) for r in runs}


def test_days_of_spans_are_dealt_out_by_month(spark):
    rng = random.Random(3)
    spans = []
    for key in range(60):
        start = date(2024, 1, 1) + timedelta(days=rng.randrange(300))
        spans.append((key, start, start + timedelta(days=rng.randrange(90))))
    df = spark.createDataFrame(spans, "k long, valid_from date, valid_to date")
    rows = expand_days(df, "day", ["k"]).select("k", "day", F.spark_partition_id().alias("task")).collect()
    want = [(k, first + timedelta(days=n)) for k, first, last in spans for n in range((last - first).days + 1)]
    assert sorted((r.k, r.day) for r in rows) == want
    shares = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 12)
    tasks = defaultdict(set)
    for r in rows:
        tasks[r.day].add(r.task)
    assert max(map(len, tasks.values())) <= shares
