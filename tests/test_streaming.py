"""Streaming queries survive a restart: new input after a stop is counted exactly once.

Files of rating rows are made up for the tests and dropped into a landing folder.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ratecast.streaming import ratings as R
from ratecast.workspace import Workspace

SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
FIRST = [(1, 10, 4.0, 100), (1, 10, 4.0, 100), (2, 10, 3.0, 200), (2, 11, None, 300), (3, 11, 9.0, 400)]
SECOND = [(1, 10, 2.0, 150), (4, 11, 5.0, 86400 * 3), (2, 10, 3.0, 50)]


def test_running_aggregates_across_a_restart(spark, scratch):
    src = f"{scratch}/src"
    spark.createDataFrame(FIRST, SCHEMA).coalesce(1).write.parquet(src)
    ws = Workspace(f"{scratch}/stats")
    first = {r["movie_id"]: (r["n"], r["rating_sum"]) for r in R.movie_rating_stats(
        R.rating_stream(spark, src, file_glob="*.parquet"), ws
    ).collect()}
    assert first == {10: (3, 11.0)}
    # the stream stops; more data arrives; a new run resumes from the checkpoint
    spark.createDataFrame(SECOND, SCHEMA).coalesce(1).write.mode("append").parquet(src)
    got = {r["movie_id"]: (r["n"], r["rating_sum"]) for r in R.movie_rating_stats(
        R.rating_stream(spark, src, file_glob="*.parquet"), ws
    ).collect()}
    assert got == {10: (5, 16.0), 11: (1, 5.0)}


def test_ingest_is_exactly_once_across_a_restart(spark, scratch):
    src = f"{scratch}/src"
    spark.createDataFrame(FIRST, SCHEMA).coalesce(1).write.parquet(src)
    ws = Workspace(f"{scratch}/ingest")
    first = R.ratings_ingest(R.rating_stream(spark, src, file_glob="*.parquet"), ws)
    assert sorted(tuple(r) for r in first.collect()) == [(1, 10, 4.0, 100), (2, 10, 3.0, 200)]
    spark.createDataFrame(SECOND + FIRST[:1], SCHEMA).coalesce(1).write.mode("append").parquet(src)
    second = R.ratings_ingest(R.rating_stream(spark, src, file_glob="*.parquet"), ws)
    assert sorted(tuple(r) for r in second.collect()) == sorted(
        [(1, 10, 4.0, 100), (2, 10, 3.0, 200), (1, 10, 2.0, 150), (4, 11, 5.0, 86400 * 3), (2, 10, 3.0, 50)]
    )
    quarantine = spark.read.parquet(ws.path("quarantine"))
    assert sorted(r["reason"] for r in quarantine.collect()) == ["bad_rating", "null_rating"]


def test_latest_pair_and_daily_counts_keep_late_rows(spark, scratch):
    src = f"{scratch}/src"
    spark.createDataFrame(FIRST, SCHEMA).coalesce(1).write.parquet(src)
    spark.createDataFrame(SECOND, SCHEMA).coalesce(1).write.mode("append").parquet(src)
    latest = {(r["user_id"], r["movie_id"]): (r["rating"], r["rated_at"], r["n_events"]) for r in R.latest_pair_rating(
        R.rating_stream(spark, src, file_glob="*.parquet"), Workspace(f"{scratch}/pairs")
    ).collect()}
    assert latest[(1, 10)] == (2.0, 150, 3)
    assert latest[(2, 10)] == (3.0, 200, 2)
    days = {str(r["day"]): (r["n_rows"], r["n_valid"]) for r in R.daily_rating_counts(
        R.rating_stream(spark, src, file_glob="*.parquet"), Workspace(f"{scratch}/days")
    ).collect()}
    assert days == {"1970-01-01": (7, 5), "1970-01-04": (1, 1)}


def test_late_audit_flags_rows_behind_the_high_water_mark(spark, scratch):
    src = f"{scratch}/src"
    spark.createDataFrame([(1, 1, 4.0, 1000), (1, 2, 4.0, 5000), (1, 3, 4.0, 4000)], SCHEMA).coalesce(1).write.parquet(src)
    ws = Workspace(f"{scratch}/late")
    late = R.late_rating_audit(R.rating_stream(spark, src, file_glob="*.parquet"), ws, delay_seconds=500)
    assert [(r["movie_id"], r["late_by_seconds"]) for r in late.collect()] == [(3, 500)]
    spark.createDataFrame([(2, 4, 4.0, 4400), (2, 5, 4.0, 6000)], SCHEMA).coalesce(1).write.mode("append").parquet(src)
    late = R.late_rating_audit(R.rating_stream(spark, src, file_glob="*.parquet"), ws, delay_seconds=500)
    assert sorted((r["movie_id"], r["late_by_seconds"], r["batch_id"]) for r in late.collect()) == [(3, 500, 0), (4, 100, 1)]


def test_waiting_files_come_in_together_and_in_order(spark, scratch):
    src = f"{scratch}/src"
    for at in range(6):  # later files are larger, and each begins behind the end of the one before
        rows = [(1, 10 * at + n, 4.0, 300 * at + 100 * n) for n in range(-8, 2 + at)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(src)
    found = {}
    for name, size in {"together": R.BATCH_BYTES, "alone": 1}.items():
        stream = R.rating_stream(spark, src, file_glob="*.parquet", batch_bytes=size)
        found[name] = R.late_rating_audit(stream, Workspace(f"{scratch}/{name}"), delay_seconds=500).collect()
    assert {r["batch_id"] for r in found["together"]} == {0}
    assert len({r["batch_id"] for r in found["alone"]}) == 5
    together, alone = (sorted(tuple(r)[:-1] for r in rows) for rows in found.values())
    assert together == alone and len(together) > 5


def test_change_log_snapshots_keep_the_latest_row_per_key(spark, scratch):
    from ratecast.streaming.changelog import KeyedChangeLog

    log = KeyedChangeLog(spark, f"{scratch}/log", ("k",), compact_every=2)
    batches = [
        [(1, 10.0), (2, 20.0)],
        [(1, 11.0)],
        [(3, 30.0)],
        [(2, 21.0), (3, 31.0)],
        [(4, 40.0)],
    ]
    for i, rows in enumerate(batches):
        log.append(spark.createDataFrame(rows, "k bigint, v double"), i)
    # batches 1 and 3 ended with a snapshot; a replayed batch appends identical rows again
    log.append(spark.createDataFrame(batches[4], "k bigint, v double"), 4)
    got = sorted(tuple(r) for r in log.current(["k", "v"]).collect())
    assert got == [(1, 11.0), (2, 21.0), (3, 31.0), (4, 40.0)]
    # the table as it was after a given batch ignores everything later
    assert sorted(tuple(r) for r in log.as_of(["k", "v"], 2).collect()) == [(1, 11.0), (2, 20.0), (3, 30.0)]
    snapshots = spark.read.parquet(log.snapshot_path)
    assert sorted(r["at"] for r in snapshots.select("at").distinct().collect()) == [1, 3]


def test_a_batch_that_is_run_again_counts_once(spark, scratch):
    from ratecast.streaming.changelog import BatchLog

    log = BatchLog(spark, f"{scratch}/sums", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), compact_every=2)
    assert log.read() is None
    for at in (0, 1, 1, 2, 3, 4, 4):
        log.append(spark.createDataFrame([(1, 10**at), (at, 5 * 10**at)], "k bigint, n bigint").groupBy("k").agg(F.sum("n").alias("n")), at)
    assert {r["k"]: r["n"] for r in log.read().collect()} == {0: 5, 1: 11161, 2: 500, 3: 5000, 4: 50000}
    assert {r["k"]: r["n"] for r in log.read(before=2).collect()} == {0: 5, 1: 61}
    assert [len(spark.read.parquet(f"{log.root}/before={at}").collect()) for at in (2, 4)] == [2, 8]


def test_aggregates_need_no_state_for_each_key(spark, scratch):
    src = f"{scratch}/src"
    for rows in (FIRST, SECOND + FIRST):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(src)
    for query in (R.latest_pair_rating, R.ratings_ingest, R.movie_rating_stats, R.daily_rating_counts):
        found = []
        for size in (1, R.BATCH_BYTES):
            ws = Workspace(f"{scratch}/{query.__name__}-{size}")
            found.append(sorted(query(R.rating_stream(spark, src, file_glob="*.parquet", batch_bytes=size), ws).collect()))
            assert not any("state" in folders for _, folders, _ in os.walk(ws.root))
        assert found[0] == found[1]
