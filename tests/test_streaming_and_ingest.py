"""Streaming restarts and validated ingest on small made-up tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from giftlens.sources.tables import EMAIL_EVENTS
from giftlens.streaming import monthly_streams as ms

UTC = dt.timezone.utc


def ts(day, hour=0):
    return dt.datetime(2024, 3, day, hour, tzinfo=UTC)


def test_email_stream_restart_counts_each_email_once(spark, tmp_path):
    # made-up email events in arrival order: a replay, a late arrival and an unknown donor
    rows = [
        (1, 10, "news", ts(1), ts(2), None, None, False, "delivered", ts(1, 1)),
        (2, 10, "news", ts(1), None, None, None, False, "delivered", ts(1, 2)),
        (1, 10, "news", ts(1), ts(2), None, None, False, "delivered", ts(3)),
        (3, 10, "news", ts(2), None, None, None, False, "delivered", ts(20)),
        (4, 99, "news", ts(5), None, ts(6), None, False, "delivered", ts(5, 1)),
    ]
    src, staging = tmp_path / "events", tmp_path / "staging"
    src.mkdir()
    for i, r in enumerate(rows):
        spark.createDataFrame([r], EMAIL_EVENTS).coalesce(1).write.parquet(str(staging / f"b{i}"))
    accounts = spark.createDataFrame([(10,)], "donor_id long")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    # first run sees two files, the restart sees the rest with the same checkpoint
    for batch in ([0, 1], [2, 3, 4]):
        for i in batch:
            part = next(p for p in os.listdir(staging / f"b{i}") if p.endswith(".parquet"))
            os.replace(staging / f"b{i}" / part, src / f"ready{i}.parquet")
        stream = ms.email_monthly_counts_stream(ms.email_stream_source(spark, str(src), "ready*"), accounts)
        ms.run_to_sink(stream, sink, ckpt, "complete").awaitTermination()
    out = {(r.donor_id, r.email_sent_month): (r.email_sent_count, r.email_open_count, r.email_click_count)
           for r in spark.read.parquet(sink).collect()}
    # 2024-03-01 00:00 UTC is still February in New York
    assert out == {(10, "2024-02"): (2, 1, 0), (None, "2024-03"): (1, 0, 1)}


def test_late_rule_is_row_wise(spark):
    df = spark.createDataFrame([(ts(1), ts(9)), (ts(1), ts(5))], "sent_at timestamp, ingested_at timestamp")
    kept = df.where(~ms._late("ingested_at", F.col("sent_at"), ms.EMAIL_LATE)).count()
    assert kept == 1


def test_csv_tables_read_under_declared_schema(spark, tmp_path):
    from giftlens.plans import snapshot as sn
    from giftlens.sources import Tables

    # made-up subscription rows written as CSV, read back with declared types
    rows = [(1, 7, True, ts(1), None, 3, 25.0, "02139")]
    spark.createDataFrame(rows, "subscription_id long, donor_id long, is_active boolean, joined_at timestamp, "
                          "retired_at timestamp, longest_month_streak long, monthly_amount double, donor_zip string") \
        .coalesce(1).write.option("header", True).csv(str(tmp_path / "subscriptions.csv"))
    got = Tables(spark, str(tmp_path), fmt="csv").subscriptions
    assert dict(got.dtypes)["donor_zip"] == "string" and got.first().donor_zip == "02139"
    snap = spark.createDataFrame([(1, dt.date(2024, 1, 1), 2.0)], "donor_id long, as_of date, x double")
    sn.write_snapshots(snap, str(tmp_path / "snap"), fmt="csv")
    assert (tmp_path / "snap" / "as_of=2024-01-01").is_dir()


def test_streaming_jobs_read_tables_stored_as_folders(spark, sf001, tmp_path):
    from giftlens.plans import jobs

    spark.read.parquet(f"{sf001}/share_actions.parquet").repartition(3).write.parquet(f"{tmp_path}/share_actions.parquet")
    assert jobs.streaming_share_monthly(spark, str(tmp_path)).count() == jobs.streaming_share_monthly(spark, sf001).count() > 0
