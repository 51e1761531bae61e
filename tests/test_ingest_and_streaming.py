"""Batch, incremental and streaming ingest agree with one whole-table run."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from loglens.plans import ingest
from loglens.plans.word_count_store import read_word_counts, update_word_counts
from loglens.operators import text as tx
from loglens.streaming import jobs as sj

UTC = dt.timezone.utc


def _lines(spark):
    # Invented log rows, made up for this test: repeats, a late re-shipment and bad lines.
    t0 = dt.datetime(2024, 3, 1, 12, tzinfo=UTC)
    good = '10.0.0.{a} - - [01/Mar/2024:1{h}:00:00 +0000] "GET /p{a} HTTP/1.1" 200 {b} "-" "curl/8.0"'
    rows = []
    for i in range(1, 41):
        rows.append(("h/access.log-20240301", i, t0 + dt.timedelta(hours=i), good.format(a=i % 5, h=i % 10, b=i)))
    rows.append(("h/access.log-20240301", 3, t0 + dt.timedelta(days=2), rows[2][3]))  # re-shipped later
    rows.append(("h/access.log-20240301", 4, rows[3][2], rows[3][3]))  # delivered twice together
    rows.append(("h/access.log-20240301", 41, t0, "bad"))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, arrived_at timestamp, value string")


def _sorted(df):
    return sorted(tuple(r) for r in df.orderBy("file_name", "line_no").collect())


def test_batches_with_restart_equal_whole_ingest(spark, tmp_dir):
    lines = _lines(spark)
    ingest.write_parsed_log(lines, f"{tmp_dir}/whole/t", f"{tmp_dir}/whole/q")
    whole = ingest.read_parsed_table(spark, f"{tmp_dir}/whole/t")
    paths = dict(table_path=f"{tmp_dir}/inc/t", quarantine_path=f"{tmp_dir}/inc/q",
                 ledger_path=f"{tmp_dir}/inc/l", summary_path=f"{tmp_dir}/inc/s")
    day = F.floor(F.unix_seconds("arrived_at") / 86400)
    days = sorted(r[0] for r in lines.select(day).distinct().collect())
    for i, d in enumerate(days, start=1):
        batch = lines.where(day == d)
        if i == 2:
            ingest.append_new_lines(spark, batch, paths["table_path"], paths["quarantine_path"]).unpersist()
        assert ingest.ingest_batch(spark, batch, i, **paths)
        assert not ingest.ingest_batch(spark, batch, i, **paths)
    assert _sorted(ingest.read_parsed_table(spark, paths["table_path"])) == _sorted(whole)
    assert ingest.read_quarantine(spark, paths["quarantine_path"]).count() == 1
    summary = {r["day"]: (r["page_views"], r["bytes_sent"], r["unique_ips"])
               for r in ingest.read_daily_summary(spark, paths["summary_path"]).collect()}
    assert summary == {"2024-03-01": (40, sum(range(1, 41)), 5)}


def test_new_lines_meet_their_copies_in_one_shuffle_of_the_text(spark):
    lines = _lines(spark).where("value != 'bad'")
    # Made up for this test: line 1 was stored before.
    stored = spark.createDataFrame([("h/access.log-20240301", 1)], "file_name string, line_no bigint")
    fresh = ingest.new_lines(lines, stored.hint("merge"))
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the lines, and the keys of the stored ones
    assert "rangepartitioning" not in plan
    assert sorted(r["line_no"] for r in fresh.collect()) == list(range(2, 41))


def test_a_batch_adds_one_file_to_a_day_with_few_lines(spark, tmp_dir):
    lines = _lines(spark).repartition(8)
    later = lines.withColumn("line_no", F.col("line_no") + 100)
    for n, batch in enumerate((lines, later.union(lines)), start=1):
        ingest.append_new_lines(spark, batch, f"{tmp_dir}/t", f"{tmp_dir}/q")
        for table, partition in (("t", "day=2024-03-01"), ("q", "file_bucket=*")):
            assert len(glob.glob(f"{tmp_dir}/{table}/{partition}/*.parquet")) == n
    assert ingest.read_parsed_table(spark, f"{tmp_dir}/t").count() == 80


def test_slices_share_a_busy_day_and_are_joined_as_they_lie(spark, monkeypatch):
    monkeypatch.setattr(ingest, "SLICE_LINES", 10)
    days = _lines(spark).where("value != 'bad'").withColumn("day", F.lit(None).cast("string"))
    lines = ingest.in_slices(days, "day", {None: 42}, "arrived_at", "value")
    assert 2 <= lines.select("slice").distinct().count() <= 5
    stored = ingest.in_slices(days.where("line_no <= 30"), "day", {None: 42})
    with ingest._joins_within_slices(spark):
        fresh = ingest.new_lines(lines, stored.hint("merge"), "slice")
        plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert sorted(r["line_no"] for r in fresh.collect()) == list(range(31, 41))


def test_a_batch_is_appended_without_caching_its_lines(spark, tmp_dir, monkeypatch):
    def refuse(*_):
        raise AssertionError("the lines of a batch were cached")

    lines = _lines(spark)
    monkeypatch.setattr(type(lines), "persist", refuse)
    for _ in range(2):
        places = ingest.append_new_lines(spark, lines, f"{tmp_dir}/t", f"{tmp_dir}/q")
        assert {(r["valid"], r["day"]) for r in places.collect()} == {(True, "2024-03-01"), (False, None)}
    assert ingest.read_parsed_table(spark, f"{tmp_dir}/t").count() == 40
    assert ingest.read_quarantine(spark, f"{tmp_dir}/q").count() == 1


def test_word_count_store_counts_each_file_once(spark, tmp_dir):
    lines = spark.createDataFrame(
        [("f1", "a b"), ("f2", "b c"), ("f3", "c c a")], "file_name string, value string"
    )
    store = os.path.join(tmp_dir, "store")
    update_word_counts(spark, lines.where("file_name = 'f1'"), store)
    update_word_counts(spark, lines.where("file_name <= 'f2'"), store)
    update_word_counts(spark, lines, store)
    update_word_counts(spark, lines, store)
    got = {r["word"]: r["occurrences"] for r in read_word_counts(spark, store).collect()}
    assert got == {r["word"]: r["occurrences"] for r in tx.word_count(lines).collect()}


def test_streaming_hourly_views_and_ingest_across_restarts(spark, tmp_dir):
    lines = _lines(spark)
    landing = f"{tmp_dir}/landing"
    cut = dt.datetime(2024, 3, 2, 12, tzinfo=UTC)
    for part in (lines.where(F.col("arrived_at") < cut), lines.where(F.col("arrived_at") >= cut)):
        part.write.mode("append").parquet(landing)
        for q in (
            sj.hourly_page_views(sj.line_stream(spark, landing), f"{tmp_dir}/hv", f"{tmp_dir}/c1", trigger_once=True),
            sj.parsed_ingest(sj.line_stream(spark, landing), f"{tmp_dir}/pt", f"{tmp_dir}/pq", f"{tmp_dir}/c2",
                             trigger_once=True),
        ):
            q.awaitTermination()
    hourly = {r["hour"]: r["page_views"] for r in sj.read_hourly_page_views(spark, f"{tmp_dir}/hv").collect()}
    assert sum(hourly.values()) == 42  # repeats included
    ingest.write_parsed_log(lines, f"{tmp_dir}/wt", f"{tmp_dir}/wq")
    assert _sorted(ingest.read_parsed_table(spark, f"{tmp_dir}/pt")) == _sorted(
        ingest.read_parsed_table(spark, f"{tmp_dir}/wt")
    )


def test_command_line_ingest_and_stream(spark, tmp_dir):
    from loglens.__main__ import main

    lines = _lines(spark)
    lines.write.parquet(f"{tmp_dir}/lines")
    assert main(["ingest", f"{tmp_dir}/lines", f"{tmp_dir}/t", f"{tmp_dir}/q"], spark=spark) == 0
    assert ingest.read_parsed_table(spark, f"{tmp_dir}/t").count() == 40
    assert main(["stream", "hourly", f"{tmp_dir}/lines", f"{tmp_dir}/h", f"{tmp_dir}/c", "--once"], spark=spark) == 0
    assert sum(r["page_views"] for r in sj.read_hourly_page_views(spark, f"{tmp_dir}/h").collect()) == 42


def _land_in_two_drops(lines):
    cut = dt.datetime(2024, 3, 2, 12, tzinfo=UTC)
    return [lines.where(F.col("arrived_at") < cut), lines.where(F.col("arrived_at") >= cut)]


def test_streaming_jobs_equal_batch_across_restarts(spark, tmp_dir):
    from loglens.operators import districts as ds
    from loglens.operators import records as rec
    from loglens.operators import reports as rp
    from loglens.operators import sessions as ss
    from loglens.operators.shipping import dedupe_access_lines

    lines = _lines(spark)
    ranges = spark.createDataFrame([(167772160, 167772162, "Low"), (167772163, 167772415, "High")],
                                   "ip_start bigint, ip_end bigint, district string")
    landing = f"{tmp_dir}/landing"
    starts = {
        "ips": lambda s: sj.daily_unique_ips(s, f"{tmp_dir}/ips", f"{tmp_dir}/c-ips", trigger_once=True),
        "districts": lambda s: sj.district_traffic(s, ranges, f"{tmp_dir}/d", f"{tmp_dir}/c-d", trigger_once=True),
        "alerts": lambda s: sj.late_line_alerts(s, f"{tmp_dir}/a", f"{tmp_dir}/c-a", trigger_once=True),
        "sessions": lambda s: sj.client_sessions(s, f"{tmp_dir}/k", f"{tmp_dir}/s", f"{tmp_dir}/c-s", trigger_once=True),
    }
    for drop in _land_in_two_drops(lines):
        drop.write.mode("append").parquet(landing)
        for start in starts.values():
            start(sj.line_stream(spark, landing)).awaitTermination()

    records = rec.parse_access_log(lines)
    want_ips = {r["day"]: r["unique_ips"] for r in rp.unique_ips_by_day(records).collect()}
    assert {r["day"]: r["unique_ips"] for r in sj.read_daily_unique_ips(spark, f"{tmp_dir}/ips").collect()} == want_ips

    want_d = sorted(tuple(r) for r in ds.traffic_by_district(records, ranges).collect())
    got_d = sorted(tuple(r) for r in sj.read_district_traffic(spark, f"{tmp_dir}/d").select(
        "district", "page_views", "unique_ips").collect())
    assert got_d == want_d

    alerts = spark.read.parquet(f"{tmp_dir}/a")
    recs = rec.ensure(rec.parse_access_log(lines, with_zone=True), "event_instant")
    late = recs.where(F.unix_micros("arrived_at") - F.unix_micros("event_instant") > 3_600_000_000)
    assert alerts.count() == late.count() > 0

    timed = rec.ensure(
        rec.parse_access_log(dedupe_access_lines(lines).withColumnRenamed("first_arrived_at", "arrived_at"),
                             with_zone=True).where("valid"),
        "event_instant", "bytes_sent",
    )
    assert sorted(tuple(r) for r in sj.read_client_sessions(spark, f"{tmp_dir}/s").collect()) == sorted(
        tuple(r) for r in ss.sessions(timed).collect()
    )


def test_streaming_word_count_equals_batch(spark, tmp_dir):
    # Invented corpus lines, made up for this test.
    rows = [("f1", 1, "a b a"), ("f1", 2, "b\tc"), ("f2", 1, "c c"), ("f2", 2, ""), ("f3", 1, "Word word,")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    landing = f"{tmp_dir}/landing"
    for part in (lines.where("file_name = 'f1'"), lines.where("file_name <> 'f1'")):
        part.write.mode("append").parquet(landing)
        sj.word_count(sj.line_stream(spark, landing, sj.TEXT_LINES_SCHEMA), f"{tmp_dir}/w", f"{tmp_dir}/c",
                      trigger_once=True).awaitTermination()
    got = {r["word"]: r["occurrences"] for r in sj.read_word_count(spark, f"{tmp_dir}/w").collect()}
    assert got == {r["word"]: r["occurrences"] for r in tx.word_count(lines).collect()}


def test_watermarked_hours_drop_late_rows_and_never_double_count(spark, tmp_dir):
    from loglens.operators import records as rec

    lines = _lines(spark)
    landing = f"{tmp_dir}/landing"
    for drop in _land_in_two_drops(lines):
        drop.write.mode("append").parquet(landing)
        sj.watermarked_hourly_views(sj.line_stream(spark, landing), f"{tmp_dir}/h", f"{tmp_dir}/c",
                                    trigger_once=True).awaitTermination()
    emitted = {r["hour_start"]: r["page_views"] for r in spark.read.parquet(f"{tmp_dir}/h").collect()}
    recs = rec.ensure(rec.parse_access_log(lines, with_zone=True).where("valid"), "event_instant")
    exact = {r[0]: r[1] for r in recs.groupBy(F.date_trunc("hour", "event_instant")).count().collect()}
    # Rows arriving after the watermark passed their hour are dropped; nothing is counted twice.
    assert emitted and all(0 < v <= exact[h] for h, v in emitted.items())
    assert sum(emitted.values()) < sum(exact.values())


def test_daily_unique_ips_with_retention_keeps_recent_days_exact(spark, tmp_dir):
    from loglens.operators import records as rec
    from loglens.operators import reports as rp

    lines = _lines(spark)
    landing = f"{tmp_dir}/landing"
    for drop in _land_in_two_drops(lines):
        drop.write.mode("append").parquet(landing)
        sj.daily_unique_ips(sj.line_stream(spark, landing), f"{tmp_dir}/t", f"{tmp_dir}/c", trigger_once=True,
                            retention="30 days").awaitTermination()
    got = {r["day"]: r["unique_ips"] for r in sj.read_daily_unique_ips(spark, f"{tmp_dir}/t").collect()}
    assert got == {r["day"]: r["unique_ips"] for r in rp.unique_ips_by_day(rec.parse_access_log(lines)).collect()}
