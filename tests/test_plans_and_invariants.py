"""Physical-plan checks and laws that hold between reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from loglens.plans import districts, log_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm_and_split_once(spark, sf001):
    for query in (log_reports.page_views_by_day, log_reports.daily_traffic_summary, log_reports.referrer_page_views):
        plan = _plan(query(spark, sf001))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert plan.count("split(rtrim(") == 1, plan


def test_scan_reads_only_the_line(spark, sf001):
    plan = _plan(log_reports.page_views_by_day(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan


def test_district_lookup_is_a_hash_join(spark, sf001):
    plan = _plan(districts.traffic_by_district(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_laws_between_reports(spark, sf001):
    daily = {r["day"]: r["page_views"] for r in log_reports.page_views_by_day(spark, sf001).collect()}
    hourly = log_reports.page_views_by_hour(spark, sf001).groupBy(F.substring("hour", 1, 10).alias("day")).agg(
        F.sum("page_views").alias("v")
    )
    assert {r["day"]: r["v"] for r in hourly.collect()} == daily
    for r in log_reports.unique_ips_by_day(spark, sf001).collect():
        assert r["unique_ips"] <= daily[r["day"]]
    new = log_reports.daily_new_clients(spark, sf001).join(log_reports.unique_ips_by_day(spark, sf001), "day")
    assert new.where(F.col("new_ips") + F.col("returning_ips") != F.col("unique_ips")).count() == 0


def test_results_do_not_depend_on_partitioning_or_zone(spark, sf001):
    base = sorted(log_reports.daily_traffic_summary(spark, sf001).collect())
    before = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = sorted(log_reports.daily_traffic_summary(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.session.timeZone", before[1])
    assert base == other


def test_empty_input_gives_empty_reports(spark):
    from loglens.operators import reports as rp
    from loglens.operators.records import parse_access_log

    empty = parse_access_log(spark.createDataFrame([], "value string"))
    for report in (rp.page_views_by_day, rp.bytes_by_day, rp.unique_ips_by_referrer, rp.page_views_by_agent):
        assert report(empty).count() == 0


def test_top_n_limits_before_the_shuffle(spark, sf001):
    plan = _plan(log_reports.top_paths_per_day(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_distinct_counts_shuffle_on_key_and_address(spark, sf001):
    import re

    plan = _plan(log_reports.unique_ips_by_day(spark, sf001))
    assert re.search(r"hashpartitioning\(day#\d+, remote_addr#\d+", plan), plan
    assert re.search(r"hashpartitioning\(day#\d+, \d+\)", plan), plan


def test_sessions_collapse_requests_before_ordering(spark, sf001):
    from loglens.plans import shipping

    plan = _plan(shipping.client_sessions(spark, sf001))
    lines = [line.strip() for line in plan.splitlines()]
    # Requests are partially aggregated per (client, time chunk) before any exchange on the client.
    chunk_shuffle = [i for i, line in enumerate(lines) if line.startswith("+- Exchange hashpartitioning(client")
                     and "_groupingexpression" in line]
    client_shuffle = [i for i, line in enumerate(lines) if line.startswith("+- Exchange hashpartitioning(client")
                      and "_groupingexpression" not in line]
    assert chunk_shuffle and client_shuffle and min(client_shuffle) < min(chunk_shuffle)
    assert any("partial_count" in line and "_groupingexpression" in line for line in lines)
