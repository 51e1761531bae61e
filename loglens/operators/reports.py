"""Traffic reports over parsed access-log records.

Each report takes the output of ``parse_access_log`` (or a table derived from
it, such as deduplicated records), applies validation itself and derives only
the columns it needs, so Catalyst prunes everything else.  Counts and sums use
partial (map-side) aggregation; exact distinct counts shuffle on
(key, address) first, so one heavy client or one busy day never lands whole
on one task.  Keys are strings and measures BIGINT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import access_log as fx
from loglens.operators.ordering import top_n_per_group
from loglens.operators.records import ensure, with_agent_key

DIRECT_TRAFFIC = '"-"'


def _valid(records: DataFrame, *columns: str) -> DataFrame:
    return ensure(records.where(F.col("valid")), *columns)


def _valid_with(records: DataFrame, column: str) -> DataFrame:
    """Valid records whose derived ``column`` is not null."""
    return _valid(records, column).where(F.col(column).isNotNull())


def _bytes_total(col: str = "bytes_sent"):
    """Sum of non-null byte counts, 0 when all are null; overflow raises in ANSI mode."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


# --- the six traffic reports -------------------------------------------------


def page_views_by_day(records: DataFrame) -> DataFrame:
    """Valid requests per logged day; rows whose time does not parse are dropped."""
    return _valid_with(records, "day").groupBy("day").agg(F.count(F.lit(1)).alias("page_views"))


def page_views_by_hour(records: DataFrame) -> DataFrame:
    """Valid requests per date-and-hour bucket ``yyyy-MM-dd:HH``."""
    return _valid_with(records, "hour").groupBy("hour").agg(F.count(F.lit(1)).alias("page_views"))


def page_views_by_agent(records: DataFrame) -> DataFrame:
    """The browser report: valid requests per user-agent key, timed or not."""
    return (
        _valid(records)
        .groupBy(F.col("http_user_agent").alias("agent"))
        .agg(F.count(F.lit(1)).alias("page_views"))
    )


def bytes_by_day(records: DataFrame) -> DataFrame:
    """Bytes sent per day by valid requests; unreadable byte counts add nothing."""
    return (
        _valid_with(records, "day")
        .transform(lambda df: ensure(df, "bytes_sent"))
        .groupBy("day")
        .agg(_bytes_total().alias("bytes_sent"))
    )


def unique_ips_by_day(records: DataFrame) -> DataFrame:
    """Exact distinct client-address strings per day among valid, timed requests."""
    return (
        _valid_with(records, "day")
        .groupBy("day")
        .agg(F.count_distinct("remote_addr").alias("unique_ips"))
    )


def unique_ips_by_referrer(records: DataFrame) -> DataFrame:
    """Exact distinct client addresses per referrer domain over the whole input."""
    return (
        _valid(records, "referrer_domain")
        .groupBy("referrer_domain")
        .agg(F.count_distinct("remote_addr").alias("unique_ips"))
    )


# --- field profiles ----------------------------------------------------------


def agent_keys(records: DataFrame) -> DataFrame:
    """Rows and valid rows per distinct user-agent key, over all records."""
    return (
        with_agent_key(records.where(F.col("http_user_agent").isNotNull()))
        .groupBy("agent")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("valid").cast("bigint")).alias("valid_rows"),
        )
    )


def referrer_domain_keys(records: DataFrame) -> DataFrame:
    """Each distinct raw referrer field with its domain key and row count.

    The domain is derived after grouping, once per distinct referrer.
    """
    return (
        records.where(F.col("http_referer").isNotNull())
        .groupBy("http_referer")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "http_referer",
            fx.referrer_domain(F.col("http_referer")).alias("referrer_domain"),
            "rows",
        )
    )


# --- combined and finer reports ---------------------------------------------


def daily_traffic_summary(records: DataFrame) -> DataFrame:
    """Page views, bytes sent and exact unique addresses per day, in one aggregation."""
    return (
        _valid_with(records, "day")
        .transform(lambda df: ensure(df, "bytes_sent"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("page_views"),
            _bytes_total().alias("bytes_sent"),
            F.count_distinct("remote_addr").alias("unique_ips"),
        )
    )


def hourly_unique_ips(records: DataFrame) -> DataFrame:
    """Exact distinct addresses and page views per hour bucket."""
    return (
        _valid_with(records, "hour")
        .groupBy("hour")
        .agg(
            F.count_distinct("remote_addr").alias("unique_ips"),
            F.count(F.lit(1)).alias("page_views"),
        )
    )


def daily_views_by_agent(records: DataFrame) -> DataFrame:
    """Page views per day and user-agent key."""
    return (
        _valid_with(records, "day")
        .groupBy("day", F.col("http_user_agent").alias("agent"))
        .agg(F.count(F.lit(1)).alias("page_views"))
    )


def referrer_page_views(records: DataFrame) -> DataFrame:
    """Page views and bytes per referrer domain, direct traffic included."""
    return (
        _valid(records, "referrer_domain", "bytes_sent")
        .groupBy("referrer_domain")
        .agg(F.count(F.lit(1)).alias("page_views"), _bytes_total().alias("bytes_sent"))
    )


def referrer_daily_unique_ips(records: DataFrame) -> DataFrame:
    """Page views and exact distinct addresses per day and referrer domain."""
    return (
        _valid_with(records, "day")
        .transform(lambda df: ensure(df, "referrer_domain"))
        .groupBy("day", "referrer_domain")
        .agg(F.count(F.lit(1)).alias("page_views"), F.count_distinct("remote_addr").alias("unique_ips"))
    )


def top_referrers_per_day(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` referrer domains with most page views per day, direct traffic excluded."""
    counts = (
        _valid_with(records, "day")
        .transform(lambda df: ensure(df, "referrer_domain"))
        .where(F.col("referrer_domain") != DIRECT_TRAFFIC)
        .groupBy("day", "referrer_domain")
        .agg(F.count(F.lit(1)).alias("page_views"))
    )
    return top_n_per_group(
        counts, ["day"], [F.desc("page_views"), F.asc("referrer_domain")], n
    ).select("day", "rank", "referrer_domain", "page_views")


def page_views_by_path(records: DataFrame) -> DataFrame:
    """Page views and bytes per request field exactly as logged, query string kept."""
    return (
        _valid(records, "bytes_sent")
        .groupBy("request")
        .agg(F.count(F.lit(1)).alias("page_views"), _bytes_total().alias("bytes_sent"))
    )


def top_paths_per_day(records: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most requested paths of each day."""
    counts = (
        _valid_with(records, "day")
        .groupBy("day", "request")
        .agg(F.count(F.lit(1)).alias("page_views"))
    )
    return top_n_per_group(
        counts, ["day"], [F.desc("page_views"), F.asc("request")], n
    ).select("day", "rank", "request", "page_views")


def status_counts_by_day(records: DataFrame) -> DataFrame:
    """Rows per day and raw status text, valid and invalid alike."""
    return (
        ensure(records.where(F.col("status").isNotNull()), "day")
        .where(F.col("day").isNotNull())
        .groupBy("day", "status")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def error_rate_by_hour(records: DataFrame) -> DataFrame:
    """Requests, 4xx/5xx errors and their share per hour bucket."""
    number = fx.status_number(F.col("status"))
    return (
        ensure(records.where(F.col("status").isNotNull()), "hour")
        .where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(number.between(400, 599), F.lit(1))).alias("errors"),
        )
        .withColumn("error_rate", F.col("errors").cast("double") / F.col("requests"))
    )


def views_per_client(records: DataFrame) -> DataFrame:
    """Page views, bytes and active days per client address."""
    return (
        _valid(records, "day", "bytes_sent")
        .groupBy("remote_addr")
        .agg(
            F.count(F.lit(1)).alias("page_views"),
            _bytes_total().alias("bytes_sent"),
            F.count_distinct("day").alias("active_days"),
        )
    )


def top_clients_per_day(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest client addresses of each day by valid page views."""
    counts = (
        _valid_with(records, "day")
        .groupBy("day", "remote_addr")
        .agg(F.count(F.lit(1)).alias("page_views"))
    )
    return top_n_per_group(
        counts, ["day"], [F.desc("page_views"), F.asc("remote_addr")], n
    ).select("day", "rank", "remote_addr", "page_views")


def client_first_last_seen(records: DataFrame) -> DataFrame:
    """First and last logged time, page views and days seen per client address."""
    return (
        _valid_with(records, "event_time")
        .transform(lambda df: ensure(df, "day"))
        .groupBy("remote_addr")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count(F.lit(1)).alias("page_views"),
            F.count_distinct("day").alias("days_seen"),
        )
    )


def daily_new_clients(records: DataFrame) -> DataFrame:
    """Per day, addresses seen for the first time and addresses seen on an earlier day."""
    pairs = _valid_with(records, "day").select("day", "remote_addr").distinct()
    first_day = F.min("day").over(Window.partitionBy("remote_addr"))
    marked = pairs.select("day", (F.col("day") == first_day).alias("is_new"))
    return marked.groupBy("day").agg(F.count_if("is_new").alias("new_ips"), F.count_if(~F.col("is_new")).alias("returning_ips"))


def iso_week_label(day) -> "F.Column":
    """ISO-8601 week of a date as ``YYYY-Www`` (the week-year is that of the week's Thursday)."""
    d = F.to_date(day)
    thursday = F.date_add(d, 4 - F.dayofweek(F.date_sub(d, 1)))
    return F.format_string("%04d-W%02d", F.year(thursday), F.weekofyear(d))


def weekly_unique_ips(records: DataFrame) -> DataFrame:
    """Exact distinct addresses and page views per ISO week, plus one row for the whole span.

    Each row is counted under its week and under ``all`` in one aggregation.
    """
    valid = _valid_with(records, "day")
    periods = valid.select(
        F.explode(F.array(iso_week_label(F.col("day")), F.lit("all"))).alias("period"),
        "remote_addr",
    )
    return periods.groupBy("period").agg(
        F.count_distinct("remote_addr").alias("unique_ips"),
        F.count(F.lit(1)).alias("page_views"),
    )


def bytes_by_agent(records: DataFrame) -> DataFrame:
    """Page views, bytes and the largest response per user-agent key."""
    return (
        _valid(records, "bytes_sent")
        .groupBy(F.col("http_user_agent").alias("agent"))
        .agg(
            F.count(F.lit(1)).alias("page_views"),
            _bytes_total().alias("bytes_sent"),
            F.max("bytes_sent").alias("max_bytes"),
        )
    )


BROWSER_AGENT = r'^"(Mozilla|Opera)/'


def hourly_agent_mix(records: DataFrame) -> DataFrame:
    """Per hour bucket: valid views, views from browser-like agent keys, other views, browser share.

    An agent key is browser-like when it starts with ``"Mozilla/`` or
    ``"Opera/``; scripts, crawlers and libraries mostly name themselves.
    """
    browser = F.col("http_user_agent").rlike(BROWSER_AGENT)
    out = (
        _valid_with(records, "hour")
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("page_views"), F.count(F.when(browser, F.lit(1))).alias("browser_views"))
        .withColumn("other_views", F.col("page_views") - F.col("browser_views"))
    )
    return out.withColumn("browser_share", (F.col("browser_views") / F.col("page_views")).cast("double"))


def reviewed_traffic_by_day(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Daily valid page views split by the latest review of their client address.

    ``reviews`` holds one row per reviewed address (``remote_addr``,
    ``is_automated``).  Views are first counted per (day, address), so a heavy
    client is one row when it meets the reviews; ``automated_share`` is the
    automated part of the reviewed views (null when no view was reviewed).
    """
    per_addr = (
        _valid_with(records, "day").groupBy("day", "remote_addr").agg(F.count(F.lit(1)).alias("views"))
    )
    joined = per_addr.join(reviews.select("remote_addr", "is_automated"), "remote_addr", "left")

    def views_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("views"))), F.lit(0)).cast("bigint")

    auto = F.col("is_automated")
    out = joined.groupBy("day").agg(
        F.sum("views").cast("bigint").alias("page_views"),
        views_where(auto).alias("automated_views"),
        views_where(~auto).alias("human_views"),
        views_where(auto.isNull()).alias("unreviewed_views"),
    )
    reviewed = F.col("automated_views") + F.col("human_views")
    return out.withColumn(
        "automated_share", F.when(reviewed > 0, F.col("automated_views") / reviewed).cast("double")
    )


# --- time series over the hourly report -------------------------------------


def _hour_start(bucket: str = "hour"):
    return F.to_timestamp_ntz(F.col(bucket), F.lit("yyyy-MM-dd:HH"))


def filled_hourly_views(hourly: DataFrame) -> DataFrame:
    """Every hour bucket from the first to the last present, missing ones with 0 views.

    The series length is bounded by the time span, not by the data volume.
    """
    bounds = hourly.agg(F.min(_hour_start()).alias("lo"), F.max(_hour_start()).alias("hi"))
    series = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    ).select(fx.hour_bucket(F.col("hour_start")).alias("hour"), "hour_start")
    return series.join(hourly, "hour", "left").select(
        "hour", "hour_start", F.coalesce("page_views", F.lit(0)).cast("bigint").alias("page_views")
    )


def hourly_views_rolling_24h(hourly: DataFrame) -> DataFrame:
    """For each bucket of the filled series, views in the 24 buckets ending with it.

    Each bucket's count is sent to itself and the next 23 buckets and summed
    there: an equi-join and an aggregation instead of one window over the whole
    series.
    """
    filled = filled_hourly_views(hourly)
    spread = filled.select(
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("k"), "hour_start", "page_views"
    ).select(
        F.timestamp_add("HOUR", F.col("k"), F.col("hour_start")).alias("hour_start"),
        F.col("page_views").alias("v"),
    )
    window_sums = spread.groupBy("hour_start").agg(F.sum("v").alias("views_24h"))
    return filled.join(window_sums, "hour_start").select(
        "hour", "page_views", F.col("views_24h").cast("bigint").alias("views_24h")
    )


def peak_hour_per_day(hourly: DataFrame) -> DataFrame:
    """The busiest hour bucket of each day (earliest on ties) and its share of the day."""
    by_day = hourly.withColumn("day", F.substring("hour", 1, 10))
    w = Window.partitionBy("day")
    ranked = by_day.withColumn("day_views", F.sum("page_views").over(w)).withColumn(
        "_r", F.row_number().over(w.orderBy(F.desc("page_views"), F.asc("hour")))
    )
    return ranked.where(F.col("_r") == 1).select(
        "day",
        F.col("hour").alias("peak_hour"),
        F.col("page_views").alias("peak_views"),
        F.col("day_views").cast("bigint").alias("day_views"),
        (F.col("page_views") / F.col("day_views")).cast("double").alias("peak_share"),
    )


def day_over_day_views(daily: DataFrame) -> DataFrame:
    """Daily page views with the change from the previous calendar day (null if absent)."""
    previous = daily.select(
        F.date_add(F.to_date("day"), 1).cast("string").alias("day"),
        F.col("page_views").alias("previous_views"),
    )
    joined = daily.join(previous, "day", "left")
    change = F.col("page_views") - F.col("previous_views")
    return joined.select(
        "day",
        "page_views",
        "previous_views",
        change.alias("change"),
        (change.cast("double") / F.col("previous_views")).alias("change_ratio"),
    )


def anomalous_hours(hourly: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Buckets whose views exceed the hour-of-day mean by more than ``threshold`` std devs.

    The series is filled with zero buckets first; the deviation is the
    population standard deviation per hour of day.
    """
    filled = filled_hourly_views(hourly).withColumn("hod", F.substring("hour", 12, 2))
    stats = filled.groupBy("hod").agg(
        F.avg("page_views").alias("expected"), F.stddev_pop("page_views").alias("sd")
    )
    joined = filled.join(F.broadcast(stats), "hod")
    return joined.where(
        (F.col("sd") > 0) & (F.col("page_views") > F.col("expected") + threshold * F.col("sd"))
    ).select(
        "hour",
        "page_views",
        F.col("expected").cast("double").alias("expected"),
        ((F.col("page_views") - F.col("expected")) / F.col("sd")).cast("double").alias("z"),
    )


def response_times_by_page(records: DataFrame, line: str = "value") -> DataFrame:
    """Response times per page (path without query string) of valid requests whose line ends with ``rt=<seconds>``.

    Columns: ``page``, ``requests``, ``mean_seconds``, ``median_seconds``, ``p95_seconds``, ``max_seconds``.  The
    percentiles are exact and always logged values: the least that enough requests do not exceed.  Requests are
    first counted per page and distinct time, so a busy page is never collected whole.  Needs the raw line.
    """
    seconds = F.regexp_extract(line, r" rt=([0-9]+\.[0-9]+) *\z", 1)
    timed = records.where(F.col("valid")).select(F.substring_index("request", "?", 1).alias("page"), seconds.alias("seconds"))
    counts = timed.where("seconds != ''").groupBy("page", F.col("seconds").cast("double").alias("seconds")).agg(F.count(F.lit(1)).alias("n"))
    page = Window.partitionBy("page")
    counts = counts.withColumns({"upto": F.sum("n").over(page.orderBy("seconds")), "requests": F.sum("n").over(page)})

    def reached(percent: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("requests") * percent, F.col("seconds")))

    return counts.groupBy("page").agg(
        F.sum("n").alias("requests"),
        (F.sum(F.col("seconds") * F.col("n")) / F.sum("n")).alias("mean_seconds"),
        reached(50).alias("median_seconds"),
        reached(95).alias("p95_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def broken_links(records: DataFrame) -> DataFrame:
    """Links that lead to a 404 answer: the page that holds the link and the path it asks for, both as logged.

    Columns: ``http_referer``, ``request``, ``hits``, ``clients`` (distinct addresses) and ``last_seen``, the latest
    logged wall-clock time, null if no row has one.  Requests without a referrer are left out.
    """
    missed = ensure(records.where((F.col("status") == "404") & ~F.col("http_referer").isin('"-"', '""')), "event_time")
    return missed.groupBy("http_referer", "request").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("remote_addr").alias("clients"), F.max("event_time").alias("last_seen")
    )


def automated_share_by_day(records: DataFrame, scores: DataFrame, reviews: DataFrame, automated_from: float = 0.5) -> DataFrame:
    """Daily valid views, and those from clients scored as automated.

    ``scores`` has a ``score`` per ``remote_addr``; a client is automated from ``automated_from`` on, whatever a
    review says.  ``reviews`` (``remote_addr``, ``is_automated``) are held-out verdicts: ``misjudged_views`` counts the
    views of clients whose score contradicts theirs.  Views are counted per day and client before the scores are
    looked up, so a client is judged once a day however much it sends.
    """
    views = _valid_with(records, "day").groupBy("day", "remote_addr").agg(F.count(F.lit(1)).alias("views"))
    automated = F.coalesce(F.col("score") >= automated_from, F.lit(False))
    judged = views.join(scores, "remote_addr", "left").join(reviews.select("remote_addr", "is_automated"), "remote_addr", "left")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("views")).otherwise(0))

    return judged.groupBy("day").agg(
        F.sum("views").alias("page_views"),
        total(automated).alias("automated_views"),
        (total(automated) / F.sum("views")).alias("automated_share"),
        total(F.col("is_automated") != automated).alias("misjudged_views"),
    )


def browser_versions(records: DataFrame, line: str = "value") -> DataFrame:
    """Page views and clients per product and major version named anywhere in the whole user agent.

    Columns: ``product``, ``major_version``, ``page_views``, ``clients`` (distinct addresses) and ``share`` of all valid
    requests.  ``Safari/537.36`` names version 537 of Safari.  An agent names several products, so shares do not
    add up to 1; one that repeats a product counts once.  Needs the raw line, where the agent is the third quoted text.
    """
    pieces = F.split(F.get(F.split(line, '"'), F.lit(5)), "[ ,;()]")
    named = F.filter(pieces, lambda x: x.rlike("^[^/]+/[0-9]"))
    product = lambda x: F.struct(F.substring_index(x, "/", 1).alias("product"), F.regexp_extract(x, "^[^/]+/([0-9]+)", 1).alias("major_version"))
    # A row without a product stands for the request itself, so the total comes from the same pass.
    itself = F.array(F.struct(F.lit(None).cast("string").alias("product"), F.lit(None).cast("string").alias("major_version")))
    products = F.concat(itself, F.coalesce(F.array_distinct(F.transform(named, product)), F.array()))
    views = records.where(F.col("valid")).select("remote_addr", F.explode(products).alias("named")).select("remote_addr", "named.*")
    by_client = views.groupBy("product", "major_version", "remote_addr").agg(F.count(F.lit(1)).alias("n"))
    counts = by_client.groupBy("product", "major_version").agg(F.sum("n").alias("page_views"), F.count("remote_addr").alias("clients")).checkpoint()
    total = counts.where("product is null").select("page_views").first()
    return counts.where("product is not null").withColumn("share", F.col("page_views") / F.lit(total[0] if total else 1))
