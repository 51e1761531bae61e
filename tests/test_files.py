"""Text sources and report sinks: exact bytes, order, line endings, reruns."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from loglens.plans.jobs import LOG_REPORTS, read_log_reports, run_log_reports
from loglens.plans.word_count_store import read_word_counts, update_word_counts
from loglens.sources import tables
from loglens.sources.files import overwrite_report, read_lines, read_report, write_report


def test_read_lines_endings_and_hidden_files(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "log.txt"), "wb") as fh:
        fh.write(b"a\r\nb\rc\n\nd")
    for hidden in ("_x", ".y"):
        with open(os.path.join(tmp_dir, hidden), "wb") as fh:
            fh.write(b"hidden\n")
    rows = sorted(r["value"] for r in read_lines(spark, tmp_dir).collect())
    assert rows == sorted(["a", "b", "c", "", "d"])


def _data_text(folder):
    parts = sorted(p for p in glob.glob(os.path.join(folder, "*")) if not os.path.basename(p).startswith(("_", ".")))
    return b"".join(open(p, "rb").read() for p in parts).decode("utf-8")


def test_report_bytes_and_byte_order(spark, tmp_dir):
    df = spark.createDataFrame([('"-"', 1), ("é", 2), ("Z", 3), ("a", 4), ("", 5)], "k string, v bigint")
    out = os.path.join(tmp_dir, "report")
    write_report(df, out, "k", "v")
    assert _data_text(out) == '\t5\n"-"\t1\nZ\t3\na\t4\né\t2\n'
    back = {r["k"]: r["v"] for r in read_report(spark, out, "k", "v").collect()}
    assert back == {'"-"': 1, "é": 2, "Z": 3, "a": 4, "": 5}


def test_overwrite_replaces_stale_files(spark, tmp_dir):
    out = os.path.join(tmp_dir, "report")
    overwrite_report(spark.createDataFrame([("x", 1)], "k string, v bigint"), out, "k", "v")
    with open(os.path.join(out, "part-99999"), "w") as fh:
        fh.write("stale\t1\n")
    overwrite_report(spark.createDataFrame([("y", 2)], "k string, v bigint"), out, "k", "v")
    assert _data_text(out) == "y\t2\n"
    assert os.path.exists(os.path.join(out, "_SUCCESS"))


def test_a_failed_write_leaves_the_report_before_it(spark, tmp_dir):
    out = os.path.join(tmp_dir, "report")
    overwrite_report(spark.createDataFrame([("x", 1)], "k string, v bigint"), out, "k", "v")
    broken = spark.range(50).select(F.col("id").cast("string").alias("k"), F.expr("raise_error('half way')").cast("bigint").alias("v"))
    with pytest.raises(Exception, match="half way"):
        overwrite_report(broken, out, "k", "v")
    assert _data_text(out) == "x\t1\n"


def test_a_switch_that_fails_or_is_cut_off_loses_nothing(spark, tmp_dir, monkeypatch):
    out = os.path.join(tmp_dir, "report")
    overwrite_report(spark.createDataFrame([("x", 1)], "k string, v bigint"), out, "k", "v")
    move = tables._move

    def stop(spark, source, target):
        if ".staged-" in source:
            raise KeyboardInterrupt if cut_off else OSError("no rename")
        move(spark, source, target)

    monkeypatch.setattr(tables, "_move", stop)
    for cut_off, error in ((False, OSError), (True, KeyboardInterrupt)):
        with pytest.raises(error):
            overwrite_report(spark.createDataFrame([("y", 2)], "k string, v bigint"), out, "k", "v")
        assert [tuple(r) for r in read_report(spark, out, "k", "v").collect()] == [("x", 1)]
    assert not os.path.exists(out)
    monkeypatch.undo()
    overwrite_report(spark.createDataFrame([("z", 3)], "k string, v bigint"), out, "k", "v")
    assert [tuple(r) for r in read_report(spark, out, "k", "v").collect()] == [("z", 3)]


def test_word_counts_survive_a_half_written_version(spark, tmp_dir):
    store = os.path.join(tmp_dir, "store")
    lines = spark.createDataFrame([("a", "x y"), ("b", "y")], "file_name string, value string")
    assert update_word_counts(spark, lines.where("file_name = 'a'"), store) == 1
    # What a run leaves that dies while it writes the names of the files.
    lines.select("file_name").write.parquet(f"{store}/version-000000000002-cut/files")
    os.remove(f"{store}/version-000000000002-cut/files/_SUCCESS")
    assert update_word_counts(spark, lines, store) == 2
    assert update_word_counts(spark, lines, store) == 2
    assert {r.word: r.occurrences for r in read_word_counts(spark, store).collect()} == {"x": 1, "y": 2}


# Invented log lines, made up for this test.
LINES = [
    '10.0.0.1 - - [01/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 10 "-" "curl/8.0"',
    '10.0.0.2 - - [01/Mar/2024:11:00:00 +0000] "GET /b HTTP/1.1" 304 - "http://x.example.org/p" "Mozilla/5.0 (X11; Linux)"',
    '10.0.0.1 - - [02/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.1" 500 10 "-" "curl/8.0"',
    "broken line",
]


def test_log_reports_subset_and_rerun(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    os.makedirs(src)
    with open(os.path.join(src, "access.log"), "w") as fh:
        fh.write("\n".join(LINES) + "\n")
    out = os.path.join(tmp_dir, "out")
    written = run_log_reports(spark, src, out, reports=["pv", "bytes"])
    assert sorted(os.path.basename(p) for p in written) == ["bytes", "pv"]
    assert not os.path.exists(os.path.join(out, "ip"))
    run_log_reports(spark, src, out)
    rows = {(r["report"], r["key"]): r["value"] for r in read_log_reports(spark, out).collect()}
    assert rows[("pv", "2024-03-01")] == 2
    assert rows[("bytes", "2024-03-01")] == 10
    assert rows[("time", "2024-03-01:11")] == 1
    assert rows[("browser", '"curl/8.0"')] == 1
    assert rows[("ip", "2024-03-01")] == 2
    assert rows[("domainip", "x.example.org")] == 1
    assert {k[0] for k in rows} == set(LOG_REPORTS)


def test_command_line_jobs(spark, tmp_dir):
    from loglens.__main__ import main

    src = os.path.join(tmp_dir, "in")
    os.makedirs(src)
    with open(os.path.join(src, "access.log"), "w") as fh:
        fh.write("\n".join(LINES) + "\n")
    assert main(["reports", src, os.path.join(tmp_dir, "r"), "--only", "pv"], spark=spark) == 0
    assert _data_text(os.path.join(tmp_dir, "r", "pv")) == "2024-03-01\t2\n"
    assert main(["wordcount", src, os.path.join(tmp_dir, "w")], spark=spark) == 0
    assert "broken\t1\n" in _data_text(os.path.join(tmp_dir, "w"))


def test_read_lines_compressed_and_globbed(spark, tmp_dir):
    import gzip

    os.makedirs(os.path.join(tmp_dir, "a"))
    with gzip.open(os.path.join(tmp_dir, "a", "access.log.gz"), "wt") as fh:
        fh.write("x 1\ny 2\n")
    with open(os.path.join(tmp_dir, "a", "other.txt"), "w") as fh:
        fh.write("z 3\n")
    assert sorted(r["value"] for r in read_lines(spark, os.path.join(tmp_dir, "a", "*.gz")).collect()) == ["x 1", "y 2"]
    assert read_lines(spark, os.path.join(tmp_dir, "a")).count() == 3
