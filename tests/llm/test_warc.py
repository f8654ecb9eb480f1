"""Page archives against what was written, on rows made up here."""

import hashlib

import pytest
from cartlens.llm import warc
from pyspark.sql import functions as F

PAGE = "page_id long, url string, html string"


def expected(rows):
    """Per id: size, digest, kind and the page it refers to."""
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    first = {}
    for page_id in sorted(payloads):
        first.setdefault(payloads[page_id], page_id)
    out = {}
    for page_id, body in payloads.items():
        revisit = len(body) >= 100 and first[body] != page_id
        out[page_id] = (len(body), hashlib.sha256(body).hexdigest(), "revisit" if revisit else "response", first[body] if revisit else None)
    return out


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Pages with copies of 99 and 100 bytes, in one and in two-byte letters, nulls, and text that looks like an archive."""
    bodies = [None, "", "x" * 99, "x" * 100, "é" * 49, "é" * 50, "\x1f\x8b\x08 WARC/1.1\r\n\r\n" * 900, "WARC/1.1\r\n"]
    rows = [(7 * k % 101, f"http://a/{k}" if k % 3 else None, bodies[k % len(bodies)]) for k in range(60)]
    path = str(tmp_path_factory.mktemp("pages"))
    spark.createDataFrame(rows, PAGE).repartition(6).write.parquet(f"{path}/pages.parquet")
    return path, rows


def test_archived_pages(spark, folder):
    path, rows = folder
    found = {r["page_id"]: tuple(r)[1:5] for r in warc.archived_pages(spark, path).collect()}
    assert found == expected(rows)


def test_splits_are_read_by_several_tasks(spark, folder, scratch):
    path, rows = folder
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    archives = warc.write_archives(spark.read.parquet(f"{path}/pages.parquet"), scratch)
    found = warc.read_archives(archives, split_bytes=500).select("page_id", F.spark_partition_id().alias("task")).collect()
    assert len(found) == len(rows) and len({r["task"] for r in found}) > 5


def test_no_pages_and_repeated_rows(spark, scratch):
    read = lambda rows, name: warc.read_archives(warc.write_archives(spark.createDataFrame(rows, PAGE), f"{scratch}/{name}")).collect()
    assert read([], "none") == []
    assert sorted(r["record_type"] for r in read([(1, "u", "y" * 200)] * 2 + [(2, "u", "y" * 200)], "some")) == ["response", "response", "revisit"]
