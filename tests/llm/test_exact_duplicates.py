"""Groups of equal texts against a plain version, on rows made up here."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from cartlens.llm import exact_duplicates

SCHEMA = "doc_id long, text string, key string, kept string, row string"


def expected(rows):
    groups = defaultdict(list)
    plain = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text or "")
    for doc_id, text, *_ in rows:
        groups[plain(text)].append((-len(text or ""), doc_id))
    return {doc_id: (min(groups[plain(text)])[1], len(groups[plain(text)]), min(groups[plain(text)])[1] == doc_id,
                     hashlib.sha256(plain(text).encode()).hexdigest()) for doc_id, text, *_ in rows}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Some texts in many copies, with white space in different places, nulls and empty texts."""
    r = random.Random(7)
    bases = ["a b", "ab", "é x y", " wide", "long " * 3000, None, "", " \t\r\n", *(f"text {k}" for k in range(100))]
    texts = [b if b is None else b.replace(" ", r.choice([" ", "  ", "\n"])) for b in r.choices(bases, k=500)] + ["hot text"] * 400
    rows = [(11 * k % 1009, t, "own", "mine", "r") for k, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(rows, SCHEMA).repartition(7).write.parquet(f"{path}/documents.parquet")
    return path, rows


def test_documents_have_their_group(spark, folder):
    path, rows = folder
    assert {r["doc_id"]: tuple(r)[1:] for r in exact_duplicates.exact_duplicates(spark, path).collect()} == expected(rows)


def test_small_buckets_and_batches_change_nothing(spark, folder, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "COMBINED_BYTES", 1000)
    path, rows = folder
    found = exact_duplicates.mark_copies(spark.read.parquet(f"{path}/documents.parquet"), bucket_bytes=5000).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in found} == expected(rows)
    assert {(r["key"], r["row"]) for r in found} == {("own", "r")}  # own columns but for results


def test_texts_of_one_hash_are_told_apart(spark, folder, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "_key", lambda normal: len(normal) % 3)
    path, rows = folder
    assert {r["doc_id"]: tuple(r)[1:] for r in exact_duplicates.exact_duplicates(spark, path).collect()} == expected(rows)


def test_rows_without_ids_and_repeated_rows(spark):
    make = lambda rows: exact_duplicates.mark_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = make([(None, "a  a"), (3, "aa"), (3, "aa"), (None, "b")])
    assert sorted((r["text"], r["keep_id"], r["group_size"], r["kept"]) for r in found) == [
        ("a  a", 3, 3, False), ("aa", 3, 3, True), ("aa", 3, 3, True), ("b", None, 1, True)]
    assert make([]) == []


def test_the_directory_splits_overfull_buckets():
    assert exact_duplicates.directory({}, 4, 10) == [0]
    slots = exact_duplicates.directory({0: 9, 1: 9, 12: 3}, 4, 10)
    assert len(slots) == 16 and slots[0] != slots[1] and len(set(slots[8:])) == 1
