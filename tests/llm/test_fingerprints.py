"""Fingerprints and their components against plain versions, on small rows made up here."""

import random

import numpy as np
import pytest
import xxhash
from cartlens.llm import fingerprints
from cartlens.llm.links import components
from pyspark.sql import functions as F

DOC = "doc_id long, text string, fingerprint string"


def prose(seed, n):
    """Made-up words."""
    r = random.Random(seed)
    return ["".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) for _ in range(n)]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64(b" ".join(words[i:i + 3]), seed=42).intdigest() for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(points, bits=3):
    """The first of the places that each place hangs together with."""
    root = list(range(len(points)))
    for i in range(len(points)):
        for j in range(i):
            if (points[i] ^ points[j]).bit_count() <= bits and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    return root


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Texts with copies, copies with one or two words changed, nulls, short and very long ones."""
    r, texts = random.Random(1), []
    for k in range(12):
        base = prose(k, 700)
        texts.append(" ".join(base))
        for n in (0, 1, 1, 2, 3):
            words = list(base)
            for at in r.sample(range(700), n):
                words[at] = "changed"
            texts.append("\t ".join(words).upper())
    texts += [None, "", " \n", "one", "One", "one two", "É a b c\x85d", " ".join(prose(99, 70_000))]
    path = str(tmp_path_factory.mktemp("documents"))
    rows = [(k + 5, t, "own column") for k, t in enumerate(texts)]
    spark.createDataFrame(rows, DOC).write.parquet(f"{path}/documents.parquet")
    return path, rows


def test_components_of_documents(spark, folder):
    path, rows = folder
    points = [plain_fingerprint(t) for _, t, _ in rows]
    roots = plain_components(points)
    found = {r["doc_id"]: r for r in fingerprints.document_components(spark, path).collect()}
    assert len(found) == len(rows)
    for k, (doc_id, *_) in enumerate(rows):
        assert found[doc_id]["fingerprint"] == f"{points[k]:016x}"
        assert found[doc_id]["component_id"] == rows[roots[k]][0]
    assert len(set(roots)) < len(set(points))  # some differ and are linked


def test_shingles_are_hashed_as_by_spark(spark):
    text = "one two three"
    assert spark.range(1).select(F.xxhash64(F.lit(text))).first()[0] % (1 << 64) == fingerprints.fingerprint(text)


@pytest.mark.parametrize("leaf", [2048, 16])
def test_close_fingerprints_hang_together_through_any_tree(spark, monkeypatch, leaf, scratch):
    monkeypatch.setattr(fingerprints, "LEAF", leaf)
    monkeypatch.setattr(fingerprints, "SAMPLE", 400)
    r = random.Random(leaf)
    points = [r.getrandbits(64) for _ in range(500)]
    for p in points[:200]:
        for _ in range(2):
            p ^= sum(1 << b for b in r.sample(range(64), r.randint(1, 4)))
            points.append(p)
    crowd = r.getrandbits(64)
    points += [crowd ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 6))) for _ in range(600)]
    points = sorted(set(points), key=lambda p: r.random())
    signed = [(int(np.uint64(p).astype(np.int64)), k) for k, p in enumerate(points)]
    edges = fingerprints._close_pairs(spark.createDataFrame(signed, "point long, node long").repartition(5), 3)
    found = {row["node"]: row["root"] for row in components(edges, scratch).collect()}
    assert [found.get(k, k) for k in range(len(points))] == plain_components(points)


def test_rows_without_ids_and_repeated_rows(spark):
    text = " ".join(prose(3, 50))
    rows = [(None, text), (None, "alone"), (4, text), (4, text), (9, text), (2, "other words here")]
    found = fingerprints.similar_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 4), (2, 2), (4, 4), (4, 4), (9, 4)]
    assert fingerprints.similar_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("hub", [0, 500])
def test_a_hub_and_a_chain_are_one_component(spark, scratch, hub):
    edges = [(hub, k) for k in range(1, 300)] + [(k, k + 1) for k in range(299, 330)] + [(700, 701), (702, 702)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long"), scratch).collect()}
    low = min(hub, 1)
    assert {found.get(k, k) for k in range(1, 331)} == {low} and found[701] == 700
