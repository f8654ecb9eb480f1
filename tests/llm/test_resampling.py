"""Importance resampling against a plain version, on small rows made up here."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from cartlens.llm import resampling

WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORDS.findall((text or "").encode().lower())
    return len(words), [zlib.crc32(b" ".join(words[i:i + n])) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(documents, target):
    """Per id: n_features, weight, score and rank."""
    found = {d: features(t) for d, t in documents}
    source, wanted = Counter(b for _, fs in found.values() for b in fs), Counter(b for t in target for b in features(t)[1])
    s, t = sum(source.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((source[b] + 1) * (t + 10_000)))) for b in range(10_000)]
    out = {}
    for d, (_, fs) in found.items():
        h = int(hashlib.sha256(f"42:{d}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in fs)
        out[d] = [len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((d for d, (n, _) in found.items() if n >= 20), key=lambda d: (-out[d][2], d))
    for k, d in enumerate(able[:5 * len(able) // 100]):
        out[d][3] = k + 1
    return {d: tuple(v) for d, v in out.items()}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    r = random.Random(2)
    vocabulary = ["alpha", "Beta", "été", "中文", "x1", "don't", "a-b", "THE", "of", "zeta"]
    texts = [" ".join(r.choices(vocabulary, k=r.randint(0, 60))) for _ in range(600)]
    texts += [None, "", "...", "same " * 5000, texts[3], texts[3], "word " * 19, "word " * 20]
    target = [" ".join(r.choices(vocabulary[:4], k=30)) for _ in range(20)] + [None, ""]
    path, documents = str(tmp_path_factory.mktemp("tables")), [(7 * k % 1009, t) for k, t in enumerate(texts)]
    spark.createDataFrame([(d, t, 1) for d, t in documents], "doc_id long, text string, rank int").repartition(7).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, t) for k, t in enumerate(target)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, documents, target


def test_weights_and_ranks(spark, tables):
    path, documents, target = tables
    found = {r["doc_id"]: tuple(r)[1:] for r in resampling.benchmark_like(spark, path).collect()}
    assert found == plain(documents, target)
    assert sum(rank is not None for *_, rank in found.values()) > 20


def test_odd_rows_and_empty_tables(spark):
    schema = "doc_id long, text string"
    none, some = spark.createDataFrame([], schema), spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], schema)
    assert resampling.resample(none, some).count() == 0
    found = resampling.resample(some, none).collect()
    assert len(found) == 3 and len({r["weight"] for r in found}) == 1 and {r["n_features"] for r in found} == {6}


def test_planes_hold_the_counts():
    counts = np.random.default_rng(1).integers(0, 9, resampling.BUCKETS)
    planes = resampling.planes_of(counts)
    assert sum(np.unpackbits(p, count=resampling.BUCKETS).astype(int) << k for k, p in enumerate(planes)).tolist() == counts.tolist()
    assert len(resampling.planes_of(np.zeros(resampling.BUCKETS, int))) == 0
