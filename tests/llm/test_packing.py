"""Sequences against plain tokenising and the fewest possible, on rows made up here."""

import math
import os
import random
import zlib
from functools import cache

import numpy as np
import pytest
from cartlens.llm import packing
from tokenizers import Tokenizer


def fewest(lengths, room):
    """The fewest bins that hold all items, by trying every way."""
    @cache
    def best(left, space):
        if not left:
            return 0
        return min(best(left[:k] + left[k + 1:], space - x) if x <= space else 1 + best(left[:k] + left[k + 1:], room - x)
                   for k, x in enumerate(left) if not k or left[k - 1] != x)
    return best(tuple(sorted(lengths)), 0)


def filled(bins, lengths, room):
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in b) <= room for b in bins)
    return sum(bool(b) for b in bins)


def test_small_cases_come_close_to_the_fewest():
    r, extra = random.Random(1), 0
    for _ in range(60):
        lengths = [r.randint(2, 7) for _ in range(9)]
        found = filled(packing.local_search(packing.best_fit(lengths, 10), lengths, 10), lengths, 10)
        extra += found - fewest(lengths, 10)
    assert extra <= 1


def test_the_search_goes_on_until_nothing_helps():
    r = random.Random(1)
    lengths = [r.randint(500, 800) for _ in range(3000)]
    start = packing.best_fit(lengths, 2048)
    assert filled(packing.local_search(start, lengths, 2048), lengths, 2048) <= 992 < len(start)
    assert filled(packing.local_search([[0, 5], [1], [2, 3], [4]], [6, 5, 5, 4, 7, 3], 10), [6, 5, 5, 4, 7, 3], 10) == 3


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    r = random.Random(2)
    texts = [" ".join(r.choices(["the", "cat ", "é", "12,5", "中文", "Hello\n", "it's"], k=r.choice([3, 50, 400, 3000]))) for _ in range(120)]
    rows = list(enumerate([None, "", *texts]))
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(f"{path}/documents.parquet")
    return path, rows


def test_packed_documents(spark, folder):
    path, rows = folder
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = packing.packed_sequences(spark, path).collect()
    pieces, held = {}, {}
    for r in found:
        pieces.setdefault(r["doc_id"], []).append(r)
        held.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for doc_id, text in rows:
        ids, at = [*plain.encode(text or "", add_special_tokens=False).ids, 0], 0
        for k, piece in enumerate(sorted(pieces[doc_id], key=lambda p: p["piece"])):
            size = (len(ids) - 1) % 2048 + 1 if k == 0 else 2048
            assert (piece["piece"], piece["start"], piece["length"]) == (k, at, size)
            assert piece["ids_crc32"] == zlib.crc32(np.array(ids[at:at + size], "<u4").tobytes())
            at += size
        assert at == len(ids)
    for places in held.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(held) == math.ceil(sum(r["length"] for r in found) / 2048)


def test_leftovers_of_all_groups_are_packed_again(spark, scratch):
    r = random.Random(3)
    pieces = spark.createDataFrame([(k, r.randint(1, 60)) for k in range(2000)], "doc_id long, length long")
    found = packing.pack(pieces, scratch, 100, group_pieces=400).collect()  # five groups, whose leftovers fit into one
    fill = {}
    for row in sorted(found, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == fill.get(row["sequence_id"], 0)
        fill[row["sequence_id"]] = row["offset"] + row["length"]
    assert len(found) == 2000 and max(fill.values()) <= 100 and len(fill) <= math.ceil(sum(fill.values()) / 100) + 1
