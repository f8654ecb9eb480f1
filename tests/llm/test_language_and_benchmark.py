"""Languages and benchmark passages through the table functions, on texts made up here."""

import hashlib
import random
import re
import zlib

import pytest
from cartlens.llm import decontamination, language

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(seed, n=40, letters="abcdefgh"):
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 7))) for _ in range(n))


def test_languages_of_documents(spark, scratch):
    alphabets = {"one": "abcde", "two": "vwxyé", "rare": "αβγδε"}
    rows = [(k, prose(k, 30, alphabets[lang]), lang) for k in range(3000) for lang in ["rare" if k % 300 == 0 else "two" if k % 3 else "one"]]
    rows += [(4000, None, "one"), (4001, "12 !", "one"), (4002, prose(1, 20_000, "abcde"), None), (4003, rows[1][1], "two"), (4003, rows[1][1], "two")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4).write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: r for r in language.document_languages(spark, scratch).collect()}
    assert all(r["held_out"] == (zlib.crc32(str(k).encode()) % 4 == 2) and 0 <= r["score"] <= 1 for k, r in found.items())
    assert all(found[k]["lang_pred"] == lang for k, _, lang in rows[:3000])
    assert [found[k]["lang_pred"] for k in (4000, 4001, 4002, 4003)] == ["und", "und", "one", rows[1][2]]


def expected(documents, items):
    """Per id: n_words, n_hit, n_items, items_sha256 and contaminated, by comparing every window."""
    words = lambda text: WORD.findall((text or "").encode().lower())
    patterns = {(item, tuple(ws[i:i + 10])) for item, text in items for ws in [words(text)] if ws for i in range(max(1, len(ws) - 9))}
    out = {}
    for doc_id, text in documents:
        ws, hit, found = words(text), set(), set()
        for item, window in patterns:
            for i in range(len(ws) - len(window) + 1):
                if tuple(ws[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(item))
        out[doc_id] = (len(ws), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


def test_benchmark_passages_of_documents(spark, scratch):
    items = [(k, prose(k, n).upper()) for k, n in enumerate([30, 12, 10, 9, 1, 25])] + [(10, None), (11, "..."), (100, prose(0, 30)), (12, "É à")]
    r, documents = random.Random(5), []
    for k in range(120):
        passage = (r.choice(items)[1] or "").split()
        start = r.randint(0, max(0, len(passage) - 5))
        documents.append((k, f"{prose(1000 + k, r.randint(0, 20), 'xyz')}, {'  '.join(passage[start:start + r.randint(1, 30)])}! {prose(2000 + k, 5, 'xyz')}"))
    documents += [(500, None), (501, ""), (502, prose(0, 30) * 2), (503, "é À é à")]
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {row["doc_id"]: tuple(row)[1:6] for row in decontamination.benchmark_passages(spark, scratch).collect()}
    assert found == expected(documents, items)
    assert 20 < sum(row[4] for row in found.values()) < 120
