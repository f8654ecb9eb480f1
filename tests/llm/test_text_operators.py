"""Each text operator against a plain version of itself, on small rows made up here."""

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartlens.llm import (decontamination, exact_duplicates, html_text, language, near_duplicates, packing, quality,
                          repeated_text, scoring, warc)
from cartlens.llm.storage import squeezed
from cartlens.llm.suffixes import suffix_array
from pyspark.sql import functions as F

DOC = "doc_id long, text string"


def prose(seed, n=60, letters="abcdefgh"):
    """Made-up words; equal for equal seeds."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Texts with nulls, an empty one, copies, a near copy, a shared passage, a repetitive and a long one, a repeated row."""
    base, shared = prose(1), prose(2, 50)
    near = base.split()
    near[30] = "changed"
    rows = [(1, base), (2, base), (3, f"  {base}\n"), (4, " ".join(near)), (5, f"{prose(3)} {shared} {prose(4)}"),
            (6, f"{prose(5)} {shared}"), (7, None), (8, ""), (9, "For " * 300), (10, prose(6, 4000)), (10, prose(6, 4000)),
            (None, prose(7)), (11, "é ñ Ünï 中文 😀 x"), (12, "...")]
    return spark.createDataFrame(rows, DOC), rows


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOC + ", lang string")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality long, toxic long")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert decontamination.find_passages(none, items).count() == 0
    assert exact_duplicates.mark_copies(none).count() == 0
    assert near_duplicates.near_copies(none).count() == 0
    assert repeated_text.remove_repeats(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert scoring.score_texts(none, F.lit(True)).count() == 0
    assert quality.judge(none, labels).count() == 0
    assert language.fit(none) is None and language.predict(none, None).count() == 0
    assert html_text.extract_text(pages).count() == 0


def test_own_columns_of_result_names_are_replaced(spark):
    rows = spark.createDataFrame([(1, "a b", "en", "mine")], "doc_id long, text string, lang string, kept string")
    marked = exact_duplicates.mark_copies(rows).first()
    assert marked["kept"] is True and marked["lang"] == "en"
    items = spark.createDataFrame([(5, "a b")], "item_id long, text string")
    found = decontamination.find_passages(rows.withColumn("items", F.lit("mine")), items).first()
    assert found["items"] == ["5"] and found["kept"] == "mine"


@pytest.mark.parametrize("limit", [50_000, 1])
def test_benchmark_passages_map_to_the_original(spark, limit):
    item = "One two, THREE four five six seven eight nine ten eleven."
    text = f"Before!  {item.replace(' ', '  ')} after ünd"
    rows = spark.createDataFrame([(1, text), (2, "one two three four"), (3, None), (4, "so: short item")], DOC)
    items = spark.createDataFrame([(7, item), (8, "Short item"), (9, "..."), (10, None)], "item_id long, text string")
    found = by_id(decontamination.find_passages(rows, items, max_patterns=limit))
    span = found[1]["passages"][0]
    assert text[span["start"]:span["end"]] == item.replace(" ", "  ").rstrip(".")
    assert (found[1]["n_words"], found[1]["items"], found[4]["items"]) == (14, ["7"], ["8"])
    assert found[2]["items"] == [] and found[3]["n_words"] == 0


def test_archives_come_back_whole_from_any_split(spark, scratch):
    long = prose(8, 300)
    rows = [(1, "http://a/1", long), (2, None, long), (3, "http://a/\r\nx", "<p>ä</p>"), (4, "u", None), (5, "v", "<p>ä</p>"),
            (6, "w", "\x1f\x8b\x08 " + prose(9, 5000))]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch)
    for size in (64, 1000, 1 << 24):
        found = {r["page_id"]: r for r in warc.read_archives(archives, size).collect()}
        assert len(found) == 6
        assert (found[2]["record_type"], found[2]["refers_to"], found[5]["record_type"]) == ("revisit", 1, "response")
        for page_id, _, html in rows:
            payload = (html or "").encode()
            assert found[page_id]["payload_bytes"] == len(payload)
            assert found[page_id]["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert bytes(found[6]["payload"]).decode() == rows[5][2]


def test_near_copies(documents):
    found = by_id(near_duplicates.near_copies(documents[0], least=0.7))
    assert {found[k]["class_id"] for k in (1, 2, 3, 4)} == {1}
    assert found[4]["links_used"] == 1
    assert all(found[k]["class_id"] == k for k in (5, 6, 7, 8, 9, 10, 11))


def edited(text, places):
    """The text with made-up words in these places."""
    ws = text.split()
    for k in places:
        ws[k] = prose(f"{text[:9]} {places}", 1, "stuvwxyz") + str(k)
    return " ".join(ws)


def test_copies_do_not_hide_a_near_copy(spark):
    base = prose(20, 200)
    rows = [(k, base) for k in range(60)] + [(60, edited(base, [50, 150]))] + [(k, prose(k, 200)) for k in range(100, 160)]
    found = by_id(near_duplicates.near_copies(spark.createDataFrame(rows, DOC)))  # 186 of 206 shingles are shared
    assert found[60]["class_id"] == 0 and found[60]["links_used"] == 1
    assert all(found[k]["class_id"] == k for k in range(100, 160))


def test_edited_copies_of_a_very_common_text_are_found(spark):
    """A third of the documents is different, the rest copies, of which some are edited but at least 0.8 alike."""
    r, base = random.Random(30), prose(30, 300)
    grams = lambda text: {tuple(text.split()[i:i + 5]) for i in range(len(text.split()) - 4)}
    copies = [edited(base, sorted(r.sample(range(300), 6))) for _ in range(120)]
    assert all(len(grams(base) & grams(c)) >= 0.8 * len(grams(base) | grams(c)) for c in copies)
    rows = [*((k, base) for k in range(1400)), *((2000 + k, c) for k, c in enumerate(copies)), *((3000 + k, prose(3000 + k, 100)) for k in range(600))]
    found = by_id(near_duplicates.near_copies(spark.createDataFrame(rows, DOC)))
    assert sum(found[2000 + k]["class_id"] == 0 for k in range(120)) >= 108
    assert all(found[3000 + k]["class_id"] == 3000 + k for k in range(600))


@pytest.mark.parametrize("tile", [1 << 20, 20_000])
def test_copies_around_one_original_are_its_class(spark, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "TILE_TEXT", tile)
    r, base = random.Random(21), prose(21, 300)
    copies = [edited(base, [10 * k + 5 for k in r.sample(range(29), 5)]) for _ in range(60)]
    texts = [*copies[:30], base, *copies[30:], *(prose(k, 300) for k in range(100, 700))]
    sets = [{tuple(ws[i:i + 5]) for i in range(len(ws) - 4)} for ws in map(str.split, texts[:61])]
    wanted = list(range(61))
    for i in range(61):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                wanted = [min(wanted[i], wanted[j]) if x in (wanted[i], wanted[j]) else x for x in wanted]
    found = by_id(near_duplicates.near_copies(spark.createDataFrame(list(enumerate(texts)), DOC)))
    assert [found[k]["class_id"] for k in range(61)] == wanted == [0] * 61
    assert all(found[k]["class_id"] == k for k in range(61, len(texts)))


def test_all_pairs_agree_with_single_comparisons():
    texts = [prose(1), edited(prose(1), [30]), edited(prose(1), [9]), "For " * 300, "For " * 250, "", "a b", prose(2, 900), f"{prose(1)} {prose(1)}"]
    idf = np.random.default_rng(2).random(near_duplicates.BUCKETS).astype(np.float32) + 1
    codes, rows, counts, _ = near_duplicates.shingles(pa.array(texts))
    weights = counts * idf[(codes % np.uint64(near_duplicates.BUCKETS)).astype(np.int64)]
    sets = [(codes[rows == k], weights[rows == k]) for k in range(len(texts))]
    for least in (0.5, 0.7, 0.8):
        found = near_duplicates.all_alike(pa.array(texts), pa.array(texts[::-1]), idf, least, width=64)
        assert found.tolist() == [[near_duplicates.alike(x, y, least) for y in sets[::-1]] for x in sets]


def test_samples_agree_as_often_as_sets_are_similar():
    r = np.random.default_rng(1)
    codes = np.sort(r.integers(0, 1 << 63, 300, np.uint64))
    a = r.random(300) * 3 + 0.1
    b = np.where(r.random(300) < 0.7, a, a / 2)
    drawn = near_duplicates.samples(np.tile(codes, 2), np.repeat([0, 1], 300), np.concatenate([a, b]), 2, 3000, near_duplicates._gamma_table())
    wanted = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert near_duplicates.similarity((codes, a), (codes, b)) == pytest.approx(wanted)
    assert (drawn[0] == drawn[1]).mean() == pytest.approx(wanted, abs=0.03)


def test_discounted_model_follows_its_recursion():
    texts = ["the cat sat on the mat", "the dog sat", "a cat", "", "the end é"] * 3
    found, starts, ends = quality.grams(texts, 3)
    inside = np.concatenate([np.arange(a, b + 1) for a, b in zip(starts, ends)])
    keys, n = np.unique(found[-1][inside], return_counts=True)
    table_keys, values, each, start = quality.weights(keys, n, 3)
    held = dict(zip(table_keys.tolist(), values))
    counts = {3: Counter()}
    for text in texts:
        raw = [255] * 3 + list(text.encode()) + [255]
        counts[3].update(tuple(raw[i - 2:i + 1]) for i in range(3, len(raw)))
    for k in (2, 1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    cuts = {k: [0, *quality._discounts(np.array(list(c.values())))] for k, c in counts.items()}

    def probability(context, byte, k):
        if k == 0:
            return 1 / 256
        context = tuple(context)[len(context) - k + 1:]
        after = {g: c for g, c in counts[k].items() if g[:-1] == context}
        shorter = probability(context[1:], byte, k - 1)
        if not after:
            return shorter
        cut, c = lambda c: cuts[k][min(c, 3)], after.get((*context, byte), 0)
        return (c - cut(c) + sum(map(cut, after.values())) * shorter) / sum(after.values())

    for text in ("the cat sat", "zebra the", "", "éé dog"):
        raw = [255] * 3 + list(text.encode()) + [255]
        wanted = sum(math.log(probability(raw[i - 2:i], raw[i], 3)) for i in range(3, len(raw)))
        codes, a, b = quality.grams([text], 3)
        got = start + each * (b[0] - a[0] + 1) + sum(held.get(int(c), 0) for k in codes for c in k[a[0]:b[0] + 1])
        assert got == pytest.approx(wanted)


def test_junk_is_told_from_trusted_text(spark):
    good = [(k, prose(k, 80), "en" if k % 2 else None) for k in range(200)]
    junk = [(1000 + k, "$%& " * 40 + prose(k, 3), "en") for k in range(5)] + [(2000, None, "xx")]
    labels = spark.createDataFrame([(k, 1, 0) for k in range(150)] + [(1000, 0, 0), (None, 1, 0)], "doc_id long, quality long, toxic long")
    found = by_id(quality.judge(spark.createDataFrame(good + junk, DOC + ", lang string"), labels))
    assert sum(found[k]["accepted"] for k in range(200)) >= 190
    assert not any(found[1000 + k]["accepted"] for k in range(5)) and 2000 in found


def test_languages_with_few_trusted_texts_are_kept(spark):
    rare = [(5000 + k, prose(k, 80, "абвгдежз"), "ru") for k in range(60)]
    unknown = [(6000 + k, prose(k, 80, "αβγδεζηθ"), "el") for k in range(20)]
    good = [(k, prose(k, 80), "en") for k in range(500)]
    labels = spark.createDataFrame([(k, 1, 0) for k in [*range(500), *range(5000, 5008)]], "doc_id long, quality long, toxic long")
    found = by_id(quality.judge(spark.createDataFrame(good + rare + unknown, DOC + ", lang string"), labels))
    assert all(found[k]["accepted"] for k, *_ in rare + unknown)
    assert quality._student(0.995, 1) == pytest.approx(63.657, rel=1e-3) and quality._student(0.995, 30) == pytest.approx(2.75, rel=1e-3)


def test_suffix_array_is_the_sorted_order():
    r = random.Random(4)
    for _ in range(500):
        text = [r.randint(0, r.choice([0, 1, 2, 6])) for _ in range(r.randint(0, 40))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffix_array_costs_no_more_than_some_passes_over_the_text():
    text = prose(8, 40_000).encode()

    def seconds(work):
        start = time.process_time()
        work()
        return time.process_time() - start

    one_pass = min(seconds(lambda: sum(1 for _ in text)) for _ in range(5))
    assert min(seconds(lambda: suffix_array(text)) for _ in range(3)) < 25 * one_pass


@pytest.mark.parametrize("crowd", [500, 0])
def test_repeated_passages(documents, crowd):
    frame, rows = documents
    texts, seen = [(t or "").encode() for _, t in rows], Counter()
    for text in texts:
        seen.update(text[i:i + 200] for i in range(len(text) - 199))
    wanted = Counter()
    for (doc_id, _), text in zip(rows, texts):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        wanted[doc_id, int(gone.sum()), bytes(b for b, g in zip(text, gone) if not g)] += 1
    found = repeated_text.remove_repeats(frame, crowd=crowd).collect()
    assert Counter((r["doc_id"], r["n_removed"], bytes(r["kept"])) for r in found) == wanted


def test_texts_around_a_common_passage_are_sent_once_for_each_span(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(repeated_text, "scratch_dir", lambda spark, name: f"{tmp_path}/{name}")
    passage = prose(70, 60)
    rows = [(k, f"{prose(100 + k, 40)} {passage} {prose(200 + k, 40)}") for k in range(40)]
    found = by_id(repeated_text.remove_repeats(spark.createDataFrame(rows, DOC), crowd=10))
    assert all(len(passage) <= found[k]["n_removed"] <= len(passage) + 8 for k, _ in rows)
    picked = spark.read.parquet(f"{tmp_path}/repeats/spans").where("picked")
    assert picked.where("crowded").count() > 0
    assert spark.read.parquet(f"{tmp_path}/repeats/undecided").count() == picked.count()


def test_token_ids_are_the_tokenizers():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids, plain = packing.Ids(path), Tokenizer.from_file(path)
    for text in ("", "  a  b\n\n c\t \td ", "it's I'LL <|endoftext|> x", "é 中文   x", " lead", "trail ", "a\n b", "\r\n x", "a" * 3000, "😀 ok​"):
        assert np.frombuffer(ids.of(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_blocks_of_many_different_short_words_count_each_word_once(monkeypatch):
    monkeypatch.setattr(scoring, "RUN_BYTES", 2000)
    made_up = [f"{k * 7919 % 17576:04x}"[-3:] for k in range(4000)]
    texts = [" ".join(made_up[k:k + 40]).encode() for k in range(0, 4000, 40)]
    block = {"marks": [True] * len(texts), "texts": squeezed(b"\xff".join(texts))}
    keys, n = map(np.concatenate, zip(*scoring._by_range(scoring._gathered(scoring._occurring(block, scoring.DEPTH)))))
    assert len(np.unique(keys)) == len(keys)
    assert sorted(n[keys >= np.uint64(1 << 63)]) == sorted([*Counter(made_up).values(), len(texts)])


def test_context_tree_scores(spark):
    r = random.Random(5)
    word = lambda: "".join(r.choices(["tion", "ing", "the", "re", "on", "ble"], k=r.randint(1, 4)))
    rows = [(k, " ".join(word() for _ in range(40))) for k in range(1500)] + [(9000, None), (9001, "a B a"), (9002, "zz\tq")]
    frame = spark.createDataFrame(rows, DOC)
    found = by_id(scoring.score_texts(frame, F.col("doc_id") % 3 != 0, depth=3))
    tokens = {d: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for d, t in rows}
    counts = Counter(w for d, ws in tokens.items() if d % 3 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for d, ws in tokens.items():
        assert found[d]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws))
        assert (found[d]["n_tokens"], found[d]["n_known"], found[d]["train_tokens"]) == (len(ws), sum(counts[w] > 0 for w in ws), n)
    # Texts are drawn word by word, which single words model best; bytes still have to be cheap beside the even 8 bits.
    assert np.mean([found[d]["bits_per_byte"] for d in range(0, 1500, 3)]) < 2


def test_six_bytes_back_tell_the_next(spark):
    rows = [(k, "a12345x" if k % 2 else "b12345y") for k in range(60)] + [(100, "a12345x"), (101, "a12345y")]
    found = by_id(scoring.score_texts(spark.createDataFrame(rows, DOC), F.col("doc_id") < 100))
    assert found[100]["score"] > found[101]["score"] + 1


def test_context_tree_probabilities_sum_to_one():
    text = np.frombuffer(b"abracadabra abracadabra", np.uint8).astype(np.uint64)
    keys, n = np.unique((text[1:-1] << np.uint64(16)) | (text[:-2] << np.uint64(8)) | text[2:], return_counts=True)
    tree = scoring.levels(keys, n, 2, 0)
    for context in (0x6261, 0x6162, 0x7a7a, 0x617a):  # seen, unseen, and seen in part
        every = np.uint64(context << 8) | np.arange(256, dtype=np.uint64)
        assert (10 ** scoring.log_probabilities(every, tree, 2)).sum() == pytest.approx(1)


def test_languages_are_learnt(spark):
    rows = [(k, prose(k, 30, "abcde" if k % 2 else "vwxyé"), "one" if k % 2 else "two") for k in range(80)]
    frame = spark.createDataFrame([*rows, (90, None, "one"), (91, "12 !", "two"), (92, "", None)], DOC + ", lang string")
    model = language.fit(frame.where("doc_id < 60"))
    found = by_id(language.predict(frame, model))
    assert all(found[k]["lang_pred"] == lang and 0 <= found[k]["score"] <= 1 for k, _, lang in rows)
    assert all(found[k]["lang_pred"] == "und" for k in (90, 91, 92))


def test_ranges_that_touch_are_one():
    starts, ends = repeated_text._joined(np.array([9, 0, 3, 20, 5]), np.array([2, 3, 4, 1, 1]))
    assert starts.tolist() == [0, 9, 20] and ends.tolist() == [7, 11, 21]
    assert [len(x) for x in repeated_text._joined(np.empty(0, int), np.empty(0, int))] == [0, 0]


def test_a_document_larger_than_a_block(spark):
    """Blocks of 1,000 bytes leave the results as they are with one block for all."""
    shared = prose(40, 60)
    rows = [(1, f"{prose(41, 3000)} {shared}"), (2, shared), (3, prose(42, 20)), (4, "")]
    frame = spark.createDataFrame(rows, DOC)
    for work in (lambda size: repeated_text.remove_repeats(frame, block_bytes=size).drop("kept"),
                 lambda size: scoring.score_texts(frame, F.col("doc_id") != 3, block_bytes=size).select("doc_id", "n_known", F.round("score", 3))):
        assert sorted(map(tuple, work(1000).collect())) == sorted(map(tuple, work(1 << 20).collect()))
