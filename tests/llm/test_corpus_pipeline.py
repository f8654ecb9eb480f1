"""Each stage of the corpus run, on documents made up here, with own columns named like the stages' results."""

import random

import pytest

import corpus_pipeline

OWN = "key string, kept string, items string, perplexity string, others string, row string, root long"
SCHEMA = f"doc_id long, text string, lang string, {OWN}"


def prose(seed, n=80):
    """Made-up words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) for _ in range(n))


def row(doc_id, text, lang="en"):
    return (doc_id, text, lang, "a", "b", "c", "d", "e", "f", 7)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(k, 1, 0) for k in range(250)], "doc_id long, quality long, toxic long").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 12)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    good = [row(k, prose(k)) for k in range(300)]
    near = prose(5).split()
    near[40] = "changed"
    odd = [row(400, prose(3) + "  "), row(401, " ".join(near)), row(402, f"{prose(402)} {prose(900, 12)} {prose(403)}"), row(403, "$%& " * 90),
           row(404, None), row(405, ""), row(406, prose(406)), row(406, prose(406)), row(None, prose(407)), row(408, prose(408), None)]
    spark.createDataFrame(good + odd, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def ids(frame):
    rows = frame.collect()
    assert all(tuple(r)[3:] == ("a", "b", "c", "d", "e", "f", 7) for r in rows)
    return sorted((r["doc_id"] for r in rows), key=lambda k: (k is None, k))


def test_each_stage_drops_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every, stages = ids(docs), dict(corpus_pipeline.STAGES)
    kept = {name: stages[name](spark, docs, folder) for name in list(stages)[:4]}
    assert all(frame.columns == docs.columns for frame in kept.values())
    left = ids(kept["quality"])
    assert 403 not in left and len(set(range(250)) - set(left)) <= 10 and {408, None} <= set(left) and left.count(406) in (0, 2)
    assert ids(kept["exact duplicates"]) == sorted({*every} - {3, 405, None}) + [None]  # the longer of two equal texts stays
    assert ids(kept["near duplicates"]) == [k for k in every if k not in (400, 401)]
    assert ids(kept["decontamination"]) == [k for k in every if k != 402]


def test_a_whole_run_packs_what_is_left(spark, folder):
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert not packed & {3, 401, 402, 403} and len(packed & set(range(250))) >= 235


def test_no_documents(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name
