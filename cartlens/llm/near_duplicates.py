"""Near duplicates by consistent weighted sampling.

A text is a weighted set: its shingles of five words, weighted by TF-IDF. Two texts draw
the same sample with the probability of their weighted Jaccard similarity. Samples are
taken in bands; texts that share a band are candidates. Some more bands are drawn without
weights: what the many copies of a common text share weighs little, so what sets edited
copies apart would outweigh it. Pairs are verified on whole texts, and what hangs together
by verified links is a class. Equal texts are handled once.

In each bucket of a band a text is first compared with the one that shares bands with most
others, as an original does with its copies, and with its neighbour in the order of samples.
Then the texts of a bucket that are still outside its first text's class are compared with
all others of the bucket, tile by tile. So the classes are those that all pairs in a bucket
would give, though a large class takes few comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.batches import SpanHashes, flat, lower_ascii, scrambled, slices, words
from cartlens.llm.links import components
from cartlens.llm.storage import freed_shuffles
from cartlens.session import scratch_dir

SHINGLE = 5
SIMILARITY = 0.8
#: Bands of weighted samples, of all bands, and samples in each.
WEIGHTED, BANDS, ROWS = 10, 15, 3
#: Buckets, by hash, in which the documents that have a shingle are counted.
BUCKETS = 1 << 18
#: Candidates that share fewer of their samples can't plausibly reach the similarity.
LEAST_SHARED = 0.4
#: Text of a bucket that is compared at a time with as much of it, and what each text counts beside its length.
TILE_TEXT, TEXT_COST = 1 << 20, 4000

_LOWER = lower_ascii()
_INSIDE = np.ones(256, bool)
_INSIDE[[32, *range(9, 14)]] = False
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each word, its row and its place there, and a hash of each text's words, 0 without any."""
    data, offsets = flat(column)
    lowered = _LOWER[data]
    starts, ends, rows = words(lowered, offsets, _INSIDE)
    hashed = SpanHashes(lowered).of(starts, ends)
    held = np.bincount(rows, minlength=len(column))
    place = np.arange(len(hashed)) - (np.cumsum(held) - held)[rows]
    text = np.zeros(len(column), np.uint64)
    np.add.at(text, rows, scrambled(hashed + (place.astype(np.uint64) + np.uint64(1)) * _STEP))
    return hashed, rows, place, text


def shingles(column: pa.Array, n: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order of rows, their rows and counts, and a hash of each text's words.

    A text of fewer words is one shingle.
    """
    hashed, rows, place, text = word_hashes(column)
    held = np.bincount(rows, minlength=len(column))[rows]
    joined, short = hashed.copy(), np.minimum(held, n)
    for k in range(1, n):
        there = k < short
        after = np.append(hashed[k:], np.zeros(min(k, len(hashed)), np.uint64))
        joined = np.where(there, scrambled(joined * _STEP + after), joined)
    whole = place <= held - short
    codes, of = joined[whole], rows[whole]
    # One number sorts by row and then by code, of which it leaves out as many low bits as the row takes.
    bits = np.uint64(len(column).bit_length())
    order = np.argsort((of.astype(np.uint64) << (np.uint64(64) - bits)) | (codes >> bits))
    codes, of = codes[order], of[order]
    new = np.flatnonzero(np.concatenate([[True], (codes[1:] != codes[:-1]) | (of[1:] != of[:-1])])) if len(codes) else order
    return codes[new], of[new], np.diff(np.append(new, len(codes))), text


def _frequencies(documents: DataFrame, text: str) -> np.ndarray:
    """Inverse document frequencies by bucket, counted over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(BUCKETS + 1, np.int64), 0
        for part in (p for batch in batches for p in slices(batch, text)):
            codes = shingles(part[text])[0]
            total[:BUCKETS] += np.bincount((codes % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
            n += part.num_rows
        total[BUCKETS] = n
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": some, "n": total[some]})

    found = (documents.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket")
             .agg(F.sum("n").alias("n")).toArrow())  # at most BUCKETS + 1 rows
    n = np.zeros(BUCKETS + 1)
    n[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return (1 + np.log((1 + n[BUCKETS]) / (1 + np.minimum(n[:BUCKETS], n[BUCKETS])))).astype(np.float32)


def _gamma_table() -> np.ndarray:
    """Quantiles of the gamma distribution of shape 2, for the middles of 65,536 equal shares."""
    x = np.concatenate([np.geomspace(1e-4, 1, 20_000), np.linspace(1, 20, 60_000)[1:]])
    return np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - np.exp(-x) * (1 + x), x).astype(np.float32)


def samples(codes: np.ndarray, rows: np.ndarray, weights: np.ndarray, n: int, count: int, table: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, ``count`` samples of its weighted set; zeros for an empty one."""
    out = np.zeros((n, count), np.uint32)
    if not len(codes):
        return out
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    log, logs, low = np.log(weights), np.log(table), np.uint64(0xFFFF)
    for k, step in enumerate(np.arange(1, count + 1, dtype=np.uint64) * _STEP):
        mixed = scrambled(codes + step)
        r = table[(mixed & low).astype(np.intp)]
        b = ((mixed >> np.uint64(16)) & low).astype(np.float32) / 65536
        t = np.floor(log / r + b)
        reached = logs[((mixed >> np.uint64(32)) & low).astype(np.intp)] - r * (t - b + 1)
        bits = reached.astype(np.float32).view(np.int32)
        rising = (bits ^ ((bits >> 31) & 0x7FFFFFFF)).astype(np.int64) + (1 << 31)
        drawn = (mixed >> np.uint64(32)) + t.astype(np.int64).view(np.uint64) * np.uint64(2654435761)
        least = np.minimum.reduceat((rising.view(np.uint64) << np.uint64(32)) | (drawn & np.uint64(0xFFFFFFFF)), first)
        out[rows[first], k] = least.astype(np.uint32)
    return out


def plain_samples(codes: np.ndarray, rows: np.ndarray, n: int, count: int) -> np.ndarray:
    """For each of ``n`` rows, ``count`` samples of its set, all codes alike; zeros for an empty one."""
    out = np.zeros((n, count), np.uint32)
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    for k, step in enumerate(np.arange(1, count + 1, dtype=np.uint64) * _STEP if len(codes) else ()):
        out[rows[first], k] = np.minimum.reduceat(scrambled(codes ^ step), first).astype(np.uint32)
    return out


def _sketches(documents: DataFrame, doc_id: str, text: str, shared) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, table = shared.value
        for part in (p for batch in batches for p in slices(batch, "text")):
            codes, rows, counts, node = shingles(part["text"])
            weights = counts * idf[(codes % np.uint64(BUCKETS)).astype(np.int64)]
            drawn = np.concatenate([samples(codes, rows, weights, part.num_rows, WEIGHTED * ROWS, table),
                                    plain_samples(codes, rows, part.num_rows, (BANDS - WEIGHTED) * ROWS)], axis=1)
            bands = np.zeros((part.num_rows, BANDS), np.uint64)
            for k in range(ROWS):
                bands = scrambled(bands * _STEP + drawn[:, k::ROWS])
            bands += np.arange(BANDS, dtype=np.uint64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], "node": pa.array(node.view(np.int64)),
                "bands": pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
                "drawn": pa.array([row.tobytes() for row in drawn], pa.binary())})

    return (documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(sketch, "doc_id long, node long, bands array<long>, drawn binary"))


def _buckets(nodes: DataFrame) -> DataFrame:
    """The texts of each band's buckets of two or more: ``size`` of the bucket, ``place`` in it, its ``head`` and the neighbour ``before``.

    Texts that share bands with most others come first.
    """
    bucket = Window.partitionBy("band")
    # the next band's value brings together those that share more than this one
    near = F.transform("bands", lambda x, k: F.struct(x.alias("band"), F.get("bands", (k + 1) % BANDS).alias("near")))
    shared = nodes.select("node", F.inline(near)).select(
        "node", "band", F.count(F.lit(1)).over(bucket).alias("size"),
        F.lag("node").over(bucket.orderBy("near", "node")).alias("before")).where("size > 1")
    ranked = bucket.orderBy(F.desc("met"), "node")
    return shared.withColumn("met", F.sum("size").over(Window.partitionBy("node"))).select(
        "node", "band", "size", "before", F.row_number().over(ranked).alias("place"), F.first("node").over(ranked).alias("head"))


def _first_pairs(members: DataFrame) -> DataFrame:
    """Each text with its bucket's first and its neighbour (``a`` < ``b``)."""
    return (members.select("node", F.explode(F.array("head", "before")).alias("other")).where("other != node")
            .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())


def _plausible(pairs: DataFrame, drawn: DataFrame) -> DataFrame:
    """The pairs that share enough of the weighted or of the other samples."""
    def enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(-1, BANDS * ROWS) for c in ("x", "y"))
            same = np.split(x == y, [WEIGHTED * ROWS], axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(np.any([part.mean(1) >= LEAST_SHARED for part in same], axis=0)))

    return (pairs.join(drawn.toDF("a", "x"), "a").join(drawn.toDF("b", "y"), "b").select("a", "b", "x", "y")
            .mapInArrow(enough, "a long, b long"))


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets, each its codes in rising order and their weights."""
    codes = np.concatenate([a[0], b[0]])
    order = np.argsort(codes, kind="stable")
    codes, weights = codes[order], np.concatenate([a[1], b[1]])[order].astype(float)
    both = np.flatnonzero(codes[1:] == codes[:-1])
    shared = np.minimum(weights[both], weights[both + 1]).sum()
    return float(shared / max(weights.sum() - shared, 1e-12))


def alike(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], least: float) -> bool:
    """Whether two sets are similar by their weights or by their codes alone.

    Many copies of a text make what they share common and so light; the codes alone don't depend on it.
    """
    return similarity(a, b) >= least or similarity((a[0], np.ones(len(a[0]))), (b[0], np.ones(len(b[0])))) >= least


def _verified(pairs: DataFrame, texts: DataFrame, shared, least: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole texts are similar."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, _ = shared.value

        def sets(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
            codes, rows, counts, _ = shingles(column)
            weights = counts * idf[(codes % np.uint64(BUCKETS)).astype(np.int64)]
            edges = np.searchsorted(rows, np.arange(len(column) + 1))
            return [(codes[i:j], weights[i:j]) for i, j in zip(edges, edges[1:])]

        for part in (p for batch in batches for p in slices(batch, "x")):
            kept = [alike(x, y, least) for x, y in zip(sets(part["x"]), sets(part["y"]))]
            yield part.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return (pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b").select("a", "b", "x", "y")
            .mapInArrow(verify, "a long, b long"))


def _elements(column: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of each text, a repeated one as several elements: codes, rows, weights, and whether it is the first."""
    codes, rows, counts, _ = shingles(column)
    again = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    weights = np.repeat(idf[(codes % np.uint64(BUCKETS)).astype(np.int64)], counts)
    codes = np.repeat(codes, counts)
    return np.where(again > 0, scrambled(codes + again.astype(np.uint64) * _STEP), codes), np.repeat(rows, counts), weights, again == 0


def all_alike(x: pa.Array, y: pa.Array, idf: np.ndarray, least: float, width: int = 1024) -> np.ndarray:
    """For each text of ``x`` and each of ``y`` what ``alike`` says, from products of the matrices of their shingles."""
    sides = [_elements(column, idf) for column in (x, y)]
    both, shared, held = np.intersect1d(sides[0][0], sides[1][0]), np.zeros((2, len(x), len(y)), np.float32), []
    for codes, rows, weights, first in sides:
        some = np.flatnonzero(np.isin(codes, both))
        some = some[np.argsort(codes[some], kind="stable")]
        held.append((np.searchsorted(both, codes[some]), rows[some], weights[some], first[some]))
    # what one text of each side has adds to one pair, and needs no product
    once = np.all([np.bincount(k, minlength=len(both)) == 1 for k, *_ in held], axis=0)
    (_, i, weights, first), (_, j, _, _) = ([part[once[side[0]]] for part in side] for side in held)
    np.add.at(shared[0], (i, j), weights)
    np.add.at(shared[1], (i, j), first)
    column = np.cumsum(~once) - 1
    held = [(column[side[0]][many], *(part[many] for part in side[1:])) for side in held for many in [~once[side[0]]]]
    for low in range(0, np.count_nonzero(~once), width):
        left, right = (np.zeros((2, n, width), np.float32) for n in (len(x), len(y)))
        for matrix, (k, rows, weights, first) in zip((left, right), held):
            some = slice(*np.searchsorted(k, [low, low + width]))
            matrix[0, rows[some], k[some] - low] = weights[some] if matrix is left else 1
            matrix[1, rows[some], k[some] - low] = first[some]
        shared += left @ right.transpose(0, 2, 1)
    sizes = [[np.bincount(rows, w, n) for w in (weights, first)] for (_, rows, weights, first), n in zip(sides, (len(x), len(y)))]
    return np.any([shared[k] >= (least - 1e-6) * np.maximum(sizes[0][k][:, None] + sizes[1][k] - shared[k], 1e-12) for k in (0, 1)], axis=0)


def _other_links(members: DataFrame, roots: DataFrame, texts: DataFrame, shared, least: float) -> DataFrame:
    """The similar pairs (``a`` < ``b``) of a bucket that are not yet of one class.

    One of such a pair is outside the class of the bucket's first text.
    """
    bucket, costs = Window.partitionBy("band"), F.octet_length("text") + TEXT_COST
    known = (members.where("size > 2").join(roots, "node", "left")
             .select("node", "band", "place", F.coalesce("root", "node").alias("root"))
             .withColumn("outside", F.col("root") != F.max(F.when(F.col("place") == 1, F.col("root"))).over(bucket))
             .withColumn("mixed", F.max("outside").over(bucket)).where("mixed"))
    tile = lambda cost: F.floor(F.sum(cost).over(bucket.orderBy("place")) / TILE_TEXT)
    placed = (known.join(texts.select("node", costs.alias("cost")), "node")
              .select("node", "band", "root", "outside", tile(F.col("cost")).alias("j"),
                      tile(F.when(F.col("outside"), F.col("cost")).otherwise(0)).alias("i"))
              .withColumns({"last_i": F.max("i").over(bucket), "last_j": F.max("j").over(bucket)}))
    picked = placed.where("outside").select("node", "band", "root", F.lit(True).alias("picked"), "i", F.explode(F.sequence(F.lit(0), "last_j")).alias("j"))
    others = placed.select("node", "band", "root", F.lit(False).alias("picked"), F.explode(F.sequence(F.lit(0), "last_i")).alias("i"), "j")

    def compare(table: pa.Table) -> pa.Table:
        mask = table["picked"].combine_chunks()
        x, y = table.filter(mask), table.filter(pa.array(~mask.to_numpy(zero_copy_only=False)))
        found = np.zeros((len(x), len(y)), bool)
        if len(x) and len(y):
            found = all_alike(x["text"].combine_chunks(), y["text"].combine_chunks(), shared.value[0], least)
            found &= x["root"].to_numpy()[:, None] != y["root"].to_numpy()
        i, j = np.nonzero(found)
        a, b = x["node"].to_numpy()[i], y["node"].to_numpy()[j]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return (picked.unionByName(others).join(texts, "node").groupBy("band", "i", "j")
            .applyInArrow(compare, "a long, b long").distinct())


def near_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """For each row its ``doc_id``, ``class_id`` and ``links_used``, the links to different texts that made the class.

    Texts already known to be of one class are not compared again, so there may be more links between them.

    A class is named by its smallest id. Equal texts, but for case and white space, are
    of one class. A text without words is a class of its own.
    """
    spark, path = documents.sparkSession, scratch_dir(documents.sparkSession, "near-duplicates")
    with freed_shuffles(spark):
        shared = spark.sparkContext.broadcast((_frequencies(documents, text), _gamma_table()))
        _sketches(documents, doc_id, text, shared).write.parquet(f"{path}/sketches")
        sketches = spark.read.parquet(f"{path}/sketches")
        nodes = sketches.where("node != 0").groupBy("node").agg(F.any_value("bands").alias("bands"), F.any_value("drawn").alias("drawn"))
        _buckets(nodes).write.parquet(f"{path}/buckets")
        members = spark.read.parquet(f"{path}/buckets")
        asked = members.select("node").distinct()
        nodes.select("node", "drawn").join(asked, "node", "left_semi").write.parquet(f"{path}/drawn")
        drawn = spark.read.parquet(f"{path}/drawn")

        def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (p for batch in batches for p in slices(batch, text)):
                yield pa.RecordBatch.from_arrays([pa.array(word_hashes(part[text])[3].view(np.int64)), part[text]], ["node", "text"])

        # Texts outgrow any broadcast, so they are joined in the same way at every size.
        (documents.select(text).mapInArrow(name, "node long, text string").join(asked.hint("merge"), "node", "left_semi")
         .groupBy("node").agg(F.any_value("text").alias("text")).write.parquet(f"{path}/texts"))
        texts = spark.read.parquet(f"{path}/texts")
        _plausible(_first_pairs(members), drawn).write.parquet(f"{path}/candidates")
        _verified(spark.read.parquet(f"{path}/candidates"), texts, shared, least).write.parquet(f"{path}/links/0")
        first = components(spark.read.parquet(f"{path}/links/0"), f"{path}/components/0")
        _other_links(members, first, texts, shared, least).write.parquet(f"{path}/links/1")
        links = spark.read.parquet(f"{path}/links/0", f"{path}/links/1")
        roots = components(links, f"{path}/components/1")
    counted = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links_used"))
    placed = (sketches.select("doc_id", "node").join(roots, "node", "left").join(counted, "node", "left")
              .select("doc_id", F.coalesce("root", "node").alias("root"), F.coalesce("links_used", F.lit(0)).cast("long").alias("links_used")))
    named = placed.where("root != 0").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return placed.join(named, "root", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "links_used")


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near duplicates that each document is in."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
