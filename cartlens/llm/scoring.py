"""Score texts by context-tree weighting over bytes.

Each byte is eight binary choices. For every choice, a context tree over the bytes
before it mixes Krichevsky-Trofimov estimates of all depths, each node weighing its
own estimate against those of its longer contexts. The counts come from the training
documents and then stay fixed, so the probability of a byte after its context is one
number, which is worked out once for each that occurs.

Documents are stored in compressed blocks. Each block lists its distinct contexts and
words once. The lists are dealt by ranges into buckets, where those of all blocks meet
and are counted, and the answers go back to the blocks. So no table of counts has to
fit into one task, however large the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.batches import Lookup, SpanHashes, lower_ascii, share, words
from cartlens.llm.blocks import BLOCK_BYTES, END, blocks, rows_of, runs
from cartlens.llm.storage import freed_shuffles, opened_array, squeezed_array
from cartlens.session import scratch_dir

#: Bytes of context.
DEPTH = 6
#: Text of which the contexts and words make one bucket's share, over all blocks.
BUCKET_TEXT = 24 << 20
#: Ranges of keys in which the lists of a block are merged, one after the other.
RANGES = 8
#: Text of a block that is handled at a time.
RUN_BYTES = 1 << 20

_LOWER = lower_ascii().tobytes()
_TOKEN = np.ones(256, bool)
_TOKEN[[32, *range(9, 14), END]] = False
_END_KEY = np.uint64((1 << 64) - 1)


def _contexts(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte and end: its context, nearest byte first, then itself, as one number.

    Also where each text starts, and where it ends (the place of its end).
    """
    gap = bytes([END]) * depth
    data = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes + depth) - depth
    n = len(data) - depth
    codes = np.zeros(n, np.uint64)
    for back in range(1, depth + 1):
        codes = (codes << np.uint64(8)) | data[depth - back:depth - back + n]
    return (codes << np.uint64(8)) | data[depth:], ends - sizes, ends


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, which have the highest bit set, and the text that each is in."""
    joined = np.frombuffer(bytes([END]).join([*texts, b""]), np.uint8)
    offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)])
    starts, ends, rows = words(joined, offsets, _TOKEN)
    return SpanHashes(joined).of(starts, ends) | np.uint64(1 << 63), rows


def _counted(keys: np.ndarray, train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and how often each occurs in training rows."""
    order = np.sort((keys << np.uint64(1)) | train) if len(keys) and not keys[0] >> np.uint64(63) else None
    if order is not None:  # the keys leave room for the mark
        first = np.flatnonzero(np.concatenate([[True], order[1:] >> np.uint64(1) != order[:-1] >> np.uint64(1)]))
        return order[first] >> np.uint64(1), np.add.reduceat((order & np.uint64(1)).astype(np.int32), first, dtype=np.int32)
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, train, len(found)).astype(np.int32)


def _merged(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(np.concatenate([k for k, _ in pairs]), return_inverse=True)
    return found, np.bincount(at, np.concatenate([n for _, n in pairs]), len(found)).astype(np.int64)


def _by_range(pairs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The merged lists, in ranges of keys. Each list is in rising order; the first one tells where to part them.

    Contexts and words never share a range. The first list may hold both.
    """
    known = pairs[0][0]
    inner = [known[len(known) * k // RANGES] for k in range(1, RANGES)] if len(known) else []
    edges = np.unique(np.array([*inner, 1 << 63], np.uint64))
    at = [np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]]) for keys, _ in pairs]
    for k in range(len(edges) + 1):
        yield _merged([(keys[a[k]:a[k + 1]], n[a[k]:a[k + 1]]) for (keys, n), a in zip(pairs, at)])


def _gathered(lists: Iterator[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The lists, merged every now and then, so that they take little more memory than their distinct keys."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for pair in lists:
        held.append(pair)
        if len(held) > 12:
            keys, n = zip(*_by_range(held))
            held = [(np.concatenate(keys), np.concatenate(n).astype(np.int32))]
    return held


def _keys_of(stored: bytes) -> np.ndarray:
    """Keys in rising order, of which the differences are stored."""
    return np.cumsum(opened_array(stored, np.uint64))


def _occurring(row: dict, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run of a block's texts its distinct contexts, and then its words, with how often training texts have them."""
    train = np.array(row["marks"], bool)
    for first, texts in runs(row["texts"], RUN_BYTES):
        learnt = train[first:first + len(texts)]
        codes, starts, ends = _contexts(texts, depth)
        held = np.ones(len(codes), bool)
        for k in range(1, depth):
            held[ends[:-1] + k] = False
        held[ends[-1] + 1:] = False
        yield _counted(codes[held], np.repeat(learnt, ends - starts + 1))
        hashes, rows = _tokens(texts)
        yield _counted(hashes, learnt[rows])
    yield np.array([_END_KEY]), np.array([train.sum()])


def bucket_edges(packed: DataFrame, depth: int, buckets: int) -> np.ndarray:
    """Keys that part contexts and words into so many buckets of about equal size, by a sample of at most some 100 blocks."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            of = _occurring(row, depth)
            yield pa.RecordBatch.from_pydict({"key": np.concatenate([next(of)[0][::100], next(of)[0][::100]]).view(np.int64)})

    some = packed.where(F.col("block") % F.lit(1 + buckets // 50) == 0)  # blocks have random numbers
    keys = np.sort(some.mapInArrow(sample, "key long").toArrow()["key"].to_numpy().view(np.uint64))
    return np.unique(keys[np.arange(1, buckets) * len(keys) // buckets]) if len(keys) else keys


def occurrences(packed: DataFrame, depth: int, edges: np.ndarray) -> DataFrame:
    """For each block, range of keys and bucket: the distinct contexts and words there, and how often training texts have them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            for keys, n in _by_range(_gathered(_occurring(row, depth))):
                found, first = np.unique(np.searchsorted(edges, keys, "right"), return_index=True)
                parts = [slice(*ends) for ends in zip(first, np.append(first[1:], len(keys)))]
                yield pa.RecordBatch.from_pydict({
                    "bucket": found, "block": np.full(len(found), row["block"]),
                    "keys": pa.array([squeezed_array(np.diff(keys[at], prepend=np.uint64(0))) for at in parts], pa.binary()),
                    "n": pa.array([squeezed_array(n[at]) for at in parts], pa.binary())})

    return packed.mapInArrow(count, "bucket long, block long, keys binary, n binary")


def _bucket_totals(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of a bucket and how often each occurs in all training texts."""
    return _merged([(_keys_of(k.as_py()), opened_array(n.as_py(), np.int64))
                    for k, n in zip(table["keys"], table["n"])])


def totals(lists: DataFrame) -> DataFrame:
    """How often training texts have each context (``key``, ``total``), and two sums over words for each bucket.

    Rows with key -1 have the number of words, those with -2 that of different ones.
    """
    def add(table: pa.Table) -> pa.Table:
        keys, n = _bucket_totals(table)
        at = int(np.searchsorted(keys, np.uint64(1 << 63)))
        return pa.table({"key": np.append(keys[:at].view(np.int64), [-1, -2]),
                         "total": np.append(n[:at], [n[at:].sum(), np.count_nonzero(n[at:])])})

    return lists.groupBy("bucket").applyInArrow(add, "key long, total long")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Of positive numbers, by Stirling's series from eight further on."""
    low = np.log(x)
    for k in range(1, 8):
        low = low + np.log(x + k)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - low


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a row of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class Level:
    """The nodes of one depth: a context and the higher bits of the byte after it.

    ``deeper`` is the sum of the log probabilities that the nodes below give; None at the deepest level.
    """

    def __init__(self, ids: np.ndarray, zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray | None):
        self.ids, self.zeros, self.ones = ids, zeros, ones
        own = estimate(zeros, ones)
        self.log = own if deeper is None else np.logaddexp(own, deeper) - np.log(2)
        self.own_share = np.exp(own - np.log(2) - self.log) if deeper is not None else np.ones(len(ids))

    def above(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, counts and log probabilities of these nodes, summed for the nodes one byte of context above."""
        up, at = np.unique((self.ids >> np.uint64(16) << np.uint64(8)) | (self.ids & np.uint64(255)), return_inverse=True)
        return up, *(np.bincount(at, x, len(up)) for x in (self.zeros, self.ones, self.log))


def levels(keys: np.ndarray, counts: np.ndarray, depth: int, top: int) -> dict[int, Level]:
    """The nodes from ``depth`` up to ``top`` bytes of context, by depth."""
    seen = counts > 0
    keys, counts = keys[seen], counts[seen]
    symbol, context = keys & np.uint64(255), keys >> np.uint64(8) << np.uint64(8)
    ids = np.concatenate([context | np.uint64(1 << k) | (symbol >> np.uint64(8 - k)) for k in range(8)])
    ones = np.concatenate([(symbol >> np.uint64(7 - k)) & np.uint64(1) for k in range(8)]) * np.tile(counts, 8)
    found, at = np.unique(ids, return_inverse=True)
    total, ones = np.bincount(at, np.tile(counts, 8), len(found)), np.bincount(at, ones, len(found))
    out = {depth: Level(found, total - ones, ones, None)}
    for d in range(depth - 1, top - 1, -1):
        out[d] = Level(*out[d + 1].above())
    return out


def log_probabilities(keys: np.ndarray, tree: dict[int, Level], depth: int) -> np.ndarray:
    """Log10 of the probability of each key's byte after its context.

    Estimates are mixed from the longest context seen in training; without any, each bit is even.
    """
    total, symbol = np.zeros(len(keys)), keys & np.uint64(255)
    for k in range(8):
        node, one = np.uint64(1 << k) | (symbol >> np.uint64(8 - k)), ((symbol >> np.uint64(7 - k)) & np.uint64(1)) == 1
        mixed = np.full(len(keys), np.nan)
        for d in range(depth, -1, -1):
            level = tree[d]
            if not len(level.ids):
                continue
            ids = (keys >> np.uint64(8 + 8 * (depth - d)) << np.uint64(8)) | node
            at = np.minimum(np.searchsorted(level.ids, ids), len(level.ids) - 1)
            zeros, ones, own = level.zeros[at], level.ones[at], level.own_share[at]
            here = (np.where(one, ones, zeros) + 0.5) / (zeros + ones + 1)
            mixed = np.where(level.ids[at] == ids, np.where(np.isnan(mixed), here, own * here + (1 - own) * mixed), mixed)
        total += np.log10(np.where(np.isnan(mixed), 0.5, mixed))
    return total


def _tree_values(grams: DataFrame, depth: int, parts: int, edges: np.ndarray) -> DataFrame:
    """The log10 probability of each key and its bucket, from how often each occurs (``key``, ``total``).

    Contexts are grouped by their two nearest bytes. What lies above, at most 256
    contexts of one byte and the empty one, is combined on the driver and shared.
    """
    spark = grams.sparkSession
    near = F.pmod(F.hash(F.shiftright("key", 8 * (depth - 1))), F.lit(parts)).alias("part")
    arrays = lambda table: (table["key"].to_numpy().view(np.uint64), table["total"].to_numpy())

    def sums(table: pa.Table) -> pa.Table:
        ids, zeros, ones, log = levels(*arrays(table), depth, 2)[2].above()
        return pa.table({"id": ids.view(np.int64), "zeros": zeros, "ones": ones, "log": log})

    grouped = grams.select("key", "total", near).groupBy("part")
    upper = (grouped.applyInArrow(sums, "id long, zeros double, ones double, log double").groupBy("id")
             .agg(F.sum("zeros"), F.sum("ones"), F.sum("log")).orderBy("id").toArrow())
    one = Level(upper[0].to_numpy().view(np.uint64), *(upper[k].to_numpy() for k in (1, 2, 3)))
    none = Level(*one.above())
    held = [(x.ids, x.zeros, x.ones, x.own_share) for x in (none, one)]
    shared = spark.sparkContext.broadcast(held)

    def values(table: pa.Table) -> pa.Table:
        keys, counts = arrays(table)
        tree = levels(keys, counts, depth, 2)
        for d, (ids, zeros, ones, own_share) in enumerate(shared.value):
            tree[d] = Level(ids, zeros, ones, np.zeros(len(ids)))
            tree[d].own_share = own_share
        return pa.table({"bucket": np.searchsorted(edges, keys, "right"), "key": table["key"], "value": log_probabilities(keys, tree, depth)})

    return grouped.applyInArrow(values, "bucket long, key long, value double")


def answers(lists: DataFrame, values: DataFrame) -> DataFrame:
    """Each block's lists with the value of each key: a context's log10 probability, a word's total."""
    def answer(left: pa.Table, right: pa.Table) -> pa.Table:
        keys, n = _bucket_totals(left)
        value = n.astype(float)
        value[np.searchsorted(keys, right["key"].to_numpy().view(np.uint64))] = right["value"].to_numpy().astype(np.float32)
        return pa.table({"block": left["block"], "keys": left["keys"], "values": pa.array(
            [squeezed_array(value[np.searchsorted(keys, _keys_of(k.as_py()))]) for k in left["keys"]], pa.binary())})

    return lists.groupBy("bucket").cogroup(values.groupBy("bucket")).applyInArrow(answer, "block long, keys binary, values binary")


def score_texts(documents: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text", depth: int = DEPTH,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every whole text, in lower case, by a model of those for which ``train`` holds.

    Returns, for each row, ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (log10 probability by single words), ``score`` (log10 probability
    by context-tree weighting) and ``bits_per_byte``, its code length. A null text is
    empty and has its end alone. Without training texts each bit is even. Words are
    told apart by 63-bit hashes.
    """
    spark, path = documents.sparkSession, scratch_dir(documents.sparkSession, "scores")
    with freed_shuffles(spark):
        blocks(documents, doc_id, text, train, block_bytes, _LOWER).write.parquet(f"{path}/blocks")
        packed = spark.read.parquet(f"{path}/blocks")
        edges = bucket_edges(packed, depth, 1 + packed.count() * block_bytes // BUCKET_TEXT)
        occurrences(packed, depth, edges).write.parquet(f"{path}/lists")
        lists = spark.read.parquet(f"{path}/lists")
        totals(lists).write.parquet(f"{path}/totals")
        counted = spark.read.parquet(f"{path}/totals")
        n, distinct, grams = counted.agg(F.sum(F.when(F.col("key") == -1, F.col("total"))),
                                         F.sum(F.when(F.col("key") == -2, F.col("total"))), F.count_if(F.col("key") >= 0)).first()
        values = _tree_values(counted.where("key >= 0"), depth, 1 + (grams or 0) // 100_000, edges)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        keys = np.concatenate([_keys_of(k.as_py()) for k in right["keys"]])
        value = np.concatenate([opened_array(v.as_py(), float) for v in right["values"]])
        tree, known = (Lookup(keys[side], value[side]) for side in (keys < np.uint64(1 << 63), keys >= np.uint64(1 << 63)))
        del keys, value
        size = len(row["ids"])
        out = np.zeros((5, size))
        ends_met = known.get(np.array([_END_KEY]))[0]
        for first, texts in runs(row["texts"], RUN_BYTES):
            here, m = slice(first, first + len(texts)), len(texts)
            codes, starts, ends = _contexts(texts, depth)
            summed = np.add.reduceat(np.append(tree.get(codes), 0.0), np.stack([starts, ends + 1], 1).ravel())[::2]
            hashes, rows = _tokens(texts)
            met = known.get(hashes)
            out[:, here] = (np.bincount(rows, minlength=m) + 1, np.bincount(rows, met > 0, m) + (ends_met > 0),
                            np.bincount(rows, np.log10(met + 0.5), m) + np.log10(ends_met + 0.5), summed, ends - starts + 1)
        return pa.table({"doc_id": pa.array(row["ids"], pa.int64()), "n_tokens": out[0].astype(np.int64),
                         "n_known": out[1].astype(np.int64), "base": out[2], "score": out[3], "n_bytes": out[4]})

    scored = packed.groupBy("block").cogroup(answers(lists, values).groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, base double, score double, n_bytes double")
    each = float(np.log10((n or 0) + 0.5 * ((distinct or 0) + 1)))
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(n or 0).cast("long").alias("train_tokens"),
                         (F.col("base") - F.col("n_tokens") * F.lit(each)).alias("base_score"), "score",
                         (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"))


def corpus_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How probable each document is by a model learnt from four fifths of them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = score_texts(documents, share("doc_id", 5) != 1)
    held_out = F.coalesce(share("doc_id", 5) == 1, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
