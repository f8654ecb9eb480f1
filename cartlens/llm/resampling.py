"""Draw documents that resemble a target text, by importance resampling.

Every run of one to three words falls into one of 10,000 buckets. A bucket's gain says how
much more common it is in the target than in the documents, and a document's weight is the
sum of the gains of its runs. Adding noise to the weights and taking the highest draws
documents in proportion to their importance.

A document's bucket counts are stored as bit planes: plane ``k`` has bit ``k`` of every
count. The gains become planes too, positive and negative ones apart. Bits that are set in
both, counted for each pair of planes and added up by their powers of two, are the weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.batches import lower_ascii, slices
from cartlens.session import scratch_dir

BUCKETS = 10_000
#: Words in the longest run.
LONGEST = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
#: Bytes of a plane: one bit a bucket, in whole words of 64 bits.
PLANE = -(-BUCKETS // 64) * 8
#: Documents whose planes are handled at a time.
BATCH = 256

#: Lower-case letters, digits and all but ASCII stay; the rest separates words.
_WORDS = lower_ascii()
_WORDS[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = 32
_WORDS = _WORDS.tobytes()


def run_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each run of words."""
    words = (text or "").encode().translate(_WORDS).split()
    spaced = [b" " + w for w in words]
    codes = [list(map(crc32, words))]
    for k in range(1, LONGEST):  # a checksum goes on from that of the run without its last word
        codes.append(list(map(crc32, spaced[k:], codes[-1])))
    return len(words), np.fromiter(chain(*codes), np.int64) % BUCKETS


def planes_of(counts: np.ndarray) -> np.ndarray:
    """Bit planes of small whole numbers, the lowest first."""
    bits = (counts >> np.arange(int(counts.max(initial=0)).bit_length())[:, None]) & 1
    packed = np.zeros((len(bits), PLANE), np.uint8)
    packed[:, :-(-counts.size // 8)] = np.packbits(bits.astype(np.uint8), axis=1)
    return packed


def _planes(texts: DataFrame) -> DataFrame:
    """Each document's ``n_words``, ``n_features`` (runs) and ``planes``, joined."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            found = [run_buckets(t.as_py()) for t in part["text"]]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([n for n, _ in found]), pa.array([len(b) for _, b in found]),
                 pa.array([planes_of(np.bincount(b, minlength=BUCKETS)).tobytes() for _, b in found], pa.binary())],
                ["doc_id", "n_words", "n_features", "planes"])

    return texts.mapInArrow(count, "doc_id long, n_words long, n_features long, planes binary")


def _stacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All planes of some documents, with the document and the power of two of each."""
    held = column.to_pylist()
    n = np.array([len(p) // PLANE for p in held], np.int64)
    powers = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.frombuffer(b"".join(held), np.uint8).reshape(-1, PLANE), np.repeat(np.arange(len(held)), n), powers


def _totals(planes: DataFrame) -> np.ndarray:
    """How many runs of all documents fall into each bucket."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                held, _, powers = _stacked(batch.slice(at, BATCH)["planes"])
                for k in range(powers.max(initial=-1) + 1):
                    total += np.unpackbits(held[powers == k], axis=1, count=BUCKETS).sum(0, np.int64) << k
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": some, "n": total[some]})

    found = planes.select("planes").mapInArrow(add, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.int64)  # the grouping has at most one row a bucket
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the log of how much more common it is in the target, rounded down."""
    s, t = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(source.tolist(), target.tolist())], np.int64)


def weights(column: pa.Array, gain_planes: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """The sum of gains of each document, from its planes and the gains', each of these with what its bits are worth."""
    held, rows, powers = _stacked(column)
    held = held.view(np.uint64)
    total = np.zeros(len(held), np.int64)
    for worth, plane in gain_planes:
        total += worth * np.bitwise_count(held & plane).sum(1, np.int64)
    out = np.zeros(len(column), np.int64)
    np.add.at(out, rows, total * (1 << powers))
    return out


def signed_planes(gain: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The bit planes of the positive and of the negative numbers, with what a bit of each is worth."""
    return [(sign * (1 << k), plane.view(np.uint64))
            for sign in (1, -1) for k, plane in enumerate(planes_of(np.maximum(sign * gain, 0)))]


def _noise(doc_id: Column) -> Column:
    """1000 times a draw from the standard Gumbel distribution, rounded down; the same for the same id."""
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(documents: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Draw the given percentage of the documents with at least 20 words, as if from the target's texts.

    Returns, for each row, ``doc_id``, ``n_features`` (runs of words), ``weight``,
    ``score`` (weight and noise) and ``rank``: 1, 2, 3, ... for the drawn ones by falling
    score, ties by ``doc_id`` (null ones first), null for the others. A null text has no
    words and weighs nothing. ``target`` has a column named as ``text``; without any rows
    there, all gains are those of an even target. Other columns are left out.
    """
    spark, path = documents.sparkSession, scratch_dir(documents.sparkSession, "resampling")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    planes = stored(_planes(documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))), "planes")
    wanted = _planes(target.select(F.lit(0).cast("long").alias("doc_id"), F.col(text).alias("text")))
    gain_planes = signed_planes(gains(_totals(planes), _totals(wanted)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, BATCH) for b in batches for at in range(0, b.num_rows, BATCH)):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_words"], batch["n_features"], pa.array(weights(batch["planes"], gain_planes))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    scored = stored(planes.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
                    .select("doc_id", "n_features", "weight", (F.col("weight") + _noise(F.col("doc_id"))).alias("score"),
                            (F.col("n_words") >= LEAST_WORDS).alias("able")), "scored")
    return _ranked(scored, f"{path}/sorted", percent)


def _ranked(scored: DataFrame, path: str, percent: int) -> DataFrame:
    """The rows with the ``rank`` of the highest scores. Sorted files are numbered in order, so no task sees all rows."""
    spark = scored.sparkSession
    numbered = scored.orderBy(F.desc("able"), F.desc("score"), "doc_id").withColumn("place", F.monotonically_increasing_id())
    numbered.write.parquet(path)
    rows = spark.read.parquet(path).withColumn("file", F.shiftright("place", 33))
    sizes = rows.groupBy("file").agg(F.count(F.lit(1)).alias("n"), F.count_if("able").alias("able")).orderBy("file").toArrow()
    n = sizes["n"].to_numpy()
    starts = spark.createDataFrame(pa.table({"file": sizes["file"], "before": np.cumsum(n) - n}))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    drawn = percent * int(sizes["able"].to_numpy().sum()) // 100
    return rows.join(F.broadcast(starts), "file").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def benchmark_like(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a twentieth of the documents, those that read most like the benchmark before others."""
    documents, target = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(documents.select("doc_id", "text"), target.select("text"))
