"""Tell good text from junk by its perplexity under a model of trusted text.

The model is an interpolated n-gram model over bytes with modified Kneser-Ney
discounts. Written in logarithms, a text's probability is a sum over the n-grams in
it: each adds how much it changes what shorter n-grams predict, and the weight that it
leaves to them as a context. So scoring is a join of a text's n-grams with a table of
weights, shard by shard, whose results add up. A document is rejected if its
perplexity exceeds a high quantile of that of the trusted documents in its language.
Where these are few, the threshold is wider; where there are none, nothing is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.llm.batches import Lookup, extend, slices
from cartlens.session import scratch_dir

ORDER = 5
#: Trusted documents, whole, that the model is fitted on.
SAMPLE = 4000
#: Rows of the weight table that are shared at a time.
SHARD_ROWS = 2_000_000
#: Share of the trusted documents of a language that its threshold lets pass.
QUANTILE = 0.995
#: Ends a text and, repeated, comes before it. Not a byte of UTF-8.
END = 255


def grams(texts: list[str | None], order: int = ORDER) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each length, the n-grams that end at each byte, with their length in the highest byte.

    Also where each text starts, and the place of its end mark.
    """
    raw = [(t or "").encode() for t in texts]
    gap = bytes([END]) * order
    data = np.frombuffer(gap + gap.join(raw) + gap, np.uint8)
    ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)) + order) - order
    n, code, found = len(data) - order, np.zeros(len(data) - order, np.uint64), []
    for k in range(order):
        code = code | (data[order - k:order - k + n].astype(np.uint64) << np.uint64(8 * k))
        found.append(code | np.uint64((k + 1) << 56))
    return found, ends - np.fromiter(map(len, raw), np.int64, len(raw)), ends


def count_grams(documents: DataFrame, text: str = "text", order: int = ORDER) -> DataFrame:
    """How often each n-gram of the longest kind occurs (``key``, ``n``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, text)):
            found, starts, ends = grams(part[text].to_pylist(), order)
            inside = np.zeros(len(found[-1]) + 1, np.int64)
            np.add.at(inside, starts, 1)
            np.add.at(inside, ends + 1, -1)
            keys, n = np.unique(found[-1][np.cumsum(inside[:-1]) > 0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "n": n})

    return (documents.select(text).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken from counts of one, two, and three or more."""
    n = np.array([np.count_nonzero(counts == k) for k in range(1, 5)], float)
    if not n.all():
        return np.array([0.5, 0.75, 0.9])
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)], 0.05, [0.95, 1.9, 2.85])


def weights(keys: np.ndarray, counts: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, np.ndarray, float, float]:
    """What n-grams of any length add to a text's log probability.

    ``keys`` are the n-grams of the longest kind. Shorter ones count by how many
    different bytes come before them. Also returns what each byte adds in any case,
    and what each text does.
    """
    low = lambda codes, k: codes & np.uint64((1 << (8 * k)) - 1)
    found, n = {order: low(keys, 7)}, {order: counts.astype(float)}
    for k in range(order - 1, 0, -1):
        found[k], n[k] = np.unique(low(found[k + 1], k), return_counts=True)
    shorter, out, each, text = np.full(len(found[1]), -np.log(256)), {}, -np.log(256), 0.0
    for k in range(1, order + 1):
        context, at = np.unique(found[k] >> np.uint64(8), return_inverse=True)
        cut = np.append(0, _discounts(n[k]))[np.minimum(n[k], 3).astype(int)]
        total = np.bincount(at, n[k])
        spare = np.log(np.bincount(at, cut) / total)
        log = np.logaddexp(np.log((n[k] - cut) / total[at]), spare[at] + shorter)
        out[k] = log - spare[at] - shorter  # in place of what the context leaves to the shorter n-gram
        if k == 1:
            each += spare[0]
        else:  # the n-gram that is this context brings what it leaves
            opening = context == low(np.uint64((1 << 64) - 1), k - 1)
            text += spare[opening].sum()
            out[k - 1][np.searchsorted(found[k - 1], context[~opening])] += spare[~opening]
        if k < order:
            shorter = log[np.searchsorted(found[k], low(found[k + 1], k))]
    lengths = range(1, order + 1)
    return (np.concatenate([found[k] | np.uint64(k << 56) for k in lengths]), np.concatenate([out[k] for k in lengths]),
            float(each), float(text))


def fit(trusted: DataFrame, text: str = "text", order: int = ORDER) -> tuple[np.ndarray, np.ndarray, float, float]:
    """The table of weights of a bounded set of trusted documents."""
    table = count_grams(trusted, text, order).orderBy("key").toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    return weights(keys, table["n"].to_numpy(), order) if len(keys) else (keys, np.empty(0), float(-np.log(256)), 0.0)


def add_perplexity(documents: DataFrame, model: tuple[np.ndarray, np.ndarray, float, float], text: str = "text",
                   order: int = ORDER, shard_rows: int = SHARD_ROWS, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``perplexity``, by byte, of each whole text; a null text is empty, and has that of its end."""
    keys, values, each, start = model
    context = documents.sparkSession.sparkContext
    shards = [context.broadcast({"keys": keys[k:k + shard_rows], "values": values[k:k + shard_rows].astype(np.float32)})
              for k in range(0, len(keys), shard_rows)]

    def work(part: pa.RecordBatch) -> dict[str, pa.Array]:
        found, starts, ends = grams(part[text].to_pylist(), order)
        edges, total = np.stack([starts, ends + 1], 1).ravel(), start + each * (ends - starts + 1)
        for shard in shards:
            held = shard.value
            table = held.get("table") or held.setdefault("table", Lookup(held["keys"], held["values"]))
            for codes in found:
                total = total + np.add.reduceat(np.append(table.get(codes), np.float32(0)), edges, dtype=float)[::2]
        return {"perplexity": pa.array(np.exp(-total / (ends - starts + 1)))}

    return extend(documents, work, T.StructType([T.StructField("perplexity", T.DoubleType())]), text, drop)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Documents that every label calls good and none toxic."""
    return (labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("q"), F.max("toxic").alias("t"))
            .where("q = 1 and coalesce(t, 0) = 0").select("doc_id"))


def _student(quantile: float, free: int) -> float:
    """The quantile of Student's t distribution with so many degrees of freedom."""
    angle = np.linspace(0, np.pi / 2, 20_001)
    density = np.cos((angle[1:] + angle[:-1]) / 2) ** (free - 1)
    below = np.append(0, np.cumsum(density)) / density.sum()
    return float(np.sqrt(free) * np.tan(np.interp(2 * quantile - 1, below, angle)))


def _limit(quantile: float) -> Column:
    """The highest perplexity that passes, from those of a group of trusted documents; null for fewer than two.

    A group too small to have such a quantile has the limit that one more document of
    a log-normal distribution stays below with this probability.
    """
    enough = round(1 / max(1 - quantile, 0.001))
    n, log = F.count("perplexity"), F.log("perplexity")
    factors = F.array(*(F.lit(_student(quantile, k - 1) * (1 + 1 / k) ** 0.5 if k > 1 else None).cast("double") for k in range(enough)))
    own = F.percentile_approx("perplexity", quantile, 10_000)
    wide = F.exp(F.avg(log) + F.get(factors, n.cast("int")) * F.stddev(log))
    return F.when(n >= enough, own).when(n > 1, F.greatest(own, wide))


def judge(documents: DataFrame, labels: DataFrame, quantile: float = QUANTILE, sample: int = SAMPLE,
          drop: tuple[str, ...] = ()) -> DataFrame:
    """Documents (``doc_id``, ``text``, ``lang``) with ``perplexity``, ``threshold`` and ``accepted``.

    Columns of these names are replaced. The model is fitted on up to ``sample``
    documents of one half of the trusted ones. The threshold of a language is the
    quantile over all other trusted documents, and wider if they are few. The model says
    nothing about a language with fewer than two, so its documents are all accepted.
    Documents of no stated language have the threshold of all languages together.
    """
    spark, path = documents.sparkSession, scratch_dir(documents.sparkSession, "quality")
    trusted = trusted_ids(labels)
    half = trusted.where(F.xxhash64("doc_id") % 2 == 0)
    half.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).write.parquet(f"{path}/sample")
    chosen = F.broadcast(spark.read.parquet(f"{path}/sample"))  # at most ``sample`` ids
    model = fit(documents.select("doc_id", "text").join(chosen, "doc_id", "left_semi"))
    add_perplexity(documents.drop("threshold", "accepted"), model, drop=drop).write.parquet(f"{path}/scored")
    scored = spark.read.parquet(f"{path}/scored")
    measured = (scored.select("doc_id", "lang", "perplexity").join(trusted, "doc_id", "left_semi")
                .join(chosen, "doc_id", "left_anti"))
    limit = _limit(quantile)
    limits = measured.where("lang is not null").groupBy("lang").agg(limit.alias("_own"))
    overall = measured.agg(limit).first()[0]
    threshold = F.coalesce("_own", F.when(F.col("lang").isNull(), F.lit(overall).cast("double")), F.lit(float("inf")))
    return (scored.join(F.broadcast(limits), "lang", "left")
            .select(*scored.columns, threshold.alias("threshold"), (F.col("perplexity") <= threshold).alias("accepted")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The perplexity of each document and whether it passes as text of its language."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    judged = judge(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"), drop=("text",))
    return judged.select("doc_id", "lang", "perplexity", "threshold", "accepted")
