"""Tell the language of texts by a sparse linear model over character n-grams.

A text is the TF-IDF of its n-grams of one to three characters, hashed into a fixed
number of features. Document frequencies are counted over all labelled documents. A
multinomial logistic regression is trained on a bounded sample of them with the
follow-the-regularised-leader rule, whose elastic-net penalty keeps most weights at
zero. Its scores are then divided by a temperature fitted on documents left out of
training, so that they can be read as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.llm.batches import extend, share, slices

FEATURES = 1 << 16
#: Labelled documents, whole, that the model is fitted on; each fifth of them serves for calibration.
SAMPLE = 4000
#: Documents of a language that serve at least, if there are as many.
LEAST = 50
#: Every text's weights come to this sum.
SCALE = 30.0
UNKNOWN = "und"

_FACTORS = np.array([2654435761, 2246822519, 3266489917], np.uint32)


def ngrams(texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Features of the n-grams of one, two and three characters that start at each place of the joined texts.

    Also returns where each text starts and ends. Two marks follow each text, so no n-gram has letters of two texts.
    """
    lower = [(t or "").lower() for t in texts]
    chars = np.frombuffer(("\0\0".join([*lower, ""])).encode("utf-32-le", "replace"), np.uint32)
    sizes = np.fromiter(map(len, lower), np.int64, len(lower))
    ends = np.cumsum(sizes + 2) - 2
    found, hashed = [], np.zeros(len(chars), np.uint32)
    for n in range(3):
        hashed[:len(chars) - n] += (chars[n:] + np.uint32(1)) * _FACTORS[n]
        mixed = hashed ^ (hashed >> np.uint32(15))
        mixed *= np.uint32(2146121005)
        mixed >>= np.uint32(16)
        found.append(mixed.astype(np.intp))
    return found, ends - sizes, ends


def _sums(values: np.ndarray, found: list[np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per text, the sum of its features' values."""
    edges = np.stack([starts, ends], 1).ravel()
    return np.where(ends > starts, sum(np.add.reduceat(values.take(f), edges, dtype=np.float64)[::2] for f in found), 0.0)


def document_frequencies(documents: DataFrame, text: str = "text") -> np.ndarray:
    """How many of the documents have each feature."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        for part in (p for batch in batches for p in slices(batch, text)):
            found, starts, ends = ngrams(part[text].to_pylist())
            for first in range(0, part.num_rows, 64):
                met = np.zeros(64 * FEATURES, bool)
                here = slice(starts[first], ends[first:first + 64][-1])
                rows = np.repeat(np.arange(len(starts[first:first + 64])) * FEATURES,
                                 np.diff(np.append(starts[first:first + 64], here.stop)))
                for features in found:
                    met[rows + features[here]] = True
                total += np.count_nonzero(met.reshape(64, FEATURES), axis=0)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"feature": some, "n": total[some]})

    out = np.zeros(FEATURES)
    for row in documents.select(text).mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect():
        out[row[0]] = row[1]  # at most FEATURES rows
    return out


@dataclass
class Trained:
    """Names of the languages, and weights by language and feature with the inverse document frequency multiplied in."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _probabilities(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, alpha: float = 0.5,
          beta: float = 0.1, l1: float = 0.02, l2: float = 0.01, passes: int = 3) -> np.ndarray:
    """Weights by feature and class, learnt row by row; the last feature is the bias."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        led = z[at]
        return np.where(np.abs(led) <= l1, 0, (np.sign(led) * l1 - led) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for k in np.tile(np.arange(len(rows)), passes):
        at, x = rows[k]
        now = weights(at)
        error = _probabilities(x @ now)
        error[labels[k]] -= 1
        slope = x[:, None] * error
        step = (np.sqrt(n[at] + slope ** 2) - np.sqrt(n[at])) / alpha
        z[at] += slope - step * now
        n[at] += slope ** 2
    return weights(slice(None))


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores at which the labels are most probable."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    loss = [-np.log(_probabilities(scores / t)[np.arange(len(labels)), labels] + 1e-12).sum() for t in tried]
    return float(tried[int(np.argmin(loss))])


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", order: Column | None = None,
        sample: int = SAMPLE) -> Trained | None:
    """Fit the model to documents with a known language; None if there are none.

    All of them count for document frequencies. The model itself is fitted, in one task,
    to about ``sample`` of them. Each language has its share of these, or ``LEAST``
    documents if that is more, those that come first by the hash of ``order``.
    """
    counts = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}  # a row for each language
    total, languages = sum(counts.values()), sorted(counts)
    if not languages:
        return None
    idf = np.log((1 + total) / (1 + document_frequencies(labelled, text))) + 1

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for part in (p for batch in batches for p in slices(batch, "text")):
            found, starts, ends = ngrams(part["text"].to_pylist())
            for start, end, name in zip(starts, ends, part["lang"].to_pylist()):
                at, times = np.unique(np.concatenate([f[start:end] for f in found]), return_counts=True)
                if len(at):
                    x = times * idf[at]
                    rows.append((np.append(at, FEATURES), np.append(SCALE * x / x.sum(), 1.0)))
                    labels.append(languages.index(name))
        named = np.array(labels, np.int64)
        aside = np.arange(len(rows)) % 5 == 4
        w = train([r for r, a in zip(rows, aside) if not a], named[~aside], len(languages))
        scores = np.array([x @ w[at] for (at, x), a in zip(rows, aside) if a]).reshape(-1, len(languages))
        yield pa.RecordBatch.from_pydict({"weights": [w.astype(np.float32).tobytes()],
                                          "temperature": [temperature(scores, named[aside])]})

    order = order if order is not None else F.xxhash64(text)
    wanted = {name: max(-(-sample * n // total), LEAST) for name, n in counts.items()}
    # somewhat more by the hash, of which the window, over these few, takes the first
    quotas = labelled.sparkSession.createDataFrame([(name, wanted[name], min(1.0, (1.2 * wanted[name] + 50) / n)) for name, n in counts.items()],
                                                   "lang string, wanted long, part double")
    place = F.pmod(F.xxhash64(order), F.lit(1 << 30)).alias("place")
    some = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), place).join(F.broadcast(quotas), "lang").where("place < part * (1 << 30)")
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("place", "text"))
    made = (some.withColumn("nth", nth).where("nth <= wanted").select("text", "lang", "place").coalesce(1)
            .sortWithinPartitions("place", "text").mapInArrow(learn, "weights binary, temperature double").first())
    w = np.frombuffer(made[0], np.float32).reshape(-1, len(languages))
    return Trained(languages, idf.astype(np.float32),
                   np.ascontiguousarray((SCALE * idf[:, None] * w[:-1]).T, np.float32), w[-1], made[1])


def predict(documents: DataFrame, model: Trained | None, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language of each whole text and its probability.

    Columns of these names are replaced. A text that is null or has no letter is
    ``und`` with score 0, as is every text without a model. Of equally likely languages the
    first by name is taken. A text is handled whole, in some 30 times its size of memory.
    """
    fields = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    if model is None:
        return documents.drop(*drop).withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = documents.sparkSession.sparkContext.broadcast(
        (model.languages, model.idf, model.weights, model.bias, model.temperature))

    def work(part: pa.RecordBatch) -> dict[str, pa.Array]:
        languages, idf, weights, bias, divisor = shared.value
        grams = ngrams(part[text].to_pylist())
        total = np.maximum(_sums(idf, *grams), 1e-9)
        scores = np.stack([_sums(w, *grams) / total + b for w, b in zip(weights, bias)], 1)
        likely = _probabilities(scores / divisor)
        best, known = likely.argmax(1), np.array(part["_has_letter"].to_pylist(), bool)
        return {"lang_pred": pa.array([languages[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                "score": pa.array(np.where(known, likely.max(1), 0.0))}

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return extend(documents.withColumn("_has_letter", letters), work, fields, text, (*drop, "_has_letter"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learnt from the labelled three quarters of them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = share("doc_id", 4) == 2
    known = documents.where(~F.coalesce(held_out, F.lit(True)) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    model = fit(known, order=F.xxhash64("doc_id"))
    found = predict(documents.select("doc_id", "text"), model, drop=("text",))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
