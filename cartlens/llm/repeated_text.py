"""Remove passages that occur more than once in a corpus.

A window of ``width`` bytes is repeated if the same bytes start anywhere else. Each
window is put under an anchor: the string of half its width inside it with the
smallest hash. Equal windows have equal anchors, so a window whose anchor occurs once
is done with. Of those left, most stand in a longer span, all windows of one anchor,
that occurs again as a whole. The rest are decided by suffix arrays of the texts under
the same anchors, where equal windows are neighbours. Where very many different texts
share an anchor, as around a common passage, they are first put under longer anchors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.batches import SpanHashes, slices
from cartlens.llm.blocks import END, blocks, rows_of, runs
from cartlens.llm.storage import opened
from cartlens.llm.suffixes import suffix_array
from cartlens.session import scratch_dir

WIDTH = 200
#: Different spans under one anchor beyond which they are divided by longer anchors.
CROWD = 500
#: Text of one block, several copies of which a task holds at a time.
BLOCK_BYTES = 8 << 20
#: Text of one suffix array.
ARRAY_BYTES = 1 << 18

_END = bytes([END])
#: Hashes are compared in full bits but for these, which hold a place.
_PLACE = np.uint64((1 << 28) - 1)
COVERED = "block long, at long, length long"


def _lowest(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of each ``n`` neighbouring values."""
    held = 1
    while 2 * held <= n:
        values, held = np.minimum(values[:-held], values[held:]), 2 * held
    return np.minimum(values[:len(values) - (n - held)], values[n - held:])


def spans(texts: list[bytes], width: int = WIDTH, inner: int | None = None) -> dict[str, np.ndarray]:
    """The spans of neighbouring windows that have one anchor, of ``inner`` bytes or half the width.

    ``anchor`` and ``span`` are hashes of the anchor and of all bytes of the windows,
    ``at`` is the first window's place in the joined texts and ``windows`` their
    number. ``seen`` is 2 if the anchor moves within the span, as in repetitive text.
    """
    data = np.frombuffer(bytes([END]).join(texts), np.uint8)
    none = np.empty(0, np.int64)
    if len(data) < width:
        return {"anchor": none, "span": none, "seen": none, "at": none, "windows": none}
    hashes, inner = SpanHashes(data), inner or width // 2
    strings = hashes.windows(inner)
    low = _lowest((strings & ~_PLACE) | np.arange(len(strings), dtype=np.uint64), width - inner + 1)
    place = (low & _PLACE).astype(np.int64)
    anchor = strings[place]
    gaps = np.concatenate([[0], np.cumsum(data == END)])
    inside = gaps[width:] == gaps[:-width]
    starts, ends = inside.copy(), inside.copy()
    other = anchor[1:] != anchor[:-1]
    starts[1:] &= ~inside[:-1] | other
    ends[:-1] &= ~inside[1:] | other
    at, last = np.flatnonzero(starts), np.flatnonzero(ends)
    moves = np.concatenate([[0], np.cumsum(place[1:] != place[:-1])])
    return {"anchor": anchor[at].view(np.int64), "span": hashes.of(at, last + width).view(np.int64),
            "seen": 1 + (moves[last] > moves[at]), "at": at, "windows": last - at + 1}


def _spans_of_blocks(packed: DataFrame, width: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            base = 0
            for _, texts in runs(row["texts"], 1 << 20):
                found = spans(texts, width)
                yield pa.RecordBatch.from_pydict(found | {"at": found["at"] + base, "block": np.full(len(found["at"]), row["block"])})
                base += sum(map(len, texts)) + len(texts)

    return packed.mapInArrow(find, "anchor long, span long, seen long, at long, windows long, block long")


def _spans_of_texts(texts: DataFrame, width: int, inner: int) -> DataFrame:
    """The spans in texts of a block that begin at ``at``, with their own texts."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text", 1 << 20)):
            held = part["text"].to_pylist()
            found = spans(held, width, inner)
            first = np.cumsum([0, *(len(text) + 1 for text in held)])
            row = np.searchsorted(first, found["at"], "right") - 1
            at = found["at"] - first[row]
            own = [held[r][a:a + n + width - 1] for r, a, n in zip(row.tolist(), at.tolist(), found["windows"].tolist())]
            yield pa.RecordBatch.from_pydict(found | {"at": part["at"].to_numpy()[row] + at, "block": part["block"].to_numpy()[row],
                                                      "text": pa.array(own, pa.binary())})

    return texts.select("block", "at", "text").mapInArrow(
        find, "anchor long, span long, seen long, at long, windows long, block long, text binary")


def _compared(found: DataFrame, crowd: int) -> DataFrame:
    """The spans whose anchor occurs again, with their number of ``copies``.

    If a span has no copy, its windows may still occur in others under its anchor. Then
    one of each different span is ``picked``. They are ``crowded`` if there are more than ``crowd``.
    """
    anchor, span = Window.partitionBy("anchor"), Window.partitionBy("anchor", "span")
    return (found.withColumn("total", F.sum("seen").over(anchor)).where("total > 1")
            .withColumns({"copies": F.count(F.lit(1)).over(span), "nth": F.row_number().over(span.orderBy("block", "at"))})
            .withColumns({"open": F.max(F.col("copies") == 1).over(anchor), "different": F.count_if(F.col("nth") == 1).over(anchor)})
            .withColumns({"picked": F.col("open") & (F.col("nth") == 1), "crowded": F.col("different") > crowd})
            .drop("span", "seen", "total", "nth", "open", "different"))


def repeated_windows(texts: list[bytes], windows: list[int], width: int = WIDTH) -> list[np.ndarray]:
    """For each text, which of its first so many windows occur again in any of the texts."""
    joined = bytes([END]).join(texts)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.cumsum(sizes + 1) - sizes - 1
    asked = np.zeros(len(joined) + 1, bool)
    for at, n in zip(first, windows):
        asked[at:at + n] = True
    order = np.array(suffix_array(joined), np.int64)
    order = order[asked[order]]
    view = np.lib.stride_tricks.sliding_window_view(np.frombuffer(joined, np.uint8), width)
    equal = np.concatenate([(view[order[k + 1:k + 50_001]] == view[order[k:k + 50_000]][:len(order) - k - 1]).all(1)
                            for k in range(0, max(1, len(order) - 1), 50_000)])
    again = np.zeros(len(joined) + 1, bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    return [again[at:at + n] for at, n in zip(first, windows)]


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _joined(at: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of what the ranges cover, in order; ranges that touch are one."""
    order = np.argsort(at)
    starts, ends = at[order], np.maximum.accumulate((at + length)[order])
    first = np.concatenate([[True], starts[1:] > ends[:-1]]) if len(at) else np.empty(0, bool)
    return starts[first], ends[np.roll(first, -1)]


def _undecided_texts(packed: DataFrame, picked: DataFrame, width: int) -> DataFrame:
    """The picked spans with their texts."""
    def read(left: pa.Table, right: pa.Table) -> pa.Table:
        joined = opened(left["texts"][0].as_py()) if len(left) else b""
        ends = (right["windows"].to_numpy() + right["at"].to_numpy() + width - 1).tolist()
        return right.append_column("text", pa.array([joined[a:b] for a, b in zip(right["at"].to_pylist(), ends)], pa.binary()))

    return packed.select("block", "texts").groupBy("block").cogroup(picked.groupBy("block")).applyInArrow(
        read, "anchor long, block long, at long, windows long, crowded boolean, text binary")


def _decided(texts: DataFrame, width: int, parts: int) -> DataFrame:
    """Ranges of repeated windows in texts that may share some, by suffix arrays of the texts under the same anchors."""
    def decide(table: pa.Table) -> pa.Table:
        rows = table.sort_by("anchor").to_pylist()
        found: list[tuple[int, int, int]] = []
        held: list[dict] = []
        for k, row in enumerate(rows):
            held.append(row)
            done = k == len(rows) - 1 or rows[k + 1]["anchor"] != row["anchor"]
            if done and (k == len(rows) - 1 or sum(len(r["text"]) for r in held) >= ARRAY_BYTES):
                again = repeated_windows([r["text"] for r in held], [r["windows"] for r in held], width)
                for r, flags in zip(held, again):
                    found += [(r["block"], r["at"] + int(a), int(b - a) + width - 1) for a, b in zip(*_ranges(flags))]
                held = []
        return pa.table({name: pa.array([f[k] for f in found], pa.int64()) for k, name in enumerate(("block", "at", "length"))})

    dealt = F.pmod(F.xxhash64("anchor"), F.lit(parts)).alias("part")
    return texts.select("anchor", "block", "at", "windows", "text", dealt).groupBy("part").applyInArrow(decide, COVERED)


def remove_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH,
                   crowd: int = CROWD, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """What is left of each text, as UTF-8 bytes, without bytes in a repeated window.

    Returns, for each row, ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs), ``kept_sha256`` and ``kept``. Windows never reach over two documents. All
    copies of a passage go, the first one too. A null text is empty. Spans are told
    apart by 64-bit hashes.
    """
    spark, path = documents.sparkSession, scratch_dir(documents.sparkSession, "repeats")
    blocks(documents, doc_id, text, F.lit(False), block_bytes).write.parquet(f"{path}/blocks")
    packed = spark.read.parquet(f"{path}/blocks")
    _compared(_spans_of_blocks(packed, width), crowd).write.parquet(f"{path}/spans")
    found = spark.read.parquet(f"{path}/spans")
    texts_of = ["anchor", "block", "at", "windows", "crowded"]
    _undecided_texts(packed, found.where("picked").select(texts_of), width).write.parquet(f"{path}/undecided")
    texts = spark.read.parquet(f"{path}/undecided")
    repeated, undecided, inner = found.where("copies > 1").select("block", "at", "windows"), texts.where("not crowded"), width // 2
    while inner < width and not texts.where("crowded").isEmpty():
        inner = width - (width - inner) // 2
        (_compared(_spans_of_texts(texts.where("crowded"), width, inner), crowd)
         .withColumn("text", F.when(F.col("picked"), F.col("text"))).write.parquet(f"{path}/spans-{inner}"))
        found = spark.read.parquet(f"{path}/spans-{inner}")
        whole = F.lit(inner == width)  # then all windows under an anchor are equal
        repeated = repeated.union(found.where(whole | (F.col("copies") > 1)).select("block", "at", "windows"))
        texts = found.where(F.col("picked") & ~whole).select(*texts_of, "text")
        undecided = undecided.unionByName(texts.where("not crowded"))
    size = undecided.agg(F.sum(F.col("windows") + width)).first()[0] or 0
    covered = (repeated.select("block", "at", (F.col("windows") + width - 1).alias("length"))
               .union(_decided(undecided, width, 1 + size // (4 * ARRAY_BYTES))))

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        joined = opened(left["texts"][0].as_py())
        starts, ends = _joined(right["at"].to_numpy(), right["length"].to_numpy())
        start, out = 0, []
        for doc in left["ids"][0].values.to_pylist():
            end = joined.find(_END, start)
            end = len(joined) if end < 0 else end
            here = slice(*np.searchsorted(starts, [start, end]))
            edges = [start, *np.stack([starts[here], ends[here]], 1).ravel().tolist(), end]
            kept = b"".join(joined[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((doc, end - start, end - start - len(kept), here.stop - here.start, hashlib.sha256(kept).hexdigest(), kept))
            start = end + 1
        kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        return pa.table({n: pa.array([r[k] for r in out], kind) for k, (n, kind) in enumerate(zip(names, kinds))})

    return packed.groupBy("block").cogroup(covered.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how much of it repeats passages of 200 bytes or more, and the digest of the rest."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents).drop("kept")
