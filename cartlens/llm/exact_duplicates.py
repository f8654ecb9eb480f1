"""Exact duplicates through an extendible-hash index kept on shared storage.

Equal texts, white space left out, have equal hashes. A directory finds the bucket of a
hash by its leading bits. A bucket with too much text splits; where it already uses every
bit of the directory, the directory doubles. Each bucket is a range of hashes and has one
owner: a task that chains texts of equal hash, compares them byte by byte and writes one
entry for each different text.

Copies are combined before texts are moved, so one text that fills much of the corpus
costs no more than another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.llm.batches import slices
from cartlens.llm.storage import freed_shuffles
from cartlens.session import scratch_dir

#: Bytes of different texts in a bucket before it splits.
BUCKET_BYTES = 64 << 20
#: Leading bits of the hash by which texts are counted: the most that a directory can use.
MAX_DEPTH = 20
#: Bytes of different texts in which a task looks for copies before it passes them on.
COMBINED_BYTES = 32 << 20

_WORD = 1 << 64
_SPACE = bytes([32, *range(9, 14)])
ENTRY = "key long, normal binary, n_chars long, keep_id long, group_size long"
RESULTS = ("keep_id", "group_size", "kept", "text_sha256")


def normal_text(text: str | None) -> bytes:
    """The text in UTF-8 without spaces, tabs and line ends; null counts as empty."""
    return (text or "").encode().translate(None, _SPACE)


def _key(normal: bytes) -> int:
    return xxhash.xxh64_intdigest(normal) - (1 << 63)


def _decimal(value: int) -> Column:
    return F.lit(str(value)).cast("decimal(20,0)")


def _slot(bits: int) -> Column:
    """The first bits of the hash; keys are the hashes less 2^63."""
    return F.shiftrightunsigned(F.col("key").bitwiseXOR(F.lit(-(1 << 63))), 64 - bits) if bits else F.lit(0).cast("long")


def directory(counts: dict[int, int], bits: int, capacity: int) -> list[int]:
    """The bucket of each slot of the directory, whose length is a power of two.

    ``counts`` has the bytes for each value of the hash's first ``bits`` bits. Buckets
    split until they fit or until all that they hold shares these bits.
    """
    width, held = 1 << bits, [0]
    for prefix in range(width):
        held.append(held[-1] + counts.get(prefix, 0))
    buckets, waiting = [], [(0, 0)]
    while waiting:
        start, depth = waiting.pop()
        half = width >> (depth + 1)
        if depth == bits or held[start + (width >> depth)] - held[start] <= capacity:
            buckets.append(depth)
        else:
            waiting += [(start + half, depth + 1), (start, depth + 1)]
    deepest = max(buckets)
    return [k for k, depth in enumerate(buckets) for _ in range(1 << (deepest - depth))]


def combined(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The texts of each task, copies combined: hash, normal text, size of the group, and the row that would stay."""
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[bool, int, int, int]] = {}
        total = 0

        def found() -> pa.RecordBatch:
            rows = [(_key(normal), normal, n_chars, -low if known else None, n) for normal, (known, n_chars, low, n) in held.items()]
            kinds = pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], [f.split()[0] for f in ENTRY.split(", ")])

        for part in (p for batch in batches for p in slices(batch, "text")):
            for number, body in zip(part["id"].to_pylist(), part["text"].to_pylist()):
                normal = normal_text(body)
                row, before = (number is not None, len(body or ""), -(number or 0)), held.get(normal)
                total += 0 if before else len(normal) + 200
                held[normal] = (*max(row, before[:3]), before[3] + 1) if before else (*row, 1)
            if total > COMBINED_BYTES:
                yield found()
                held, total = {}, 0
        yield found()

    return documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(combine, ENTRY)


def build_index(documents: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write the index of the documents below ``path`` and return its entries.

    An entry has the hash (``key``) and SHA-256 of a text, the size of its group, and
    the id of the row that stays: of the rows with most characters in the original
    text, that with the smallest id.
    """
    spark = documents.sparkSession
    combined(documents, doc_id, text).write.option("compression", "zstd").parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    # copies from different tasks count each time, so a bucket may be smaller than it could be; at most 2^MAX_DEPTH rows
    counted = texts.groupBy(_slot(MAX_DEPTH).alias("prefix")).agg(F.sum(F.octet_length("normal") + 200).alias("bytes")).toArrow()
    slots = directory(dict(zip(*(counted[c].to_pylist() for c in ("prefix", "bytes")))), MAX_DEPTH, bucket_bytes)
    listed = spark.createDataFrame(pa.table({"slot": pa.array(range(len(slots)), pa.int64()), "bucket": pa.array(slots, pa.int32())}))
    routed = texts.withColumn("slot", _slot(len(slots).bit_length() - 1)).join(F.broadcast(listed), "slot").drop("slot")
    # One number orders rows by length, then by smallest id; it is null without an id.
    rank = (F.col("n_chars").cast("decimal(10,0)") * _decimal(_WORD) + _decimal(_WORD // 2 - 1) - F.col("keep_id")).cast("decimal(38,0)")
    owned = routed.withColumn("rank", rank).repartition(max(slots) + 1, "bucket").groupBy("bucket", "key", "normal").agg(
        F.max("rank").alias("rank"), F.sum("group_size").alias("group_size"))
    keep_id = (_decimal(_WORD // 2 - 1) - F.col("rank") % _decimal(_WORD)).cast("long")
    (owned.select("bucket", "key", F.sha2("normal", 256).alias("text_sha256"), keep_id.alias("keep_id"), "group_size")
     .write.partitionBy("bucket").parquet(f"{path}/buckets"))
    return spark.read.schema("key long, text_sha256 string, keep_id long, group_size long").parquet(f"{path}/buckets")


def mark_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES,
                drop: tuple[str, ...] = ()) -> DataFrame:
    """Each row with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of its group of equal texts.

    Own columns of these names are replaced, and all others keep their names and values,
    but for those in ``drop``. Rows with a null or empty text are equal. A row without an
    id stays only if no row of its group has one. Repeated rows of one id that stays are
    all marked as kept.
    """
    with freed_shuffles(documents.sparkSession):
        entries = build_index(documents, scratch_dir(documents.sparkSession, "exact-duplicates"), doc_id, text, bucket_bytes)
    own = [c for c in documents.columns if c not in (*RESULTS, *drop)]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in own] or [F.lit(0).alias("none")]).alias("row"),
                            F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["row"], rows.schema["id"], T.StructField("key", T.LongType()), T.StructField("text_sha256", T.StringType())])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            normal = [normal_text(t) for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["row"], part["id"], pa.array(map(_key, normal), pa.int64()),
                                              pa.array([hashlib.sha256(n).hexdigest() for n in normal], pa.string())], schema.names)

    return rows.mapInArrow(name, schema).join(entries, ["key", "text_sha256"]).select(
        *(F.col(f"row.`{c}`") for c in own), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark, sf_dir: str) -> DataFrame:
    """Per document: which row of its group of equal texts stays, and the group's size."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return mark_copies(documents, drop=("text",)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
