"""Documents packed into compressed blocks, which operators read and send as one row each."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.batches import slices
from cartlens.llm.storage import opened, squeezed

#: Text of one block.
BLOCK_BYTES = 24 << 20
#: Follows each text. Not a byte of UTF-8.
END = 255
_END = bytes([END])


def blocks(documents: DataFrame, doc_id: str, text: str, mark: Column, size: int = BLOCK_BYTES,
           translated: bytes | None = None) -> DataFrame:
    """The documents in blocks of about ``size`` bytes: their ``ids``, ``marks`` and joined ``texts``.

    ``translated`` maps each byte of the texts. A null text is empty, a null mark false.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = pa.Table.from_batches(parts)
            texts = _END.join([(t or "").encode() for t in rows["text"].to_pylist()])
            return pa.RecordBatch.from_pydict({
                "block": [uuid.uuid4().int >> 65], "ids": [rows["id"].to_pylist()], "marks": [rows["mark"].to_pylist()],
                "texts": [squeezed(texts.translate(translated) if translated else texts)]})

        held, total = [], 0
        for part in (p for batch in batches for p in slices(batch, "text", size)):
            held, total = [*held, part], total + part["text"].nbytes
            if total >= size:
                yield block(held)
                held, total = [], 0
        if held:
            yield block(held)

    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"),
                            F.coalesce(mark, F.lit(False)).alias("mark"))
    return rows.mapInArrow(pack, "block long, ids array<long>, marks array<boolean>, texts binary")


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of Arrow batches, one at a time."""
    return (batch.slice(k, 1).to_pylist()[0] for batch in batches for k in range(batch.num_rows))


def runs(texts: bytes, size: int = 2 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a block in runs of about ``size`` bytes, each with the number of its first text."""
    first, run, total = 0, [], 0
    held = opened(texts).split(_END)
    for k, text in enumerate(held):
        run.append(text)
        total += len(text)
        if total >= size or k == len(held) - 1:
            yield first, run
            first, run, total = k + 1, [], 0
