"""Pack tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into pieces. Pieces are dealt into groups of
bounded size, and each group is packed best-fit first. A local search then empties
sequences: it takes the one with the least in it and moves pieces to others, or
exchanges one or two for one, whenever that fills the other sequence further. Each step
raises the sum of squared fills.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlens.llm.batches import slices
from cartlens.session import scratch_dir

SEQUENCE = 2048
#: Pieces that one task packs together.
GROUP_PIECES = 50_000
#: Words of which a worker keeps the token ids.
CACHED_WORDS = 300_000

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable ones for themselves, others from U+0100 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


class Ids(dict):
    """Token ids, as little-endian 32-bit numbers, of the words met so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters = _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        tokens = [*letters, *merges]
        self.packed = [model["vocab"][t].to_bytes(4, "little") for t in tokens]
        self.merger = tiktoken.Encoding("vocabulary", pat_str=SPLIT, special_tokens={},
                                        mergeable_ranks={raw(t): k for k, t in enumerate(tokens)})
        self.whole = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.whole.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")

    def encode(self, text: str) -> bytes:
        return b"".join([self.packed[k] for k in self.merger.encode_ordinary(text)])

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self.encode(f" {word}")
        return ids

    def of(self, text: str) -> bytes:
        """The ids of a text, the same as the tokenizer gives.

        No token reaches from a word into the space after it, so words are encoded one
        by one, each with the space before it, unless a space is followed by another.
        """
        if self.special.search(text):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if re.search(r" \s", text):
            return self.encode(text)
        first, *words = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, words))


def tokenised(documents: DataFrame, tokenizer: str, length: int = SEQUENCE, end: int = 0) -> DataFrame:
    """The pieces of each document (``doc_id``, ``text``): where each starts, its length and the CRC-32 of its ids.

    A document is its ids and then ``end``; a null text has the latter alone. Only the
    first piece of a longer document may be shorter than ``length``.
    """
    shared = documents.sparkSession.sparkContext.broadcast({"path": tokenizer})
    names = [f.split()[0] for f in PIECES.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        ids = kept.get("ids") or kept.setdefault("ids", Ids(kept["path"]))
        last = end.to_bytes(4, "little")
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
                    held = ids.of(text.as_py() or "") + last
                    total, at = len(held) // 4, 0
                    while at < total:
                        stop = at + ((total - at - 1) % length + 1 if at == 0 else length)
                        rows.append((doc_id, 0 if at == 0 else rows[-1][1] + 1, at, stop - at, zlib.crc32(held[4 * at:4 * stop])))
                        at = stop
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit(lengths: list[int], room: int) -> list[list[int]]:
    """Items by falling length, each put where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(room + 1)]
    open_rooms = 0  # bit r is set if a bin has room r
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[item]
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            k = by_room[left].pop()
            if not by_room[left]:
                open_rooms ^= 1 << left
            bins[k].append(item)
        else:
            left, k = room, len(bins)
            bins.append([item])
        by_room[left - size].append(k)
        if left > size:
            open_rooms |= 1 << (left - size)
    return bins


def _gifts(items: list[int], lengths: list[int], room: int) -> list[tuple[int, tuple[int, ...]]]:
    """The items and the pairs of items that fit into ``room``, the longest first and one of each total length."""
    items = sorted(items, key=lengths.__getitem__)
    out = {lengths[i]: (i,) for i in items}
    for a, i in enumerate(items):
        for j in items[a + 1:]:
            if lengths[i] + lengths[j] > room:
                break
            out.setdefault(lengths[i] + lengths[j], (i, j))
    return sorted(out.items(), reverse=True)


class Slots:
    """Where bins could take something in: into their free room, or in place of one of their items."""

    def __init__(self, room: int, bins: int):
        self.by_size: list[list[tuple[int, int, int, int]]] = [[] for _ in range(room + 1)]
        self.sizes = 0  # bit n is set if there may be slots of size n
        self.state = [0] * bins

    def update(self, k: int, free: int, items: list[int], lengths: list[int]) -> None:
        """Note the slots of a bin, whose earlier ones no longer count."""
        self.state[k] += 1
        if free and items:
            for length, item in {0: -1, **{lengths[i]: i for i in items}}.items():
                heappush(self.by_size[free + length], (length, k, item, self.state[k]))
                self.sizes |= 1 << (free + length)

    def find(self, size: int, donor: int, spare: int) -> tuple[int, int] | None:
        """The tightest slot that gives back less than ``size`` and leaves under ``spare`` free: its bin and item (-1 for none)."""
        found, at, own = None, size, []
        while not found and self.sizes >> at:
            ahead = self.sizes >> at
            at += (ahead & -ahead).bit_length() - 1
            if at - size >= spare:
                break
            held = self.by_size[at]
            while held and (self.state[held[0][1]] != held[0][3] or held[0][1] == donor):
                entry = heappop(held)
                if self.state[entry[1]] == entry[3]:
                    own.append((at, entry))
            if not held:
                self.sizes ^= 1 << at
            elif held[0][0] < size:
                found = held[0][1:3]
            at += 1
        for n, entry in own:
            heappush(self.by_size[n], entry)
            self.sizes |= 1 << n
        return found


def local_search(bins: list[list[int]], lengths: list[int], room: int) -> list[list[int]]:
    """Empty bins, the least filled first, by moving items and exchanging one or two for one.

    Each step fills another bin further than this one was, which raises the sum of
    squared fills. Ends when a pass over all underfull bins changes nothing, or when the
    free room of all bins is less than one bin. An emptied bin keeps its place.
    """
    bins = [list(b) for b in bins]
    fill = [sum(lengths[i] for i in b) for b in bins]
    slots, free = Slots(room, len(bins)), sum(room - n for n in fill if n)
    for k, items in enumerate(bins):
        slots.update(k, room - fill[k], items, lengths)

    def step(donor: int) -> bool:
        for size, given in _gifts(bins[donor], lengths, room):
            found = slots.find(size, donor, room - fill[donor])
            if found:
                taker, back = found
                taken = [back] if back >= 0 else []
                moved = size - sum(lengths[i] for i in taken)
                for k, gone, come, more in ((donor, given, taken, -moved), (taker, taken, given, moved)):
                    bins[k] = [i for i in bins[k] if i not in gone] + list(come)
                    fill[k] += more
                    slots.update(k, room - fill[k], bins[k], lengths)
                return True
        return False

    changed = True
    while changed and free >= room:
        changed = False
        for donor in sorted((k for k, n in enumerate(fill) if 0 < n < room), key=fill.__getitem__):
            while free >= room and bins[donor] and step(donor):
                changed = True
            free -= 0 if bins[donor] else room
    return bins


def pack(pieces: DataFrame, path: str, room: int = SEQUENCE, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add to each piece its ``sequence_id`` and its ``offset`` there; no sequence holds more than ``room``.

    ``pieces`` needs a ``length`` of 1 to ``room`` in each row. It is read twice, so it
    should be a stored table. Groups of ``group_pieces`` are packed apart. Then the
    sequences that are not full, of all groups, are dealt into new groups and searched once more.
    """
    spark, columns = pieces.sparkSession, pieces.columns
    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    groups = lambda n: F.lit(max(1, -(-n // group_pieces)))

    def laid(table: pa.Table, bins: list[list[int]], ids: list[int]) -> pa.Table:
        lengths, sequence, offset = table["length"].to_pylist(), np.zeros(len(table), np.int64), np.zeros(len(table), np.int64)
        for held, number in zip(bins, ids):
            at = 0
            for i in held:
                sequence[i], offset[i] = number, at
                at += lengths[i]
        return table.select(columns).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    def first(key: tuple, table: pa.Table) -> pa.Table:
        lengths = table["length"].to_pylist()
        bins = local_search(best_fit(lengths, room), lengths, room)
        return laid(table, bins, [(key[0].as_py() << 32) + k for k in range(len(bins))])

    def again(table: pa.Table) -> pa.Table:
        held: dict[int, list[int]] = {}
        for i, number in enumerate(table["sequence_id"].to_pylist()):
            held.setdefault(number, []).append(i)
        return laid(table, local_search(list(held.values()), table["length"].to_pylist(), room), list(held))

    n = pieces.count()
    packed = pieces.groupBy(F.pmod(F.xxhash64(*columns), groups(n)).alias("pack_group")).applyInArrow(first, schema)
    if n <= group_pieces:
        return packed
    packed.write.parquet(f"{path}/packed")
    packed = spark.read.parquet(f"{path}/packed")
    under = packed.groupBy("sequence_id").agg(F.sum("length").alias("fill"), F.count(F.lit(1)).alias("n")).where(F.col("fill") < room)
    under.select("sequence_id", "n").write.parquet(f"{path}/under")
    under = spark.read.parquet(f"{path}/under")
    rest = packed.join(under.select("sequence_id"), "sequence_id", "left_semi")
    dealt = F.pmod(F.xxhash64("sequence_id"), groups(under.agg(F.sum("n")).first()[0] or 0)).alias("pack_group")
    return packed.join(under, "sequence_id", "left_anti").select(schema.names).union(rest.groupBy(dealt).applyInArrow(again, schema))


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: the place of each piece of each document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return pack_documents(documents, tokenizer)


def pack_documents(documents: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE) -> DataFrame:
    """Tokenise and pack documents (``doc_id``, ``text``); ``tokenizer`` is a vocabulary file of byte-level BPE."""
    path = scratch_dir(documents.sparkSession, "sequences")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenised(documents, tokenizer, length).write.parquet(f"{path}/pieces")
    return pack(documents.sparkSession.read.parquet(f"{path}/pieces"), path, length)
