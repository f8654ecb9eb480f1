"""Near duplicates by fingerprints of 64 bits, found with vantage-point trees.

Each bit of a text's fingerprint is what most hashes of its shingles have there, so texts
that share most shingles differ in few bits. Fingerprints that differ in at most ``bits``
are linked, and what hangs together by links is a component.

A node of a tree has a vantage point and a radius. Fingerprints within the radius go one
way, the others another, and by the triangle inequality only those just beyond it can be
linked to one within: these go both ways. Of two linked fingerprints, either the upper or
the lower 32 bits differ in at most half of ``bits``. So there is a tree for each half,
in which hardly any fingerprint lies near a boundary.

The top of each tree is grown on a sample of the fingerprints and cuts all of them into
shards. Each shard goes on with its own part of the tree, down to a few thousand.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.batches import slices
from cartlens.llm.links import components
from cartlens.session import scratch_dir

SHINGLE = 3
BITS = 3
SEED = 42
#: Fingerprints, about, on which the tops of the trees are grown.
SAMPLE = 1 << 16
#: Fingerprints that are compared with one another.
LEAF = 2048
#: Sampled fingerprints that a shard has at least, so that its size is known.
LEAST_SAMPLED = 8

_HALVES = (np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF))
#: Nodes that stand for documents without an id.
_NO_ID = 1 << 62


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint of the words of a text, A-Z in lower case; 0 without words.

    A bit is set if it is in more than half of the shingles' hashes. Repeated shingles
    count each time, and a text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in joined), np.uint64)
    ones = sum(np.unpackbits(hashes[k:k + 65_536].view(np.uint8)).reshape(-1, 64).sum(0, np.int64) for k in range(0, len(hashes), 65_536))
    return int(np.packbits(2 * ones > len(hashes)).view(np.uint64)[0])


class Split(NamedTuple):
    """Tells fingerprints by how many of the bits in ``mask`` differ from the vantage point."""

    vantage: np.uint64
    mask: np.uint64
    radius: int
    #: Linked fingerprints differ in no more bits of the mask.
    slack: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which points go within, and which go without; those just beyond the radius do both."""
        distance = np.bitwise_count((points ^ self.vantage) & self.mask)
        return distance <= self.radius + self.slack, distance > self.radius


def best_split(points: np.ndarray, half: int, bits: int) -> Split | None:
    """The split that leaves the fewest pairs to compare, of some vantage points; None if none saves a tenth."""
    best, least = None, 0.9 * len(points) ** 2
    for vantage in points[::max(1, len(points) // 8)][:8]:
        for mask, slack in ((_HALVES[half], bits // 2), (_HALVES[1 - half], bits)):
            held = np.cumsum(np.bincount(np.bitwise_count((points ^ vantage) & mask), minlength=33 + slack)).astype(float)
            cost = held[slack:slack + 32] ** 2 + (len(points) - held[:32]) ** 2
            radius = int(np.argmin(cost))
            if cost[radius] < least:
                best, least = Split(vantage, mask, radius, slack), cost[radius]
    return best


def top_of_tree(points: np.ndarray, half: int, bits: int, most: float) -> list[tuple[Split | None, int, int]]:
    """The nodes of a tree over these points: each a split and its two children, or a leaf of at most ``most`` points."""
    nodes: list[tuple[Split | None, int, int]] = [(None, 0, 0)]
    open_nodes = [(0, points)]
    while open_nodes:
        k, held = open_nodes.pop()
        split = best_split(held, half, bits) if len(held) > most else None
        if split:
            within, without = split.sides(held)
            nodes[k] = (split, len(nodes), len(nodes) + 1)
            open_nodes += [(len(nodes), held[within]), (len(nodes) + 1, held[without])]
            nodes += [(None, 0, 0), (None, 0, 0)]
    return nodes


def shards_of(points: np.ndarray, nodes: list[tuple[Split | None, int, int]]) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves of a tree that points come to, each with the places of its points."""
    todo = [(0, np.arange(len(points)))]
    while todo:
        k, at = todo.pop()
        split, within, without = nodes[k]
        if split is None:
            yield k, at
            continue
        near, far = split.sides(points[at])
        todo += [(child, at[side]) for child, side in ((within, near), (without, far)) if side.any()]


def linked(points: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The places of the points of each group of two or more that hang together. Each point is compared with those not yet reached."""
    left, others = np.arange(len(points)), points
    while len(left):
        group, front = [], [left[0]]
        left, others = left[1:], others[1:]
        while front:
            at = front.pop()
            group.append(at)
            near = np.bitwise_count(others ^ points[at]) <= bits
            if near.any():
                front += left[near].tolist()
                left, others = left[~near], others[~near]
        if len(group) > 1:
            yield np.array(group)


def links(points: np.ndarray, nodes: np.ndarray, half: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between ``nodes`` that hold together what all links between their ``points`` would."""
    todo, a, b = [np.arange(len(points))], [], []
    while todo:
        at = todo.pop()
        split = best_split(points[at], half, bits) if len(at) > LEAF else None
        if split:
            todo += [at[side] for side in split.sides(points[at])]
            continue
        for group in linked(points[at], bits):
            members = nodes[at[group]]
            a.append(members)
            b.append(np.full(len(members), members.min()))
    return (np.concatenate(a), np.concatenate(b)) if a else (np.empty(0, np.int64), np.empty(0, np.int64))


def _close_pairs(points: DataFrame, bits: int) -> DataFrame:
    """Links (``a``, ``b``) between the ``node``s of distinct ``point``s that differ in a few bits."""
    n = points.count()
    sampled = points.where(F.pmod(F.xxhash64("point"), F.lit(1 << 30)) < SAMPLE / max(n, 1) * (1 << 30)).select("point").toArrow()
    sample = np.sort(sampled["point"].to_numpy()).view(np.uint64)
    most = max(LEAST_SAMPLED, LEAF * len(sample) / max(n, 1))
    trees = points.sparkSession.sparkContext.broadcast([top_of_tree(sample, half, bits, most) for half in (0, 1)])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch["point"].to_numpy().view(np.uint64)
            for half, tree in enumerate(trees.value):
                found = list(shards_of(held, tree))
                shard = np.concatenate([np.full(len(at), 2 * k + half) for k, at in found])
                yield pa.RecordBatch.from_arrays([pa.array(shard), *batch.take(pa.array(np.concatenate([at for _, at in found]))).columns],
                                                 ["shard", "point", "node"])

    def join(table: pa.Table) -> pa.Table:
        if len(table) < 2:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        held = table["point"].to_numpy().view(np.uint64)
        a, b = links(held, table["node"].to_numpy(), table["shard"][0].as_py() % 2, bits)
        return pa.table({"a": a, "b": b})

    return (points.select("point", "node").mapInArrow(deal, "shard long, point long, node long")
            .groupBy("shard").applyInArrow(join, "a long, b long").where("a != b"))


def similar_fingerprints(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", bits: int = BITS) -> DataFrame:
    """For each row its ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    A component is named by its smallest id; it has none (null) if no document in it has
    an id. Ids are whole numbers below 2^62, and rows of one id are one document. Texts
    without words, null ones too, have fingerprint zero and are linked like any other. A
    text is handled in one piece and takes some 20 times its size in memory. Other columns
    are left out, and no rows give no rows.
    """
    spark, path = documents.sparkSession, scratch_dir(documents.sparkSession, "fingerprints")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            found = np.array([fingerprint(t.as_py()) for t in part["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "point"])

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    rows = stored(documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
                  .mapInArrow(hashed, "doc_id long, point long"), "rows")
    unnamed = F.shiftrightunsigned("point", 2).bitwiseOR(F.lit(_NO_ID))
    points = stored(rows.groupBy("point").agg(F.min("doc_id").alias("first")).select("point", F.coalesce("first", unnamed).alias("node")), "points")
    roots = components(stored(_close_pairs(points, bits), "links"), f"{path}/components")
    root = F.coalesce("root", "node")
    named = stored(points.join(roots, "node", "left").select("point", F.when(root < _NO_ID, root).alias("component_id")), "named")
    return rows.join(named, "point").select("doc_id", F.lpad(F.lower(F.hex("point")), 16, "0").alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of each document and the component of similar ones that it is in."""
    return similar_fingerprints(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
