"""Find passages of a benchmark in documents with an Aho-Corasick automaton.

Benchmark texts and documents are reduced to words the same way: ASCII letters in
lower case, digits and every character beyond ASCII count, all else separates. Each
run of ``width`` words of an item is a pattern. The automaton reads a document once
and reports every pattern in it, overlaps included.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.llm.batches import extend

WIDTH = 10
#: Patterns of one automaton. A larger benchmark is searched for in several passes.
MAX_PATTERNS = 50_000

_SPACED = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32
                for b in range(256))

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def windows(text: str | None, width: int = WIDTH) -> set[bytes]:
    """The runs of ``width`` words of a text; a shorter text with words is one run."""
    found = (text or "").encode().translate(_SPACED).split()
    return {b" ".join(found[i:i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def _blocks(benchmark: DataFrame, item: str, text: str, width: int, limit: int) -> Iterator[dict[bytes, list[str]]]:
    patterns: dict[bytes, list[str]] = defaultdict(list)
    for row in benchmark.select(F.col(item).cast("string"), text).toLocalIterator():
        for window in windows(row[1], width):
            patterns[window].append(row[0])
        if len(patterns) >= limit:
            yield dict(patterns)
            patterns.clear()
    yield dict(patterns)


def _automaton(shared: dict) -> ahocorasick.Automaton:
    """The automaton of the shared patterns, which a worker builds once and keeps beside them."""
    if "automaton" not in shared:
        made = ahocorasick.Automaton()
        for window, items in shared["patterns"].items():
            made.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, items))
        made.make_automaton()
        shared["automaton"] = made
    return shared["automaton"]


def _search(texts: pa.Array, automaton: ahocorasick.Automaton) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
    """Per text: its number of words, the runs of hit words and the items found."""
    for text in texts:
        found = (text.as_py() or "").encode().translate(_SPACED).split()
        joined = f" {b' '.join(found).decode('latin-1')} "
        runs: list[tuple[int, int]] = []
        items: set[str] = set()
        ends = None
        for at, (n, names) in automaton.iter(joined) if found and len(automaton) else ():
            if ends is None:
                ends = np.cumsum([len(w) + 1 for w in found])
            end = int(np.searchsorted(ends, at)) + 1
            runs.append((end - n, end))
            items.update(x for x in names if x is not None)
        yield len(found), merged(runs), items


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open ranges as ranges that don't touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def character_spans(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where ranges of words lie in the original text, in characters."""
    raw = text.encode()
    held = np.frombuffer(b" " + raw.translate(_SPACED) + b" ", np.uint8) != 32
    edges = np.flatnonzero(held[1:] != held[:-1])
    at = lambda byte: len(raw[:byte].decode())
    return [(at(int(edges[2 * a])), at(int(edges[2 * b - 1]))) for a, b in runs]


def find_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", width: int = WIDTH, max_patterns: int = MAX_PATTERNS,
                  drop: tuple[str, ...] = ()) -> DataFrame:
    """Each document with the benchmark passages in it.

    Adds ``n_words``, ``word_runs`` (ranges of hit words), ``passages`` (the same as
    character offsets in the original text) and ``items`` (sorted ids of the items
    found, as strings). Columns of these names are replaced; those in ``drop`` are
    left out. A null or empty text has no words, an item without words is never
    found, an item without an id marks words but isn't listed, and an empty
    benchmark finds nothing. The benchmark's windows pass through the driver in parts of
    ``max_patterns``, for each of which the documents are scanned once.
    """
    fields = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("word_runs", SPANS),
                           T.StructField("passages", SPANS), T.StructField("items", T.ArrayType(T.StringType()))])
    new = {f.name for f in fields}
    out = documents.drop(*(new - {text}))
    context = documents.sparkSession.sparkContext
    passes = [context.broadcast({"patterns": patterns}) for patterns in _blocks(benchmark, item, item_text, width, max_patterns)]
    for k, shared in enumerate(passes):
        def work(batch: pa.RecordBatch, first: bool = k == 0, shared=shared) -> dict[str, pa.Array]:
            automaton = _automaton(shared.value)
            before = [([], [])] * batch.num_rows if first else [
                ([(r["start"], r["end"]) for r in runs.as_py()], items.as_py())
                for runs, items in zip(batch["word_runs"], batch["items"])]
            rows = []
            for (n, runs, items), (old, known), body in zip(_search(batch[text], automaton), before, batch[text]):
                runs = merged(runs + old)
                rows.append((n, runs, character_spans(body.as_py(), runs) if runs else [], sorted({*items, *known})))
            pairs = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            named = lambda i: pa.array([[{"start": a, "end": b} for a, b in r[i]] for r in rows], pairs)
            return {"n_words": pa.array([r[0] for r in rows], pa.int64()), "word_runs": named(1), "passages": named(2),
                    "items": pa.array([r[3] for r in rows], pa.list_(pa.string()))}

        out = extend(out, work, fields, text, drop if k == len(passes) - 1 else ())
    return out


def benchmark_passages(spark, sf_dir: str) -> DataFrame:
    """Per document: how many words it has, how many lie in a benchmark passage, and of which items."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"),
                          drop=("text",))
    n_hit = F.aggregate("word_runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
