"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack.

Each stage takes the documents that the one before kept and writes its own as Parquet,
so a run can be inspected, or taken up again, at any stage.

Documents have a ``doc_id`` and a ``text``, and the quality stage also uses ``lang``. All
other columns pass through untouched, whatever their names. No documents give no documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import decontamination, exact_duplicates, near_duplicates, packing, quality
from cartlens.session import scratch_dir


def _chosen(docs: DataFrame, used: tuple[str, ...], choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``choose`` returns, which sees the ``used`` columns and, as one column, all others.

    So columns that it adds can't replace any of the documents' own.
    """
    rest = [c for c in docs.columns if c not in used]
    others = F.struct(*(F.col(f"`{c}`") for c in rest) if rest else [F.lit(0).alias("none")]).alias("others")
    return choose(docs.select(*used, others)).select(*(F.col(c if c in used else f"others.`{c}`") for c in docs.columns))


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity is usual for trusted text of their language.

    Repeated rows are judged alike, and a null text like an empty one. Where too few
    trusted texts have the language to tell, all stay.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _chosen(docs, ("doc_id", "text", "lang"), lambda rows: quality.judge(rows, labels).where("accepted"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, null and empty ones being equal. Of repeated rows one stays."""
    return _chosen(docs, ("doc_id", "text"), lambda rows: exact_duplicates.mark_copies(rows).where("kept").dropDuplicates(["doc_id", "text_sha256"]))


def unlike_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates. Documents without an id stay, as do rows that repeat one that stays."""
    copies = near_duplicates.near_copies(docs.select("doc_id", "text")).where("doc_id != class_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark. A null or empty text has none."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _chosen(docs, ("doc_id", "text"), lambda rows: decontamination.find_passages(rows, items).where(F.size("word_runs") == 0))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of each document in the training sequences. A null text is a single end mark."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", good_text),
    ("exact duplicates", distinct_texts),
    ("near duplicates", unlike_texts),
    ("decontamination", without_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns what the last one does."""
    docs, path = spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
