"""Compact forms of arrays and texts in intermediate tables, and clean-up of what Spark leaves behind."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import zstandard
from pyspark.sql import SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query in this block as soon as it ends, not when memory runs low."""
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def squeezed(data: bytes) -> bytes:
    return zstandard.ZstdCompressor().compress(data)


def opened(stored: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(stored)


def squeezed_array(values: np.ndarray) -> bytes:
    """Numbers of 8 bytes, all first bytes first, which makes equal ones neighbours."""
    return squeezed(values.view(np.uint8).reshape(-1, 8).T.tobytes())


def opened_array(stored: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(opened(stored), np.uint8).reshape(8, -1).T).view(kind).ravel()
