"""cartlens: market-basket analytics for grocery order data on Apache Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``cartlens.operators``),
readers and writers for the shop's tables (``cartlens.sources``), column helpers
(``cartlens.functions``), end-to-end jobs that read a table folder and return or
write results (``cartlens.plans``) and Structured Streaming jobs
(``cartlens.streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
