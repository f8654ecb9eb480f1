"""Row validation for the raw shop tables: keep valid rows, quarantine the rest with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.sources.tables import SCHEMAS, TABLE_NAMES, bind_schema, table_path


def _outside(col: str, lo: int, hi: int) -> Column:
    c = F.col(col)
    return c.isNotNull() & ((c < lo) | (c > hi))


def rules_for(name: str) -> list[tuple[str, Column]]:
    """The ordered (reason, broken-when) rules of one table; the first broken rule is reported."""
    key = SCHEMAS[name].fields[0].name
    rules = [(f"null_{key}", F.col(key).isNull())]
    if name == "basket_orders":
        rules += [("order_dow_out_of_range", _outside("order_dow", 0, 6)),
                  ("order_hour_of_day_out_of_range", _outside("order_hour_of_day", 0, 23)),
                  ("days_since_prior_order_out_of_range", _outside("days_since_prior_order", 0, 30))]
    if name in ("order_products_prior", "order_products_train"):
        rules += [("null_product_id", F.col("product_id").isNull())]
    return rules


def with_reject_reason(df: DataFrame, name: str) -> DataFrame:
    """Adds ``reject_reason``: the first rule the row breaks, NULL for a valid row."""
    reason = None
    for label, broken in reversed(rules_for(name)):
        reason = F.when(broken, F.lit(label)) if reason is None else \
            F.when(broken, F.lit(label)).otherwise(reason)
    return df.withColumn("reject_reason", reason)


def load_and_validate(spark: SparkSession, base_dir: str, out_dir: str,
                      tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Read each raw table, write valid rows to ``out_dir/clean/<table>`` and the rest to
    ``out_dir/quarantine/<table>`` with ``reject_reason``; return per-table counts.

    Repeated rows, unknown ids and orphans are valid here; they are data, not
    damage, and the analyses define how to treat them. Counts are taken from the
    written tables.
    """
    parts = []
    for name in tables:
        raw = bind_schema(spark.read.parquet(table_path(base_dir, name)), SCHEMAS[name])
        tagged = with_reject_reason(raw, name)
        clean_path, bad_path = f"{out_dir}/clean/{name}", f"{out_dir}/quarantine/{name}"
        tagged.where(F.col("reject_reason").isNull()).drop("reject_reason") \
            .write.mode("overwrite").parquet(clean_path)
        tagged.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(bad_path)
        n_read = raw.count()
        n_valid = spark.read.parquet(clean_path).count()
        n_rejected = spark.read.parquet(bad_path).count()
        parts.append((name, n_read, n_valid, n_rejected))
    return spark.createDataFrame(parts, "table_name string, n_read bigint, n_valid bigint, n_rejected bigint")
