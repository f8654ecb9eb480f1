"""Declared schemas of the six shop tables and a reader that binds them by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department", T.StringType()),
])

AISLES = T.StructType([
    T.StructField("aisle_id", T.LongType()),
    T.StructField("aisle", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("aisle_id", T.LongType()),
    T.StructField("department_id", T.LongType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("eval_set", T.StringType()),
    T.StructField("order_number", T.IntegerType()),
    T.StructField("order_dow", T.IntegerType()),
    T.StructField("order_hour_of_day", T.IntegerType()),
    T.StructField("days_since_prior_order", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("add_to_cart_order", T.IntegerType()),
    T.StructField("reordered", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "aisles": AISLES,
    "products": PRODUCTS,
    "basket_orders": ORDERS,
    "order_products_prior": LINES,
    "order_products_train": LINES,
}

TABLE_NAMES = tuple(SCHEMAS)
LINE_TABLES = ("order_products_prior", "order_products_train")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the declared columns by name; columns the schema does not know pass through."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing columns {missing}")
    declared = {f.name: f.dataType for f in schema.fields}
    return df.select(*[
        F.col(c).cast(declared[c]).alias(c) if c in declared else F.col(c)
        for c in df.columns
    ])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one shop table stored as Parquet under ``base_dir`` with its declared types."""
    return bind_schema(spark.read.parquet(table_path(base_dir, name)), SCHEMAS[name])


def read_lines(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The prior and train line tables."""
    return (read_table(spark, base_dir, "order_products_prior"),
            read_table(spark, base_dir, "order_products_train"))


def load_tables(spark: SparkSession, base_dir: str,
                names: tuple[str, ...] = TABLE_NAMES) -> dict[str, DataFrame]:
    """All shop tables under ``base_dir`` by name, each with its declared types."""
    return {name: read_table(spark, base_dir, name) for name in names}
