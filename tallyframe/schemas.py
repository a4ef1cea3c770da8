"""Declared schemas and keys of every stored table."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)
NET_SUM = T.DecimalType(23, 2)

KINDS = ("expense", "income")

RAW_KEY = ["txn_date", "category", "envelope", "amount"]
RAW_COLUMNS = [
    "txn_date",
    "payee",
    "category",
    "description",
    "envelope",
    "amount",
    "source_file",
    "loaded_at",
]

LISTING = T.StructType(
    [
        T.StructField("key", T.StringType(), False),
        T.StructField("size", T.LongType(), False),
        T.StructField("last_modified", T.TimestampType(), False),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)

WORDS = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("page", T.IntegerType(), False),
        T.StructField("word_seq", T.IntegerType(), False),
        T.StructField("text", T.StringType(), False),
        T.StructField("x0", T.DoubleType(), False),
        T.StructField("top", T.DoubleType(), False),
    ]
)

PARSED = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("row_seq", T.LongType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("date", T.DateType(), True),
        T.StructField("payee", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("envelope", T.StringType(), True),
        T.StructField("amount", MONEY, True),
    ]
)

RAW = T.StructType(
    [
        T.StructField("txn_date", T.DateType(), False),
        T.StructField("payee", T.StringType(), True),
        T.StructField("category", T.StringType(), False),
        T.StructField("description", T.StringType(), True),
        T.StructField("envelope", T.StringType(), False),
        T.StructField("amount", MONEY, False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
)

FACT = T.StructType(
    [
        T.StructField("txn_date", T.DateType(), False),
        T.StructField("payee_id", T.IntegerType(), True),
        T.StructField("category_id", T.IntegerType(), True),
        T.StructField("envelope_id", T.IntegerType(), True),
        T.StructField("amount", MONEY, False),
    ]
)


def dimension_schema(name: str) -> T.StructType:
    """Schema of a dimension table: ``<name>_id int, <name> string``."""
    return T.StructType(
        [
            T.StructField(f"{name}_id", T.IntegerType(), False),
            T.StructField(name, T.StringType(), False),
        ]
    )
