"""Readers for the raw inputs, always with their declared schemas.

Each raw table is a Parquet file or folder named after the table below a data
folder (any Hadoop URI). Passing the schema means Spark never infers types,
column pruning still reaches the scan, and a missing column fails fast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spendwise import schemas
from spendwise.settings import join_path
from spendwise.sources.category_document import read_documents
from spendwise.sources.split_csv import read_split_csv

# What the CSV parser gives for a field without anything, to tell it from a quoted empty text.
UNQUOTED_EMPTY = "\x00empty\x00"


def table_path(data_dir: str, name: str) -> str:
    """Path of raw table ``name`` below ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def card_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchase records."""
    return read_raw(spark, data_dir, "card_purchases")


def live_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchase records of closely watched cards, which continue ``card_purchases``."""
    return read_raw(spark, data_dir, "live_purchases")


def merchant_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where merchants have their place of business."""
    return read_raw(spark, data_dir, "merchant_locations")


def cardholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw client records."""
    return read_raw(spark, data_dir, "cardholders")


def payment_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw card records."""
    return read_raw(spark, data_dir, "payment_cards")


def mcc_code_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw category-name documents."""
    return read_raw(spark, data_dir, "mcc_code_documents")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of landed transaction CSV files."""
    return read_raw(spark, data_dir, "landing_lines")


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Typed CSV read: header skipped, fields bound by position to ``schema``.

    Quoted fields may hold commas, line breaks and doubled quotes. An empty
    field is NULL, an empty text is quoted. Bad or missing fields become NULL
    and extra fields are ignored; no row is dropped. No date format is set, so
    a date followed by a time still reads. Large files are read by many tasks.
    """
    options = {"mode": "PERMISSIVE", "enforceSchema": "true", "escape": '"', "nullValue": UNQUOTED_EMPTY}
    return read_split_csv(spark, path, schema, options)


def raw_inputs(spark: SparkSession, data_dir: str, source: str = "parquet") -> dict[str, DataFrame]:
    """The inputs of the clean job by table name.

    ``source`` says how they are stored below ``data_dir``: ``parquet`` for one
    Parquet table each, ``files`` for ``<name>.csv`` exports (purchases without
    ``received_at``) and category documents as ``mcc_code_documents.json``.
    """
    names = ["card_purchases", "cardholders", "payment_cards"]
    if source == "parquet":
        return {name: read_raw(spark, data_dir, name) for name in [*names, "mcc_code_documents"]}
    exported = {name: T.StructType([x for x in schemas.RAW_TABLES[name] if x.name != "received_at"])
                for name in names}
    found = {name: read_csv(spark, join_path(data_dir, f"{name}.csv"), schema)
             for name, schema in exported.items()}
    documents = read_documents(spark, join_path(data_dir, "mcc_code_documents.json"))
    return {**found, "mcc_code_documents": documents}
