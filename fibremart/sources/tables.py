"""Readers for landed source tables and the raw-layer copies.

A landed table ``name`` is read from ``<source_dir>/<name>.parquet`` (a file or a folder of
Parquet files) with its declared schema, so no schema inference runs and a drifted file fails
loudly instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fibremart.sources.schemas import SCHEMAS, SOURCE_TABLES


def source_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one landed source table with its declared schema."""
    if table not in SCHEMAS:
        raise KeyError(f"unknown source table {table!r}")
    return spark.read.schema(SCHEMAS[table]).parquet(source_path(source_dir, table))


class Sources:
    """Lazily reads landed source tables of one folder by name: ``src["paiements"]``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = read_source(self.spark, self.source_dir, table)
        return self._frames[table]

    def all(self) -> dict[str, DataFrame]:
        return {t: self[t] for t in SOURCE_TABLES}


def raw_copy(df: DataFrame, table: str) -> DataFrame:
    """Raw-layer model: every column of a source table in DDL order, unchanged."""
    return df.select(*[f.name for f in SCHEMAS[table].fields])


# Raw-layer model names and the source table each copies.
RAW_MODELS = {
    "raw_agents": "agents",
    "raw_technicians": "techniciens",
    "raw_clients": "abonnes",
    "raw_plans": "forfaits",
    "raw_submissions": "soumissions",
    "raw_installations": "installations",
    "raw_installation_technicians": "installation_techniciens",
    "raw_boxes": "boxes",
    "raw_subscriptions": "abonnements",
    "raw_payments": "paiements",
    "raw_feedback": "feedback",
}


def read_in_stored_order(spark: SparkSession, source_dir: str, table: str, order_col: str = "stored_order") -> DataFrame:
    """Read a landed table with a ``order_col`` column giving each row's stored position.

    The position is (file path, row index within the file), so within one landed folder files
    order by name and rows by their place in the file.
    """
    from pyspark.sql import functions as F

    df = read_source(spark, source_dir, table)
    return df.select(
        "*", F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias(order_col)
    )
