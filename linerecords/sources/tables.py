"""Reading the service's tables.

Each table is one Parquet dataset named after the table under a root
folder. Reads name their columns, so Parquet scans prune everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
