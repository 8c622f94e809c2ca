"""Small helpers that several corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

# Rows a vectorised pass takes at once: bounds its memory when texts are long.
ROWS_AT_ONCE = 256


def keep_ids(docs: DataFrame, kept: DataFrame, id_col: str | Column = "doc_id") -> DataFrame:
    """The rows of `docs` whose id is among `kept.doc_id`, with all their columns.

    A null id matches null ids: such rows stay or go together.
    """
    name = f"kept_{uuid.uuid4().hex[:8]}"  # cannot clash with a column of the documents
    ids = kept.select(F.col("doc_id").alias(name)).distinct()
    key = F.col(id_col) if isinstance(id_col, str) else id_col
    return docs.join(ids, key.eqNullSafe(F.col(name)), "left_semi")


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows written once as Parquet to the shared folder and read from there."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE,
           max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into smaller ones, by rows and by size."""
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            part = batch.slice(start, rows)
            while part.num_rows > 1 and part.nbytes > max_bytes:
                part = part.slice(0, part.num_rows // 2)
            start += part.num_rows
            yield part
