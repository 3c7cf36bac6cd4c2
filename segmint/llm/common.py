"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from segmint.session import work_path
from segmint.sources import read_table

#: ASCII white space: what separates words here, and what ``bytes.split()`` splits at.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(*columns)


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once to a new folder under ``spark.checkpoint.dir`` and read it back, so that
    later passes neither recompute it nor depend on the executors that made it."""
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_remainder(column: str, modulus: int) -> Column:
    """``crc32`` of the id as text, modulo ``modulus``: a split that never depends on row order.
    A null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % modulus


def utf8(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of an Arrow batch as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a slice's texts take about ``most`` bytes (one text at least)."""
    for batch in batches:
        begin = size = 0
        lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
        for i, n in enumerate(lengths):
            if size and size + n > most:
                yield batch.slice(begin, i - begin)
                begin, size = i, 0
            size += n
        if begin < batch.num_rows:
            yield batch.slice(begin)


def extended(df: DataFrame, **added: DataType) -> StructType:
    """The schema of ``df`` with more columns."""
    return StructType([*df.schema.fields, *(StructField(name, kind) for name, kind in added.items())])
