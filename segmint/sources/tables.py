"""Reading the input tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from segmint.sources.schemas import DECLARED

INPUT_TABLES = ("subscriber_base", "subscriber_ext", "tariff", "profile_before", "profile_after")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load ``<data_dir>/<name>.parquet``, with the declared schema when the table has one.

    Nothing is read until an action runs; selections and filters made afterwards reach the scan
    as column pruning and pushed filters.
    """
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema())
    return reader.parquet(table_path(data_dir, name))


def input_state(spark: SparkSession, data_dir: str) -> tuple:
    """What tells one state of a folder's input tables from another: place, size and time of change of
    each. A new delivery changes it, so nothing computed from older tables is taken for current."""
    jvm, conf, state = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration(), []
    for name in INPUT_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            size = fs.getContentSummary(path)
            state.append((name, size.getFileCount(), size.getLength(), fs.getFileStatus(path).getModificationTime()))
    return data_dir, *state


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, d).subscriber_base``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
