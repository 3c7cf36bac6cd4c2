"""Delimited text and the dated datasets of a run."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Options under which text, null, empty text and microseconds come back as they were written.
LOSSLESS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = "|",
    schema: StructType | None = None,
    header: bool = True,
    line_breaks: bool = False,
) -> DataFrame:
    """Read a delimited file or folder with a header. With a schema nothing is inferred (one pass
    fewer, and types do not depend on the values of one run). ``line_breaks`` allows them inside
    quoted values; each file is then read by one task."""
    reader = spark.read.option("header", str(header).lower()).option("sep", sep).option("multiLine", line_breaks)
    if schema is not None:
        # What stands for an unquoted gap while reading must differ from empty text, which is quoted.
        reader = reader.options(**LOSSLESS, nullValue="\0")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = "|", overwrite: bool = False) -> None:
    """Write part files in parallel, each with a header; fails if ``path`` exists unless
    ``overwrite`` is requested."""
    (
        df.write.mode("overwrite" if overwrite else "errorifexists")
        .option("header", "true")
        .option("sep", sep)
        .options(**LOSSLESS)
        .csv(path)
    )


def write_single_file(df: DataFrame, path: str, sep: str = "|", overwrite: bool = False) -> None:
    """The same as one part file, for hand-off to tools that want a single file. Every byte passes
    through one writer task, so use it for exports that fit one task; the parallel
    ``write_delimited`` output is the one to build on."""
    write_delimited(df.coalesce(1), path, sep, overwrite)


def write_report(df: DataFrame, path: str, order_by: Sequence[str] = (), sep: str = ",", overwrite: bool = False) -> None:
    """A small report (one row per leaf or node) as one ordered delimited file."""
    out = df.coalesce(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    write_delimited(out, path, sep, overwrite)


def publish(df: DataFrame, paths: Sequence[str], fmt: str = "parquet", overwrite: bool = False) -> None:
    """Write one result to several destinations. The first write computes the result; the others
    copy the stored files, so the plan runs once and a lost executor costs no recomputation."""
    first, *rest = list(paths)
    mode = "overwrite" if overwrite else "errorifexists"
    df.write.mode(mode).format(fmt).save(first)
    stored = df.sparkSession.read.format(fmt).load(first)
    for p in rest:
        stored.write.mode(mode).format(fmt).save(p)


def dataset_path(root: str, name: str, stamp: str) -> str:
    """Every dataset of a run lives at ``<root>/<name>_<stamp>``."""
    return os.path.join(root, f"{name}_{stamp}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A Spark output folder is complete once its job committed the ``_SUCCESS`` marker."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def read_run_dataset(spark: SparkSession, root: str, name: str, stamp: str, fmt: str = "parquet") -> DataFrame:
    """Load every part file of one run's dataset, in place."""
    return spark.read.format(fmt).load(dataset_path(root, name, stamp))
