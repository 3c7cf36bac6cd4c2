"""Category vocabularies and one-hot indicators, with no Python UDF."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmint.functions import indicator_suffix
from segmint.operators.cumulative import ordered_prefix_sums


def category_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sorted distinct values of each column, with indicator column names, from one scan.

    Output: ``column_name``, ``position`` (1-based place of the column in ``columns``), ``value``
    (as text, null included), ``ordinal`` (1-based rank in ascending code-point order, null
    first) and ``output_name``: ``<column>_<value>`` with every character other than an ASCII
    letter, digit or underscore replaced by ``_`` (``None`` for null), and ``_<ordinal>`` appended
    to names of one column that are equal ignoring case. The columns are unpivoted in a narrow
    step and made distinct with map-side combining, so the work is one pass whatever the number
    of columns.
    """
    pairs = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.col(c).cast("string").alias("value")
                    )
                    for i, c in enumerate(columns, start=1)
                ]
            )
        )
    ).distinct()
    # Ordinal = running count over the column's sorted distinct values (null first), computed over
    # range partitions so a column with very many values is not ranked in one task.
    counted = ordered_prefix_sums(pairs.withColumn("_one", F.lit(1).cast("long")), "column_name", "value", ["_one"])
    ranked = counted.select("column_name", "position", "value", F.col("_one_upto").cast("int").alias("ordinal"))
    named = ranked.withColumn("_name", F.concat(F.col("column_name"), F.lit("_"), indicator_suffix("value")))
    clash = F.count(F.lit(1)).over(Window.partitionBy("column_name", F.lower(F.col("_name")))) > 1
    out = named.withColumn(
        "output_name",
        F.when(clash, F.concat(F.col("_name"), F.lit("_"), F.col("ordinal").cast("string"))).otherwise(F.col("_name")),
    )
    return out.select("column_name", F.col("position").cast("int"), "value", "ordinal", "output_name")


def collect_vocabulary(vocabulary: DataFrame) -> dict[str, list[tuple]]:
    """Bring a vocabulary to the driver as ``{column: [(value, output_name), ...]}`` in order.

    Each value becomes a column of the encoded table, so what the driver holds is that table's schema.
    """
    rows = vocabulary.orderBy("position", "ordinal").collect()
    out: dict[str, list[tuple]] = {}
    for r in rows:
        out.setdefault(r["column_name"], []).append((r["value"], r["output_name"]))
    return out


def one_hot(
    df: DataFrame,
    columns: Sequence[str],
    vocabulary: DataFrame | dict[str, list[tuple]] | None = None,
    keep_source: Sequence[str] = (),
) -> DataFrame:
    """Replace each column with one 0/1 column per vocabulary value, appended in vocabulary order.

    With no vocabulary one is fitted on ``df``. A value absent from the vocabulary gives 0 in
    every indicator of its column; a null matches the null category. One projection, evaluated
    inside the JVM. Source columns named in ``keep_source`` are kept beside the indicators.
    """
    if vocabulary is None:
        vocabulary = category_vocabulary(df, columns)
    vocab = vocabulary if isinstance(vocabulary, dict) else collect_vocabulary(vocabulary)
    keep = [c for c in df.columns if c not in set(columns) or c in set(keep_source)]
    indicators = []
    for c in columns:
        src = F.col(c).cast("string")
        for value, name in vocab.get(c, []):
            indicators.append(src.eqNullSafe(F.lit(value).cast("string")).cast("int").alias(name))
    return df.select(*keep, *indicators)
