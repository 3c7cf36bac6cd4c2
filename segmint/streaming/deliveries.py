"""Subscriber deliveries read as a stream.

Delivery files land in a folder; each job reads them with Structured Streaming, keeps its state
in the checkpoint folder it is given and writes its sink idempotently per micro-batch, so a
restart from the same checkpoint neither loses nor repeats rows. The jobs run with the
``availableNow`` trigger — everything present is processed, then the query stops — and can run
continuously with any other trigger.

* ``package_revenue_stream``: month-6 revenue per main package over the latest row of each
  subscriber. A keyed state (``applyInPandasWithState``) keeps each subscriber's current
  contribution, many subscribers to a state row; a newer delivery retracts the old contribution
  and adds the new one, and a streaming aggregation sums the changes per package.
* ``growth_counts_stream``: distinct subscribers and growers per segment (streaming
  deduplication followed by aggregation).
* ``snapshot_stream``: the latest row per subscriber (a streaming ``max_by`` aggregation whose
  changed rows are appended to a change log).
* ``quarantine_stream``: rows extracted after the run cutoff go to a quarantine table, the rest
  to the accepted table (two exactly-once file sinks).
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from segmint import spec
from segmint.functions import category_label, nan_to_null
from segmint.operators.snapshot import latest_rows
from segmint.sources.delimited import path_exists
from segmint.sources.schemas import subscriber_base


def delivery_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscriber delivery files under ``source`` (a folder or a glob) as a stream, with the
    declared subscriber schema."""
    reader = spark.readStream.schema(subscriber_base())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _batch_writer(path: str):
    """foreachBatch sink writing each micro-batch to its own folder; a replayed batch rewrites
    only its own folder, so output is exactly once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            os.path.join(path, f"batch={batch_id:012d}")
        )

    return write


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The change log written by ``_batch_writer`` (empty before the first micro-batch)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema + ", batch_id long")
    return spark.read.option("recursiveFileLookup", "true").parquet(path)


# --------------------------------------------------------------------------------------------
# Month-6 revenue per package with retraction


#: Subscribers are dealt over this many state rows by a hash. Python is called once for each of them and
#: micro-batch, not once for each subscriber.
STATE_ROWS = 1 << 12

CONTRIBUTION_SCHEMA = "main_package_id_m6 long, d_subscribers long, d_revenue double, d_values long"
STATE_SCHEMA = "subscribers array<long>, times array<long>, packages array<long>, revenues array<double>, n_values array<long>"


def _contribution_changes(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """For the subscribers of one state row: keep the newest delivery of each; when it replaces the stored one,
    emit the retraction of the old contribution and the new contribution. Batches are scanned one at a
    time, keeping only the newest rows, so a subscriber with many deliveries needs no more memory."""
    stored = {k: row for k, *row in zip(*state.get, strict=True)} if state.exists else {}
    newest: dict[int, list] = {}
    for pdf in batches:
        times = pdf[spec.EXTRACT_TS].to_numpy("datetime64[us]").astype("int64").tolist()
        columns = [pdf[c].tolist() for c in ("package", "has_package", "revenue", "n_values")]
        for k, ts, package, has_package, revenue, n_values in zip(pdf["subscriber"].tolist(), times, *columns, strict=True):
            last = newest.get(k) or stored.get(k)
            if last is None or ts > last[0]:
                newest[k] = [ts, package if has_package else None, revenue, n_values]
    if not newest:
        return
    changes = [(package, -1, -revenue, -n) for _, package, revenue, n in (stored[k] for k in newest if k in stored)]
    changes += [(package, 1, revenue, n) for _, package, revenue, n in newest.values()]
    stored |= newest
    state.update((list(stored), *map(list, zip(*stored.values(), strict=True))))
    packages, subscribers, revenues, counts = zip(*changes, strict=True)
    yield pd.DataFrame(
        {
            "main_package_id_m6": pd.array(packages, dtype="Int64"),
            "d_subscribers": subscribers,
            "d_revenue": revenues,
            "d_values": counts,
        }
    )


def package_revenue_stream(spark: SparkSession, source: str, checkpoint: str, output: str) -> DataFrame:
    """Keep month-6 revenue per main package current as deliveries stream in; returns the current
    result: ``main_package_id_m6``, ``subscribers``, ``revenue_m6`` (null when every value of the
    package's subscribers is null)."""
    amounts = [nan_to_null(F.col(c)) for c in ("total_main_rev_mth_m6", "total_ontop_rev_mth_m6")]
    package, subscriber = F.col("main_package_id_m6"), F.col(spec.KEY)
    # No column holds nulls, so whole numbers reach Python as such. Rows without a key have a state row of their own.
    rows = delivery_stream(spark, source).select(
        F.when(subscriber.isNull(), -1).otherwise(F.pmod(F.xxhash64(subscriber), F.lit(STATE_ROWS))).alias("state_row"),
        F.coalesce(subscriber, F.lit(0)).alias("subscriber"),
        spec.EXTRACT_TS,
        F.coalesce(package, F.lit(0)).alias("package"),
        package.isNotNull().alias("has_package"),
        sum(F.coalesce(a, F.lit(0.0)) for a in amounts).alias("revenue"),
        sum(a.isNotNull().cast("long") for a in amounts).alias("n_values"),
    )
    changes = rows.groupBy("state_row").applyInPandasWithState(
        _contribution_changes, CONTRIBUTION_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    totals = changes.groupBy("main_package_id_m6").agg(
        F.sum("d_subscribers").alias("subscribers"),
        F.sum("d_revenue").alias("revenue"),
        F.sum("d_values").alias("n_values"),
    )
    _run(totals.writeStream.outputMode("update").foreachBatch(_batch_writer(output)), checkpoint)
    return current_package_revenue(spark, output)


def current_package_revenue(spark: SparkSession, output: str) -> DataFrame:
    """The latest totals per package from the change log of ``package_revenue_stream``."""
    log = _read_batches(spark, output, "main_package_id_m6 long, subscribers long, revenue double, n_values long")
    current = latest_rows(log, "main_package_id_m6", "batch_id")
    return current.where(F.col("subscribers") > 0).select(
        "main_package_id_m6",
        F.col("subscribers").cast("long"),
        F.when(F.col("n_values") > 0, F.col("revenue")).alias("revenue_m6"),
    )


# --------------------------------------------------------------------------------------------
# Distinct subscribers and growers per segment


def growth_counts_stream(spark: SparkSession, source: str, checkpoint: str, output: str) -> DataFrame:
    """Running distinct subscribers and growers per segment (a key seen under two segments counts
    in both); returns the current counts."""
    rows = delivery_stream(spark, source).select(
        category_label("mobile_segment").alias("segment"),
        spec.KEY,
        (nan_to_null(F.col(spec.OUTCOME)) >= spec.GROWTH_THRESHOLD).alias("_grows"),
    )
    tagged = rows.select("segment", spec.KEY, F.lit("subscriber").alias("kind")).unionByName(
        rows.where(F.col("_grows")).select("segment", spec.KEY, F.lit("grower").alias("kind"))
    )
    distinct = tagged.dropDuplicates(["kind", "segment", spec.KEY])
    counts = distinct.groupBy("segment").agg(
        F.count_if(F.col("kind") == "subscriber").alias("subscribers"),
        F.count_if(F.col("kind") == "grower").alias("growers"),
    )
    _run(counts.writeStream.outputMode("update").foreachBatch(_batch_writer(output)), checkpoint)
    log = _read_batches(spark, output, "segment string, subscribers long, growers long")
    return latest_rows(log, "segment", "batch_id").select("segment", "subscribers", "growers")


# --------------------------------------------------------------------------------------------
# Latest row per subscriber


def snapshot_stream(spark: SparkSession, source: str, checkpoint: str, output: str) -> DataFrame:
    """Maintain the latest delivered row per subscriber; every micro-batch appends the rows whose
    latest version changed to a change log. Returns the current snapshot."""
    stream = delivery_stream(spark, source)
    payload = [c for c in stream.columns if c != spec.KEY]
    latest = stream.groupBy(spec.KEY).agg(F.max_by(F.struct(*payload), F.col(spec.EXTRACT_TS)).alias("_row"))
    changed = latest.select(spec.KEY, "_row.*")
    _run(changed.writeStream.outputMode("update").foreachBatch(_batch_writer(output)), checkpoint)
    return current_snapshot(spark, output, [spec.KEY, *payload])


def current_snapshot(spark: SparkSession, output: str, columns: list[str]) -> DataFrame:
    log = spark.read.option("recursiveFileLookup", "true").parquet(output)
    return latest_rows(log, spec.KEY, spec.EXTRACT_TS, columns).select(*columns)


# --------------------------------------------------------------------------------------------
# Late-row quarantine


def quarantine_stream(
    spark: SparkSession, source: str, cutoff: str, checkpoint: str, accepted: str, quarantine: str
) -> DataFrame:
    """Divert rows extracted after ``cutoff`` (a timestamp text) into ``quarantine`` and write
    the others to ``accepted``, both exactly-once Parquet file sinks. Returns one row per
    destination with its row count."""
    stream = delivery_stream(spark, source)
    late = F.col(spec.EXTRACT_TS) > F.lit(cutoff).cast("timestamp_ntz")
    for path, rows, name in ((accepted, stream.where(~late), "accepted"), (quarantine, stream.where(late), "quarantine")):
        _run(rows.writeStream.format("parquet").option("path", path), os.path.join(checkpoint, name))
    acc = spark.read.schema(subscriber_base()).parquet(accepted)
    qua = spark.read.schema(subscriber_base()).parquet(quarantine)
    return acc.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("accepted").alias("destination"), "rows").unionByName(
        qua.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("quarantine").alias("destination"), "rows")
    )
