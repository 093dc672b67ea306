"""Landed API replies processed as they arrive, with Structured Streaming.

Replies land as Parquet files in a folder. Each stream reads that folder with the file
source (which records processed files in its checkpoint) and writes every micro-batch to
its own ``batch=<id>`` folder with overwrite, so a batch re-run after a failure replaces
its own output instead of duplicating it, and a restarted query resumes after the last
committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from campo.operators import livestock as lv
from campo.operators import stats as st


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def read_landed(spark: SparkSession, landing: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _run(stream: DataFrame, handler, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stat_records_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    checkpoint: str,
    output: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Flatten arriving statistics replies into long-format records, one folder per dataset.

    Records go to ``<output>/records/dataset=<name>/batch=<id>``; unusable replies go to
    ``<output>/errors``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        with_rec = st.with_records(batch)
        rows = st.table_rows(with_rec.drop("records", "usable"))
        rows.write.mode("overwrite").partitionBy("dataset").parquet(_batch_path(f"{output}/records", batch_id))
        bad = with_rec.where(~F.col("usable")).select("request_id", "dataset", "code", "period", "status", "attempt")
        bad.write.mode("overwrite").parquet(_batch_path(f"{output}/errors", batch_id))

    return _run(read_landed(spark, landing, schema, max_files_per_trigger), handle, checkpoint, "stat_records", available_now)


def herd_rows_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    checkpoint: str,
    output: str,
    vocabulary,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Flatten arriving herd replies; every successful reply's rows are appended with its
    request_id to ``<output>/rows``, failed replies with their error to ``<output>/errors``."""
    survey = lv.SURVEYS["herd"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        assessed = lv.assess(batch, survey)
        rows = lv.flatten(lv.successful(assessed), survey, vocabulary, keep=("request_id",)).drop("_pos")
        rows.write.mode("overwrite").parquet(_batch_path(f"{output}/rows", batch_id))
        errors = assessed.where(F.col("error").isNotNull()).select("request_id", "survey", "year", "code", "attempt", "error")
        errors.write.mode("overwrite").parquet(_batch_path(f"{output}/errors", batch_id))

    return _run(read_landed(spark, landing, schema, max_files_per_trigger), handle, checkpoint, "herd_rows", available_now)


def arrival_windows_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    checkpoint: str,
    output: str,
    lateness: str = "31 days",
    window: str = "1 hour",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Hourly reply counts per survey by fetch time, accepting rows up to ``lateness`` late.

    The watermark lets the state of windows older than ``lateness`` go; until then a late row
    updates its window. Update mode emits each changed window's full counts, and every
    micro-batch writes a new snapshot of the table (previous snapshot with the changed
    windows replaced) to ``<output>/batch=<id>``; :func:`read_snapshot` reads the newest.
    """
    stream = read_landed(spark, landing, schema, max_files_per_trigger).withWatermark("fetched_at", lateness)
    counts = stream.groupBy("survey", F.window("fetched_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count_if(F.col("status") == 200).alias("n_ok"),
        F.count_if(F.col("attempt") > 1).alias("n_retried"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("survey", F.col("w.start").alias("window_start"), "n_replies", "n_ok", "n_retried")
        previous = read_snapshot(batch.sparkSession, output, before=batch_id)
        if previous is not None:
            kept = previous.join(changed.select("survey", "window_start"), ["survey", "window_start"], "left_anti")
            changed = kept.unionByName(changed)
        changed.write.mode("overwrite").parquet(_batch_path(output, batch_id))

    writer = counts.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName("arrival_windows").start()


def _batches(spark: SparkSession, output: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(output)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_snapshot(spark: SparkSession, output: str, before: int | None = None) -> DataFrame | None:
    """The newest complete snapshot written by :func:`arrival_windows_stream` (optionally the
    newest one older than batch ``before``), or None."""
    ids = [i for i in _batches(spark, output) if before is None or i < before]
    return spark.read.parquet(_batch_path(output, ids[-1])) if ids else None
