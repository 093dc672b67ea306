"""Survey CSV files ingested as they arrive in a folder, with Structured Streaming.

Files arrive as ``<arrivals>/<source>/<file_id>-<name>.csv`` (Latin-1, ``;``-separated).
The binary-file source lists new files once per micro-batch and records them in the
checkpoint, so a restarted query never loads a file twice. Each batch splits its files into
lines, runs the same header check and parser as batch uploads, and writes passing rows to
``<output>/rows/batch=<id>`` and failed files to ``<output>/failed/batch=<id>`` with
overwrite, so a re-run batch replaces its own output.

A file is read whole by one task (the binary-file source does not split files); survey
uploads are many moderate files, so parallelism comes from the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campo.sources import survey_csv as csv

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def arrival_lines(files: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """(file_id, source, file_name, line_no, text) for every physical line of each file."""
    name = F.element_at(F.split("path", "/"), -1)
    source = F.element_at(F.split("path", "/"), -2)
    file_id = F.regexp_extract(name, r"^([0-9]+)-", 1)
    fid = F.when(file_id != "", file_id.cast("bigint")).otherwise(F.xxhash64("path"))
    text = F.decode("content", encoding)
    lines = F.split(text, "\n", -1)
    out = files.select(
        fid.alias("file_id"),
        source.alias("source"),
        F.regexp_replace(name, r"^[0-9]+-", "").alias("file_name"),
        F.posexplode(lines).alias("line_no", "text"),
    )
    return out.select("file_id", "source", "file_name", F.col("line_no").cast("int"), F.regexp_replace("text", "\r$", "").alias("text"))


def survey_file_stream(
    spark: SparkSession,
    arrivals: str,
    checkpoint: str,
    output: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest of arriving survey files (see the module docstring)."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(arrivals)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = arrival_lines(batch).cache()
        gate = csv.header_gate(lines)
        rows = csv.data_rows(lines, gate)
        rows.write.mode("overwrite").parquet(f"{output}/rows/batch={batch_id}")
        failed = gate.where(~F.col("passed")).select("file_id", "source", "file_name", "missing", "extra")
        failed.write.mode("overwrite").parquet(f"{output}/failed/batch={batch_id}")
        lines.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).queryName("survey_files")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_rows(spark: SparkSession, output: str) -> DataFrame:
    """All rows the ingest has written: (source, file_id, line_no, fields)."""
    return spark.read.parquet(f"{output}/rows").select("source", "file_id", "line_no", "fields")
