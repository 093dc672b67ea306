"""Survey CSV uploads: checked loads into the raw tables, replace loads, forward fill, and
upload followed by star encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from campo import sinks
from campo.operators import uploads as ops
from campo.plans import jobs
from campo.session import scratch_path
from campo.sources import survey_csv as csv
from campo.sources.tables import read_table

RAW_NAMESPACE = "rawdata"
FACT_NAMESPACE = "distribution"

REFERENCE_SQL_QUERIES = ("store_directory",)


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "upload_lines")


def raw_schema(source: csv.SurveySource) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in source.raw_columns])


def upload_survey_files(
    lines_df: DataFrame,
    warehouse: str,
    mode: str = "append",
    sources: list[str] | None = None,
    create: bool = True,
    encoding: str = "ISO-8859-1",
    sep: str = ";",
) -> DataFrame:
    """Load uploaded survey files into their sources' all-text raw tables.

    Every file's header is checked before anything is written; failing files load nothing
    and appear in the returned report (one row per file: source, passed, missing, extra,
    n_data_lines). ``append`` adds the data lines of every passing file; ``replace`` makes
    each source's table hold only its last passing file (files apply in file_id order),
    staged so a failure keeps the old rows, and leaves sources without a passing file as
    they were. ``create`` creates the namespace and empty tables first. ``sep`` parts the fields
    of a line. Files of a source that is not known fail. Write errors raise.
    """
    sinks.check_mode(mode)
    spark = lines_df.sparkSession
    chosen = list(csv.SOURCES) if sources is None else list(sources)
    unknown = sorted(set(chosen) - set(csv.SOURCES))
    if unknown:
        raise ValueError(f"unknown survey sources: {unknown}")
    if sources is not None:
        lines_df = lines_df.where(F.col("source").isin(chosen))
    gate = csv.header_gate(lines_df, encoding, sep).cache()
    report = gate.select("file_id", "source", "file_name", "passed", "missing", "extra", "n_data_lines")
    if create:
        sinks.create_namespace(spark, warehouse, RAW_NAMESPACE)
        for name in chosen:
            src = csv.SOURCES[name]
            sinks.create_if_absent(spark, sinks.table_location(warehouse, RAW_NAMESPACE, src.raw_table), raw_schema(src))
    rows = csv.data_rows(lines_df, gate, encoding, sep)
    if mode == "replace":
        winners = ops.last_passing_files(gate).select("file_id")
        rows = rows.join(F.broadcast(winners), "file_id", "left_semi")
        passing_sources = {r["source"] for r in gate.where("passed").select("source").distinct().collect()}
    for name in chosen:
        src = csv.SOURCES[name]
        path = sinks.table_location(warehouse, RAW_NAMESPACE, src.raw_table)
        if mode == "replace":
            if name in passing_sources:
                sinks.replace(csv.raw_table_rows(rows, src), path)
        else:
            sinks.append(csv.raw_table_rows(rows, src), path)
    return report


def survey_schema_gate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded file: whether its header matches its source and which names differ."""
    g = csv.header_gate(lines(spark, root))
    return g.select("file_id", "source", "passed", "missing", "extra", "n_data_lines")


def survey_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of every file passing the header check, mapped by header name."""
    lines_df = lines(spark, root)
    return csv.data_rows(lines_df, csv.header_gate(lines_df))


def survey_replace_load(spark: SparkSession, root: str) -> DataFrame:
    """Rows left by loading every file in replace mode: each source's last passing file."""
    lines_df = lines(spark, root)
    gate = csv.header_gate(lines_df)
    rows = csv.data_rows(lines_df, gate)
    return rows.join(F.broadcast(ops.last_passing_files(gate).select("file_id")), "file_id", "left_semi").select(
        "source", "file_id", "line_no", "fields"
    )


def upload_forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Loaded rows with each NULL field filled from the nearest earlier line of its file."""
    return ops.forward_fill(survey_csv_load(spark, root))


def load_and_encode(lines_df: DataFrame, members: DataFrame, warehouse: str) -> DataFrame:
    """Upload survey files (append), then encode the rows of this run into their facts.

    Raw tables are written first; each fact is appended to ``distribution/<fact>`` and its
    reject report to ``distribution/<fact>_rejects``. Returns one row per source: files
    passed and failed, rows loaded, fact rows written and rows rejected, all of this run.
    """
    spark = lines_df.sparkSession
    report = upload_survey_files(lines_df, warehouse, mode="append")
    counts = report.groupBy("source").agg(F.count_if("passed").alias("passed"), F.count_if(~F.col("passed")).alias("failed"))
    files = {r["source"]: (r["passed"], r["failed"]) for r in counts.collect()}
    staged = scratch_path(spark, "loaded-rows")
    csv.data_rows(lines_df, csv.header_gate(lines_df)).write.parquet(staged)
    loaded = spark.read.parquet(staged)
    summary = []
    for src in csv.SOURCES.values():
        raw = csv.raw_table_rows(loaded, src)
        tables = [sinks.table_location(warehouse, FACT_NAMESPACE, name) for name in (src.fact, f"{src.fact}_rejects")]
        before = [_row_count(spark, path) for path in tables]
        jobs.encode_fact(raw, members, warehouse, src.fact)
        written = [_row_count(spark, path) - n for path, n in zip(tables, before, strict=True)]
        summary.append((src.name, *files.get(src.name, (0, 0)), raw.count(), *written))
    schema = "source string, files_passed bigint, files_failed bigint, rows_loaded bigint, fact_rows bigint, rows_rejected bigint"
    return spark.createDataFrame(summary, schema)


def _row_count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count() if sinks.exists(spark, path) else 0


def survey_load_and_encode(spark: SparkSession, root: str) -> DataFrame:
    """Upload every landed survey file and encode each source, reporting counts per source.

    Tables are written to a fresh warehouse folder under the session's checkpoint root.
    """
    warehouse = scratch_path(spark, "survey-warehouse")
    return load_and_encode(lines(spark, root), read_table(spark, root, "dimension_members"), warehouse)


def store_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every store of the purchase-place survey with its name and company, written as a dimension."""
    return jobs.write_store_directory(read_table(spark, root, "local_compra_raw"), scratch_path(spark, "store-warehouse"))
