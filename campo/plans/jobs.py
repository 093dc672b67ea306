"""Write jobs: facts, dimensions, livestock and statistics tables, upserts and exports.

Each job reads landed data as DataFrames, writes to a warehouse folder through
:mod:`campo.sinks`, and returns a small DataFrame describing what it did. Appends are
plain distributed writes; replaces are staged; a failed write raises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campo import sinks
from campo.operators import dimensions as dim_ops
from campo.operators import livestock as lv
from campo.operators import star, stores
from campo.operators import stats as st
from campo.session import scratch_path, small_values

RAW_NAMESPACE = "rawdata"
FACT_NAMESPACE = "distribution"


# ---------------------------------------------------------------- facts and dimensions


def encode_fact(raw: DataFrame, members: DataFrame, warehouse: str, fact: str, mode: str = "append", table: str | None = None) -> DataFrame:
    """Encode raw survey rows into a fact table and write its reject report.

    ``mode`` is 'append' or 'replace' (anything else raises before any work). The market
    fact is written partitioned by harvest year. A replace is staged: the table being written
    is swapped to the new rows only after they are complete. With ``table``, a replaced fact
    becomes that catalog table instead, whose readers never find it missing. Returns the reject
    report rows as written.
    """
    sinks.check_mode(mode)
    if table and mode != "replace":
        raise ValueError("only a replaced fact can be published as a catalog table")
    spark = raw.sparkSession
    spec = star.FACTS[fact]
    dims = star.Dimensions(members)
    sinks.create_namespace(spark, warehouse, FACT_NAMESPACE)
    path = sinks.table_location(warehouse, FACT_NAMESPACE, fact)
    reject_path = sinks.table_location(warehouse, FACT_NAMESPACE, f"{fact}_rejects")
    rows = star.encode(raw, dims, spec)
    if table:
        sinks.publish(rows, table, f"{path}_versions")
    else:
        sinks.write(rows, path, mode, *(["safra"] if fact == "market" else []))
    sinks.write(star.rejects(raw, dims, spec), reject_path, mode)
    return spark.read.parquet(reject_path)


def refresh_dimensions(raw: DataFrame, members: DataFrame, path: str) -> DataFrame:
    """Write the dimension table after adding the raw labels it lacks; rerunning adds nothing.

    When ``path`` already holds a refreshed table it is the starting point, so ids handed out
    earlier stay fixed. The refreshed members (with ``is_new``) are first written to a
    scratch table, which is returned, so the result does not depend on the replaced folder.
    """
    spark = raw.sparkSession
    current = spark.read.parquet(path).select("dimension", "id", "label") if sinks.exists(spark, path) else members
    snapshot = scratch_path(spark, "dimension-refresh")
    dim_ops.refresh(raw, current).write.mode("errorifexists").parquet(snapshot)
    refreshed = spark.read.parquet(snapshot)
    sinks.replace(refreshed.select("dimension", "id", "label"), path)
    return refreshed


def write_store_directory(raw: DataFrame, warehouse: str) -> DataFrame:
    """Write the store dimension made from the purchase-place survey, in place of the old one."""
    sinks.create_namespace(raw.sparkSession, warehouse, FACT_NAMESPACE)
    path = sinks.table_location(warehouse, FACT_NAMESPACE, "local_compra")
    sinks.replace(stores.directory(raw), path)
    return raw.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- livestock tables


def livestock_schema(survey: lv.Survey) -> str:
    if survey.name == "herd":
        return "code string, year string, type_of_herd string, value bigint"
    return "code string, year string, type_of_product string, unit string, value bigint"


def load_livestock(
    replies: DataFrame,
    warehouse: str,
    survey: str,
    vocabulary: Column,
    units: Column | None = None,
    years: list[int] | None = None,
    codes: DataFrame | None = None,
) -> DataFrame:
    """Load landed replies of one livestock survey into its table, resuming pending cells only.

    ``years`` and ``codes`` (a DataFrame with ``cd_mun``) restrict the cells. Cells already
    in the table (exact (code, year) pairs) are skipped; of the rest, the latest successful
    reply per cell is appended. Replies that cannot load are recorded once in
    ``<table>_errors`` with their error class, and their cells stay pending. Returns the
    progress per year: cells requested, loaded now, failed.

    Replies are judged once and kept in the session's checkpoint folder, so that nothing is
    computed again from the table that this job appends to.
    """
    spec = lv.SURVEYS[survey]
    spark = replies.sparkSession
    sinks.create_namespace(spark, warehouse, RAW_NAMESPACE)
    path = sinks.table_location(warehouse, RAW_NAMESPACE, f"livestock_{survey}")
    err_path = f"{path}_errors"
    sinks.create_if_absent(spark, path, spark.createDataFrame([], livestock_schema(spec)).schema)
    r = replies.where(F.col("survey") == F.lit(survey))
    if years is not None:
        r = r.where(F.col("year").isin(years))
    if codes is not None:
        r = r.join(codes.select(F.col("cd_mun").cast("bigint").alias("code")).distinct(), "code", "left_semi")
    loaded = spark.read.parquet(path).select(F.col("code").cast("bigint").alias("code"), F.col("year").cast("int").alias("year")).distinct()
    r = r.join(loaded, ["code", "year"], "left_anti")
    columns = ["request_id", "survey", "year", "code", "attempt", "fetched_at", "error", "results"]
    lv.assess(r, spec, units if spec.needs_unit else None).select(columns).write.parquet(judged := scratch_path(spark, "livestock"))
    assessed = spark.read.parquet(judged)
    errors = assessed.where(F.col("error").isNotNull()).select("request_id", "survey", "year", "code", "attempt", "error")
    if sinks.exists(spark, err_path):
        errors = errors.join(spark.read.parquet(err_path).select("request_id"), "request_id", "left_anti")
    sinks.append(lv.flatten(lv.latest_per_cell(lv.successful(assessed)), spec, vocabulary, units).drop("_pos"), path)
    if not errors.isEmpty():
        sinks.append(errors, err_path)
    done = assessed.groupBy("year", "code").agg(F.max(F.col("error").isNull()).alias("done"))
    return done.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if("done").alias("n_loaded"),
        F.count_if(~F.col("done")).alias("n_failed"),
    )


# ---------------------------------------------------------------- statistics tables


def load_stat_tables(
    replies: DataFrame,
    warehouse: str,
    datasets: list[str] | None = None,
    period: str = "all",
    create: bool = True,
    reset: bool = False,
    trial_codes: list[int] | None = None,
) -> dict[str, int]:
    """Turn landed statistics replies into one long-format raw table per dataset.

    ``datasets`` selects datasets (unknown names raise); ``period`` is a period expression
    ('all', years, 'a:b' ranges); ``trial_codes`` restricts to a few municipalities for a
    trial run. Tables ``rawdata_<dataset>`` are created on their first rows; an empty
    result writes nothing. With ``reset`` each table is replaced by this run's rows, staged
    so a failure keeps the old rows. Unusable replies go to ``stat_reply_errors``. Returns
    rows written per table.
    """
    spark = replies.sparkSession
    available = small_values(replies, "dataset")
    chosen = available if datasets is None else list(datasets)
    unknown = sorted(set(chosen) - set(available))
    if unknown:
        raise ValueError(f"unknown datasets: {unknown}")
    r = replies.where(F.col("dataset").isin(chosen))
    if trial_codes:
        r = r.where(F.col("code").isin(trial_codes))
    if create:
        sinks.create_namespace(spark, warehouse, RAW_NAMESPACE)
    with_rec = st.with_records(r).cache()
    bad = with_rec.where(~F.col("usable")).select("request_id", "dataset", "code", "period", "status", "attempt")
    if not bad.isEmpty():
        sinks.append(bad, sinks.table_location(warehouse, RAW_NAMESPACE, "stat_reply_errors"))
    rows = st.table_rows(with_rec.drop("records", "usable"))
    rows = rows.where(st.period_predicate(F.col("cd_year").try_cast("int"), period)).cache()
    written = {}
    for dataset in chosen:
        part = rows.where(F.col("dataset") == F.lit(dataset))
        n = part.count()
        if n == 0:
            continue
        path = sinks.table_location(warehouse, RAW_NAMESPACE, f"rawdata_{dataset}")
        sinks.write(part, path, "replace" if reset else "append")
        written[f"rawdata_{dataset}"] = n
    rows.unpersist()
    with_rec.unpersist()
    return written


# ---------------------------------------------------------------- upserts


PART = "key_part_of_"  # column that a merged table is partitioned by, with the number of parts


def upsert(updates: DataFrame, path: str, key: list[str], order: list[str], parts: int = 32) -> DataFrame:
    """Merge ``updates`` into the table at ``path`` by ``key``: per key the row greatest in
    ``order`` wins, NULL key parts matching NULL. Rerunning with the same rows changes nothing.

    The table is partitioned by a hash of the key into ``parts`` parts, a number that is fixed
    when it is created. Only parts with updates are read and written again; the merged rows are
    complete before they replace the old ones. Without rows nothing is written.
    """
    spark, others = updates.sparkSession, [c for c in updates.columns if c not in key]
    table = spark.read.parquet(path) if sinks.exists(spark, path) else None
    column = f"{PART}{parts}" if table is None else next(c for c in table.columns if c.startswith(PART))
    part = F.pmod(F.xxhash64(*key), F.lit(int(column.removeprefix(PART)))).cast("int")
    latest = lambda rows: rows.groupBy(*key).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_w")).select(*key, "_w.*")
    latest(updates).withColumn(column, part).write.parquet(scratch := scratch_path(spark, "updates"))
    new = spark.read.parquet(scratch)
    touched = [r[0] for r in new.select(column).distinct().collect()]  # at most one per part
    if not touched:
        return new.drop(column) if table is None else table.drop(column)
    merged = new
    if table is not None:
        old = table.where(F.col(column).isin(touched)).drop(column)
        latest(old.unionByName(new.drop(column))).withColumn(column, part).write.parquet(scratch := scratch_path(spark, "merged"))
        merged = spark.read.parquet(scratch)
    spread = merged.repartition(len(touched), column)
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    return spark.read.parquet(path).drop(column)


def merge_stat_records(replies: DataFrame, path: str) -> DataFrame:
    """Upsert usable statistics records into the merged table keyed by dataset, territory,
    year, variable and categories; later fetches replace older values."""
    rec = st.records(replies, carry=("fetched_at",))
    cols = [*st.MERGE_KEY, "value", "request_id", "fetched_at", "_pos"]
    return upsert(rec.select(*cols).withColumnRenamed("_pos", "pos"), path, st.MERGE_KEY, ["fetched_at", "request_id", "pos"])


def merge_herd_rows(replies: DataFrame, vocabulary: Column, path: str) -> DataFrame:
    """Upsert rows of every successful herd reply into the herd table by (code, year, type)."""
    ok = lv.successful(lv.assess(replies, lv.SURVEYS["herd"]))
    rows = lv.flatten(ok, lv.SURVEYS["herd"], vocabulary, keep=("request_id", "fetched_at"))
    rows = rows.select("code", "year", "type_of_herd", "value", "request_id", "fetched_at", F.col("_pos").alias("pos"))
    return upsert(rows, path, ["code", "year", "type_of_herd"], ["fetched_at", "request_id", "pos"])


# ---------------------------------------------------------------- exports


def export_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``df`` as ';'-separated UTF-8 text with a header line, quoting only fields that
    hold ';', '"' or a line break (inner quotes doubled)."""
    text = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    (
        text.write.mode("errorifexists")
        .partitionBy(*partition_by)
        .option("sep", ";")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written by :func:`export_csv` back, every column as text."""
    return (
        spark.read.option("sep", ";")
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
