"""Table sinks over a warehouse folder: create if absent, append, staged replace, reset.

A table is a Parquet folder ``<warehouse>/<namespace>/<name>``. Appends are plain
distributed writes, refused when the types differ. A replace writes the new rows to a folder
beside the table, moves the old table aside and the new one in its place; a failure at any
point leaves or restores the old table. The old rows stay beside the table, in a hidden folder
named ``.<name>-before-<id>``, for its owner to remove. Between the two moves a reader finds no
table; :func:`publish` switches a catalog table without such a gap. Write errors always raise.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MODES = ("append", "replace")


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    return mode


def table_location(warehouse: str, namespace: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{namespace}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with ``*``."""
    fs, p = _fs(spark, pattern)
    return [str(found.getPath()) for found in fs.globStatus(p) or []]


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the current run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def create_namespace(spark: SparkSession, warehouse: str, namespace: str) -> None:
    fs, p = _fs(spark, f"{warehouse.rstrip('/')}/{namespace}")
    if not fs.exists(p):
        fs.mkdirs(p)


def create_if_absent(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Create an empty table with ``schema`` unless one exists; True when created."""
    if exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return True


# Types in the order in which one can hold the values of those before it.
WIDENING = ("int", "bigint", "double", "string")


def wider(one: str, other: str) -> str:
    """The type that holds values of both; raises for types outside the widening order."""
    if one != other and not {one, other} <= set(WIDENING):
        raise ValueError(f"no type holds both {one} and {other}")
    return one if one == other else max(one, other, key=WIDENING.index)


def append_widening(df: DataFrame, path: str) -> None:
    """Append rows whose columns or types may differ from the table's.

    Columns that either side lacks are NULL there, and a column takes the wider type. Rows that
    fit the table are appended as they are. Others change its schema, for which the table is
    written anew together with them and swapped in, so earlier rows stay readable by any reader.
    """
    spark = df.sparkSession
    if not exists(spark, path):
        return append(df, path)
    table = spark.read.parquet(path)
    old, new = dict(table.dtypes), dict(df.dtypes)
    types = {c: wider(old.get(c, new.get(c)), new.get(c, old.get(c))) for c in {**old, **new}}
    shaped = lambda rows: rows.select(*[(F.col(f"`{c}`") if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()])
    if types == old:
        return append(shaped(df), path)
    replace(shaped(table).unionByName(shaped(df)), path)


def append(df: DataFrame, path: str, *partition_by: str) -> None:
    """Append rows by column name; the table is created on the first rows.

    Raises if the rows lack columns of the table, have others, or differ in their types.
    """
    spark = df.sparkSession
    if exists(spark, path):
        target = {f.name: f.dataType for f in spark.read.parquet(path).schema}
        if unknown := [c for c in df.columns if c not in target]:
            raise ValueError(f"{path} has no columns {unknown}")
        missing = [c for c in target if c not in df.columns]
        if missing:
            raise ValueError(f"rows for {path} lack columns {missing}")
        df = df.select(*target)
        other = [f.name for f in df.schema if f.dataType.simpleString() != target[f.name].simpleString()]
        if other:
            raise ValueError(f"rows for {path} have other types in columns {other}")
    df.write.mode("append").partitionBy(*_parted(df, partition_by)).parquet(path)


def _parted(df: DataFrame, columns: tuple[str, ...]) -> tuple[str, ...]:
    """The columns to partition by: none without rows, as no file would then hold the schema."""
    return () if columns and df.isEmpty() else columns


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, p = _fs(spark, source)
    if not fs.rename(p, _fs(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def replace(df: DataFrame, path: str, *partition_by: str) -> None:
    """Replace the table's rows with ``df``: write the new rows completely, then swap them in."""
    spark, (parent, _, name) = df.sparkSession, path.rstrip("/").rpartition("/")
    mark = uuid.uuid4().hex[:12]
    new, old = f"{parent}/.{name}-new-{mark}", f"{parent}/.{name}-before-{mark}"
    try:
        df.write.mode("errorifexists").partitionBy(*_parted(df, partition_by)).parquet(new)
        if there := exists(spark, path):
            move(spark, path, old)
        try:
            move(spark, new, path)
        except Exception:
            if there:
                move(spark, old, path)
            raise
    finally:
        remove_own(spark, new)
    spark.catalog.refreshByPath(path)


def publish(df: DataFrame, table: str, folder: str) -> None:
    """Make ``df`` the rows of the catalog table ``table``, in one step for its readers.

    The rows are written to a new folder under ``folder``; then the catalog points the table
    there. Nothing is renamed, so this holds on object stores too: a reader sees the old rows or
    the new ones, and one that has begun goes on with the old files, which stay for the table's
    owner to remove. The columns must be those of the table.
    """
    spark = df.sparkSession
    if there := spark.catalog.tableExists(table):
        old = spark.table(table).dtypes
        if df.dtypes != old:
            raise ValueError(f"{table} has columns {old}, not {df.dtypes}")
    version = f"{folder.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(version)
    if there:
        location = version.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, version, "parquet")


def write(df: DataFrame, path: str, mode: str, *partition_by: str) -> None:
    check_mode(mode)
    if mode == "append":
        append(df, path, *partition_by)
    else:
        replace(df, path, *partition_by)


def reset(spark: SparkSession, path: str) -> None:
    """Empty a table and keep its schema; a failure keeps the old rows."""
    if exists(spark, path):
        replace(spark.createDataFrame([], spark.read.parquet(path).schema), path)
