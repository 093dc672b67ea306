"""Session-level helpers: scratch space, size-checked broadcasts, recommended settings."""

from __future__ import annotations

import json
import uuid
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings a production session should carry; callers pass them to the builder.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Lookups that stay under this many rows are broadcast to every task; above it the join
# falls back to a shuffle join, which AQE may still turn into a broadcast at run time.
BROADCAST_MAX_ROWS = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/campo/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the session's checkpoint root and return it."""
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(f"{root}/campo/rdd")
    return root


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    Lookups (dimensions, vocabularies, unit sheets) are small by nature but come from data,
    so their size is measured, not assumed. Above the bound the frame is returned as is and
    the join shuffles.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def small_values(df: DataFrame, column: str, max_rows: int = 10_000) -> list:
    """Distinct values of a catalog-like column (dataset names, surveys) as a Python list.

    Raises when there are more than ``max_rows``: such a column is not a catalog and must be
    joined instead of inlined.
    """
    rows = df.select(column).distinct().limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{column} has more than {max_rows} distinct values")
    return sorted(r[0] for r in rows if r[0] is not None)


def lookup_map(df: DataFrame, key: str, value: str, max_rows: int = BROADCAST_MAX_ROWS) -> Column:
    """A two-column lookup (vocabulary, unit sheet) as a Column for :func:`looked_up`.

    The lookup is read once and inlined into the plan, so every task resolves keys without a
    join. Its entries lie in small maps, chosen by a checksum of the key, so that finding one
    takes as long in a large lookup as in a small one. Its size is checked first: above
    ``max_rows`` entries this raises, and :func:`translated` joins instead. Duplicate keys must agree.
    """
    rows = df.select(key, F.col(value).cast("string")).where(F.col(key).isNotNull()).distinct().limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"lookup {key} -> {value} has more than {max_rows} entries")
    parts: list[dict] = [{} for _ in range(1 + len(rows) // 8)]
    for k, v in rows:
        part = parts[crc32(k.encode()) % len(parts)]
        if part.get(k, v) != v:
            raise ValueError(f"lookup key {k!r} has two values")
        part[k] = v
    return F.from_json(F.lit(json.dumps(parts)), "array<map<string,string>>")


def _part(mapping: Column, c: Column) -> Column:
    return F.get(mapping, F.pmod(F.crc32(c.cast("binary")), F.size(mapping)).cast("int"))


def is_key(mapping: Column, c: Column) -> Column:
    """Whether a lookup made by :func:`lookup_map` holds ``c``; false for NULL."""
    return F.coalesce(F.map_contains_key(_part(mapping, c), c), F.lit(False))


def looked_up(mapping: Column, c: Column) -> Column:
    """The value that a lookup made by :func:`lookup_map` holds for ``c``, else NULL."""
    return F.try_element_at(_part(mapping, c), c)


def translated(df: DataFrame, lookup: DataFrame, *columns: str) -> DataFrame:
    """Whole-value translation of ``columns`` by a lookup of any size.

    ``lookup`` holds the old value and the new one, in this order; its keys are unique. Values
    that it lacks stay as they are. Each column is a hash join, broadcast where the lookup's
    checked size allows it.
    """
    small = bounded_broadcast(lookup.toDF("_old", "_new"))
    for column in columns:
        df = df.join(small, F.col(column) == F.col("_old"), "left").withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")
    return df


def computed_once(df: DataFrame, **columns) -> DataFrame:
    """Add columns that later filters and projections read instead of computing them again.

    Filters are otherwise pushed below a projection together with the expressions they use, so
    a parsed document would be parsed once per condition.
    """
    values = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(values)))


def translate(c, mapping):
    """Whole-value translation: the mapped text when ``c`` is a key of ``mapping``, else ``c``."""
    return F.when(is_key(mapping, c), looked_up(mapping, c)).otherwise(c)
