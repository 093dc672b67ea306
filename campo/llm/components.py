"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campo.session import scratch_path


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node that is linked to a smaller one; roots are the smallest.

    ``links`` holds ``a, b`` in any order, repeats and loops allowed. Each round ties every
    node's neighbours to the smallest of them, written to the shared checkpoint folder, until
    nothing changes; the number of rounds grows with the logarithm of the largest component.
    """
    spark = links.sparkSession
    down = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    before = None
    while True:
        path = scratch_path(spark, "components")
        down.write.parquet(path)
        down = spark.read.parquet(path)
        state = tuple(down.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
        if state == before or not state[0]:
            return down
        before = state
        both = down.union(down.select("root", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        down = smaller.union(least).distinct()
