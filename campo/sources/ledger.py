"""A ledger of requests: a row per request and try, from which every run derives what is left.

Tries are made in rounds. A round sends every request that is still open to a service once,
judges the replies and lands them whole, before the next one begins. Waiting between tries
happens between rounds, so it holds no task. A run that stops loses at most the round it was in,
and the next run goes on from the ledger.

A service takes requests (their key, ``url`` and ``attempt``, the number of this try) and returns
them with ``status``, ``body`` and ``fetched_at``, and ``request_id`` if it numbers its replies.
A judge adds ``error``, NULL for a reply that will do, and any columns worth keeping.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campo import sinks
from campo.sources.fetch import HttpTransport, fetch

Step = Callable[[DataFrame], DataFrame]


def http_service(transport=None, partitions: int | None = None, threads_per_task: int = 8) -> Step:
    """A service that makes one call per request, spread over ``partitions`` tasks."""

    def ask(requests: DataFrame) -> DataFrame:
        numbered = requests.withColumn("prior_attempts", F.col("attempt") - 1)
        replies = fetch(numbered, transport or HttpTransport(), 1, 0.0, partitions, threads_per_task)
        return replies.drop("prior_attempts", "error")

    return ask


class Ledger:
    """The tries made for requests known by ``key``, in a folder with one part per round."""

    def __init__(self, spark: SparkSession, path: str, key: list[str]):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key

    def rounds(self) -> list[int]:
        """Rounds that landed. One that was cut short has no data files and does not count."""
        files = sinks.matching(self.spark, f"{self.path}/round=*/part-*")
        return sorted({int(re.search(r"/round=(\d+)/", f)[1]) for f in files})

    def tries(self, *rounds: int) -> DataFrame:
        """All landed replies, or those of some rounds."""
        parts = [f"{self.path}/round={n}" for n in rounds or self.rounds()]
        return self.spark.read.option("basePath", self.path).parquet(*parts)

    def open_requests(self, requests: DataFrame, budget: int) -> DataFrame:
        """Requests without a good reply, with ``attempt`` (tries so far), ``batch`` and ``tries``.

        A batch is a full budget of tries. While the last one has tries left, only requests that
        have some of it left are open; after it, all unanswered requests get a new one.
        """
        if not self.rounds():
            return requests.select("*", *[F.lit(n).alias(c) for c, n in (("attempt", 0), ("batch", 1), ("tries", 0))])
        tries = self.tries()
        last = tries.agg(F.max("batch")).first()[0]
        state = tries.groupBy(*self.key).agg(
            F.max("attempt").alias("attempt"),
            F.coalesce(F.max(F.when(F.col("batch") == last, F.col("tries"))), F.lit(0)).alias("tries"),
            F.max(F.col("error").isNull()).alias("answered"),
        )
        left = requests.join(state, self.key, "left").where(~F.coalesce("answered", F.lit(False))).drop("answered")
        stopped = not left.where((F.col("tries") > 0) & (F.col("tries") < budget)).isEmpty()
        tries_made = F.coalesce("tries", F.lit(0)) if stopped else F.lit(0)
        left = left.withColumns({"attempt": F.coalesce("attempt", F.lit(0)), "batch": F.lit(last if stopped else last + 1), "tries": tries_made})
        return left.where(F.col("tries") < budget)

    def fetch(self, requests: DataFrame, service: Step, judge: Step, budget: int, delay_seconds: float = 0.0) -> None:
        """Try every open request (its key and ``url``) until a reply will do or ``budget`` is used."""
        columns = [*self.key, "url", "attempt", "batch", "tries"]
        left, number = self.open_requests(requests, budget).select(columns), max(self.rounds(), default=0)
        first = True
        while not left.isEmpty():
            if not first:
                time.sleep(delay_seconds)
            # Waiting for replies takes longer than moving requests, so all cores share them.
            spread = left.repartition(self.spark.sparkContext.defaultParallelism, *self.key)
            asked = spread.withColumns({"attempt": F.col("attempt") + 1, "tries": F.col("tries") + 1})
            replies = judge(service(asked))
            if "request_id" not in replies.columns:
                replies = replies.withColumn("request_id", F.xxhash64("url", "attempt"))
            number, first = number + 1, False
            replies.write.mode("append").parquet(f"{self.path}/round={number}")
            left = self.tries(number).where(F.col("error").isNotNull() & (F.col("tries") < budget)).select(columns)

    def good_replies(self) -> DataFrame:
        return self.tries().where("error is null")

    def attempts(self) -> DataFrame:
        """Per request in the ledger: ``attempts`` made, and whether one was ``answered``."""
        answered = F.max(F.col("error").isNull()).alias("answered")
        return self.tries().groupBy(*self.key).agg(F.max("attempt").alias("attempts"), answered)

    def outcome(self, requests: DataFrame, *wanted: str) -> DataFrame:
        """Requests with the ``attempts`` made for them and what is wanted of the good reply."""
        found = requests.join(self.attempts().drop("answered"), self.key, "left").join(self.good_replies().select(*self.key, *wanted), self.key, "left")
        return found.select(*requests.columns, F.coalesce("attempts", F.lit(0)).alias("attempts"), *wanted)

    def failures(self) -> DataFrame:
        """One row per request that no try answered, with its last error."""
        left = self.attempts().where(~F.col("answered")).withColumnRenamed("attempts", "attempt").drop("answered")
        return self.tries().join(left, [*self.key, "attempt"]).select(*self.key, "url", F.col("attempt").alias("attempts"), "status", "error")

    def forget(self, some) -> None:
        """Drop the tries of the requests that ``some`` (a condition) selects, to ask them anew."""
        if self.rounds():
            sinks.replace(self.tries().where(~some), self.path, "round")
