"""Download jobs: build requests, fetch them with retries, land every reply, load the tables.

Both jobs keep a ledger of their requests in the warehouse. A run that was stopped goes on with
what is missing, and a later run asks again for what failed before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campo import sinks
from campo.operators import livestock as lv
from campo.operators import stats as st
from campo.plans.jobs import RAW_NAMESPACE, load_livestock
from campo.sources import catalogs
from campo.sources.ledger import Ledger, Step

FIRST_YEAR, LAST_YEAR = 2005, 2024
STATS_URL = "https://stats.example.invalid"


def manifest(catalog: DataFrame) -> DataFrame:
    """A catalog table (one classification per dataset) in the form of a catalog file."""
    classes = F.create_map(F.col("classification").cast("string"), F.col("categories"))
    return catalog.select("dataset", "table_code", F.col("variables").alias("variable"), classes.alias("classifications"))


def territory_codes(municipalities: DataFrame) -> DataFrame:
    """Distinct codes dealt to all cores: each grows into many requests."""
    codes = municipalities.select("cd_mun").where("cd_mun is not null").distinct()
    return codes.repartition(municipalities.sparkSession.sparkContext.defaultParallelism, "cd_mun")


def statistics_requests(datasets: DataFrame, municipalities: DataFrame, period: str = "all", base_url: str = STATS_URL) -> DataFrame:
    """``dataset, code, period, url`` for every dataset, municipality and year of ``period``."""
    year = F.explode(F.sequence(F.lit(FIRST_YEAR), F.lit(LAST_YEAR)))
    cells = territory_codes(municipalities).select(F.col("cd_mun").cast("bigint").alias("code"), year.alias("year"))
    cells = cells.where(st.period_predicate(F.col("year"), period))
    cells = cells.crossJoin(datasets.select("dataset")).select("dataset", "code", F.col("year").cast("string").alias("period"))
    return catalogs.stat_request_urls(cells, datasets, base_url)


def download_statistics(
    catalog: DataFrame,
    municipalities: DataFrame,
    service: Step,
    warehouse: str,
    datasets: list[str] | None = None,
    period: str = "all",
    create: bool = True,
    reset: bool = False,
    trial_codes: list[int] | None = None,
    budget: int = 5,
    delay_seconds: float = 60.0,
) -> DataFrame:
    """Download statistics datasets into ``rawdata_<dataset>``, one request per dataset,
    municipality and year.

    ``datasets`` names catalog entries (unknown names raise); ``period`` is a period expression;
    ``trial_codes`` restricts the municipalities for a trial run; ``create`` makes the namespace.
    ``reset`` empties the tables of these datasets and asks for everything again. Every reply is
    landed in ``stat_requests``. Records are appended once, however often the job runs.
    ``stat_request_errors`` holds one row per request without a good reply.

    Returns one row per request of this run: the tries made, the good reply's id and number of
    records, and the outcome: loaded, empty or failed.
    """
    spark = municipalities.sparkSession
    chosen = catalogs.select_datasets(manifest(catalog), datasets)
    names = sorted(r[0] for r in chosen.select("dataset").distinct().toLocalIterator())
    table = lambda name: sinks.table_location(warehouse, RAW_NAMESPACE, name)
    if create:
        sinks.create_namespace(spark, warehouse, RAW_NAMESPACE)
    ledger = Ledger(spark, table("stat_requests"), ["dataset", "code", "period"])
    if reset:
        for name in names:
            sinks.reset(spark, table(f"rawdata_{name}"))
        ledger.forget(F.col("dataset").isin(names))
    territories = catalogs.restrict_territories(municipalities, trial_codes, "cd_mun")
    requests = statistics_requests(chosen, territories, period)
    ledger.fetch(requests, service, st.judged, budget, delay_seconds)
    for name in names:
        new = ledger.good_replies().where((F.col("dataset") == name) & (F.col("n_records") > 0))
        if sinks.exists(spark, table(f"rawdata_{name}")):
            loaded = spark.read.parquet(table(f"rawdata_{name}")).select("request_id").distinct()
            new = new.join(loaded, "request_id", "left_anti")
        if not new.isEmpty():
            sinks.append(st.table_rows(new), table(f"rawdata_{name}"))
    result = ledger.outcome(requests, "request_id", "n_records")
    write_errors(ledger, table("stat_request_errors"))
    outcome = F.when(F.col("n_records") > 0, "loaded").when(F.col("n_records") == 0, "empty").otherwise("failed")
    return result.select("dataset", "code", "period", "url", F.col("attempts").alias("tries"), "request_id", "n_records", outcome.alias("outcome"))


def write_errors(ledger: Ledger, path: str) -> None:
    """One row per request that no try answered, in place of the rows of earlier runs."""
    if ledger.rounds():
        sinks.replace(ledger.failures(), path)


def download_livestock(
    municipalities: DataFrame,
    service: Step,
    warehouse: str,
    vocabulary: Column,
    units: Column,
    years: list[int] | None = None,
    codes: list[int] | None = None,
    budget: int = 10,
    delay_seconds: float = 0.0,
) -> DataFrame:
    """Download the three livestock surveys into their tables, one request per survey, year and
    municipality.

    ``years`` and ``codes`` restrict the requests. A try succeeds if its reply loads under the
    rules of its survey; an error page with status 200 is tried again. Every reply is landed in
    ``livestock_requests``; the tables are created if absent and only gain cells they lack.
    ``livestock_request_errors`` holds one row per request without a good reply, which the next
    run asks again. ``livestock_progress`` counts requests per survey and year.

    Returns one row per request of this run: the tries made, whether one succeeded, the good
    reply's id and the rows it adds.
    """
    spark = municipalities.sparkSession
    table = lambda name: sinks.table_location(warehouse, RAW_NAMESPACE, name)
    sinks.create_namespace(spark, warehouse, RAW_NAMESPACE)
    territories = territory_codes(catalogs.restrict_territories(municipalities, codes, "cd_mun"))
    wanted = list(range(FIRST_YEAR, LAST_YEAR + 1)) if years is None else sorted(set(years))
    requests = lv.request_urls(lv.grid(territories, list(lv.SURVEYS), wanted))
    ledger = Ledger(spark, table("livestock_requests"), ["survey", "year", "code"])
    ledger.fetch(requests, service, lambda replies: lv.judged(replies, units), budget, delay_seconds)
    if ledger.rounds():
        for survey in lv.SURVEYS:
            load_livestock(ledger.good_replies(), warehouse, survey, vocabulary, units)
    write_errors(ledger, table("livestock_request_errors"))
    result = ledger.outcome(requests, "request_id", "n_rows")
    result = result.select(
        "survey",
        "year",
        "code",
        F.col("attempts").alias("tries"),
        F.col("request_id").isNotNull().alias("loaded"),
        "request_id",
        F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"),
    )
    sinks.replace(progress(result), table("livestock_progress"))
    return result


def progress(requests: DataFrame) -> DataFrame:
    """Per survey and year: requests, those loaded, and their share in percent."""
    counts = requests.groupBy("survey", "year").agg(F.count(F.lit(1)).alias("n_requests"), F.count_if("loaded").alias("n_loaded"))
    return counts.withColumn("pct_loaded", F.round(F.col("n_loaded") * 100 / F.col("n_requests"), 5))
