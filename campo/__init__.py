"""Spark-native ingestion and star encoding of agricultural survey and statistics data.

The package turns landed survey files, statistics-API replies and crop-survey files
into analysis-ready tables with the DataFrame API:

- ``functions``: Column expressions that parse landed text (decimal commas, missing-value
  tokens, special symbols, strict integers).
- ``sources``: readers for landed tables, survey CSV lines and the request fetcher.
- ``operators``: DataFrame -> DataFrame building blocks (star encoding, reply flattening,
  livestock tables, crop estimates, profiling).
- ``plans``: end-to-end jobs and the named queries, each a function of ``(spark, root)``.
- ``streaming``: the same jobs run incrementally over arriving data with checkpoints.
"""
