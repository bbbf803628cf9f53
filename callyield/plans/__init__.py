"""Predefined queries for the term-deposit campaign.

Every public function here takes ``(spark, data_dir)``, where ``data_dir`` holds the
Parquet tables listed in :mod:`callyield.sources.tables`, and returns a DataFrame. Intermediate
results are written to scratch space; queries that build a reusable table accept a new output
directory for it as ``keep``.

Each constant ending in ``_SQL`` is the DuckDB reference implementation of the preceding query;
the tests compare their results.
"""
