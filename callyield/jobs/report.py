"""Report job: compute dashboard metrics from the raw table and the five metric logs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callyield import bank
from callyield.concurrency import run_concurrently
from callyield.functions.literals import collection_literal, literal_dataframe
from callyield.operators.metrics import Metric, volume
from callyield.operators.reports import long_crosstab, with_rank, with_share
from callyield.operators.shapes import union_to_schema
from callyield.outputs import Outputs
from callyield.storage.stores import BATCH_ID, Store, Table

_COLUMN_SCHEMA = "position int, column_name string, data_type string"
PROFILE_SCHEMA = f"{_COLUMN_SCHEMA}, n_rows bigint, n_filled bigint, n_distinct bigint"
REPORT_SCHEMA = "figure string, label string, deposit string, n bigint, ratio double, sort_pos bigint"
COMBINED_LOGS_SCHEMA = (
    "table_name string, batch_id bigint, label string, deposit string,"
    " n bigint, yes_count bigint, yes_rate double"
)


def build_dashboard(raw_df: DataFrame, logs: Mapping[Metric, DataFrame]) -> DataFrame:
    """Return one row per dashboard figure and group, aggregating each log across batches first.

    ``volume`` counts the raw rows. ``job`` ranks jobs by subscriptions. ``marital`` and
    ``education`` give shares of the subscriptions, and ``contact`` each channel's subscription
    rate. ``housing`` cross-tabulates home loans against outcomes, with 0 in empty cells.
    """

    def merge_log(metric: Metric) -> DataFrame:
        return metric.merge(logs[metric]).withColumnsRenamed(
            {metric.keys[0]: "label", metric.measure: "n", "yes_rate": "ratio"}
        )

    def compute_shares(metric: Metric) -> DataFrame:
        return with_share(merge_log(metric), "n").withColumnRenamed("share", "ratio")

    # Both operators eagerly measure their input to choose a plan.
    ranked_df, crosstab_df = run_concurrently(
        raw_df.sparkSession,
        [
            lambda: with_rank(merge_log(bank.BY_JOB), "label", "n"),
            lambda: long_crosstab(merge_log(bank.BY_HOUSING), "label", "deposit", "n"),
        ],
    )
    figures = {
        "volume": volume(raw_df).selectExpr("total_label AS label", "total_rows AS n"),
        "job": ranked_df,
        "marital": compute_shares(bank.BY_MARITAL),
        "education": compute_shares(bank.BY_EDUCATION),
        "contact": merge_log(bank.BY_CONTACT),
        "housing": crosstab_df,
    }
    tagged_dfs = (
        df.withColumn("figure", F.lit(figure)) for figure, df in figures.items()
    )
    return union_to_schema(tagged_dfs, REPORT_SCHEMA)


def read_metric_logs(store: Store, outputs: Outputs) -> dict[Metric, DataFrame]:
    """Read each metric's log, which has one row per batch and group."""
    return {metric: store.read(outputs.log(metric)) for metric in outputs.metrics}


def union_metric_logs(logs: Mapping[Metric, DataFrame]) -> DataFrame:
    """Union the five metric logs. ``label`` is a log's first key and ``n`` its main measure."""
    tagged_dfs = (
        log_df.withColumnsRenamed(
            {metric.keys[0]: "label", metric.measure: "n"}
        ).withColumn("table_name", F.lit(metric.name))
        for metric, log_df in logs.items()
    )
    return union_to_schema(tagged_dfs, COMBINED_LOGS_SCHEMA)


def build_dashboard_from_store(store: Store, outputs: Outputs) -> DataFrame:
    """Run :func:`build_dashboard` on the six tables that an ingest job wrote to ``store``."""
    return build_dashboard(store.read(outputs.raw), read_metric_logs(store, outputs))


def describe_tables(store: Store, tables: Sequence[Table]) -> DataFrame:
    """Return each table's stored schema, excluding the batch id, along with its row count."""

    def describe_table(table: Table) -> DataFrame:
        fields = (
            field for field in store.stored_schema(table) if field.name != BATCH_ID
        )
        columns = [[field.name, field.dataType.simpleString()] for field in fields]
        return (
            store.read(table)
            .agg(F.lit(table.name).alias("table_name"), F.count("*").alias("n_rows"))
            .select(
                "*", F.posexplode(collection_literal(columns, "array<array<string>>"))
            )
            .selectExpr(
                "*",
                "pos + 1 AS position",
                "col[0] AS column_name",
                "col[1] AS data_type",
            )
        )

    schema = "table_name string, position int, column_name string, data_type string, n_rows bigint"
    return union_to_schema(map(describe_table, tables), schema)


def control_totals(store: Store, outputs: Outputs) -> DataFrame:
    """Return the number of records ``n`` and distinct groups each output table accounts for."""
    raw_count_df = store.read(outputs.raw).agg(F.count("*").alias("n"))
    totals = {outputs.raw_name: raw_count_df}
    for metric, log_df in read_metric_logs(store, outputs).items():
        totals[metric.name] = metric.merge(log_df).agg(
            F.coalesce(F.sum(metric.measure), F.lit(0)).alias("n"),
            F.count("*").alias("n_groups"),
        )
    tagged_dfs = (
        df.withColumn("table_name", F.lit(name)) for name, df in totals.items()
    )
    return union_to_schema(tagged_dfs, "table_name string, n bigint, n_groups bigint")


def profile_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return each column's type and row, non-null and distinct counts under ``column_names``."""
    renamed_df = df.toDF(*(f"cell_{i}" for i in range(len(column_names))))
    # Compare timestamps as epoch microseconds, because local times repeat when DST ends.
    formats = {"timestamp": "unix_micros({})", "double": "{} + 0D"}
    exprs = (
        f"string({formats.get(dtype, '{}').format(col)})"
        for col, dtype in renamed_df.dtypes
    )
    counts_df = (
        renamed_df.selectExpr(f"posexplode(array({', '.join(exprs)})) AS (at, value)")
        .groupBy(F.expr("at + 1 AS position"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(value) AS n_filled"),
            F.expr("count(DISTINCT value) AS n_distinct"),
        )
    )
    base_types = (dtype.partition("(")[0] for _, dtype in renamed_df.dtypes)
    column_metadata = zip(
        range(1, len(column_names) + 1), column_names, base_types, strict=True
    )
    columns_df = literal_dataframe(df.sparkSession, column_metadata, _COLUMN_SCHEMA)
    return columns_df.join(counts_df, "position", "left").fillna(0)
