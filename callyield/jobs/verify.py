"""Reconcile an ingest job's metric logs against its raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callyield.functions.names import quoted
from callyield.operators.metrics import Metric, sum_measures
from callyield.operators.shapes import union_to_schema
from callyield.outputs import Outputs
from callyield.storage.stores import Store

COUNT_MISMATCH_SCHEMA = (
    "table_name string, group string, measure string, logged bigint, counted bigint"
)


def find_count_mismatches(store: Store, outputs: Outputs) -> DataFrame:
    """Return the groups whose ``logged`` total differs from the total ``counted`` in the raw table.

    Totals are compared across all batches, so compaction does not affect the result. While the
    ingest job is running, its in-progress batch may be reported as a mismatch.
    """
    raw_df = store.read(outputs.raw)

    def reconcile_metric(metric: Metric) -> DataFrame:
        keys = [quoted(key) for key in metric.keys]
        sources = {
            "logged": store.read(outputs.log(metric)),
            "counted": metric.of(raw_df),
        }
        logged_df, counted_df = (
            df.unpivot(keys, list(metric.counts), "measure", name)
            for name, df in sources.items()
        )
        return (
            logged_df.unionByName(counted_df, allowMissingColumns=True)
            .groupBy(*keys, "measure")
            .agg(*sum_measures(*sources))
            .fillna(0, list(sources))
            .filter("logged != counted")
            .withColumns(
                {"table_name": F.lit(metric.name), "group": F.to_json(F.struct(*keys))}
            )
        )

    return union_to_schema(
        map(reconcile_metric, outputs.metrics), COUNT_MISMATCH_SCHEMA
    )
