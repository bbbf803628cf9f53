"""Capture the physical plans of write operations, which ``explain`` does not show."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each action in the block."""

    def get_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )

    executions_before, plans = get_executions(), []
    last_id = (
        executions_before.next().executionId() if executions_before.hasNext() else -1
    )
    yield plans
    executions_after = get_executions()
    while (
        executions_after.hasNext()
        and (execution := executions_after.next()).executionId() > last_id
    ):
        plans.append(execution.physicalPlanDescription())
