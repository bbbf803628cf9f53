"""Output table definitions for an ingest job."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from callyield.operators.metrics import Metric
from callyield.storage.stores import Table


@dataclass(frozen=True)
class Outputs:
    """A raw table named ``raw_name``, plus one log table of per-batch aggregates per metric."""

    raw_name: str
    record: StructType
    metrics: tuple[Metric, ...] = ()

    def __post_init__(self):
        missing = [
            name for name in self.counted_fields if name not in self.record.names
        ]
        if missing:
            raise ValueError(
                f"the record lacks fields that the logs count: {', '.join(missing)}"
            )

    @property
    def counted_fields(self) -> list[str]:
        return list(
            dict.fromkeys(name for metric in self.metrics for name in metric.inputs)
        )

    @property
    def raw(self) -> Table:
        return Table(self.raw_name, self.record)

    def log(self, metric: Metric) -> Table:
        key_fields = [self.record[key] for key in metric.keys]
        return Table(metric.name, StructType([*key_fields, *metric.value_fields]))

    @property
    def tables(self) -> list[Table]:
        return [self.raw, *map(self.log, self.metrics)]
