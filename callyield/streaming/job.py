"""Base classes for checkpointed streaming jobs with processing-time or available-now triggers."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from callyield.functions.literals import as_struct, literal_dataframe
from callyield.session import sized_for_state
from callyield.storage.folders import Folder
from callyield.storage.scratch import short_lived_scratch
from callyield.storage.stores import BATCH_ID, ParquetStore, Table
from callyield.storage.versioned import VersionedTable


class OutputsInUse(RuntimeError):
    """The output contains data from another run, which would be double-counted or overwritten."""


class OutOfOrderError(RuntimeError):
    """A micro-batch contains rows that precede data the view has already processed."""


def for_each_batch(
    stream: DataFrame, write: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that cleans up scratch tables after each micro-batch."""

    def write_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch.sparkSession):
            write(batch, batch_id)

    return stream.writeStream.foreachBatch(write_with_cleanup)


class StreamJob(ABC):
    """A job that processes ``stream`` and resumes from ``checkpoint`` on every start."""

    uses_state_store = False

    def __init__(self, stream: DataFrame, checkpoint: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.checkpoint = checkpoint

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the job's stream writer, without a trigger or checkpoint location."""

    def start(self, every: str = "0 seconds") -> StreamingQuery:
        """Run in the background until the returned query is stopped."""
        return self._start(processingTime=every)

    def catch_up(self) -> None:
        """Process all currently available data, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger) -> StreamingQuery:
        writer = self.writer().trigger(**trigger)
        with sized_for_state(self.spark) if self.uses_state_store else nullcontext():
            return writer.start(checkpointLocation=self.checkpoint)


class LiveView(StreamJob):
    """A streaming materialized view, with its tables and checkpoint under ``location``."""

    def __init__(self, stream: DataFrame, location: str):
        super().__init__(stream, f"{location}/checkpoint")
        self.location = location

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def _start(self, **trigger) -> StreamingQuery:
        checkpoint_dir = Folder(self.spark, self.checkpoint)
        if not checkpoint_dir.exists():
            # Batch IDs restart at 0, so new batches would be mistaken for replays of earlier ones.
            if Folder(self.spark, self.location).names():
                raise OutputsInUse(
                    f"{self.location} has no checkpoint but is not empty"
                )
            checkpoint_dir.create()
        return super()._start(**trigger)


class AppendOnlyView(LiveView):
    """Writes an append-mode stream to a Parquet table with exactly-once semantics."""

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.format("parquet").option(
            "path", f"{self.location}/rows"
        )

    def result(self) -> DataFrame:
        output_dir = Folder(self.spark, f"{self.location}/rows")
        if not output_dir.exists():
            return literal_dataframe(self.spark, [], self.stream.schema)
        return self.spark.read.schema(self.stream.schema).parquet(output_dir.path)


class IncrementalView(LiveView):
    """Merges each micro-batch into a versioned table. Readers see only complete versions."""

    output_mode = "append"

    def __init__(self, stream: DataFrame, location: str, schema: StructType | str):
        super().__init__(stream, location)
        self.state = VersionedTable(self.spark, f"{location}/current", schema)

    @abstractmethod
    def fold(self, state: DataFrame, batch: DataFrame) -> DataFrame:
        """Merge ``batch`` into ``state`` and return the updated table."""

    def writer(self) -> DataStreamWriter:
        return for_each_batch(self.stream, self.write_batch).outputMode(
            self.output_mode
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.state.write(self.fold(self.state.read(before=batch_id), batch), batch_id)

    def result(self) -> DataFrame:
        return self.state.read()


class StatefulDetector(LiveView):
    """Appends findings that depend on earlier batches, tracked in a persisted state table.

    Per-key state sends all rows for a key to one task. Here the state table is merged with each
    batch using regular aggregations, so a hot key is spread across tasks. Batches must arrive in
    time order; an out-of-order batch fails the job with :class:`OutOfOrderError`.
    """

    def __init__(
        self,
        stream: DataFrame,
        location: str,
        state_schema: StructType | str,
        findings_schema: StructType | str,
    ):
        super().__init__(stream, location)
        self.state = VersionedTable(self.spark, f"{location}/state", state_schema)
        self.store = ParquetStore(self.spark, location)
        self.findings = Table("findings", as_struct(findings_schema))

    @abstractmethod
    def step(self, state: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the findings for ``batch`` and the updated state."""

    @abstractmethod
    def too_late(self, state: DataFrame, batch: DataFrame) -> DataFrame:
        """Return a non-empty DataFrame if ``batch`` has late rows relative to ``state``."""

    def writer(self) -> DataStreamWriter:
        self.store.declare(self.findings)
        return for_each_batch(self.stream, self.write_batch)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        state = self.state.read(before=batch_id)
        if batch_id and self.too_late(state, batch).count():
            raise OutOfOrderError(
                f"batch {batch_id} goes back in time, so nothing of it was stored."
                " Start this view in a new folder, with batches that follow each other in time."
            )
        findings, state = self.step(state, batch)
        self.store.put_batch(self.findings, batch_id, findings)
        self.state.write(state, batch_id)

    def snapshot(self) -> tuple[DataFrame, DataFrame]:
        """Return the findings and state as of the same batch, even while the job is running."""
        latest_batch_id = self.state.latest()
        next_batch_id = 0 if latest_batch_id is None else latest_batch_id + 1
        findings = self.store.batches_before(self.findings, next_batch_id).drop(
            BATCH_ID
        )
        return findings, self.state.read(before=next_batch_id)

    def result(self) -> DataFrame:
        return self.snapshot()[0]
