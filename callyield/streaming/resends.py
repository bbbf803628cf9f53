"""Detection of payloads that a producer resent under a new offset within a short interval."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callyield.functions.clock import to_micros
from callyield.functions.hashing import digest
from callyield.operators.ordered import PrecedingAggregate, with_running_aggregates
from callyield.storage.scratch import materialize
from callyield.streaming.job import StatefulDetector

TEN_MINUTES = timedelta(minutes=10)

_ARRIVAL_ORDER = ("at", "msg_partition", "msg_offset")


class ResendDetector(StatefulDetector):
    """Matches each message to the previous identical payload, if at most ``within`` earlier.

    Messages must arrive in ``append_ts`` order. Payloads are compared by SHA-256. The state keeps
    each digest's latest occurrence until it is more than ``within`` older than the newest message.
    """

    FINDINGS = (
        "msg_partition bigint, msg_offset bigint,"
        " earlier_partition bigint, earlier_offset bigint, gap_micros bigint"
    )

    def __init__(
        self, messages: DataFrame, location: str, within: timedelta = TEN_MINUTES
    ):
        hashed_messages = messages.filter("value IS NOT NULL").select(
            digest(F.col("value")).alias("digest"),
            F.unix_micros("append_ts").alias("at"),
            "msg_partition",
            "msg_offset",
        )
        super().__init__(
            hashed_messages, location, hashed_messages.schema, self.FINDINGS
        )
        self.within = to_micros(within)

    def step(self, state: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        messages = materialize(state.unionByName(batch).distinct())
        arrival_key = F.struct(*_ARRIVAL_ORDER)
        with_previous = with_running_aggregates(
            messages,
            _ARRIVAL_ORDER,
            ["digest"],
            earlier=PrecedingAggregate(F.max, arrival_key),
        )
        resends = with_previous.filter(f"at - earlier.at <= {self.within}").selectExpr(
            "msg_partition",
            "msg_offset",
            "earlier.msg_partition AS earlier_partition",
            "earlier.msg_offset AS earlier_offset",
            "at - earlier.at AS gap_micros",
        )
        recent = messages.filter(
            F.col("at") >= messages.agg(F.max("at")).scalar() - self.within
        )
        latest = recent.groupBy("digest").agg(F.max(arrival_key).alias("latest"))
        return resends, latest.select("digest", "latest.*")

    def too_late(self, state: DataFrame, batch: DataFrame) -> DataFrame:
        latest_ts = state.agg(F.max("at")).scalar()
        last_seen = state.select("digest", F.struct(*_ARRIVAL_ORDER).alias("known"))
        late_candidates = batch.filter(F.col("at") <= latest_ts).join(
            last_seen, "digest", "left"
        )
        return late_candidates.filter(
            (F.col("at") < latest_ts) | (F.struct(*_ARRIVAL_ORDER) < F.col("known"))
        )
