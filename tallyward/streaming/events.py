"""Incrementally upsert events as rows from the three feeds arrive in any order."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.config import DEFAULTS, Settings
from tallyward.keys import ITEM_KEY, PERIOD
from tallyward.operators.events import (
    EVENT_STATE_COLUMNS,
    select_best_candidates,
    to_candidates,
    merge_feed_records,
    with_flags,
    mask_owner_and_finding,
)
from tallyward.store import schemas
from tallyward.store.table import CompactedTable
from tallyward.streaming.job import StreamJob, with_batch_id

_KEY_COLUMNS = (*ITEM_KEY, PERIOD)
_EVENTS_SCHEMA = f"{schemas.EVENT_STATE}, batch_id bigint, generation int"


class EventUpsert(StreamJob):
    """Consumes a stream of staged rows and upserts only the events affected by each micro-batch.

    Selecting the best candidate is associative, so new rows need only be compared with the best so far. Spark's
    state store keeps each item's best candidates, including items not yet on the roster, so arrival order does not
    matter and a batch looks up only its own items. No stored table is read.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, root, settings)
        self._events = CompactedTable(
            spark,
            f"{root}/events",
            _EVENTS_SCHEMA,
            [PERIOD, "generation"],
            key=_KEY_COLUMNS,
            version="batch_id",
        )

    def events(self) -> DataFrame:
        return self._events.current(without=["batch_id", "generation"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_best_candidates(to_candidates(mask_owner_and_finding(stream)))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = with_flags(merge_feed_records(batch_df), self.settings).select(
            PERIOD, *EVENT_STATE_COLUMNS
        )
        self._keep(with_batch_id(events_df, batch_id), batch_id)

    def _keep(self, events_df: DataFrame, batch_id: int) -> None:
        self._events.upsert(events_df)
