"""Apply review requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.store.drafts import DraftStore
from tallyward.streaming.job import StreamJob


class ReviewStream(StreamJob):
    """Streaming job that applies review requests to the drafts stored under ``root``.

    The store deduplicates requests and orders them by event time, so the stream needs no state
    to handle duplicate or late-arriving requests.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.store = DraftStore(spark, root)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.apply_reviews(batch_df)
