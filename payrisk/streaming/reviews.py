"""Streaming updates of analysts' case dispositions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.functions.frames import run_concurrently, union
from payrisk.operators.reviews import (
    get_valid_reviews,
    get_latest_status,
    quarantined_reviews,
)
from payrisk.sources.schemas import CASE_REVIEWS_SCHEMA
from payrisk.streaming.monitor import Monitor
from payrisk.streaming.tables import PartitionedLog

# IDs increase in submission order, so a batch mostly falls into the latest few ID ranges. The
# modulo bounds the partition count even if IDs are sparse.
_ID_RANGE_PARTITION_EXPR = "pmod(coalesce(shiftright(review_id, 20), 0), 256)"


class CaseStatusMonitor(Monitor):
    """Maintains each account's latest disposition, even when reviews arrive out of order."""

    source_schema = CASE_REVIEWS_SCHEMA

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        self.reviews = PartitionedLog(
            spark,
            f"{state_dir}/reviews",
            CASE_REVIEWS_SCHEMA,
            "review_id",
            _ID_RANGE_PARTITION_EXPR,
        )
        self._status = self._table(
            "status",
            "account_key string, outcome string, review_id bigint, reviewed_at timestamp_ntz, "
            "reviewer string, n_reviews bigint",
            ["account_key"],
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        """Record new reviews, deduplicating against all history as redelivery has no time limit."""
        batch_reviews = self._landed(batch).distinct()
        existing_reviews = self.reviews.read(
            batch_id - 1, self.reviews.partitions_of(batch_reviews, batch_id - 1)
        )
        new_reviews = batch_reviews.join(existing_reviews, "review_id", "left_anti")
        reviews = self.reviews.append(batch_id, new_reviews)
        valid_reviews = get_valid_reviews(reviews)
        previous_status = self._status.matching(valid_reviews, batch_id - 1)
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(batch_id, quarantined_reviews(reviews)),
            lambda: self._status.upsert(
                batch_id, get_latest_status(union([previous_status, valid_reviews]))
            ),
        )

    def result(self) -> DataFrame:
        return self._status.current()
