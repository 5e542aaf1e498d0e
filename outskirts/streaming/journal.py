"""Deduplicate live records, regardless of how late or how often they are delivered."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from outskirts.functions.times import epoch_day
from outskirts.runtime import broadcast_if_small, collect_bounded, materialized
from outskirts.sources.files import Location, read_parquet_folders

MAX_DAYS_PER_BATCH = 100_000


class DeduplicationLog:
    """A log of all unique records seen so far, stored in Parquet partitions ``day=<first received>/batch=<n>``.

    A watermark would drop late records, and a state store without one would grow unbounded. Duplicates
    share the day the record was first received, so each batch is checked against only the day partitions
    it contains. A partition can be deleted once no more duplicates are expected for that day.
    """

    def __init__(self, folder: Location, payload_ddl: str):
        """``payload_ddl`` declares the columns stored in addition to ``record_id`` and ``received_at``."""
        self.folder = folder
        self.schema = StructType.fromDDL(
            f"record_id bigint, received_at timestamp_ntz, {payload_ddl}"
        )

    def has_batch(self, batch_no: int) -> bool:
        """Return whether the batch has been fully committed."""
        return self._receipt(batch_no).exists()

    def add(self, batch_df: DataFrame, batch_no: int) -> None:
        """Append previously unseen records. A retry after a partial write adds only the missing day partitions."""
        staging = self.folder.draft()
        columns = *self.schema.names, epoch_day("received_at").alias("day")
        # Cached partitions are read whole, at many times their disk size. Parquet reads are columnar and split-bounded.
        with materialized(batch_df.select(*columns), "batch") as incoming_df:
            day_rows = collect_bounded(
                incoming_df.select("day").distinct(),
                MAX_DAYS_PER_BATCH,
                "days in one batch",
            )
            days = sorted(row.day for row in day_rows)
            # Deduplicate first: duplicates are dropped map-side, so heavily repeated keys cannot skew the join.
            new_df = incoming_df.dropDuplicates(["record_id"])
            if any((self.folder / f"day={day}").exists() for day in days):
                new_df = new_df.join(
                    self.seen_among(incoming_df, days), "record_id", "left_anti"
                )
            new_df.write.partitionBy("day").parquet(staging.path)
        for name in staging.names("day=*"):
            (staging / name).move_to(self.folder / name / f"batch={batch_no}")
        written_days = [
            day
            for day in days
            if (self.folder / f"day={day}/batch={batch_no}").exists()
        ]
        self._receipt(batch_no).publish_text(json.dumps(written_days))

    def seen_among(self, batch_df: DataFrame, days: Iterable[int]) -> DataFrame:
        """Return the batch's ``record_id`` values that already exist in the given day partitions.

        The batch's IDs are broadcast when small enough, so the history is scanned but not shuffled.
        """
        ids = broadcast_if_small(batch_df.select("record_id").distinct())
        return self.read(days).select("record_id").join(ids, "record_id", "left_semi")

    def days(self) -> list[int]:
        """Return the days that have records, in ascending order."""
        return sorted(
            int(name.removeprefix("day=")) for name in self.folder.names("day=*")
        )

    def read(self, days: Iterable[int] | None = None) -> DataFrame:
        """Read the logged records, optionally limited to the given days."""
        folders = (
            self.folder / f"day={day}"
            for day in (self.days() if days is None else days)
        )
        return read_parquet_folders(
            self.folder.spark, filter(Location.exists, folders), self.schema
        )

    def days_of(self, batch_no: int) -> list[int]:
        """Return the days to which the batch added new records, in ascending order."""
        return json.loads(self._receipt(batch_no).read_text())

    def new_in(self, batch_no: int, days: Iterable[int] | None = None) -> DataFrame:
        """Return the records first seen in the batch, optionally limited to the given days."""
        days = self.days_of(batch_no) if days is None else days
        folders = (self.folder / f"day={day}/batch={batch_no}" for day in days)
        return read_parquet_folders(self.folder.spark, folders, self.schema)

    def _receipt(self, batch_no: int) -> Location:
        return self.folder / f"_batches/{batch_no}.json"
