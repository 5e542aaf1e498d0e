"""Streaming ingestion of capture files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from outskirts.sources.captures import ConnectionStore
from outskirts.sources.files import Location
from outskirts.streaming.jobs import StreamJob


class LineIngest(StreamJob):
    """Validates a stream of lines and writes it to a :class:`ConnectionStore`, one load per micro-batch."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.store = ConnectionStore(folder / "connections")

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        """Store the batch's valid lines as typed records and quarantine the rest."""
        self.store.load(batch_df, batch_no)

    def result(self) -> DataFrame:
        """Return per-file ingestion statistics."""
        return self.store.tallies()
