"""Base classes for streaming jobs, covering output location, checkpointing and deduplication."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from outskirts.sources.files import Location
from outskirts.streaming.journal import DeduplicationLog


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint under one directory.

    Spark may replay the last batch on restart, so :meth:`process` must be idempotent per batch number.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        """Process one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query or resume from its checkpoint. Keywords such as ``processingTime`` set the trigger."""
        writer = stream_df.writeStream.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        return (
            (writer.trigger(**trigger) if trigger else writer)
            .foreachBatch(self.process)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()


class FeedJob(StreamJob):
    """A streaming job that deduplicates the live feed, where duplicates can arrive arbitrarily late."""

    def __init__(self, folder: Location, payload_ddl: str):
        """``payload_ddl`` declares the job-specific columns stored in the journal for each record."""
        super().__init__(folder)
        self.journal = DeduplicationLog(folder / "journal", payload_ddl)

    @abstractmethod
    def note(self, batch_df: DataFrame) -> DataFrame:
        """Return the records relevant to this job, with the columns required by the journal schema."""

    def take_in(self, batch_no: int) -> None:
        """Update any downstream outputs with the records that the batch added to the journal."""

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        """Append the batch's new records to the journal, then update the outputs from it."""
        if not self.journal.has_batch(batch_no):
            self.journal.add(self.note(batch_df), batch_no)
        self.take_in(batch_no)
