"""Backfill a streaming job by replaying an archived table into its input directory in batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.functions.times import epoch_day
from outskirts.sources.captures import stream_lines, write_lines
from outskirts.sources.files import Location
from outskirts.streaming.jobs import StreamJob

N_DELIVERIES = 3


def replay_records(
    df: DataFrame, sort_key: Column, input_dir: Location, n: int = N_DELIVERIES
) -> Iterator[DataFrame]:
    """Replay records as Parquet batches ordered by a numeric ``sort_key``, yielding the stream after each batch."""

    def write_parquet(staged_df: DataFrame, path: str) -> None:
        staged_df.write.partitionBy("delivery").parquet(path)

    for _ in _deliver_in_batches(df, sort_key, input_dir, n, write_parquet):
        yield input_dir.spark.readStream.schema(df.schema).parquet(
            input_dir.path, recursiveFileLookup=True
        )


def replay_feed(
    feed: DataFrame, input_dir: Location, n: int = N_DELIVERIES
) -> Iterator[DataFrame]:
    """Replay the feed in batches ordered by arrival time."""
    return replay_records(
        feed, epoch_day("received_at") * 24 + F.hour("received_at"), input_dir, n
    )


def replay_lines(
    lines: DataFrame, input_dir: Location, n: int = N_DELIVERIES
) -> Iterator[DataFrame]:
    """Replay archived lines in their original capture file format."""
    for _ in _deliver_in_batches(
        lines,
        F.col("line_id"),
        input_dir,
        n,
        lambda df, path: write_lines(df, path, "delivery"),
    ):
        yield stream_lines(input_dir.spark, input_dir.path)


def backfill(job: StreamJob, streams: Iterator[DataFrame]) -> DataFrame:
    """Resume the job from its checkpoint after each replayed batch, as a scheduler would, and return its result."""
    for stream in streams:
        job.catch_up(stream)
    return job.result()


def _deliver_in_batches(
    df: DataFrame,
    sort_key: Column,
    input_dir: Location,
    n: int,
    write: Callable[[DataFrame, str], None],
) -> Iterator[None]:
    """Stage all rows once in up to ``n`` roughly equal range partitions, then move each to ``input_dir`` in turn.

    An interrupted backfill first processes the partitions already moved, then continues with the rest.
    """
    staging_dir = input_dir.parent / "undelivered"
    if not staging_dir.exists():
        bounds = df.select(sort_key.alias("position")).approxQuantile(
            "position", [i / n for i in range(1, n)], 0.01
        )
        batch_col = sum(((sort_key > bound).cast("int") for bound in bounds), F.lit(0))
        with staging_dir.publishing() as temp_dir:
            write(df.withColumn("delivery", batch_col), temp_dir.path)
    if input_dir.exists():
        yield
    for batch_no in range(n):
        partition = f"delivery={batch_no}"
        if (staging_dir / partition).exists():
            (staging_dir / partition).move_to(input_dir / partition)
            yield
