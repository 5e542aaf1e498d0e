"""Capture files: headerless CSV with one connection record per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.lines import is_blank, parse_fields, validate_lines
from outskirts.runtime import broadcast_if_small, create_local_df
from outskirts.schema import FIELDS, ddl
from outskirts.sources.files import Location

FILE_STATS_SCHEMA = "file_name string, data_set string, n_lines bigint, n_accepted bigint, n_rejected bigint, total_bytes bigint"
_STORED_SCHEMA = (
    f"line_id bigint, origin string, file_name string, {ddl(FIELDS)}, "
    "raw_line string, n_fields int, reason string, column_name string, status string, data_set string"
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a capture file or directory tree as ``origin``, ``data_set``, ``file_name`` and ``raw_line``.

    ``origin`` is the file's full URI and ``data_set`` is its parent directory name. A capture too large for
    one file may be a directory of part files instead: ``data_set=<set>/file_name=<name>/<parts>``.
    """
    return _with_file_metadata(spark.read.text(path, recursiveFileLookup=True))


def stream_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Streaming version of :func:`read_lines`. Options such as ``maxBytesPerTrigger`` are passed to the reader."""
    return _with_file_metadata(
        spark.readStream.options(**options).text(folder, recursiveFileLookup=True)
    )


def write_lines(lines: DataFrame, folder: str, *outer_partition_cols: str) -> None:
    """Write archived lines back to captures as part files, so no single task has to write a large capture."""
    keys = [*outer_partition_cols, "data_set", "file_name"]
    lines.sortWithinPartitions(*keys, "line_id").select(
        *keys, "raw_line"
    ).write.partitionBy(*keys).text(folder)


def read_connections(spark: SparkSession, path: str) -> DataFrame:
    """Read capture files into typed records. Malformed fields become null and blank lines are skipped."""
    return parse_fields(
        read_lines(spark, path).filter(~is_blank(F.col("raw_line")))
    ).drop("origin", "raw_line")


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    def decode_segment(segment: Column) -> Column:
        return F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))

    def parse_partition_value(segment: Column) -> Column:
        return decode_segment(F.substring_index(segment, "=", -1))

    segments = F.split(F.substring_index("_metadata.file_path", "/", -3), "/")
    grandparent, parent, name = (
        decode_segment(F.try_element_at(segments, F.lit(index)))
        for index in (-3, -2, -1)
    )
    is_partitioned = parent.startswith("file_name=")
    return text_df.select(
        F.col("_metadata.file_path").alias("origin"),
        F.when(is_partitioned, parse_partition_value(grandparent))
        .otherwise(parent)
        .alias("data_set"),
        F.when(is_partitioned, parse_partition_value(parent))
        .otherwise(name)
        .alias("file_name"),
        F.col("value").alias("raw_line"),
    )


class ConnectionStore:
    """Stores valid capture lines as typed records and quarantines invalid lines unchanged.

    The data is a plain Parquet table partitioned by ``load``, ``status`` (``accepted`` or ``quarantined``)
    and ``data_set``. Each load is committed atomically with its per-file statistics.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def loads(self) -> list[int]:
        """Return the committed load numbers in ascending order."""
        return sorted(
            int(name.removeprefix("load=")) for name in self.folder.names("load=*")
        )

    def load_new_files(self, lines: DataFrame) -> None:
        """Load lines incrementally, skipping files that have already been loaded.

        Files are identified by full path. Archived lines have no path, so they use data set and file name.
        """
        lines = _add_missing_source_columns(lines)
        loads = self.loads()
        if loads:
            lines = lines.join(
                broadcast_if_small(self._tallies_by_load().select("origin")),
                "origin",
                "left_anti",
            )
        if not loads or not lines.isEmpty():
            self.load(lines, max(loads, default=-1) + 1)

    def load(self, lines: DataFrame, load_no: int) -> None:
        """Validate and write lines in a single pass. Does nothing if ``load_no`` is already committed."""
        target = self.folder / f"load={load_no}"
        if target.exists():
            return
        lines = _add_missing_source_columns(lines)
        is_rejected = F.col("reason").isNotNull()
        status = F.when(is_rejected, "quarantined").otherwise("accepted")
        df = validate_lines(lines).withColumns(
            {"raw_line": F.when(is_rejected, F.col("raw_line")), "status": status}
        )
        with target.publishing() as staging:
            df.write.partitionBy("status", "data_set").parquet(staging.path)
            _aggregate_file_stats(self._read(staging)).write.parquet(
                (staging / "_tally/files").path
            )

    def accepted(self) -> DataFrame:
        """Return the typed records that passed validation."""
        return (
            self._read(self.folder)
            .filter("status = 'accepted'")
            .select("data_set", "file_name", "line_id", *FIELDS)
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their rejection reasons."""
        rejected_df = self._read(self.folder).filter("status = 'quarantined'")
        return rejected_df.select(
            "data_set",
            "file_name",
            "line_id",
            "raw_line",
            "n_fields",
            "reason",
            "column_name",
        )

    def tallies(self) -> DataFrame:
        """Return per-file line counts (total, accepted, rejected) and total bytes of accepted connections."""
        if not self.loads():
            return create_local_df(self.folder.spark, [], FILE_STATS_SCHEMA)
        stats = self._tallies_by_load().drop("origin")
        return stats.groupBy("file_name", "data_set").agg(
            *(F.sum(name).alias(name) for name in stats.columns[2:])
        )

    def _tallies_by_load(self) -> DataFrame:
        reader = self.folder.spark.read.schema(f"{FILE_STATS_SCHEMA}, origin string")
        return reader.parquet(
            (self.folder / "load=*/_tally/files").path, recursiveFileLookup=True
        )

    def _read(self, folder: Location) -> DataFrame:
        if not folder.exists():
            return create_local_df(folder.spark, [], _STORED_SCHEMA)
        return folder.spark.read.schema(_STORED_SCHEMA).parquet(folder.path)


def _add_missing_source_columns(lines: DataFrame) -> DataFrame:
    """Add a null ``line_id`` to lines read from files, and a derived ``origin`` to archived lines."""
    defaults = {
        "line_id": F.lit(None).cast("bigint"),
        "origin": F.concat_ws("/", "data_set", "file_name"),
    }
    return lines.select(
        "*",
        *(
            value.alias(name)
            for name, value in defaults.items()
            if name not in lines.columns
        ),
    )


def _aggregate_file_stats(df: DataFrame) -> DataFrame:
    is_accepted = F.col("status") == "accepted"
    connection_bytes = F.col("src_bytes").cast("bigint") + F.col("dst_bytes")
    return df.groupBy("file_name", "data_set", "origin").agg(
        F.count("*").alias("n_lines"),
        F.count_if(is_accepted).alias("n_accepted"),
        F.count_if(~is_accepted).alias("n_rejected"),
        F.sum(F.when(is_accepted, connection_bytes).otherwise(0)).alias("total_bytes"),
    )
