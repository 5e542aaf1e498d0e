"""A versioned Parquet table with atomic batch appends and upserts."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outskirts.runtime import collect_bounded
from outskirts.sources.files import Location, read_parquet_folders

MAX_PARTITIONS = 100_000


class VersionedTable:
    """A table of immutable Parquet directories, with a manifest per version listing the active ones.

    A write adds data directories and then commits the next manifest, so a failed write leaves the
    previous version intact. Concurrent writers are not supported.

    ``partition_expr`` must be a non-null integer expression. An upsert rewrites only the affected partitions.
    """

    def __init__(
        self, folder: Location, schema: str, partition_expr: Column | None = None
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self._partition = partition_expr
        self._version = max(
            map(_parse_version, (folder / "versions").names("*.json")), default=-1
        )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the latest version, optionally limited to the given partitions."""
        manifest = self._listing()
        keys = manifest if partitions is None else partitions
        folders = (self.folder / path for key in keys for path in manifest.get(key, []))
        return read_parquet_folders(self.folder.spark, folders, self.schema)

    def partitions(self) -> list[int]:
        """Return the sorted keys of the non-empty partitions."""
        return sorted(self._listing())

    def n_folders(self) -> int:
        """Return the number of active data directories, used to decide when to compact."""
        return sum(map(len, self._listing().values()))

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._commit(df, replaced=[])

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows."""
        self._commit(df, replaced=self.partitions())

    def upsert(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_no: int | None = None,
        affected_df: DataFrame | None = None,
    ) -> None:
        """Rewrite the partitions present in ``df`` by applying ``merge_fn`` to their existing and new rows.

        The partitions of the existing rows in ``affected_df`` are rewritten too. Micro-batch ``n`` commits
        version ``n``. If that version already exists, the batch is a replay and is skipped.
        """
        next_version = self._newest_version() + 1
        if batch_no is not None and batch_no > next_version:
            raise ValueError(
                f"{self.folder.path} lacks batch {next_version}, so it cannot take batch {batch_no}"
            )
        if batch_no in (None, next_version):
            partitions = self._partitions_of(
                df if affected_df is None else df.unionByName(affected_df)
            )
            self._commit(
                merge_fn(self.read(partitions).unionByName(df)), replaced=partitions
            )

    def outdated_folders(self) -> list[str]:
        """List the directories referenced only by earlier versions, for a retention job to delete."""

        def get_data_paths(version: int) -> set[str]:
            return {path for paths in self._listing(version).values() for path in paths}

        latest_version = self._newest_version()
        stale_paths = set().union(
            *map(get_data_paths, range(latest_version))
        ) - get_data_paths(latest_version)
        return sorted((self.folder / path).path for path in stale_paths)

    def _partitions_of(self, df: DataFrame) -> list[int]:
        if self._partition is None:
            return [0]
        keys = collect_bounded(
            df.select(self._partition).distinct(), MAX_PARTITIONS, "partitions"
        )
        return [row[0] for row in keys]

    def _listing_file(self, version: int) -> Location:
        return self.folder / f"versions/{version}.json"

    def _newest_version(self) -> int:
        """Return the latest version, or -1 if none. Versions are contiguous, so no directory listing is needed."""
        while self._listing_file(self._version + 1).exists():
            self._version += 1
        return self._version

    def _listing(self, version: int | None = None) -> dict[int, list[str]]:
        version = self._newest_version() if version is None else version
        manifest = (
            json.loads(self._listing_file(version).read_text()) if version >= 0 else {}
        )
        return {int(key): paths for key, paths in manifest.items()}

    def _commit(self, df: DataFrame, replaced: Sequence[int]) -> None:
        version = self._newest_version() + 1
        data_path = f"data/{version}-{uuid.uuid4().hex}"
        keyed_df = df.to(self.schema).withColumn(
            "part", F.lit(0) if self._partition is None else self._partition
        )
        keyed_df.write.partitionBy("part").parquet((self.folder / data_path).path)

        manifest = {
            key: paths
            for key, paths in self._listing(version - 1).items()
            if key not in replaced
        }
        for name in (self.folder / data_path).names("part=*"):
            manifest.setdefault(int(name.removeprefix("part=")), []).append(
                f"{data_path}/{name}"
            )
        self._listing_file(version).publish_text(json.dumps(manifest))


def _parse_version(file_name: str) -> int:
    return int(file_name.removesuffix(".json"))
