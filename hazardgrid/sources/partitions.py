"""Partitioned Parquet tables updated in numbered batches, at a cost that scales with batch size.

Each batch writes new ``batch=<batch_id>-<attempt>/part=<partition>`` directories, then commits a
manifest listing the current directories of every partition. Readers use the manifest, so batches
become visible atomically and only the requested partitions are scanned. Nothing is overwritten.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazardgrid.runtime import create_small_table
from hazardgrid.sources import files

# Once a partition has this many directories at the same compaction level, they are merged into one.
# After n batches, it has about 3 log4(n) directories and its rows were rewritten log4(n) times.
_COMPACTION_THRESHOLD = 4

# Maps each partition to its (directory, compaction level) pairs, oldest first.
_Manifest = dict[int, list[tuple[str, int]]]


class PartitionedTable:
    """A table partitioned by the integer expression ``partition_expr``.

    ``arrange`` is applied on each write after the ``part`` column is added, and each file is sorted
    by ``sort_cols``. Writes are idempotent: a committed batch is left unchanged, so a job can
    replay its last batch after a restart.

    Directories written by this instance are deleted once neither of the last two batches references
    them. Those from earlier runs are never deleted; ``obsolete`` lists them for external cleanup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_expr: Column,
        arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
        sort_cols: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._part = partition_expr
        self._arrange = arrange
        self._order = sort_cols
        self._own: set[str] = set()

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the latest committed batch ID, optionally limited to IDs below ``before``."""
        if before is not None and self._is_committed(before - 1):
            return before - 1
        batch_ids = [
            batch for batch in self._batches() if before is None or batch < before
        ]
        return max(batch_ids, default=None)

    def read(
        self, parts: Iterable[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read some or all partitions from the latest snapshot, or the one ``before`` a batch."""
        manifest = self._manifest(self.last_batch(before))
        selected_parts = (
            manifest.keys() if parts is None else manifest.keys() & set(parts)
        )
        return self._scan({part: manifest[part] for part in selected_parts})

    def append(self, df: DataFrame, batch: int, arranged: bool = False) -> None:
        """Append ``df`` and compact any eligible directories in the same write.

        If ``arranged`` is true, the new rows skip ``arrange`` and are written without a shuffle.
        """
        retained = self._manifest(self.last_batch(batch))
        to_compact = {}
        for part, folders in retained.items():
            if (
                len(folders) >= _COMPACTION_THRESHOLD
                and folders[-_COMPACTION_THRESHOLD][1] == folders[-1][1]
            ):
                retained[part], to_compact[part] = (
                    folders[:-_COMPACTION_THRESHOLD],
                    folders[-_COMPACTION_THRESHOLD:],
                )
        levels = {part: folders[0][1] + 1 for part, folders in to_compact.items()}
        new_df = self._with_part(df)
        existing_df = self._with_part(self._scan(to_compact))
        df = (
            new_df.union(self._arrange(existing_df))
            if arranged
            else self._arrange(new_df.union(existing_df))
        )
        self._write(df, batch, retained, levels)

    def replace(
        self, df: DataFrame, batch: int, parts: Iterable[int] | None = None
    ) -> None:
        """Replace the given partitions with ``df``, or all partitions if ``parts`` is None."""
        manifest = self._manifest(self.last_batch(batch))
        retained_parts = set() if parts is None else manifest.keys() - set(parts)
        df = self._arrange(self._with_part(df))
        self._write(df, batch, {part: manifest[part] for part in retained_parts}, {})

    def obsolete(self) -> list[str]:
        """List directories and manifests that are safe to delete, including failed attempts."""
        recent_batches = self._batches()[-2:]
        if not recent_batches:
            return []
        entries = [*self._entries("batch=*/part=*"), *self._entries("manifests/*.json")]
        older_entries = {
            entry for entry in entries if _parse_batch_id(entry) < recent_batches[-1]
        }
        unreferenced = _find_unreferenced_paths(
            older_entries, self._needed_by(recent_batches)
        )
        return sorted(f"{self.path}/{entry}" for entry in unreferenced)

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, self._part.alias("part"))

    def _write(
        self, df: DataFrame, batch: int, retained: _Manifest, levels: dict[int, int]
    ) -> None:
        if self._is_committed(batch):
            # A streaming query only commits its state when the batch's rows are consumed.
            df.write.format("noop").mode("append").save()
            return
        attempt_dir = f"batch={batch}-{uuid.uuid4().hex[:12]}"
        if self._order:
            df = df.sortWithinPartitions("part", *self._order)
        df.write.parquet(f"{self.path}/{attempt_dir}", partitionBy="part")
        manifest = dict(retained)
        new_folders = self._entries(f"{attempt_dir}/part=*")
        for folder in new_folders:
            part = int(folder.rpartition("=")[2])
            manifest[part] = [*retained.get(part, []), (folder, levels.get(part, 0))]
        self._commit(
            batch, {part: folders for part, folders in manifest.items() if folders}
        )

        self._own |= {*(new_folders or [attempt_dir]), _get_manifest_path(batch)}
        referenced = self._needed_by([self.last_batch(batch), batch])
        for entry in _find_unreferenced_paths(self._own, referenced):
            files.delete_path(self.spark, f"{self.path}/{entry}")
        self._own &= referenced

    def _commit(self, batch: int, manifest: _Manifest) -> None:
        files.write_text_atomic(
            self.spark, f"{self.path}/{_get_manifest_path(batch)}", json.dumps(manifest)
        )

    def _is_committed(self, batch: int) -> bool:
        return files.exists(self.spark, f"{self.path}/{_get_manifest_path(batch)}")

    def _batches(self) -> list[int]:
        return sorted(map(_parse_batch_id, self._entries("manifests/*.json")))

    def _manifest(self, batch: int | None) -> _Manifest:
        if batch is None:
            return {}
        raw_manifest = json.loads(
            files.read_text(self.spark, f"{self.path}/{_get_manifest_path(batch)}")
        )
        return {int(part): folders for part, folders in raw_manifest.items()}

    def _needed_by(self, batches: list[int | None]) -> set[str]:
        folders = (
            folder
            for batch in batches
            for folder in _list_manifest_folders(self._manifest(batch))
        )
        return {*folders, *map(_get_manifest_path, batches)}

    def _entries(self, pattern: str) -> list[str]:
        """Return the paths matching a two-level glob pattern, relative to the table root."""
        paths = files.find_files(self.spark, f"{self.path}/{pattern}")
        return ["/".join(path.split("/")[-2:]) for path in paths]

    def _scan(self, manifest: _Manifest) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in _list_manifest_folders(manifest)]
        if not paths:
            return create_small_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


def _get_manifest_path(batch: int | None) -> str:
    return f"manifests/{batch}.json"


def _parse_batch_id(entry: str) -> int:
    return int(re.search(r"\d+", entry)[0])


def _list_manifest_folders(manifest: _Manifest) -> list[str]:
    return [folder for folders in manifest.values() for folder, _ in folders]


def _find_unreferenced_paths(entries: set[str], referenced: set[str]) -> set[str]:
    """Return each unreferenced entry, or its parent directory if nothing in it is referenced."""
    referenced_parents = {entry.split("/")[0] for entry in referenced}
    parents = {entry: entry.split("/")[0] for entry in entries - referenced}
    return {
        entry if parent in referenced_parents else parent
        for entry, parent in parents.items()
    }
