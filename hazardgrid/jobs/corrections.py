"""Merge amendments into a versioned record table and keep the published results in sync."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardgrid.jobs.refresh import publish_tables
from hazardgrid.joins import materialize_lookup
from hazardgrid.operators import amendments as amending
from hazardgrid.operators import ledger
from hazardgrid.runtime import materialize_with_metrics
from hazardgrid.schemas import INPUT_TABLES, REQUIRED_FIELDS, select_fields
from hazardgrid.sources import files
from hazardgrid.sources.batches import BatchTable
from hazardgrid.sources.partitions import PartitionedTable

_AMENDMENT_SCHEMA = INPUT_TABLES["record_amendments"]
_RECORD_SCHEMA = select_fields(
    _AMENDMENT_SCHEMA, "record_id", *REQUIRED_FIELDS, "amendment_id"
)


class RecordStore:
    """Versioned party records. Version 0 is the base data; each merge with changes adds a version.

    ``base_records`` is read in place and must not change while the store is in use. A merge
    persists only the amendments that take effect, so its cost is independent of the record count.
    Deletes are kept as tombstones, so a late-arriving older upsert cannot restore a deleted
    record. All writes are atomic.

    The record table is hash-partitioned into ``buckets``, by default one per shuffle partition. The
    bucket count is persisted on first use and reused afterwards.
    """

    def __init__(
        self, base_records: DataFrame, base_dir: str, buckets: int | None = None
    ) -> None:
        spark = self._spark = base_records.sparkSession
        self.folder = base_dir
        self._delivered = base_records
        self._applied = BatchTable(spark, f"{base_dir}/applied", _AMENDMENT_SCHEMA)
        self._set_aside = BatchTable(spark, f"{base_dir}/set_aside", _AMENDMENT_SCHEMA)
        self._ledgers = BatchTable(
            spark, f"{base_dir}/ledger", ledger.build_ledger(base_records).schema
        )

        buckets_path = f"{base_dir}/buckets.txt"
        if not files.exists(spark, buckets_path):
            buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
            files.write_text_atomic(spark, buckets_path, str(buckets))
        self._bucket = F.pmod(
            F.xxhash64("record_id"), F.lit(int(files.read_text(spark, buckets_path)))
        )
        self._table = PartitionedTable(
            spark,
            f"{base_dir}/records",
            _RECORD_SCHEMA,
            self._bucket,
            arrange=lambda df: df.hint("rebalance", "part"),
        )

    def version(self) -> int:
        """Return the current version: the number of completed merges that made changes."""
        return max(self._applied.numbers(), default=0)

    def merge(self, amendments: DataFrame) -> None:
        """Apply amendments idempotently. The result is independent of their order and batching."""
        unsupported = amendments.filter(~amending.is_applicable()).distinct()
        self._set_aside.append(
            unsupported.join(self.set_aside(), "amendment_id", "left_anti")
        )

        applied = self._applied.read()
        matching_applied = applied.join(
            amendments.select("record_id").distinct(), "record_id", "left_semi"
        )
        latest = amending.get_latest_amendments(
            amendments.unionByName(matching_applied)
        )
        new_amendments, metrics = materialize_with_metrics(
            latest.join(applied, "amendment_id", "left_anti"), amendments="count(*)"
        )
        if metrics["amendments"]:
            self._applied.write(new_amendments, self.version() + 1)

    def set_aside(self) -> DataFrame:
        """Return the deduplicated amendments with an unknown change kind, for manual review."""
        return self._set_aside.read()

    def table(self) -> DataFrame:
        """Return the persisted table of current records, refreshing it if stale.

        A refresh reads and rewrites only the buckets with records amended since the last write.
        """
        version = self.version()
        stored_version = self._table.last_batch()
        if stored_version is None:
            self._table.replace(self._records(version), version)
        elif stored_version < version:
            changes = self._applied.read(first=stored_version + 1, last=version)
            affected_buckets = [
                bucket
                for (bucket,) in changes.select(self._bucket).distinct().collect()
            ]
            merged = amending.merge_amendments(
                self._table.read(affected_buckets), changes
            )
            self._table.replace(merged, version, affected_buckets)
        return self._table.read()

    def grid(self, version: int | None = None) -> DataFrame:
        """Return the grid with all its columns as of ``version``, by default the current one."""
        return ledger.ledger_to_grid(
            self._ledger(self.version() if version is None else version)
        )

    def publish(self) -> None:
        """Publish the five outputs for the current version to the store's directory.

        It can then be used as a results directory. This is a no-op if the outputs are up to date.
        """
        version = self.version()
        marker_path = f"{self.folder}/published/{version}"
        if not files.exists(self._spark, marker_path):
            totals = self._ledger(version)
            publish_tables(
                ledger.ledger_to_grid(totals),
                ledger.ledger_to_tally(totals),
                self.folder,
            )
            files.write_text_atomic(self._spark, marker_path, "")

    def _ledger(self, version: int) -> DataFrame:
        """Return the ledger for a version, computing and persisting it if missing.

        It is updated incrementally from the latest earlier ledger. Only records amended since then
        are parsed: their old contribution is subtracted and their new one added.
        """
        stored_version = max(
            (v for v in self._ledgers.numbers() if v <= version), default=None
        )
        if stored_version == version:
            return self._ledgers.batch(version)
        if stored_version is None:
            return self._ledgers.write(
                ledger.build_ledger(self._records(version)), version
            )
        changes = self._applied.read(first=stored_version + 1, last=version)
        amended_ids = materialize_lookup(changes.select("record_id").distinct())
        old_records = self._records(stored_version).join(
            amended_ids, "record_id", "left_semi"
        )
        upserts = amending.get_latest_amendments(changes).filter(
            F.col("change_kind") == amending.UPSERT
        )
        totals = amending.adjust_totals(
            self._ledgers.batch(stored_version),
            ledger.build_ledger(old_records),
            ledger.build_ledger(upserts),
            ledger.LEDGER_KEYS,
        )
        return self._ledgers.write(totals, version)

    def _records(self, version: int) -> DataFrame:
        return amending.merge_amendments(
            self._delivered, self._applied.read(last=version)
        )
