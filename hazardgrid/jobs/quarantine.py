"""Quarantine invalid records so that none are silently dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardgrid.operators.quality import with_defect_reason


def quarantine_records(records: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the accepted and quarantine tables in ``out_dir`` and return the quarantined rows.

    Both are written in one pass, as ``checked/status=accepted`` and ``checked/status=quarantine``;
    an empty partition has no directory. Both keep all raw fields, and ``reason`` is null for
    accepted rows.
    """
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantine")
    checked = with_defect_reason(records).withColumn("status", status)
    path = f"{out_dir}/checked"
    writer = checked.write.option("partitionOverwriteMode", "static").partitionBy(
        "status"
    )
    writer.parquet(path, mode="overwrite")
    stored = records.sparkSession.read.schema(checked.schema).parquet(path)
    return stored.filter("status = 'quarantine'").drop("status")
