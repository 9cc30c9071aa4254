"""Helpers for Spark sessions, the shared checkpoint directory and intermediate results."""

import atexit
import posixpath
import queue
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazardgrid.config import SERVICE_AREA

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # By default, aggregates over sets or strings fall back to sorting their whole input at 128
    # groups, which doubles the cost of building a grid. Each cell's group takes about 1 KB.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
        SERVICE_AREA.cells() + 1
    ),
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_REPORT_TIMEOUT_SECONDS = 2

_SHARED_FOLDER_LOCK = threading.Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    conf = {**_SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the current config of ``spark``, which remains the active session."""
    clone = spark.newSession()
    for key, value in spark.conf.getAll.items() - clone.conf.getAll.items():
        clone.conf.set(key, value)
    # PySpark makes each new session the active and default one, so restore the original.
    SparkSession(spark.sparkContext, spark._jsparkSession)
    return clone


def bind_to_session(session: SparkSession, rows: DataFrame) -> DataFrame:
    """Bind ``rows`` to ``session`` so that downstream operations use that session's config."""
    return create_small_table(session, [], rows.schema).union(rows)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Without that setting, a checkpoint folder set in code will do. Only a local session may have
    neither; it then gets a temporary folder, which is removed when the program ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SHARED_FOLDER_LOCK:
        current_dir = sc.getCheckpointDir()
        if (
            configured_dir
            and f"{posixpath.normpath(urlsplit(configured_dir).path)}/"
            not in (current_dir or "")
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="hazardgrid-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared directory."""
    return out_dir or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named SQL aggregates in the same pass.

    Spark reports observed metrics through its event queue, which may lag or drop events under load.
    On timeout, the metrics are recomputed from the checkpoint.
    """
    observation = Observation()
    metrics_queue = queue.SimpleQueue()
    agg_exprs = [
        F.expr(f"{expression} AS {name}") for name, expression in metrics.items()
    ]
    rows = materialize(rows.observe(observation, *agg_exprs))
    threading.Thread(
        target=lambda: metrics_queue.put(observation.get), daemon=True
    ).start()
    try:
        return rows, metrics_queue.get(timeout=_REPORT_TIMEOUT_SECONDS)
    except queue.Empty:
        return rows, rows.agg(*agg_exprs).first().asDict()


def run_concurrently(spark: SparkSession, actions: Sequence[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions]
    return [future.result() for future in futures]


def create_small_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small, possibly empty DataFrame whose size is known to the optimizer."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_costly_columns(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns, evaluating each expression once per row.

    Spark inlines a projected expression into every filter that references it. Generator output is
    not inlined, so the values are wrapped in a single-element array and exploded.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return (
        rows.withColumn("_values", F.explode(F.array(values)))
        .drop(*columns)
        .selectExpr("* EXCEPT (_values)", "_values.*")
    )
