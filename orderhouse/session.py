"""Session settings and the shared folders a job writes to.

Jobs never invent machine-local folders. Written tables go under the warehouse folder
(``spark.orderhouse.warehouse`` or, when unset, ``spark.sql.warehouse.dir``), and lineage is
cut with checkpoints in the folder named by ``spark.checkpoint.dir``. Both are read from the
session, so on a cluster they point at shared storage. A session on a cluster that names no warehouse gets its
tables beside the checkpoints; one that names neither folder is refused, because executors can't read each
other's disks.
"""

from __future__ import annotations

import os
import re
import uuid
from datetime import datetime, timezone
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.orderhouse.warehouse"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: zone-free timestamps, ANSI arithmetic and adaptive execution
# (runtime broadcast of small sides, skewed-partition splitting, partition coalescing).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keys of small batches are compared with the Bloom filters of stored tables, value by value.
    "spark.sql.parquet.pushdown.inFilterThreshold": "1000",
    # Streams that remember every order id keep them on disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "orderhouse",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; cluster deployments pass their own master."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _on_cluster(spark: SparkSession) -> bool:
    return not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master)


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    Spark's default warehouse lies in the folder where the driver was started, which executors on other machines
    don't see. On a cluster, the shared checkpoint folder takes its place.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        started_in = spark.sparkContext._jvm.java.lang.System.getProperty("user.dir")
        default = root.removeprefix("file:") == os.path.join(started_in, "spark-warehouse")
        root = (checkpoint_root(spark) if default and _on_cluster(spark) else root) + "/orderhouse"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder: ``spark.checkpoint.dir`` or the context's checkpoint folder.

    When neither is set, a local session registers a folder under its warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if _on_cluster(spark):
            raise ValueError(f"on a cluster, set {CHECKPOINT_CONF} to a folder that all executors share")
        configured = warehouse_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_id(label: str) -> str:
    """A sortable, unique folder name for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{label}-{stamp}-{uuid.uuid4().hex[:8]}"


_SCRATCH: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used where a plan must be evaluated exactly once (numbering that later steps join back
    to) and to cut long lineages: a lost executor then re-reads the written files instead of
    recomputing the whole plan. One job, unlike ``DataFrame.checkpoint``, which evaluates its
    input twice unless it is cached.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{new_run_id(label)}"
    df.write.parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    _SCRATCH[written] = path
    return written


def discard(written: DataFrame) -> None:
    """Remove the files of a table that ``materialize`` returned, once nothing reads it any more."""
    path = _SCRATCH.pop(written, None)
    if path is not None:
        spark = written.sparkSession
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
