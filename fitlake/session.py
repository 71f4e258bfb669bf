"""Session helper and the shared work folder for job outputs and stream checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "fitlake", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from measured sizes (a side becomes a broadcast only
    when its measured size is under the threshold), coalesces small shuffle partitions
    toward 128 MB and splits skewed ones; stream state is kept in RocksDB; the session clock
    is UTC. Set `shuffle_partitions` for the largest stage (adaptive execution coalesces the
    rest); a stateful stream keeps the number it first ran with in its checkpoint. Jobs
    never depend on these settings: they run in any session a caller passes in.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Streaming deduplication and KPI state live in RocksDB, off the JVM heap, so state
        # that grows with the number of user-days does not grow the executors' heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (`spark.checkpoint.dir`, or a folder set on the context).
    Only a local session without one gets a fresh temporary folder; a cluster session
    without one is an error, since a machine-local folder would not survive an executor loss.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
        root = tempfile.mkdtemp(prefix="fitlake-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/fitlake-runs/{purpose}-{uuid.uuid4().hex[:12]}"


def scale_settings(input_bytes: int, total_cores: int, shuffle_bytes_per_partition: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for an input of `input_bytes` on `total_cores` cores.

    Shuffle partitions are sized so that the largest shuffle (the raw feed after decoding,
    about the input's size before map-side combining) gives partitions near
    `shuffle_bytes_per_partition`, and at least two waves of tasks; adaptive execution
    coalesces smaller stages. Scan splits of 256 MB keep per-task overhead low on large
    lakes. Apply them when building the session: a stateful stream keeps its shuffle
    partition count in its checkpoint.
    """
    partitions = max(2 * total_cores, -(-input_bytes // shuffle_bytes_per_partition))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(shuffle_bytes_per_partition),
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
