"""Shared storage for jobs that write intermediate or published tables.

Jobs that cut lineage or publish tables write under the folder the cluster names in
``spark.checkpoint.dir`` (shared by all executors).
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Where none is set, a cluster gets a folder in the home directory of its default file system, and
    a local session a fresh temporary one. A cluster whose default file system is each machine's own disk has no
    shared folder to fall back on, which is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = tempfile.mkdtemp(prefix="fibremart-") if re.match(r"local($|\[)", sc.master) else _cluster_dir(spark)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def _cluster_dir(spark: SparkSession) -> str:
    home = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.get(
        spark.sparkContext._jsc.hadoopConfiguration()).getHomeDirectory().toString()
    if home.startswith("file:"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return f"{home.rstrip('/')}/.fibremart-checkpoints"


def input_digest(tables: Mapping[str, DataFrame]) -> str:
    """Id of what the files behind ``tables`` hold now, from each file's path, size and modification time.

    The files are summed up by Spark, one row per table. A table that is not read from files gets a new id each time.
    """
    digest = hashlib.sha1()
    for name in sorted(tables):
        try:
            files = tables[name].select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        except AnalysisException:
            digest.update(uuid.uuid4().bytes)
            continue
        row = files.distinct().agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
        digest.update(f"{name}:{row[0]}:{row[1]}\n".encode())
    return digest.hexdigest()[:16]


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this run, under the shared folder (not yet created)."""
    return f"{shared_dir(spark)}/fibremart/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder and return it with short lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written as a compact table in the shared checkpoint folder and read back, which cuts its lineage."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (a metadata call on the Spark driver)."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty when the folder does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(jpath))


def write_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its job wrote the _SUCCESS marker)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def recommended_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings for running the jobs over ``input_bytes`` of landed data on ``total_cores`` cores.

    Shuffle partitions are sized so each holds about ``target_partition_bytes`` (at least two
    waves of tasks); adaptive execution coalesces small partitions and splits skewed join
    partitions at run time; the RocksDB state store keeps streaming de-duplication state off
    the JVM heap. Apply them when building the session.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(128 << 20),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
    }


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run (callers never pass user paths)."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
