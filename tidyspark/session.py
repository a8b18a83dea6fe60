"""Session settings and the shared folders jobs write to.

Jobs never invent machine-local folders: durable state (outputs, checkpoints, stream
progress) lives under the folder the cluster names in ``spark.checkpoint.dir``, or under
``spark.tidyspark.outputDir`` when that is set.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.tidyspark.outputDir"

# Settings the jobs are designed for: adaptive execution (partition coalescing, skew-join
# splitting, runtime broadcast of small sides) and a fixed session time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "tidyspark",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def durable_root(spark: SparkSession) -> str:
    """The shared folder that stays the same from session to session. Spark gives every session
    a checkpoint folder of its own inside the one that is configured."""
    return checkpoint_root(spark).rpartition("/")[0]


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables when no output folder is given."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return durable_root(spark) + "/tidyspark-outputs"


def input_tag(*parts: str) -> str:
    """A short stable name for an input, so each input gets its own output/state folder."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def default_output_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """The output folder of ``job`` run over ``source_dir``."""
    return f"{output_root(spark)}/{job}-{input_tag(source_dir)}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the checkpoint root for intermediate tables of one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.exists(hadoop_path) and system.getFileStatus(hadoop_path).isDirectory()


def finished_tables(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that hold a completely written table (Spark marks them
    with an empty file at the end of the write)."""
    if not is_folder(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in system.listStatus(hadoop_path)]
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return [name for name in names if system.exists(marker(f"{path}/{name}/_SUCCESS"))]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder of intermediate tables. Only for folders the caller created in the
    same run under ``scratch_folder``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
