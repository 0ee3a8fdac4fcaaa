"""Session-level helpers: the shared scratch folder, file-system checks and format names."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Spark ships Avro as an external module. Its class name reaches the same reader and writer
# whether or not the short name "avro" is registered in this deployment.
_AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"
_avro_cache: dict[int, str] = {}


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables and checkpoints go there, never to a machine-local folder, so that they
    survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        # A single-machine session: its own temporary folder is shared by all its tasks.
        root = tempfile.mkdtemp(prefix="quire-scratch-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location below the scratch folder."""
    return f"{scratch_root(spark)}/quire-{label}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _fs(spark, path)
    return bool(fs.exists(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside a folder; empty when it does not exist."""
    hadoop_path, fs = _fs(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def rename(spark: SparkSession, source: str, target: str, make_parent: bool = False) -> None:
    """Atomic rename within one file system (one metadata operation on HDFS)."""
    src, fs = _fs(spark, source)
    dst, _ = _fs(spark, target)
    if make_parent:
        fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not rename {source} to {target}")


def committed(spark: SparkSession, folder: str) -> dict[str, str]:
    """Units of work recorded as done below ``folder`` by ``commit``: unit -> attempt."""
    result = {}
    for name in list_names(spark, f"{folder.rstrip('/')}/_committed"):
        if name.startswith(".") or name.endswith(".crc") or "=" not in name:
            continue
        unit, attempt = name.split("=", 1)
        result.setdefault(unit, attempt)
    return result


def commit(spark: SparkSession, folder: str, unit: str, attempt: str) -> None:
    """Record that ``attempt`` of ``unit`` finished writing (an empty marker file)."""
    write_marker(spark, f"{folder.rstrip('/')}/_committed/{unit}={attempt}")


def new_attempt() -> str:
    return uuid.uuid4().hex


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; its presence records that a step finished."""
    hadoop_path, fs = _fs(spark, path)
    fs.create(hadoop_path, True).close()


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work at least one partition per core.

    A large scan already yields many splits and is returned unchanged, with no shuffle; only an
    input with fewer partitions than the cluster's default parallelism is redistributed. A
    streaming input is returned as it is (its micro-batches are planned per batch). Meant for
    tables as they are read: counting the partitions of a join would run its shuffles.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later steps read the files instead of repeating the work, also after an executor is lost, and
    see the same rows each time.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def check_output(spark: SparkSession, path: str | None, mode: str) -> None:
    """Refuse an existing output folder unless the mode allows writing over it."""
    if not path:
        raise ValueError("an output path is required")
    if mode in ("error", "errorifexists", "default") and path_exists(spark, path):
        raise FileExistsError(f"output {path} already exists; pass mode='overwrite' to replace it")


def avro_format(spark: SparkSession) -> str:
    """The format name under which this session reads and writes Avro container files.

    The class name when the Avro module is on the class path; otherwise the short name, so that
    a missing module fails with Spark's own deployment advice.
    """
    key = id(spark)
    if key not in _avro_cache:
        jvm = spark.sparkContext._jvm
        loader = jvm.org.apache.spark.util.Utils.getContextOrSparkClassLoader()
        try:
            jvm.java.lang.Class.forName(_AVRO_CLASS, False, loader)
            _avro_cache[key] = _AVRO_CLASS
        except Exception:  # py4j raises the JVM's ClassNotFoundException
            _avro_cache[key] = "avro"
    return _avro_cache[key]
