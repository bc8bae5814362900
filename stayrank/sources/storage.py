"""Shared storage: scratch space that survives executor loss, and write-once output directories.

Paths go through the Hadoop FileSystem API, so any file system that Spark can write to is supported.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

_SCRATCH_NAME = f"stayrank-{uuid.uuid4().hex}"
_MIN_BYTES_PER_FILE = 2 << 20


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme and authority that Spark would use, so it resolves the same everywhere."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names in a directory, a file's own name, or an empty list if the path does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def _delete_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a uniquely named file or directory that this module created in the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        fs, hadoop_path = _resolve_hadoop_path(spark, configured_dir)
        if not current_dir.startswith(
            fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stayrank-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{_SCRATCH_NAME}/{prefix}-{uuid.uuid4().hex}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory. Call it last, before exiting."""
    _delete_owned_path(spark, f"{_get_checkpoint_dir(spark)}/{_SCRATCH_NAME}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame in the shared checkpoint directory."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class RollingCheckpoint:
    """Truncates the lineage of an iterative job's state, keeping only the latest checkpoint."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._marked: list[RDD] = []

    def mark(self, state_rdd: RDD) -> None:
        """Mark ``state_rdd`` to be checkpointed when it is first computed."""
        _get_checkpoint_dir(self.spark)
        state_rdd.checkpoint()
        self._marked.append(state_rdd)

    def drop_superseded(self) -> None:
        """Delete the checkpoints created through ``mark`` that a newer, completed checkpoint supersedes."""
        while len(self._marked) > 1 and self._marked[1].isCheckpointed():
            _delete_owned_path(self.spark, self._marked.pop(0).getCheckpointFile())


def _coalesce_for_write(df: DataFrame) -> DataFrame:
    """Repartition by estimated input size to avoid writing many small files.

    Without adaptive coalescing, every shuffle partition becomes a file, however small the input is.
    """
    conf = df.sparkSession.conf
    if all(
        conf.get(f"spark.sql.adaptive.{name}") == "true"
        for name in ("enabled", "coalescePartitions.enabled")
    ):
        return df
    plan_leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    n_bytes = sum(
        int(str(plan_leaves.apply(index).stats().sizeInBytes()))
        for index in range(plan_leaves.size())
    )
    n_files = n_bytes // _MIN_BYTES_PER_FILE + 1
    return (
        df.repartition(n_files)
        if n_files < int(conf.get("spark.sql.shuffle.partitions"))
        else df
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    _coalesce_for_write(df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so that later steps benefit from column pruning."""
    return write_table(df, new_scratch_path(df.sparkSession, "stage"))


class Workspace:
    """Context manager that holds the staging tables of one computation and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_scratch_path(spark, "work")

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        _delete_owned_path(self.spark, self._folder)

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``; the result is readable until the ``with`` block exits."""
        return write_table(df, f"{self._folder}/{uuid.uuid4().hex}")


class RollingStagingTable:
    """Stages successive versions of a table, keeping only the latest."""

    def __init__(self):
        self._path: str | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Stage ``df``, which may derive from the previous version, and then delete that version."""
        previous_path = self._path
        self._path = new_scratch_path(df.sparkSession, "stage")
        staged_df = write_table(df, self._path)
        if previous_path:
            _delete_owned_path(df.sparkSession, previous_path)
        return staged_df


def _rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, target_path = _resolve_hadoop_path(spark, new_path)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, path)[1], target_path):
        raise OSError(f"could not rename {path} to {new_path}")


def get_published_path(output_dir: str) -> str:
    """Return the directory under ``output_dir`` that holds the result of the last successful job."""
    return f"{output_dir}/current"


@contextmanager
def publishing(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield a staging directory, then rename it to ``get_published_path(output_dir)`` on success.

    Concurrent writers are not supported. A failed attempt leaves the previous result in place.
    A replaced result is archived under ``_earlier``, which Spark's readers ignore.
    """
    staging_dir = f"{output_dir}/_attempt-{uuid.uuid4().hex}"
    try:
        yield staging_dir
        if list_names(spark, get_published_path(output_dir)):
            last_version = max(
                map(int, list_names(spark, f"{output_dir}/_earlier")), default=0
            )
            _rename(
                spark,
                get_published_path(output_dir),
                f"{output_dir}/_earlier/{last_version + 1:010d}",
            )
        _rename(spark, staging_dir, get_published_path(output_dir))
    finally:
        _delete_owned_path(spark, staging_dir)


class VersionStore:
    """Versioned, write-once directories under one root. Concurrent writers are not supported.

    A version is visible only once its commit marker exists in ``_commits``, and every attempt writes
    to its own directory. Readers therefore never see partial output, a failed rerun leaves the
    previous result in place, and nothing has to be overwritten or renamed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._written_here: dict[int, str] = {}

    def committed(self) -> dict[int, str]:
        """Return the directory of every committed version, keyed by version number in ascending order."""
        names = list_names(self.spark, f"{self.root}/_commits")
        return {int(name.split("-")[0]): f"{self.root}/{name}" for name in names}

    def latest(self) -> str:
        """Return the directory of the latest committed version."""
        versions = self.committed()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return versions[max(versions)]

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[str]:
        """Yield a directory to write to, then commit it as ``version`` (by default, the next one)."""
        if version is None:
            version = max(self.committed(), default=0) + 1
        name = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.root}/{name}"
        create_file(self.spark, f"{self.root}/_commits/{name}")
        self._written_here[version] = name

    def retire(self, before: int) -> None:
        """Delete the versions below ``before`` that this instance wrote; all others are retained."""
        for version in [version for version in self._written_here if version < before]:
            name = self._written_here.pop(version)
            for path in (f"{self.root}/_commits/{name}", f"{self.root}/{name}"):
                _delete_owned_path(self.spark, path)
