"""The shared scratch folder, used to truncate lineage and as the default location for job output."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_folders: ContextVar[list[str]] = ContextVar("scratch folders")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, "").rstrip("/")
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not current_dir or urlsplit(configured_dir).path not in current_dir:
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="foresift-"))
    return sc.getCheckpointDir()


def resolve_job_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique job output path under the shared folder."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_folder(spark)}/job-{uuid.uuid4().hex}"
    )


def _allocate_scratch_folder(spark: SparkSession) -> str:
    folder = f"{get_shared_folder(spark)}/step-{uuid.uuid4().hex}"
    _scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables created within the block by :func:`store` and :func:`materialize_with_size_stats`."""
    created_folders: list[str] = []
    token = _scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in created_folders:
            fs, path = _resolve_hadoop_path(spark, folder)
            fs.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so that it can be reused and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_size_stats(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that Spark has accurate size statistics for join planning.

    A checkpoint keeps the size estimate of its plan. Joins multiply estimates, so in an iterative job they would
    grow to millions of digits and stall query planning.
    """
    folder = _allocate_scratch_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def store(df: DataFrame, codec: str = "snappy") -> DataFrame:
    """Like :func:`materialize_with_size_stats`, but clean up shuffle files immediately.

    Use this for intermediate results as large as their input. Spark otherwise retains shuffle files until garbage
    collection, so disk usage would accumulate across steps.
    """
    return _write_and_reload(_allocate_scratch_folder(df.sparkSession), df, codec)


def store_result(
    spark: SparkSession,
    build_fn: Callable[..., DataFrame],
    *args,
    codec: str = "snappy",
) -> DataFrame:
    """Materialize the result of ``build_fn(*args)`` as in :func:`store`, then delete its intermediate tables."""
    folder = _allocate_scratch_folder(spark)
    with scratch(spark):
        return _write_and_reload(folder, build_fn(*args), codec)


def _write_and_reload(folder: str, df: DataFrame, codec: str) -> DataFrame:
    spark = df.sparkSession
    with session_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(folder, compression=codec)
    return spark.read.schema(df.schema).parquet(folder)


def _resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob on any Hadoop-compatible file system."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def read_file(spark: SparkSession, uri: str) -> bytes:
    """Read a small file into driver memory."""
    fs, path = _resolve_hadoop_path(spark, uri)
    with closing(fs.open(path)) as input_stream:
        return bytes(input_stream.readAllBytes())


def write_file(spark: SparkSession, uri: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, path = _resolve_hadoop_path(spark, uri)
    with closing(fs.create(path, True)) as output_stream:
        output_stream.write(content)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return bool(glob_paths(spark, f"{folder}/_SUCCESS"))
