"""Session helpers: where jobs may write, and how they cut lineage."""

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


# Staging tables written since the innermost ``staging`` block began.
_staged: ContextVar[list[str] | None] = ContextVar("staged", default=None)


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`materialize` writes inside the block once it ends.

    Whatever leaves the block must have been written elsewhere by then.
    """
    outer = _staged.set([])
    try:
        yield
    finally:
        for path in _staged.get():
            jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
        _staged.reset(outer)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate and output tables below it, so every executor
    (and a restarted driver) sees them. It must be set on the cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerlane/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a staging table in the shared checkpoint folder and read it back.

    Used where a result feeds several writes or a numbering pass, so it is
    computed once, and a lost executor re-reads staged files instead of
    recomputing from the feed. Unlike ``checkpoint()``, this computes the plan
    in a single job (an unpersisted RDD checkpoint runs it twice), and the
    staged Parquet keeps column statistics for adaptive planning. It is packed
    with zstd, which takes much less disk than Spark's default.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/ledgerlane/stage/{uuid.uuid4().hex}"
    if _staged.get() is not None:
        _staged.get().append(path)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def write_together(*writes: Callable[[], None]) -> None:
    """Run independent writes at the same time and wait for all of them."""
    with ThreadPoolExecutor(len(writes)) as pool:
        for job in [pool.submit(write) for write in writes]:
            job.result()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def make_folder(spark: SparkSession, path: str) -> None:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(jpath)


def join_files(spark: SparkSession, folder: str, target: str) -> None:
    """Make one file of the part files in ``folder``, in the order of their names.

    HDFS joins them without copying. On other file systems they are copied one after another.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    parts = [jvm.org.apache.hadoop.fs.Path(f"{folder}/{n}") for n in sorted(folder_names(spark, folder)) if n.startswith("part-")]
    goal = jvm.org.apache.hadoop.fs.Path(target)
    fs = goal.getFileSystem(conf)
    if fs.getScheme() == "hdfs" and parts:
        fs.rename(parts[0], goal)
        if parts[1:]:
            rest = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts) - 1)
            for i, part in enumerate(parts[1:]):
                rest[i] = part
            fs.concat(goal, rest)
        return
    out = fs.create(goal, False)
    try:
        for part in parts:
            source = fs.open(part)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, conf, False)
            finally:
                source.close()
    finally:
        out.close()


def set_modified(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's time of modification, on file systems that keep one (HDFS and local disks do)."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).setTimes(jpath, millis, -1)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing one that is there."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(jpath, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    source = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename a folder through the Hadoop file system (atomic on HDFS)."""
    jvm = spark.sparkContext._jvm
    s = jvm.org.apache.hadoop.fs.Path(src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.rename(s, d)


def build_session(app: str = "ledgerlane", master: str | None = None, **conf) -> SparkSession:
    """A session with the settings the jobs assume (UTC dates, AQE on)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        b = b.config(k, v)
    return b.getOrCreate()
