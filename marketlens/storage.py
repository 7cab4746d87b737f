"""Where jobs keep the tables they write.

Jobs that land data or cut a long lineage write Parquet tables into shared
storage. Unless the caller names a folder, they use a folder under the
cluster's ``spark.checkpoint.dir``, which every executor can reach; a
machine-local temporary folder would vanish with its executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, from the session's settings."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage "
            "or pass an explicit output folder"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's output."""
    return f"{shared_dir(spark)}/marketlens/{purpose}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def existing_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """Those of a few paths at which there is a file."""
    return [path for path in paths if (found := _fs(spark, path))[0].exists(found[1])]


def move_new(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder to a place that must still be free; False, and nothing moved, if a folder is there.

    A plain rename would put the folder inside an existing one.
    """
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs, to = _fs(spark, target)
    fs.mkdirs(to.getParent())
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(fs.makeQualified(jvm.org.apache.hadoop.fs.Path(source)), fs.makeQualified(to), options)
    except Exception:
        if fs.exists(to) and fs.getFileStatus(to).isDirectory():
            return False
        raise
    return True


def input_fingerprint(table: DataFrame, *settings: str) -> str | None:
    """A name for the state of the files a table is read from, with settings; None if it reads no files.

    A file counts with its path, size and time of change, so a changed, new or
    missing file gives another name. Only file-system metadata is looked at.
    """
    spark = table.sparkSession
    files = table.inputFiles()
    if not files:
        return None
    states = []
    for folder in sorted({f.rsplit("/", 1)[0] for f in files}):
        fs, path = _fs(spark, folder)
        states += [f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in fs.listStatus(path)]
    return sha256("\n".join([*settings, *sorted(files), *sorted(states)]).encode()).hexdigest()


def stored_once(spark: SparkSession, name: str, state: str, build: Callable[[str], object]) -> str:
    """The folder of a table that is built once for each ``state`` of its input.

    ``build`` writes into the folder it is given. That folder is moved into
    place when it is complete, so a run that stops leaves no half table, and
    of two runs that build the same table at once the first one's counts.
    """
    # The setting names a folder that later sessions share; Spark gives each session one of its own below it.
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    target = f"{root.rstrip('/')}/marketlens/{name}/{state}"
    fs, path = _fs(spark, target)
    if not fs.exists(path):
        built = new_output_dir(spark, name)
        build(built)
        if not move_new(spark, built, target):
            remove_own_dir(spark, built)
    return target


def partition_values(spark: SparkSession, table_dir: str, column: str) -> set[str]:
    """Values of the ``column=value`` folders committed under ``table_dir``."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return set()
    prefix = f"{column}="
    return {
        s.getPath().getName()[len(prefix):]
        for s in fs.listStatus(root)
        if s.isDirectory() and s.getPath().getName().startswith(prefix)
    }


def commit_partitions(spark: SparkSession, staged_dir: str, table_dir: str, column: str) -> list[str]:
    """Move each staged ``column=value`` folder into the table unless it is there.

    A folder rename is atomic on HDFS and local file systems, so a partition
    is either wholly in the table or absent; a stop between renames leaves
    complete partitions only, and a rerun adds the rest. Existing partitions
    are never touched, also when two runs commit one at the same time: the
    first one's counts. Only file-system metadata passes through the driver.
    """
    fs, staged = _fs(spark, staged_dir)
    present = partition_values(spark, table_dir, column)
    committed = []
    if not fs.exists(staged):
        return committed
    for s in fs.listStatus(staged):
        name = s.getPath().getName()
        if not (s.isDirectory() and name.startswith(f"{column}=")):
            continue
        value = name[len(column) + 1:]
        if value not in present and move_new(spark, s.getPath().toString(), f"{table_dir.rstrip('/')}/{name}"):
            committed.append(value)
    return committed


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created (never an input or a store)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


class TableCache:
    """Persist intermediate tables as Parquet under a shared folder of this run.

    Calling it with a DataFrame and a name writes the rows once and returns
    a DataFrame reading them back: later stages that read an input twice
    scan the written table instead of recomputing it, and a lost executor
    recomputes from the table rather than from the raw inputs.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_output_dir(spark, "stages")
        self.written: list[str] = []

    def __call__(self, df, name: str):
        path = f"{self.root}/{name}"
        df.write.mode("overwrite").parquet(path)
        self.written.append(path)
        return self.spark.read.parquet(path)

    def drop_all_but(self, *names: str) -> None:
        """Delete the stage tables that this cache wrote, apart from the named ones."""
        keep = [f"{self.root}/{name}" for name in names]
        for path in [p for p in self.written if p not in keep]:
            remove_own_dir(self.spark, path)
            self.written.remove(path)


def no_cache(df, name: str):
    """A stand-in for ``TableCache`` that keeps the plan lazy."""
    return df
