"""Session settings the jobs rely on.

``configure`` sets what the jobs need for correct and balanced plans on any
session the caller owns: UTC as session time zone (event times are UTC
instants), adaptive execution with skew-join splitting, and a checkpoint
folder only where the cluster names none.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job applies to the session it is given.  Constraint
# propagation is off because the history plans carry many window columns and
# aliases, for which inferring constraints costs far more planning time than
# the filters it could add (none here).  Shuffle files go as soon as their query
# is done, because jobs of many steps would otherwise hold those of all steps.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# For jobs on change logs.  Small shuffle partitions are merged up to a few megabytes only: a
# history step sorts several inputs in one task, and at Spark's 64 MB (compressed) those spill.
LOG_SETTINGS = {**JOB_SETTINGS, "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}

RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    **JOB_SETTINGS,
}


def configure(spark: SparkSession, checkpoint_dir: str | None = None) -> SparkSession:
    """Apply the recommended settings; set a checkpoint folder only if none is set."""
    for k, v in RECOMMENDED.items():
        spark.conf.set(k, v)
    if checkpoint_dir is not None and not checkpoint_folder(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def prepare(spark: SparkSession, settings: dict[str, str] = JOB_SETTINGS) -> SparkSession:
    """Apply the job settings to a session a caller owns."""
    for k, v in settings.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The shared folder for cut lineage: the session's ``spark.checkpoint.dir``."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for tables a job writes on its way to a result.

    It lies under the session's checkpoint folder, else under the warehouse
    folder; a cluster shares both between its machines.
    """
    base = checkpoint_folder(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once and continue from the stored rows.

    Chained ordered scans each read their input twice (rows and chunk
    summaries); storing the input between them keeps plans small and stops
    upstream work from running again.  Uses a reliable checkpoint in the
    session's checkpoint folder when Spark has one, else a Parquet table in
    ``work_folder``.  Both survive the loss of an executor.
    """
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = work_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_blocks = threading.local()  # for each thread, the tables stored in every open ``temporary_tables`` block


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``stored`` writes within the block once it ends.

    For steps that write their results: nothing reads the tables on the way after that, and
    a job of many steps would otherwise hold those of all steps.
    """
    _blocks.open = [*getattr(_blocks, "open", []), []]
    try:
        yield
    finally:
        *_blocks.open, made = _blocks.open
        for path in made:
            p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def stored(spark: SparkSession, df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once and continue from a Parquet table in ``work_folder``.

    For rows with many or long columns: compressed columns take a small part of the
    disk that checkpointed rows take, and later steps read only the columns they use.
    """
    path = work_folder(spark, name)
    if getattr(_blocks, "open", None):
        _blocks.open[-1].append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds at least one finished Parquet file (none under ``_temporary``)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        file = files.next().getPath().toString()
        if file.endswith(".parquet") and "/_temporary/" not in file:
            return True
    return False
