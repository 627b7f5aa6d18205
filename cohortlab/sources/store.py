"""A folder of named tables that are replaced atomically.

Each write of a table goes to a fresh, time-ordered version folder.  Spark's
file committer writes the ``_SUCCESS`` marker only after every file of the
job is in place, and a reader always resolves the newest version that has the
marker.  So a reader sees either the old or the new version, never a
half-written one, and a job stopped part-way leaves an unmarked folder that
no reader resolves; its rerun simply writes a newer version.  Nothing is
deleted: older versions may still be read by running jobs, and pruning them
is left to the storage retention policy.

A table kept current by a stream or by loads is one plain Parquet folder to
which each batch appends its rows, stamped with the batch's number: the new
state of the keys that it changed, of which ``newest_rows`` reads the latest,
or what it adds to each key, of which ``last_tries`` leaves out what was
written twice.  Its owner can rewrite it with one row per key whenever no
stream runs on it.

The root comes from the caller or, by default, from the session's
``spark.checkpoint.dir``, the shared folder that every executor can reach.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's shared work folder.

    It is ``spark.checkpoint.dir`` when the cluster names one, else the
    checkpoint folder already set on the context.  Only a local session with
    neither (as in tests) gets a new local folder, made once per Spark context
    and used as the checkpoint folder as well; on a cluster a machine-local
    folder would not be reachable by the executors, so that is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    root = root or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that every executor can reach")
        root = _LOCAL_ROOTS.setdefault(id(sc), tempfile.mkdtemp(prefix="cohortlab-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def input_tag(data_dir: str) -> str:
    """A short name for an input folder, which keeps the stored tables of different folders apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as Parquet under the shared folder and read back, so later reads load only their columns.

    The copies lie under ``cohortlab-work`` and are of no use once the
    session has ended; the storage's retention rule should remove them a day or so later.
    """
    shared_root(df.sparkSession)
    path = f"{shared_root(df.sparkSession)}/cohortlab-work/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    """Named tables under one root folder, each replaced atomically on write."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_root(spark)}/cohortlab-tables").rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- file-system helpers -------------------------------------------------
    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    # -- table API ------------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_path(self, name: str) -> str | None:
        """Path of the newest committed version of ``name``, or None."""
        tdir = self._Path(self.table_dir(name))
        fs = self._fs(self.table_dir(name))
        if not fs.exists(tdir):
            return None
        versions = sorted(
            (st.getPath().getName() for st in fs.listStatus(tdir) if st.isDirectory()),
            reverse=True,
        )
        for v in versions:
            if v.startswith("v") and fs.exists(self._Path(f"{self.table_dir(name)}/{v}/_SUCCESS")):
                return f"{self.table_dir(name)}/{v}"
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def _new_version(self, name: str) -> str:
        return f"{self.table_dir(name)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Writes ``df`` as a new version of ``name`` and returns the stored rows, read back."""
        path = self._new_version(name)
        writer = df.write.mode("error").format("parquet").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return self.spark.read.parquet(path)

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(path)


# -- tables that grow by updated rows ------------------------------------------------------
def start_updates(spark: SparkSession, path: str, schema: StructType, stamp: str) -> None:
    """Makes the table of updates at ``path`` with no rows, unless it is there already."""
    spark.createDataFrame([], StructType([*schema.fields, StructField(stamp, LongType())])).write.mode("ignore").parquet(path)


def add_updates(rows: DataFrame, path: str, stamp: str, number: int) -> None:
    """Appends the current state of the keys that changed, or what is added to them, stamped with a number that grows from update to update."""
    rows.withColumn(stamp, F.lit(number).cast("long")).write.mode("append").option("compression", "zstd").parquet(path)


def newest_rows(updates: DataFrame, keys: list[str], stamp: str) -> DataFrame:
    """Each key's row with the greatest stamp, without the stamp; NULL keys are one key.

    An update that was written twice, as after a restart, has equal rows, so it counts once.
    """
    rest = [c for c in updates.columns if c not in (*keys, stamp)]
    newest = updates.groupBy(*keys).agg(F.max_by(F.struct(*rest), stamp).alias("_row"))
    return newest.select(*keys, "_row.*").select(*[c for c in updates.columns if c != stamp])


def last_tries(updates: DataFrame, stamp: str, tried: str) -> DataFrame:
    """The rows of each update's last try, without the stamp and the time of the try.

    An update that was cut off, or repeated after a restart, thus counts once.
    The tries are few, so they are broadcast and the rows stay where they are.
    """
    last = updates.groupBy(stamp).agg(F.max(tried).alias(tried))
    return updates.join(F.broadcast(last), [stamp, tried]).drop(stamp, tried)
