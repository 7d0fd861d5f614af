"""Where jobs keep intermediate and output tables.

Everything the library writes goes below one shared folder. By default that is the
folder the cluster names in ``spark.checkpoint.dir``, so intermediate results survive
the loss of an executor and every node can read them. In local mode, and only there, a
missing setting is filled with a fresh folder, as tests do.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
import weakref
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode one is created when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratecast-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def lasting_root(spark: SparkSession) -> str:
    """The configured folder itself: Spark checkpoints to a new folder in it for each session,
    but stores, models and stream state must be found again by later sessions."""
    return checkpoint_root(spark).rstrip("/").rpartition("/")[0]


def source_id(data_dir: str) -> str:
    """A short name for a folder of input tables, to keep what is derived from it apart."""
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]


def folder_names(spark: SparkSession, path: str) -> list[str] | None:
    """Sorted names in a folder on any file system that Spark reads; None if it is no folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place) or not files.getFileStatus(place).isDirectory():
        return None
    return sorted(status.getPath().getName() for status in files.listStatus(place))


def partition_values(spark: SparkSession, path: str, name: str) -> list[str]:
    """The values of the partition folders ``name=<value>`` right below ``path``."""
    return [x.partition("=")[2] for x in folder_names(spark, path) or [] if x.startswith(f"{name}=")]


def source_files(spark: SparkSession, *paths: str) -> DataFrame:
    """(path, length, modified) of all files below ``paths``, without reading their content."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return found.select("path", "length", F.col("modificationTime").alias("modified"))


def content_id(spark: SparkSession, *paths: str) -> str:
    """A short name for the files below ``paths``; another one once any is added, gone or rewritten."""
    files = source_files(spark, *paths)
    mark = files.agg(F.sha2(F.concat_ws(",", F.count("path"), F.sum(F.xxhash64("path", "length", "modified").cast("decimal(20,0)"))), 256)).first()
    return mark[0][:12]


@dataclass(frozen=True)
class Workspace:
    """A folder for one family of tables, e.g. a job's outputs or a persistent store."""

    root: str

    @classmethod
    def for_session(cls, spark: SparkSession, name: str) -> "Workspace":
        """A folder that all sessions with the same ``spark.checkpoint.dir`` share."""
        return cls(f"{lasting_root(spark)}/ratecast/{name}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def run(self, job: str) -> "Workspace":
        """A fresh sub-folder for one run of a job; nothing earlier is touched."""
        return Workspace(self.path(job, f"run-{new_run_id()}"))


_ROWS: "weakref.WeakKeyDictionary[DataFrame, int]" = weakref.WeakKeyDictionary()


def materialize(df: DataFrame, columnar: bool = False, **metrics: Column) -> DataFrame:
    """Cut lineage: checkpoint the rows to the session's reliable checkpoint folder.

    Used for intermediate tables that are read several times or whose plan would
    otherwise grow with every stage (effect tables, split inputs). The checkpoint sits
    in shared storage, so losing an executor does not lose it. The row count (and any
    extra aggregate ``metrics``) are observed while the checkpoint is written, so
    knowing a table's size costs no extra job; see ``known_rows`` and ``observed``.

    ``columnar`` writes Parquet (below the same folder) instead of a checkpoint, for
    wide tables whose later passes each read only a few columns.
    """
    root = checkpoint_root(df.sparkSession).rstrip("/")
    obs = Observation(f"materialize_{new_run_id()}")
    observed_df = df.observe(obs, F.count(F.lit(1)).alias("__rows"), *[c.alias(k) for k, c in metrics.items()])
    if columnar:
        path = f"{root}/ratecast/columnar/{new_run_id()}"
        observed_df.write.parquet(path)
        out = df.sparkSession.read.parquet(path)
    else:
        out = observed_df.checkpoint(eager=True)
    values = obs.get
    _ROWS[out] = int(values["__rows"])
    _OBSERVED[out] = {k: values[k] for k in metrics}
    return out


_OBSERVED: "weakref.WeakKeyDictionary[DataFrame, dict]" = weakref.WeakKeyDictionary()


def known_rows(df: DataFrame) -> int | None:
    """The row count of a table returned by ``materialize``, without running a job."""
    return _ROWS.get(df)


def observed(df: DataFrame) -> dict:
    """The extra metrics observed while ``materialize`` wrote ``df``."""
    return _OBSERVED.get(df, {})


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a result table as Parquet to a new folder and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
