"""A keyed table that streaming queries upsert into, without a table-format library.

Each micro-batch appends its changed rows to ``log/batch=<id>/``; the current table is
the row of the greatest batch id per key (merge on read, one partial aggregate).
Appending never rewrites earlier rows, so the cost of a batch is its own size, not the
table's.

Every ``compact_every`` batches the current table is written to
``snapshot/at=<id>/``. A read takes the newest complete snapshot plus only the log
batches after it (partition pruning on the batch folder), so reads do not grow with
the length of the stream. Old batches and snapshots are kept, never deleted.

A batch that is replayed after a failure appends the same rows again under the same
batch id. Rows of one key within one batch are identical (they are the running values
of a stateful aggregate after that batch), so the reader's choice among them does not
matter: the upsert is idempotent and no change is lost or double counted. A snapshot
written twice for the same batch holds the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.workspace import partition_values

BATCH = "batch"
AT = "at"


@dataclass(frozen=True)
class KeyedChangeLog:
    spark: SparkSession
    root: str
    keys: tuple[str, ...]
    compact_every: int = 100

    @property
    def log_path(self) -> str:
        return f"{self.root.rstrip('/')}/log"

    @property
    def snapshot_path(self) -> str:
        return f"{self.root.rstrip('/')}/snapshot"

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Record the rows of one micro-batch (use as a ``foreachBatch`` function)."""
        changes.write.mode("append").parquet(f"{self.log_path}/{BATCH}={int(batch_id)}")
        if self.compact_every and (int(batch_id) + 1) % self.compact_every == 0:
            self.compact(int(batch_id), [c for c in changes.columns])

    def compact(self, batch_id: int, columns: Sequence[str]) -> None:
        """Write the table as of ``batch_id`` as a snapshot later reads start from."""
        self._current(columns, upto=batch_id).write.mode("append").parquet(
            f"{self.snapshot_path}/{AT}={int(batch_id)}"
        )

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.option("basePath", path).parquet(path)

    def _current(self, columns: Sequence[str], upto: int | None = None) -> DataFrame:
        values = [c for c in columns if c not in self.keys]
        if not partition_values(self.spark, self.log_path, BATCH):
            raise LookupError(f"nothing recorded yet under {self.root}")
        log = self._read(self.log_path)
        ats = [int(at) for at in partition_values(self.spark, self.snapshot_path, AT)]
        start = max([at for at in ats if upto is None or at < upto], default=None)
        parts = []
        recent = log if start is None else log.where(F.col(BATCH) > F.lit(start))
        if upto is not None:
            recent = recent.where(F.col(BATCH) <= F.lit(upto))
        parts.append(recent.select(*self.keys, *values, F.col(BATCH).cast("long").alias("__b")))
        if start is not None:
            base = self._read(self.snapshot_path).where(F.col(AT) == F.lit(start))
            parts.append(base.select(*self.keys, *values, F.lit(start).cast("long").alias("__b")))
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        latest = rows.groupBy(*self.keys).agg(F.max(F.struct(F.col("__b"), *[F.col(v) for v in values])).alias("__r"))
        return latest.select(*self.keys, *[F.col(f"__r.{v}").alias(v) for v in values]).select(*columns)

    def current(self, columns: Sequence[str]) -> DataFrame:
        """The table as of the last recorded batch: the latest row per key."""
        return self._current(columns)

    def as_of(self, columns: Sequence[str], batch_id: int) -> DataFrame:
        """The table as it was after ``batch_id``, ignoring any later batches."""
        return self._current(columns, upto=batch_id)


@dataclass(frozen=True)
class BatchLog:
    """What each micro-batch leaves behind, written by the batch and put together on read.

    Batches lie in ``batch=<id>/attempt=<n>/``. A batch that is run again after a stop writes
    a further attempt. Spark goes on to the next batch only once an attempt is complete, so
    the last one always is, and it alone counts.

    ``merge`` brings the rows of several batches together, e.g. adds up their sums; its result
    has the same columns. Every ``compact_every`` batches the merged rows of all earlier ones
    are written to ``before=<id>/``, where later reads start.
    """

    spark: SparkSession
    root: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    compact_every: int = 100

    def _attempts(self) -> dict[tuple[str, int], int]:
        """The last attempt at each (kind of folder, batch id)."""
        place = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/*=*/attempt=*")
        files = place.getFileSystem(self.spark._jsc.hadoopConfiguration())
        last: dict[tuple[str, int], int] = {}
        for status in files.globStatus(place) or []:
            kind, _, number = status.getPath().getParent().getName().partition("=")
            attempt = int(status.getPath().getName().partition("=")[2])
            last[kind, int(number)] = max(attempt, last.get((kind, int(number)), 0))
        return last

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        attempt = self._attempts().get((kind, batch_id), 0) + 1
        rows.write.parquet(f"{self.root}/{kind}={batch_id}/attempt={attempt}")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Record the rows of one micro-batch."""
        if self.merge and self.compact_every and batch_id and batch_id % self.compact_every == 0:
            self._write(self.read(batch_id), "before", batch_id)
        self._write(rows, "batch", batch_id)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The rows of all batches, or of those before one; None if there are none yet."""
        last = {at: n for at, n in self._attempts().items() if before is None or at[1] < before}
        start = max((number for kind, number in last if kind == "before"), default=0)
        parts = [at for at in last if at == ("before", start) or (at[0] == "batch" and at[1] >= start)]
        if not parts:
            return None
        rows = self.spark.read.parquet(*[f"{self.root}/{kind}={number}/attempt={last[kind, number]}" for kind, number in sorted(parts)])
        return self.merge(rows) if self.merge and len(parts) > 1 else rows
