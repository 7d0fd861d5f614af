"""Structured Streaming over rating events.

Every query here reads a stream of raw rating rows, keeps its progress in a checkpoint
folder and writes to a sink that survives restarts:

* running aggregates (per movie, per UTC day, per user-movie pair) are taken of each
  micro-batch and kept in a ``BatchLog``, which merges them by key. A batch counts once
  however often it is run, so a restart neither loses nor double counts;
* the clean ingest drops rows that equal another one of the batch or a stored one in all
  four columns and keeps the others in such a log; invalid rows go to a quarantine sink;
* the late-arrival audit tracks the event-time high-water mark across micro-batches.

No query drops a row for being late: what is stored covers every key and row ever seen, as
Parquet files in the shared folder.

``run_available`` processes everything currently in the source and stops, which is how
a scheduled job or a test drives these queries; the same definitions run continuously
with any other trigger.
"""

from __future__ import annotations

from collections.abc import Callable
from fnmatch import fnmatch

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ratecast.functions.columns import is_valid_rating, on_rating_scale, utc_day
from ratecast.operators.joins import anti_join_all_columns, lookup
from ratecast.operators.quality import RAW_COLUMNS, rejection_reason
from ratecast.sources.tables import RATINGS_SCHEMA
from ratecast.streaming.changelog import BatchLog, KeyedChangeLog
from ratecast.workspace import Workspace, folder_names, materialize, new_run_id

AUDIT_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, rated_at bigint, watermark_at bigint, "
    "late_by_seconds bigint, batch_id bigint"
)


#: Size of the files that one micro-batch takes in; each takes at least one.
BATCH_BYTES = 1 << 30
#: Rows of one file that are read in order by a single task.
ROWS_IN_ORDER = 1_000_000


def rating_stream(spark: SparkSession, folder: str, file_glob: str = "ratings.parquet", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Rating rows arriving as Parquet files in ``folder``.

    A micro-batch takes in waiting files up to ``batch_bytes``, so that a table of many small
    files costs as many batches as its size needs. ``file_glob`` names a table, stored as one file or as a folder of part files, or is a
    pattern for the files. Fails if there is no such folder or table.
    """
    stream = spark.readStream.schema(RATINGS_SCHEMA).option("maxBytesPerTrigger", batch_bytes)
    names = folder_names(spark, folder)
    if names is None or not any(fnmatch(name, file_glob) for name in names):
        raise FileNotFoundError(f"no {file_glob} in {folder}")
    if file_glob in names and folder_names(spark, f"{folder}/{file_glob}") is not None:
        return stream.parquet(f"{folder}/{file_glob}")
    return stream.option("pathGlobFilter", file_glob).parquet(folder)


def run_available(writer: DataStreamWriter) -> None:
    """Process all input available now, then stop; raises if the query failed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _merged(
    stream: DataFrame, ws: Workspace, summed: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate each micro-batch by ``summed`` and bring the batches together by ``merge``."""
    log = BatchLog(stream.sparkSession, ws.path("sums"), merge)
    run_available(
        stream.writeStream.foreachBatch(lambda batch, batch_id: log.append(summed(batch), batch_id)).option(
            "checkpointLocation", ws.path("progress")
        )
    )
    found = log.read()
    if found is None:
        raise LookupError(f"nothing recorded yet under {ws.root}")
    return found


def movie_rating_stats(stream: DataFrame, ws: Workspace) -> DataFrame:
    """Running count, sum and mean of valid ratings per movie."""
    cur = _merged(
        stream.where(on_rating_scale("rating")),
        ws,
        lambda rows: rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum")),
        lambda sums: sums.groupBy("movie_id").agg(F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum")),
    )
    return cur.withColumn("rating_mean", F.col("rating_sum") / F.col("n"))


def daily_rating_counts(stream: DataFrame, ws: Workspace) -> DataFrame:
    """Per UTC day of the rating time: all rows, valid rows and the mean valid rating."""
    valid = is_valid_rating("rating")
    cur = _merged(
        stream,
        ws,
        lambda rows: rows.groupBy(utc_day("rated_at").alias("day")).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(valid).alias("n_valid"),
            F.sum(F.when(valid, F.col("rating"))).alias("valid_sum"),
        ),
        lambda sums: sums.groupBy("day").agg(*[F.sum(x).alias(x) for x in ("n_rows", "n_valid", "valid_sum")]),
    )
    return cur.select(
        "day",
        "n_rows",
        "n_valid",
        F.when(F.col("n_valid") > 0, F.col("valid_sum") / F.col("n_valid")).alias("mean_rating"),
    )


def latest_pair_rating(stream: DataFrame, ws: Workspace) -> DataFrame:
    """Per (user, movie): the valid rating with the greatest time (greater value on a tie)
    and the number of valid events. An older late event never replaces a newer one."""

    def latest(rows: DataFrame, n_events: Column) -> DataFrame:
        found = rows.groupBy("user_id", "movie_id").agg(
            F.max(F.struct("rated_at", "rating")).alias("latest"), n_events.alias("n_events")
        )
        return found.select("user_id", "movie_id", "latest.rating", "latest.rated_at", "n_events")

    return _merged(
        stream.where(on_rating_scale("rating")),
        ws,
        lambda rows: latest(rows, F.count(F.lit(1))),
        lambda pairs: latest(pairs, F.sum("n_events")),
    )


def ratings_ingest(stream: DataFrame, ws: Workspace) -> DataFrame:
    """Valid rows (half-star rating, positive time), each distinct row once; late rows kept.

    A micro-batch is compared with the stored rows from the span of time that it covers.
    Invalid rows go to ``quarantine`` with their reason, by a Parquet file sink with a
    checkpoint of its own, so each of them is written exactly once.
    """
    reasoned = stream.withColumn("reason", rejection_reason())
    clean = reasoned.where(F.col("reason").isNull()).select(*RAW_COLUMNS)
    bad = reasoned.where(F.col("reason").isNotNull())
    log = BatchLog(stream.sparkSession, ws.path("taken"))

    def take(batch: DataFrame, batch_id: int) -> None:
        rows, taken = batch.dropDuplicates(RAW_COLUMNS), log.read(batch_id)
        if taken is not None:
            first, last = batch.agg(F.min("rated_at"), F.max("rated_at")).first()
            rows = anti_join_all_columns(rows, taken.where(F.col("rated_at").between(first, last)))
        log.append(rows, batch_id)

    run_available(clean.writeStream.foreachBatch(take).option("checkpointLocation", ws.path("progress")))
    run_available(
        bad.writeStream.format("parquet")
        .outputMode("append")
        .option("path", ws.path("quarantine"))
        .option("checkpointLocation", ws.path("checkpoint_quarantine"))
    )
    found = log.read()
    return stream.sparkSession.createDataFrame([], RATINGS_SCHEMA) if found is None else found.select(*RAW_COLUMNS)


def arrivals(stream: DataFrame) -> DataFrame:
    """The rows of a stream of files with their place in it: ``file`` (time and path), ``row``."""
    file = F.struct("_metadata.file_modification_time", "_metadata.file_path")
    return stream.select(*RAW_COLUMNS, file.alias("file"), F.col("_metadata.row_index").alias("row"))


def flag_late(batch: DataFrame, seen_before: int | None, delay_seconds: int) -> DataFrame:
    """Rows of one micro-batch that arrive behind the watermark, with how late they are.

    The watermark at a row is the greatest event time seen before it (in earlier
    batches, or earlier in this batch's arrival order) minus ``delay_seconds``. Within the
    batch, files arrive in order of their time, then path, and rows as they stand in a file:
    per part of a file a running maximum, plus the maxima of the parts before it (one number
    per part). ``batch`` comes from ``arrivals``.
    """
    part = F.struct("file", F.floor(F.col("row") / ROWS_IN_ORDER).alias("block"))
    rows = batch.withColumn("part", part)
    tops = materialize(rows.groupBy("part").agg(F.max("rated_at").alias("top")))
    order = Window.orderBy("part")
    earlier = F.max("top").over(order.rowsBetween(Window.unboundedPreceding, -1))
    before = F.greatest(earlier, F.lit(seen_before).cast("long")).alias("before")
    parts = materialize(tops.select("part", F.row_number().over(order).alias("number"), before))
    # from here on a row carries its part's number, not the path
    rows = lookup(rows, parts, "part", "left").select(*RAW_COLUMNS, "number", "row", "before")
    w = Window.partitionBy("number").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.col("before"), F.max("rated_at").over(w))
    flagged = rows.withColumn("watermark", seen - F.lit(int(delay_seconds)))
    return flagged.where(F.col("rated_at") < F.col("watermark")).select(
        *RAW_COLUMNS,
        F.col("watermark").alias("watermark_at"),
        (F.col("watermark") - F.col("rated_at")).alias("late_by_seconds"),
    )


def late_rating_audit(stream: DataFrame, ws: Workspace, delay_seconds: int = 86400) -> DataFrame:
    """Every rating that arrived behind the event-time watermark, with its lateness.

    The high-water mark is carried across micro-batches in a small keyed log, so a
    restart continues from the last committed batch.
    """
    spark = stream.sparkSession
    marks = KeyedChangeLog(spark, ws.path("high_water"), ("stream",))
    audit_path = ws.path("late")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # the mark as of the previous batch: a replayed batch must not see its own mark
        seen_before = None
        if batch_id > 0:
            try:
                prior = marks.as_of(["stream", "max_rated_at"], batch_id - 1).first()
                seen_before = prior["max_rated_at"] if prior else None
            except LookupError:
                seen_before = None
        late = flag_late(batch, seen_before, delay_seconds).withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        # A replayed batch writes a second attempt beside the first; readers keep one.
        late.write.parquet(f"{audit_path}/batch={int(batch_id)}/attempt={new_run_id()}")
        top = batch.agg(F.max("rated_at").alias("m")).first()["m"]
        high = top if seen_before is None else max(seen_before, top if top is not None else seen_before)
        marks.append(spark.createDataFrame([("ratings", high)], "stream string, max_rated_at bigint"), batch_id)

    run_available(arrivals(stream).writeStream.foreachBatch(per_batch).option("checkpointLocation", ws.path("checkpoint")))
    if folder_names(spark, audit_path) is None:
        return spark.createDataFrame([], AUDIT_SCHEMA)
    stored = spark.read.schema(AUDIT_SCHEMA + ", batch bigint, attempt string").option("basePath", audit_path)
    found = stored.parquet(audit_path)
    first = found.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return found.join(first, ["batch", "attempt"], "left_semi").select(*[f.split()[0] for f in AUDIT_SCHEMA.split(", ")])
