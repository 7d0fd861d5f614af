"""Exact deduplication as a stream with keyed state that never expires.

Arriving documents are logged by the digest of their text, with a stable identifier and a
content locator (file and row) each. A stateful aggregation reads that log and keeps, on
disk, one entry for each digest: how many documents have it and which of them stays. The
state outlives the job, so later arrivals are held against everything that came before.
A shared digest only counts as a copy when the whole texts are the same.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.streaming.changelog import KeyedChangeLog
from ratecast.streaming.ratings import run_available
from ratecast.streaming.state import state_on_disk
from ratecast.workspace import Workspace, folder_names, materialize

#: Log files that one micro-batch takes at most.
FILES_PER_BATCH = 1000


def without_space(text: Column) -> Column:
    """The text without ASCII white space, empty for null; texts are equal when this is."""
    text = F.coalesce(text, F.lit(""))
    for character in " \t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def content_digest(text: Column) -> Column:
    return F.unhex(F.sha2(without_space(text), 256))


@dataclass(frozen=True)
class Deduplicator:
    """Deduplicates documents across all the calls that share the folder ``root``.

    ``documents`` must be read straight from files, as the locator names a file and row;
    only doc_id and text are used. Of equal texts the row with the most characters in the
    original stays, then the smallest doc_id (null last), then the first file and row, so
    of repeated rows exactly one stays. Null texts count as empty, and empty texts are
    equal. ``digest`` can be replaced, e.g. by one that is cheaper to compute.
    """

    spark: SparkSession
    root: str
    digest = staticmethod(content_digest)

    @property
    def _log(self) -> str:
        return f"{self.root}/digests"

    def _located(self, documents: DataFrame) -> DataFrame:
        place = documents.metadataColumn("_metadata")
        return documents.select(
            F.struct("*").alias("row"), place["file_path"].alias("file"), place["row_index"].alias("at")
        )

    def add(self, documents: DataFrame) -> None:
        """Log the documents and let the stream take them into its state.

        Fails if two different texts share a digest, of these documents or of any added
        before; then nothing is logged. Rows that are logged already are left out, so a call
        can be repeated after a failure.
        """
        text = F.col("row.text")
        arrivals = self._located(documents)
        known = folder_names(self.spark, self._log) is not None
        if known:
            arrivals = arrivals.join(self.spark.read.parquet(self._log).select("file", "at"), ["file", "at"], "left_anti")
        self._compare_whole_texts(arrivals.select(self.digest(text).alias("digest"), without_space(text).alias("whole")), known)
        arrivals.select(
            F.col("row.doc_id").alias("doc_id"),
            F.coalesce(F.char_length(text), F.lit(0)).cast("long").alias("characters"),
            self.digest(text).alias("digest"),
            "file",
            "at",
        ).write.mode("append").parquet(self._log)
        with state_on_disk(self.spark):
            self._update_state()

    def _compare_whole_texts(self, texts: DataFrame, known: bool) -> None:
        """Equal texts meet in a hash table that compares them byte by byte, in each task first."""
        if known:
            texts = texts.unionByName(self._stored_texts(texts.select("digest").distinct()))
        different = texts.groupBy("digest", "whole").agg(F.count(F.lit(1))).groupBy("digest").count()
        if not different.where("count > 1").isEmpty():
            raise ValueError("different texts share a digest")

    def _stored_texts(self, digests: DataFrame) -> DataFrame:
        """(digest, whole) of documents added before, read where the state's locators point.

        Only digests that arrive again are looked up, and only the files that hold them are read.
        """
        hits = self._groups().current(["digest", "first", "group_size"]).join(digests, "digest", "left_semi")
        hits = materialize(hits.select("digest", "first.file", "first.at"))
        files = [unquote(r["file"]) for r in hits.select("file").distinct().collect()]
        if not files:
            return self.spark.createDataFrame([], "digest binary, whole string")
        stored = self._located(self.spark.read.parquet(*files)).join(hits, ["file", "at"])
        return stored.select("digest", without_space(F.col("row.text")).alias("whole"))

    def _update_state(self) -> None:
        arrivals = (
            self.spark.readStream.schema(self.spark.read.parquet(self._log).schema)
            .option("maxFilesPerTrigger", FILES_PER_BATCH)
            .parquet(self._log)
        )
        order = F.struct(
            (-F.col("characters")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "file", "at"
        )
        state = arrivals.groupBy("digest").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size"))
        run_available(
            state.writeStream.outputMode("update")
            .foreachBatch(self._groups().append)
            .option("checkpointLocation", f"{self.root}/checkpoint")
        )

    def _groups(self) -> KeyedChangeLog:
        return KeyedChangeLog(self.spark, f"{self.root}/groups", ("digest",))

    def decisions(self) -> DataFrame:
        """One row for every document added so far.

        Columns: doc_id, keep_id (of the row that stays), group_size, kept, digest, and the
        locator (file, at).
        """
        # written first, so that Spark can split the rows of a digest that very many documents share
        groups = materialize(self._groups().current(["digest", "first", "group_size"]), columnar=True)
        return (
            self.spark.read.parquet(self._log)
            .join(groups, "digest")
            .select(
                "doc_id",
                F.col("first.doc_id").alias("keep_id"),
                "group_size",
                ((F.col("file") == F.col("first.file")) & (F.col("at") == F.col("first.at"))).alias("kept"),
                "digest",
                "file",
                "at",
            )
        )

    def keep_first(self, documents: DataFrame) -> DataFrame:
        """The rows of ``documents``, added before, that stay."""
        dropped = self.decisions().where(~F.col("kept")).select("file", "at")
        return self._located(documents).join(dropped, ["file", "at"], "left_anti").select("row.*")


def new_deduplicator(spark: SparkSession) -> Deduplicator:
    """One with an empty state of its own, in the session's shared folder."""
    return Deduplicator(spark, Workspace.for_session(spark, "llm").run("exact_dedup").root)
