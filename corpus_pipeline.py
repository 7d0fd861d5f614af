"""Turn a table of documents into packed training sequences, stage by stage.

Every stage is one operator of ``ratecast.llm`` with its production parameters. A stage
gets what the stage before it kept, read back from Parquet, so a lost executor or a stopped
run never costs more than one stage. All but the last return documents with their own
columns: doc_id, text, lang, source, n_chars.

Usage::

    import corpus_pipeline
    sequences = corpus_pipeline.run(spark, "/data/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecast.llm import exact_dedup, mixing, packing, quality, queries, simhash
from ratecast.workspace import Workspace, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the labels table, accepts."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts are equal without white space."""
    store = exact_dedup.new_deduplicator(spark)
    store.add(docs)
    return store.keep_first(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by similar fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned out so that their sources reach the target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return packing.packed_documents(docs, queries.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs = queries.documents(spark, sf_dir)
    folder = Workspace.for_session(spark, "llm").run("pipeline")
    for number, (name, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), folder.path(f"{number}-{name.replace(' ', '-')}"))
    return docs
