"""The corpus operators applied to a folder of tables, with production parameters.

Each function takes a session and the folder and returns the operator's result for the
whole table, with texts and files reduced to identifiers, lengths and digests where the
full content would only repeat the input.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.llm import exact_dedup, html_text, mixing, packing, pseudonyms, quality, secret_scan, simhash, vector_links, web_archive
from ratecast.workspace import Workspace

#: Key of the pseudonyms where the environment doesn't name one. Not secret: set your own.
DEFAULT_KEY = "ratecast"
KEY_VARIABLE = "PSEUDONYM_KEY"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file() -> str:
    """The vocabulary of lower-case words below the folder in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal values replaced: doc_id, text, replaced."""
    key = os.environ.get(KEY_VARIABLE, DEFAULT_KEY)
    return pseudonyms.pseudonymise(documents(spark, data_dir), key).select("row.doc_id", "text", "replaced")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return packing.packed_documents(documents(spark, data_dir), tokenizer_file())


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    store = exact_dedup.new_deduplicator(spark)
    store.add(documents(spark, data_dir))
    return store.decisions().select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and describe the records that are read back."""
    prefix = "urn:page:"
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    records = web_archive.with_revisits(
        pages.select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.encode("html", "UTF-8").alias("payload"))
    )
    named = records.withColumns(
        {"id": F.concat(F.lit(prefix), F.coalesce(F.col("id").cast("string"), F.lit(""))), "refers_to": F.concat(F.lit(prefix), "refers_to")}
    )
    folder = Workspace.for_session(spark, "llm").run("web_archive").path("archives")
    index = web_archive.write_archives(named, folder)
    read = web_archive.read_records(spark, folder, index, payloads=False)

    def page(record: str) -> Column:
        return F.try_to_number(F.nullif(F.substring(record, len(prefix) + 1, 40), F.lit("")), F.lit("S" + "9" * 19)).cast("long")

    return read.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document; links are 4 differing bits or fewer."""
    found = simhash.near_duplicate_components(documents(spark, data_dir), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from labels outside the held-out fifth."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = quality.scored_documents(documents(spark, data_dir), labels)
    return scored.select(
        "row.doc_id",
        F.coalesce(quality.held_out(F.col("row.doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes, repeats counted."""
    planned = mixing.planned_copies(documents(spark, data_dir))
    return planned.select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document, and a digest of those that fixed patterns find."""
    texts = documents(spark, data_dir)
    model = secret_scan.fit_secret_tags(texts)
    found = texts.select("doc_id", secret_scan.secret_spans(F.col("text"), model).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda x: x["kind"] != secret_scan.KINDS[-1])
    return found.select(
        "doc_id",
        *[number(kind) for kind in secret_scan.KINDS[:-1]],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    read = html_text.extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return read.select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and survivor of every vector; links are cosines of 0.98 and more."""
    return vector_links.linked_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), least_cosine=0.98)
