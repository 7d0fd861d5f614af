"""Near-duplicate documents by SimHash, with pigeonring filtering of the candidates.

A document's 64-bit fingerprint is the majority vote, bit by bit, over the hashes of its
word shingles. Documents are linked when their fingerprints differ in a few bits, and
linked documents, directly or through others, form one component.

Pairs within the distance are found without comparing all fingerprints. The 64 bits are
cut into ``SEGMENTS`` segments that lie on a ring. If two fingerprints differ in at most
``max_bits`` bits, then from some segment on, every chain of ``l`` consecutive segments
differs in at most ``l * max_bits / SEGMENTS`` bits. So the first few equal segments of
that chain can only stand at a few offsets (``ring_patterns``), and those segments
together are the key on which candidates meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from ratecast.llm.components import connected_components
from ratecast.workspace import materialize

HASH_SEED = 42
SEGMENTS = 8
SEGMENT_BITS = 64 // SEGMENTS
BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a whole text, as an unsigned number.

    Letters A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; one without words, or null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    votes = np.zeros(64, np.int64)
    for at in range(0, total, BLOCK):
        upto = min(at + BLOCK, total)
        spans = zip(starts[at:upto].tolist(), ends[at + width - 1 : upto + width - 1].tolist())
        shingles = (joined[a:b] for a, b in spans)
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", upto - at)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """``simhash`` of a text column as a long with the same 64 bits."""

    @F.pandas_udf(T.LongType())
    def signed(texts: pd.Series) -> pd.Series:
        bits = np.fromiter((simhash(x, shingle_words) for x in texts), np.uint64, len(texts))
        return pd.Series(bits.view(np.int64))

    return signed(text)


def ring_patterns(max_bits: int, key_segments: int) -> list[tuple[int, ...]]:
    """Offsets, from the start of a chain, at which its first equal segments can stand.

    Among the first ``l`` segments at most ``l * max_bits / SEGMENTS`` differ, so the
    k-th equal one comes early enough that no prefix breaks its budget.
    """
    return [
        (0, *rest)
        for rest in combinations(range(1, SEGMENTS), key_segments - 1)
        if all(at - nth <= at * max_bits // SEGMENTS for nth, at in enumerate(rest, 1))
    ]


def ring_keys(bits: Column, max_bits: int, key_segments: int) -> Column:
    """The keys on which a fingerprint meets its candidates: (start, pattern, segments)."""
    keys = []
    for start in range(SEGMENTS):
        for number, pattern in enumerate(ring_patterns(max_bits, key_segments)):
            mask = sum(((1 << SEGMENT_BITS) - 1) << SEGMENT_BITS * ((start + at) % SEGMENTS) for at in pattern)
            signed = mask - (1 << 64) if mask >> 63 else mask
            keys.append(
                F.struct(
                    F.lit(start).cast("tinyint").alias("start"),
                    F.lit(number).cast("tinyint").alias("pattern"),
                    bits.bitwiseAND(F.lit(signed)).alias("segments"),
                )
            )
    return F.array(*keys)


def within_ring_budget(differing: Column, start: Column, max_bits: int) -> Column:
    """Whether every chain of segments from ``start`` on stays within its share of ``max_bits``.

    The longest chain is the whole ring, so this includes the full distance check, which
    comes last.
    """
    turn = start.cast("int") * SEGMENT_BITS
    ring = F.call_function("shiftrightunsigned", differing, turn).bitwiseOR(
        F.call_function("shiftleft", differing, (64 - turn) % 64)
    )
    ring = F.when(turn == 0, differing).otherwise(ring)
    kept = F.lit(True)
    for length in range(1, SEGMENTS):
        chain = ring.bitwiseAND(F.lit((1 << SEGMENT_BITS * length) - 1))
        kept = kept & (F.bit_count(chain) <= length * max_bits // SEGMENTS)
    return kept & (F.bit_count(differing) <= max_bits)


def similar_fingerprints(nodes: DataFrame, max_bits: int, key_segments: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of different fingerprints that differ in 1 to ``max_bits`` bits.

    ``nodes`` holds each fingerprint once, as a long in ``bits``. Every pair comes out
    once: at its first chain start, on the first equal segments of that chain. Keys of
    three segments have 24 bits, enough for some hundred million fingerprints; four
    segments suit more.
    """
    if not 1 <= key_segments <= SEGMENTS - max_bits:
        raise ValueError(f"{SEGMENTS - max_bits} of {SEGMENTS} segments are sure to be equal")
    patterns = ring_patterns(max_bits, key_segments)
    keyed = nodes.select("bits", F.explode(ring_keys(F.col("bits"), max_bits, key_segments)).alias("key"))
    keyed = keyed.select("bits", "key.start", "key.pattern", "key.segments")
    a, b = keyed.alias("a"), keyed.alias("b")
    differing = F.col("a.bits").bitwiseXOR(F.col("b.bits"))
    start = F.col("a.start")

    def equal(offset: int) -> Column:
        segment = (start.cast("int") + offset) % SEGMENTS * SEGMENT_BITS
        shifted = F.call_function("shiftrightunsigned", differing, segment)
        return shifted.bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1)) == 0

    first_equal = F.lit(False)
    for number, pattern in enumerate(patterns):
        skipped = [at for at in range(pattern[-1]) if at not in pattern]
        here = F.col("a.pattern") == number
        for at in skipped:
            here = here & ~equal(at)
        first_equal = first_equal | here
    earlier = F.lit(False)
    for other in range(SEGMENTS - 1):
        earlier = earlier | ((start > other) & within_ring_budget(differing, F.lit(other), max_bits))
    # Spark takes the keys to be as few as the fingerprints, and would broadcast them all
    return a.hint("merge").join(
        b,
        (F.col("a.start") == F.col("b.start"))
        & (F.col("a.pattern") == F.col("b.pattern"))
        & (F.col("a.segments") == F.col("b.segments"))
        & (F.col("a.bits") < F.col("b.bits"))
        & within_ring_budget(differing, start, max_bits)
        & first_equal
        & ~earlier,
    ).select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))


def near_duplicate_components(
    documents: DataFrame, shingle_words: int = 4, max_bits: int = 4, key_segments: int = 3
) -> DataFrame:
    """One row per document: doc_id, bits (its fingerprint) and component_id.

    component_id is the smallest doc_id that can be reached over links, the document's
    own included. Copies share a fingerprint and enter the search once. Repeated rows
    come out as often as they came in; a document without doc_id gets the component of
    its fingerprint, null where no linked document has a doc_id; a null or empty text has
    fingerprint 0, which is linked like any other. Other columns are ignored.
    """
    marked = materialize(
        documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("bits")), columnar=True
    )
    rooted = _rooted(marked, max_bits, key_segments)
    # each aggregate is written before it is joined, so that Spark can split a large component
    rooted = materialize(rooted, columnar=True)
    lowest = materialize(rooted.groupBy("root").agg(F.min("smallest").alias("component_id")), columnar=True)
    labels = materialize(rooted.join(lowest.hint("merge"), "root").select("bits", "component_id"), columnar=True)
    return marked.join(labels.hint("merge"), "bits").select("doc_id", "bits", "component_id")


def _rooted(marked: DataFrame, max_bits: int, key_segments: int = 3) -> DataFrame:
    """Each fingerprint once: bits, the smallest doc_id that has it, and the root of its component.

    Tables with a row for each fingerprint or component are merged here and by the callers:
    their files are small, but broadcasting them would fill the driver's memory.
    """
    nodes = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("smallest")), columnar=True)
    stars = materialize(connected_components(similar_fingerprints(nodes.select("bits"), max_bits, key_segments)), columnar=True)
    return nodes.join(stars.hint("merge"), nodes.bits == stars.node, "left").select(
        "bits", "smallest", F.coalesce("root", "bits").alias("root")
    )


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near-duplicates: of each component its first document stays.

    That is the one with the smallest doc_id, null last, then the smallest fingerprint and
    hash of the text. Rows that repeat both doc_id and text are one document and stay or go
    together; rows that share only a doc_id, or have none, are decided each by its own text.
    """
    text_hash = F.xxhash64(documents["text"])
    marked = materialize(
        documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("bits"), text_hash.alias("content")),
        columnar=True,
    )
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "bits", "content")
    rooted = materialize(_rooted(marked, max_bits).select("bits", "root"), columnar=True)
    placed = materialize(marked.join(rooted.hint("merge"), "bits").select("root", order.alias("place")), columnar=True)
    first = materialize(placed.groupBy("root").agg(F.min("place").alias("first")), columnar=True)
    dropped = placed.join(first.hint("merge"), "root").where(~F.col("place").eqNullSafe(F.col("first")))
    dropped = dropped.select(F.col("place.doc_id").alias("dropped_id"), F.col("place.content").alias("dropped_text")).distinct()
    same = documents["doc_id"].eqNullSafe(dropped["dropped_id"]) & (text_hash == dropped["dropped_text"])
    return documents.join(dropped, same, "left_anti")
