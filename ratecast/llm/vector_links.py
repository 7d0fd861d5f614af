"""Near-duplicate embeddings by sorted projection passes.

Vectors with the same label are linked when their cosine reaches a threshold, and linked
vectors, directly or through others, form one component.

1. Equal vectors become one node that carries their number, so a much repeated vector costs
   no more than any other.
2. Each pass hashes every node by the sides of random planes it lies on, and sorts the nodes
   by label and that code. Similar vectors share long beginnings of the code and so stand
   close together in some pass. Every window of neighbours in that order is compared, on
   vectors rounded to bytes with a margin for the rounding, so that a pass moves a quarter
   of the data.
3. What the passes link is brought together in candidate components, and all pairs within
   one are compared in double precision, in blocks. That gives exact numbers of links
   however many neighbours a vector has: the window limits where a search looks for the
   first link, not how many links are found.

No task emits pairs: blocks return a star for each component they see and a number for each
vector, so results grow with the vectors, not with the square of a group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.components import connected_components
from ratecast.operators.ranks import ranked
from ratecast.workspace import known_rows, materialize

#: Any two nodes at most WINDOW places apart in the order of a pass are compared.
WINDOW = 256
BLOCK = 1024
#: Members of a component that one task compares with as many others.
PART = 512
CODE_BITS = 62
SEED = 42


def passes_needed(nodes: int, least_cosine: float, recall: float) -> int:
    """Passes after which a pair at the threshold has met with probability ``recall``.

    The pair shares a bit of the code with probability ``1 - angle / pi``, and has to share
    as many as it takes to narrow all nodes down to one window. Closer pairs meet sooner.
    """
    shared = max(0.0, math.log2(max(nodes, 1) / WINDOW))
    once = (1 - math.acos(least_cosine) / math.pi) ** shared
    return 1 if once > recall else math.ceil(math.log(1 - recall) / math.log(1 - once))


def _vectors(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All components in a row, and the places at which vectors begin (and the last ends)."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ends = np.cumsum(pc.list_value_length(flat).to_numpy(zero_copy_only=False))
    return flat.flatten().to_numpy(zero_copy_only=False), np.concatenate(([0], ends)).astype(np.int64)


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length one; the division by the largest component keeps squares in range."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _coded(passes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per node: its code in every pass, its bytes, and the angle by which these are off."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        powers = 1 << np.arange(CODE_BITS - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            values, starts = _vectors(batch["embedding"])
            sizes = np.diff(starts)
            codes, rounded, off = [None] * len(sizes), [None] * len(sizes), np.zeros(len(sizes))
            for size in np.unique(sizes).tolist():
                if size not in planes:
                    planes[size] = np.random.default_rng((SEED, size)).standard_normal((size, passes * CODE_BITS))
                at = np.flatnonzero(sizes == size)
                unit = _unit(values[starts[at][:, None] + np.arange(size)].astype(np.float64))
                sides = (unit @ planes[size] > 0).reshape(len(at), passes, CODE_BITS)
                small = np.rint(unit * (127 / np.abs(unit).max(axis=1, keepdims=True)))
                near = (unit * _unit(small)).sum(axis=1)
                off[at] = np.arccos(np.minimum(near, 1.0))
                for row, code, whole in zip(at.tolist(), sides @ powers, small.astype(np.int8)):
                    codes[row], rounded[row] = code, whole
            yield pa.RecordBatch.from_arrays(
                [batch["node"], batch["kind"], pa.array(codes, pa.list_(pa.int64())), pa.array(rounded, pa.list_(pa.int8())), pa.array(off)],
                ["node", "kind", "codes", "rounded", "off"],
            )

    return run


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``keys`` as tables of whole groups, with the places at which these begin."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        held = table
        begins = _begins(table, keys)
        if len(begins) > 1:
            held = table.slice(begins[-1])
            yield table.slice(0, begins[-1]), begins
    if held is not None and held.num_rows:
        yield held, np.append(_begins(held, keys), held.num_rows)


def _begins(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which a group begins."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _least_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that links lead to."""
    least = linked.argmax(axis=1)
    while True:
        reached = np.where(linked, least, len(least)).min(axis=1)
        reached = reached[reached]
        if (reached == least).all():
            return least
        least = reached


def _window_stars(least_cosine: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Candidate links (a, b) of each window, as stars."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in _whole_groups(batches, ["window", "kind"]):
            values, starts = _vectors(table["rounded"])
            nodes, off = table["node"].to_numpy(), table["off"].to_numpy()
            a, b = [nodes[:0]], [nodes[:0]]
            for low, high in zip(begins[:-1].tolist(), begins[1:].tolist()):
                if high - low == 1:
                    continue
                rows = values[starts[low] : starts[high]].reshape(high - low, -1).astype(np.float32)
                rows /= np.sqrt((rows * rows).sum(axis=1, keepdims=True))
                margin = 2 * off[low:high].max()
                linked = rows @ rows.T >= math.cos(min(math.pi, math.acos(least_cosine) + margin)) - 1e-5
                np.fill_diagonal(linked, True)
                least = _least_reached(linked)
                moved = np.flatnonzero(least != np.arange(high - low))
                a.append(nodes[low:high][moved])
                b.append(nodes[low:high][least[moved]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return run


def _exact_links(least_cosine: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per node and block: the vectors it links to there, and the first node that links reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in _whole_groups(batches, ["root", "first", "second"]):
            values, starts = _vectors(table["embedding"])
            nodes, copies, part = (table[x].to_numpy() for x in ("node", "copies", "part"))
            links, reached = np.zeros(len(nodes), np.int64), nodes.copy()
            for low, high in zip(begins[:-1].tolist(), begins[1:].tolist()):
                rows = _unit(values[starts[low] : starts[high]].reshape(high - low, -1).astype(np.float64))
                linked = rows @ rows.T >= least_cosine
                np.fill_diagonal(linked, True)
                reached[low:high] = nodes[low:high][_least_reached(linked)]
                here = part[low:high]
                if here.min() != here.max():  # pairs within a part are counted where it meets itself
                    linked &= here[:, None] != here[None, :]
                else:
                    np.fill_diagonal(linked, False)
                links[low:high] = linked @ copies[low:high]
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links), pa.array(reached)], ["node", "links", "reached"])

    return run


def _nodes(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows with the hash of their vector, and each different usable vector once."""
    parts = F.col("embedding").cast("array<double>")
    odd = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & ~odd & F.exists(parts, lambda x: x != 0)
    # two hashes of the vector together tell any number of vectors apart; both are null for unusable ones
    hashed = vectors.select(
        "vec_id",
        "embedding",
        F.when(usable, F.xxhash64("label", F.size("embedding"))).alias("kind"),
        F.when(usable, F.xxhash64("label", "embedding")).alias("mark"),
        F.when(usable, F.xxhash64(F.lit(SEED), "embedding", "label")).alias("check"),
    )
    nodes = hashed.where(F.col("kind").isNotNull()).groupBy("kind", "mark", "check").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("smallest"), F.any_value("embedding").alias("embedding")
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()), columnar=True)
    return hashed.drop("embedding", "kind"), nodes


def _candidates(nodes: DataFrame, least_cosine: float, recall: float) -> DataFrame:
    """Rows (node, root) of the components that the sorted passes link."""
    passes = passes_needed(known_rows(nodes), least_cosine, recall)
    coded = nodes.select("node", "kind", "embedding").mapInArrow(
        _coded(passes), "node long, kind long, codes array<long>, rounded array<tinyint>, off double"
    )
    coded = materialize(coded, columnar=True)
    order = ranked(coded.select("node", "kind", F.posexplode("codes").alias("pass", "code")), ["pass", "kind", "code", "node"])
    window = F.floor(F.col("rank") / BLOCK)
    # the first rows of a block also end the block before it
    windows = F.when((F.col("rank") % BLOCK < WINDOW) & (window > 0), F.array(window, window - 1)).otherwise(F.array(window))
    placed = order.select("node", F.explode(windows).alias("window")).join(coded.drop("codes"), "node")
    placed = placed.repartition("window").sortWithinPartitions("window", "kind")
    return connected_components(placed.mapInArrow(_window_stars(least_cosine), "a long, b long"))


def linked_vectors(vectors: DataFrame, least_cosine: float = 0.98, recall: float = 0.99) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``vectors`` has vec_id, embedding (an array of numbers) and label. n_links is the number
    of other vectors with the same label whose cosine is at least ``least_cosine``;
    component_id is the smallest vec_id that links lead to, the vector's own included; kept
    marks that vector. A pair at the threshold that no other vector connects is found with
    probability ``recall`` at least; links that are reported are exact.

    Vectors that are null, empty or zero, or hold null or non-finite components, and vectors
    without label link with nothing and are their own component. So do vectors of different
    lengths. Repeated rows are other vectors. Rows without vec_id take part; their component
    is null where no linked vector has an id, and kept is then false. Other columns are
    ignored.
    """
    rows, nodes = _nodes(vectors)
    grouped = materialize(_candidates(nodes, least_cosine, recall), columnar=True)
    sizes = materialize(grouped.groupBy("root").agg(F.ceil(F.count("node") / PART).alias("parts")), columnar=True)
    members = grouped.join(sizes, "root").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    blocks = members.select("node", "root", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    blocks = blocks.select("node", "root", "part", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"))
    keys = ["root", "first", "second"]
    blocks = nodes.select("node", "copies", "embedding").join(blocks, "node").repartition(*keys).sortWithinPartitions(*keys)
    found = materialize(blocks.mapInArrow(_exact_links(least_cosine), "node long, links long, reached long"), columnar=True)
    links = materialize(found.groupBy("node").agg(F.sum("links").alias("links")), columnar=True)
    stars = materialize(connected_components(found.select("node", "reached")), columnar=True)
    placed = nodes.drop("embedding").join(links, "node", "left").join(stars, "node", "left")
    placed = materialize(placed.withColumn("root", F.coalesce("root", "node")), columnar=True)
    lowest = materialize(placed.groupBy("root").agg(F.min("smallest").alias("component")), columnar=True)
    known = placed.join(lowest, "root").select(
        "mark", "check", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    known = materialize(known, columnar=True)
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component"))
    return rows.join(known, ["mark", "check"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
