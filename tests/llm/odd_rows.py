"""Small document tables with the odd rows that every operator has to take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Names that operators use for columns of their own.
CLASHING = ["row", "size", "copies", "score", "digest", "bits", "found", "host", "paths", "kept"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{x}` string" for x in CLASHING)


def documents(spark: SparkSession, texts: list, sources: list | None = None, first_id: int = 0) -> DataFrame:
    """One document for each text; an entry (doc_id, text) names its id itself."""
    rows = []
    for number, entry in enumerate(texts):
        doc_id, text = entry if isinstance(entry, tuple) else (first_id + number, entry)
        source = sources[number] if sources else None
        rows.append((doc_id, text, None, source, None, *["x"] * len(CLASHING)))
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(number: int, salt: int = 0) -> str:
    """Made-up prose of so many words."""
    stems = "harbor quiet lantern window meadow copper river letter stone garden winter signal".split()
    return " ".join(stems[(at * at + salt * (at + 3) + at) % len(stems)] + str((at * 7 + salt) % 13) for at in range(number))
