"""Preparation: validity, catalogue features, enrichment and the cleaned modelling table.

Title work (year extraction, title cleaning, corrections) is done once per movie on the
catalogue, not once per rating; ratings then pick the features up with one lookup join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.columns import (
    bracketed_number_count,
    epoch_instant,
    on_rating_scale,
    release_year,
    strip_title_year,
    utc_year,
)
from ratecast.operators.joins import lookup
from ratecast.operators.model import Training

CLEAN_COLUMNS = [
    "user_id",
    "movie_id",
    "rating",
    "title",
    "genres",
    "release_year",
    "rate_year",
    "year_diff",
]

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
ENRICHED_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "title", "genres"]


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose rating is on the half-star scale 0.5..5.0 (null and off-scale dropped)."""
    return ratings.where(on_rating_scale("rating"))


def movie_years(movies: DataFrame) -> DataFrame:
    """Per movie: the title and the year read from its first bracketed number."""
    return movies.select("movie_id", "title", release_year("title").alias("release_year"))


def clean_titles(movies: DataFrame) -> DataFrame:
    """Per movie: the title with its first spaced bracketed number removed."""
    return movies.select("movie_id", strip_title_year("title").alias("clean_title"))


def apply_year_fixes(movies: DataFrame, year_fixes: DataFrame) -> DataFrame:
    """Per catalogue movie: raw year from the title, corrected year and whether it was fixed.

    Fixes for movies absent from the catalogue produce no row here.
    """
    fixes = year_fixes.select("movie_id", F.col("release_year").alias("fix_year"))
    years = movie_years(movies).select("movie_id", F.col("release_year").alias("raw_year"))
    joined = lookup(years, fixes, "movie_id", "left", null_safe=False)
    return joined.select(
        "movie_id",
        "raw_year",
        F.when(F.col("fix_year").isNotNull(), F.col("fix_year")).otherwise(F.col("raw_year")).alias("release_year"),
        F.col("fix_year").isNotNull().alias("corrected"),
    )


def title_year_audit(movies: DataFrame, year_fixes: DataFrame) -> DataFrame:
    """Catalogue movies whose title year is missing, ambiguous or corrected."""
    fixes = year_fixes.select("movie_id", F.col("release_year").alias("fix_year"))
    features = movies.select(
        "movie_id",
        "title",
        bracketed_number_count("title").cast("int").alias("n_numbers"),
        release_year("title").alias("raw_year"),
    )
    joined = lookup(features, fixes, "movie_id", "left", null_safe=False)
    out = joined.select(
        "movie_id",
        "title",
        "n_numbers",
        "raw_year",
        F.col("fix_year").isNotNull().alias("has_fix"),
        F.coalesce(F.col("fix_year"), F.col("raw_year")).alias("release_year"),
    )
    return out.where((F.col("n_numbers") != 1) | F.col("has_fix"))


def movie_dimension(movies: DataFrame, year_fixes: DataFrame) -> DataFrame:
    """One row per movie id in the catalogue or in the corrections.

    Columns: movie_id, raw_title, title (cleaned), genres, release_year (corrected).
    A correction applies even to a movie the catalogue lacks; its titles are then null.
    """
    features = movies.select(
        "movie_id",
        F.col("title").alias("raw_title"),
        strip_title_year("title").alias("title"),
        "genres",
        release_year("title").alias("title_year"),
    )
    fixes = year_fixes.select("movie_id", F.col("release_year").alias("fix_year"))
    dim = features.join(fixes, "movie_id", "full_outer")
    return dim.select(
        "movie_id",
        "raw_title",
        "title",
        "genres",
        F.when(F.col("fix_year").isNotNull(), F.col("fix_year")).otherwise(F.col("title_year")).alias("release_year"),
    )


def enrich_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row with its movie's title and genres; unmatched rows get nulls."""
    catalogue = movies.select("movie_id", "title", "genres")
    return lookup(ratings, catalogue, "movie_id", "left", null_safe=False).select(*ENRICHED_COLUMNS)


def add_year_features(rows: DataFrame) -> DataFrame:
    """rate_year from rated_at in UTC, and year_diff from the row's release_year."""
    return rows.withColumn("rate_year", utc_year("rated_at")).withColumn(
        "year_diff", F.col("rate_year") - F.col("release_year")
    )


def clean_ratings(
    ratings: DataFrame, movies: DataFrame, year_fixes: DataFrame, dimension: DataFrame | None = None
) -> DataFrame:
    """The cleaned modelling table: valid ratings with title, genres and year features.

    One row per valid rating row (repeats and re-ratings kept); rated_at is dropped. Pass
    the movie ``dimension`` (without raw titles) where one is already stored.
    """
    dim = movie_dimension(movies, year_fixes).drop("raw_title") if dimension is None else dimension
    rows = lookup(valid_ratings(ratings), dim, "movie_id", "left", null_safe=False)
    return add_year_features(rows).select(*CLEAN_COLUMNS)


def training_rows(ratings: DataFrame, dimension: DataFrame) -> Training:
    """The valid ratings to fit a model on; ages and genres come from the movie ``dimension``."""
    rows = valid_ratings(ratings).select(*RATING_COLUMNS)
    return Training(rows, dimension.select("movie_id", "genres", "release_year"), add_year_features)


def with_catalogue(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """``rows`` of ratings with title and genres beside the rating columns; others follow."""
    catalogue = movies.select("movie_id", "title", "genres")
    joined = lookup(rows, catalogue, "movie_id", "left", null_safe=False)
    return joined.select(*ENRICHED_COLUMNS, *[c for c in rows.columns if c not in ENRICHED_COLUMNS])


def clean_labelled(rows: DataFrame, movies: DataFrame, year_fixes: DataFrame, labels: list[str]) -> DataFrame:
    """Valid ratings that carry ``labels``, e.g. of a split, as cleaned rows with the same labels."""
    dim = movie_dimension(movies, year_fixes).drop("raw_title")
    joined = lookup(rows.select(*RATING_COLUMNS, *labels), dim, "movie_id", "left", null_safe=False)
    return add_year_features(joined).select(*CLEAN_COLUMNS, *labels)


def rating_years(ratings: DataFrame) -> DataFrame:
    """Each rating's epoch seconds as a UTC instant and its UTC calendar year."""
    return ratings.select(
        "user_id",
        "movie_id",
        "rated_at",
        epoch_instant("rated_at").alias("rated_ts"),
        utc_year("rated_at").alias("rate_year"),
    )


def epoch_to_timestamp(ratings: DataFrame) -> DataFrame:
    """Each rating with its epoch seconds as a UTC instant."""
    return ratings.select("user_id", "movie_id", "rated_at", epoch_instant("rated_at").alias("rated_ts"))


def derive_year_columns(enriched: DataFrame) -> DataFrame:
    """Add release year (from the title, uncorrected), rating year and their difference,
    then drop ``rated_at``: the derive-and-drop step of cleaning, one projection."""
    return enriched.withColumns(
        {"release_year": release_year("title"), "rate_year": utc_year("rated_at")}
    ).withColumn("year_diff", F.col("rate_year") - F.col("release_year")).drop("rated_at")


NUMBER_TYPES = ("tinyint", "smallint", "int", "bigint", "long", "float", "double")
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def cast_columns(df: DataFrame, types: dict[str, str], trim: bool = True) -> DataFrame:
    """Cast text columns to the given types; a value that does not parse becomes null.

    Numbers are read from the text trimmed of spaces when ``trim`` is set, and only from
    digits with a sign, point or exponent (so ``7d`` is no number). Columns not named in
    ``types`` pass through unchanged.
    """
    out = []
    for c in df.columns:
        if c in types:
            text = F.trim(F.col(c)) if trim else F.col(c)
            if types[c] in NUMBER_TYPES:
                text = F.when(text.rlike(NUMBER), text)
            out.append(text.try_cast(types[c]).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
