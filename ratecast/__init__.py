"""ratecast: rating analysis and bias-model prediction as Spark DataFrame jobs.

The package reads rating events, a movie catalogue, release-year corrections and zipped
rating exports; cleans and profiles them; cuts reproducible stratified splits whose
hold-out only holds known users and movies; fits sequential additive bias models with
optional shrinkage; tunes the shrinkage penalty and reports RMSE.

Layout:
    sources    typed table readers, zip export scanning, line parsers, the rating store
    functions  column expressions (rating validity, title years, UTC calendar fields)
    operators  DataFrame -> DataFrame building blocks (joins, splits, profiles, models)
    plans      runnable jobs and queries over a folder of tables
    streaming  Structured Streaming versions of the running aggregates and the ingest
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
