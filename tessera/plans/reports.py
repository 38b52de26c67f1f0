"""Text reports: one formatted line per key, built from the typed analyses.

Means are printed from the exact quotient sum / count rounded half away from zero
(decimal arithmetic), so 2.25 prints as 2.3 with one decimal.  Empty sides print a
placeholder (``0.00`` or ``NA``) chosen before formatting, never a formatted null.
Writers fail on an existing folder unless the report is defined to replace it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.values import exact_mean_text
from tessera.plans import ratings as R
from tessera.sources.sinks import write_lines
from tessera.sources.tables import Tables


def movie_rating_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """movie_id, line: ``title<TAB>    Average rating: 4.3 (Total ratings: 2)``."""
    t = R.movie_rating_totals(ratings, movies)
    line = F.concat(
        F.col("title"), F.lit("\t    Average rating: "), exact_mean_text("total", "n", 1),
        F.lit(" (Total ratings: "), F.col("n").cast("string"), F.lit(")"),
    )
    return t.select("movie_id", line.alias("line"))


def genre_rating_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """genre, line: ``genre<TAB>Avg: 3.50, Count: 12`` (weighted genre means)."""
    t = R.genre_rating_totals(ratings, movies)
    line = F.concat(
        F.col("genre"), F.lit("\tAvg: "), exact_mean_text("total", "n", 2),
        F.lit(", Count: "), F.col("n").cast("string"),
    )
    return t.select("genre", line.alias("line"))


def movie_gender_report(ratings: DataFrame, viewers: DataFrame, movies: DataFrame) -> DataFrame:
    """movie_id, line: ``title<TAB>Male: 4.00, Female: 0.00``."""
    t = R.movie_gender_totals(ratings, viewers, movies)

    def side(total: str, n: str):
        return F.coalesce(exact_mean_text(total, n, 2), F.lit("0.00"))

    line = F.concat(
        F.col("title"), F.lit("\tMale: "), side("male_total", "male_n"),
        F.lit(", Female: "), side("female_total", "female_n"),
    )
    return t.select("movie_id", line.alias("line"))


def movie_age_report(ratings: DataFrame, viewers: DataFrame, movies: DataFrame) -> DataFrame:
    """movie_id, line: ``title<TAB>0-18: v, 18-35: v, 35-50: v, 50+: v`` with ``NA`` for
    an empty band; listed movies without ratings are included."""
    t = R.movie_age_totals(ratings, viewers, movies)
    parts = []
    for i, (band, name) in enumerate(R.AGE_WIDE_COLUMNS):
        value = F.coalesce(exact_mean_text(f"{name}_total", f"{name}_n", 2), F.lit("NA"))
        parts += [F.lit(("" if i == 0 else ", ") + f"{band}: "), value]
    line = F.concat(F.col("title"), F.lit("\t"), *parts)
    return t.select("movie_id", line.alias("line"))


def top_rated_movie_sentence(ratings: DataFrame, movies: DataFrame, min_ratings: int = 5) -> DataFrame:
    """movie_id, line: one sentence naming the best-rated movie with enough ratings."""
    stats = R.rated(ratings).groupBy("movie_id").agg(F.sum("rating").alias("total"), F.count("rating").alias("n"))
    best = R.top_rated_movie(ratings, movies, min_ratings)
    joined = best.join(stats, "movie_id")
    line = F.concat(
        F.col("title"), F.lit(" is the highest rated movie with an average rating of "),
        exact_mean_text("total", "n", 2),
        F.lit(f" among movies with at least {min_ratings} ratings."),
    )
    return joined.select("movie_id", line.alias("line"))


def write_movie_rating_report(report: DataFrame, path: str) -> None:
    """Write the per-movie rating lines; fails if ``path`` already exists."""
    write_lines(report, "line", path, mode="errorifexists")


def write_genre_rating_report(report: DataFrame, path: str) -> None:
    """Write the per-genre rating lines; fails if ``path`` already exists."""
    write_lines(report, "line", path, mode="errorifexists")


def write_movie_gender_report(report: DataFrame, path: str) -> None:
    """Write the per-movie lines of male and female means; fails if ``path`` already exists."""
    write_lines(report, "line", path, mode="errorifexists")


def write_movie_age_report(report: DataFrame, path: str) -> None:
    """Write the per-movie age-band lines, replacing an existing folder."""
    write_lines(report, "line", path, mode="overwrite")


def write_review_count_reports(reports: DataFrame, root: str, mode: str = "errorifexists") -> None:
    """Write the 'count', 'category' and 'aspect' reports each to its own folder under
    ``root``, category and aspect lines in descending count order."""
    for name in ("count", "category", "aspect"):
        part = reports.where(F.col("report") == name)
        if name != "count":
            count = F.substring_index(F.col("line"), ":", -1).cast("bigint")
            part = part.orderBy(count.desc(), F.col("line"))
        write_lines(part.coalesce(1) if name != "count" else part, "line", f"{root.rstrip('/')}/{name}", mode)


def write_nested_words(nested: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one ``CATEGORY,{(CATEGORY,word,freq),...}`` line per category."""
    write_lines(nested, "line", path, mode)


# ---------------------------------------------------------------------------
# jobs over a data folder


def movie_rating_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return movie_rating_report(t.movie_ratings, t.movies)


def genre_rating_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return genre_rating_report(t.movie_ratings, t.movies)


def movie_gender_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return movie_gender_report(t.movie_ratings, t.viewers, t.movies)


def movie_age_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return movie_age_report(t.movie_ratings, t.viewers, t.movies)


def top_rated_movie_sentence_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_rated_movie_sentence(t.movie_ratings, t.movies)
