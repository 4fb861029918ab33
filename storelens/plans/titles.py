"""Streaming-catalogue reports over titles and their credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def titles_count(titles: DataFrame, kind: str = "Movie") -> DataFrame:
    """Number of titles of one type."""
    return titles.where(F.col("type") == kind).agg(F.count("*").alias("title_count"))


TITLES_COUNT_SQL = "SELECT COUNT(*) AS title_count FROM catalog_titles WHERE type = 'Movie'"


def titles_latest_added(titles: DataFrame) -> DataFrame:
    """Most recent date a title was added."""
    return titles.agg(F.max(F.to_date("date_added")).alias("latest_date_added"))


TITLES_LATEST_ADDED_SQL = "SELECT MAX(CAST(date_added AS DATE)) AS latest_date_added FROM catalog_titles"


def titles_alphabetical(titles: DataFrame) -> DataFrame:
    """All titles by binary string order, NULL last, ties by id."""
    return titles.select("show_id", "title").orderBy(F.asc_nulls_last("title"), "show_id")


TITLES_ALPHABETICAL_SQL = "SELECT show_id, title FROM catalog_titles ORDER BY title NULLS LAST, show_id"


def first_listed_title(titles: DataFrame):
    """Scalar subquery: the title of the row with the smallest show id."""
    return titles.agg(F.min_by("title", "show_id")).scalar()


def titles_director(titles: DataFrame, people: DataFrame, title=None) -> DataFrame:
    """Director credits of the titles named ``title`` (default: the first-listed title)."""
    name = first_listed_title(titles) if title is None else F.lit(title)
    named = titles.where(F.col("title") == name).select("show_id", "title")
    return named.join(people.select("show_id", "director"), "show_id").distinct()


TITLES_DIRECTOR_SQL = """
SELECT DISTINCT t.show_id, t.title, p.director
FROM catalog_titles t JOIN title_people p ON p.show_id = t.show_id
WHERE t.title = (SELECT title FROM catalog_titles ORDER BY show_id LIMIT 1)
"""


def titles_oldest(titles: DataFrame, kind: str = "Movie") -> DataFrame:
    """One earliest-released title of a type; ties go to the smallest show id."""
    return (titles.where((F.col("type") == kind) & F.col("release_year").isNotNull())
            .select("show_id", "title", "release_year")
            .orderBy("release_year", "show_id").limit(1))


TITLES_OLDEST_SQL = """
SELECT show_id, title, release_year FROM catalog_titles
WHERE type = 'Movie' AND release_year IS NOT NULL ORDER BY release_year, show_id LIMIT 1
"""
