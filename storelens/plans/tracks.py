"""Track popularity reports. Artist names match exactly (case and spaces matter)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.aggregates import exact_mean


def _popular_artists(tracks: DataFrame, over: float) -> DataFrame:
    return (tracks.groupBy("artist_name").agg(F.avg("popularity").alias("avg_popularity"))
            .where(F.col("avg_popularity") > over))


def top_artists(tracks: DataFrame, over: float = 90, k: int = 10) -> DataFrame:
    """The ``k`` artists with the highest mean popularity above ``over``."""
    return (_popular_artists(tracks, over)
            .orderBy(F.desc("avg_popularity"), F.asc("artist_name")).limit(k))


TOP_ARTISTS_SQL = """
SELECT artist_name, AVG(popularity) AS avg_popularity FROM track_features
GROUP BY artist_name HAVING AVG(popularity) > 90
ORDER BY avg_popularity DESC, artist_name LIMIT 10
"""


def top_tracks_danceability(tracks: DataFrame, over: float = 90, k: int = 10) -> DataFrame:
    """The ``k`` (artist, track) pairs with the highest mean popularity, then danceability."""
    return (tracks.groupBy("artist_name", "track_name")
            .agg(F.avg("popularity").alias("avg_popularity"),
                 exact_mean("danceability").alias("avg_danceability"))
            .where(F.col("avg_popularity") > over)
            .orderBy(F.desc("avg_popularity"), F.desc("avg_danceability"), "artist_name", "track_name")
            .limit(k))


TOP_TRACKS_DANCEABILITY_SQL = """
SELECT artist_name, track_name, AVG(popularity) AS avg_popularity,
       AVG(danceability)::DOUBLE AS avg_danceability
FROM track_features GROUP BY artist_name, track_name HAVING AVG(popularity) > 90
ORDER BY avg_popularity DESC, avg_danceability DESC, artist_name, track_name LIMIT 10
"""


def artist_popularity(tracks: DataFrame, over: float = 90) -> DataFrame:
    """Every artist with mean popularity strictly above ``over``, highest first."""
    return _popular_artists(tracks, over).orderBy(F.desc("avg_popularity"), "artist_name")


ARTIST_POPULARITY_SQL = """
SELECT artist_name, AVG(popularity) AS avg_popularity FROM track_features
GROUP BY artist_name HAVING AVG(popularity) > 90 ORDER BY avg_popularity DESC
"""


def artist_hit_share(tracks: DataFrame, over: int = 90) -> DataFrame:
    """Per artist, the share of tracks above ``over`` as text such as ``50.0%``.

    The percentage is computed in decimal and rounded half up to 2 places,
    then written as a number with at least one fractional digit.
    """
    counts = tracks.groupBy("artist_name").agg(
        F.count_if(F.col("popularity") > over).alias("popular_track_count"),
        F.count("*").alias("track_count"))
    pct = F.round((F.col("popular_track_count") * 100).cast("decimal(20,0)") / F.col("track_count"), 2)
    return counts.withColumn("popular_track_percentage",
                             F.concat(pct.cast("double").cast("string"), F.lit("%")))


ARTIST_HIT_SHARE_SQL = """
WITH c AS (
  SELECT artist_name, COUNT(CASE WHEN popularity > 90 THEN 1 END) AS popular_track_count,
         COUNT(*) AS track_count
  FROM track_features GROUP BY artist_name
)
SELECT artist_name, popular_track_count, track_count,
       CAST(ROUND(CAST(popular_track_count * 100 AS DECIMAL(20,0)) / track_count, 2) AS DOUBLE)::VARCHAR || '%'
         AS popular_track_percentage
FROM c
"""
