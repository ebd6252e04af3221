"""A hand-sized catalogue, rating and tag set that plants the edge cases.

Made up for the tests: titles with no year or a misleading one, repeated
titles, a placeholder genre, a movie only tagged, a rating of a movie missing
from the catalogue and a rating that failed to parse.
"""

from cinelytics.sources.tables import ddl

MOVIES = [
    (1, "Tin Voyage (1995)", "Adventure|Comedy"),
    (2, "Jumanji (1995)", "Adventure|Fantasy"),
    (3, "Harbour, The (1960)", "Drama"),
    (4, "Harbour, The (1998)", "Drama|Thriller"),
    (5, "2049: Cold Orbit (1968)", "Sci-Fi"),
    (6, "Untitled Reel", "Documentary"),
    (7, "Blank Slate (2010)", "(no genres listed)"),
    (8, "Only Tagged (2005)", "Comedy"),
    (9, "Never Seen (1995)", "Horror"),
    (10, "Broken Row (2000)", None),
]

RATINGS = [
    (1, 1, 5.0, 1000), (1, 2, 4.0, 1001), (1, 3, 3.0, 1002), (1, 4, 2.0, 1003), (1, 7, 4.0, 1004),
    (2, 1, 5.0, 1005), (2, 2, 3.0, 1006), (2, 3, 0.5, 1007), (2, 7, 1.0, 1008),
    (3, 1, 2.0, 1009), (3, 5, 4.5, 1010), (3, 6, 3.0, 1011),
    (4, 99, 5.0, 1012), (4, 2, None, 1013),
]

TAGS = [
    (1, 1, "fun", 2000), (1, 1, 'a "classic", really', 2001), (1, 8, "queued", 2002),
    (3, 2, "jungle", 2003), (2, 5, None, 2004),
]

LINKS = [(1, 101, 11), (2, 102, None)]


def golden(spark):
    """movies, ratings, tags, links DataFrames of the hand-sized set."""
    return (spark.createDataFrame(MOVIES, ddl("movies")),
            spark.createDataFrame(RATINGS, ddl("ratings")),
            spark.createDataFrame(TAGS, ddl("tags")),
            spark.createDataFrame(LINKS, ddl("links")))
