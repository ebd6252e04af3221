"""Shared common-table expressions for the reference SQL of each query.

The reference SQL states what a query returns in plain SQL (runnable by DuckDB
over views named after the tables), so tests can compare the Spark plan with an
independent statement of the same result.
"""

CATALOGUE = (
    "catalogue AS (SELECT movieId, title, genres FROM movies "
    "WHERE movieId IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL)"
)
GENRE_CATALOGUE = (
    "genre_catalogue AS (SELECT * FROM catalogue "
    "WHERE genres NOT IN ('(no genres listed)', '(s listed)'))"
)
MOVIE_GENRES = (
    "movie_genres AS (SELECT movieId, title, unnest(string_split(genres, '|')) AS genre "
    "FROM genre_catalogue)"
)
CLEAN_RATINGS = (
    "clean_ratings AS (SELECT userId, movieId, rating, timestamp FROM ratings "
    "WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL "
    "AND timestamp IS NOT NULL AND NOT isnan(rating))"
)
CLEAN_TAGS = (
    "clean_tags AS (SELECT userId, movieId, tag, timestamp FROM tags "
    "WHERE userId IS NOT NULL AND movieId IS NOT NULL AND tag IS NOT NULL "
    "AND timestamp IS NOT NULL)"
)
WATCHED = (
    "watched AS (SELECT userId, movieId FROM clean_ratings "
    "UNION SELECT userId, movieId FROM clean_tags)"
)
YEAR = "TRY_CAST(regexp_extract(title, '[12][0-9]{3}', 0) AS INTEGER)"
STRIPPED_TITLE = "string_split_regex(title, '\\([12][0-9]{3}\\)')[1]"
MOVIE_YEARS = (
    f"movie_years AS (SELECT movieId, {STRIPPED_TITLE} AS title, genres, {YEAR} AS year "
    "FROM catalogue)"
)


def with_(*ctes: str) -> str:
    """A WITH clause listing the given common-table expressions."""
    return "WITH " + ",\n".join(ctes) + "\n"


CATALOGUE_SQL = with_(CATALOGUE) + "SELECT movieId, title, genres FROM catalogue"
GENRE_CATALOGUE_SQL = with_(CATALOGUE, GENRE_CATALOGUE) + "SELECT movieId, title, genres FROM genre_catalogue"
CLEAN_RATINGS_SQL = with_(CLEAN_RATINGS) + "SELECT userId, movieId, rating, timestamp FROM clean_ratings"
