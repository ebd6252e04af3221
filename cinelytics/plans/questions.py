"""Answers a caller's own questions about users, titles, years, genres and rankings in one run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.text import title_matches
from cinelytics.operators import activity, preferences, rankings, search
from cinelytics.session import stage_table
from cinelytics.sources.tables import Tables

ANSWER_COLUMNS = {"userId": "bigint", "movieId": "bigint", "title": "string", "genre": "string",
                  "total": "bigint", "score": "double"}


def _answer(question: str, rows: DataFrame, total: str | None = None, score: str | None = None) -> DataFrame:
    source = {c: c for c in ("userId", "movieId", "title", "genre") if c in rows.columns} | {"total": total, "score": score}
    return rows.select(F.lit(question).alias("question"),
                       *[(F.col(source[c]) if source.get(c) else F.lit(None)).cast(t).alias(c) for c, t in ANSWER_COLUMNS.items()])


def answer_questions(t: Tables, user_id: int, keyword: str, year: int, genres: Sequence[str], n: int, factor: float) -> DataFrame:
    """question, userId, movieId, title, genre, total, score: the answers of seven queries, named in `question`.

    `total` is a count of movies or watchers, `score` a mean rating or genre score; what an answer lacks is null.
    A question without an answer gives no rows. The title search and both rankings share one pass over the ratings.
    """
    stats = stage_table(activity.rating_and_watcher_stats(t.ratings, t.tags), "movie_stats")
    return reduce(DataFrame.unionByName, [
        _answer("user_genre_counts", activity.user_genre_counts(t.ratings, t.tags, t.movies, [user_id]), total="count"),
        _answer("favourite_genre_per_user", preferences.favourite_genre_per_user(t.ratings, t.movies, factor, [user_id]),
                score="genre_score"),
        _answer("search_by_title", search.search_from_stats(t.movies, stats, title_matches("title", keyword)),
                total="nb_users", score="avg_rating"),
        _answer("search_by_year", search.search_by_year(t.movies, year)),
        _answer("search_by_genres", search.search_by_genres(t.movies, genres)),
        _answer("top_rated_movies", rankings.top_rated_from_stats(stats, t.movies, n), score="avg_rating"),
        _answer("top_watched_movies", rankings.top_watched_from_stats(stats, t.movies, n), total="nb_users"),
    ])
