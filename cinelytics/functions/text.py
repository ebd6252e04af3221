"""Column expressions over movie titles, genre strings and typed keywords.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation (or at worst as an interpreted JVM expression) and never ships
rows to Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole genre values that mean "no genre" in the catalogue export.
PLACEHOLDER_GENRES = ("(no genres listed)", "(s listed)")

# A release year: four digits starting with 1 or 2, anywhere in the title.
YEAR_PATTERN = r"[12][0-9]{3}"
# The parenthesised year that ends the display part of a title, e.g. "(1995)".
BRACKETED_YEAR_PATTERN = r"\([12][0-9]{3}\)"
# Genres are separated by a pipe.
GENRE_SEPARATOR = r"\|"
# Words are maximal runs of non-whitespace; (?U) makes \S Unicode-aware so that
# no-break and full-width spaces separate words too.
WORD_PATTERN = r"(?U)\S+"

# Largest edit distance at which a title word still matches a keyword.
MAX_WORD_DISTANCE = 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(title: Column | str) -> Column:
    """First four-digit run starting with 1 or 2 in the title, as INT; null if none."""
    return F.regexp_extract(_col(title), YEAR_PATTERN, 0).try_cast("int")


def title_before_year(title: Column | str) -> Column:
    """Text before the first "(YYYY)" group, spaces kept; the whole title if none."""
    return F.split(_col(title), BRACKETED_YEAR_PATTERN, 2).getItem(0)


def genre_labels(genres: Column | str) -> Column:
    """The pipe-separated labels of a genre string, empty and repeated ones kept."""
    return F.split(_col(genres), GENRE_SEPARATOR, -1)


def has_real_genres(genres: Column | str) -> Column:
    """False when the whole genre value is a placeholder."""
    return ~_col(genres).isin(*PLACEHOLDER_GENRES)


def title_words(title: Column | str) -> Column:
    """Array of the whitespace-separated words of a title, punctuation kept."""
    return F.regexp_extract_all(_col(title), F.lit(WORD_PATTERN), 0)


def has_word_near(title: Column | str, keyword: str, max_distance: int = MAX_WORD_DISTANCE) -> Column:
    """True when some word of the title is within `max_distance` edits of `keyword`.

    Distances count characters and are case-sensitive. The three-argument
    `levenshtein` stops early and returns -1 above the threshold.
    """
    kw = F.lit(keyword)
    return F.exists(title_words(title), lambda w: F.levenshtein(w, kw, max_distance) >= 0)


def title_matches(title: Column | str, keyword: str) -> Column:
    """Title search predicate: substring containment or a near word."""
    return _col(title).contains(keyword) | has_word_near(title, keyword)
