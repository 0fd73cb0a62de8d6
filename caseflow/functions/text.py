"""Column expressions for the text rules the case and donor data need.

All are native Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS_EDGES = r"^\s+|\s+$"
WHITE_SPACE = " \t\n\v\f\r"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ws_trim(c) -> Column:
    """Trim all white space (tabs, newlines, spaces) at both ends."""
    return F.regexp_replace(col(c), WS_EDGES, "")


def is_blank(c) -> Column:
    """NULL, or empty after trimming spaces."""
    c = col(c)
    return c.isNull() | (F.trim(c) == "")


def is_ws_blank(c) -> Column:
    """NULL, or empty after trimming all white space."""
    c = col(c)
    return c.isNull() | ~c.rlike(r"\S")  # stops at the first character, where trimming reads the whole text


def nonblank_or_null(c) -> Column:
    """Trimmed (spaces) value, or NULL when blank."""
    c = col(c)
    return F.when(F.trim(c) != "", F.trim(c))


def ws_nonblank_or_null(c) -> Column:
    """Trimmed (all white space) value, or NULL when blank."""
    t = F.trim(col(c), F.lit(WHITE_SPACE))
    return F.when(t != "", t)


def loose_in(c, *values: str) -> Column:
    """Database-style text match: ignores case and trailing spaces, not leading ones.

    NULL matches nothing (the result is false, never NULL).
    """
    lowered = F.lower(F.rtrim(col(c)))
    return F.coalesce(lowered.isin([v.lower() for v in values]), F.lit(False))


def exact_in(c, *values: str) -> Column:
    """Exact, case-sensitive membership; NULL is false."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def first_upper_rest_lower(c) -> Column:
    """First character upper case, the rest lower case (unlike initcap, one word)."""
    c = col(c)
    return F.concat(F.upper(c.substr(F.lit(1), F.lit(1))),
                    F.lower(c.substr(F.lit(2), F.greatest(F.length(c), F.lit(1)))))


def humanize(c) -> Column:
    """Underscores to spaces, first character upper case, the rest lower case."""
    return first_upper_rest_lower(F.regexp_replace(col(c), "_", " "))


def title_words(c) -> Column:
    """Split on spaces, capitalise each word, join with single spaces."""
    words = F.filter(F.split(col(c), " "), lambda w: w != "")
    return F.array_join(F.transform(words, lambda w: first_upper_rest_lower(w)), " ")


def empty_if_null(c) -> Column:
    return F.coalesce(col(c), F.lit(""))
