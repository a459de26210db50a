"""Column expressions for cleaning names, URLs and free text.

All helpers return built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that mean "nothing here" in the exported tables.
BLANK_SENTINELS = [" ", "None", "nan", "[]"]

BRACKET_SPAN = r"\([^)]*\)|\[[^\]]*\]"
SCHEME = r"(?i)^https?://"


def strip_ws(c: Column) -> Column:
    """Trim white space of any kind (``trim`` alone keeps tabs and newlines)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def collapse_spaces(c: Column) -> Column:
    return F.regexp_replace(c, " +", " ")


def blank_sentinels(c: Column) -> Column:
    """Turn the placeholder cells ``' '``, ``'None'``, ``'nan'`` and ``'[]'`` into ``''``."""
    return F.when(c.isin(*BLANK_SENTINELS), F.lit("")).otherwise(c)


def remove_brackets(c: Column) -> Column:
    """Drop every ``(...)`` and ``[...]`` span, then trim and collapse runs of spaces."""
    return strip_ws(collapse_spaces(F.regexp_replace(c, BRACKET_SPAN, "")))


def without_scheme(c: Column) -> Column:
    return F.regexp_replace(c, SCHEME, "")


def with_scheme(c: Column) -> Column:
    return F.when(c.rlike(SCHEME), c).otherwise(F.concat(F.lit("https://"), c))


def url_domain(c: Column) -> Column:
    """Text after the scheme and a leading ``www.``, up to the first ``/``."""
    return F.regexp_extract(without_scheme(c), r"^(?:www\.)?([^/]*)", 1)


def url_host(c: Column) -> Column:
    """Host of a URL: no scheme, user, ``www.``, port or path."""
    return F.regexp_extract(without_scheme(c), r"^(?:[^@/]*@)?(?:www\.)?([^:/?]*)", 1)


def first_label(host: Column) -> Column:
    return F.regexp_extract(host, r"^([^.]*)", 1)


def word_pattern(words: list[str], case_insensitive: bool = True) -> str:
    """A Java pattern matching any of ``words`` literally as a whole word (Unicode letters count)."""
    flags = "(?iU)" if case_insensitive else "(?U)"
    alternation = "|".join(r"\Q" + w.replace(r"\E", r"\E\\E\Q") + r"\E" for w in words)
    return flags + r"(?<![\w])(?:" + alternation + r")(?![\w])"


def any_equal_ignore_case(c: Column, words: list[str]) -> Column:
    return F.lower(c).isin(*[w.lower() for w in words])


def regex_escape(text: str) -> str:
    """Escape a literal for a Java or Python pattern."""
    return re.escape(text)
