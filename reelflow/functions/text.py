"""Text expressions: trimming form input, search patterns and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by form trimming: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\x0b"

# Stock values the service shows when a film lacks a poster or overview.
DEFAULT_POSTER_URL = "https://image.tmdb.org/t/p/w500/q6y0Go1tsGEsmtFryDOJo3dEmqu.jpg"
NO_OVERVIEW = "No overview available."


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(c, F.lit(WHITESPACE))


def blank_to_null(c: Column) -> Column:
    """Trim; an empty result becomes NULL."""
    t = trim_ws(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def empty_to_default(c: Column, default: str) -> Column:
    """The value unless NULL or the empty string (spaces are kept)."""
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def like_pattern(term: str) -> str:
    """A LIKE pattern that finds ``term`` anywhere.

    ``%`` and ``_`` in the term keep their wildcard meaning; a backslash is
    matched literally.
    """
    return "%" + term.replace("\\", "\\\\") + "%"


def contains_ci(c: Column, term: str) -> Column:
    """True when ``c`` contains ``term`` after lower-casing both."""
    return F.lower(c).like(like_pattern(term.lower()))


def cut_label(c: Column, width: int = 30, suffix: str = "...") -> Column:
    """The text when at most ``width`` characters, else its prefix plus ``...``."""
    return F.when(F.char_length(c) > width, F.concat(F.substring(c, 1, width), F.lit(suffix))).otherwise(c)


def whole_number(c: Column, type_name: str = "int") -> Column:
    """Parse text that is a whole number with an optional sign, else NULL.

    Values outside the range of ``type_name`` are NULL as well.
    """
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast(type_name))


def decimal_number(c: Column) -> Column:
    """Parse text of an optional sign, digits and an optional '.' fraction."""
    return F.when(c.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), c.try_cast("double"))
