"""Text expressions: word splitting and rating extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators between words: maximal runs of the 32 printable ASCII punctuation symbols and
# of ASCII white space (space, tab, newline, vertical tab, form feed, carriage return).
# In Java regular expressions both classes are ASCII-only.
WORD_BREAK = r"[\p{Punct}\s]+"

# A rating: digits, optionally a decimal part, directly followed by '/10'.
RATING_PATTERN = r"(\d+(\.\d+)?)/10"


def words(col: str | Column) -> Column:
    """Array of lower-cased words of a text column; empty pieces removed."""
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.filter(F.split(c, WORD_BREAK, -1), lambda w: w != F.lit(""))
    return F.transform(pieces, F.lower)  # after the split: some letters' lower case depends on their neighbours


def rating(col: str | Column) -> Column:
    """Number of the leftmost '<n>/10' in the text as DOUBLE, NULL without a match."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, RATING_PATTERN, 1).try_cast("double")
