"""Text tidying shared by every job that groups or matches on text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that tidying collapses: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITESPACE_RUN = "[ \\t\\n\\r\\f\\x0B]+"


def tidy(text: Column) -> Column:
    """Collapse white space runs to one space, trim, and turn empty text to null."""
    collapsed = F.trim(F.regexp_replace(text, WHITESPACE_RUN, " "))
    return F.when(collapsed != "", collapsed)


def merchant_key(merchant: Column) -> Column:
    """Matching key of a merchant name: tidied and lower-cased, no normalization."""
    return F.lower(tidy(merchant))
