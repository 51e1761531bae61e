"""Column expressions for splitting plain text into tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return and form feed.
# Vertical tab and no-break space are ordinary characters.
SEPARATORS = "[ \\t\\n\\r\\f]+"


def tokens(text: Column) -> Column:
    """Array of the maximal runs of non-separator characters, empty strings removed."""
    return F.filter(F.split(text, SEPARATORS), lambda w: w != F.lit(""))
