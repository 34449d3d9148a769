"""Writing-style counts over raw post text.

Each count is the number of non-overlapping regex matches. The ``(?U)``
flag makes word boundaries and white space Unicode-aware (an accented
letter is a word character, a no-break space is white space) while
``[A-Z]`` stays ASCII.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five style patterns: all-capital words (a lone "I" counts), exclamation
# marks, hashtag signs, mentions (an @ before a non-space) and ASCII words.
STYLE_PATTERNS = {
    "all_caps": r"\b[A-Z]+\b",
    "exclamations": r"!",
    "hashtags": r"#",
    "mentions": r"@[^\s]",
    "words": r"\b[A-Za-z]+\b",
}


def regex_count(text: Column, pattern: str) -> Column:
    """Count non-overlapping matches of ``pattern`` with Unicode classes."""
    return F.regexp_count(text, F.lit("(?U)" + pattern)).cast("int")


def style_columns(text: Column) -> dict[str, Column]:
    """The five style counts of a text column, by output name."""
    return {name: regex_count(text, pattern) for name, pattern in STYLE_PATTERNS.items()}
