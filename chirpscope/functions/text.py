"""Text expressions over post bodies: ASCII cleaning, hashtag extraction and tokens.

All of these are built-in Spark expressions, so they stay inside whole-stage code
generation and run on the executors next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character above U+007F.
NON_ASCII = "[^\\x00-\\x7F]"
# A hashtag: '#' followed by the longest run of ASCII letters, digits and underscores.
HASHTAG_PATTERN = "#([A-Za-z0-9_]+)"
# A scoring token: a maximal run of lower-case ASCII letters and apostrophes.
TOKEN_PATTERN = "[a-z']+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_non_ascii(body) -> Column:
    """Delete every non-ASCII character; everything else, spaces included, stays."""
    return F.regexp_replace(_col(body), NON_ASCII, "")


def hashtags(body, pattern: str = HASHTAG_PATTERN) -> Column:
    """All hashtags of the raw body, left to right, case and repeats kept.

    ``##x`` gives ``x``, ``x#y`` gives ``y`` and ``#naïve`` gives ``na``. A null body gives
    null; a body without tags gives an empty array.
    """
    return F.regexp_extract_all(_col(body), F.lit(pattern), 1)


def hashtag_count(tags) -> Column:
    """Number of tags in a tag list, repeats counted; null for a null list."""
    tags = _col(tags)
    return F.when(tags.isNotNull(), F.size(tags).cast("long"))


def tokens(body) -> Column:
    """Scoring tokens: ASCII-cleaned, lower-cased, split into runs of a-z and apostrophe."""
    return F.regexp_extract_all(F.lower(strip_non_ascii(body)), F.lit(TOKEN_PATTERN), 0)
