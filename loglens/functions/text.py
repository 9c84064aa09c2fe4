"""Column expressions for word tokens of text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens end only at spaces, carriage returns and line feeds; punctuation and
# tabs stay inside a token.
TOKEN_SEPARATOR = r"[ \r\n]"
# A piece made only of white space (the Unicode White_Space characters) is
# not a token.
BLANK_PATTERN = r"^[\t\n\x{0B}\f\r\x{85}\p{Z}]*$"
# A run of at least six ASCII word characters, bounded on each side by the
# token edge or by a character that is not a Unicode letter, digit or '_'.
LONG_WORD_PATTERN = r"(^|[^\p{L}\p{Nd}_])[A-Za-z0-9_]{6,}([^\p{L}\p{Nd}_]|$)"


def tokens(line: Column | str) -> Column:
    """Array of the lower-cased, non-blank tokens of a line, in line order.

    Lower-casing is Spark's ``lower``: locale-independent full Unicode case
    mapping (``İ`` becomes ``i`` and U+0307; a final sigma becomes ``ς``).
    """
    c = F.col(line) if isinstance(line, str) else line
    pieces = F.split(F.lower(c), TOKEN_SEPARATOR)
    return F.filter(pieces, lambda p: ~p.rlike(BLANK_PATTERN))


def has_long_word(word: Column | str, min_run: int = 6) -> Column:
    """True when the token holds a bounded run of ``min_run`` or more ASCII word characters."""
    c = F.col(word) if isinstance(word, str) else word
    pattern = LONG_WORD_PATTERN.replace("{6,}", "{%d,}" % min_run)
    return c.rlike(pattern)
