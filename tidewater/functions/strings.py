r"""String splitting and trimming with JVM ``String`` semantics.

Line-oriented logs are tokenised the way a JVM ``String.split(regex)`` does:

* trailing empty tokens are dropped, empty tokens before a later non-empty
  token are kept (``"a  b "`` on one space gives ``a, "", b``);
* a leading separator gives a leading empty token (``" a"`` gives ``"", a``);
* the empty string gives one empty token, a string made only of separators
  gives no token at all.

Spark's ``split`` keeps trailing empty tokens, so the separators at the end
are stripped first (``\z``: ``$`` would also match before a final line
break).  Everything stays a native expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a JVM String.trim() removes: every code point at or below U+0020.
TRIM_CLASS = "[\\x00-\\x20]"
# JVM regex \s: space, tab, LF, VT, FF and CR (no U+00A0, no U+3000).
JAVA_WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.regexp_replace(_col(c), f"^{TRIM_CLASS}+|{TRIM_CLASS}+\\z", "")


def java_split(c, separator_regex: str) -> Column:
    """Split ``c`` on ``separator_regex`` with JVM ``String.split`` rules."""
    s = _col(c)
    stripped = F.regexp_replace(s, f"(?:{separator_regex})+\\z", "")
    return (
        F.when(s.isNull(), F.lit(None))
        .when(s == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, separator_regex, -1))
    )


def single_space_tokens(c) -> Column:
    """Tokens separated by each single U+0020 (the batch word-count rule)."""
    return java_split(c, " ")


def whitespace_tokens(c) -> Column:
    """Tokens separated by runs of ASCII white space (the streaming word-count rule)."""
    return java_split(c, JAVA_WHITESPACE_RUN)
