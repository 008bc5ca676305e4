"""Column functions over post text, handles and client anchors.

Every function maps Columns to a Column built from Spark's own expressions, so
it runs inside whole-stage code generation and never leaves the JVM. The
regular expressions use only syntax that Java and RE2 read the same way, which
lets the SQL used in tests share them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points up to U+0020: what "edge whitespace" means for stored strings.
EDGE_CONTROL_RE = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Characters Python's str.isspace() accepts; used where a part of a free-text
# field is stripped.
UNICODE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
STRIP_SPACE_RE = "^" + UNICODE_SPACE_CLASS + "+|" + UNICODE_SPACE_CLASS + r"+\z"

# ASCII whitespace as Java's \s defines it (RE2's \s lacks the vertical tab).
ASCII_SPACE_CLASS = r"[\t\n\x0B\f\r ]"

# ASCII punctuation, the characters of Python's string.punctuation.
ASCII_PUNCT_CLASS = r"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]"
EDGE_PUNCT_RE = "^" + ASCII_PUNCT_CLASS + "+|" + ASCII_PUNCT_CLASS + r"+\z"

# A retweet marker: 'RT @', an ASCII word, then ':'; case-sensitive.
RETWEET_MARKER_RE = r"RT @[A-Za-z0-9_]+:"
RETWEET_AUTHOR_RE = r"RT @([A-Za-z0-9_]+):"
MENTION_RE = r"@([A-Za-z0-9_]+)"
# The text of the first HTML anchor: after the first '<a' tag's '>' up to '</a>'.
ANCHOR_TEXT_RE = r"(?s)<a[^>]*>(.*?)</a>"
# A link: 'https' with the non-whitespace run after it. A bare 'https' is a word.
HTTPS_LINK_RE = r"https[^\t\n\x0B\f\r ]+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body``.

    A one-element ``transform`` binds the value to a lambda variable. The
    optimizer substitutes column definitions into every filter that references
    them; binding keeps an expensive input (normalised text, a token table)
    from being copied, and recomputed, once per reference.
    """
    return F.transform(F.array(value), body)[0]


def edge_trim(c: Column | str) -> Column:
    """Remove leading and trailing code points up to U+0020 (tabs, newlines, controls)."""
    return F.regexp_replace(col_of(c), EDGE_CONTROL_RE, "")


def empty_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def tidy_string(c: Column | str) -> Column:
    """Edge-trim a stored string; an empty result becomes NULL."""
    return empty_to_null(edge_trim(c))


def empty_array_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(F.size(c) > 0, c)


def client_name(source: Column | str) -> Column:
    """Client name inside the first anchor of ``source``; NULL when there is none."""
    return empty_to_null(F.regexp_extract(col_of(source), ANCHOR_TEXT_RE, 1))


def is_retweet(text: Column | str) -> Column:
    """True when a retweet marker occurs anywhere in the text; NULL text gives false."""
    return F.coalesce(col_of(text).rlike(RETWEET_MARKER_RE), F.lit(False))


def retweet_author(text: Column | str) -> Column:
    """Handle named by the first retweet marker, or NULL."""
    return empty_to_null(F.regexp_extract(col_of(text), RETWEET_AUTHOR_RE, 1))


def strip_retweet_markers(text: Column | str) -> Column:
    """Delete every retweet marker from the text."""
    return F.regexp_replace(col_of(text), RETWEET_MARKER_RE, "")


def extract_mentions(text: Column | str) -> Column:
    """Names after each '@' (ASCII word characters), in order, repeats and case kept."""
    return F.regexp_extract_all(col_of(text), F.lit(MENTION_RE), 1)


def strip_spaces(c: Column | str) -> Column:
    """Strip edge whitespace in the Unicode sense (Python's str.strip)."""
    return F.regexp_replace(col_of(c), STRIP_SPACE_RE, "")


def clean_text(text: Column | str) -> Column:
    """Text prepared for scoring: links, '@' and '#' removed, whitespace runs as one space.

    Case is kept and the result is not trimmed.
    """
    t = F.regexp_replace(col_of(text), HTTPS_LINK_RE, "")
    t = F.regexp_replace(t, "[@#]", "")
    return F.regexp_replace(t, ASCII_SPACE_CLASS + "+", " ")


def has_content(text: Column | str) -> Column:
    """Not NULL and holding something other than spaces."""
    return F.coalesce(F.length(F.replace(col_of(text), F.lit(" "), F.lit(""))) > 0, F.lit(False))


def tokens(text: Column | str) -> Column:
    """Whitespace-separated tokens with edge ASCII punctuation stripped; empties dropped."""
    parts = F.split(col_of(text), UNICODE_SPACE_CLASS + "+")
    stripped = F.transform(parts, lambda p: F.regexp_replace(p, EDGE_PUNCT_RE, ""))
    return F.filter(stripped, lambda p: p != F.lit(""))
