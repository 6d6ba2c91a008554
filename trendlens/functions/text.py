"""String functions: tag cleaning, search keys, match predicates and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_SEPARATOR = "|"
# The placeholder a tag list holds when a video has no tags; it reads "none"
# once quotes and brackets are stripped.
NO_TAGS = "none"
UNKNOWN_LABEL = "(unknown)"
LABEL_DASH = " — "
OUTSIDE_UNICODE_KEY = r"[^\p{L}\p{Nd}\p{Mn}\p{Mc}]|[\x{FE00}-\x{FE0F}\x{E0100}-\x{E01EF}]"
# Text of nothing but white space, in any script.
BLANK = r"^[\s\p{Z}]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_tags(s: Column | str) -> Column:
    """Delete double quotes and square brackets, then turn each CR/LF run into one space."""
    return F.regexp_replace(F.translate(_col(s), '"[]', ""), r"[\r\n]+", " ")


def split_tags(s: Column | str) -> Column:
    """Cleaned tag list split on the pipe; empty pieces are kept. Null stays null."""
    return F.split(clean_tags(s), r"\|", -1)


def normalize_tag(s: Column | str) -> Column:
    """Lower-case and strip U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(F.lower(_col(s)))


def valid_tag(tag: Column | str, drop_none: bool = True) -> Column:
    """True for a non-empty tag; with drop_none, the placeholder 'none' is rejected too."""
    tag = _col(tag)
    ok = tag.isNotNull() & (tag != "")
    return ok & (tag != NO_TAGS) if drop_none else ok


def search_key(s: Column | str, unicode: bool = False) -> Column:
    """Loose search key: lower-case, keep only a-z and 0-9. Null becomes ''.

    With unicode=True, letters, decimal digits and combining marks of every script are kept. Marks tell
    many words apart, such as the Hindi "ki" and "ka". Variation selectors, which only choose a
    character's looks, are dropped."""
    pattern = OUTSIDE_UNICODE_KEY if unicode else r"[^a-z0-9]"
    return F.coalesce(F.regexp_replace(F.lower(_col(s)), pattern, ""), F.lit(""))


def normalize_query(q: str | None) -> str:
    """A search request's query: outer white space stripped, lower-cased."""
    return (q or "").strip().lower()


def match_normalized(text: Column | str, query: str, unicode: bool = False) -> Column:
    """Substring test between the search keys of the text and of the query.

    A query whose key is empty matches every row, null text included."""
    return F.contains(search_key(text, unicode), search_key(F.lit(query), unicode))


def match_pattern(text: Column | str, pattern: str, regex: bool = True) -> Column:
    """Unanchored Java-regex (or plain substring) match in the lower-cased text.

    A null text never matches (the result is false, not null)."""
    lowered = F.lower(_col(text))
    hit = lowered.rlike(pattern) if regex else F.contains(lowered, F.lit(pattern))
    return F.coalesce(hit, F.lit(False))


def format_rate(x: Column | str) -> Column:
    """A rate rounded half up to four decimals in plain notation ('0.1100')."""
    return F.round(_col(x), 4).try_cast("decimal(38,4)").cast("string")


def result_label(label: Column | str, value: Column, rank: Column | None = None) -> Column:
    """'label — value', optionally prefixed 'rank. '. Nulls print as '(unknown)'."""
    text = F.concat(
        F.coalesce(_col(label), F.lit(UNKNOWN_LABEL)),
        F.lit(LABEL_DASH),
        F.coalesce(value, F.lit(UNKNOWN_LABEL)),
    )
    return text if rank is None else F.concat(rank.cast("string"), F.lit(". "), text)
