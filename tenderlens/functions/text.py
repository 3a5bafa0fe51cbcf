"""Column expressions that clean and key raw scraped text.

All helpers take and return ``Column`` objects built from built-in Spark
functions, so they stay inside whole-stage code generation; none of them is a
Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlens import rules as R


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The space separators and the line ends, all that can stand where a trim has something to do.
EDGE_CHARACTERS = "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000\n\r\u0085\u2028\u2029"


def _tidy_edges(c: Column) -> Column:
    """True for text that has nothing to trim; far cheaper than the pattern that trims."""
    return c == F.trim(c, F.lit(EDGE_CHARACTERS))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing Unicode space separators (not only U+0020)."""
    c = _col(c)
    return F.when(_tidy_edges(c), c).otherwise(F.regexp_replace(c, R.EDGE_SPACES, ""))


def blank_to_null(c: Column | str) -> Column:
    """Turn the empty string into NULL."""
    c = _col(c)
    return F.when(c != "", c)


def _tidy_blanks(c: Column) -> Column:
    """True for text, not empty, whose blanks are single spaces between words."""
    tidy = (c != "") & _tidy_edges(c)
    for blank in ("  ", "\t", "\n", "\r", "\f"):
        tidy &= ~c.contains(blank)
    return tidy


def clean_text(c: Column | str) -> Column:
    """Scraped free text made readable.

    Mangled ampersand entities become one space, runs of ASCII whitespace
    become one space, edge spaces go and an empty result is NULL.  Other
    entities, letter case and non-Latin letters are kept.  Most text needs none
    of this and passes without a pattern being tried on it.
    """
    c = _col(c)
    s = F.regexp_replace(c, R.AMP_DEBRIS, " ")
    s = F.regexp_replace(F.regexp_replace(s, R.WHITESPACE_RUN, " "), R.EDGE_SPACES, "")
    return F.when(_tidy_blanks(c) & ~(c.contains("&") & c.contains("amp")), c).otherwise(F.nullif(s, F.lit("")))


def clean_unit(c: Column | str) -> Column:
    """Like :func:`clean_text` but keeps entities: used for buying-unit names."""
    c = _col(c)
    s = F.regexp_replace(F.regexp_replace(c, R.WHITESPACE_RUN, " "), R.EDGE_SPACES, "")
    return F.when(_tidy_blanks(c), c).otherwise(F.nullif(s, F.lit("")))


def repair_url(c: Column | str) -> Column:
    """Put back the "/" that the scraper wrote as a literal token in links."""
    return F.replace(_col(c), F.lit(R.URL_SLASH_TOKEN), F.lit("/"))


def money(c: Column | str) -> Column:
    """Money text as DECIMAL(18,2): keep digits and dots, round half up, NULL when unreadable."""
    # A cast that fails is slow, so text without digits never gets there.
    return F.nullif(F.regexp_replace(_col(c), r"[^0-9.]+", ""), F.lit("")).try_cast("decimal(18,2)")


def money_intpart(c: Column | str) -> Column:
    """Digits-and-dots form of money text, up to its first dot."""
    digits = F.regexp_replace(F.coalesce(_col(c), F.lit("")), r"[^0-9.]+", "")
    return F.split_part(digits, F.lit("."), F.lit(1))


def whole(c: Column | str) -> Column:
    """Count text as INT: keep digits only; empty or too large gives NULL."""
    return F.nullif(F.regexp_replace(_col(c), r"[^0-9]+", ""), F.lit("")).try_cast("int")


# Listing date format of the portals, such as "05-Mar-2021 03:30 PM".
PORTAL_TIMESTAMP_FORMAT = "d-MMM-yyyy h:mm a Z"


def portal_timestamp(c: Column | str) -> Column:
    """Portal date text as TIMESTAMP_NTZ; any other form or an impossible date gives NULL.

    The text is read as UTC and its seconds are added to the start of 1970, so the wall-clock time
    stays as written whatever the session's time zone is.  Only text that ends as AM or PM do is
    tried, since a failed attempt is slow.
    """
    text = trim_spaces(c)
    text = F.when(text.endswith("M") | text.endswith("m"), F.concat(text, F.lit(" +0000")))
    seconds = F.unix_seconds(F.try_to_timestamp(text, F.lit(PORTAL_TIMESTAMP_FORMAT)))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + seconds * F.expr("interval '1' second")


def replace_whole_value(c: Column, mapping: Mapping[str, str]) -> Column:
    """Replace a value that equals a mapping key as a whole; other values pass."""
    out = c
    for src, dst in reversed(list(mapping.items())):
        out = F.when(c == src, F.lit(dst)).otherwise(out)
    return out


def canonical_org_name(c: Column | str) -> Column:
    """Top-level body of a buyer name: first chain segment, trimmed, lower case, aliased."""
    top = F.split_part(F.coalesce(_col(c), F.lit("")), F.lit(R.CHAIN_SEPARATOR), F.lit(1))
    norm = F.regexp_replace(F.lower(trim_spaces(top)), R.WHITESPACE_RUN, " ")
    return replace_whole_value(norm, R.STATE_NAME_ALIASES)


def display_org_name(c: Column | str) -> Column:
    """Trimmed text before the first chain separator, used as a buyer's display name."""
    top = F.split_part(F.coalesce(_col(c), F.lit("")), F.lit(R.CHAIN_SEPARATOR), F.lit(1))
    return trim_spaces(top)


def _word_alternation(words) -> str:
    return r"\b(" + "|".join(words) + r")\b"


def vendor_name_key(c: Column | str) -> Column:
    """Aggressive winner-name key: no punctuation, legal forms or generic trade words.

    Names written only in non-Latin script reduce to the empty string.
    """
    s = F.lower(F.coalesce(_col(c), F.lit("")))
    s = F.regexp_replace(s, r"[^a-z0-9 ]", " ")
    s = F.regexp_replace(s, _word_alternation(R.VENDOR_NAME_STOPWORDS), " ")
    s = F.regexp_replace(s, " +", " ")
    return F.trim(s)


def company_name_key(c: Column | str) -> Column:
    """Conservative company-name key for the register link; trade words are kept.

    NULL when nothing remains.
    """
    s = F.lower(F.coalesce(_col(c), F.lit("")))
    s = F.regexp_replace(s, R.COMPANY_MS_PREFIX, "")
    s = F.regexp_replace(s, r"[^a-z0-9 ]", " ")
    s = F.regexp_replace(s, " +", " ")
    s = F.regexp_replace(s, _word_alternation(R.COMPANY_LEGAL_FORMS), " ")
    s = F.regexp_replace(s, " +", " ")
    return blank_to_null(F.trim(s))


def md5_id(c: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 text."""
    return F.md5(_col(c))


def like_contains(c: Column | str, term: str) -> Column:
    """Case-insensitive containment where % and _ in ``term`` act as LIKE wildcards."""
    escaped = term.replace("\\", "\\\\")
    return _col(c).ilike("%" + escaped + "%")
