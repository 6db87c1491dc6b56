"""Column functions for cleaning and normalizing manually entered text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverledger.functions.columns import ColumnOrName
from coverledger.functions.sql_text import text_match

# The characters with the Unicode property White_Space, and the same set as a regular expression.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

# Typographic dashes and slashes mapped to their ASCII equivalents.
HOMOGLYPHS = {
    "\N{EN DASH}": "-",
    "\N{EM DASH}": "-",
    "\N{MINUS SIGN}": "-",
    "\N{FRACTION SLASH}": "/",
}

# Spreadsheet restrictions on tab names.
INVALID_TAB_NAME_CHARS = "\\/?*[]:"
MAX_TAB_NAME_LENGTH = 31


def strip_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def squeeze(text: ColumnOrName) -> Column:
    """Collapse tabs, line breaks and runs of whitespace into a single space, and trim the result.

    A single no-break space inside the text is preserved.
    """
    return strip_whitespace(F.regexp_replace(text, rf"{SPACE}{{2,}}|[\t\r\n]", " "))


def normalize_contract(text: ColumnOrName) -> Column:
    """Normalize a contract number to Unicode NFC with ASCII dashes and slashes and single spaces."""
    composed = F.when(F.isnotnull(text), _normalize_unicode("compose", text))
    translated = F.translate(
        composed, "".join(HOMOGLYPHS), "".join(HOMOGLYPHS.values())
    )
    return F.trim(F.regexp_replace(translated, f"{SPACE}+", " "))


def fold_accents(text: ColumnOrName, drop_spaces: bool = False) -> Column:
    """Remove combining marks: ``ư`` becomes ``u``, but ``đ`` is unchanged. Null input returns ``''``."""
    decomposed = _normalize_unicode("decompose", F.coalesce(text, F.lit("")))
    pattern = r"[ \p{M}]+" if drop_spaces else r"\p{M}+"
    return _normalize_unicode("compose", F.regexp_replace(decomposed, pattern, ""))


def safe_sheet_name(name: ColumnOrName) -> Column:
    """Sanitize a workbook tab name by removing invalid characters and truncating to the length limit."""
    return F.substring(
        F.translate(name, INVALID_TAB_NAME_CHARS, ""), 1, MAX_TAB_NAME_LENGTH
    )


def matches(
    text: str, exactly: Iterable[str] = (), containing: Iterable[str] = ()
) -> Column:
    """Check whether the SQL expression ``text`` equals any of the values or contains any of the substrings."""
    return F.expr(text_match(text, exactly, containing))


def _normalize_unicode(method: str, text: ColumnOrName) -> Column:
    """Apply canonical composition (NFC) or decomposition (NFD) to non-null text.

    Spark has no built-in for this but bundles ICU, and calling it via reflection avoids Python UDF overhead.
    Spark does not push filters past a reflected call or allow one inside an aggregate or a join
    condition, so filter first and store the result in its own column.
    """
    return F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit(method), text, F.lit(False)
    )
