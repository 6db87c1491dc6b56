"""Parsers for manually entered dates, and date arithmetic helpers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverledger.functions.columns import ColumnOrName
from coverledger.functions.sql_text import case, literal
from coverledger.functions.text import SPACE

MONTH_NAMES = "january february march april may june july august september october november december".split()

_NON_DAY_PATTERN = r"\d{3,}|3[2-9]|[4-9]\d"
_DAY_PATTERN = r"[0-2]?\d|3[01]"
_YEARS_FROM_1901 = r"190[1-9]|19[1-9]\d|[2-9]\d{3}"

# Numeric formats in order of precedence, each rewritten as year, month, day. Slashes in the output mark formats
# where users confuse day and month; dots mark formats where the two are never swapped.
_NUMERIC_DATE_FORMATS = (
    (r"(\d{4})-(\d\d?)-(\d\d?)(?s:.*)", "$1/$2/$3"),
    (rf"({_NON_DAY_PATTERN}) */ *(\d+) */ *({_DAY_PATTERN}) *", "$1/$2/$3"),
    (r"(\d+) */ *(\d+) */ *(\d+) *", "$3/$2/$1"),
    (r"(\d\d?)-(\d\d?)-(\d{4}|\d\d)", "$3.$2.$1"),
    (r"(\d\d?)\.(\d\d?)\.(\d{4})", "$3.$2.$1"),
    (r"(\d{4})(\d\d)(\d\d)", "$1.$2.$3"),
)

# Formats containing a month name, paired with the names each one accepts.
_MONTH_NAME_FORMATS = (
    (
        r"(?<day>\d\d?) (?<month>[A-Za-z]{3}) (?<year>\d{4})",
        [name[:3] for name in MONTH_NAMES],
    ),
    (r"(?<month>[A-Za-z]+) (?<day>\d\d?), (?<year>\d{4})", MONTH_NAMES),
)

# Applied in order to the rewritten string: expand short years, swap month and day if the month
# exceeds 12, and format in-range results as ISO dates.
_DATE_REPAIR_RULES = (
    (r"^(\d)\b", "202$1"),
    (r"^(3[1-9]|[4-9]\d)\b", "19$1"),
    (r"^\d?(\d\d)\b", "20$1"),
    (r"/0*(1[3-9]|[23]\d)/(\d+)", "/$2/$1"),
    (rf"^0*({_YEARS_FROM_1901})[/.]0*(\d\d?)[/.]0*(\d\d?)$", "$1-$2-$3"),
)


def parse_date(column: str) -> Column:
    """Parse a date, preferring day-first order and ignoring surrounding whitespace and a trailing time.

    Accepts ``2025-03-05``, ``5/3/25``, ``2025/03/05``, ``05-03-2025``, ``05.03.2025``, ``20250305``,
    ``5 Mar 2025`` and ``March 5, 2025``. Returns null for other formats, invalid dates and years before 1901.
    """
    quoted = f"`{column}`"
    # Fast path: most values use one of two complete formats that need no repair.
    day_first = literal(rf"^\d\d/(?:0\d|1[0-2])/(?:{_YEARS_FROM_1901})\z")
    year_first = literal(rf"^(?:{_YEARS_FROM_1901})-(?:0\d|1[0-2])-\d\d")
    reordered = (
        f"concat_ws('-', right({quoted}, 4), substr({quoted}, 4, 2), left({quoted}, 2))"
    )
    fast_paths = [
        (f"{quoted} RLIKE {day_first}", reordered),
        (f"{quoted} RLIKE {year_first}", f"left({quoted}, 10)"),
    ]
    return F.expr(f"try_cast({case(fast_paths, _normalize_to_iso(quoted))} AS date)")


def parse_iso_date(column: str) -> Column:
    """Strictly parse a valid ``yyyy-m-d`` date with an optional `` hh:mm:ss``. Returns null for anything else."""
    return F.regexp_extract(
        column, r"^(?!0000)(\d{4}-\d\d?-\d\d?)(?: \d\d:\d\d:\d\d)?\z", 1
    ).try_cast("date")


def in_period(column: str, start: date, stop: date) -> Column:
    """Check whether the date is in ``[start, stop)``, using comparisons that allow Parquet predicate pushdown."""
    return F.expr(f"{column} >= {literal(start)} AND {column} < {literal(stop)}")


def date_literal(day: date) -> Column:
    """Create a date literal without any time zone conversion."""
    return F.expr(literal(day))


def month_of(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def months_after(end_date: ColumnOrName, start_date: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start_date`` to ``end_date``, ignoring the day of the month."""
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )


def _normalize_to_iso(expr: str) -> str:
    """Build SQL to convert supported formats to ISO. Each repair references its input once to keep generated code small."""
    branches = []
    for date_format, replacement in _NUMERIC_DATE_FORMATS:
        pattern = _full_match_pattern(date_format)
        branches.append(
            (
                f"{expr} RLIKE {literal(pattern)}",
                _regexp_replace_sql(expr, pattern, replacement),
            )
        )
    for date_format, month_names in _MONTH_NAME_FORMATS:
        pattern = _full_match_pattern(date_format)
        year, month_name, day = (
            _regexp_replace_sql(expr, pattern, group)
            for group in ("${year}", "${month}", "${day}")
        )
        month = f"string(find_in_set(lower({month_name}), {literal(','.join(month_names))}))"
        branches.append(
            (
                f"{expr} RLIKE {literal(pattern)}",
                f"concat_ws('.', {year}, {month}, {day})",
            )
        )
    normalized = case(branches)
    for repair_pattern, repair_replacement in _DATE_REPAIR_RULES:
        normalized = _regexp_replace_sql(normalized, repair_pattern, repair_replacement)
    return normalized


def _regexp_replace_sql(expr: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({expr}, {literal(pattern)}, {literal(replacement)})"


def _full_match_pattern(date_format: str) -> str:
    return rf"^{SPACE}*+{date_format}(?: \d\d?:\d\d(?::\d\d)?)?{SPACE}*+\z"
