"""Text cleaning and date parsing expressions, independent of the session time zone, locale and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    concat_ws,
    date_from_unix_date,
    find_in_set,
    lit,
    lower,
    pmod,
    regexp_replace,
    split_part,
    trim,
    unix_micros,
    when,
)

# Placeholders that CSV exports use for missing values.
MISSING_MARKERS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Unicode White_Space and the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# A byte escape that an upstream tool left in the text as four literal characters, such as `\xc3`.
ESCAPE_SEQUENCE_PATTERN = r"\\x[\p{L}\p{N}_]{2}"

# A word is a maximal run of letters and numbers.
WORD_PATTERN = r"[\p{L}\p{N}]+"

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Supported raw date formats.
YEAR_PATTERN = r"((?!0000)[0-9]{4})"
ISO_DATE_PATTERN = rf"\A{YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}\z"
MONTH_FIRST_PATTERN = rf"\A(0?[1-9]|1[0-2])/([0-9]{{1,2}})/{YEAR_PATTERN}\z"
DAY_FIRST_PATTERN = rf"\A([0-9]{{1,2}})/(0?[1-9]|1[0-2])/{YEAR_PATTERN}\z"
NAMED_MONTH_PATTERN = (
    rf"(?i)\A([0-9]{{1,2}}) ({'|'.join(MONTH_NAMES)}) {YEAR_PATTERN}\z"
)

# Time suffix of dates in JSON exports, as in `2020-01-03T00:00:00.000Z`.
MIDNIGHT_UTC = "T00:00:00.000Z"

MICROS_PER_DAY = 86_400_000_000


def clean_text(text: Column, markers_are_null: bool = True) -> Column:
    r"""Lowercase, trim and remove literal byte escapes, returning null if only whitespace remains.

    Order matters: the text is not trimmed again after escapes are removed, so `Bar \xC3` becomes `bar ` with a
    trailing space. The regex replacement only runs on the few values that contain a backslash. Missing-value markers
    are a CSV convention; in JSON, `NA` is ordinary text.
    """
    non_whitespace = f"[^{WHITE_SPACE}]"
    trimmed = btrim(lower(text), lit(WHITE_SPACE))
    sanitized = regexp_replace(trimmed, ESCAPE_SEQUENCE_PATTERN, "")
    cleaned = when(
        text.contains("\\"), when(sanitized.rlike(non_whitespace), sanitized)
    ).when(text.rlike(non_whitespace), trimmed)
    return when(~text.isin(MISSING_MARKERS), cleaned) if markers_are_null else cleaned


def parse_date(raw: Column) -> Column:
    """Parse `2020-01-03`, `1/3/2020` (month first), `25/05/2020` (day first) or `3 January 2020`; otherwise null.

    The format is chosen by pattern alone. In an ambiguous value both numbers are at most 12, so parsing it month
    first always gives a valid date.
    """
    text = trim(raw)
    day, month_name, year = (
        split_part(text, lit(" "), lit(part)) for part in (1, 2, 3)
    )
    month = find_in_set(lower(month_name), lit(",".join(MONTH_NAMES)))
    return (
        when(text.rlike(ISO_DATE_PATTERN), text)
        .when(
            text.rlike(MONTH_FIRST_PATTERN),
            regexp_replace(text, MONTH_FIRST_PATTERN, "$3-$1-$2"),
        )
        .when(
            text.rlike(DAY_FIRST_PATTERN),
            regexp_replace(text, DAY_FIRST_PATTERN, "$3-$2-$1"),
        )
        .when(text.rlike(NAMED_MONTH_PATTERN), concat_ws("-", year, month, day))
        .try_cast("date")
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp using integer arithmetic, since `to_date` uses the session time zone."""
    micros = unix_micros(timestamp)
    midnight = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date(
        call_function("div", midnight, lit(MICROS_PER_DAY)).cast("int")
    )
