"""Date ranges stored as ``valid_from`` (inclusive) and ``valid_to`` (exclusive); null means unbounded."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, date_add, lit, struct, substring, when

# A failed cast throws an expensive exception inside Spark, so the pattern matches only valid dates.
_COMMON_DAY = r"[0-9]{4}-(?!02-29|02-3|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
_LEAP_DAY = r"(?:[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)-02-29"
_DAY = rf"(?!0000)(?:{_COMMON_DAY}|{_LEAP_DAY})"
_RANGE_TEXT = rf"\A[\[(](?:{_DAY}|-infinity)?,(?:{_DAY}|infinity)?[\])]\z"


def is_non_empty_range() -> Column:
    """Return whether the row's range is non-empty."""
    return coalesce(col("valid_from") < col("valid_to"), lit(True))


def overlaps(first_day: Column, last_day: Column) -> Column:
    """Return whether the row's range starts on or before ``last_day`` and ends after ``first_day``."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= last_day)
    return has_started & (col("valid_to").isNull() | (col("valid_to") > first_day))


def contains(day: Column) -> Column:
    """Return whether the row's range contains ``day``."""
    return overlaps(day, day)


def parse_range(text: Column) -> Column:
    """Read range text such as ``[2026-07-03,2026-08-01)``, ``(2026-07-02,]`` or ``empty``.

    Returns a struct of ``empty``, ``valid_from`` and ``valid_to``; the bounds of an empty range are
    null. The struct itself is null for malformed text, impossible dates and reversed bounds.
    """

    def parse_bound(start_pos: int, digit_pos: int) -> Column:
        is_date = substring(text, digit_pos, 1).between("0", "9")
        return when(is_date, substring(text, start_pos, len("yyyy-MM-dd")).cast("date"))

    lower = parse_bound(2, 2)
    upper = parse_bound(-11, -2)
    valid_from = date_add(lower, text.startswith("(").cast("int"))
    valid_to = date_add(upper, text.endswith("]").cast("int"))
    is_empty = coalesce(valid_to <= valid_from, text == "empty")
    bounds = [
        when(~is_empty, valid_from).alias("valid_from"),
        when(~is_empty, valid_to).alias("valid_to"),
    ]
    parsed_range = when(
        coalesce(lower <= upper, lit(True)), struct(is_empty.alias("empty"), *bounds)
    )
    return when(text.rlike(_RANGE_TEXT) | (text == "empty"), parsed_range)
