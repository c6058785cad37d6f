"""Line format and parser for the nightly state files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, get, size, split, trim, when

from loanloom.functions.ranges import parse_range
from loanloom.functions.text import parse_as
from loanloom.sources.schemas import CREDIT_STATES

_ID_PATTERN = "[0-9]{1,18}"
_AMOUNT_OR_BLANK = r"(-?[0-9]{1,16}(\.[0-9]{1,2})?)?"
_DAYS_OR_BLANK = "(-?[0-9]{1,9})?"

# The fields of a line, in order, and the regex each must match, excluding surrounding spaces.
FIELD_PATTERNS = {
    "state_id": _ID_PATTERN,
    "credit_hub_id": _ID_PATTERN,
    "credit_id": _ID_PATTERN,
    "date_range": "[^;]*+",
    "som_balance": _AMOUNT_OR_BLANK,
    "percents_som": _AMOUNT_OR_BLANK,
    "overdue_days": _DAYS_OR_BLANK,
    "overdue_mainsumm_days": _DAYS_OR_BLANK,
}
_VALID_NUMBERS_PATTERN = (
    r"\A" + ";".join(f" *+{pattern} *+" for pattern in FIELD_PATTERNS.values()) + r"\z"
)

# The state columns parsed from a line.
STATE_COLUMNS = [name for name in CREDIT_STATES.names if name != "loaded_at"]


def is_accepted() -> Column:
    """Return whether a parsed line upserts a state (``ok``) or retracts one (``empty``)."""
    return col("line_status").isin("ok", "empty")


def parse_state_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into ``line_status`` and the typed ``STATE_COLUMNS``; never fails on malformed input.

    The status is the first match among ``bad_shape`` (not eight fields), ``header``,
    ``bad_value`` (a malformed number), ``bad_range``, ``empty`` and ``ok``. Only the last
    two have typed values.
    """
    fields = {
        name: trim(get("_fields", index)) for index, name in enumerate(FIELD_PATTERNS)
    }
    status = (
        when(
            col("raw_line").isNull() | (size("_fields") != len(FIELD_PATTERNS)),
            "bad_shape",
        )
        .when(fields["state_id"] == "state_id", "header")
        .when(~col("raw_line").rlike(_VALID_NUMBERS_PATTERN), "bad_value")
        .when(col("_range").isNull(), "bad_range")
        .when(col("_range.empty"), "empty")
        .otherwise("ok")
    )
    values = {
        name: parse_as(fields[name], CREDIT_STATES[name].dataType)
        for name in FIELD_PATTERNS
        if name in STATE_COLUMNS
    }
    values |= {bound: col("_range")[bound] for bound in ("valid_from", "valid_to")}

    parsed = _with_column_no_inline(lines, "_fields", split("raw_line", ";"))
    parsed = _with_column_no_inline(parsed, "_range", parse_range(fields["date_range"]))
    parsed = _with_column_no_inline(parsed, "line_status", status)
    typed_cols = [
        when(is_accepted(), values[name]).alias(name) for name in STATE_COLUMNS
    ]
    return parsed.select(*lines.columns, "line_status", *typed_cols)


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the accepted lines with their typed columns, without the raw text."""
    return parsed.filter(is_accepted()).drop("raw_line")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines in raw form, with the rejection ``reason``."""
    return (
        parsed.filter(~is_accepted())
        .drop(*STATE_COLUMNS)
        .withColumnRenamed("line_status", "reason")
    )


def union_lines(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union accepted and rejected lines into one DataFrame."""
    return accepted.unionByName(
        rejected.withColumnRenamed("reason", "line_status"), allowMissingColumns=True
    )


def _with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but prevent the optimizer from inlining the expression into downstream filters."""
    return df.withColumn(name, explode(array(expr)))
