"""Source validation checks that fail a job before it writes any output."""

from collections.abc import Container, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanloom.sources.schemas import SCHEMAS
from loanloom.sources.warehouse import Warehouse


class SourceError(ValueError):
    """Raised when a source table violates an assumption that the jobs rely on."""


def check_schemas(
    tables: Warehouse, table_names: Iterable[str], ignored: Container[str] = ()
) -> None:
    """Raise an error listing every declared column that is missing or has the wrong type, unless ``ignored``.

    A read alone would not detect this: Parquet returns nulls for a column missing from a file.
    """
    errors = []
    for name in table_names:
        actual_types = dict(tables.as_stored(name).dtypes)
        for field in SCHEMAS[name]:
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "missing")
            if actual != expected and field.name not in ignored:
                errors.append(
                    f"{name}.{field.name} should be {expected} but is {actual}"
                )
    if errors:
        raise SourceError("; ".join(errors))


def check_credit_keys(credits: DataFrame) -> None:
    """Raise if any ``credit_hub_id`` is null or duplicated, since joins would drop or fan out rows."""
    counts = credits.groupBy("credit_hub_id").count()
    invalid_sample = counts.filter(
        col("credit_hub_id").isNull() | (col("count") > 1)
    ).take(5)
    if invalid_sample:
        keys = [row.credit_hub_id for row in invalid_sample]
        raise SourceError(
            f"credits has null or repeated credit_hub_id values, for example {keys}"
        )
