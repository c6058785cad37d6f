"""Flags and category labels used in the marts."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from loanloom.config import ReportConfig


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def yes_no(condition: Column) -> Column:
    """Return ``yes`` if the condition is true, or ``no`` if it is false or null."""
    return when(condition, "yes").otherwise("no")


def repayment_flag(overdue_days: Column, balance: Column, disbursed: Column) -> Column:
    """Flag whether the principal of an overdue credit has changed since disbursement.

    Returns ``none`` if the credit is not overdue or any input is null.
    """
    is_overdue = overdue_days > 0
    return (
        when(is_overdue & (balance != disbursed), "yes")
        .when(is_overdue & (balance == disbursed), "no")
        .otherwise("none")
    )


def officer_type(type_id: Column, config: ReportConfig) -> Column:
    """Map a type code to ``lawyer`` or ``collector``; other codes and null map to ``specialist``."""
    return (
        when(type_id == config.lawyer_type, "lawyer")
        .when(type_id == config.collector_type, "collector")
        .otherwise("specialist")
    )


def is_classified(type_id: Column, config: ReportConfig) -> Column:
    """Return whether a reserve class counts as a classified asset; false if the class is null."""
    return is_true(type_id.isin(*config.classified_reserve_types))


def reserve_category(type_id: Column, config: ReportConfig) -> Column:
    """Label a reserve class ``classified`` or ``unclassified``; null maps to ``unclassified``."""
    return when(is_classified(type_id, config), "classified").otherwise("unclassified")


def is_overdue_days_unknown(overdue_days: Column) -> Column:
    """Return whether the number of overdue days is null or negative."""
    return overdue_days.isNull() | (overdue_days < 0)


def delinquency_bucket(
    overdue_days: Column, config: ReportConfig, unknown_label: str | None = None
) -> Column:
    """Map overdue days to a delinquency bucket label.

    Null and negative values map to ``unknown_label``, which defaults to the worst bucket.
    """
    worst_bucket = config.buckets[-1]
    bucket = when(is_overdue_days_unknown(overdue_days), unknown_label or worst_bucket)
    for upper_bound, label in zip((0, *config.bucket_edges), config.buckets):
        bucket = bucket.when(overdue_days <= upper_bound, label)
    return bucket.otherwise(worst_bucket)
