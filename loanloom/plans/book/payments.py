"""Transformations on the repayment schedule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def deduplicate_schedule(payment_schedule: DataFrame) -> DataFrame:
    """Drop exact duplicate rows and rename ``hub_id`` to ``credit_hub_id``."""
    return payment_schedule.distinct().withColumnRenamed("hub_id", "credit_hub_id")


def due_dates(payment_schedule: DataFrame) -> DataFrame:
    """Return each credit's distinct due dates, so an instalment split across rows counts once."""
    dated_payments = payment_schedule.filter(col("pay_date").isNotNull())
    return dated_payments.select(
        col("hub_id").alias("credit_hub_id"), "pay_date"
    ).distinct()


def first_payment_dates(payment_schedule: DataFrame) -> DataFrame:
    """Return ``first_pay_date`` for each credit with a schedule, or null if all its payment dates are null."""
    return payment_schedule.groupBy(col("hub_id").alias("credit_hub_id")).agg(
        F.min("pay_date").alias("first_pay_date")
    )
