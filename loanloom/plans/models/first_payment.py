"""Application scoring for first payment default (FPD)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, when

from loanloom.config import DEFAULTS, ReportConfig, end_of_month
from loanloom.functions.labels import is_true
from loanloom.functions.measures import is_overdue_beyond
from loanloom.functions.text import one_spelling
from loanloom.operators.joins import lookup
from loanloom.plans.book.states import filter_arrears_states
from loanloom.plans.marts.first_payment_default import fpd_rows
from loanloom.plans.models.training import credit_features, train_and_score
from loanloom.scratch import materialize
from loanloom.sinks.tables import Target, resolve_target_folder
from loanloom.sources.warehouse import Source, Warehouse, open_warehouse

# The latest issue months are held out as an out-of-time test set.
TEST_MONTHS = 5
# Overdue-day thresholds. The "record" feature is the highest one the customer exceeded before the issue date.
ARREARS_THRESHOLDS = (30, 3, 0)


def fpd_score_model(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
) -> DataFrame:
    """Train a first payment default model on features available at issue, and score every new credit.

    The features are the credit's terms, location and officer, and the customer's prior arrears. Credits
    whose first payment outcome is not yet observable are only scored.
    """
    tables = open_warehouse(spark, source)
    data_split = (
        when(~is_true(col("first_pay_date") <= config.last_judged_due_date), "score")
        .when(col("disb_date") <= end_of_month(config.last_day, -TEST_MONTHS), "train")
        .otherwise("test")
    )
    prior_breaches = [
        when(col(f"passed_{days}") < col("disb_date"), f">{days}")
        for days in ARREARS_THRESHOLDS
    ]
    features = credit_features() | {
        "officer": one_spelling("officer_fullname"),
        "record": coalesce(*prior_breaches, "client_status"),
    }
    return train_and_score(
        lookup(
            fpd_rows(tables, config),
            materialize(_first_threshold_breaches(tables)),
            ["customer_hub_id"],
        ),
        key=["credit_id"],
        data_split=data_split,
        outcome=col("fpd") == "yes",
        features=features,
        probability="fpd_probability",
        folder=f"{resolve_target_folder(spark, target)}/fpd_score_model",
    )


def _first_threshold_breaches(tables: Warehouse) -> DataFrame:
    """Return the date each customer first exceeded each arrears threshold, across all products.

    Breach dates are floored at the credit's issue date, so its own states never leak into its features.
    """
    breach_dates = {
        f"passed_{days}": F.min(when(is_overdue_beyond(days), col("valid_from")))
        for days in ARREARS_THRESHOLDS
    }
    return (
        filter_arrears_states(tables.credit_states)
        .groupBy("credit_hub_id")
        .agg(*[breach_date.alias(name) for name, breach_date in breach_dates.items()])
        .join(
            tables.credits.dropna(subset=["customer_hub_id", "disb_date"]),
            "credit_hub_id",
        )
        .groupBy("customer_hub_id")
        .agg(
            *[
                F.min(when(isnotnull(name), greatest(name, "disb_date"))).alias(name)
                for name in breach_dates
            ]
        )
    )
