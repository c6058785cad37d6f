"""Credit eligibility filters and classification of clients as new or repeat."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from loanloom.config import ReportConfig
from loanloom.functions.dates import in_period, month_start
from loanloom.functions.labels import yes_no
from loanloom.operators.picks import nulls_last


def issue_order() -> Column:
    """Return the sort key for a customer's credits: ``disb_date`` with nulls last, then ``credit_hub_id``."""
    return nulls_last("disb_date", "credit_hub_id")


def eligible_credits(credits: DataFrame, config: ReportConfig) -> DataFrame:
    """Keep credits with a non-null, non-excluded product and rename ``disbursed_summ_lcy`` to ``disbursed_amount``."""
    product_id = col("product_id")
    eligible = credits.filter(
        product_id.isNotNull() & ~product_id.isin(*config.excluded_products)
    )
    return eligible.withColumnRenamed("disbursed_summ_lcy", "disbursed_amount")


def with_client_status(
    df: DataFrame, credits: DataFrame, config: ReportConfig
) -> DataFrame:
    """Add ``client_status`` to rows of eligible credits: ``new`` for a customer's first credit, otherwise ``repeat``.

    ``credits`` must contain each customer's full history, or repeat clients will be labeled new. Credits
    with a null customer are treated as one customer. First credits are joined on the unique credit key,
    which avoids skew from customers with many credits.
    """
    first_credits = (
        eligible_credits(credits, config)
        .groupBy("customer_hub_id")
        .agg(F.min(issue_order()).alias("first"))
    )
    new_client_credits = first_credits.select(
        "first.credit_hub_id", lit("new").alias("client_status")
    )
    status = coalesce("client_status", lit("repeat"))
    return df.join(new_client_credits, "credit_hub_id", "left").withColumn(
        "client_status", status
    )


def credits_with_status(credits: DataFrame, config: ReportConfig) -> DataFrame:
    """Return all eligible credits with their ``client_status``. Apply date filters after this call, never before."""
    return with_client_status(eligible_credits(credits, config), credits, config)


def filter_issued_in_period(credits: DataFrame, config: ReportConfig) -> DataFrame:
    """Keep credits issued in the report period and add ``disb_month`` and ``closed_same_day``."""
    return credits.filter(in_period("disb_date", config)).withColumns(
        {
            "disb_month": month_start("disb_date"),
            "closed_same_day": yes_no(col("close_date") == col("disb_date")),
        }
    )


def eligible_issued_credits(credits: DataFrame, config: ReportConfig) -> DataFrame:
    """Return eligible credits issued in the period, without the cost of computing ``client_status``."""
    return filter_issued_in_period(eligible_credits(credits, config), config)
