"""The loan-loss reserves mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.dates import in_period
from loanloom.functions.labels import reserve_category
from loanloom.operators.joins import lookup
from loanloom.plans.book.credits import credits_with_status
from loanloom.plans.marts.mart import Mart
from loanloom.sinks.tables import Target, resolve_target_folder
from loanloom.sources.warehouse import Source, Warehouse, open_warehouse


def reported_reserves(reserves: DataFrame, config: ReportConfig) -> DataFrame:
    """Filter reserves to in-period rows with a credit key, add the category and apply the mart's column names."""
    return (
        reserves.filter(
            in_period("end_month", config) & col("credit_hub_id").isNotNull()
        )
        .withColumn(
            "reserve_category", reserve_category(col("reserve_type_id"), config)
        )
        .withColumnsRenamed(
            {
                "reserve_summ_n": "reserve_principal",
                "percents_reserve_summn": "reserve_interest",
            }
        )
    )


def reserve_rows(tables: Warehouse, config: ReportConfig) -> DataFrame:
    """Join reported reserves to all eligible credits, regardless of issue date."""
    credits = credits_with_status(tables.credits, config).drop("credit_id")
    reserves = reported_reserves(tables.reserves, config)
    return lookup(
        reserves, credits, ["credit_hub_id"], "inner", sized_like=tables.credits
    )


LOAN_LOSS_RESERVES = Mart(
    name="loan_loss_reserves",
    rows=reserve_rows,
    columns=(
        "customer_id",
        "credit_id",
        "product_id",
        "disb_date",
        "reserve_type_name",
        "reserve_category",
        "reserve_principal",
        "reserve_interest",
        "reserve_reason",
        "end_month",
        "client_status",
        "branch_id",
        "office_id",
    ),
    dated_by="end_month",
    control_amount="reserve_principal",
)


def loan_loss_reserves(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
) -> DataFrame:
    """Write the mart of monthly loan-loss reserves, with their class, category and reason.

    Rows are not deduplicated, so the mart reconciles with the reserve report.
    ``credit_id`` is the business key under which the credit was reported.
    """
    return LOAN_LOSS_RESERVES.write(
        open_warehouse(spark, source), config, resolve_target_folder(spark, target)
    )
