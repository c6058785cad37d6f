"""The issued-credits mart."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.plans.book.credits import credits_with_status, filter_issued_in_period
from loanloom.plans.marts.mart import Mart
from loanloom.sinks.tables import Target, resolve_target_folder
from loanloom.sources.warehouse import Source, Warehouse, open_warehouse


def issued_rows(tables: Warehouse, config: ReportConfig) -> DataFrame:
    """Return eligible credits issued in the period, with client status derived from the full history."""
    return filter_issued_in_period(credits_with_status(tables.credits, config), config)


ISSUED_CREDITS = Mart(
    name="issued_credits",
    rows=issued_rows,
    columns=(
        "customer_id",
        "credit_id",
        "product_id",
        "disbursed_amount",
        "approved_period",
        "disb_date",
        "closed_same_day",
        "client_status",
        "officer_fullname",
        "branch_id",
        "office_id",
    ),
    dated_by="disb_date",
    control_amount="disbursed_amount",
)


def issued_credits(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
) -> DataFrame:
    """Write the mart of credits issued in the period, one row per credit.

    ``client_status`` distinguishes new clients from repeat borrowers, and ``closed_same_day``
    flags credits that were reversed immediately and only inflate issuance volume.
    """
    return ISSUED_CREDITS.write(
        open_warehouse(spark, source), config, resolve_target_folder(spark, target)
    )
