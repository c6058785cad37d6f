"""The portfolio mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.dates import in_period
from loanloom.functions.labels import repayment_flag
from loanloom.operators.intervals import join_point_in_time
from loanloom.plans.book.credits import eligible_credits, with_client_status
from loanloom.plans.book.officers import get_officer_intervals, with_officer_name
from loanloom.plans.book.states import deduplicate_state_starts
from loanloom.plans.marts.mart import Mart
from loanloom.sinks.tables import Target, resolve_target_folder
from loanloom.sources.warehouse import Source, Warehouse, open_warehouse


def snapshot_states(
    states: DataFrame, config: ReportConfig, *extra_cols: str
) -> DataFrame:
    """Return balances, arrears and ``extra_cols`` per credit and in-period state start (``snapshot_date``)."""
    value_cols = ["principal_balance", "interest_balance", "overdue_days", *extra_cols]
    state_starts = deduplicate_state_starts(
        states.filter(in_period("valid_from", config)), value_cols
    )
    return state_starts.withColumnRenamed("valid_from", "snapshot_date")


def period_officers(tables: Warehouse, config: ReportConfig) -> DataFrame:
    """Return the period's officer assignment intervals, with officer names."""
    intervals = get_officer_intervals(
        tables.officer_history, config, needed=(config.first_day, config.last_day)
    )
    return with_officer_name(intervals, tables.bank_users)


def enrich_snapshots(
    snapshots: DataFrame, credits: DataFrame, officers: DataFrame
) -> DataFrame:
    """Add credit attributes, the assigned officer and the repayment flag; both joins share one shuffle."""
    with_credit = snapshots.join(credits, "credit_hub_id")
    return join_point_in_time(
        with_credit, officers, "credit_hub_id", "snapshot_date"
    ).withColumn(
        "repayment_flag",
        repayment_flag(
            col("overdue_days"), col("principal_balance"), col("disbursed_amount")
        ),
    )


def snapshot_rows(tables: Warehouse, config: ReportConfig) -> DataFrame:
    """Build the period's enriched snapshots from all credit states in the warehouse."""
    snapshots = snapshot_states(tables.credit_states, config)
    enriched = enrich_snapshots(
        snapshots,
        eligible_credits(tables.credits, config),
        period_officers(tables, config),
    )
    return with_client_status(enriched, tables.credits, config)


PORTFOLIO_SNAPSHOTS = Mart(
    name="portfolio_snapshots",
    rows=snapshot_rows,
    columns=(
        "customer_id",
        "credit_id",
        "product_id",
        "snapshot_date",
        "principal_balance",
        "interest_balance",
        "overdue_days",
        "client_status",
        "repayment_flag",
        "officer_name",
        "officer_type",
        "branch_id",
        "office_id",
    ),
    dated_by="snapshot_date",
    control_amount="principal_balance",
)


def portfolio_snapshots(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
) -> DataFrame:
    """Write the mart of balances and arrears, one row per credit and state start date.

    Each row includes the officer assigned on that date and flags whether an overdue credit has repaid
    any principal. For one row per calendar day, see ``daily_credit_snapshots``.
    """
    return PORTFOLIO_SNAPSHOTS.write(
        open_warehouse(spark, source), config, resolve_target_folder(spark, target)
    )
