"""The vintage mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.dates import month_end_after, months_since, ascending_sequence
from loanloom.functions.measures import is_overdue_beyond
from loanloom.plans.book.states import month_end_states
from loanloom.plans.marts.issued_credits import issued_rows
from loanloom.plans.marts.mart import Mart
from loanloom.sinks.tables import Target, resolve_target_folder
from loanloom.sources.warehouse import Source, Warehouse, open_warehouse


def cohort_states(states: DataFrame, config: ReportConfig) -> DataFrame:
    """Return the latest state per ``state_credit`` and ``state_month_end``, among those starting in the period.

    States that start before the credit's issue date must be excluded. That filter can be deferred to
    the join with credits: if the latest state starts too early, so do all the others.
    """
    recent_states = states.filter(col("valid_from") >= config.first_day)
    latest = month_end_states(
        recent_states,
        config.month_ends,
        ["valid_from", "principal_balance", "overdue_days"],
    )
    return latest.withColumnsRenamed(
        {"credit_hub_id": "state_credit", "month_end": "state_month_end"}
    )


def vintage_rows(
    tables: Warehouse, config: ReportConfig, issued: DataFrame | None = None
) -> DataFrame:
    """Return one row per ``issued`` credit and month end, from its issue to the end of the period.

    ``issued`` defaults to the credits in the issued-credits mart.
    """
    credits = issued_rows(tables, config) if issued is None else issued
    max_mob = months_since(lit(config.closing_month_end), "disb_date")
    months_on_book = credits.withColumn(
        "mob", explode(ascending_sequence(lit(0), max_mob))
    ).withColumn("month_end", month_end_after("disb_date", col("mob")))
    join_condition = (
        (col("credit_hub_id") == col("state_credit"))
        & (col("month_end") == col("state_month_end"))
        & (col("valid_from") >= col("disb_date"))
    )
    return months_on_book.join(
        cohort_states(tables.credit_states, config), join_condition, "left"
    ).select(
        *months_on_book.columns,
        col("principal_balance").alias("principal_balance_eom"),
        col("overdue_days").alias("overdue_days_eom"),
        when(is_overdue_beyond(0), col("principal_balance"))
        .otherwise(0)
        .alias("overdue_balance_eom"),
    )


VINTAGE = Mart(
    name="vintage",
    rows=vintage_rows,
    columns=(
        "customer_id",
        "credit_id",
        "product_id",
        "disb_date",
        "disb_month",
        "disbursed_amount",
        "month_end",
        "mob",
        "principal_balance_eom",
        "overdue_days_eom",
        "overdue_balance_eom",
        "client_status",
        "branch_id",
        "office_id",
    ),
    dated_by="month_end",
    control_amount="principal_balance_eom",
)


def vintage(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
) -> DataFrame:
    """Write the mart that follows each issued credit over its months on book (``mob``, from 0).

    It lets cohorts be compared at equal age. A credit keeps its rows after closure and through gaps
    in its states, so the size of a cohort never changes.
    """
    return VINTAGE.write(
        open_warehouse(spark, source), config, resolve_target_folder(spark, target)
    )
