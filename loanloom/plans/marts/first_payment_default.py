"""The first-payment-default (FPD) mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.labels import yes_no
from loanloom.operators.intervals import flag_start_within
from loanloom.plans.book.payments import first_payment_dates
from loanloom.plans.book.states import filter_arrears_states
from loanloom.plans.marts.issued_credits import issued_rows
from loanloom.plans.marts.mart import Mart
from loanloom.sinks.tables import Target, resolve_target_folder
from loanloom.sources.warehouse import Source, Warehouse, open_warehouse


def flag_missed_payments(
    payments: DataFrame, due_date_col: str, states: DataFrame, config: ReportConfig
) -> DataFrame:
    """Add ``missed``: whether an arrears state starts within ``config.missed_payment_days`` after the due date.

    Only start dates count, since ongoing arrears that began earlier do not show that this payment was missed.
    """
    arrears_states = filter_arrears_states(states)
    return flag_start_within(
        payments,
        arrears_states,
        "credit_hub_id",
        due_date_col,
        config.missed_payment_days,
        "missed",
    )


def with_fpd(credits: DataFrame, tables: Warehouse, config: ReportConfig) -> DataFrame:
    """Add ``first_pay_date`` and ``fpd`` (``yes`` or ``no``); both are null without a schedule."""
    schedules = first_payment_dates(tables.payment_schedule).withColumn(
        "scheduled", lit(True)
    )
    with_due_dates = credits.join(schedules, "credit_hub_id", "left")
    flagged = flag_missed_payments(
        with_due_dates, "first_pay_date", tables.credit_states, config
    )
    return flagged.withColumn(
        "fpd", when(col("scheduled"), yes_no(col("missed")))
    ).drop("scheduled", "missed")


def fpd_rows(
    tables: Warehouse, config: ReportConfig, issued: DataFrame | None = None
) -> DataFrame:
    """Return the ``issued`` credits that have a payment schedule, with ``first_pay_date`` and ``fpd``.

    ``issued`` defaults to the rows of the issued-credits mart.
    """
    credits = issued_rows(tables, config) if issued is None else issued
    return with_fpd(credits, tables, config).filter(col("fpd").isNotNull())


FIRST_PAYMENT_DEFAULT = Mart(
    name="first_payment_default",
    rows=fpd_rows,
    columns=(
        "customer_id",
        "credit_id",
        "product_id",
        "disb_date",
        "branch_id",
        "office_id",
        "first_pay_date",
        "fpd",
        "client_status",
    ),
    dated_by="disb_date",
    control_amount="if(fpd = 'yes', 1, 0)",
)


def first_payment_default(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
) -> DataFrame:
    """Write the mart that flags issued credits which missed their first scheduled payment.

    FPD is the earliest indicator of fraud or weak underwriting. Credits without a schedule are excluded,
    and unseasoned credits count as not defaulted.
    """
    return FIRST_PAYMENT_DEFAULT.write(
        open_warehouse(spark, source), config, resolve_target_folder(spark, target)
    )
