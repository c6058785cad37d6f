"""Default rates, survival curves and recovery curves. Default means more than 90 days past due."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    lead,
    least,
    lit,
    product,
    struct,
    trunc,
    when,
)

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.dates import months_since, ascending_sequence
from loanloom.functions.labels import is_true
from loanloom.functions.measures import (
    DEFAULT_DAYS,
    clamp,
    is_active,
    is_overdue_beyond,
    ratio,
    total,
)
from loanloom.operators.grids import fill_missing_steps
from loanloom.plans.book.credits import credits_with_status, eligible_credits
from loanloom.plans.book.month_ends import active_book
from loanloom.plans.book.states import (
    get_balance_observations,
    prefilter_delinquent_states,
    get_observations,
)
from loanloom.sources.warehouse import Source, open_warehouse

RECOVERY_MONTHS = 24


def annual_default_rate(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Compute the share of the opening book's performing credits that default in the period, by product and bucket.

    This is the observed probability of default used to validate reserve rates. A credit is counted
    at its first month end in default, even if it later cures, and stays in the cohort if it closes.
    """
    at_opening = col("month_end") == config.opening_month_end
    in_default = is_true(is_overdue_beyond(DEFAULT_DAYS))
    credit_window = Window.partitionBy("credit_hub_id").orderBy("month_end")
    return (
        active_book(open_warehouse(spark, source), config, "bucket")
        .filter((at_opening & ~in_default) | (~at_opening & in_default))
        .withColumn("balance_at_default", lead("principal_balance").over(credit_window))
        .filter(at_opening)
        .groupBy("product_id", "bucket")
        .agg(
            count("*").alias("credit_count"),
            total("principal_balance").alias("opening_balance"),
            count("balance_at_default").alias("default_count"),
            total("balance_at_default").alias("balance_at_default"),
        )
        .withColumns(
            {
                "default_rate": ratio("default_count", "credit_count"),
                "balance_default_rate": ratio("balance_at_default", "opening_balance"),
            }
        )
    )


def default_survival_curve(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Estimate the default-free survival probability by month on book, for new and repeat clients.

    Uses the Kaplan-Meier estimator over the full history: a credit that has not defaulted is
    right-censored at its close date or the end of the period, rather than counted as a success.
    """
    tables = open_warehouse(spark, source)
    credits = (
        credits_with_status(tables.credits, config)
        .filter(col("disb_date") <= config.last_day)
        .withColumn(
            "observed_to",
            greatest("disb_date", least("close_date", lit(config.last_day))),
        )
    )
    default_observations = get_observations(
        prefilter_delinquent_states(tables.credit_states, DEFAULT_DAYS)
    ).filter(is_overdue_beyond(DEFAULT_DAYS))
    join_condition = [
        col("credit_hub_id") == col("defaulter"),
        col("valid_from").between(col("disb_date"), col("observed_to")),
    ]
    event_counts = (
        credits.join(
            default_observations.withColumnRenamed("credit_hub_id", "defaulter"),
            join_condition,
            "left",
        )
        .groupBy("credit_hub_id", "client_status", "disb_date", "observed_to")
        .agg(F.min("valid_from").alias("default_date"))
        .groupBy(
            "client_status",
            months_since(coalesce("default_date", "observed_to"), "disb_date").alias(
                "mob"
            ),
        )
        .agg(count("*").alias("ended"), count("default_date").alias("default_count"))
    )
    status_window = Window.partitionBy("client_status")
    return (
        fill_missing_steps(event_counts, ["client_status"], "mob")
        .withColumn(
            "at_risk_count", F.sum("ended").over(status_window.orderBy(desc("mob")))
        )
        .select(
            "client_status",
            "mob",
            "at_risk_count",
            "default_count",
            (col("ended") - col("default_count")).alias("censored_count"),
            product(1 - ratio("default_count", "at_risk_count"))
            .over(status_window.orderBy("mob"))
            .alias("survival"),
        )
    )


def default_recovery_curve(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Compute the recovery rate of defaulted principal by default quarter and months since default.

    Loss given default is one minus the rate at which a curve plateaus. The credit states do not
    distinguish write-offs from payments, so the recovery rate is an upper bound.
    """
    tables = open_warehouse(spark, source)
    credit_window = Window.partitionBy("credit_hub_id").orderBy("valid_from")
    default_event = when(
        is_overdue_beyond(DEFAULT_DAYS) & is_active(),
        struct("valid_from", "principal_balance"),
    )
    default_date = col("default.valid_from")
    exposure = col("default.principal_balance")
    # Forward-fill each observation over month ends, from its own month to the month before the next observation.
    last_month = least(
        months_since("next_start", default_date) - 1,
        months_since(lit(config.closing_month_end), default_date),
        lit(RECOVERY_MONTHS),
    )
    return (
        get_balance_observations(
            prefilter_delinquent_states(tables.credit_states, DEFAULT_DAYS),
            config.closing_month_end,
        )
        .withColumns(
            {
                "default": first(default_event, ignorenulls=True).over(credit_window),
                "next_start": lead("valid_from").over(credit_window),
            }
        )
        .filter(col("default").isNotNull())
        .join(eligible_credits(tables.credits, config), "credit_hub_id", "left_semi")
        .withColumn(
            "months_after",
            explode(
                ascending_sequence(months_since("valid_from", default_date), last_month)
            ),
        )
        .groupBy(
            trunc(default_date, "quarter").alias("default_quarter"), "months_after"
        )
        .agg(
            count("*").alias("credit_count"),
            total(exposure).alias("exposure"),
            total(exposure - clamp(col("principal_balance"), 0, exposure)).alias(
                "recovered"
            ),
        )
        .withColumn("recovery_rate", ratio("recovered", "exposure"))
    )
