"""Escalation of arrears to collectors and lawyers, and collection performance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    isnull,
    least,
    lit,
    posexplode,
    when,
)

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.dates import in_period, month_start
from loanloom.functions.labels import is_true
from loanloom.functions.measures import (
    SERIOUS_ARREARS_DAYS,
    positive_part,
    ratio,
    total,
)
from loanloom.operators.intervals import join_as_of
from loanloom.plans.book.credits import eligible_credits
from loanloom.plans.book.episodes import eligible_episodes
from loanloom.plans.book.officers import (
    in_collection,
    get_officer_intervals,
    officer_tenures,
)
from loanloom.plans.book.states import (
    get_balance_observations,
    prefilter_delinquent_states,
)
from loanloom.sources.warehouse import Source, open_warehouse


def collection_effectiveness(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Return the principal recovered and credits cured during each collector's or lawyer's tenures.

    A case is a tenure that started in the period on an overdue credit. It is assessed on the
    day after the tenure ends or at the end of the period, whichever is earlier.
    """
    tables = open_warehouse(spark, source)
    assessment_day = least("valid_to", lit(config.last_day))
    case_keys = ["credit_hub_id", "opened_on", "officer_type", "user_hub_id"]
    case_dates = (
        officer_tenures(tables.officer_history, config)
        .filter(in_collection() & in_period("valid_from", config))
        .join(eligible_credits(tables.credits, config), "credit_hub_id")
        .withColumnRenamed("valid_from", "opened_on")
        .select(
            *case_keys,
            posexplode(array("opened_on", assessment_day)).alias("moment", "day"),
        )
    )

    def pivot_opening_and_final(measure: str) -> list[Column]:
        return [
            F.max(when(col("moment") == index, col(measure))).alias(
                f"{prefix}_{measure}"
            )
            for index, prefix in enumerate(("opening", "final"))
        ]

    history = get_balance_observations(
        prefilter_delinquent_states(tables.credit_states), config.last_day
    )
    return (
        join_as_of(case_dates, history, "credit_hub_id", "day", "valid_from")
        .groupBy(*case_keys)
        .agg(
            *pivot_opening_and_final("principal_balance"),
            *pivot_opening_and_final("overdue_days"),
        )
        .filter(
            (col("opening_principal_balance") > 0) & (col("opening_overdue_days") > 0)
        )
        .withColumn(
            "fall",
            positive_part(
                col("opening_principal_balance") - col("final_principal_balance")
            ),
        )
        .groupBy("officer_type", "user_hub_id")
        .agg(
            count("*").alias("case_count"),
            count_if(col("final_overdue_days") <= 0).alias("cured_count"),
            total("opening_principal_balance").alias("opening_balance"),
            total("fall").alias("recovered"),
        )
        .withColumn("recovery_rate", ratio("recovered", "opening_balance"))
    )


def escalation_delay(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Measure how often and how quickly branches escalate arrears over 30 days to a collector or lawyer.

    The delay is measured from the first day of the arrears. ``unescalated_balance`` is the principal that
    remained with the credit specialist, or unassigned, for the entire arrears episode.
    """
    tables = open_warehouse(spark, source)
    serious_episodes = eligible_episodes(tables, config).filter(
        in_period("start_date", config)
        & (col("peak_overdue_days") > SERIOUS_ARREARS_DAYS)
    )
    assignments = get_officer_intervals(tables.officer_history, config).filter(
        in_collection()
    )
    overlap_cond = [
        col("credit_hub_id") == col("collected_credit"),
        ~is_true(col("valid_from") >= col("end_date")),
        ~is_true(col("valid_to") <= col("start_date")),
    ]
    escalation_date = F.min("valid_from")
    delay = when(
        escalation_date.isNotNull(),
        positive_part(datediff(escalation_date, "start_date")),
    )
    return (
        serious_episodes.join(
            assignments.withColumnRenamed("credit_hub_id", "collected_credit"),
            overlap_cond,
            "left",
        )
        .groupBy(
            "credit_hub_id", "start_date", "branch_id", "opening_principal_balance"
        )
        .agg(delay.alias("delay"))
        .groupBy(month_start("start_date").alias("start_month"), "branch_id")
        .agg(
            count("*").alias("episode_count"),
            count("delay").alias("escalated_count"),
            avg("delay").alias("mean_delay_days"),
            F.max("delay").alias("max_delay_days"),
            total("opening_principal_balance", where=isnull("delay")).alias(
                "unescalated_balance"
            ),
        )
    )
