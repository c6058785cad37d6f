"""Customer credit history and repeat borrowing reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    min_by,
    when,
)

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.dates import month_start, months_since
from loanloom.functions.measures import coalesce_zero, ratio, running_total, total
from loanloom.operators.grids import fill_missing_steps, union_all
from loanloom.operators.running import with_running_aggregates
from loanloom.plans.book.credits import eligible_credits, issue_order
from loanloom.sources.warehouse import Source, open_warehouse


def customer_credit_sequence(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Number each customer's credits over all history, adding the previous credit and the open credit count.

    Several open credits taken in quick succession indicate over-indebtedness. Credits with a null
    ``customer_hub_id`` are treated as belonging to a single customer.
    """
    credits = eligible_credits(open_warehouse(spark, source).credits, config)
    id_cols = ["customer_hub_id", "credit_hub_id"]
    # Count open credits with a running sum over issue and closure events to avoid a self-join.
    # Closures sort before issues on the same day, and a credit closed on its issue date never counts as open.
    closes_after_issue = col("close_date") > col("disb_date")
    issues = credits.select(
        *id_cols,
        "disb_date",
        col("disb_date").alias("day"),
        lit(True).alias("is_issue"),
        (isnull("close_date") | closes_after_issue).cast("int").alias("opened"),
    )
    closures = credits.filter(closes_after_issue).select(
        *id_cols,
        col("close_date").alias("day"),
        lit(False).alias("is_issue"),
        lit(-1).alias("opened"),
    )
    events = with_running_aggregates(
        union_all([issues, closures]),
        group=["customer_hub_id"],
        order=[asc_nulls_last("day"), "is_issue", "credit_hub_id"],
        sums={"issues": col("is_issue").cast("int"), "open": col("opened")},
        maxima={"issue": when(col("is_issue"), issue_order())},
    )
    return events.filter("is_issue").select(
        "credit_hub_id",
        "customer_hub_id",
        "disb_date",
        (col("issues_before") + 1).alias("credit_no"),
        when(col("issues_before") == 0, "new")
        .otherwise("repeat")
        .alias("client_status"),
        col("issue_before.credit_hub_id").alias("previous_credit_hub_id"),
        datediff("disb_date", "issue_before.disb_date").alias("days_since_previous"),
        when(col("disb_date").isNotNull(), col("open_before")).alias(
            "open_earlier_credits"
        ),
    )


def repeat_borrowing_cohorts(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Count returning customers by cohort (the month of their first credit) and months elapsed.

    ``returned_share`` is the cohort's retention curve. ``repeat_count`` and ``repeat_amount`` measure
    the repeat lending that retention generates.
    """
    credits = eligible_credits(open_warehouse(spark, source).credits, config).filter(
        col("customer_hub_id").isNotNull() & (col("disb_date") <= config.last_day)
    )
    amount = coalesce_zero("disbursed_amount")
    window = Window.partitionBy("customer_hub_id").orderBy("month")
    customer_months = (
        credits.groupBy("customer_hub_id", month_start("disb_date").alias("month"))
        .agg(
            count("*").alias("credits"),
            F.sum(amount).alias("amount"),
            min_by(amount, issue_order()).alias("first_amount"),
        )
        .withColumns(
            {
                "cohort_month": F.min("month").over(window),
                "credits_so_far": F.sum("credits").over(window),
            }
        )
    )
    is_cohort_month = col("month") == col("cohort_month")
    is_second_credit_month = (col("credits_so_far") >= 2) & (
        col("credits_so_far") - col("credits") < 2
    )
    cohort_months = customer_months.groupBy(
        "cohort_month", months_since("month", "cohort_month").alias("months_since")
    ).agg(
        count_if(is_cohort_month).alias("joined"),
        count_if(is_second_credit_month).alias("returned"),
        (F.sum("credits") - count_if(is_cohort_month)).alias("repeat_count"),
        (total("amount") - total("first_amount", where=is_cohort_month)).alias(
            "repeat_amount"
        ),
    )
    cohort_age = months_since(lit(config.last_day), "cohort_month")
    return (
        fill_missing_steps(
            cohort_months, ["cohort_month"], "months_since", last=cohort_age
        )
        .select(
            "cohort_month",
            "months_since",
            running_total("joined", "months_since", "cohort_month").alias(
                "cohort_size"
            ),
            "repeat_count",
            "repeat_amount",
            running_total("returned", "months_since", "cohort_month").alias(
                "returned_customers"
            ),
        )
        .withColumn("returned_share", ratio("returned_customers", "cohort_size"))
    )
