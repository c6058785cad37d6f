"""Age-period-cohort analysis of delinquency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, greatest, lit

from loanloom.config import DEFAULTS, ReportConfig, end_of_month
from loanloom.functions.dates import month_start, months_since
from loanloom.functions.labels import is_true
from loanloom.functions.measures import SERIOUS_ARREARS_DAYS, is_overdue_beyond, ratio
from loanloom.learning.scorecard import Scorecard
from loanloom.operators.transitions import pair_consecutive_months
from loanloom.plans.book.credits import eligible_credits
from loanloom.plans.book.month_ends import active_book
from loanloom.scratch import materialize
from loanloom.sources.warehouse import Source, open_warehouse

# Maps each dimension to its effect column.
EFFECTS = {
    "mob": "age_effect",
    "disb_month": "cohort_effect",
    "month_end": "period_effect",
}
# The prior is wide enough to capture the increase in risk over a credit's first months.
PRIOR_STDDEV = 0.5


def vintage_age_period_cohort(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    history_months: int | None = None,
) -> DataFrame:
    """Decompose the monthly rate of new serious arrears into age, issue cohort and calendar month effects.

    A credit is at risk in a month if it began the month active and no more than 30 days overdue. Returns
    one row per cohort and month on book, covering all credits or those issued in the last ``history_months``.
    A high ``cohort_effect`` indicates weak underwriting in that month; a high ``period_effect`` indicates
    adverse conditions for credits of all ages. See ``fit_age_period_cohort_effects`` for interpretation.
    """
    tables = open_warehouse(spark, source)
    if history_months is None:
        max_mob = months_since(lit(config.last_day), F.min("disb_date"))
        history_months = (
            1
            + eligible_credits(tables.credits, config)
            .agg(greatest(max_mob, lit(0)))
            .first()[0]
        )
    month_ends = [
        end_of_month(config.last_day, -months_ago)
        for months_ago in reversed(range(history_months))
    ]
    book = (
        active_book(tables, config, month_ends=month_ends)
        .filter(
            col("disb_date").between(month_ends[0].replace(day=1), col("month_end"))
        )
        .withColumn("serious", is_true(is_overdue_beyond(SERIOUS_ARREARS_DAYS)))
    )
    return fit_age_period_cohort_effects(
        pair_consecutive_months(book, "credit_hub_id", ["serious"], month_ends)
        .filter(~col("before.serious"))
        .groupBy(
            month_start("disb_date").alias("disb_month"),
            months_since("month_end", "disb_date").alias("mob"),
            "month_end",
        )
        .agg(
            count("*").alias("at_risk_count"),
            count_if("now.serious").alias("new_arrears_count"),
        )
    )


def fit_age_period_cohort_effects(cohort_counts: DataFrame) -> DataFrame:
    """Fit the three effects to the ``at_risk_count`` and ``new_arrears_count`` of each cohort and age.

    Each effect is an odds multiplier, so 1 is neutral. Since age = period - cohort, a linear trend is
    not identifiable; regularization distributes it across the three effects to keep them as small as
    possible. Only deviations from that trend are meaningful.
    """
    cohort_counts = materialize(cohort_counts)
    train_df = cohort_counts.withColumnsRenamed(
        {"at_risk_count": "cases", "new_arrears_count": "events"}
    )
    scored = Scorecard.fit(train_df, list(EFFECTS), PRIOR_STDDEV).score(cohort_counts)
    return scored.select(
        *cohort_counts.columns,
        ratio("new_arrears_count", "at_risk_count").alias("observed_rate"),
        col("probability").alias("fitted_rate"),
        *[
            exp(f"{dimension}_points").alias(effect)
            for dimension, effect in EFFECTS.items()
        ],
    )
