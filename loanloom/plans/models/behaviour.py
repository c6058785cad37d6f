"""Behavioural scoring of existing credits based on their repayment history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, last_day, lit, when

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.dates import month_index, months_since
from loanloom.functions.labels import is_true
from loanloom.functions.measures import (
    SERIOUS_ARREARS_DAYS,
    is_active,
    coalesce_zero,
    is_overdue_beyond,
    ratio,
)
from loanloom.learning.scorecard import bucketize
from loanloom.operators.intervals import join_as_of
from loanloom.plans.book.credits import eligible_credits
from loanloom.plans.book.episodes import build_arrears_episodes
from loanloom.plans.book.states import (
    filter_arrears_states,
    month_end_states,
    prefilter_delinquent_states,
    get_observations,
)
from loanloom.plans.models.training import credit_features, train_and_score
from loanloom.sinks.tables import Target, resolve_target_folder
from loanloom.sources.warehouse import Source, open_warehouse

WARNING_MONTHS = 3
WARNING_TEST_MONTHS = 4
CURE_DAYS = 30
CURE_TEST_MONTHS = 5


def early_warning_model(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
) -> DataFrame:
    """Model which performing credits will exceed 30 days overdue within three months, and score the current book.

    The test set is the latest months with known outcomes. Training data ends three months earlier
    to prevent label leakage from the test period.
    """
    tables = open_warehouse(spark, source)
    months_ago = months_since(lit(config.last_day), "month_end")
    test_start_offset = WARNING_MONTHS + WARNING_TEST_MONTHS - 1
    data_split = (
        when(months_ago == 0, "score")
        .when(months_ago.between(WARNING_MONTHS, test_start_offset), "test")
        .when(months_ago >= test_start_offset + WARNING_MONTHS, "train")
    )
    in_serious_arrears = is_true(is_overdue_beyond(SERIOUS_ARREARS_DAYS))
    month_window = Window.partitionBy("credit_hub_id").orderBy(month_index("month_end"))
    book = month_end_states(
        tables.credit_states,
        config.book_month_ends,
        ["principal_balance", "overdue_days"],
    )
    performing = (
        join_as_of(
            book,
            _cumulative_arrears_history(tables.credit_states),
            "credit_hub_id",
            "month_end",
            "month_end",
        )
        .withColumn(
            "goes_bad",
            F.max(in_serious_arrears).over(
                month_window.rangeBetween(1, WARNING_MONTHS)
            ),
        )
        .filter(is_active() & ~in_serious_arrears & data_split.isNotNull())
        .join(eligible_credits(tables.credits, config), "credit_hub_id")
    )
    months_left = col("approved_period").cast("long") - months_since(
        "month_end", "disb_date"
    )
    features = credit_features() | {
        "overdue": is_overdue_beyond(0),
        "days_overdue": bucketize(col("overdue_days"), (0, 1, 3, 15)),
        "worst_days": bucketize(coalesce_zero("worst_days"), (0, 3, 15)),
        "months_in_arrears": bucketize(
            coalesce_zero("months_in_arrears"), (0, 1, 2, 4)
        ),
        "months_since_arrears": bucketize(
            months_since("month_end", "last_arrears"), (0, 3)
        ),
        "months_left": bucketize(months_left, (-1, 0, 1)),
    }
    return train_and_score(
        performing,
        key=["credit_hub_id", "month_end"],
        data_split=data_split,
        outcome=col("goes_bad"),
        features=features,
        probability="risk_probability",
        folder=f"{resolve_target_folder(spark, target)}/early_warning_model",
    )


def cure_propensity_model(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
) -> DataFrame:
    """Model which new arrears episodes will cure within 30 days, so collectors can prioritize the rest.

    Episodes from the period's last month are only scored; the preceding five months form the test set.
    """
    tables = open_warehouse(spark, source)
    months_ago = months_since(lit(config.last_day), "start_date")
    data_split = (
        when(months_ago == 0, "score")
        .when(months_ago <= CURE_TEST_MONTHS, "test")
        .otherwise("train")
    )
    prior_window = (
        Window.partitionBy("credit_hub_id")
        .orderBy("episode_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    episodes = (
        build_arrears_episodes(
            get_observations(
                prefilter_delinquent_states(tables.credit_states),
                "interest_balance",
                "overdue_mainsumm_days",
            )
        )
        .withColumn("earlier_peak", F.max("peak_overdue_days").over(prior_window))
        .filter(col("start_date") <= config.last_day)
        .join(eligible_credits(tables.credits, config), "credit_hub_id")
    )
    features = credit_features() | {
        "days_overdue": bucketize(col("opening_overdue_days"), (1, 2, 3, 7, 15)),
        "principal_overdue": col("opening_overdue_mainsumm_days") > 0,
        "interest_owed": bucketize(
            ratio("opening_interest_balance", "opening_principal_balance"),
            (0.0075, 0.02, 0.035),
        ),
        "earlier_peak": bucketize(col("earlier_peak"), (3, 30)),
    }
    return train_and_score(
        episodes,
        key=["credit_hub_id", "episode_no"],
        data_split=data_split,
        outcome=datediff("end_date", "start_date") <= CURE_DAYS,
        features=features,
        probability="cure_probability",
        folder=f"{resolve_target_folder(spark, target)}/cure_propensity_model",
    )


def _cumulative_arrears_history(states: DataFrame) -> DataFrame:
    """Return each credit's cumulative arrears statistics at the end of every month in which it had arrears."""
    cumulative_window = Window.partitionBy("credit_hub_id").orderBy("month_end")
    return (
        filter_arrears_states(states)
        .groupBy("credit_hub_id", last_day("valid_from").alias("month_end"))
        .agg(F.max("overdue_days").alias("days"))
        .select(
            "credit_hub_id",
            "month_end",
            col("month_end").alias("last_arrears"),
            F.max("days").over(cumulative_window).alias("worst_days"),
            count("*").over(cumulative_window).alias("months_in_arrears"),
        )
    )
