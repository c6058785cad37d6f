"""Reserve adequacy: coverage ratios, reconciliation with the loan book and expected credit loss."""

from bisect import bisect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.labels import is_classified
from loanloom.functions.measures import (
    DEFAULT_DAYS,
    SERIOUS_ARREARS_DAYS,
    portfolio_totals,
    is_active,
    is_overdue_beyond,
    par_balances,
    ratio,
    total,
)
from loanloom.operators.grids import union_and_sum
from loanloom.plans.arrears.forecasts import default_probabilities
from loanloom.plans.book.credits import eligible_credits
from loanloom.plans.book.month_ends import active_book, current_book
from loanloom.plans.book.reserves import credit_month_reserves, monthly_reserves
from loanloom.plans.book.states import month_end_states
from loanloom.sources.warehouse import Source, open_warehouse


def reserve_coverage(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Compute the ratios of principal reserves to total and overdue principal, per branch and month.

    A ``par90_coverage`` under 1 means that reserves would not absorb the loss of the defaulted credits.
    """
    tables = open_warehouse(spark, source)
    group_cols = ["month_end", "branch_id"]
    book = (
        active_book(tables, config, month_ends=config.month_ends)
        .groupBy(*group_cols)
        .agg(*portfolio_totals(), *par_balances())
    )
    classified = is_classified(col("reserve_type_id"), config).alias("classified")
    reserves = (
        credit_month_reserves(
            tables, config, F.sum("reserve_summ_n").alias("reserve"), by=[classified]
        )
        .groupBy(*group_cols)
        .agg(
            total("reserve").alias("reserve_principal"),
            total("reserve", where=col("classified")).alias("classified_reserve"),
        )
    )
    return union_and_sum(group_cols, book, reserves).select(
        *group_cols,
        "principal_balance",
        "par30_balance",
        "par90_balance",
        "reserve_principal",
        "classified_reserve",
        ratio("reserve_principal", "principal_balance").alias("reserve_rate"),
        ratio("reserve_principal", "par30_balance").alias("par30_coverage"),
        ratio("reserve_principal", "par90_balance").alias("par90_coverage"),
    )


def reserve_reconciliation(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """List discrepancies between the reserve report and the loan book, per credit and month.

    The ``finding`` is the first that applies: ``no_reserve`` (principal without a reserve),
    ``no_balance`` (a reserve without principal), ``over_reserved`` (the reserve exceeds principal)
    or ``under_classified`` (in default but not classified).
    """
    tables = open_warehouse(spark, source)
    join_keys = ["credit_hub_id", "month_end"]
    measure_cols = ["principal_balance", "overdue_days"]
    active_states = month_end_states(
        tables.credit_states, config.month_ends, measure_cols
    ).filter(is_active())
    reserves = monthly_reserves(
        tables.reserves,
        (config.first_day, config.last_day),
        total("reserve_summ_n").alias("reserve_principal"),
        F.max("reserve_type_id").alias("reserve_class"),
    )
    finding = (
        when(isnull("reserve_principal"), "no_reserve")
        .when(isnull("principal_balance"), "no_balance")
        .when(col("reserve_principal") > col("principal_balance"), "over_reserved")
        .when(
            is_overdue_beyond(DEFAULT_DAYS)
            & ~is_classified(col("reserve_class"), config),
            "under_classified",
        )
    )
    # Both sides are already partitioned by the join keys; only the findings are reshuffled for the credits join.
    return (
        active_states.join(reserves, join_keys, "full")
        .select(
            *join_keys,
            finding.alias("finding"),
            *measure_cols,
            "reserve_principal",
            "reserve_class",
        )
        .filter(col("finding").isNotNull())
        .join(
            eligible_credits(tables.credits, config).select("credit_hub_id"),
            "credit_hub_id",
        )
    )


def expected_credit_loss(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    loss_given_default: float = 0.45,
) -> DataFrame:
    """Compare current reserves with the expected loss implied by the loan book's roll rates, per product and bucket.

    Staging follows IFRS 9: stage 1 (up to 30 days overdue) uses the 12-month probability of default,
    stage 2 uses the lifetime probability, and stage 3 (the worst bucket) is in default. A positive
    ``shortfall`` is expected loss not covered by reserves. Use ``default_recovery_curve`` to estimate
    ``loss_given_default``.
    """
    tables = open_warehouse(spark, source)
    as_of_date = config.closing_month_end
    closing_month_range = (as_of_date.replace(day=1), as_of_date)
    reserves = monthly_reserves(
        tables.reserves, closing_month_range, F.sum("reserve_summ_n").alias("reserve")
    )
    booked_reserves = (
        current_book(tables, config, "bucket")
        .join(reserves, "credit_hub_id", "left")
        .groupBy("product_id", "bucket")
        .agg(total("reserve").alias("reserve_principal"))
    )
    performing_buckets = config.buckets[
        : 1 + bisect(config.bucket_edges, SERIOUS_ARREARS_DAYS)
    ]
    stage = (
        when(col("bucket").isin(performing_buckets), 1)
        .when(col("bucket") == config.buckets[-1], 3)
        .otherwise(2)
    )
    default_probability = when(stage == 1, col("within_a_year")).otherwise(col("ever"))
    expected_loss = default_probability * loss_given_default * col("principal_balance")
    return (
        default_probabilities(tables, config)
        .join(booked_reserves, ["product_id", "bucket"])
        .select(
            "product_id",
            "bucket",
            stage.alias("stage"),
            "credit_count",
            "principal_balance",
            default_probability.alias("default_probability"),
            expected_loss.alias("expected_loss"),
            "reserve_principal",
            (expected_loss - col("reserve_principal")).alias("shortfall"),
        )
    )
