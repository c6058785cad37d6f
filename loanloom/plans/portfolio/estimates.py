"""Estimates from mergeable sketches and resampling, with memory usage independent of portfolio size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    rint,
    trunc,
)

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.labels import is_true
from loanloom.functions.measures import (
    MONEY_TOTAL,
    SERIOUS_ARREARS_DAYS,
    clamp,
    is_overdue_beyond,
)
from loanloom.operators.resampling import bootstrap_share
from loanloom.plans.book.month_ends import active_book
from loanloom.sinks.tables import StoredTable, Target, resolve_target_folder
from loanloom.sources.schemas import MONEY
from loanloom.sources.warehouse import Source, open_warehouse

# 2^14 registers per sketch give a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50_balance": 0.5, "p90_balance": 0.9, "p99_balance": 0.99}


def approx_active_borrowers(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
) -> DataFrame:
    """Estimate distinct active borrowers per branch and for the bank, by month, quarter and year.

    Distinct counts are not additive, so a HyperLogLog sketch is stored per month and branch in
    ``borrower_sketches``. Rollups over longer periods or multiple branches only need to merge these.
    """
    book = active_book(
        open_warehouse(spark, source), config, month_ends=config.month_ends
    )
    sketches = StoredTable(
        spark, f"{resolve_target_folder(spark, target)}/borrower_sketches"
    ).overwrite(
        book.filter(col("customer_hub_id").isNotNull())
        .groupBy("month_end", "branch_id")
        .agg(hll_sketch_agg("customer_hub_id", SKETCH_BITS).alias("borrowers"))
    )
    period_starts = create_map(
        lit("month"),
        trunc("month_end", "month"),
        lit("quarter"),
        trunc("month_end", "quarter"),
        lit("year"),
        lit(config.first_day),
    )
    period_cols = ["period_type", "period_start"]
    return (
        sketches.select(
            "branch_id", "borrowers", explode(period_starts).alias(*period_cols)
        )
        .groupingSets(
            [period_cols, [*period_cols, "branch_id"]], *period_cols, "branch_id"
        )
        .agg(
            (grouping("branch_id") == 1).alias("all_branches"),
            hll_sketch_estimate(hll_union_agg("borrowers")).alias("borrower_estimate"),
        )
        .select(*period_cols, "all_branches", "branch_id", "borrower_estimate")
    )


def approx_balance_quantiles(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Estimate the median and upper quantiles of principal per month end and bucket, without a full sort.

    This shows whether arrears come from many small credits or a few large ones. Count, min and max are exact.
    """
    # The sketch stores doubles, so rounding can push a result slightly above the largest amounts.
    widened_balance = col("principal_balance").cast(MONEY_TOTAL)

    def get_clamped_quantile(index: int) -> Column:
        return clamp(
            col("quantiles")[index], col("min_balance"), col("max_balance")
        ).cast(MONEY)

    return (
        active_book(open_warehouse(spark, source), config, "bucket")
        .groupBy("month_end", "bucket")
        .agg(
            count("*").alias("credit_count"),
            F.min("principal_balance").alias("min_balance"),
            percentile_approx(
                widened_balance, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
            F.max("principal_balance").alias("max_balance"),
        )
        .withColumns(
            {name: get_clamped_quantile(index) for index, name in enumerate(QUANTILES)}
        )
        .select(
            "month_end",
            "bucket",
            "credit_count",
            "min_balance",
            *QUANTILES,
            "max_balance",
        )
    )


def par_bootstrap_error(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Compute PAR 30 per month end and branch, with a bootstrap standard error to quantify noise in small branches."""
    return bootstrap_share(
        active_book(open_warehouse(spark, source), config),
        group=["month_end", "branch_id"],
        key="credit_hub_id",
        amount=rint(col("principal_balance").cast("double") * 100),
        counted=is_true(is_overdue_beyond(SERIOUS_ARREARS_DAYS)),
    ).withColumnsRenamed({"row_count": "credit_count", "share": "par30"})
