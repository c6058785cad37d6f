"""Daily loan book snapshots. Joins and shuffles run on date ranges before they are expanded to days."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, sequence

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.dates import month_start
from loanloom.functions.measures import par_balances, ratio, running_total, total
from loanloom.operators.grids import expand_groups, union_and_sum
from loanloom.operators.intervals import explode_days, split_by_month
from loanloom.operators.timelines import overlay_timeline
from loanloom.plans.book.credits import eligible_credits
from loanloom.plans.book.days import get_active_intervals
from loanloom.plans.book.officers import get_officer_intervals, with_officer_name
from loanloom.plans.marts.mart import REPORT_MONTH
from loanloom.sinks.tables import (
    StoredTable,
    Target,
    repartition_for_write,
    resolve_target_folder,
)
from loanloom.sources.warehouse import Source, open_warehouse


def daily_credit_snapshots(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
) -> DataFrame:
    """Write one row per active credit and day of the period, with its balances and assigned officer.

    Overdue days are copied from the state record and are not incremented within its validity interval.
    """
    tables = open_warehouse(spark, source)
    measure_cols = ["principal_balance", "interest_balance", "overdue_days"]
    active_intervals = get_active_intervals(
        tables.credit_states, tables.credits, config, measure_cols
    )
    state_intervals = active_intervals.select(
        "credit_hub_id", "valid_from", "valid_to", *measure_cols
    )
    officer_intervals = get_officer_intervals(
        tables.officer_history, config, needed=(config.first_day, config.last_day)
    )
    monthly_intervals = split_by_month(
        overlay_timeline(state_intervals, officer_intervals, "credit_hub_id"),
        REPORT_MONTH,
    )
    enriched_intervals = with_officer_name(
        repartition_for_write(monthly_intervals, REPORT_MONTH), tables.bank_users
    )
    snapshots = explode_days(enriched_intervals, "snapshot_date").select(
        "credit_hub_id",
        "snapshot_date",
        *measure_cols,
        "user_hub_id",
        "officer_name",
        "officer_type",
        REPORT_MONTH,
    )
    path = f"{resolve_target_folder(spark, target)}/daily_credit_snapshots"
    return (
        StoredTable(spark, path, partition_by=REPORT_MONTH, arranged=True)
        .overwrite(snapshots)
        .drop(REPORT_MONTH)
    )


def daily_portfolio(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Compute credit count, principal, PAR balances and month-to-date average principal per branch and day.

    This exposes intra-month patterns, such as arrears that are cleared just before reporting. Each
    state emits a positive delta at ``valid_from`` and a negative one at ``valid_to``, so only
    branch-level daily totals are expanded over the calendar.
    """
    tables = open_warehouse(spark, source)
    group_cols = ["snapshot_date", "branch_id"]
    boundary_deltas = expr(
        "stack(2, valid_from, 1, principal_balance, valid_to, -1, -principal_balance)"
    )
    daily_deltas = (
        get_active_intervals(
            tables.credit_states,
            tables.credits,
            config,
            ["principal_balance", "overdue_days"],
        )
        .select(
            "branch_id",
            "overdue_days",
            boundary_deltas.alias("snapshot_date", "credits", "principal_balance"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("credits").alias("credit_count"),
            total("principal_balance").alias("principal_balance"),
            *par_balances(),
        )
    )
    all_days = sequence(lit(config.first_day), lit(config.last_day))
    calendar = expand_groups(
        eligible_credits(tables.credits, config),
        ["branch_id"],
        "snapshot_date",
        all_days,
    )
    running_totals = [
        running_total(name, "snapshot_date", "branch_id").alias(name)
        for name in daily_deltas.drop(*group_cols).columns
    ]
    mtd_window = Window.partitionBy("branch_id", month_start("snapshot_date")).orderBy(
        "snapshot_date"
    )
    mtd_average = ratio(
        F.sum("principal_balance").over(mtd_window), count("*").over(mtd_window)
    )
    return (
        union_and_sum(
            group_cols,
            calendar,
            daily_deltas.filter(col("snapshot_date") <= config.last_day),
        )
        .select(*group_cols, *running_totals)
        .withColumn("month_to_date_average", mtd_average)
    )
