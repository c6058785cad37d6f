"""Month-end close based on the data available at the cutoff."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_sub,
    isnull,
    struct,
    to_date,
    when,
)

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.measures import SERIOUS_ARREARS_DAYS, total
from loanloom.operators.grids import union_all
from loanloom.operators.intervals import explode_month_ends
from loanloom.operators.picks import pick_last_per_key
from loanloom.plans.book.credits import eligible_credits
from loanloom.plans.book.month_ends import month_end_book
from loanloom.plans.book.states import STATE_ORDER, rename_balance_columns
from loanloom.sinks.tables import StoredTable, Target, resolve_target_folder
from loanloom.sources.warehouse import Source, Warehouse, open_warehouse

# A month's close includes data loaded by the end of this day of the following month.
CLOSING_DAY = 3

_KEY = ["credit_hub_id", "month_end"]
_METRIC_COLUMNS = ["principal_balance", "overdue_days"]


def month_close_restatement(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
    close_through: date | None = None,
) -> DataFrame:
    """Close open months and report restatements from late-arriving and corrected states per branch.

    Closing appends each credit's metrics, as known three days after the month end, to the
    ``closed_months`` table; closed months are immutable. A month closes once a state has been loaded
    after that cutoff; until then it is reported from the available data but not stored.
    ``close_through`` instead closes month ends up to that date immediately and omits later ones.
    Changing the excluded products requires a new target, as closed months would not be comparable.
    """
    tables = open_warehouse(spark, source)
    month_ends = [
        day
        for day in config.book_month_ends
        if close_through is None or day <= close_through
    ]
    if not month_ends:
        raise ValueError(f"no month of the period has ended by {close_through}")
    closed = StoredTable(
        spark,
        f"{resolve_target_folder(spark, target)}/closed_months",
        partition_by="month_end",
    )
    excluded = sorted(config.excluded_products)
    if closed.notes.get("excluded_products", excluded) != excluded:
        raise ValueError(
            f"{closed.path} was closed without the products {closed.notes['excluded_products']}"
        )

    closed_months = closed.notes.get("month_ends", [])
    closable_through = close_through or _last_month_past_cutoff(tables.credit_states)
    pending_months = [day for day in month_ends if day.isoformat() not in closed_months]
    if months_to_close := [day for day in pending_months if day <= closable_through]:
        closed.append(
            _as_reported_book(tables, config, months_to_close),
            month_ends=[*closed_months, *map(str, months_to_close)],
            excluded_products=excluded,
        )
    reported_books = (
        [closed.read().filter(col("month_end").isin(month_ends))]
        if closed.exists
        else []
    )
    if open_months := pending_months[len(months_to_close) :]:
        reported_books.append(_as_reported_book(tables, config, open_months))

    reported = _pack_book_view(union_all(reported_books), "reported")
    final = _pack_book_view(
        month_end_book(tables, config, month_ends=month_ends), "final"
    )
    branch = when(isnull("final"), col("reported_branch")).otherwise(
        col("final_branch")
    )
    return (
        reported.join(final, _KEY, "full")
        .groupBy("month_end", branch.alias("branch_id"))
        .agg(
            _total_balance("reported").alias("reported_balance"),
            _total_balance("final").alias("final_balance"),
            _total_balance("reported", at_risk=True).alias("reported_par30_balance"),
            _total_balance("final", at_risk=True).alias("final_par30_balance"),
            count_if(~col("reported").eqNullSafe(col("final"))).alias(
                "restated_credits"
            ),
        )
    )


def _last_month_past_cutoff(states: DataFrame) -> date:
    """Return the date through which month ends can be closed because a state was loaded after their cutoff."""
    return (
        states.agg(date_sub(to_date(F.max("loaded_at")), CLOSING_DAY + 1)).first()[0]
        or date.min
    )


def _as_reported_book(
    tables: Warehouse, config: ReportConfig, month_ends: list[date]
) -> DataFrame:
    month_range = [
        day for day in config.book_month_ends if month_ends[0] <= day <= month_ends[-1]
    ]
    loaded_by_cutoff = to_date("loaded_at") <= date_add("month_end", CLOSING_DAY)
    states_at_cutoff = explode_month_ends(
        rename_balance_columns(tables.credit_states), month_range
    ).filter(loaded_by_cutoff & col("month_end").isin(month_ends))
    branches = eligible_credits(tables.credits, config).select(
        "credit_hub_id", "branch_id"
    )
    return pick_last_per_key(states_at_cutoff, _KEY, STATE_ORDER, _METRIC_COLUMNS).join(
        branches, "credit_hub_id"
    )


def _pack_book_view(book: DataFrame, name: str) -> DataFrame:
    return book.select(
        *_KEY,
        col("branch_id").alias(f"{name}_branch"),
        struct(*_METRIC_COLUMNS).alias(name),
    )


def _total_balance(struct_col: str, at_risk: bool = False) -> Column:
    balance, overdue_days = (col(struct_col)[name] for name in _METRIC_COLUMNS)
    return total(
        balance,
        where=(
            (balance > 0) & (overdue_days > SERIOUS_ARREARS_DAYS)
            if at_risk
            else balance > 0
        ),
    )
