"""Row-level data quality checks for the warehouse tables."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)

from loanloom.concurrency import run_concurrently
from loanloom.functions.labels import is_true
from loanloom.operators.grids import union_and_sum, union_all
from loanloom.operators.joins import lookup
from loanloom.scratch import materialize
from loanloom.sinks.tables import StoredTable, Target, resolve_target_folder
from loanloom.sources.schemas import MART_SOURCES
from loanloom.sources.validation import check_schemas
from loanloom.sources.warehouse import Source, Warehouse, open_warehouse

# The credit key column of each checked table.
CREDIT_KEYS = {
    "credits": "credit_hub_id",
    "credit_states": "credit_hub_id",
    "officer_history": "hub_id",
    "payment_schedule": "hub_id",
    "reserves": "credit_hub_id",
}

_INTEGRITY_CHECKS = {"unknown_credit": "not in_credits", "repeated_row": "copies > 1"}

# Failure condition for each check. Conditions may reference the row, ``copies`` and the suspect-key columns.
CHECKS = {
    "credits": {
        "missing_value": "customer_hub_id is null or product_id is null or disb_date is null"
        " or disbursed_summ_lcy is null",
        "bad_dates": "close_date < disb_date",
        "no_states": "not in_credit_states",
        "no_schedule": "not in_payment_schedule",
    },
    "credit_states": {
        "missing_value": "valid_from is null or som_balance is null or overdue_days is null"
        " or overdue_mainsumm_days is null",
        "bad_dates": "valid_to <= valid_from",
        "negative_value": "som_balance < 0 or overdue_days < 0 or overdue_mainsumm_days < 0",
        **_INTEGRITY_CHECKS,
    },
    "officer_history": {
        "missing_value": "user_hub_id is null or start_date is null",
        "bad_dates": "end_date < start_date",
        "unknown_user": "user_hub_id is not null and is_user is null",
        **_INTEGRITY_CHECKS,
    },
    "payment_schedule": {
        "missing_value": "pay_date is null",
        "bad_dates": "pay_date < issued_on",
        **_INTEGRITY_CHECKS,
    },
    "reserves": {
        "bad_dates": "end_month != last_day(end_month)",
        "negative_value": "reserve_summ_n < 0 or percents_reserve_summn < 0",
        **_INTEGRITY_CHECKS,
    },
}


def source_quality_report(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Count each table's rows with missing values, invalid dates, referential integrity violations or duplicates.

    A schema mismatch fails the job. Failing rows are deduplicated and written to ``quarantine/<table>``
    with their ``copies`` and ``failed_checks``. Failure counts are computed from the quarantine tables;
    a row's first occurrence does not count as a duplicate.
    """
    tables = open_warehouse(spark, source)
    folder = resolve_target_folder(spark, target)
    check_schemas(tables, MART_SOURCES)
    suspects = materialize(_find_suspect_keys(tables))
    counts = run_concurrently(
        spark,
        *[partial(_check_table, tables, name, suspects, folder) for name in CHECKS],
    )
    report = union_and_sum(["table_name", "check_name"], *counts)
    return StoredTable(spark, f"{folder}/source_quality_report").overwrite(report)


def _find_suspect_keys(tables: Warehouse) -> DataFrame:
    """Return credit keys that are missing from a required table or have a payment due before the issue date.

    This takes one column-pruned scan of each table, so the checks join to these keys instead of all credits.
    """
    date_cols = {"credits": ["disb_date"], "payment_schedule": ["pay_date"]}
    key_projections = [
        tables.table(name).select(
            col(key).alias("credit"),
            lit(True).alias(f"in_{name}"),
            *date_cols.get(name, []),
        )
        for name, key in CREDIT_KEYS.items()
    ]
    return (
        union_all(key_projections)
        .groupBy("credit")
        .agg(
            *[
                is_true(F.max(flag)).alias(flag)
                for flag in ("in_credits", "in_credit_states", "in_payment_schedule")
            ],
            F.max("disb_date").alias("issued_on"),
            F.min("pay_date").alias("first_due"),
        )
        .filter(
            "not (in_credits and in_credit_states and in_payment_schedule) or first_due < issued_on"
        )
    )


def _check_table(
    tables: Warehouse, name: str, suspects: DataFrame, folder: str
) -> DataFrame:
    """Quarantine the table's failing rows and return its checked and failed row counts."""
    table = tables.table(name)
    quarantine = StoredTable(tables.spark, f"{folder}/quarantine/{name}")
    failures = quarantine.overwrite(_failing_rows(tables, name, suspects)).select(
        "copies", explode("failed_checks").alias("check_name")
    )
    counts = [
        table.agg(count("*").alias("checked_rows")).withColumn(
            "check_name", explode(lit(list(CHECKS[name])))
        ),
        failures.select("check_name", _failed_row_count().alias("failed_rows")),
    ]
    return union_all(counts).withColumn("table_name", lit(name))


def _failing_rows(tables: Warehouse, name: str, suspects: DataFrame) -> DataFrame:
    table = tables.table(name)
    enriched = lookup(
        table.withColumn("credit", col(CREDIT_KEYS[name])), suspects, ["credit"]
    )
    if "unknown_user" in CHECKS[name]:
        users = tables.bank_users.select(
            col("hub_id").alias("user_hub_id"), lit(True).alias("is_user")
        )
        enriched = lookup(enriched, users.distinct(), ["user_hub_id"])
    conditions = {check: expr(condition) for check, condition in CHECKS[name].items()}
    failed_checks = array_compact(
        array(*[when(condition, check) for check, condition in conditions.items()])
    )
    return (
        enriched.groupBy(*enriched.columns)
        .agg(count("*").alias("copies"))
        .filter(reduce(or_, conditions.values()))
        .select(*table.columns, "copies", failed_checks.alias("failed_checks"))
    )


def _failed_row_count() -> Column:
    return col("copies") - (col("check_name") == "repeated_row").cast("int")
