"""Streaming alerts on credit states. Later corrections do not retract an alert, as it has already been acted on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, lit, to_date, unix_date

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.operators.intervals import join_point_in_time
from loanloom.operators.picks import pick_last_per_key
from loanloom.plans.book.credits import eligible_credits, eligible_issued_credits
from loanloom.plans.book.officers import get_officer_intervals
from loanloom.plans.book.payments import first_payment_dates
from loanloom.plans.book.states import (
    CORRECTION_ORDER,
    filter_arrears_states,
    rename_balance_columns,
)
from loanloom.scratch import cached, materialize
from loanloom.sinks.tables import KeyedTable, Target
from loanloom.sources.warehouse import Source, open_warehouse
from loanloom.streaming.runner import CATCH_UP, Pace, run_foreach_batch, stream_folder


def stream_fpd_alerts(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert one alert per new credit into ``fpd_alerts`` as soon as a state shows a first payment default.

    The time from ``first_overdue_date`` to ``known_on`` is the detection lag.
    """
    tables = open_warehouse(spark, source)
    alerts = KeyedTable(
        spark, stream_folder(spark, target, "fpd_alerts", config), key=["credit_hub_id"]
    )
    credit_columns = ["credit_hub_id", "credit_id", "branch_id", "first_pay_date"]
    scheduled_credits = eligible_issued_credits(tables.credits, config).join(
        first_payment_dates(tables.payment_schedule), "credit_hub_id"
    )
    monitored_credits = scheduled_credits.select(*credit_columns)

    def aggregate_earliest_dates(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy(*credit_columns).agg(
            *[F.min(name).alias(name) for name in ("first_overdue_date", "known_on")]
        )

    def process_batch(batch: DataFrame, _: int) -> None:
        batch_alerts = aggregate_earliest_dates(
            batch.groupBy(
                "credit_hub_id", col("valid_from").alias("first_overdue_date")
            )
            .agg(to_date(F.min("loaded_at")).alias("known_on"))
            .join(monitored_credits, "credit_hub_id")
            .filter(
                datediff("first_overdue_date", "first_pay_date").between(
                    *config.missed_payment_days
                )
            )
        )
        if alerts.exists:
            batch_alerts = materialize(batch_alerts)
            batch_alerts = aggregate_earliest_dates(
                batch_alerts.unionByName(alerts.matching(batch_alerts))
            )
        alerts.upsert(batch_alerts)

    state_stream = tables.stream("credit_states", pace.files_per_batch)
    arrears_states = filter_arrears_states(state_stream).select(
        "credit_hub_id", "valid_from", "loaded_at"
    )
    with cached(monitored_credits):
        return run_foreach_batch(alerts, arrears_states, process_batch, pace).drop(
            "credit_hub_id"
        )


def stream_delinquency_alerts(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULTS,
    target: Target = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Alert the assigned officer, in ``delinquency_alerts``, when a credit first exceeds each bucket threshold.

    A late-arriving state can backdate an alert, which reassigns it to the officer on the earlier date.
    """
    tables = open_warehouse(spark, source)
    key = ["credit_hub_id", "threshold_days"]
    alerts = KeyedTable(
        spark, stream_folder(spark, target, "delinquency_alerts", config), key=key
    )
    breaches = (
        rename_balance_columns(
            filter_arrears_states(tables.stream("credit_states", pace.files_per_batch))
        )
        .withColumn("threshold_days", explode(lit(list(config.bucket_edges))))
        .filter(col("overdue_days") > col("threshold_days"))
        .withColumns(
            {"crossed_on": col("valid_from"), "earliness": -unix_date("valid_from")}
        )
    )
    first_breaches = pick_last_per_key(
        breaches,
        key,
        ["earliness", *CORRECTION_ORDER],
        ["crossed_on", "principal_balance"],
    )
    eligible_keys = eligible_credits(tables.credits, config).select("credit_hub_id")
    officers = get_officer_intervals(tables.officer_history, config)

    def process_batch(batch: DataFrame, _: int) -> None:
        # The state store commits only if the batch is fully consumed, which a join does not guarantee.
        eligible_breaches = materialize(batch).join(eligible_keys, "credit_hub_id")
        alerts.upsert(
            join_point_in_time(
                eligible_breaches, officers, "credit_hub_id", "crossed_on"
            )
        )

    with cached(eligible_keys, officers):
        return run_foreach_batch(alerts, first_breaches, process_batch, pace)
