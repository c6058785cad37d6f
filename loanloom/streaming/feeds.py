"""Streaming ingestion and health monitoring of the warehouse feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, to_date

from loanloom.functions.dates import month_start, months_since
from loanloom.functions.measures import total
from loanloom.operators.grids import union_all
from loanloom.scratch import materialize
from loanloom.sinks.tables import KeyedTable, StoredTable, Target, resolve_target_folder
from loanloom.sources.state_lines import (
    accepted_lines,
    union_lines,
    parse_state_lines,
    rejected_lines,
)
from loanloom.sources.warehouse import Source, open_warehouse
from loanloom.streaming.runner import (
    CATCH_UP,
    Pace,
    run_foreach_batch,
    update_totals,
    run_writers,
)

# A state is late if it is loaded more than this many days after it starts.
LATE_AFTER_DAYS = 3
# A state is backdated if it starts in a closed month, at least this many calendar months before it is loaded.
BACKDATED_MONTHS = 2


def stream_export_intake(
    spark: SparkSession, source: Source, target: Target = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Append each line of the nightly state files to a typed table or a quarantine table, exactly once.

    Both are plain Parquet folders, ``intake_lines`` and ``intake_quarantine``, tracked by Spark's file sink
    metadata log. Returns the line count and control total per file and line status.
    """
    parsed = parse_state_lines(
        open_warehouse(spark, source).stream("state_export", pace.files_per_batch)
    )
    folder = resolve_target_folder(spark, target)
    outputs = {
        f"{folder}/intake_lines": accepted_lines(parsed),
        f"{folder}/intake_quarantine": rejected_lines(parsed),
    }
    writers = {
        path: lines.writeStream.format("parquet").option("path", path)
        for path, lines in outputs.items()
    }
    run_writers(writers, pace)

    accepted, rejected = (
        spark.read.schema(lines.schema).parquet(path) for path, lines in outputs.items()
    )
    return (
        union_lines(accepted, rejected)
        .groupBy("file_name", "line_status")
        .agg(
            count("*").alias("line_count"),
            F.min("line_id").alias("first_line_id"),
            total("som_balance").alias("balance_total"),
        )
    )


def stream_load_monitor(
    spark: SparkSession, source: Source, target: Target = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain daily metrics for the state feed: counts of rows and of distinct, late and backdated states.

    More rows than states indicates duplicate deliveries. Duplicates share a load time, so previously seen
    states are partitioned by load month and each batch is deduplicated against only its own partitions.
    """
    folder = f"{resolve_target_folder(spark, target)}/load_monitor"
    daily_metrics = StoredTable(spark, f"{folder}/days")
    seen_states = KeyedTable(
        spark, f"{folder}/seen", key=["state_id"], partition_by="load_month"
    )
    lag_days = datediff("load_date", "valid_from")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        states = materialize(batch.groupBy(*batch.columns).count()).withColumn(
            "load_month", month_start("load_date")
        )
        new_states = (
            materialize(
                states.join(seen_states.matching(states), "state_id", "left_anti")
            )
            if seen_states.exists
            else states
        )
        row_counts = states.groupBy("load_date").agg(F.sum("count").alias("row_count"))
        state_metrics = new_states.groupBy("load_date").agg(
            count("*").alias("state_count"),
            count_if(lag_days > LATE_AFTER_DAYS).alias("late_count"),
            count_if(months_since("load_date", "valid_from") >= BACKDATED_MONTHS).alias(
                "backdated_count"
            ),
            F.max(lag_days).alias("max_lag_days"),
        )
        update_totals(
            daily_metrics,
            batch_id,
            ["load_date"],
            union_all([row_counts, state_metrics]),
            maxima=["max_lag_days"],
        )
        seen_states.upsert(new_states.select("state_id", "load_month"))

    state_stream = open_warehouse(spark, source).stream(
        "credit_states", pace.files_per_batch
    )
    state_loads = state_stream.select(
        "state_id", "valid_from", to_date("loaded_at").alias("load_date")
    )
    return run_foreach_batch(daily_metrics, state_loads, process_batch, pace)
