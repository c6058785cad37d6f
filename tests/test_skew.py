"""Test that skew-handling operators return correct results and distribute hot keys across partitions."""

import random
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    spark_partition_id,
    when,
)

from loanloom import ParquetWarehouse, jobs
from loanloom.config import DEFAULTS
from loanloom.operators.graphs import connected_components, trace_roots
from loanloom.operators.joins import (
    join_null_safe,
    bloom_filter_by_keys,
    lookup,
    deduplicate_rows,
    anti_join,
)
from loanloom.operators.running import with_running_aggregates
from loanloom.plans.marts.loan_loss_reserves import reserve_rows
from loanloom.scratch import materialize, temporary_steps
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.plans import get_executed_plan, recorded_plans


@pytest.fixture
def lopsided(cluster):
    """Return a skewed DataFrame where half of the rows have key 0 and a quarter have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 4 == 1, col("id") % 97)
    return cluster.range(4000, numPartitions=1).select(
        "id", key.alias("key"), expr("nullif(id % 7, 3) AS value")
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(cluster, lopsided, how):
    fact_df = lopsided.union(lopsided)
    dim_df = cluster.createDataFrame(
        [(key, f"name {key}") for key in [None, *range(50)]], "key long, name string"
    )
    assert_same_rows(
        lookup(fact_df, dim_df, ["key"], how, rows_per_salt=100),
        join_null_safe(fact_df, dim_df, ["key"], how),
    )


def test_salted_lookup_distributes_hot_key_from_single_input_partition(
    cluster, lopsided
):
    dim_df = cluster.range(100).selectExpr("id AS key", "-id AS name")
    assert (
        largest_task_share(lookup(lopsided, dim_df, ["key"], rows_per_salt=100)) < 0.3
    )


@pytest.mark.parametrize(
    "limit, most_kept", [("1m", 1100), ("8k", 2000), ("16", 100_000), ("-1", 100_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, configure, limit, most_kept
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    df = spark.range(-50_000, 50_000)
    filtered_df = bloom_filter_by_keys(df, df.filter("id % 100 = 0"), "id")
    assert filtered_df.filter("id % 100 = 0").count() == 1000
    assert filtered_df.count() <= most_kept


@pytest.mark.parametrize("limit", ["1m", "1k", "64", "-1"])
def test_deduplication_and_anti_join_are_exact_at_any_bloom_filter_size(
    spark, configure, limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    df = spark.range(3000).selectExpr(
        "id % 2900 AS value", "nullif(id % 2900 % 2800, 7) AS key"
    )
    excluded_df = df.filter("value % 7 = 0")
    assert_same_rows(deduplicate_rows(df, "key"), df.distinct())
    for keys in (["key"], ["key", "value"]):
        assert_same_rows(
            anti_join(df, excluded_df, keys),
            df.join(excluded_df, keys, "left_anti").select(*df.columns),
        )


@pytest.mark.parametrize("partitions", ["1", "8", "37"])
def test_running_aggregates_match_window_functions(
    cluster, lopsided, configure, partitions
):
    configure("spark.sql.shuffle.partitions", partitions, cluster)
    value = col("value")
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy(desc("id")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = lopsided.select(
        "*",
        coalesce(F.sum(value).over(preceding_window), lit(0)).alias("sum_before"),
        F.sum(value).over(key_window).alias("sum_total"),
        F.max(value - col("id")).over(preceding_window).alias("peak_before"),
    )
    actual = with_running_aggregates(
        lopsided, ["key"], [desc("id")], {"sum": value}, {"peak": value - col("id")}
    )
    assert_same_rows(actual, expected)


def test_long_chains_are_traced_to_their_root(spark):
    edges = spark.range(1, 100).selectExpr(
        "id AS node", "id - 1 AS parent", "id AS weight"
    )
    expected = [(node, node - 1, 0, node * (node + 1) // 2) for node in range(1, 100)]
    assert to_sorted_tuples(trace_roots(edges, ["weight"])) == expected


def test_connected_components_are_labelled_with_minimum_node_id(spark):
    path = random.Random(1).sample(range(100, 200), 100)
    star = [(50, leaf) for leaf in range(10, 50)]
    edges = spark.createDataFrame(
        [*zip(path, path[1:]), *star, *star, (7, 7)], "a long, b long"
    )
    expected = [(node, 10) for node in range(11, 51)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert to_sorted_tuples(connected_components(edges)) == expected


def test_materialized_results_use_checkpoint_dir_and_only_temporary_ones_are_removed(
    spark,
):
    def write_checkpoint():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    retained_path = write_checkpoint()
    with temporary_steps(spark):
        temporary_path = write_checkpoint()
    assert retained_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert retained_path.exists() and not temporary_path.exists()


@pytest.mark.parametrize(
    "job, scans", [(jobs.roll_rate, 1), (jobs.branch_monthly_scorecard, 2)]
)
def test_jobs_avoid_redundant_credit_state_scans(cluster, hostile, job, scans):
    with recorded_plans() as plans:
        job(cluster, hostile).collect()
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*valid_to", "".join(plans[None])))
        == scans
    )


def test_salting_preserves_column_pruning(cluster, hostile):
    amounts = reserve_rows(ParquetWarehouse(cluster, hostile), DEFAULTS).select(
        "reserve_principal"
    )
    assert "_salt" in get_executed_plan(
        amounts
    ) and "reserve_reason" not in get_executed_plan(amounts)
