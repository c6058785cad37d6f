"""Entity resolution for borrowers registered under multiple IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.operators.graphs import connected_components
from loanloom.operators.joins import lookup
from loanloom.plans.book.credits import (
    credits_with_status,
    eligible_credits,
    issue_order,
)
from loanloom.scratch import materialize
from loanloom.sources.warehouse import Source, open_warehouse

_ID_COLUMNS = ["customer_hub_id", "customer_id"]


def borrower_identity_groups(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> DataFrame:
    """Group credits connected by shared customer IDs and identify the earliest credit in each group.

    A re-registered customer keeps only one of their two IDs, so their next credit is misclassified as
    a new client's. ``merged_status`` corrects this. A credit with neither ID forms its own group.
    """
    credits = open_warehouse(spark, source).credits
    # Graph nodes are registrations rather than credits: ID pairs, each keyed by its lowest credit_hub_id.
    registrations = materialize(
        eligible_credits(credits, config)
        .dropna(how="all", subset=_ID_COLUMNS)
        .groupBy(*_ID_COLUMNS)
        .agg(
            F.min("credit_hub_id").alias("node"),
            count("*").alias("credits"),
            F.min(issue_order()).alias("first"),
        )
    )
    components = connected_components(_build_shared_id_edges(registrations))
    labelled_registrations = materialize(
        registrations.join(components, "node", "left").withColumn(
            "group_id", coalesce("component", "node")
        )
    )
    groups = labelled_registrations.groupBy("group_id").agg(
        F.sum("credits").alias("group_size"),
        F.min("first")["credit_hub_id"].alias("first_credit"),
    )
    membership = materialize(
        lookup(
            labelled_registrations.select(*_ID_COLUMNS, "group_id"),
            groups,
            ["group_id"],
        )
    )
    is_repeat = col("first_credit") != col("credit_hub_id")
    return lookup(credits_with_status(credits, config), membership, _ID_COLUMNS).select(
        "credit_hub_id",
        coalesce("group_id", "credit_hub_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        "client_status",
        when(is_repeat, "repeat").otherwise("new").alias("merged_status"),
    )


def _build_shared_id_edges(registrations: DataFrame) -> DataFrame:
    """Link each registration to the lowest node with the same ID, forming a star graph to avoid all-pairs edges."""
    node_ids = registrations.unpivot("node", _ID_COLUMNS, "kind", "id").filter(
        col("id").isNotNull()
    )
    min_nodes = node_ids.groupBy("kind", "id").agg(
        F.min("node").alias("b"), count("*").alias("holders")
    )
    shared_ids = lookup(
        node_ids, min_nodes.filter(col("holders") > 1), ["kind", "id"], "inner"
    )
    return shared_ids.select(col("node").alias("a"), "b")
