"""Catalog of all marts, in dashboard page order."""

from pyspark.sql import SparkSession

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.plans.marts.first_payment_default import FIRST_PAYMENT_DEFAULT
from loanloom.plans.marts.issued_credits import ISSUED_CREDITS
from loanloom.plans.marts.loan_loss_reserves import LOAN_LOSS_RESERVES
from loanloom.plans.marts.portfolio_snapshots import PORTFOLIO_SNAPSHOTS
from loanloom.plans.marts.roll_rate import ROLL_RATE
from loanloom.plans.marts.vintage import VINTAGE
from loanloom.sources.warehouse import Source, open_warehouse

MARTS = (
    ISSUED_CREDITS,
    PORTFOLIO_SNAPSHOTS,
    LOAN_LOSS_RESERVES,
    FIRST_PAYMENT_DEFAULT,
    VINTAGE,
    ROLL_RATE,
)


def register_marts(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULTS
) -> None:
    """Register each mart as a temporary view under its name, for use in ``spark.sql``. No data is written."""
    tables = open_warehouse(spark, source)
    for mart in MARTS:
        mart.build(tables, config).createOrReplaceTempView(mart.name)
