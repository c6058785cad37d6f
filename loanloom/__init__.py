"""Credit-portfolio marts and risk reports on Apache Spark.

Every job takes a session and the location of the warehouse tables and returns a DataFrame;
all jobs are registered in ``loanloom.jobs``.
"""

from loanloom.config import ReportConfig
from loanloom.plans.marts.catalog import register_marts
from loanloom.session import build_session
from loanloom.sinks.tables import read_table, superseded_folders
from loanloom.sources.warehouse import CatalogWarehouse, ParquetWarehouse, Warehouse
from loanloom.streaming.runner import Pace

__all__ = [
    "CatalogWarehouse",
    "Pace",
    "ParquetWarehouse",
    "ReportConfig",
    "Warehouse",
    "build_session",
    "read_table",
    "register_marts",
    "superseded_folders",
]
