"""Helpers for inspecting a job's physical plans, including those of intermediate writes and collects."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

# Thread-local Spark property used to group recorded plans. Child threads and streaming queries inherit it.
JOB_NAME = "tests.job"

_FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)
_ACTIONS = {
    DataFrameWriter: ("parquet", "csv"),
    DataFrame: ("collect", "count", "isEmpty", "toArrow"),
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_forbidden_operators(plans: Iterable[str]) -> set[str]:
    return {
        operator
        for plan in plans
        for operator in _FORBIDDEN_OPERATORS
        if operator in plan
    }


@contextmanager
def recorded_plans() -> Iterator[dict[str | None, list[str]]]:
    """Record the physical plan of each action run inside the block, grouped by the ``JOB_NAME`` property."""
    plans = defaultdict(list)

    def wrap_action(action):
        def wrapper(df_or_writer, *args, **kwargs):
            df = (
                df_or_writer
                if isinstance(df_or_writer, DataFrame)
                else df_or_writer._df
            )
            plans[df.sparkSession.sparkContext.getLocalProperty(JOB_NAME)].append(
                get_executed_plan(df)
            )
            return action(df_or_writer, *args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        for cls, method_names in _ACTIONS.items():
            for name in method_names:
                patches.enter_context(
                    patch.object(cls, name, wrap_action(getattr(cls, name)))
                )
        yield plans


@contextmanager
def rows_shuffled(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the shuffle write record count of each stage in the block."""
    sc, counts = spark.sparkContext._jsc.sc(), []
    first_stage_id = sc.dagScheduler().nextStageId()
    yield counts
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    counts += [
        sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    ]
