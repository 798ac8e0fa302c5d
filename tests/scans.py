"""Helpers for inspecting file scans and shuffles in a physical plan."""

import re

from pyspark.sql import DataFrame


def rows_scanned(df: DataFrame, path_filter: str = "") -> int:
    """Execute a DataFrame and return the number of rows read by file scans whose root paths contain ``path_filter``."""
    df.collect()
    return _rows_scanned(df._jdf.queryExecution().executedPlan(), path_filter)


def _rows_scanned(plan, path_filter: str) -> int:
    node_type = plan.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        matches_path = path_filter in plan.relation().location().rootPaths().toString()
        return plan.metrics().apply("numOutputRows").value() if matches_path else 0
    if node_type == "AdaptiveSparkPlanExec":
        return _rows_scanned(plan.executedPlan(), path_filter)
    if node_type.endswith("QueryStageExec"):
        return _rows_scanned(plan.plan(), path_filter)
    children = plan.children()
    return sum(
        _rows_scanned(children.apply(i), path_filter) for i in range(children.size())
    )


def shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of the columns shuffled in a DataFrame's physical plan."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)",
        df._jdf.queryExecution().explainString(mode),
    )
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))
