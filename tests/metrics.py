"""Figures of an executed plan, to test how much data a query moves and holds."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def _nodes(plan) -> Iterator:
    kind = plan.getClass().getSimpleName()
    yield kind, plan
    if kind == "AdaptiveSparkPlanExec":
        yield from _nodes(plan.executedPlan())
    elif kind.endswith("QueryStageExec"):
        yield from _nodes(plan.plan())
    elif kind != "ReusedExchangeExec":
        children = plan.children()
        for i in range(children.size()):
            yield from _nodes(children.apply(i))


def _metrics(df: DataFrame, kinds: tuple[str, ...], name: str) -> list[int]:
    df.collect()
    return [node.metrics().apply(name).value() for kind, node in _nodes(df._jdf.queryExecution().executedPlan()) if kind in kinds]


def shuffled_rows(df: DataFrame) -> int:
    """Rows written to all shuffles while ``df`` is collected."""
    return sum(_metrics(df, ("ShuffleExchangeExec",), "shuffleRecordsWritten"))


def broadcast_rows(df: DataFrame) -> int:
    """Rows sent to the driver and from there to every task while ``df`` is collected."""
    return sum(_metrics(df, ("BroadcastExchangeExec",), "numOutputRows"))


def grouped_rows(df: DataFrame) -> int:
    """Groups that tasks keep in hash tables while ``df`` is collected."""
    return sum(_metrics(df, ("HashAggregateExec",), "numOutputRows"))
