"""Job results and metrics."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's main output table, as stored, and the metrics collected during the run."""

    job: str
    table: DataFrame
    figures: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        log.info("%s finished: %s", self.job, self.figures)


def compute_metrics(rows: DataFrame, **aggregates: Column) -> dict:
    """Compute the named aggregates over all ``rows`` in one pass and return them as a dict."""
    return (
        rows.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict()
    )
