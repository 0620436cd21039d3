"""Quarantine invalid rows along with their ``verdict``, without a second pass over the input.

A batch job writes its validated rows once, partitioned by ``outcome``. The ``outcome=accepted`` partition is then the
clean table and ``outcome=quarantined`` holds the rest. In a streaming job's table the outcome is a regular column;
filter on it with :func:`accepted`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargotide.functions.columns import OK

OUTCOME = "outcome"


def is_ok() -> Column:
    return F.col("verdict") == OK


def with_outcome(validated_df: DataFrame, *diagnostic_cols: str) -> DataFrame:
    """Add the ``outcome`` column. ``diagnostic_cols``, such as raw bytes, are populated for quarantined rows only."""
    outcome = F.when(is_ok(), "accepted").otherwise("quarantined")
    return validated_df.withColumns(
        {
            OUTCOME: outcome,
            **{name: F.when(~is_ok(), F.col(name)) for name in diagnostic_cols},
        }
    )


def accepted(df: DataFrame) -> DataFrame:
    return df.where(F.col(OUTCOME) == "accepted")


def verdict_counts(validated_df: DataFrame) -> dict[str, int]:
    return dict(sorted(validated_df.groupBy("verdict").count().collect()))
