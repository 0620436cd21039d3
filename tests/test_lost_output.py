"""Tests that the main jobs return the same rows when shuffle output is lost during execution."""

import pytest

from cargotide.plans.backfill import dispatch_end_to_end_backfill
from cargotide.plans.lateness import late_records
from cargotide.plans.publish import truck_status_publish
from cargotide.streaming.matching import possible_tasks_stream
from tests.comparison import assert_matches_sql_definition
from tests.faults import losing_shuffle_output

QUERIES = [
    dispatch_end_to_end_backfill,
    late_records,
    truck_status_publish,
    possible_tasks_stream,
]


@pytest.mark.parametrize("query", QUERIES)
def test_lost_shuffle_output_does_not_change_results(spark, awkward, query):
    with losing_shuffle_output(spark) as lost_outputs:
        assert assert_matches_sql_definition(
            query(spark, awkward.dir), query, awkward.dir
        )
    assert lost_outputs
