"""Tests that results stay correct when an executor loses its shuffle and cache data mid-job."""

import threading
from contextlib import contextmanager

import pytest

from tagloom.plans.registry import named_queries
from tests.support import assert_matches_sql, get_reference_sql


@contextmanager
def losing_executor_data(spark, jobs_between_losses=4):
    """Simulate executor loss by dropping all shuffle output and cached blocks every few jobs."""
    context = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    losses = []

    def drop_executor_data_periodically():
        last_loss = context.dagScheduler().numTotalJobs()
        while not stop_event.wait(0.01):
            n_jobs = context.dagScheduler().numTotalJobs()
            if n_jobs >= last_loss + jobs_between_losses:
                context.env().mapOutputTracker().removeOutputsOnExecutor(
                    context.env().executorId()
                )
                for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
                    context.env().blockManager().removeRdd(rdd_id)
                losses.append(last_loss := n_jobs)

    fault_injector = threading.Thread(target=drop_executor_data_periodically)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
    assert losses


@pytest.mark.parametrize(
    "name",
    [
        "daily_run",
        "bulk_index_sink",
        "network_association_rules",
        "multi_tag_rules",
        "linked_address_groups",
        "verdict_risk_spread",
        "stream_address_sessions",
    ],
)
def test_query_recovers_from_lost_shuffle_output_and_cached_blocks(
    spark, awkward_dir, name
):
    query = named_queries()[name]
    with losing_executor_data(spark):
        assert_matches_sql(
            query(spark, awkward_dir), awkward_dir, get_reference_sql(query)
        )
