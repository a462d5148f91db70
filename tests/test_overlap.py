"""Tests for running pipeline steps concurrently."""

import time
from threading import Barrier

import pytest

from quaytally.overlap import meanwhile
from quaytally.plans import reports


def test_step_failure_is_raised_after_other_steps_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError), meanwhile(spark) as submit:
        submit(lambda: 1 / 0)
        submit(lambda: completed.append(time.sleep(0.2)))
    assert len(completed) == 1


def test_stores_are_updated_concurrently_before_report_runs(
    spark, output_dir, monkeypatch
):
    concurrent_steps = [
        "crawl_listing_to_ledger",
        "current_documents",
        "current_containers",
    ]
    barrier = Barrier(len(concurrent_steps), timeout=30)
    completed = []

    def make_stub(name):
        def run_step(*args, **kwargs):
            if name in concurrent_steps:
                barrier.wait()
            time.sleep(2 * (name == "current_documents"))
            completed.append(name)

        return run_step

    all_steps = [
        *concurrent_steps,
        "replay_ledger_calls",
        "land_terminal_exports",
        "report_current_stores",
    ]
    for name in all_steps:
        monkeypatch.setattr(reports, name, make_stub(name))
    reports.reconcile_current_stores(spark, "unused", output_dir)
    assert (
        sorted(completed) == sorted(all_steps)
        and completed[-1] == "report_current_stores"
    )
    assert [name for name in completed if name not in concurrent_steps[1:]] == [
        all_steps[0],
        *all_steps[3:],
    ]
