"""Plan shape: native expressions only, pushed-down file selection, pruned
partitions, and no single-task window over the release rows."""

from __future__ import annotations

import pytest

from stormkeep.plans import jobs
from stormkeep.plans.layouts import Layouts, write_by_year
from stormkeep.plans.current import CurrentData

from .conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "count_details", "casualties_by_year", "events_by_year_state_type", "damage_by_year",
    "parse_fatality_times", "decode_damage", "event_type_departures", "fatalities_with_events",
    "check_details_constraints", "extract_links", "refresh_plan",
])
def test_no_python_evaluation(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_current_files_are_pushed_into_the_scan(spark):
    text = plan_text(jobs.casualties_by_year(spark, data_dir("sf0.001")))
    assert "PushedFilters: [In(source_file" in text


def test_counting_reads_no_curated_text(spark):
    df = jobs.casualties_by_year(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "SortAggregate" not in text  # fixed-width values keep the validation hash-based


@pytest.mark.parametrize("name", ["events_by_state", "curate_details", "loaded_details"])
def test_validation_neither_sorts_nor_moves_single_rows(spark, name):
    """Rows whose key does not repeat meet only the broadcast list of those that do."""
    cd = CurrentData(spark, data_dir("sf0.001"))
    single = plan_text(cd.release_rows("details").single_rows())
    assert "BroadcastHashJoin" in single and "Exchange hashpartitioning" not in single and "Aggregate" not in single
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    if "SortAggregate" in text:  # where text is carried, only copies of repeated keys are sorted
        assert "LeftSemi" in text[text.index("SortAggregate"):]
    assert "SortMergeJoin" not in text and "LeftAnti" in text


def test_year_filter_prunes_partitions(spark, scratch):
    layouts = Layouts(spark, scratch)
    write_by_year(CurrentData(spark, data_dir("sf0.001")).curated_details(), layouts.path("details", "by_year"))
    text = plan_text(layouts.read("details", "by_year").where("year = 2000"))
    assert "PartitionFilters: [isnotnull(year" in text and "(year" in text


def test_no_unpartitioned_window_over_rows(spark):
    text = plan_text(jobs.number_details(spark, data_dir("sf0.001")))
    assert "Window [row_number()" not in text
