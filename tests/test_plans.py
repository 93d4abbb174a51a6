"""Tests for the physical plan properties that performance on large tables depends on."""

import re

import pytest

from playtally.catalog import QUERIES
from playtally.models.graph import build_models
from playtally.models.staging import stage_loaded_events
from playtally.operators.dedup import dedup_first
from playtally.operators.merge import find_rows_to_insert
from playtally.plans.marts import build_marts
from playtally.plans.sandbox import Sandbox
from playtally.sources.key_index import stored_keys
from playtally.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    day,
    make_event,
    get_physical_plan,
    make_staged_df,
)

SLOW_OPERATOR_PATTERN = "CartesianProduct|NestedLoopJoin|EvalPython|InPandas"


@pytest.fixture(scope="module")
def table(spark, odd_dir):
    return Sandbox(spark, odd_dir).copy_event_table()


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", line))
        for line in re.findall("ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize(
    ("model", "scans", "shuffles"),
    [
        ("stage_events", 1, 0),
        ("session_facts", 1, 1),
        ("experiment_assignments", 1, 2),
        ("daily_active_users", 1, 3),
        ("cohort_retention", 1, 5),
        ("level_funnel", 1, 2),
        ("ab_test_results", 2, 5),
        ("user_dimension", 2, 4),
    ],
)
def test_models_stay_within_scan_and_shuffle_limits(table, model, scans, shuffles):
    plan = get_physical_plan(build_models(table.read())[model])
    assert count_plan_nodes(plan, "Scan") == scans
    assert count_plan_nodes(plan, "Exchange") <= shuffles
    assert not re.search(SLOW_OPERATOR_PATTERN, plan)


def test_single_event_type_mart_prunes_partitions_and_columns(table):
    plan = get_physical_plan(build_models(table.read())["level_funnel"])
    assert re.search("PartitionFilters: .*level_complete", plan)
    assert [len(columns) for columns in get_scanned_columns(plan)] == [8]


def test_date_filter_on_staging_view_prunes_partitions(spark, table, tmp_path):
    models = build_marts(table, Warehouse(spark, "planned", str(tmp_path)))
    date_filter = f"event_date = DATE '{day(1)}'"
    filtered_df = models["stage_events"].where(date_filter)
    assert re.search(f"PartitionFilters: .*{day(1)}", get_physical_plan(filtered_df))
    assert_same_rows(filtered_df, stage_loaded_events(table.read()).where(date_filter))


def test_read_partitions_uses_only_partition_filters(table):
    plan = get_physical_plan(
        table.read_partitions([(day(0), "ad_watched"), (None, "ad_watched")])
    )
    assert "PartitionFilters" in plan and count_plan_nodes(plan, "Filter") == 0


def test_load_does_not_shuffle_or_sort_stored_ids(spark, table, settings):
    with stored_keys(table, "event_id") as (ids_df, row_count):
        settings({"spark.sql.shuffle.partitions": "20"})
        plan = get_physical_plan(
            find_rows_to_insert(
                make_staged_df(spark, [make_event()]), ids_df, "event_id"
            )
        )
    tree_lines = plan.partition("\n\n")[0].splitlines()
    join_index = next(
        i for i, line in enumerate(tree_lines) if "ShuffledHashJoin LeftSemi" in line
    )
    scan_index = next(i for i, line in enumerate(tree_lines) if "Scan parquet" in line)
    assert join_index < scan_index and not re.search(
        "Exchange|Sort", "".join(tree_lines[join_index:scan_index])
    )
    assert "Bucketed: true" in plan and row_count == table.read().count()


def test_load_scans_only_id_column_of_stored_events(spark, table):
    plan = get_physical_plan(
        find_rows_to_insert(
            make_staged_df(spark, [make_event()]), table.read(), "event_id"
        )
    )
    assert get_scanned_columns(plan) == [{"event_id"}]


def test_dedup_first_and_top_n_apply_window_limit_before_shuffle(spark, table, odd_dir):
    deduped_df = dedup_first(table.read(), ["event_id"], ["ingestion_timestamp"])
    for df in (deduped_df, QUERIES["top_spenders"](spark, odd_dir)):
        assert re.search(r"row_number\(\), \d+, Partial", get_physical_plan(df))
