"""Tests that staged writes and merges never lose or duplicate rows when a job is interrupted."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from playtally.operators.merge import upsert
from playtally.sources import totals
from playtally.sources.table import RowCountMismatchError, Table, IncompleteCommitError
from tests.helpers import list_data_files, make_df, collect_tuples

COLUMNS = {"key": "string", "value": "bigint", "part": "string"}
EXISTING_ROWS = [("a", 1, "x"), ("b", 2, "y"), ("c", 3, None)]
NEW_ROWS = [("d", 4, "x"), ("e", 5, "z/%=:")]


def rows(spark, values):
    return make_df(spark, [dict(zip(COLUMNS, row)) for row in values], COLUMNS)


def read_table_rows(table):
    return collect_tuples(table.read(), *COLUMNS)


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, f"{tmp_path}/table", COLUMNS, ["part"])
    seeded_table.stage(rows(spark, EXISTING_ROWS)).log(
        "first", [{"rows": 3}]
    ).replace_table()
    return seeded_table


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = Table(spark, f"{tmp_path}/absent", COLUMNS, ["part"])
    assert missing_table.read().dtypes == list(COLUMNS.items())
    assert (
        missing_table.read().count(),
        missing_table.files().count(),
        missing_table.log_names(),
    ) == (0, 0, [])


def test_staged_rows_are_not_visible_until_committed(spark, table):
    change = table.stage(rows(spark, NEW_ROWS))
    with pytest.raises(RowCountMismatchError):
        change.expect_rows(3)
    assert read_table_rows(table) == EXISTING_ROWS


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = (
        rows(spark, NEW_ROWS)
        .repartition(2)
        .withColumn("value", raise_error("key").cast("long"))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.overwrite(failing_df)
    assert read_table_rows(table) == EXISTING_ROWS


def test_interruption_before_commit_is_recorded_leaves_table_unchanged(
    spark, table, stopping
):
    with stopping(1):
        table.stage(rows(spark, NEW_ROWS)).log("second", []).append()
    assert (read_table_rows(table), table.log_names()) == (EXISTING_ROWS, ["first"])


@pytest.mark.parametrize("nth_move", [2, 3, 4, 5])
@pytest.mark.parametrize(
    ("publish", "expected", "log"),
    [
        ("append", EXISTING_ROWS + NEW_ROWS, ["first", "second"]),
        ("replace_partitions", EXISTING_ROWS[1:] + NEW_ROWS, ["first", "second"]),
        ("replace_table", NEW_ROWS, ["second"]),
    ],
)
def test_incomplete_commit_blocks_reads_until_recovered(
    spark, table, stopping, publish, expected, log, nth_move
):
    change = table.stage(rows(spark, NEW_ROWS)).log("second", [])
    with stopping(nth_move):
        getattr(change, publish)()
    with pytest.raises(IncompleteCommitError):
        table.read()
    with stopping(1, into="done.json"):
        table.recover()
    table.recover()
    assert (read_table_rows(table), table.log_names()) == (expected, log)


def test_replaced_files_are_retained(spark, table, tmp_path):
    original_file_names = {file.name for file in list_data_files(tmp_path)}
    table.stage(rows(spark, NEW_ROWS)).replace_partitions(also=[(None,)])
    assert read_table_rows(table) == [EXISTING_ROWS[1], *NEW_ROWS]
    assert original_file_names < {file.name for file in list_data_files(tmp_path)}


def test_upsert_moves_rows_between_partitions_and_skips_unaffected_partitions(
    spark, table
):
    unaffected_files = list_data_files(f"{table.path}/part=y")
    changes = [("a", 10, "z/%=:"), ("d", 4, None)]
    for _ in range(2):
        upsert(table, rows(spark, changes), ["key"])
        assert read_table_rows(table) == [changes[0], *EXISTING_ROWS[1:], changes[1]]
    assert list_data_files(f"{table.path}/part=y") == unaffected_files


def test_small_file_compaction_preserves_totals(spark, tmp_path, stopping, monkeypatch):
    monkeypatch.setattr(totals, "BATCHES_PER_FOLD", 4)
    table = totals.AggregateTable(
        spark, f"{tmp_path}/totals", COLUMNS, {"value": F.sum, "part": F.min}
    )
    table.add(
        rows(spark, [*EXISTING_ROWS, *((f"key {n}", n, "x") for n in range(5000))])
    )
    large_files = list_data_files(table.path)
    for _ in range(2):
        table.add(rows(spark, [("a", 10, "w"), ("b", 20, "z")]))
    with stopping(2, into="/old/"):
        table.add(rows(spark, [("a", 100, "x")]))

    assert totals.last_batch(table) == 4
    assert read_table_rows(table)[:3] == [
        ("a", 121, "w"),
        ("b", 42, "y"),
        EXISTING_ROWS[2],
    ]
    assert len(set(list_data_files(table.path)) - set(large_files)) == 1
    assert set(large_files) < set(list_data_files(table.path))


def test_recovery_completes_interrupted_parallel_moves(spark, table, stopping):
    new_rows = sorted((f"k{n}", n, f"p{n}") for n in range(100))
    table.stage(rows(spark, new_rows)).append()
    with stopping(50, into="/old/"):
        table.stage(rows(spark, new_rows)).replace_partitions()
    table.recover()
    assert read_table_rows(table) == EXISTING_ROWS + new_rows
