"""Daily pipeline: check landing volume, load the data, rebuild the models and run data tests."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playtally.plans.ingest import DAILY, load, load_history
from playtally.plans.marts import build_marts
from playtally.quality.suite import run_suite, summarize_suite
from playtally.quality.volume import ALERT, folder_volume_drops, landing_folder_sizes
from playtally.runtime import run_concurrently
from playtally.sources.landing import folder_sizes
from playtally.sources.table import Table
from playtally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyReport:
    """Summary of a daily run. `rows_added` includes earlier attempts for the same date."""

    run_date: date
    files_found: int
    total_bytes: int
    volume_status: str
    rows_added: int
    table_rows: int
    dau: int
    tests_run: int
    tests_failed: int


def _sum_for_day(
    df: DataFrame, date_col: str, target_date: date, value_col: str
) -> int:
    return df.filter(col(date_col) == target_date).agg(F.sum(value_col)).first()[0] or 0


def run_daily_pipeline(
    run_date: date,
    landing_root: str,
    table: Table,
    warehouse: Warehouse,
    currencies: DataFrame,
    inventory: DataFrame | None = None,
) -> DailyReport | None:
    """Run the pipeline for one date, or return None without changes if no files have landed.

    `inventory` is the object store inventory, with keys prefixed by the last path segment of
    `landing_root`. If omitted, the folders are listed directly. Volume drops and failed data tests
    do not abort the run. Every step is idempotent, so a failed date can simply be rerun.
    """
    spark = table.spark
    if inventory is None:
        sizes = folder_sizes(
            spark, landing_root, [run_date - timedelta(days=1), run_date]
        )
    else:
        sizes = landing_folder_sizes(
            inventory, prefix=landing_root.rstrip("/").rpartition("/")[2]
        )
    landing_stats = (
        folder_volume_drops(sizes).filter(col("landing_date") == run_date).first()
    )
    if landing_stats is None:
        log.warning("Nothing has landed for %s yet.", run_date)
        return None
    if landing_stats.status == ALERT:
        log.warning(
            "Volume on %s fell by %.1f%%.", run_date, 100 * landing_stats.drop_ratio
        )

    load(table, landing_root, DAILY, run_date)
    models = build_marts(table, warehouse)
    test_results, rows_added, table_rows, dau = run_concurrently(
        spark,
        lambda: warehouse.publish_table("test_results", run_suite(models, currencies)),
        lambda: _sum_for_day(
            load_history(table), "landing_date", run_date, "rows_added"
        ),
        lambda: table.read().count(),
        lambda: _sum_for_day(models["daily_active_users"], "date", run_date, "dau"),
    )
    test_summary = summarize_suite(test_results)
    return DailyReport(
        run_date=run_date,
        files_found=landing_stats.file_count,
        total_bytes=landing_stats.total_bytes,
        volume_status=landing_stats.status,
        rows_added=rows_added,
        table_rows=table_rows,
        dau=dau,
        tests_run=test_summary.tests_run,
        tests_failed=test_summary.tests_failed,
    )
