"""An isolated workspace for running jobs against a data directory without modifying it."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from playtally.functions.dates import utc_date
from playtally.operators.calendar import latest_day
from playtally.plans.quarantine import quarantine_table
from playtally.runtime import run_concurrently, new_work_path
from playtally.schema import EVENT_COLUMNS
from playtally.sources.inputs import read_input
from playtally.sources.landing import publish_dates
from playtally.sources.table import Table, event_table
from playtally.sources.warehouse import Warehouse

# Output columns for queries that list loaded events.
EVENT_SUMMARY = (
    "event_id",
    "event_type",
    "event_timestamp",
    "ingestion_timestamp",
    "event_date",
    "session_id",
    "user_id",
    "country_code",
    "app_version",
)


class Sandbox:
    """A landing area, event table, quarantine table and warehouse in a new working directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = new_work_path(spark, "sandbox")
        self.namespace = f"sandbox_{uuid.uuid4().hex[:12]}"
        self.landing_root = f"{self.folder}/events"
        self.table = event_table(spark, f"{self.folder}/game_events")
        self.quarantine = quarantine_table(spark, f"{self.folder}/quarantine")

    def input(self, table_name: str) -> DataFrame:
        """Read an input table from the data directory."""
        return read_input(self.spark, self.data_dir, table_name)

    def last_landing_date(self) -> date:
        """Return the latest landing date, or today if there is no landing data."""
        return latest_day(self.input("landing_events"), "landing_date")

    def land(self, landing_date: date | None = None) -> None:
        """Publish raw events to the landing area for one date, or for all dates by default."""
        publish_dates(self.input("landing_events"), self.landing_root, landing_date)

    def copy_event_table(self) -> Table:
        """Initialize the sandbox event table with a copy of the input event table."""
        self.table.stage(self.input("game_events")).replace_table()
        return self.table

    def prepare_last_day(self) -> date:
        """Copy the event table, publish the latest landing partition, and return its date."""

        def publish_latest_partition() -> date:
            landing_date = self.last_landing_date()
            self.land(landing_date)
            return landing_date

        run_date, _ = run_concurrently(
            self.spark, publish_latest_partition, self.copy_event_table
        )
        return run_date

    def before_last_arrivals(self) -> tuple[Table, DataFrame]:
        """Return an event table without the latest ingestion date, and the held-out events.

        Events with a null `event_timestamp` are excluded from both.
        """
        events = self.input("game_events").filter(isnotnull("event_timestamp"))
        ingestion_date = utc_date("ingestion_timestamp")
        is_latest_date = ingestion_date.eqNullSafe(latest_day(events, ingestion_date))
        table = Table(self.spark, f"{self.folder}/earlier_events", EVENT_COLUMNS)
        table.stage(events.filter(~is_latest_date)).replace_table()
        return table, events.filter(is_latest_date)

    def warehouse(self) -> Warehouse:
        """Return a warehouse whose namespace is unique to this run."""
        return Warehouse(self.spark, self.namespace, f"{self.folder}/warehouse")
