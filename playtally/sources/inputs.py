"""Input tables in a data directory, each stored as `NAME.parquet` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from playtally.schema import EVENT_COLUMNS, RAW_COLUMNS, to_ddl

INPUT_COLUMNS = {
    "game_events": EVENT_COLUMNS,
    "landing_events": {**RAW_COLUMNS, "landing_date": "date"},
    "landing_objects": {
        "object_key": "string",
        "size_bytes": "bigint",
        "last_modified": "timestamp",
    },
    "product_catalog": {
        "product_id": "string",
        "product_name": "string",
        "product_category": "string",
        "list_price_usd": "double",
    },
    "country_currencies": {
        "country_code": "string",
        "currency_code": "string",
        "fx_rate": "double",
    },
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(INPUT_COLUMNS[name])).parquet(
        input_path(data_dir, name)
    )
