"""Product analytics for mobile-game event streams, as Spark jobs over Parquet."""

__version__ = "0.1.0"
