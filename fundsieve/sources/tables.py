"""Table lookup by name."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from fundsieve.schemas import LOAD_TIMESTAMP, SOURCES


class Tables(Protocol):
    """Protocol for looking up DataFrames by name, implemented by source tables, warehouses, builds and dicts."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class SourceTables:
    """The source tables, stored as `<folder>/<name>.parquet` and read with their declared schemas.

    Set `loaded_through` to read them as of the end of that day, filtering out rows loaded later.
    """

    spark: SparkSession
    folder: str
    loaded_through: date | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        source = SOURCES[name]
        df = self.spark.read.schema(source.schema).parquet(self.path(name))
        if self.loaded_through is None or LOAD_TIMESTAMP not in source.columns:
            return df
        return df.filter(loaded_by_sql(self.loaded_through))


def loaded_by_sql(cutoff_date: date) -> str:
    """Return a SQL predicate matching rows loaded on or before `cutoff_date`."""
    return (
        f"{LOAD_TIMESTAMP} < TIMESTAMP_NTZ '{cutoff_date + timedelta(days=1)} 00:00:00'"
    )
