"""Registration of tables, views and functions in the Spark SQL session catalog."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.datasets import read_table


def register_temp_view(name: str, df: DataFrame) -> DataFrame:
    """Register `df` as the temp view `name` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


@dataclass(frozen=True)
class View:
    """A view computed by `build` from the tables or views listed in `needs`."""

    needs: tuple[str, ...]
    build: Callable[..., DataFrame]

    def create(self, spark: SparkSession, name: str) -> None:
        register_temp_view(name, self.build(*map(spark.table, self.needs)))


@dataclass(frozen=True)
class SqlFunction:
    """A scalar or table-valued SQL function whose `definition` starts at the parameter list.

    Spark inlines the body into the calling query, so a per-row call is planned as a join rather than run as a loop.
    """

    needs: tuple[str, ...]
    definition: str

    def create(self, spark: SparkSession, name: str) -> None:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{self.definition}")


def register_catalog_entries(
    spark: SparkSession,
    data_dir: str,
    catalog: Mapping[str, View | SqlFunction],
    *names: str,
) -> None:
    """Register the named entries (default: all) in dependency order. Names not in `catalog` are input tables."""
    registered: set[str] = set()

    def register_entry(name: str) -> None:
        if name in registered:
            return
        registered.add(name)
        if name in catalog:
            for dependency in catalog[name].needs:
                register_entry(dependency)
            catalog[name].create(spark, name)
        else:
            read_table(spark, data_dir, name).createOrReplaceTempView(name)

    for name in names or catalog:
        register_entry(name)
