"""JDBC access to a relational database. The driver JAR must be on Spark's classpath."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.rows import filter_by_tables, row_key, union_by_name
from wakeline.tables import ALL_TABLES, TableSpec

_FETCH_SIZE = "10000"
_PREFIX_DIGITS = 4


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` holds credentials; ``connections`` is a per-table limit."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(
        self, spark: SparkSession, tables: Sequence[TableSpec] = ALL_TABLES
    ) -> DataFrame:
        """Read each table in parallel by primary key range and union the results.

        Each range is a separate query, so the result is not a consistent snapshot.
        """
        options = {
            "fetchsize": _FETCH_SIZE,
            "preferTimestampNTZ": "true",
            **self.properties,
        }

        def read_table(table: TableSpec) -> DataFrame:
            predicates = build_partition_predicates(table.keys[0], self.connections)
            df = spark.read.jdbc(
                self.url, table.name, predicates=predicates, properties=options
            )
            typed_cols = [
                F.col(name).cast(dtype.value) for name, dtype in table.columns.items()
            ]
            return df.select(F.lit(table.name).alias("src_table"), *typed_cols)

        return union_by_name(map(read_table, tables)).selectExpr(
            "*", f"{row_key(tables)} AS row_key"
        )

    def insert(self, df: DataFrame, tables: Sequence[TableSpec] = ALL_TABLES) -> None:
        """Bulk-load materialized multi-table rows, parent tables first to satisfy foreign keys."""
        options = {"batchsize": _FETCH_SIZE, "numPartitions": str(self.connections)}
        for table in tables:
            writer = filter_by_tables(df, [table]).select(*table.columns).write
            writer.jdbc(self.url, table.name, "append", {**options, **self.properties})


def build_partition_predicates(column: str, num_partitions: int) -> list[str]:
    """Build disjoint range predicates that cover all strings and distribute hex IDs evenly."""
    num_prefixes = 16**_PREFIX_DIGITS
    if not 1 <= num_partitions <= num_prefixes:
        raise ValueError(f"the number of key ranges must be from 1 to {num_prefixes}")
    bounds = [
        f"'{num_prefixes * i // num_partitions:0{_PREFIX_DIGITS}x}'"
        for i in range(1, num_partitions)
    ]
    if not bounds:
        return ["1 = 1"]
    inner_ranges = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    return [f"{column} < {bounds[0]}", *inner_ranges, f"{column} >= {bounds[-1]}"]
