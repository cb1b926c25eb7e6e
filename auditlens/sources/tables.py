"""Lazy access to the repository tables, each read with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, StructType

from auditlens.sources.schemas import FIXED_SIZE_TABLES, SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it as another type."""


# Stored types that read losslessly as a wider declared type.
_WIDENINGS = {(IntegerType(), LongType())}


def _check_schema(name: str, stored: StructType, declared: StructType) -> None:
    stored_types = {f.name.lower(): f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        got: DataType | None = stored_types.get(f.name.lower())
        if got is None:
            problems.append(f"missing column {f.name}")
        elif got != f.dataType and (got, f.dataType) not in _WIDENINGS:
            problems.append(f"{f.name} is {got.simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table from ``location`` with its declared schema.

    The stored schema is checked first (only the file footers are read), so a
    missing or mistyped column fails the job instead of turning into nulls.
    """
    path = f"{location.rstrip('/')}/{name}.parquet"
    declared = SCHEMAS[name]
    _check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """The repository tables of one extract, read on first use.

    Attribute access (``tables.historical_events``) returns the DataFrame;
    small fixed tables come back marked for broadcast.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._cache: dict[str, DataFrame] = {}
        self._log_bounds: tuple | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            df = read_table(self.spark, self.location, name)
            self._cache[name] = F.broadcast(df) if name in FIXED_SIZE_TABLES else df
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy whose ``name`` table is ``df`` (for example, a log landed in batches)."""
        other = Tables(self.spark, self.location)
        other._cache = dict(self._cache)
        other._cache[name] = df
        return other

    def register(self) -> None:
        """Expose every table as a temporary view under its own name."""
        for name in TABLE_NAMES:
            self.table(name).createOrReplaceTempView(name)

    def log_bounds(self):
        """Earliest and latest ``created_at`` of this object's log, read once."""
        if self._log_bounds is None:
            self._log_bounds = tuple(self.historical_events.agg(F.min("created_at"), F.max("created_at")).first())
        return self._log_bounds


def load_report(tables: Tables) -> DataFrame:
    """One row per table: rows read, distinct and null values of its first column."""
    parts = []
    for name in TABLE_NAMES:
        df = tables.table(name)
        first = SCHEMAS[name].fields[0].name
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_distinct(first).alias("distinct_ids"),
                F.count_if(F.col(first).isNull()).alias("null_ids"),
            ).select(F.lit(name).alias("table_name"), "rows_read", "distinct_ids", "null_ids")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
