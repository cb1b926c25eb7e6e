"""Reading the repository tables straight from the server's metadata database.

The audit log is read in parallel slices of its id range; the other tables are
small enough for one connection each. The declared schemas are applied so the
rest of the model sees the same types as from the Parquet extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.sources.schemas import SCHEMAS, TABLE_NAMES


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """Read one repository table over JDBC with its declared column types.

    ``historical_events`` is split by ``id`` into ``num_partitions`` range
    reads, bounded by the table's own min and max id.
    """
    def reader(**options: str):
        # A reader keeps its options, and a query can't stand beside a table name.
        return spark.read.format("jdbc").option("url", url).options(**(properties or {})).options(**options)

    split: dict[str, str] = {}
    if name == "historical_events":
        low, high = reader(query="SELECT MIN(id) AS lo, MAX(id) AS hi FROM historical_events").load().first()
        if low is not None:
            split = {"partitionColumn": "id", "lowerBound": str(int(low)), "upperBound": str(int(high) + 1),
                     "numPartitions": str(num_partitions)}
    df = reader(dbtable=name, **split).load()
    declared = SCHEMAS[name]
    lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in declared.fields if f.name.lower() not in lower]
    if missing:
        raise ValueError(f"{name}: missing columns {missing}")
    return df.select(*[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in declared.fields])


def load_sources_jdbc(
    spark: SparkSession, url: str, properties: dict[str, str] | None = None, num_partitions: int = 64
) -> dict[str, DataFrame]:
    """All repository tables read over one JDBC URL."""
    return {name: read_table_jdbc(spark, url, name, properties, num_partitions) for name in TABLE_NAMES}
