"""Readers for the source tables.

Every table lives in a folder as ``<location>/<table>.<format>`` (a file or a folder of
part files). Readers attach the declared schema, so Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources import schemas


def table_path(location: str, table: str, fmt: str = "parquet") -> str:
    return f"{location.rstrip('/')}/{table}.{fmt}"


def read_table(spark: SparkSession, location: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Reads one table with its declared schema (any other table with its own schema)."""
    reader = spark.read.format(fmt)
    schema = schemas.SOURCE_TABLES.get(table)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(table_path(location, table, fmt))


def read_source(spark: SparkSession, table: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Full extract of an operational table with its fixed column list.

    ``users`` leaves out ``updated_at``; tables without a fixed list keep all columns.
    """
    df = read_table(spark, location, table, fmt)
    columns = schemas.EXTRACT_COLUMNS.get(table)
    return df.select(*columns) if columns else df


class Tables:
    """Lazy access to the tables of one folder; each table is read once per instance."""

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet"):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_table(self.spark, self.location, table, self.fmt)
        return self._cache[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        return self[table]


# Primary key of each operational table, used to split a database extract into ranges.
SOURCE_KEYS = {"users": "user_id", "movies": "movie_id", "watched_movies": "watched_id",
               "ratings": "rating_id"}


def read_source_jdbc(spark: SparkSession, table: str, url: str, properties: dict[str, str],
                     num_partitions: int) -> DataFrame:
    """Full extract of an operational table straight from its database.

    The key range comes from one aggregate pushed to the database; the extract is then
    read in ``num_partitions`` key ranges in parallel, projected to the fixed column list
    and cast to the declared types. (Not exercised by the test suite, which starts no
    database.)
    """
    key = SOURCE_KEYS[table]
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) AS b",
                             properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, table, properties=properties)
    else:
        df = spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]),
                             upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                             properties=properties)
    declared = {f.name: f.dataType for f in schemas.SOURCE_TABLES[table].fields}
    return df.select(*[df[c].cast(declared[c]).alias(c) for c in schemas.EXTRACT_COLUMNS[table]])
