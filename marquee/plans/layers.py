"""The warehouse layers built lazily from a folder of operational tables."""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import marts as M
from marquee.operators import staging as S
from marquee.operators.raw import raw_table
from marquee.sources.tables import Tables, read_source

OPERATIONAL = ["users", "movies", "watched_movies", "ratings"]


class Warehouse:
    """Source, raw, staging and mart DataFrames of one folder, planned but not run."""

    def __init__(self, spark: SparkSession, source_dir: str,
                 as_of: _dt.datetime = M.DEFAULT_AS_OF, sources: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.tables = Tables(spark, source_dir)
        self.as_of = as_of
        self._sources = sources or {}

    def source(self, table: str) -> DataFrame:
        if table in self._sources:
            return self._sources[table]
        return read_source(self.spark, table, self.source_dir)

    @cached_property
    def raw(self) -> dict[str, DataFrame]:
        return {t: raw_table(self.source(t), t) for t in OPERATIONAL}

    @cached_property
    def staged(self) -> dict[str, DataFrame]:
        return {view: build(self.raw[t]) for t, (view, build) in S.STAGING.items()}

    @cached_property
    def marts(self) -> dict[str, DataFrame]:
        return M.build_all(self.staged, self.as_of)

    def stage(self, name: str) -> DataFrame:
        return self.staged[name]
