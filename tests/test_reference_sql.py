"""Every query that has reference SQL gives the same rows as DuckDB on the same tables."""

import pytest

from marquee.plans import batches, model, pages, refresh, reports, serving, viewing, warehouse
from marquee.plans import sql as reference_sql
from marquee.streaming import hourly
from tests.compare import assert_same, duck

MODULES = [reports, warehouse, model, refresh, batches, pages, serving, viewing, hourly]


def _job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_sql(spark, data_dir, name, folder):
    source = f"{data_dir}/{folder}"
    assert_same(_job(name)(spark, source), duck(source, reference_sql.statement(name)))
