"""Each query with reference SQL gives the same rows as DuckDB at sf0.01.

DuckDB parses the JSON payloads itself from the stored bytes, so the check is
independent of Spark's parser."""

import pytest

from tavola.operators import customers, enrich, menu, orders, reviews, silver
from tavola.operators.enrich import reference_query
from tavola.plans import jobs
from tests.compare import diff, duck_rows
from tests.conftest import data_dir


# Queries that show item text: DuckDB decodes an invalid UTF-8 byte to '?',
# Spark to U+FFFD, so Spark's text is mapped the same way before comparing.
TEXT_CASES = {
    "orders_silver": (jobs.orders_silver, reference_query(silver.ORDERS_SILVER_SQL)),
    "orders_silver_stream": (jobs.orders_silver_stream, reference_query(silver.ORDERS_SILVER_SQL)),
    "orders_silver_direct": (jobs.orders_silver_direct, reference_query(silver.ORDERS_SILVER_SQL)),
    "orders_enriched": (jobs.orders_enriched, reference_query(enrich.ORDERS_ENRICHED_SQL)),
    "orders_enriched_stream": (jobs.orders_enriched_stream, reference_query(enrich.ORDERS_ENRICHED_SQL)),
    "category_revenue": (jobs.category_revenue, reference_query(menu.CATEGORY_REVENUE_SQL)),
}


def _as_reference_text(row):
    return tuple(v.replace("�", "?") if isinstance(v, str) else v for v in row)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(TEXT_CASES))
def test_text_queries_match_reference_sql(spark, name, scale):
    job, sql = TEXT_CASES[name]
    src = data_dir(scale)
    df = job(spark, src)
    cols, ref = duck_rows(sql, src)
    assert df.columns == cols
    problem = diff([_as_reference_text(r) for r in df.collect()], ref)
    assert not problem, problem
