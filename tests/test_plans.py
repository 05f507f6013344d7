"""Plans: filters and columns reach the scan, no Python in default plans."""

import pytest

from tavola.operators import enrich, marts, quality, silver
from tavola.plans import jobs
from tavola.sources.inputs import Inputs
from tests.conftest import data_dir
from tests.plans import plan_text

SRC = data_dir("sf0.01")


@pytest.mark.parametrize(
    "job",
    [jobs.orders_silver, jobs.orders_enriched, jobs.revenue_by_restaurant, jobs.reviews_with_sentiment, jobs.item_pairs_together],
)
def test_no_python_udfs(spark, job):
    plan = plan_text(job(spark, SRC))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_metadata_report_reads_no_payloads(spark):
    plan = plan_text(jobs.partition_offset_summary(spark, SRC))
    scans = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert scans and all("value" not in s for s in scans)


def test_review_mart_prunes_columns(spark):
    plan = plan_text(jobs.rating_by_restaurant(spark, SRC))
    scans = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert scans and all("review_text" not in s for s in scans)


def _topic(spark):
    return Inputs(spark, SRC).order_topic()


@pytest.mark.parametrize(
    "build",
    [
        lambda spark: jobs.orders_silver(spark, SRC),
        lambda spark: jobs.orders_parsed(spark, SRC),
        lambda spark: quality.rejected_messages(_topic(spark)),
        lambda spark: jobs.invalid_order_timestamps(spark, SRC),
        lambda spark: jobs.duplicate_deliveries(spark, SRC),
        lambda spark: jobs.order_total_mismatch(spark, SRC),
        lambda spark: jobs.basket_size_distribution(spark, SRC),
        lambda spark: jobs.ingest_volume_by_hour(spark, SRC),
        lambda spark: jobs.late_arrivals(spark, SRC),
        lambda spark: marts.revenue_by_restaurant(
            enrich.enrich_lines(
                silver.silver_lines(_topic(spark)),
                Inputs(spark, SRC).customers(),
                Inputs(spark, SRC).restaurants(),
                Inputs(spark, SRC).menu_items(),
            )
        ),
    ],
)
def test_each_payload_is_parsed_once(spark, build):
    assert plan_text(build(spark)).count("from_json(StructField(order,") == 1
