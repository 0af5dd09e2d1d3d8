"""Physical plan shape: top-k without a full sort, no Python in cleaning, pushdown, no HTML in shuffles."""

import datetime as dt
import re

import pytest

from flatscope import jobs
from flatscope.operators import cards
from flatscope.plans import portal_runs
from flatscope.sources.tables import load_portals, read_distinct_fetches, read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_take_ordered(spark, data_root):
    root = f"{data_root}/sf0.001"
    for job in (jobs.top_largest, jobs.top_smallest, jobs.preview_listings):
        plan = _plan(job(spark, root))
        assert "TakeOrderedAndProject" in plan
        assert "rangepartitioning" not in plan.lower()


def test_cleaning_stays_in_the_jvm_and_filters_reach_the_scan(spark, data_root):
    root = f"{data_root}/sf0.001"
    plan = _plan(jobs.clean_olx_areas(spark, root))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "EqualTo(source,olx)" in plan
    assert "ReadSchema: struct<card_id:bigint,source:string,area_text:string>" in plan


def test_reports_read_only_their_columns(spark, data_root):
    plan = _plan(jobs.avg_price_per_m2(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<location:string,price_per_m2:double>" in plan


@pytest.fixture(params=["10MB", "-1"])
def broadcast_limit(spark, request):
    """Spark's own broadcasts as usual and switched off, as for tables that have outgrown them."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def _shuffled(df):
    """The columns of every shuffle."""
    formatted = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(formatted)
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", text)


@pytest.mark.parametrize("source", ["olx", "ot"])
@pytest.mark.parametrize("run_date", [None, dt.date(2026, 5, 21)])
def test_portal_job_shuffles_no_html(spark, data_root, broadcast_limit, source, run_date):
    root = f"{data_root}/sf0.01"
    found, parsed = portal_runs.portal_cards(read_distinct_fetches(spark, root), read_table(spark, root, "crawl_runs"),
                                             load_portals(spark, root), source, run_date)
    try:
        assert _shuffled(found) and not [c for c in _shuffled(found) if "html#" in c]
        assert not [c for c in _shuffled(parsed) if "html#" in c]
    finally:
        parsed.unpersist()


def test_no_page_job_shuffles_pages(spark, data_root, broadcast_limit):
    for job in (jobs.explode_cards, jobs.extract_links, jobs.scan_result_pages, jobs.plan_counted_pages, jobs.empty_page_detection):
        plan = job(spark, f"{data_root}/sf0.01")
        assert "RoundRobin" not in _plan(plan)
        assert not [c for c in _shuffled(plan) if "html#" in c]


def test_columns_of_shuffles_are_seen(spark, data_root):
    pages = read_table(spark, f"{data_root}/sf0.001", "result_pages")
    assert [c for c in _shuffled(pages.repartition(3, "crawl_id")) if "html#" in c]


def test_card_rules_fit_the_jit_compiler(spark, data_root):
    """The JVM never compiles a method of over 8,000 bytes; all rules of a card run in one method."""
    root = f"{data_root}/sf0.001"
    found = read_table(spark, root, "offer_cards").join(cards.successful_runs(read_table(spark, root, "crawl_runs")), "crawl_id")
    found = found.select("card_id", "run_date", "source", *cards.RAW_CARD_FIELDS)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the code of an adaptive plan is only known once it runs
    try:
        reasoned = cards.with_reject_reason(cards.conform_cards(found, load_portals(spark, root), keep_raw=True))
        codegen = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
        sizes = re.findall(r"maxMethodCodeSize:(\d+)", reasoned._jdf.queryExecution().explainString(codegen))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sizes and max(map(int, sizes)) <= 8000
