"""The page store gives the same table whatever the batches, order or repeats."""

from pyspark.sql import functions as F

from oracle import compare
from quorum.sources import sql as source_sql
from quorum.sources.store import PageStore
from quorum.sources.tables import read_fetched_pages


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_split_order_and_rerun_do_not_matter(spark, sf001, work_dir):
    pages = read_fetched_pages(spark, f"{sf001}/fetched_pages.parquet")
    whole = PageStore(spark, f"{work_dir}/whole")
    whole.upsert(pages)
    split = PageStore(spark, f"{work_dir}/split")
    bucket = F.pmod(F.col("fetch_id"), F.lit(3))
    for b in (2, 0, 1):
        split.upsert(pages.filter(bucket == b))
    split.upsert(pages.filter(bucket == 0))
    assert rows(whole.read()) == rows(split.read())
    assert whole.latest_version() == 1 and split.latest_version() == 4


def test_store_matches_reference_sql(spark, sf001, work_dir):
    store = PageStore(spark, f"{work_dir}/store")
    store.upsert(read_fetched_pages(spark, f"{sf001}/fetched_pages.parquet"))
    assert compare(store.read(), sf001, source_sql.PAGE_STORE_UPSERT_SQL) is None


def test_upsert_rewrites_only_touched_partitions(spark, sf001, work_dir):
    pages = read_fetched_pages(spark, f"{sf001}/fetched_pages.parquet")
    store = PageStore(spark, f"{work_dir}/store")
    store.upsert(pages)
    first = store.copies.named(1)
    roster = pages.filter(F.col("url").endswith("senators_cfm.xml"))
    store.upsert(roster)
    second = store.copies.named(2)
    assert set(first) == set(second)
    assert {key for key, v in second.items() if v == 2} == {("senate_roster", "all")}


def test_ids_of_one_url_are_spread_and_added_once(spark, work_dir):
    from pages_fixture import SENATE_ROSTER_URL, fetches

    log = spark.range(20_000).selectExpr("id AS fetch_id").crossJoin(
        fetches(spark, [(0, SENATE_ROSTER_URL, 0, 200, "<contact_information/>")]).drop("fetch_id"))
    store = PageStore(spark, f"{work_dir}/store")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so small tables are spread too
    try:
        store.upsert(log.filter("fetch_id < 15000"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = spark.read.parquet(f"{work_dir}/store/ids").groupBy(F.input_file_name()).count().collect()
    assert len(files) > 1 and max(r["count"] for r in files) < 10_000
    store.upsert(log.filter("fetch_id >= 10000"))
    store.upsert(log)
    assert [(r["fetch_id"], r["fetches"]) for r in store.read().collect()] == [(19_999, 20_000)]
    assert spark.read.parquet(f"{work_dir}/store/ids").count() == 20_000


def test_failed_fetches_count_once_a_page_arrives(spark, work_dir):
    from pages_fixture import house_url, house_vote_page, fetches

    url = house_url(2024, 9)
    page = house_vote_page([("Democratic", 1, 0, 0, 0)], [])
    store = PageStore(spark, f"{work_dir}/store")
    store.upsert(fetches(spark, [(1, url, 0, 404, None)]))
    assert store.read().count() == 0
    store.upsert(fetches(spark, [(2, url, 1, 200, page)]))
    got = store.read().collect()
    assert [(r["fetch_id"], r["fetches"]) for r in got] == [(2, 2)]


def test_reports_over_the_store_equal_reports_over_the_log(spark, sf001, work_dir):
    from quorum.plans.rollcall import Rollcall
    from quorum.sources.tables import Tables, load_tables

    tables = load_tables(spark, sf001)
    store = PageStore(spark, f"{work_dir}/store")
    store.upsert(tables.pages)
    over_store = Rollcall(Tables(store.pages(), tables.manifest, tables.targets))
    over_log = Rollcall(tables)
    assert rows(over_store.house_summary) == rows(over_log.house_summary)
    assert rows(over_store.senate_enriched) == rows(over_log.senate_enriched)
    plan = over_store.house_roster_page._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(kind" in plan and "house_roster" in plan
