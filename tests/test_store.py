"""Table store, layer loads and gold views: safe replacement, audit, reopen,
views that follow silver, and loads that give the same rows when rerun."""

from __future__ import annotations

import tempfile
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.plans import layers
from tidewater.sources.bronze import read_all_bronze
from tidewater.sources.schemas import SOURCES
from tidewater.sources.store import Warehouse


def _warehouse(spark, root=None):
    root = root or tempfile.mkdtemp(prefix="tidewater-wh-")
    return Warehouse(spark, root, prefix=f"t{uuid.uuid4().hex[:8]}_")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_failed_write_keeps_previous_table(spark):
    wh = _warehouse(spark)
    wh.replace(spark.range(5).toDF("id"), "silver", "t")
    bad = spark.range(3).toDF("id").select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        wh.replace(bad, "silver", "t")
    assert sorted(r.id for r in wh.table("silver", "t").collect()) == [0, 1, 2, 3, 4]
    audit = wh.audit().filter(F.col("table_name") == "t").orderBy("started_at").collect()
    assert [a.status for a in audit] == ["ok", "failed"]
    assert audit[0].rows_written == 5 and audit[1].error


def test_replace_never_appends_and_reopens(spark):
    root = tempfile.mkdtemp(prefix="tidewater-wh-")
    wh = _warehouse(spark, root)
    wh.replace(spark.range(5).toDF("id"), "bronze", "t")
    wh.replace(spark.range(3).toDF("id"), "bronze", "t")
    assert wh.table("bronze", "t").count() == 3
    reopened = _warehouse(spark, root)  # a new catalog namespace over the same folder
    assert reopened.table("bronze", "t").count() == 3


def test_views_follow_silver_and_equal_tables(spark, sf_small):
    wh = _warehouse(spark)
    bronze = read_all_bronze(spark, sf_small)
    layers.load_silver(wh, bronze)
    layers.publish_gold_tables(wh)
    tables = {t: _rows(wh.table("gold", t)) for t in layers.GOLD_TABLES}
    layers.publish_gold_views(wh)
    for t in layers.GOLD_TABLES:
        kinds = {x.name: x.tableType for x in spark.catalog.listTables(wh.namespace("gold"))}
        assert kinds[t] == "VIEW"
        assert _rows(spark.table(wh.name("gold", t))) == tables[t]
    # reload silver from fewer sales lines: the views show it without publishing again
    fewer = dict(bronze)
    fewer["crm_sales_details"] = bronze["crm_sales_details"].filter(F.col("sls_quantity") > 1)
    layers.load_silver(wh, fewer)
    expected = layers.stored_silver(wh)["silver_sales"].count()
    assert spark.table(wh.name("gold", "fact_sales")).count() >= expected
    assert spark.table(wh.name("gold", "fact_sales")).count() < sum(tables["fact_sales"].values())
    # publishing tables again replaces the views
    layers.publish_gold_tables(wh)
    kinds = {x.name: x.tableType for x in spark.catalog.listTables(wh.namespace("gold"))}
    assert all(kinds[t] != "VIEW" for t in layers.GOLD_TABLES)


def test_silver_reload_gives_same_rows(spark, sf_small):
    wh = _warehouse(spark)
    bronze = read_all_bronze(spark, sf_small)
    first = layers.load_silver(wh, bronze)
    before = {t: _rows(wh.table("silver", t).drop(*layers.AUDIT_COLUMNS)) for t in layers.SILVER_TABLES}
    second = layers.load_silver(wh, bronze)
    after = {t: _rows(wh.table("silver", t).drop(*layers.AUDIT_COLUMNS)) for t in layers.SILVER_TABLES}
    assert before == after
    assert _rows(first) == _rows(second)
    stamps = wh.table("silver", "silver_sales").select("dwh_create_date", "dwh_update_date").distinct().collect()
    assert len(stamps) == 1 and stamps[0][1] is None


def test_gold_tables_are_consistent(spark, sf_small):
    wh = _warehouse(spark)
    layers.load_silver(wh, read_all_bronze(spark, sf_small))
    layers.publish_gold_tables(wh)
    fact = wh.table("gold", "fact_sales")
    dc = wh.table("gold", "dim_customers")
    dp = wh.table("gold", "dim_products")
    orphans_c = fact.filter(F.col("customer_key").isNotNull()).join(dc, "customer_key", "left_anti").count()
    orphans_p = fact.filter(F.col("product_key").isNotNull()).join(dp, "product_key", "left_anti").count()
    assert orphans_c == 0 and orphans_p == 0
    n = dc.count()
    assert sorted(r[0] for r in dc.select("customer_key").collect()) == list(range(1, n + 1))


def test_failed_silver_table_is_recorded_and_others_load(spark, sf_small):
    from tidewater.plans.layers import LoadError

    wh = _warehouse(spark)
    bronze = read_all_bronze(spark, sf_small)
    layers.load_silver(wh, bronze)
    before = _rows(wh.table("silver", "silver_erp_locations"))
    broken = dict(bronze)
    # a made-up failure: the location extract raises while it is read
    broken["erp_loc_a101"] = bronze["erp_loc_a101"].select(
        F.raise_error(F.lit("extract unreadable")).cast("string").alias("cid"), "cntry"
    )
    changed = dict(broken)
    changed["erp_px_cat_g1v2"] = bronze["erp_px_cat_g1v2"].limit(3)
    with pytest.raises(LoadError):
        layers.load_silver(wh, changed)
    assert _rows(wh.table("silver", "silver_erp_locations")) == before
    assert wh.table("silver", "silver_erp_categories").count() == 3
    failed = wh.audit().filter((F.col("status") == "failed") & (F.col("table_name") == "silver_erp_locations"))
    assert failed.count() == 1


def test_refresh_stops_after_a_failed_stage(spark, sf_small):
    from tidewater.plans.layers import LoadError

    wh = _warehouse(spark)
    lines = spark.read.parquet(f"{sf_small}/landing_lines.parquet")
    # a made-up failure: every line raises while it is parsed
    broken = lines.withColumn("line", F.raise_error(F.lit("disk gone")).cast("string"))
    with pytest.raises(Exception):
        layers.warehouse_refresh(wh, broken)
    assert not wh.exists("silver", "silver_sales")
    assert not wh.exists("gold", "fact_sales")


def test_audit_has_one_row_per_table_load_across_runs(spark, sf_small):
    wh = _warehouse(spark)
    bronze = read_all_bronze(spark, sf_small)
    lines = spark.read.parquet(f"{sf_small}/landing_lines.parquet")
    for _ in range(2):
        layers.load_bronze(wh, lines)
        layers.load_silver(wh, bronze)
        layers.publish_gold_tables(wh)
    audit = wh.audit().collect()
    per_run = Counter((a.layer, a.table_name) for a in audit)
    assert set(per_run.values()) == {2}
    assert {a.status for a in audit} == {"ok"}
    assert len({a.run_id for a in audit}) == 1
    latest = {}
    for a in sorted(audit, key=lambda a: a.started_at):
        latest[(a.layer, a.table_name)] = a
    for (layer, table), a in latest.items():
        assert wh.table(layer, table).count() == a.rows_written
        assert a.seconds >= 0 and a.location


def test_reports_over_published_tables_equal_reports_from_bronze(spark, sf_small):
    from tidewater.plans import quality, reports
    from tidewater.plans.warehouse import Build

    wh = _warehouse(spark)
    bronze = read_all_bronze(spark, sf_small)
    layers.load_silver(wh, bronze)
    layers.publish_gold_tables(wh)
    for name in ("sales_by_month", "sales_by_country", "top_products"):
        stored = getattr(reports, name)(layers.stored_build(wh, bronze=bronze))
        fresh = getattr(reports, name)(Build(bronze))
        assert _rows(stored) == _rows(fresh), name
    stored_report = quality.quality_report(layers.stored_build(wh, bronze=bronze))
    assert _rows(stored_report) == _rows(quality.quality_report(Build(bronze)))


def test_gold_tables_change_together_or_not_at_all(spark, sf_small, monkeypatch):
    wh = _warehouse(spark)
    bronze = read_all_bronze(spark, sf_small)
    layers.load_silver(wh, bronze)
    layers.publish_gold_tables(wh)
    before = {t: _rows(wh.table("gold", t)) for t in layers.GOLD_TABLES}
    layers.load_silver(wh, bronze | {"crm_cust_info": bronze["crm_cust_info"].filter("cst_id % 2 = 0")})
    whole = layers.gold.fact_sales
    # a made-up failure while the fact is written
    monkeypatch.setattr(layers.gold, "fact_sales", lambda *a: whole(*a).withColumn("price", F.raise_error(F.lit("disk full")).cast("int")))
    with pytest.raises(Exception, match="disk full"):
        layers.publish_gold_tables(wh)
    assert {t: _rows(wh.table("gold", t)) for t in layers.GOLD_TABLES} == before


def test_a_stop_between_two_switches_leaves_all_new_tables(spark, monkeypatch):
    """Made-up tables: the run dies after the first of two catalog entries was switched."""
    wh = _warehouse(spark)
    tables = lambda n: {name: lambda _: spark.range(n) for name in ("a", "b")}
    wh.replace_together("gold", tables(1))
    switch = Warehouse._register

    def dies(self, layer, table, location):
        if table == "b":
            raise KeyboardInterrupt
        switch(self, layer, table, location)

    monkeypatch.setattr(Warehouse, "_register", dies)
    with pytest.raises(KeyboardInterrupt):
        wh.replace_together("gold", tables(2))
    monkeypatch.undo()
    assert [spark.table(wh.name("gold", t)).count() for t in "ab"] == [2, 1]
    reopened = Warehouse(spark, wh.root, wh.prefix)
    assert [reopened.table("gold", t).count() for t in "ab"] == [2, 2]


def test_bronze_that_cannot_be_read_is_audited(spark):
    wh = _warehouse(spark)
    lines = spark.sql("SELECT 'source_crm/cust_info_1.csv' file_name, raise_error('lost') line, 2 line_no, timestamp_ntz'2026-01-01' landed_at")
    with pytest.raises(Exception, match="lost"):
        layers.load_bronze(wh, lines)
    failed = wh.audit().where("status = 'failed' and error like '%lost%'")
    assert sorted(r.table_name for r in failed.collect()) == sorted(s.table for s in SOURCES)


def test_bronze_from_nothing_and_from_header_lines(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/landing_lines.parquet")
    empty = layers.load_bronze(_warehouse(spark), lines.limit(0)).collect()
    assert len(empty) == 6 and {(r.files, r.rows_loaded) for r in empty} == {(0, 0)}
    headers = layers.load_bronze(_warehouse(spark), lines.filter("line_no = 1")).collect()
    assert len(headers) == 6 and all(r.files > 0 and r.rows_loaded == 0 for r in headers)


def test_silver_table_that_cannot_be_built_is_audited(spark, sf_small):
    wh = _warehouse(spark)
    bronze = read_all_bronze(spark, sf_small)
    with pytest.raises(layers.LoadError):
        layers.load_silver(wh, bronze | {"crm_cust_info": bronze["crm_cust_info"].drop("cst_gndr")})
    assert wh.audit().filter("status = 'failed' and table_name = 'silver_customers'").count() == 1
