"""Reports that judge each customer by all others."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import match_key
from tidewater.operators.groups import linked_groups
from tidewater.operators.ranks import rows_below
from tidewater.operators.scratch import materialize
from tidewater.plans import silver
from tidewater.plans.warehouse import Build
from tidewater.plans.warehouse_sql import with_layers

SCORES = {"recency_score": "last_order_date", "frequency_score": "orders", "monetary_score": "total_sales"}


def customer_rfm_scores(b: Build, as_of: dt.date = silver.DEFAULT_AS_OF) -> DataFrame:
    """Scores from 1 to 5 of every buying customer by how recently, how often and for
    how much they bought until ``as_of``.

    A score tells in which fifth of all customers the value lies, counted by those
    with a smaller one, so equal values score alike. Lines without an order date or of
    unknown customers don't count.
    """
    known = b.bronze["crm_cust_info"].where("cst_id is not null").select(F.col("cst_id").alias("customer_id")).distinct()
    lines = b.silver_sales.where(F.col("sls_order_dt") <= F.lit(as_of)).withColumnRenamed("sls_cust_id", "customer_id")
    # Orders are summed up first, so a customer with very many lines is spread over tasks.
    orders = lines.groupBy("customer_id", "sls_ord_num").agg(F.max("sls_order_dt").alias("day"), F.sum("sls_sales").alias("sales"))
    customers = orders.groupBy("customer_id").agg(
        F.max("day").alias("last_order_date"), F.count("sls_ord_num").alias("orders"), F.sum("sales").alias("total_sales")
    )
    # A semi join would be moved before the sums, where it has to sort all lines.
    scored = buyers = materialize(customers.join(known, "customer_id"), "buyers")
    total = buyers.count()
    for score, value in SCORES.items():
        # A score never falls as its value grows, so the smallest value of each score tells them all.
        reached = rows_below(buyers, value, "_below").withColumn("_score", 1 + F.floor(5 * F.col("_below") / total))
        least = reached.agg(*(F.min(F.when(F.col("_score") >= s, F.col(value))).alias(f"_from_{s}") for s in range(2, 6)))
        passed = sum((F.coalesce(F.col(value) >= F.col(c), F.lit(False)).cast("int") for c in least.columns), F.lit(1))
        scored = scored.crossJoin(F.broadcast(least)).withColumn(score, passed).drop(*least.columns)
    return scored


CUSTOMER_RFM_SCORES_SQL = with_layers("""
, buyers AS (
  SELECT sls_cust_id AS customer_id, max(sls_order_dt) AS last_order_date, count(DISTINCT sls_ord_num) AS orders, CAST(sum(sls_sales) AS BIGINT) AS total_sales
  FROM silver_sales WHERE sls_order_dt <= DATE '2026-01-01' AND sls_cust_id IN (SELECT cst_id FROM crm_cust_info) GROUP BY 1
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY total_sales NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM buyers
""")


def duplicate_customers(b: Build) -> DataFrame:
    """Customers registered under several ids: they share a birth date, and their names
    are equal or differ by one character, directly or through others.

    Each distinct name of a birth date is listed without each of its characters in turn.
    Names that agree without the character at one position differ there only; a name
    that equals another without one of its characters lacks just that. So names
    meet by equal values, and no two names of a birth date are compared.
    """
    current = silver.customer_versions(b.bronze["crm_cust_info"]).rows.where("end_date is null and cst_firstname <> '' and cst_lastname <> ''")
    named = current.select(F.col("cst_id").alias("id"), match_key("cst_key").alias("key"), F.upper(F.concat_ws(" ", "cst_firstname", "cst_lastname")).alias("name"))
    born = b.silver_erp_customers.where("bdate is not null").select(match_key("cid").alias("key"), "bdate").distinct()
    people = materialize(named.join(born, "key").select("id", "name", "bdate").distinct(), "people")
    names = materialize(people.groupBy("bdate", "name").agg(F.min("id").alias("head")), "names")
    alike = people.join(names, ["bdate", "name"]).select("id", "head")

    at = F.explode(F.sequence(F.lit(1), F.length("name")))
    cut = names.select("bdate", "name", "head", at.alias("at")).withColumn(
        "rest", F.concat(F.substring("name", F.lit(1), F.col("at") - 1), F.substring("name", F.col("at") + 1, F.length("name")))
    )
    # Such a group has at most one name for each character there is.
    replaced = cut.select("head", F.min("head").over(Window.partitionBy("bdate", "at", "rest")).alias("other"))
    removed = cut.select("bdate", F.col("rest").alias("name"), F.col("head").alias("longer")).join(names, ["bdate", "name"]).select("longer", "head")
    groups = linked_groups(alike.union(replaced).union(removed).toDF("a", "b"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select(F.col("id").alias("customer_id"), "group_id", "group_size")
