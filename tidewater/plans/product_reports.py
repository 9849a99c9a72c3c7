"""Reports that follow single products through all sales lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import match_key
from tidewater.operators.scratch import materialize
from tidewater.plans.warehouse import Build
from tidewater.plans.warehouse_sql import with_layers

PRODUCTS_A_TASK = 1_000
HISTORY_MONTHS = 36


def product_margins(b: Build) -> DataFrame:
    """Gross margin per product and order year, each line costed at the product
    version valid on its order date.

    Of several valid versions the latest start counts, then the highest id and cost.
    Lines without such a version, a date, an amount or a quantity are counted as not
    costed. Sales are summed up per product and day first, so the best-selling product
    meets its versions with one row a day, not one a line.
    """
    costed = F.col("sls_order_dt").isNotNull() & F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    days = b.silver_sales.groupBy(match_key("sls_prd_key").alias("product"), F.col("sls_order_dt").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(costed).alias("able"),
        F.sum(F.when(costed, F.col("sls_sales"))).alias("sales"), F.sum(F.when(costed, F.col("sls_quantity"))).alias("units"),
    )
    # Versions that share product and period are never told apart by a date: the one that counts is chosen beforehand.
    rank = F.struct(F.col("prd_id").isNotNull(), "prd_id", F.col("prd_cost").isNotNull(), "prd_cost")
    versions = b.silver_products.groupBy(match_key("sls_prd_key").alias("_product"), F.col("prd_start_dt").alias("first"), F.col("prd_end_dt").alias("last")).agg(F.max(rank).alias("best"))
    valid = (
        (F.col("product") == F.col("_product")) & (F.col("first").isNull() | (F.col("first") <= F.col("day"))) & (F.col("last").isNull() | (F.col("last") >= F.col("day")))
    )
    chosen = (
        days.where("able > 0").select("product", "day").join(versions, valid).groupBy("product", "day")
        .agg(F.max(F.struct(F.col("first").isNotNull(), "first", "best")).alias("version")).select("product", "day", F.col("version.best.prd_cost").alias("cost"))
    )
    priced = days.join(chosen, ["product", "day"], "left")
    known = F.col("cost").isNotNull()
    cost = F.sum(F.when(known, F.col("units") * F.col("cost")))
    sales = F.sum(F.when(known, F.col("sales")))
    return priced.groupBy(F.col("product").alias("product_number"), F.year("day").alias("order_year")).agg(
        F.sum(F.when(known, F.col("able")).otherwise(0)).alias("costed_lines"),
        F.sum(F.col("lines") - F.when(known, F.col("able")).otherwise(0)).alias("uncosted_lines"),
        sales.alias("total_sales"), cost.alias("total_cost"), (sales - cost).alias("margin"),
    )


PRODUCT_MARGINS_SQL = with_layers("""
SELECT product AS product_number, year(sls_order_dt) AS order_year, count(cost) AS costed_lines, count(*) - count(cost) AS uncosted_lines,
  CAST(sum(sls_sales) FILTER (cost IS NOT NULL) AS BIGINT) AS total_sales, CAST(sum(CAST(sls_quantity AS BIGINT) * cost) AS BIGINT) AS total_cost,
  CAST(sum(sls_sales - CAST(sls_quantity AS BIGINT) * cost) AS BIGINT) AS margin
FROM (
  SELECT upper(rtrim(s.sls_prd_key, ' ')) AS product, s.*, CASE WHEN s.sls_sales IS NOT NULL AND s.sls_quantity IS NOT NULL THEN p.prd_cost END AS cost
  FROM (SELECT *, row_number() OVER () AS line FROM silver_sales) s
  LEFT JOIN silver_products p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.sls_prd_key, ' '))
    AND s.sls_order_dt >= coalesce(p.prd_start_dt, s.sls_order_dt) AND s.sls_order_dt <= coalesce(p.prd_end_dt, s.sls_order_dt)
  QUALIFY row_number() OVER (PARTITION BY line ORDER BY p.prd_start_dt DESC NULLS LAST, p.prd_id DESC NULLS LAST, p.prd_cost DESC NULLS LAST) = 1)
GROUP BY ALL
""")


def products_bought_together(b: Build, products_a_task: int = PRODUCTS_A_TASK) -> DataFrame:
    """Every pair of products that share an order, with the orders of the pair and
    of each product.

    Products match ignoring letter case and trailing spaces. An order with more than
    ``products_a_task`` products is cut into parts, and each pair of parts is compared
    on its own, so no task holds all pairs of a huge order. Each product brings the number
    of its orders along, and all orders are shuffled once, so the pairs move only to be counted.
    """
    lines = b.silver_sales.where("sls_ord_num is not null and sls_prd_key is not null")
    baskets = materialize(lines.select(F.col("sls_ord_num").alias("order"), match_key("sls_prd_key").alias("product")).distinct(), "baskets")
    alone = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    sized = baskets.join(alone, "product").withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("order")))
    side = lambda rows, name, *more: rows.select("order", F.col("product").alias(name), F.col("n").alias(f"n_{name}"), *more)

    usual = sized.where(F.col("size").between(2, products_a_task))
    together = side(usual, "a").join(side(usual, "b"), "order").where("a < b").drop("order")
    part = F.pmod(F.xxhash64("product"), F.ceil(F.col("size") / products_a_task)).cast("int")
    huge = sized.where(F.col("size") > products_a_task).withColumn("part", part).withColumn("last", F.ceil(F.col("size") / products_a_task).cast("int") - 1)
    first = side(huge, "a", F.col("part").alias("p"), F.explode(F.sequence("part", "last")).alias("q"))
    second = side(huge, "b", F.explode(F.sequence(F.lit(0), "part")).alias("p"), F.col("part").alias("q"))
    dealt = first.join(second, ["order", "p", "q"]).where("p < q or a < b")
    turned = lambda x, y: F.when(F.col("a") < F.col("b"), F.col(x)).otherwise(F.col(y)).alias(x)
    together = together.unionByName(dealt.select(turned("a", "b"), turned("b", "a"), turned("n_a", "n_b"), turned("n_b", "n_a")))
    return together.groupBy(F.col("a").alias("product_a"), F.col("b").alias("product_b")).agg(
        F.count(F.lit(1)).alias("orders"), F.max("n_a").alias("orders_a"), F.max("n_b").alias("orders_b")
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = with_layers("""
, baskets AS (
  SELECT DISTINCT sls_ord_num AS o, upper(rtrim(sls_prd_key, ' ')) AS p FROM silver_sales WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
), alone AS (SELECT p, count(*) AS n FROM baskets GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b
FROM baskets a JOIN baskets b ON a.o = b.o AND a.p < b.p JOIN alone x ON x.p = a.p JOIN alone y ON y.p = b.p
GROUP BY ALL
""")


def _forecasts(monthly: DataFrame, first: int) -> DataFrame:
    """Three forecasts for each product sold before the month ``first`` and each of the
    twelve months from then on, from the products' last ``HISTORY_MONTHS`` months."""
    recent = F.when(F.col("t") >= first - HISTORY_MONTHS, F.struct("t", "units"))
    sold = monthly.where(F.col("t") < first).groupBy("product").agg(
        F.greatest(F.min("t"), F.lit(first - HISTORY_MONTHS)).alias("since"), F.map_from_entries(F.collect_list(recent)).alias("sold")
    )
    units = lambda t: F.coalesce(F.try_element_at("sold", t), F.lit(0)).cast("double")
    mean = lambda months, by: F.aggregate(F.transform(months, units), F.lit(0.0), lambda a, x: a + x) / by
    ordered = F.array_sort(F.transform(F.sequence("since", F.lit(first - 1)), units))
    size = F.size(ordered)
    median = (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2
    years = F.filter(F.transform(F.sequence(F.lit(1), F.lit(HISTORY_MONTHS // 12)), lambda y: F.col("t") - 12 * y), lambda t: t >= F.col("since"))
    last_year = F.sequence(F.lit(first - 12), F.lit(first - 1))
    level = sold.select("product", "since", "sold", mean(last_year, 12).alias("level"), median.alias("typical"))
    each = level.withColumn("t", F.explode(F.sequence(F.lit(first), F.lit(first + 11))))
    seasonal = F.when(F.size(years) > 0, mean(years, F.size(years))).otherwise(F.col("level"))
    return each.select("product", "t", *(F.greatest(c, F.lit(0.0)).alias(n) for n, c in (("level", F.col("level")), ("typical", F.col("typical")), ("seasonal", seasonal))))


def demand_forecast(b: Build, first_month: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Units of every product expected in each of the twelve months from
    ``first_month`` on, beside the units that were ordered then.

    There are three ways to forecast: the mean month of the last year, the median month
    of up to three years, and the mean of the same calendar month. The one that would have
    been best for the year before ``first_month`` is taken for all products. Lines
    ordered later never change a forecast.
    """
    first = first_month.year * 12 + first_month.month - 1
    month = (F.year("sls_order_dt") * 12 + F.month("sls_order_dt") - 1).alias("t")
    lines = b.silver_sales.where("sls_prd_key is not null and sls_order_dt is not null")
    monthly = materialize(lines.groupBy(match_key("sls_prd_key").alias("product"), month).agg(F.coalesce(F.sum("sls_quantity"), F.lit(0)).alias("units")), "monthly-units")
    actual = F.coalesce("units", F.lit(0))
    ways = ("level", "typical", "seasonal")
    tried = _forecasts(monthly, first - 12).join(monthly, ["product", "t"], "left")
    errors = tried.agg(*(F.coalesce(F.sum(F.abs(F.col(w) - actual)), F.lit(0.0)).alias(w) for w in ways)).first()
    best = min(ways, key=lambda w: errors[w])
    return _forecasts(monthly, first).join(monthly, ["product", "t"], "left").select(
        F.col("product").alias("product_number"), F.make_date(F.floor(F.col("t") / 12).cast("int"), F.col("t") % 12 + 1, F.lit(1)).alias("month"),
        F.col(best).alias("forecast_units"), actual.alias("actual_units"),
    )
