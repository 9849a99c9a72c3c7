"""One warehouse build: bronze tables in, silver and gold DataFrames out.

A ``Build`` computes each layer lazily and at most once, so a job that needs
several tables (a report, the quality run) shares the dimension builds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.keys import Keyed
from tidewater.plans import gold, silver
from tidewater.sources.bronze import read_all_bronze


class Build:
    """Silver and gold tables computed from ``bronze``.

    ``stored`` supplies tables that already exist (for instance read back from
    the warehouse) under their table names: ``silver_customers`` ...,
    ``dim_customers``/``dim_products`` as ``Keyed`` and ``fact_sales``. Those
    are used as they are instead of being rebuilt.
    """

    def __init__(
        self,
        bronze: Mapping[str, DataFrame],
        as_of: dt.date = silver.DEFAULT_AS_OF,
        stored: Mapping[str, object] | None = None,
    ):
        self.bronze = dict(bronze)
        self.as_of = as_of
        self.stored = dict(stored or {})

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, as_of: dt.date = silver.DEFAULT_AS_OF) -> "Build":
        return cls(read_all_bronze(spark, folder), as_of)

    def _pick(self, name: str):
        """The stored table of that name, or None to build it."""
        return self.stored[name] if name in self.stored else None

    # silver -----------------------------------------------------------
    @cached_property
    def customers_split(self) -> silver.Split:
        return silver.customers(self.bronze["crm_cust_info"])

    @cached_property
    def products_split(self) -> silver.Split:
        return silver.products(self.bronze["crm_prd_info"])

    @property
    def silver_customers(self) -> DataFrame:
        return self._pick("silver_customers") or self.customers_split.rows

    @property
    def silver_products(self) -> DataFrame:
        return self._pick("silver_products") or self.products_split.rows

    @cached_property
    def silver_sales(self) -> DataFrame:
        return self._pick("silver_sales") or silver.sales(self.bronze["crm_sales_details"])

    @cached_property
    def silver_erp_customers(self) -> DataFrame:
        return self._pick("silver_erp_customers") or silver.erp_customers(
            self.bronze["erp_cust_az12"], self.as_of
        )

    @cached_property
    def silver_erp_locations(self) -> DataFrame:
        return self._pick("silver_erp_locations") or silver.erp_locations(self.bronze["erp_loc_a101"])

    @cached_property
    def silver_erp_categories(self) -> DataFrame:
        return self._pick("silver_erp_categories") or silver.erp_categories(self.bronze["erp_px_cat_g1v2"])

    # gold ---------------------------------------------------------------
    @cached_property
    def dim_customers(self) -> Keyed:
        return self._pick("dim_customers") or gold.dim_customers(
            self.silver_customers, self.silver_erp_customers, self.silver_erp_locations
        )

    @cached_property
    def dim_products(self) -> Keyed:
        return self._pick("dim_products") or gold.dim_products(
            self.silver_products, self.silver_erp_categories
        )

    def fact_sales(self, customer_attrs: Sequence[str] = (), product_attrs: Sequence[str] = ()) -> DataFrame:
        if not customer_attrs and not product_attrs and "fact_sales" in self.stored:
            return self.stored["fact_sales"]
        return gold.fact_sales(
            self.silver_sales, self.dim_customers, self.dim_products, customer_attrs, product_attrs
        )
