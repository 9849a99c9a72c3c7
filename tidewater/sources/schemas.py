"""Declared shapes of the six source tables (the bronze layer).

Each source has a fixed column list in file order, a Spark type per column and,
for strings, the longest value the typed load accepts. The landed CSV files
name their source by the stem of the file name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    dtype: str  # "string", "int", "bigint" or "date"
    max_length: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        return {
            "string": T.StringType(),
            "int": T.IntegerType(),
            "bigint": T.LongType(),
            "date": T.DateType(),
        }[self.dtype]


@dataclass(frozen=True)
class SourceSpec:
    table: str  # bronze table name
    stem: str  # landed file name stem
    folder: str  # landing sub-folder
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type, True) for f in self.fields])


def _s(name: str, n: int = 50) -> Field:
    return Field(name, "string", n)


# The six sources with their columns in file order, types and declared string lengths.
CUSTOMERS = SourceSpec(
    "crm_cust_info",
    "cust_info",
    "source_crm",
    (
        Field("cst_id", "bigint"),
        _s("cst_key", 15),
        _s("cst_firstname", 20),
        _s("cst_lastname", 20),
        _s("cst_marital_status", 10),
        _s("cst_gndr", 10),
        Field("cst_create_date", "date"),
    ),
)
PRODUCTS = SourceSpec(
    "crm_prd_info",
    "prd_info",
    "source_crm",
    (
        Field("prd_id", "bigint"),
        _s("prd_key"),
        _s("prd_nm"),
        Field("prd_cost", "int"),
        _s("prd_line"),
        Field("prd_start_dt", "date"),
        Field("prd_end_dt", "date"),
    ),
)
SALES = SourceSpec(
    "crm_sales_details",
    "sales_details",
    "source_crm",
    (
        _s("sls_ord_num"),
        _s("sls_prd_key"),
        Field("sls_cust_id", "bigint"),
        Field("sls_order_dt", "int"),
        Field("sls_ship_dt", "int"),
        Field("sls_due_dt", "int"),
        Field("sls_sales", "int"),
        Field("sls_quantity", "int"),
        Field("sls_price", "int"),
    ),
)
ERP_CUSTOMERS = SourceSpec(
    "erp_cust_az12",
    "CUST_AZ12",
    "source_erp",
    (_s("cid"), Field("bdate", "date"), _s("gen", 10)),
)
ERP_LOCATIONS = SourceSpec(
    "erp_loc_a101",
    "LOC_A101",
    "source_erp",
    (_s("cid"), _s("cntry")),
)
ERP_CATEGORIES = SourceSpec(
    "erp_px_cat_g1v2",
    "PX_CAT_G1V2",
    "source_erp",
    (_s("id"), _s("cat"), _s("subcat"), _s("maintenance")),
)

SOURCES: tuple[SourceSpec, ...] = (
    CUSTOMERS,
    PRODUCTS,
    SALES,
    ERP_CUSTOMERS,
    ERP_LOCATIONS,
    ERP_CATEGORIES,
)
BY_TABLE = {s.table: s for s in SOURCES}
BY_STEM = {s.stem: s for s in SOURCES}
