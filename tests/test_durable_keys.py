"""Stored keys stay as they are, whatever lands later. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tidewater.sources.schemas import CUSTOMERS, PRODUCTS
from tidewater.streaming import durable_keys as module
from tidewater.streaming.durable_keys import durable_keys

LINES = "file_name string, landed_at timestamp_ntz, line_no int, line string"


def landed(name, day, *lines):
    return [(name, dt.datetime(2026, 1, day), i, line) for i, line in enumerate(["header", *lines], 1)]


def customer(i):
    return f"{i},K,A,B,M,F,2026-01-01"


@pytest.fixture
def bronze(spark):
    one = lambda spec, *keys: spark.createDataFrame([(None,) * len(spec.fields)], spec.schema).unionByName(
        spark.createDataFrame([(k,) for k in keys], f"{spec.columns[0] if spec is CUSTOMERS else 'prd_key'} {'long' if spec is CUSTOMERS else 'string'}"), allowMissingColumns=True
    )
    return {"crm_cust_info": one(CUSTOMERS, 10, 9, 9), "crm_prd_info": one(PRODUCTS, "AA-BB-x1 ", "AA-CC-X1", "AA-BB-B")}


def test_keys_follow_the_files(spark, bronze, tmp_path, monkeypatch):
    first = landed("cust_info_2.csv", 3, customer(7), customer(10), customer(30)) + landed("cust_info_1.csv", 3, customer(30), customer(8))
    bad = landed("cust_info_bad.csv", 2, customer(1), *["x"] * 11)
    later = landed("cust_info_3.csv", 1, customer(2), customer(8)) + landed("cust_info_1.csv", 5, customer(3)) + landed("cust_info_bad.csv", 6, customer(4))
    run = lambda rows: {(r.entity, r.natural_key): (r.surrogate_key, r.first_file) for r in durable_keys(spark, bronze, spark.createDataFrame(rows, LINES), str(tmp_path)).collect()}
    expected = {
        ("customer", "9"): (1, None), ("customer", "10"): (2, None), ("product", "B"): (1, None), ("product", "X1"): (2, None),
        ("customer", "8"): (3, "cust_info_1.csv"), ("customer", "30"): (4, "cust_info_1.csv"), ("customer", "7"): (5, "cust_info_2.csv"),
    }
    assert run(first + bad) == expected
    folders = sorted(tmp_path.glob("data/*"))
    assert run(first + bad) == expected and sorted(tmp_path.glob("data/*")) == folders

    # A run that stops before its entry is written leaves the keys as they were.
    with monkeypatch.context() as stopped:
        stopped.setattr(module, "add_dense_key", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(first + bad + later)
    assert run(first) == expected
    assert run(first + bad + later) == expected | {("customer", "2"): (6, "cust_info_3.csv")}
