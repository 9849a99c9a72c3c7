"""Streaming ingestion gives the same result for any batch boundaries and
after stops and restarts, and a file landing again adds nothing."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from tests.conftest import assert_same_rows, duck_for, row_counter
from tidewater.sources.bronze import read_all_bronze, read_table
from tidewater.streaming import incremental, incremental_sql


def _split_landings(folder: str, parts: int) -> list[str]:
    """Write the landed lines as ``parts`` files in landing order, each file
    holding whole landings (the way files arrive); returns the file paths."""
    table = pq.read_table(os.path.join(folder, "landing_lines.parquet"))
    keys = list(zip(table.column("landed_at").to_pylist(), table.column("file_name").to_pylist()))
    landings = sorted(set(keys))
    out_dir = tempfile.mkdtemp(prefix="tidewater-landing-")
    paths = []
    per = -(-len(landings) // parts)
    for i in range(parts):
        chunk = set(landings[i * per : (i + 1) * per])
        mask = pa.array([k in chunk for k in keys])
        path = os.path.join(out_dir, f"landing_lines_{i:03d}.parquet")
        pq.write_table(table.filter(mask), path)
        paths.append(path)
    return paths


def test_ingest_in_batches_equals_one_pass(spark, sf_small):
    paths = _split_landings(sf_small, 5)
    state = tempfile.mkdtemp(prefix="tidewater-stream-")
    source = os.path.join(os.path.dirname(paths[0]), "landing_lines_*.parquet")
    got = incremental.landing_stream_ingest(spark, source, state, max_files_per_trigger=1)
    assert_same_rows(got, duck_for(sf_small), incremental_sql.LANDING_STREAM_INGEST_SQL)


def test_restart_and_replay_change_nothing(spark, sf_small):
    paths = _split_landings(sf_small, 4)
    folder = os.path.dirname(paths[0])
    staging = tempfile.mkdtemp(prefix="tidewater-arrivals-")
    source = os.path.join(staging, "landing_lines_*.parquet")
    state = tempfile.mkdtemp(prefix="tidewater-stream-")
    # first two files arrive, the job stops
    for p in paths[:2]:
        os.link(p, os.path.join(staging, os.path.basename(p)))
    incremental.landed_sales_daily_totals(spark, source, state, max_files_per_trigger=1)
    # the rest arrive, the job restarts from its checkpoint, then runs again with nothing new
    for p in paths[2:]:
        os.link(p, os.path.join(staging, os.path.basename(p)))
    incremental.landed_sales_daily_totals(spark, source, state)
    final = incremental.landed_sales_daily_totals(spark, source, state)
    assert_same_rows(final, duck_for(sf_small), incremental_sql.LANDED_SALES_DAILY_TOTALS_SQL)
    assert os.path.isdir(folder)


def test_redelivered_file_is_taken_once(spark, tmp_path):
    # made-up landed file delivered twice, the second time with an extra line
    header = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"
    name = "source_crm/sales_details_07_20260110.csv"
    import pandas as pd

    first = pd.DataFrame(
        {
            "file_name": [name] * 3,
            "line_no": [1, 2, 3],
            "line": [header + "\r", "SO1,PK-1,5,20260109,20260111,20260115,10,2,5\r", "SO2,PK-1,5,20260109,,,7,1,7"],
            "landed_at": [dt.datetime(2026, 1, 11, 3, 0)] * 3,
        }
    )
    again = pd.concat([first, first.iloc[[1]].assign(line_no=4)]).assign(landed_at=dt.datetime(2026, 1, 12, 3, 0))
    src = tmp_path / "in"
    src.mkdir()
    schema = pa.schema(
        [("file_name", pa.string()), ("line_no", pa.int32()), ("line", pa.string()), ("landed_at", pa.timestamp("us"))]
    )
    for i, frame in enumerate((first, again)):
        pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), src / f"landing_lines_{i}.parquet")
    got = incremental.landing_stream_ingest(
        spark, str(src / "landing_lines_*.parquet"), str(tmp_path / "state"), max_files_per_trigger=1
    )
    rows = got.collect()
    assert sorted(r.line_no for r in rows) == [2, 3]
    assert {r.landed_at for r in rows} == {dt.datetime(2026, 1, 11, 3, 0)}
    assert Counter(r.sls_ord_num for r in rows) == Counter({"SO1": 1, "SO2": 1})


def _made_up_landing(name: str, lines: list[str], per_file: int, folder) -> str:
    """One made-up landing written over several input files; returns their glob."""
    at = dt.datetime(2026, 1, 11, 3, 0)
    schema = pa.schema([("file_name", pa.string()), ("line_no", pa.int32()), ("line", pa.string()), ("landed_at", pa.timestamp("us"))])
    folder.mkdir()
    for first in range(0, len(lines), per_file):
        part = lines[first : first + per_file]
        columns = [[name] * len(part), list(range(first + 1, first + 1 + len(part))), part, [at] * len(part)]
        pq.write_table(pa.table(columns, schema=schema), folder / f"landing_lines_{first:03d}.parquet")
    return str(folder / "landing_lines_*.parquet")


def test_landing_split_over_files_loses_no_line(spark, tmp_path):
    lines = ["header", *(f"SO{i},PK-1,5,20260109,,,7,1,7" for i in range(6))]
    source = _made_up_landing("source_crm/sales_details_07_20260110.csv", lines, 2, tmp_path / "in")
    got = incremental.landing_stream_ingest(spark, source, str(tmp_path / "a"), max_files_per_trigger=1)
    assert sorted(r.line_no for r in got.collect()) == [2, 3, 4, 5, 6, 7]
    day = incremental.landed_sales_daily_totals(spark, source, str(tmp_path / "b"), max_files_per_trigger=1).collect()
    assert [tuple(r) for r in day] == [(dt.date(2026, 1, 9), 6, 42, 1)]


def test_bad_lines_add_up_over_batches(spark, tmp_path):
    lines = ["header", *["broken"] * 6, "SO1,PK-1,5,20260109,,,7,1,7", *["broken"] * 5]
    source = _made_up_landing("source_crm/sales_details_07_20260110.csv", lines, 4, tmp_path / "in")
    assert incremental.landing_stream_ingest(spark, source, str(tmp_path / "a"), max_files_per_trigger=1).count() == 0
    assert incremental.landed_sales_daily_totals(spark, source, str(tmp_path / "b"), max_files_per_trigger=1).count() == 0


def test_incremental_customers_any_grouping(spark, sf_small):
    bronze = read_table(spark, sf_small, "crm_cust_info")
    paths = _split_landings(sf_small, 3)
    source = os.path.join(os.path.dirname(paths[0]), "landing_lines_*.parquet")
    one = incremental.incremental_customers(spark, bronze, source, tempfile.mkdtemp(prefix="tidewater-stream-"))
    many = incremental.incremental_customers(
        spark, bronze, source, tempfile.mkdtemp(prefix="tidewater-stream-"), max_files_per_trigger=1
    )
    assert row_counter(one.collect()) == row_counter(many.collect())
    assert_same_rows(many, duck_for(sf_small), incremental_sql.INCREMENTAL_CUSTOMERS_SQL)


def test_incremental_fact_rerun_adds_nothing(spark, sf_small):
    bronze = read_all_bronze(spark, sf_small)
    paths = _split_landings(sf_small, 2)
    source = os.path.join(os.path.dirname(paths[0]), "landing_lines_*.parquet")
    state = tempfile.mkdtemp(prefix="tidewater-stream-")
    first = row_counter(incremental.incremental_fact_sales(spark, bronze, source, state).collect())
    again = row_counter(incremental.incremental_fact_sales(spark, bronze, source, state).collect())
    assert first == again
    assert_same_rows(
        incremental.incremental_fact_sales(spark, bronze, source, state),
        duck_for(sf_small),
        incremental_sql.INCREMENTAL_FACT_SALES_SQL,
    )


def _fact_parts(state: str) -> dict[str, int]:
    """Rows of each stored part of the fact, oldest first."""
    parts = [p for p in glob.glob(f"{state}/fact/*") if not p.endswith(("-customers", "-products"))]
    return {p: sum(pq.read_metadata(f).num_rows for f in glob.glob(f"{p}/*.parquet")) for p in sorted(parts, key=os.path.getmtime)}


def test_incremental_fact_grows_by_new_files_only(spark, sf_small, tmp_path):
    """Made-up customers change between two runs."""
    bronze = read_all_bronze(spark, sf_small)
    old, new = _split_landings(sf_small, 2)
    landed, state = tmp_path / "landed", str(tmp_path / "state")
    landed.mkdir()
    run = lambda tables=bronze, at=state: row_counter(incremental.incremental_fact_sales(spark, tables, f"{landed}/*.parquet", at).collect())

    shutil.copy(old, landed / "1.parquet")
    first = run()
    before = set(glob.glob(f"{state}/fact*/**", recursive=True))
    assert run() == first
    assert set(glob.glob(f"{state}/fact*/**", recursive=True)) == before

    shutil.copy(new, landed / "2.parquet")
    second = run()
    base, added = _fact_parts(state).values()
    assert 0 < added < base
    assert second == run(at=str(tmp_path / "fresh"))

    changed = bronze | {"crm_cust_info": bronze["crm_cust_info"].where("cst_id % 3 <> 0")}
    third = run(changed)
    assert third != second
    assert third == run(changed, str(tmp_path / "fresh-changed"))
    assert run() == second
