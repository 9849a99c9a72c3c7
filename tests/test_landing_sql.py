"""Landed-file jobs equal their plain-SQL restatement."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_for
from tidewater import entry_points as ep
from tidewater.sources import landing_sql as sql

CASES = [
    (ep.csv_ingest, sql.CSV_INGEST_SALES_SQL),
    (ep.csv_rejects, sql.CSV_REJECTS_SQL),
    (ep.landing_file_status, sql.LANDING_FILE_STATUS_SQL),
    (ep.late_file_report, sql.LATE_FILE_REPORT_SQL),
    (ep.redelivered_files, sql.REDELIVERED_FILES_SQL),
    (ep.landed_sales_by_store, sql.LANDED_SALES_BY_STORE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_landing_job_matches_sql(spark, data_root, folder_name, job, query):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(job(spark, folder), duck_for(folder), query)
