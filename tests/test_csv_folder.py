"""Delivered files read line by line. All files are made up for the tests."""

from __future__ import annotations

import random

from tests.test_store import _warehouse
from tidewater.plans import layers
from tidewater.sources.csv_folder import read_lines


def write(folder, files: dict[str, str]) -> dict[tuple[str, int], str]:
    """Writes the files and returns their lines by hand."""
    expected = {}
    for name, text in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        lines = text.split("\n")
        for i, line in enumerate(lines[:-1] if lines[-1] == "" else lines, 1):
            expected[name, i] = line
    return expected


def read(spark, folder):
    rows = read_lines(spark, str(folder)).collect()
    found = {(r.file_name, r.line_no): r.line for r in rows}
    assert len(found) == len(rows)
    return found


def test_only_line_feeds_end_a_line(spark, tmp_path):
    expected = write(tmp_path, {
        "a.csv": 'h1,h2\r\n1,"x\r\n\r\n\n  2,é\t\r3 ,4',
        "source_crm/b c+d%20é.csv": "one\ntwo\n",
        "source_crm/deep/blank.csv": "\n\n",
        "source_crm/empty.csv": "",
        "one.csv": "header",
    })
    assert read(spark, tmp_path) == expected


def test_numbers_go_on_over_splits(spark, tmp_path):
    """Files far larger than one split, with lines of very different lengths."""
    rng = random.Random(4)
    files = {f"{n}.csv": "\n".join("x" * rng.choice([0, 1, 7, 300]) + str(i) * rng.randint(0, 1) for i in range(3000)) for n in range(3)}
    expected = write(tmp_path, files)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert read(spark, tmp_path) == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_bronze_tables_come_from_the_files(spark, tmp_path):
    head = "id,cat,subcat,maintenance\r\n"
    write(tmp_path, {
        "source_erp/PX_CAT_G1V2.csv": head + "AA_BB,Tents,Domes,Yes\r\nAA_CC,Tents\r\nAA_DD,,Poles,No",
        "source_erp/PX_CAT_G1V2_broken.csv": head + "x\r\n" * 11 + "AA_EE,Tents,Flies,No\r\n",
        "notes.csv": "unknown\n1\n",
    })
    wh = _warehouse(spark)
    lines = layers.load_csv_folder(wh, str(tmp_path))
    assert lines.count() == 4 + 13 + 2
    assert sorted(map(tuple, wh.table("bronze", "erp_px_cat_g1v2").collect())) == [("AA_BB", "Tents", "Domes", "Yes"), ("AA_DD", None, "Poles", "No")]
    assert wh.table("bronze", "rejected_lines").count() == 13
