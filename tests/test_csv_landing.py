"""CSV extracts with awkward values and broken records, made up for the test."""

import datetime as dt
import os

import pytest

from tillroll import jobs
from tillroll.sources.layers import read_table
from tillroll.sources.raw import read_csv_records

STORES = [
    ("ST-1", ' padded , "quoted" ', "line\nbreak\r\nagain", "back\\slash\\"),
    ("ST-2", "n/a", None, "Österreich"),
    ("ST-2", "n/a", None, "Österreich"),
    (None, "2.0", "01-02-2020", None),
]
FILES = {
    "categories": "category_id,category_name\nCAT-1,Phones\nCAT-2\nCAT-3,a,b\n,\n",
    "products": 'Product_ID,Product_Name,Category_ID,Launch_Date,Price\nP-1,"5"" phone, black",CAT-1,2022-3-5,"1,299.00"\n',
    "sale_txns": "sale_id,sale_date,store_id,product_id,quantity,loaded_at\n"
    "TX-1,x,ST-1,P-1,two,2023-01-02T03:04:05.678901Z\n"
    'TX-2,2023-01-01,ST-1,"P-1,\n""x""",1,n/a\n'
    "TX-3,2023-01-01,ST-1,P-1,1,\n",
    "warranty_claims": "claim_id,claim_date,sale_id,repair_status,loaded_at\n",
}


def _quoted(value):
    return "" if value is None else '"' + value.replace('"', '""') + '"'


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    for name, text in FILES.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    # One extract comes as a folder of files, each with its own header.
    os.mkdir(folder / "stores.csv")
    for i, rows in enumerate((STORES[:2], STORES[2:])):
        lines = [",".join(map(_quoted, row)) for row in rows]
        (folder / "stores.csv" / f"part-{i}.csv").write_bytes("\n".join(["Store_ID,Store_Name,City,Country", *lines, ""]).encode())
    return str(folder)


def test_whole_records_arrive_unchanged(spark, landing, scratch):
    for _ in range(2):
        totals = {(r.table_name, r.column_name): (r.row_count, r.filled, r.characters) for r in jobs.csv_ingest(spark, landing, scratch).collect()}
    stores = [tuple(r) for r in read_table(spark, scratch, "bronze", "stores").collect()]
    assert sorted(stores, key=str) == sorted(STORES, key=str)
    assert read_table(spark, scratch, "bronze", "products").first().Product_Name == '5" phone, black'
    sales = {r.sale_id: r.loaded_at for r in read_table(spark, scratch, "bronze", "sale_txns").collect()}
    assert sales == {"TX-1": dt.datetime(2023, 1, 2, 3, 4, 5, 678901), "TX-3": None}
    assert len(totals) == 22
    assert totals["stores", "city"] == (4, 2, sum(len(r[2] or "") for r in STORES))
    assert totals["sale_txns", "loaded_at"] == (2, 1, None) and totals["warranty_claims", "claim_id"] == (0, 0, 0)


def test_broken_records_go_to_quarantine(spark, landing, scratch):
    found = sorted(tuple(r) for r in jobs.csv_quarantine(spark, landing, scratch).collect())
    assert found == [
        ("categories", "CAT-2", "too_few_fields", "CAT-2"),
        ("categories", "CAT-3", "too_many_fields", "CAT-3,a,b"),
        ("sale_txns", "TX-2", "bad_value", 'TX-2,2023-01-01,ST-1,"P-1,\n""x""",1,n/a'),
    ]
    assert read_table(spark, scratch, "quarantine", "csv_records").count() == 3
    assert [r.category_id for r in read_table(spark, scratch, "bronze", "categories").orderBy("category_id").collect()] == [None, "CAT-1"]


LINES = ['CAT-{},"a ""{}"", b"', "CAT-{}", "CAT-{},a,b{}", '"",', ",é{}", "CAT-{}, padded "]


@pytest.mark.parametrize(
    ("extra", "split"),
    [
        ("", True),
        ('CAT-x,"two\nlines"\n', False),
        ('CAT-x,"ends, in a quote ""\n"\n', False),
        ('CAT-x,5" phone,"two\nlines"\n', False),
        ("  \n", False),
        ("CAT-x\r\n", True),
        ("\r\n", False),
    ],
)
def test_large_files_are_split_if_every_line_is_a_record(spark, tmp_path, extra, split):
    lines = "".join(LINES[i % len(LINES)].replace("{}", str(i)) + "\n" for i in range(3000))
    (tmp_path / "categories.csv").write_bytes(("category_id,category_name\n" + lines + extra + lines).encode())
    path = str(tmp_path / "categories.csv")
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        whole = read_csv_records(spark, path, "categories")
        large = read_csv_records(spark, path, "categories", whole_file_bytes=10_000)
        assert whole.rdd.getNumPartitions() == 1
        assert (large.rdd.getNumPartitions() > 5) == split
        rows = sorted(map(tuple, large.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    assert len(rows) == 6000 + bool(extra)
    assert rows == sorted(map(tuple, whole.collect()), key=str)
