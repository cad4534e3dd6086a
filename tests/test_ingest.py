"""Tests for ingesting CSV exports and writing CSV and JSON output."""

import json
import random
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marketlens.jobs import ingest
from marketlens.sources.csv import read_csv
from marketlens.sources.formats import CSV
from marketlens.sources.records import read_lines
from marketlens.sources.schemas import EXPORT_SCHEMAS, SCHEMAS
from marketlens.sources.tables import DataFolder
from tests.support import (
    assert_same_rows,
    settings,
    table,
    collect_sorted_tuples,
    write_exports,
)


def empty_as_null(df):
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: F.nullif(name, F.lit("")) for name in string_columns})


def test_ingest_loads_exports_unchanged_and_is_idempotent(
    spark, store, awkward, tmp_path
):
    folder = write_exports(awkward, tmp_path / "exports")
    ingest.ingest(store, folder)
    statuses = ingest.ingest(store, folder)
    assert statuses.pop("raw_geolocation") == "missing"
    assert set(statuses.values()) == {"loaded"} and len(statuses) == 8
    for name in statuses:
        assert_same_rows(
            store[name], empty_as_null(DataFolder(spark, awkward.folder)[name])
        )
    json_paths = Path(store.folders("products_json")[0]).glob("*.json")
    records = [
        json.loads(line)
        for path in json_paths
        for line in path.read_text().splitlines()
    ]
    assert sorted(records, key=str) == sorted(
        store["raw_products"].toArrow().to_pylist(), key=str
    )


def test_ingest_reports_malformed_exports_and_preserves_existing_tables(
    spark, store, tmp_path
):
    store.replace({"raw_payments": table(spark, "raw_payments", [{}])})
    # Synthetic test files; payments.csv and sellers.csv are deliberately malformed.
    header = ",".join(SCHEMAS["raw_payments"].names)
    (tmp_path / "payments.csv").write_text(f"{header}\no1,first,voucher,1,5.00\n")
    (tmp_path / "sellers.csv").write_text("seller_id,colour\ns1,red\n")
    header = ",".join(EXPORT_SCHEMAS["raw_geolocation"].names)
    (tmp_path / "geolocation.csv").write_text(f"{header}\n00123,-1.5,,,\n,,,,\n")
    report = ingest.ingest_report(store, ingest.ingest(store, str(tmp_path)))
    actual = {name: tuple(fields) for name, *fields in report.collect()}
    assert (
        actual["raw_payments"] == actual["raw_sellers"] == ("failed", None, None, None)
    )
    assert actual["raw_orders"] == ("missing", None, None, None)
    assert actual["raw_geolocation"] == ("loaded", 2, 8, 5)
    assert collect_sorted_tuples(store["raw_geolocation"])[1] == (
        "00123",
        -1.5,
        None,
        None,
        None,
    )
    assert store.names() == ["raw_geolocation", "raw_payments"]
    assert collect_sorted_tuples(store["raw_payments"], "payment_value") == [(110,)]


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize("first", ["seller_city", '"seller_city"'])
def test_read_csv_resolves_columns_by_name_with_byte_order_mark(
    spark, tmp_path, multi_line, first
):
    path = tmp_path / "sellers.csv"
    header = f"{first},extra,seller_id,seller_state,seller_zip_code_prefix"
    path.write_bytes(f'{header}\r\n"a, ""b""",x,#1,NA,007'.encode("utf-8-sig"))
    df = read_csv(spark, str(path), SCHEMAS["raw_sellers"], multi_line)
    assert collect_sorted_tuples(df) == [("#1", "007", "NA", 'a, "b"')]


def test_part_files_with_mismatched_headers_fail_instead_of_swapping_columns(
    store, tmp_path
):
    parts_dir = tmp_path / "geolocation.csv"
    parts_dir.mkdir()
    columns = EXPORT_SCHEMAS["raw_geolocation"].names
    (parts_dir / "1.csv").write_text(",".join(columns) + "\n1,2,3,4,5\n")
    (parts_dir / "2.csv").write_text(",".join(reversed(columns)) + "\n5,4,3,2,1\n")
    assert ingest.ingest(store, str(tmp_path))["raw_geolocation"] == "failed"


def test_load_reviews_replaces_newlines_in_messages(spark, store, awkward, tmp_path):
    reviews = ingest.load_reviews(store, write_exports(awkward, tmp_path / "exports"))
    messages = awkward.read("raw_reviews")["review_comment_message"].to_pylist()
    expected = sorted(message.replace("\n", " ") for message in messages if message)
    assert [
        m
        for (m,) in collect_sorted_tuples(reviews, "review_comment_message")
        if m is not None
    ] == expected
    assert store["fact_reviews"].count() == len(messages)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_file_is_read_in_multiple_splits(
    spark, dataset, tmp_path, line_end
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    folder = write_exports(dataset, tmp_path / "exports", line_end)
    assert (
        read_lines(session, f"{folder}/reviews.csv").select("piece").distinct().count()
        > 3
    )
    df = ingest.REVIEW_EXPORT.read(session, folder)
    assert_same_rows(
        df, empty_as_null(DataFolder(spark, dataset.folder)["raw_reviews"])
    )


# Synthetic raw CSV fields mapped to their expected parsed values.
CSV_QUOTING_CASES = {
    'tela de 5" boa': 'tela de 5" boa',
    'ends in 7"': 'ends in 7"',
    '"say ""hi"", twice"': 'say "hi", twice',
    '"one\r\ntwo\n\n,three"': "one\r\ntwo\n\n,three",
    '"\n"",""\n"': '\n","\n',
    '"a,\n"': "a,\n",
    '"' + "long,\n" * 90 + '"': "long,\n" * 90,
    "": None,
}


@pytest.mark.parametrize("split_bytes", [400, 2**27])
@pytest.mark.parametrize("place", ["1.csv", ""], ids=["file", "folder"])
def test_parsed_records_do_not_depend_on_split_size(
    spark, tmp_path, split_bytes, place
):
    records = [
        random.Random(seed).choices(list(CSV_QUOTING_CASES), k=2) for seed in range(40)
    ]
    for name, line_end in (("1.csv", "\r\n"), ("2.csv", "\n")):
        (tmp_path / name).write_bytes(
            line_end.join(["a,b", *map(",".join, records)]).encode()
        )
    expected = [
        tuple(CSV_QUOTING_CASES[field] for field in record) for record in records
    ]
    path = str(tmp_path / place)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        actual = read_csv(spark, path, multi_line=True).collect()
        num_partitions = (
            read_lines(spark, path).select(F.spark_partition_id()).distinct().count()
        )
    assert Counter(map(tuple, actual)) == Counter(expected if place else expected * 2)
    assert (num_partitions > 10) == (split_bytes == 400)


def test_read_csv_avoids_shuffle_without_multiline_fields(spark, tmp_path, plan_of):
    (tmp_path / "1.csv").write_bytes(b'id,city\r\n1,"Rio, RJ"\r\n2,5" wide\r\n')
    (tmp_path / "2.csv").write_bytes(b'id,city\n\n3,"say ""hi"""\n')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "12"}):
        df = read_csv(spark, str(tmp_path), multi_line=True)
        assert "hashpartitioning" not in plan_of(df)
        assert collect_sorted_tuples(df) == [
            ("1", "Rio, RJ"),
            ("2", '5" wide'),
            ("3", 'say "hi"'),
        ]


def test_read_csv_skips_only_first_record_of_single_line_and_multiline_files(
    spark, tmp_path
):
    bodies = ["1,Rio\n", '2,"Sao\nPaulo"\n', "id,city\n3,Natal\n", ""]
    for i, body in enumerate(bodies):
        (tmp_path / f"{i}.csv").write_text(f"id,city\n{body}")
    df = read_csv(spark, str(tmp_path), multi_line=True)
    assert collect_sorted_tuples(df) == [
        ("1", "Rio"),
        ("2", "Sao\nPaulo"),
        ("3", "Natal"),
        ("id", "city"),
    ]


def test_read_csv_rejects_file_not_starting_with_header(spark, tmp_path):
    (tmp_path / "1.csv").write_text("id,city\n" + "1,Rio\n" * 9)
    (tmp_path / "2.csv").write_text("2,Natal\nid,city\n")
    with pytest.raises(PySparkException, match="does not begin with the header"):
        read_csv(spark, str(tmp_path), multi_line=True).collect()


def test_read_csv_rejects_unterminated_quoted_field(spark, tmp_path):
    (tmp_path / "cut.csv").write_text('a,b\n1,"never\nclosed\n')
    with pytest.raises(PySparkException, match="ends inside a quoted field"):
        read_csv(spark, str(tmp_path), multi_line=True).collect()


def test_csv_round_trip_preserves_rows(spark, store, awkward):
    source = DataFolder(spark, awkward.folder)
    tables = {name: source[name] for name in ("raw_reviews", "raw_orders")}
    store.replace(tables, CSV)
    for name, df in tables.items():
        assert_same_rows(store[name], empty_as_null(df))
