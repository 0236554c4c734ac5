"""Readers with declared schemas, CSV exports and the staging load."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martforge.plans.marts import load_raw_tables
from martforge.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from martforge.sources.tables import SchemaMismatch, read_questions, read_raw_csv, read_table
from tests.conftest import data_path


def test_read_table_rejects_missing_column_and_wrong_type(spark):
    folder = tempfile.mkdtemp(prefix="schema-")
    pq.write_table(pa.table({"seller_id": ["s1"], "seller_city": ["x"], "seller_state": ["SP"]}),
                   os.path.join(folder, "mkt_sellers.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column seller_zip_code_prefix"):
        read_table(spark, folder, "mkt_sellers")
    pq.write_table(pa.table({"seller_id": ["s1"], "seller_zip_code_prefix": ["01001"], "seller_city": ["x"],
                             "seller_state": ["SP"]}), os.path.join(folder, "mkt_sellers.parquet"))
    with pytest.raises(SchemaMismatch, match="seller_zip_code_prefix is string"):
        read_table(spark, folder, "mkt_sellers")


def test_read_raw_csv_with_bom_crlf_and_multiline_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "translation.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("﻿product_category_name,product_category_name_english\r\n")
        f.write("beleza_saude,health_beauty\r\n")
        f.write('"pet_shop","pet\r\nshop ""quoted"""\r\n')
    df = read_raw_csv(spark, path, RAW_SCHEMAS["category_translation"], multi_line=True, line_sep="\r\n")
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("beleza_saude", "health_beauty"), ("pet_shop", 'pet\r\nshop "quoted"')]


def test_load_raw_tables_counts_every_row(spark, scratch_dir):
    root = data_path("odd")
    got = {r["table_name"]: r["row_count"] for r in load_raw_tables(spark, root, out_dir=scratch_dir).collect()}
    expected = {name: pq.ParquetFile(os.path.join(root, f"{name}.parquet")).metadata.num_rows for name in RAW_TABLES}
    assert got == expected
    # The staging copies hold the rows unchanged.
    staged = spark.table("stg_mkt_reviews")
    assert staged.exceptAll(read_table(spark, root, "mkt_reviews")).count() == 0
    assert staged.count() == expected["mkt_reviews"]


def test_read_questions_from_csv_export(spark):
    folder = tempfile.mkdtemp(prefix="questions-")
    path = os.path.join(folder, "questions.csv")
    # Two made-up questions in the export's header layout.
    with open(path, "w", encoding="utf-8") as f:
        f.write("id,question,expected_sql,Category,Difficulty,Business Rule Tested\n")
        f.write('1,"Total GMV, first quarter?",,Aggregation,Easy,"completed only"\n')
        f.write('2,"Orders in ""January""?",,Aggregation,Easy,local time\n')
    rows = read_questions(spark, path).collect()
    assert [r["id"] for r in rows] == [1, 2]
    assert rows[0]["question"] == "Total GMV, first quarter?" and rows[1]["question"] == 'Orders in "January"?'
    assert rows[0]["category"] == "Aggregation" and rows[0]["expected_sql"] is None
    assert read_questions(spark, data_path("sf0.001")).count() == 40
