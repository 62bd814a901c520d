"""Tables in several files, partly written tables, repeated files and damaged documents."""

from __future__ import annotations

import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from surtidor.functions.payload import document_list_size, list_elements
from surtidor.plans import jobs as queries
from surtidor.plans import refresh as jobs
from surtidor.plans import reports
from surtidor.plans.warehouse import Warehouse
from surtidor.streaming import jobs as streams
from tests.fixtures import at, raw_rows, station

SEEDED = ("raw_captures", "station_registry", "price_history", "gold_stations", "etl_runs")


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def split_tables(spark, data_dir, tmp_path_factory):
    """The small tables, each stored as a folder of three files."""
    root = str(tmp_path_factory.mktemp("split"))
    for name in ("raw_captures", "landed_docs", "price_history", "station_registry", "gold_stations", "etl_runs"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_streams_read_tables_of_several_files(spark, split_tables):
    assert _bag(streams.stream_current_prices(spark, split_tables)) == _bag(reports.current_prices(spark, split_tables))
    landed = streams.stream_ingest_captures(spark, split_tables).select("ingestion_id")
    assert _bag(landed) == _bag(queries.ingest_landed_captures(spark, split_tables).select("ingestion_id"))


def test_refresh_completes_partly_written_facts(spark, data_dir, scratch):
    clean = Warehouse(spark, f"{scratch}/clean", seed=f"{data_dir}/sf0.001", seeded=SEEDED)
    assert jobs.refresh(clean) == "OK"
    day = clean.read("gold_facts", with_partition=True).agg(F.min("capture_date")).first()[0]
    torn = Warehouse(spark, f"{scratch}/torn", seed=f"{data_dir}/sf0.001", seeded=SEEDED)
    torn.read("gold_facts")
    shutil.copytree(f"{clean.path('gold_facts')}/capture_date={day}", f"{torn.path('gold_facts')}/capture_date={day}")
    assert jobs.refresh(torn) == "OK"
    assert _bag(torn.read("gold_facts")) == _bag(clean.read("gold_facts"))


def test_files_ingested_twice_leave_every_table_unchanged(spark, data_dir, scratch):
    files = spark.read.parquet(f"{data_dir}/sf0.001/landed_docs.parquet")
    wh = Warehouse(spark, scratch)
    jobs.ingest_landed(wh, files)
    before = {name: _bag(wh.read(name)) for name in ("raw_captures", "quarantine", "ingestion_log")}
    jobs.ingest_landed(wh, files)
    assert {name: _bag(wh.read(name)) for name in before} == before


def test_documents_with_text_after_them_hold_no_list(spark):
    # Made-up documents, most of them damaged on purpose.
    good = '{"ListaEESSPrecio": [{"IDEESS": "1"}]}'
    texts = {good: 1, good + " xyz": None, good + good: None, good + "}": None, good + "]": None, good + ",": None, good[:-1]: None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed, size, _ = document_list_size("t")
    for row in rows.select("t", F.size(list_elements("t")).alias("n"), parsed.alias("parsed"), size.alias("size")).collect():
        assert (row.n, row["size"], row.parsed) == (texts[row.t], texts[row.t], texts[row.t] is not None), row.t


def test_second_copy_of_a_loaded_capture_is_loaded(spark, scratch):
    # Two made-up copies of one capture list different stations.
    when = at(2025, 12, 1)
    copies = [[station(i, "A", "M", "P", None, None, "1,400")] for i in ("1", "2")]
    wh = Warehouse(spark, scratch)
    for items in copies:
        wh.append("raw_captures", raw_rows(spark, [("c", when, items)]))
        assert jobs.refresh(wh) == "OK"
    assert sorted(r.ideess for r in wh.read("gold_facts").collect()) == ["1", "2"]
    assert jobs.pending_captures(wh).isEmpty()


def test_half_written_station_table_leaves_the_one_before(spark, data_dir, scratch):
    wh = Warehouse(spark, scratch, seed=f"{data_dir}/sf0.001", seeded=SEEDED)
    before = _bag(wh.read("gold_stations"))
    broken = wh.read("gold_stations").withColumn("ideess", F.when(F.col("ideess") > "5", F.col("ideess")))
    with pytest.raises(Exception, match="NULL in required column"):
        wh.replace("gold_stations", broken)
    again = Warehouse(spark, scratch, seed=f"{data_dir}/sf0.001", seeded=SEEDED)
    assert before and _bag(again.read("gold_stations")) == before
