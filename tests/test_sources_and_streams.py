"""CSV reading, ingest, model store, incremental upsert and streaming jobs,
on small inputs built by the tests (all text made up for the tests)."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from marketlens.plans.orders import orders_obt
from marketlens.sources.csv import read_raw_csv
from marketlens.sources.ingest import (MissingRawFiles, ingest_dataset, read_catalog_table,
                                       write_catalog_table)
from marketlens.sources.raw import RAW_TABLES, RawTables
from marketlens.sources.store import MODEL_ORDER, ModelStore, VersionedModelStore
from marketlens.streaming import feeds

from compare import assert_rows_equal, spark_rows
from rawdata import customer, frame, line, order, payment, raw, review


@pytest.fixture()
def workdir():
    path = tempfile.mkdtemp(prefix="marketlens-test-")
    yield path
    shutil.rmtree(path, ignore_errors=True)


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_csv_reader_keeps_text_and_nulls_tokens(spark, workdir):
    text = ('id,zip,note\n'
            '1,007,"a, quoted ""word"""\n'
            '2,NA,"two\r\nlines"\n'
            '3,,  spaced  \n'
            '4,null,Olá \U0001F600\n'
            '4,null,Olá \U0001F600\n')
    df = read_raw_csv(spark, _write(os.path.join(workdir, "t.csv"), text))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string"] * 3
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("1", "007", 'a, quoted "word"'), ("2", None, "two\r\nlines"), ("3", None, "  spaced  "),
                    ("4", None, "Olá \U0001F600"), ("4", None, "Olá \U0001F600")]


def test_csv_reader_fails_on_short_or_long_record(spark, workdir):
    short = _write(os.path.join(workdir, "short.csv"), "a,b,c\n1,2,3\n4,5\n")
    with pytest.raises(Exception):
        read_raw_csv(spark, short).collect()
    long = _write(os.path.join(workdir, "long.csv"), "a,b,c\n1,2,3\n4,5,6,7\n")
    with pytest.raises(Exception):
        read_raw_csv(spark, long).collect()


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_large_csv_file_is_split_between_quoted_line_breaks(spark, workdir, ending):
    # Made-up texts: breaks, commas and quotes inside quotes, a lone quote in a plain field, and one text longer than a part.
    texts = ['"a\r\nb, ""c""\n"', "plain", '5" pipe', '"x\n\n,""\n,y"', '""', '"' + "long, line\n" * 300 + '"']
    values = ["a\r\nb, \"c\"\n", "plain", '5" pipe', 'x\n\n,"\n,y', None, "long, line\n" * 300]
    path = os.path.join(workdir, "texts.csv")
    with open(path, "w", newline="") as f:
        f.write("id,text,more" + ending + "".join(f"{i},{texts[i % 6]},z{ending}" for i in range(600)))
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("mapreduce.input.fileinputformat.split.maxsize", "1500")
    try:
        df = read_raw_csv(spark, path)
        assert df.rdd.getNumPartitions() > 100
        assert sorted(map(tuple, df.collect())) == sorted((str(i), values[i % 6], "z") for i in range(600))
    finally:
        hadoop.unset("mapreduce.input.fileinputformat.split.maxsize")


def test_ingest_names_every_missing_file_and_writes_nothing(spark, workdir):
    src = os.path.join(workdir, "exports")
    os.makedirs(src)
    _write(os.path.join(src, "shop_orders.csv"), "order_id\n1\n")
    target = os.path.join(workdir, "raw")
    with pytest.raises(MissingRawFiles) as err:
        ingest_dataset(spark, src, target)
    for t in RAW_TABLES[1:]:
        assert f"{t}.csv" in str(err.value)
    assert not os.path.exists(target)


def test_ingest_loads_and_reruns_identically(spark, workdir):
    src = os.path.join(workdir, "exports")
    os.makedirs(src)
    for t in RAW_TABLES:
        _write(os.path.join(src, f"{t}.csv"), "k,v\n1,x\n2,\n2,\n")
    target = os.path.join(workdir, "raw")
    first = {r["table"]: r["rows"] for r in ingest_dataset(spark, src, target).collect()}
    assert first == {t: 3 for t in RAW_TABLES}
    before = spark_rows(spark.read.parquet(os.path.join(target, "orders.parquet".replace("orders", "shop_orders"))))[1]
    again = {r["table"]: r["rows"] for r in ingest_dataset(spark, src, target).collect()}
    assert again == first
    after = spark_rows(spark.read.parquet(os.path.join(target, "shop_orders.parquet")))[1]
    assert_rows_equal(before, after)
    with pytest.raises(Exception):
        ingest_dataset(spark, src, target, if_exists="fail")


def _small_raw(spark):
    return raw(spark,
               shop_orders=[order("o1", "c1", "2022-01-01 10:00:00"), order("o2", "c2", "2022-03-01 10:00:00"),
                            order("o3", "c1", "2022-05-01 10:00:00")],
               shop_customers=[customer("c1", "u1"), customer("c2", "u2")],
               order_lines=[line("o1", 1, "10.00"), line("o2", 1, "5.00", product="p2"), line("o3", 1, "7.00")],
               order_payments=[payment("o1", "11.00"), payment("o2", "6.00"), payment("o3", "8.00")],
               order_reviews=[review("o1", 5), review("o2", 1, "r2")],
               products=[{"product_id": "p1", "product_category_name": "cama"}],
               category_names=[{"product_category_name": "cama", "product_category_name_english": "bed"}])


def test_model_store_builds_in_order_and_reruns(spark, workdir):
    store = ModelStore(spark, os.path.join(workdir, "models"))
    r = _small_raw(spark)
    counts = store.materialize(r).collect()
    assert [c["model"] for c in counts] == list(MODEL_ORDER)
    assert {c["model"]: c["rows"] for c in counts}["orders_obt"] == 3
    first = spark_rows(store.read("user_rfm"))[1]
    store.materialize(r)
    assert_rows_equal(first, spark_rows(store.read("user_rfm"))[1])


MODEL_ATTRIBUTES = {"orders_obt": "obt", "items_atomic": "items", "user_first_order": "first_order",
                    "user_first_order_categories": "first_categories", "user_metrics": "metrics", "user_rfm": "rfm"}


def test_every_build_of_the_models_stays_readable(spark, workdir):
    store = VersionedModelStore(spark, os.path.join(workdir, "models"))
    small = _small_raw(spark)
    store.materialize(small)
    first = store.read("orders_obt")
    more = RawTables.from_frames(spark, **{t: small.table(t) for t in RAW_TABLES} | {"order_reviews": frame(spark, "order_reviews", [review("o1", 1), review("o2", 1, "r2")])})
    store.materialize(more)
    assert {r.order_id: r.review_score for r in first.collect()} == {"o1": 5, "o2": 1, "o3": None}
    assert {r.order_id: r.review_score for r in store.read("orders_obt").collect()} == {"o1": 1, "o2": 1, "o3": None}
    found = {r.model: tuple(r)[1:] for r in store.changes(1, 2).collect()}
    assert found["orders_obt"] == (3, 3, 2, 1, 1) and found["user_metrics"] == (2, 2, 2, 0, 0)
    # A build that stops before its end leaves the last complete version current.
    store.write("orders_obt", first.limit(0))
    assert VersionedModelStore(spark, store.root).read("orders_obt").count() == 3


def _stage(spark, table, rows, folder, parts):
    df = frame(spark, table, rows)
    df.repartition(parts).write.mode("overwrite").parquet(folder)


def test_review_stream_restarts_without_double_counting(spark, workdir):
    src = os.path.join(workdir, "reviews")
    job = os.path.join(workdir, "job")
    first = [review("o1", 4, "r1"), review("o2", 5, "r2")]
    later = [review("o1", 2, "r3"), review("o1", 5, "r4"), review("o3", 3, "r5")]
    _stage(spark, "order_reviews", first, os.path.join(src, "a"), 1)
    feeds.stream_review_rollup(spark, os.path.join(src, "*"), job, files_per_batch=1)
    feeds.stream_review_rollup(spark, os.path.join(src, "*"), job, files_per_batch=1)  # restart, nothing new
    _stage(spark, "order_reviews", later, os.path.join(src, "b"), 2)
    feeds.stream_review_rollup(spark, os.path.join(src, "*"), job, files_per_batch=1)
    got = sorted(tuple(r) for r in feeds.review_rollup_table(spark, job).collect())
    assert got == [("o1", 2, 3), ("o2", 5, 1), ("o3", 3, 1)]


def test_daily_order_stream_counts_late_arrivals(spark, workdir):
    src = os.path.join(workdir, "orders")
    job = os.path.join(workdir, "job")
    _stage(spark, "shop_orders", [order("o1", "c1", "2022-01-01 10:00:00"),
                                  order("o2", "c1", "2022-01-02 10:00:00", delivered="2022-01-20 00:00:00")],
           os.path.join(src, "a"), 1)
    feeds.stream_daily_orders(spark, os.path.join(src, "*"), job)
    _stage(spark, "shop_orders", [order("o3", "c1", "2022-01-01 23:00:00", status="shipped")],
           os.path.join(src, "b"), 1)
    feeds.stream_daily_orders(spark, os.path.join(src, "*"), job)
    got = sorted((str(r["purchase_date"]), r["orders"], r["delivered_orders"], r["late_orders"])
                 for r in feeds.daily_orders_table(spark, job).collect())
    assert got == [("2022-01-01", 2, 1, 0), ("2022-01-02", 1, 1, 1)]


def test_obt_stream_picks_up_children_arriving_late(spark, workdir):
    full = _small_raw(spark)
    expected = spark_rows(orders_obt(full.orders, full.customers, full.lines, full.payments, full.reviews))[1]
    srcs = {t: os.path.join(workdir, "src", t) for t in
            ("shop_orders", "shop_customers", "order_lines", "order_payments", "order_reviews")}
    job = os.path.join(workdir, "job")
    # First wave: a review and a line arrive before their orders exist.
    _stage(spark, "order_reviews", [review("o2", 1, "r2")], os.path.join(srcs["order_reviews"], "a"), 1)
    _stage(spark, "order_lines", [line("o1", 1, "10.00")], os.path.join(srcs["order_lines"], "a"), 1)
    _stage(spark, "shop_orders", [order("o1", "c1", "2022-01-01 10:00:00")], os.path.join(srcs["shop_orders"], "a"), 1)
    globbed = {t: os.path.join(p, "*") for t, p in srcs.items()}
    for t, p in srcs.items():
        os.makedirs(os.path.join(p, "empty"), exist_ok=True)
    _, store = feeds.stream_obt_refresh(spark, globbed, job, buckets=4)
    # Second wave, after a restart: everything else, including an old review.
    _stage(spark, "shop_orders", [order("o2", "c2", "2022-03-01 10:00:00"), order("o3", "c1", "2022-05-01 10:00:00")],
           os.path.join(srcs["shop_orders"], "b"), 1)
    _stage(spark, "shop_customers", [customer("c1", "u1"), customer("c2", "u2")],
           os.path.join(srcs["shop_customers"], "b"), 1)
    _stage(spark, "order_lines", [line("o2", 1, "5.00", product="p2"), line("o3", 1, "7.00")],
           os.path.join(srcs["order_lines"], "b"), 1)
    _stage(spark, "order_payments", [payment("o1", "11.00"), payment("o2", "6.00"), payment("o3", "8.00")],
           os.path.join(srcs["order_payments"], "b"), 1)
    _stage(spark, "order_reviews", [review("o1", 5)], os.path.join(srcs["order_reviews"], "b"), 1)
    _, store = feeds.stream_obt_refresh(spark, globbed, job, buckets=4)
    assert_rows_equal(spark_rows(store.table())[1], expected)


def test_catalog_tables_reject_injected_names_and_honour_modes(spark):
    df = frame(spark, "sellers", [{"seller_id": "s1", "seller_state": "SP"}])
    for bad in ("raw; DROP TABLE x", "raw.x", "1raw", "", "a-b"):
        with pytest.raises(ValueError):
            write_catalog_table(df, bad, "sellers")
        with pytest.raises(ValueError):
            write_catalog_table(df, "rawdb", bad)
    assert write_catalog_table(df, "rawdb", "sellers") == "rawdb.sellers"
    write_catalog_table(df, "rawdb", "sellers", "append")
    assert read_catalog_table(spark, "rawdb", "sellers", require_rows=True).count() == 2
    write_catalog_table(df, "rawdb", "sellers")
    assert read_catalog_table(spark, "rawdb", "sellers").count() == 1
    with pytest.raises(Exception):
        write_catalog_table(df, "rawdb", "sellers", "fail")
    write_catalog_table(df.limit(0), "rawdb", "empty_sellers")
    with pytest.raises(ValueError):
        read_catalog_table(spark, "rawdb", "empty_sellers", require_rows=True)


def test_stored_models_hold_the_expected_rows(spark, sf_dir, duck, workdir):
    from compare import assert_same
    store = ModelStore(spark, os.path.join(workdir, "models"))
    store.materialize(RawTables(spark, sf_dir))
    for model, view in (("orders_obt", "obt"), ("items_atomic", "items"), ("user_first_order", "first_order"),
                        ("user_first_order_categories", "first_categories"), ("user_metrics", "metrics"), ("user_rfm", "rfm")):
        assert_same(store.read(model), duck, f"SELECT * FROM {view}")
