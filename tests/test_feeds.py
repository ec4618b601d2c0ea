"""Reading feeds bound to their declared schemas."""

import os
import tempfile

import pytest

from dockflow.sources.feeds import FeedSchemaError, read_feed

HEADER = "order_id,customer_id,order_date,promised_ship_date,order_value,item_count,order_channel,priority_flag,status\n"


def _csv(body: str) -> str:
    folder = tempfile.mkdtemp(prefix="dockflow-csv-")
    path = os.path.join(folder, "orders_master.csv")
    with open(path, "w") as fh:
        fh.write(HEADER + body)
    return path


def test_csv_nulls_and_literal_quotes(spark):
    path = _csv('1,,2024-01-01,\\N,10.50,2,"web",0,placed\n')
    row = read_feed(spark, path, "orders", fmt="csv").collect()[0]
    assert row.order_id == 1
    assert row.customer_id is None
    assert row.promised_ship_date is None
    assert row.order_channel == '"web"'


def test_csv_bad_value_fails_the_load(spark):
    path = _csv("1,5,2024-01-01,2024-01-02,10.50,zz,web,0,placed\n")
    with pytest.raises(Exception):
        read_feed(spark, path, "orders", fmt="csv").collect()


def test_parquet_missing_column_is_rejected(spark):
    folder = tempfile.mkdtemp(prefix="dockflow-pq-")
    spark.createDataFrame([(1, 2)], "order_id long, customer_id long").write.parquet(folder + "/t")
    with pytest.raises(FeedSchemaError):
        read_feed(spark, folder + "/t", "orders")


def test_parquet_wrong_type_is_rejected(spark, small):
    with pytest.raises(FeedSchemaError):
        read_feed(spark, os.path.join(small, "customers_master.parquet"), "orders")
