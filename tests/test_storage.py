import os

import pytest

from tessera.plans import storage as st
from tessera.sources import store
from tessera.sources.tables import SCHEMAS
from compare import assert_same


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_store_round_trip(spark, request, scale):
    d = request.getfixturevalue(scale)
    assert_same(st.partitioned_trade_store(spark, d), st.PARTITIONED_TRADE_STORE_SQL, d)


def test_month_directories_are_zero_padded(spark, small, tmp_path):
    path = st.write_trade_store(spark, small, str(tmp_path / "s"))
    years = [x for x in os.listdir(path) if x.startswith("year=")]
    months = os.listdir(os.path.join(path, years[0]))
    assert all(len(m) == len("month=01") for m in months if m.startswith("month="))
    df = store.read_month_store(spark, path, SCHEMAS["bond_trades"])
    assert dict(df.dtypes)["month"] == "int" and dict(df.dtypes)["year"] == "int"


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_scan_months(spark, request, scale):
    d = request.getfixturevalue(scale)
    assert_same(st.scan_partitioned_months(spark, d), st.SCAN_PARTITIONED_MONTHS_SQL, d, key=["year", "month"])


def test_scan_months_prunes_partitions(spark, small, tmp_path):
    path = st.write_trade_store(spark, small, str(tmp_path / "s"))
    plan = st.count_months(spark, path, [(2020, 3)])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan.split("PartitionFilters")[1][:300]


def test_ingest_and_reprocess_library(spark, small, tmp_path):
    raw = spark.read.schema(SCHEMAS["bond_trades"]).parquet(f"{small}/bond_trades.parquet")
    target = str(tmp_path / "t")
    store.write_month_store(raw.where("year = 2016 and month = 1").limit(5), target)
    before = spark.read.parquet(target).count()
    once = st.ingest_trade_months(spark, raw, target).count()
    twice = st.ingest_trade_months(spark, raw, target).count()
    jan16 = raw.where("year = 2016 and month = 1").count()
    assert once == twice == raw.count() - jan16 + before
    table = str(tmp_path / "r")
    store.write_month_store(raw, table)
    a = st.reprocess_trade_months(spark, table, (2019, 6), (2019, 7)).count()
    b = st.reprocess_trade_months(spark, table, (2019, 6), (2019, 7)).count()
    assert a == b
    out = spark.read.parquet(table).where("year = 2019 and month in (6, 7)")
    assert out.where("cntra_mp_id = 'D' and rpt_side_cd = 'B'").count() == 0
    assert out.count() == out.select("msg_id").distinct().count()


def test_named_dataset(spark, small):
    from tessera.plans.bonds import BOND_TRADE_CLEANING_SQL
    got = st.named_dataset_publish(spark, small)
    sql = f"SELECT msg_id, bond_id, trd_exctn_dt, price, volume FROM ({BOND_TRADE_CLEANING_SQL})"
    assert_same(got, sql, small, key=["msg_id"])
    assert spark.catalog.tableExists("bonds.clean_trades")


def test_emptied_months_are_gone(spark, tmp_path):
    # made-up reports: dealer purchases only in February, which reprocessing removes
    rows = [(1, 1, "C", "B"), (2, 2, "D", "B"), (3, 3, "C", "S"), (4, 12, "D", "B")]
    raw = spark.createDataFrame([tuple({"msg_id": i, "year": 2020, "month": m, "cntra_mp_id": c, "rpt_side_cd": s}.get(f.name) for f in SCHEMAS["bond_trades"]) for i, m, c, s in rows], SCHEMAS["bond_trades"])
    path = str(tmp_path / "t")
    store.write_month_store(raw, path)
    for _ in range(2):
        got = st.reprocess_trade_months(spark, path, (2020, 1), (2020, 3))
        assert sorted((r.msg_id, r.month) for r in got.collect()) == [(1, 1), (3, 3), (4, 12)]
    assert store.stored_months(spark, path).count() == 3
    store.replace_months(raw.where("month = 1"), path)
    assert [r.msg_id for r in store.read_month_store(spark, path, raw.schema).collect()] == [1]


def test_year_slices_hold_every_row_once():
    import duckdb
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT NULL::DATE AS d UNION ALL SELECT DATE '2010-06-15' + INTERVAL (100 * i) DAY FROM range(40) r(i)")
    for years in ([2014, 2012, 2013], [2013], []):
        slices = st.year_slices("d", years)
        assert con.execute("SELECT " + ", ".join(f"count(*) FILTER (WHERE {s})" for s in slices) + " FROM t").fetchone()[-1] == 1
        assert con.execute("SELECT count(*) FROM t WHERE " + " + ".join(f"coalesce(({s})::INT, 0)" for s in slices) + " = 1").fetchone()[0] == 41


def test_publishing_again_replaces_rows_and_columns(spark):
    name = "published_twice"
    first = st.publish_table(spark.range(3), name)
    second = st.publish_table(spark.range(5), name)
    assert first != second and spark.table(name).count() == 5
    st.publish_table(spark.range(2).selectExpr("id", "id * 2 AS twice"), name)
    assert spark.table(name).columns == ["id", "twice"] and spark.table(name).count() == 2


def test_new_months_are_written_once(spark, tmp_path, monkeypatch):
    raw = spark.createDataFrame([tuple({"msg_id": i, "year": 2020, "month": m}.get(f.name) for f in SCHEMAS["bond_trades"]) for i, m in ((1, 1), (2, 2), (2, 2), (3, 3))], SCHEMAS["bond_trades"])
    path = str(tmp_path / "t")
    store.write_month_store(raw.where("month = 1"), path)
    written, overwrite = [], store.overwrite_partitions
    monkeypatch.setattr(store, "overwrite_partitions", lambda df, to: written.append(df) or overwrite(df, to))
    for _ in range(2):
        got = st.ingest_trade_months(spark, raw.union(raw.where("month = 1")), path)
        assert sorted(r.msg_id for r in got.collect()) == [1, 2, 2, 3]
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
