import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import bonds
from tessera.functions.bonds import bisect_yield
from tessera.sources.tables import SCHEMAS
from compare import assert_same

CASES = [
    (bonds.bond_universe, bonds.BOND_UNIVERSE_SQL, ["bond_id"]),
    (bonds.enforce_trade_schema, bonds.ENFORCE_TRADE_SCHEMA_SQL, None),
    (bonds.remove_cancels_corrections, bonds.REMOVE_CANCELS_CORRECTIONS_SQL, ["msg_id"]),
    (bonds.remove_reversals, bonds.REMOVE_REVERSALS_SQL, ["msg_id"]),
    (bonds.remove_interdealer_duplicates, bonds.REMOVE_INTERDEALER_DUPLICATES_SQL, ["msg_id"]),
    (bonds.bond_trade_cleaning, bonds.BOND_TRADE_CLEANING_SQL, ["msg_id"]),
    (bonds.daily_bond_panel, bonds.DAILY_BOND_PANEL_SQL, ["bond_id", "trd_exctn_dt"]),
    (bonds.bond_cashflow_schedule, bonds.BOND_CASHFLOW_SCHEDULE_SQL, ["bond_id", "pay_date"]),
    (bonds.present_value, bonds.PRESENT_VALUE_SQL, ["bond_id"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, fn, sql, key):
    data_dir = request.getfixturevalue(scale)
    assert_same(fn(spark, data_dir), sql, data_dir, key=key)


def _trades(spark, rows):
    cols = SCHEMAS["bond_trades"].fieldNames()
    base = dict.fromkeys(cols)
    out = []
    for r in rows:
        d = dict(base, bond_id=1, cusip="X", trd_exctn_tm="10:00:00", rptd_pr=100.0,
                 entrd_vol_qt="1000.00", rpt_side_cd="S", cntra_mp_id="C", wis_fl="N",
                 trd_rpt_dt=dt.date(2020, 1, 2), trd_rpt_tm="10:00:00")
        d.update(r)
        d["year"], d["month"] = d["trd_exctn_dt"].year, d["trd_exctn_dt"].month
        out.append(tuple(d[c] for c in cols))
    return spark.createDataFrame(out, SCHEMAS["bond_trades"])


def test_two_identical_trades_one_reversal(spark):
    day = dt.date(2020, 1, 2)
    raw = _trades(spark, [
        dict(msg_id=1, trc_st="T", trd_exctn_dt=day),
        dict(msg_id=2, trc_st="T", trd_exctn_dt=day),
        dict(msg_id=2, trc_st="T", trd_exctn_dt=day),   # repeated delivery
        dict(msg_id=3, trc_st="R", trd_exctn_dt=day, trd_rpt_dt=dt.date(2020, 2, 10)),
    ])
    d = bonds.mark_reversals(bonds.remove_cancels_corrections_frame(raw), F.lit(True))
    left = sorted(r.msg_id for r in d.where(~F.col("_rm_rev")).collect())
    assert left == [2]


def test_reversals_with_missing_fields(spark):
    rows = [(1, "T", None), (2, "R", None), (3, "T", float("nan")), (4, "R", float("nan")), (5, "T", 99.0), (6, "W", 99.0), (7, "T", 99.0),
            (8, "R", 99.0), (9, "R", 99.0), (10, None, 99.0), (11, "R", 98.0)]
    raw = _trades(spark, [dict(msg_id=i, trc_st=status, rptd_pr=price, trd_exctn_dt=dt.date(2020, 1, 2)) for i, status, price in rows])
    got = {r.msg_id: r._rm_rev for r in bonds.mark_reversals(raw, F.lit(True)).collect()}
    # a missing price matches nothing, and of a report without a status it is not known whether it is a reversal
    assert got == {1: False, 2: True, 3: False, 4: True, 5: True, 6: True, 7: False, 8: True, 9: True, 10: None, 11: True}


def test_reversals_shuffle_and_sort_the_reports_once(spark):
    raw = _trades(spark, [dict(msg_id=1, trc_st="T", trd_exctn_dt=dt.date(2020, 1, 2))])
    plan = bonds.mark_reversals(raw, F.lit(True))._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange "), plan.count("Sort ")) == (1, 1)


def test_tagged_reports_of_ineligible_bonds_only_count(spark):
    day = dt.date(2020, 1, 2)
    raw = _trades(spark, [
        dict(msg_id=1, trc_st="T", trd_exctn_dt=day),
        dict(msg_id=2, trc_st="T", trd_exctn_dt=day, bond_id=2),
        dict(msg_id=2, trc_st="T", trd_exctn_dt=day, bond_id=2),   # repeated delivery
        dict(msg_id=3, trc_st="C", orig_msg_id=1, trd_exctn_dt=day, bond_id=2),
        dict(msg_id=4, trc_st="T", trd_exctn_dt=day, bond_id=None),
    ])
    tagged = bonds.tag_trade_reports(raw, spark.createDataFrame([(1,)], "bond_id bigint")).collect()
    assert sorted((r.msg_id, r.removed_by, r.cusip) for r in tagged) == [
        (1, None, "X"), (2, "ineligible", None), (3, "ineligible", None), (4, "ineligible", None)]


def test_correction_chains(spark):
    day = dt.date(2020, 1, 2)
    raw = _trades(spark, [
        dict(msg_id=1, trc_st="T", trd_exctn_dt=day),
        dict(msg_id=2, trc_st="W", orig_msg_id=1, trd_exctn_dt=day),
        dict(msg_id=3, trc_st="W", orig_msg_id=2, trd_exctn_dt=day),
        dict(msg_id=10, trc_st="T", trd_exctn_dt=day),
        dict(msg_id=11, trc_st="W", orig_msg_id=10, trd_exctn_dt=day),
        dict(msg_id=12, trc_st="C", orig_msg_id=11, trd_exctn_dt=day),
        dict(msg_id=20, trc_st="C", orig_msg_id=999, trd_exctn_dt=day),
        dict(msg_id=21, trc_st="T", trd_exctn_dt=day),
    ])
    left = sorted(r.msg_id for r in bonds.remove_cancels_corrections_frame(raw).collect())
    assert left == [3, 21]


def test_dropping_removed_reports_early_leaves_the_same_trades(spark):
    day = dt.date(2020, 1, 2)
    buy = dict(trd_exctn_dt=day, cntra_mp_id="D", rpt_side_cd="B")
    rows = [
        dict(msg_id=1, trc_st="T", trd_exctn_dt=day), dict(msg_id=2, trc_st="T", trd_exctn_dt=day), dict(msg_id=3, trc_st="R", trd_exctn_dt=day),
        dict(buy, msg_id=4, trc_st="T"), dict(buy, msg_id=5, trc_st="R"),
        dict(msg_id=6, trc_st="T", trd_exctn_dt=day, rptd_pr=98.0), dict(buy, msg_id=7, trc_st="W", orig_msg_id=6),      # an inter-dealer buy that corrects
        dict(msg_id=8, trc_st="R", trd_exctn_dt=day, rptd_pr=97.0), dict(msg_id=9, trc_st="C", trd_exctn_dt=day, orig_msg_id=8),
        dict(msg_id=10, trc_st="T", trd_exctn_dt=day, rptd_pr=97.0),                                                       # its reversal is cancelled
        dict(msg_id=11, trc_st="T", trd_exctn_dt=day, bond_id=2), dict(msg_id=12, trc_st="T", trd_exctn_dt=day, bond_id=None),
        dict(msg_id=13, trc_st=None, trd_exctn_dt=day), dict(buy, msg_id=14, trc_st=None), dict(msg_id=15, trc_st="T", trd_exctn_dt=day, cntra_mp_id=None, rpt_side_cd="B"),
        dict(msg_id=16, trc_st="T", trd_exctn_dt=day, bond_id=1), dict(msg_id=17, trc_st="C", trd_exctn_dt=day, orig_msg_id=16, bond_id=2),  # not of an eligible bond
    ]
    raw, universe = _trades(spark, rows + rows[:4]), spark.createDataFrame([(1,)], "bond_id bigint")
    tagged = bonds.tag_trade_reports(raw, universe)
    early = bonds.tag_trade_reports(raw, universe, keep_removed=False)
    key = lambda r: r.msg_id
    left = sorted(early.select(tagged.columns).collect(), key=key)
    assert left == sorted(tagged.where("removed_by is null").collect(), key=key)
    assert [r.msg_id for r in left] == [2, 10, 13, 14, 15, 16]


def test_cleaning_shuffles_only_reports_that_can_survive(spark, small):
    read = lambda name: spark.read.parquet(f"{small}/{name}.parquet")
    plan = bonds.clean_bond_trades_frame(read("bond_trades"), read("bond_issues"))._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("RepartitionByExpression"):]
    assert "cntra_mp_id" in below[below.index("Filter"):].split("\n")[0]


def test_par_bond_yields_coupon(spark):
    df = spark.createDataFrame([(100.0, 5.0, 2, 10), (100.0, 3.0, 1, 7), (95.0, 0.0, 2, 4)],
                               "p double, c double, f int, n int")
    got = df.select(bisect_yield(F.col("p"), F.col("c"), F.col("f"), F.col("n")).alias("y")).collect()
    assert abs(got[0].y - 0.05) < 1e-6 and abs(got[1].y - 0.03) < 1e-6
    assert abs(100 / (1 + got[2].y / 2) ** 4 - 95.0) < 1e-4


def test_yield_reprices_within_tolerance(spark, data_root):
    y = bonds.bond_yield_panel(spark, f"{data_root}/sf0.01").where("ytm is not null")
    issues = spark.read.parquet(f"{data_root}/sf0.01/bond_issues.parquet")
    rows = (y.join(issues.select("bond_id", "coupon", "coupon_type", "interest_frequency"), "bond_id")
            .collect())
    assert rows
    for r in rows:
        f = r.interest_frequency if r.interest_frequency in (1, 2, 4, 12) else 2
        c = 0.0 if r.coupon_type == "Z" else r.coupon
        price = lambda yy: sum(c / f / (1 + yy / f) ** k for k in range(1, r.periods + 1)) \
            + 100 / (1 + yy / f) ** r.periods
        # the root lies within 1e-6: the price changes sign across [ytm - 1e-6, ytm + 1e-6]
        assert (price(r.ytm - 1e-6) - r.vwap) * (price(r.ytm + 1e-6) - r.vwap) <= 0


def test_present_value_literal(spark):
    flows = spark.createDataFrame([(1, dt.date(2022, 6, 30), 100.0)], "bond_id long, pay_date date, cash_flow double")
    got = bonds.present_value_frame(flows, dt.date(2020, 6, 30), 0.05).collect()[0]
    assert abs(got.pv - 100 / 1.05 ** (730 / 365)) < 1e-12
    assert abs(100 / 1.05 ** 2 - 90.70294784580498) < 1e-12


def test_cleaning_independent_of_partitioning(spark, small):
    raw = spark.read.parquet(f"{small}/bond_trades.parquet")
    issues = spark.read.parquet(f"{small}/bond_issues.parquet")
    a = bonds.clean_bond_trades_frame(raw, issues)
    b = bonds.clean_bond_trades_frame(raw.repartition(7, "msg_id").orderBy(F.rand(3)), issues)
    key = lambda r: r.msg_id
    assert sorted(a.collect(), key=key) == sorted(b.collect(), key=key)


def test_cleaning_job_reports_rules(spark, small, tmp_path):
    out = str(tmp_path / "clean")
    stats = bonds.run_bond_cleaning(spark, f"{small}/bond_trades.parquet", f"{small}/bond_issues.parquet", out)
    assert stats["failed_casts"]["entrd_vol_qt"] > 0
    assert {"cancel_correction", "reversal", "interdealer", "duplicate_delivery"} <= set(stats["removed"])
    first = spark.read.parquet(out).count()
    # a rerun over one month rewrites only that month
    stats2 = bonds.run_bond_cleaning(spark, f"{small}/bond_trades.parquet", f"{small}/bond_issues.parquet",
                                     out, months=((2020, 1), (2020, 1)))
    assert spark.read.parquet(out).count() == first
    import os
    assert os.path.isdir(f"{out}/year=2020/month=01")


def test_valuation_and_monthly_returns_are_sane(spark, data_root):
    d = f"{data_root}/sf0.01"
    v = bonds.bond_valuation(spark, d).toPandas()
    assert len(v) > 0
    assert (v.modified_duration.dropna() > 0).all() and (v.convexity.dropna() > 0).all()
    assert (v.accrued.dropna() >= 0).all()
    assert v.ytm.notna().mean() > 0.9
    m = bonds.bond_monthly_returns(spark, d).toPandas()
    assert len(m) > 0 and m.ret.notna().any()
    assert not m.duplicated(["bond_id", "month"]).any()


def test_cleaning_report_matches_job_counts(spark, small, tmp_path):
    rep = {r.item: r.n_rows for r in bonds.cleaning_report(spark, small).collect()}
    stats = bonds.run_bond_cleaning(spark, f"{small}/bond_trades.parquet", f"{small}/bond_issues.parquet",
                                    str(tmp_path / "c"))
    for rule, n in stats["removed"].items():
        assert rep[rule] == n
    assert rep["failed_cast_entrd_vol_qt"] == stats["failed_casts"]["entrd_vol_qt"]
    kept = spark.read.parquet(str(tmp_path / "c")).count()
    assert rep["kept"] == kept
    assert rep["raw_reports"] == rep["duplicate_delivery"] + sum(
        v for k, v in rep.items() if k in ("kept", "ineligible", "cancel_correction", "reversal", "interdealer"))


def test_valuation_of_a_bond_between_coupons(spark):
    # 6% twice a year until 2022-07-01, bought on 2021-04-01: half a period before the next of three coupons
    day = dt.date.fromisoformat
    issue = spark.createDataFrame([(1, day("2022-07-01"), day("2018-07-01"), "30/360", 6.0, 2, "F")],
                                  "bond_id bigint, maturity date, offering_date date, day_count string, coupon double, interest_frequency int, coupon_type string")
    panel = spark.createDataFrame([(1, day("2021-04-01"), 100.0, 3)], "bond_id bigint, trd_exctn_dt date, vwap double, periods int")
    r = bonds.bond_valuation_frame(panel, issue.drop("coupon_type"), issue).first()
    assert r.accrued == pytest.approx(1.5) and r.dirty_price == pytest.approx(101.5)
    left = 91 / 181
    value = lambda y: sum(c / (1 + y / 2) ** (k + left) for k, c in enumerate((3, 3, 103)))
    assert value(r.ytm) == pytest.approx(101.5, abs=1e-3)
    assert r.modified_duration == pytest.approx(-(value(r.ytm + 1e-5) - value(r.ytm - 1e-5)) / 2e-5 / 101.5, rel=1e-4)
    assert r.convexity == pytest.approx((value(r.ytm + 1e-3) - 2 * value(r.ytm) + value(r.ytm - 1e-3)) / 1e-6 / 101.5, rel=1e-3)
