"""Country panels: hand-worked years, plain least squares, and the same results stated in SQL.  All small series are made up."""

import numpy as np
import pytest
from compare import assert_same

from tessera.plans import countries

SCHEMA = "country_id bigint, year int, series string, source string, value double"


def test_panel_takes_the_first_source_with_a_value(spark):
    rows = [(1, 2000, "income", "history", 3.0), (1, 2000, "income", "fund", 2.0), (1, 2000, "income", "fund", 2.0), (1, 2000, "income", "central", None),
            (1, 2001, "income", "history", 4.0), (1, 2001, "wealth", "chronicle", 9.0)]
    got = countries.country_panel(spark.createDataFrame(rows, SCHEMA), ["income", "wealth"]).orderBy("year").collect()
    assert [tuple(r) for r in got] == [(1, 2000, 2.0, None), (1, 2001, 4.0, None)]


def plain_deviation(rows, min_years=20):
    """Deviations of one country; rows are {year: (c, a, y)} in logarithms."""
    change = lambda t, i: rows[t][i] - rows[t - 1][i]
    whole = [t for t in rows if all(t + k in rows for k in range(-3, 3))]
    if len(whole) < min_years:
        return {}
    x = np.array([[1, rows[t][1], rows[t][2], *(change(t + k, i) for i in (1, 2) for k in range(-2, 3))] for t in whole])
    b = np.linalg.lstsq(x, np.array([rows[t][0] for t in whole]), rcond=None)[0]
    left = {t: c - b[1] * a - b[2] * y for t, (c, a, y) in rows.items()}
    mean = np.mean(list(left.values()))
    return {t: (b[1], b[2], v - mean) for t, v in left.items()}


def test_trend_deviation_equals_plain_least_squares(spark):
    rng = np.random.default_rng(1)
    truth, rows = {}, []
    for country, gap in ((1, None), (2, 1985), (3, None), (4, None)):
        years = [t for t in range(1960, 1975 if country == 3 else 2005) if t != gap]
        a, y = np.cumsum(rng.normal(0.02, 0.05, len(years))) + 9, np.cumsum(rng.normal(0.02, 0.03, len(years))) + 8
        y = 2 * a if country == 4 else y
        c = 0.3 * a + 0.7 * y + rng.normal(0, 0.02, len(years))
        truth[country] = {} if country == 4 else plain_deviation(dict(zip(years, zip(c, a, y))))
        rows += [(country, t, *map(float, np.exp(v))) for t, v in zip(years, zip(c, a, y))]
    panel = spark.createDataFrame(rows + [(1, 2010, 5.0, None, 1.0), (1, 2011, 5.0, -1.0, 1.0)], "country_id bigint, year int, consumption double, wealth double, income double")
    got = countries.trend_deviation_frame(panel).collect()
    assert {r.country_id for r in got} == {1, 2}
    assert {(r.country_id, r.year) for r in got} == {(c, t) for c, found in truth.items() for t in found}
    for r in got:
        assert (r.b_wealth, r.b_income, r.deviation) == pytest.approx(truth[r.country_id][r.year], abs=1e-8)
    richer = countries.trend_deviation_frame(panel.withColumn("wealth", panel["wealth"] * 250)).collect()
    assert {(r.country_id, r.year): round(r.deviation, 8) for r in richer} == {(r.country_id, r.year): round(r.deviation, 8) for r in got}


def test_trend_deviation_of_the_table(spark, small):
    got = countries.trend_deviation(spark, small).toPandas()
    assert len(got) > 500 and not got.duplicated(["country_id", "year"]).any()
    assert got.groupby("country_id")["deviation"].sum().abs().max() < 1e-8


def test_unfinished_windows_are_left_out(spark):
    rows = [(1, t, s, "central", v * 1.1 ** (t - 2000)) for t in range(2000, 2010) for s, v in
            (("credit_business", 50.0), ("equity_price", 10.0), ("credit_household", 50.0), ("house_price", 10.0))]
    rows += [(1, t, "crisis", "chronicle", float(t == 2007)) for t in range(2000, 2009)]
    got = {(r.sector, r.year): r for r in countries.booms_frame(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(t for s, t in got if s == "business") == list(range(2003, 2010))
    assert [got["business", t].crisis_3 for t in range(2003, 2010)] == [0, 1, 1, None, None, None, None]
    assert [got["household", t].crisis_1 for t in range(2003, 2010)] == [0, 0, 0, 1, 0, None, None]
    assert got["business", 2003].credit_growth == pytest.approx(50 * (1.1 ** 3 - 1)) and got["business", 2003].price_growth == pytest.approx(3 * np.log(1.1))


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_crisis_probabilities_equal_sql(spark, data_root, table):
    folder = f"{data_root}/{table}"
    assert assert_same(countries.crisis_probabilities(spark, folder), countries.CRISIS_PROBABILITIES_SQL, folder) > 60
    assert_same(countries.boom_shares(spark, folder), countries.BOOM_SHARES_SQL, folder)
