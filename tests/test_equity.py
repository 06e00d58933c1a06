import pytest

from tessera.plans import equity as eq
from compare import assert_same

CASES = [
    (eq.monthly_stock_file, eq.MONTHLY_STOCK_FILE_SQL, ["permno", "month"]),
    (eq.screen_universe, eq.SCREEN_UNIVERSE_SQL, ["permno", "month"]),
    (eq.market_index_returns, eq.MARKET_INDEX_RETURNS_SQL, ["month"]),
    (eq.book_equity, eq.BOOK_EQUITY_SQL, ["gvkey", "fyear"]),
    (eq.financial_ratios, eq.FINANCIAL_RATIOS_SQL, ["gvkey", "fyear"]),
    (eq.firm_market_equity, eq.FIRM_MARKET_EQUITY_SQL, ["permco", "month"]),
    (eq.book_to_market, eq.BOOK_TO_MARKET_SQL, ["permno", "year"]),
    (eq.nyse_breakpoints, eq.NYSE_BREAKPOINTS_SQL, ["year"]),
    (eq.size_value_portfolios, eq.SIZE_VALUE_PORTFOLIOS_SQL, ["month", "portfolio"]),
    (eq.smb_hml_factors, eq.SMB_HML_FACTORS_SQL, ["month"]),
    (eq.investment_portfolios, eq.INVESTMENT_PORTFOLIOS_SQL, ["month", "portfolio"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, fn, sql, key):
    data_dir = request.getfixturevalue(scale)
    assert_same(fn(spark, data_dir), sql, data_dir, key=key)


def test_portfolios_nonempty_at_larger_scale(spark, data_root):
    n = eq.size_value_portfolios(spark, f"{data_root}/sf0.1").count()
    assert n > 0
