"""Declared schemas of the raw input tables and a reader that enforces them.

Each table is one Parquet dataset ``{data_dir}/{name}.parquet``.  Reading with
the declared schema fails fast on a type drift instead of silently carrying an
unexpected type into the jobs, and lets Spark skip schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_B, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_DT, _TS = T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "bond_trades": _schema(
        ("msg_id", _B), ("orig_msg_id", _B), ("bond_id", _B), ("cusip", _S),
        ("trd_exctn_dt", _DT), ("trd_exctn_tm", _S), ("trd_rpt_dt", _DT), ("trd_rpt_tm", _S),
        ("trc_st", _S), ("asof_cd", _S), ("rptd_pr", _D), ("entrd_vol_qt", _S),
        ("rpt_side_cd", _S), ("cntra_mp_id", _S), ("spcl_trd_fl", _S), ("wis_fl", _S),
        ("days_to_sttl_ct", _I), ("year", _I), ("month", _I)),
    "bond_issues": _schema(
        ("bond_id", _B), ("cusip", _S), ("issuer_id", _B), ("issue_name", _S),
        ("security_type", _S), ("offering_date", _DT), ("maturity", _DT), ("offering_amt", _D),
        ("coupon_type", _S), ("coupon", _D), ("interest_frequency", _I), ("day_count", _S),
        ("callable", _S), ("putable", _S), ("convertible", _S), ("asset_backed", _S),
        ("rule_144a", _S), ("private_placement", _S), ("currency", _S)),
    "bond_ratings": _schema(
        ("bond_id", _B), ("rating_type", _S), ("rating_date", _DT), ("rating", _S)),
    "treasury_quotes": _schema(
        ("kytreasno", _B), ("mcaldt", _DT), ("crspid", _S), ("itype", _I), ("tcouprt", _D),
        ("tdatdt", _DT), ("tmatdt", _DT), ("tmbid", _D), ("tmask", _D)),
    "stock_daily": _schema(
        ("permno", _B), ("permco", _B), ("date", _DT), ("ticker", _S), ("sector", _S),
        ("exchcd", _I), ("shrcd", _I), ("prc", _D), ("ret", _D), ("retx", _D),
        ("vol", _B), ("shrout", _B)),
    "stock_events": _schema(
        ("permno", _B), ("event", _S), ("distcd", _I), ("exdt", _DT), ("dclrdt", _DT),
        ("paydt", _DT), ("divamt", _D), ("facpr", _D), ("dlstcd", _I), ("dlret", _D)),
    "fundamentals": _schema(
        ("gvkey", _S), ("datadate", _DT), ("fyear", _I), ("indfmt", _S), ("datafmt", _S),
        ("popsrc", _S), ("consol", _S), ("at", _D), ("lt", _D), ("seq", _D), ("ceq", _D),
        ("txditc", _D), ("pstkrv", _D), ("pstkl", _D), ("pstk", _D), ("ni", _D),
        ("sale", _D), ("dvt", _D)),
    "ccm_links": _schema(
        ("gvkey", _S), ("lpermno", _B), ("lpermco", _B), ("linktype", _S),
        ("linkprim", _S), ("linkdt", _DT), ("linkenddt", _DT)),
    "futures_contracts": _schema(
        ("futcode", _B), ("contrcode", _B), ("contrname", _S), ("dsmnem", _S),
        ("isocurrency", _S), ("contrdate", _DT), ("startdate", _DT), ("lasttrddate", _DT)),
    "futures_prices": _schema(
        ("futcode", _B), ("date_", _DT), ("settlement", _D), ("open_", _D), ("high", _D),
        ("low", _D), ("volume", _B), ("openinterest", _B)),
    "option_quotes": _schema(
        ("secid", _B), ("ticker", _S), ("date", _DT), ("exdate", _DT), ("cp_flag", _S),
        ("strike_price", _B), ("best_bid", _D), ("best_offer", _D), ("volume", _B),
        ("open_interest", _B), ("impl_volatility", _D), ("optionid", _B),
        ("underlying_price", _D)),
    "ticks": _schema(
        ("ts_event", _TS), ("ts_recv", _TS), ("symbol", _S), ("publisher_id", _I),
        ("sequence", _B), ("action", _S), ("side", _S), ("price", _D), ("size", _B),
        ("bid_px", _D), ("ask_px", _D), ("bid_sz", _B), ("ask_sz", _B)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, with its declared schema when one is known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
