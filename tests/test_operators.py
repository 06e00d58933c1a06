import random

from pyspark.sql import functions as F

from tessera.operators.joins import asof_join, interval_join
from tessera.operators.aggregates import group_percentiles, null_safe_join


def test_asof_with_buckets_matches_brute_force(spark):
    # made-up events: one busy key spread over many buckets, with long gaps between right rows
    rnd = random.Random(7)
    left = [(k, t, i) for i, (k, t) in enumerate((rnd.choice("ab"), rnd.randint(0, 999)) for _ in range(400))]
    right = [(k, t, float(i)) for i, (k, t) in enumerate((rnd.choice("ab"), rnd.randint(0, 999)) for _ in range(25))]
    L = spark.createDataFrame(left, "k string, t int, lid int")
    R = spark.createDataFrame(right, "k string, t int, v double")
    got = asof_join(L, R, ["k"], [F.col("t")], [F.col("t")], {"v": F.col("v"), "rt": F.col("t")},
                    bucket_left=(F.col("t") / 50).cast("int"), bucket_right=(F.col("t") / 50).cast("int"))
    got = {r.lid: (r.v, r.rt) for r in got.collect()}
    for k, t, lid in left:
        cands = [(rt, i, v) for i, (rk, rt, v) in enumerate(right) if rk == k and rt <= t]
        want = max(cands)[2] if cands else None
        assert got[lid][0] == want, (k, t, got[lid], want)


def test_interval_join_open_end(spark):
    facts = spark.createDataFrame([(1, "2020-01-05"), (1, "2021-06-01"), (2, "2020-01-01")], "id int, d string") \
        .select("id", F.to_date("d").alias("d"))
    spans = spark.createDataFrame([(1, "2020-01-01", "2020-12-31", "x"), (1, "2021-01-01", None, "y")],
                                  "id int, s string, e string, tag string") \
        .select("id", F.to_date("s").alias("s"), F.to_date("e").alias("e"), "tag")
    got = sorted((r.id, str(r.d), r.tag) for r in interval_join(facts, spans, "id", facts["d"], "s", "e").collect())
    assert got == [(1, "2020-01-05", "x"), (1, "2021-06-01", "y")]


def test_percentiles_interpolate_and_null_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 4.0), (None, 5.0), (None, None)],
                               "g string, x double")
    q = {r.g: r.p50 for r in group_percentiles(df, "x", "g", {"p50": 0.5}).collect()}
    assert q == {"a": 2.5, None: 5.0}
    j = null_safe_join(df, spark.createDataFrame([(None, 9)], "g string, y int"), ["g"])
    assert sorted((r.g, r.y) for r in j.collect() if r.y is not None) == [(None, 9), (None, 9)]
