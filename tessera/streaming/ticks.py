"""Structured Streaming jobs over tick files arriving in a landing folder.

Every job reads the folder with the declared tick schema and keeps its
progress in a checkpoint folder: stopping a
job and starting it again with the same checkpoint neither loses nor repeats
rows.  Jobs run with ``availableNow`` triggers, processing what has arrived
and stopping; the same code runs continuously with a processing-time trigger.

Trades that are stored or totalled may arrive any time later.  The store
appends them as delivered and removes replays of a ``sequence`` when it is
read; totals remember every ``sequence`` in the stream's state.  Bars have a
lateness bound, judged trade by trade in the order received.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import floor_timestamp
from ..plans.ticks import ohlcv_frame
from ..sources.tables import SCHEMAS

TRADE_COLUMNS = ("ts_event", "ts_recv", "symbol", "publisher_id", "sequence", "price", "size", "side")


def trade_stream(spark: SparkSession, landing_dir: str, symbols: Sequence[str] | None = None,
                 files_per_batch: int | None = 1) -> DataFrame:
    """Trades (action 'T') arriving as Parquet files, replays included."""
    reader = spark.readStream.schema(SCHEMAS["ticks"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    t = reader.parquet(landing_dir).where(F.col("action") == "T")
    if symbols is not None:
        t = t.where(F.col("symbol").isin(list(symbols)))
    return t


def _run(writer, checkpoint_dir: str) -> StreamingQuery:
    q = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def run_trade_ingest(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                     symbols: Sequence[str] | None = None) -> StreamingQuery:
    """Append the trades of the chosen symbols to a Parquet sink, each delivery exactly once.

    The file sink records committed files in its own log under the sink
    folder, and the checkpoint records consumed input files, so a restart
    resumes without loss or repeats.  ``read_trade_sink`` removes replays.
    """
    t = trade_stream(spark, landing_dir, symbols).select(*TRADE_COLUMNS)
    w = t.writeStream.format("parquet").option("path", sink_dir).outputMode("append")
    return _run(w, checkpoint_dir)


def read_trade_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Every stored trade once; of replays, the delivery received first counts."""
    rest = [c for c in TRADE_COLUMNS if c not in ("sequence", "ts_recv")]
    first = spark.read.parquet(sink_dir).groupBy("sequence").agg(F.min(F.struct("ts_recv", *rest)).alias("trade"))
    return first.select("sequence", "trade.*").select(*TRADE_COLUMNS)


def run_group_stats(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Per-symbol trade count, size and mean price over everything that has arrived.

    A run reads new files only.  The state kept in the checkpoint holds the
    totals and each ``sequence`` counted, so late trades count, and replays
    and restarts do not.  It grows with the number of trades: let it live on
    disk, as the library's session settings do (RocksDB).
    """
    t = trade_stream(spark, landing_dir, files_per_batch=None).select("symbol", "sequence", "price", "size").dropDuplicates(["sequence"])
    totals = t.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_trades"), F.sum("size").alias("total_size"), F.avg("price").alias("avg_price"))
    replace = lambda batch, _: batch.write.mode("overwrite").parquet(out_dir)
    return _run(totals.writeStream.outputMode("complete").foreachBatch(replace), checkpoint_dir)


def on_time(trades: DataFrame, greatest_before: int | None, lateness_seconds: int) -> DataFrame:
    """Trades at most ``lateness_seconds`` older than the newest trade received before them.

    ``greatest_before`` is the greatest event time, in microseconds, received
    before all of ``trades``.  The running maximum is taken within each second
    of receipt and carried over seconds, so no task holds the whole batch.
    """
    t = trades.withColumns({"_second": F.floor(F.unix_micros("ts_recv") / 1_000_000), "_event": F.unix_micros("ts_event")})
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    seconds = t.groupBy("_second").agg(F.max("_event").alias("_max")).select(
        "_second", F.greatest(F.lit(greatest_before).cast("long"), F.max("_max").over(before(Window.orderBy("_second")))).alias("_carried"))
    within = F.max("_event").over(before(Window.partitionBy("_second").orderBy("ts_recv", "sequence")))
    t = t.join(seconds, "_second").withColumn("_late", F.greatest("_carried", within) - F.col("_event") > lateness_seconds * 1_000_000)
    return t.where(~F.coalesce("_late", F.lit(False))).select(*trades.columns)


def run_stream_bars(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                    lateness_seconds: int = 300, width_seconds: int = 60) -> StreamingQuery:
    """Event-time OHLCV bars with replayed trades removed and trades beyond the lateness bound dropped.

    Each batch stores its punctual trades by hour beside ``out_dir`` and makes
    the bars they fall into anew, reading only the hours it touches; widths
    must divide an hour.  The greatest event time so far is stored with each
    batch for the next one.  A batch that is run again replaces its own files,
    and ``read_stream_bars`` keeps the latest version of each bar.
    """
    kept, greatest = f"{out_dir}-trades", f"{out_dir}-greatest"
    columns = ["symbol", "sequence", "ts_event", "price", "size"]
    schema = T.StructType([SCHEMAS["ticks"][c] for c in columns] + [T.StructField("batch_id", T.LongType()), T.StructField("hour", T.LongType())])

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = session.read.parquet(f"{greatest}/{batch_id - 1}").first()[0] if batch_id else None
        (on_time(batch, before, lateness_seconds).select(*columns, F.floor(F.unix_micros("ts_event") / 3_600_000_000).alias("hour"))
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("hour").parquet(f"{kept}/batch_id={batch_id}"))
        stored = session.read.schema(schema).parquet(kept)
        new = stored.where(F.col("batch_id") == batch_id)
        first_hour, newest = new.agg(F.min("hour"), F.max(F.unix_micros("ts_event"))).first()
        newest = max((x for x in (before, newest) if x is not None), default=None)
        session.createDataFrame([(newest,)], "greatest bigint").coalesce(1).write.mode("overwrite").parquet(f"{greatest}/{batch_id}")
        trades = stored.where((F.col("hour") >= F.lit(first_hour)) & (F.col("batch_id") <= batch_id)).select(*columns).distinct()
        touched = new.select("symbol", floor_timestamp("ts_event", width_seconds).alias("bar_start")).distinct()
        (ohlcv_frame(trades, width_seconds).join(touched, ["symbol", "bar_start"], "left_semi")
         .write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}"))

    return _run(trade_stream(spark, landing_dir).writeStream.foreachBatch(update), checkpoint_dir)


def read_stream_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final bars: the latest emitted version of each (symbol, bar_start)."""
    d = spark.read.parquet(out_dir)
    cols = ["open", "high", "low", "close", "volume", "n_trades"]
    latest = d.groupBy("symbol", "bar_start").agg(F.max_by(F.struct(*cols), "batch_id").alias("_b"))
    return latest.select("symbol", "bar_start", *[F.col(f"_b.{c}").alias(c) for c in cols])
