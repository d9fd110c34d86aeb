"""Price bars and company movements.

Bars are the first reduction of the tick data: a hash aggregation on
(ticker, bucket) whose partial aggregates (min, max, min_by, max_by, count)
are combined map-side, so a ticker holding a large share of all ticks only
costs one partial row per task.  Everything after bars works on a table of
tickers x buckets, independent of tick volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotesense.functions.stats import change_ratio
from quotesense.operators.cleaning import priced_quotes



def _order():
    """Quotes of one ticker are ordered by (ts, quote_id): at equal ts the higher id is later."""
    return F.struct("ts", "quote_id")


def bar_bucket(unit: str):
    if unit == "day":
        return F.to_date("ts").alias("bar_date")
    if unit == "minute":
        return F.date_trunc("minute", "ts").alias("bucket_start")
    if unit == "hour":
        return F.date_trunc("hour", "ts").alias("bucket_start")
    raise ValueError(f"unknown bar unit {unit!r}")


def price_bars(quotes: DataFrame, unit: str = "day") -> DataFrame:
    """OHLC bars and tick counts per ticker and UTC bucket from unique priced quotes."""
    bucket = bar_bucket(unit)
    name = "bar_date" if unit == "day" else "bucket_start"
    return (quotes.groupBy("ticker", bucket)
            .agg(F.min_by("price", _order()).alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", _order()).alias("close"),
                 F.count("*").alias("ticks"))
            .select("ticker", name, "open", "high", "low", "close", "ticks"))


def bars_from_ticks(ticks: DataFrame, unit: str = "day") -> DataFrame:
    return price_bars(priced_quotes(ticks), unit)


def closes_from_ticks(ticks: DataFrame, unit: str = "day") -> DataFrame:
    """Bars without tick counts, straight from the archived ticks.

    Copies of a quote agree on ticker, ts and price, so they change no price
    of a bar.  Ticks reduce to one row per ticker and bucket within each task; none is
    shuffled by its id.
    """
    return price_bars(ticks.filter(F.col("price").isNotNull()), unit).drop("ticks")


def company_moves(bars: DataFrame, key: str = "bar_date") -> DataFrame:
    """Change, return and direction of each bar against the ticker's previous bar."""
    w = Window.partitionBy("ticker").orderBy(key)
    prev = F.lag("close").over(w)
    moves = bars.select("ticker", key, "close", prev.alias("prev_close"))
    change = F.col("close") - F.col("prev_close")
    return moves.select(
        "ticker", key, "close", "prev_close",
        change.alias("change"),
        change_ratio(F.col("close"), F.col("prev_close")).alias("ret"),
        F.when(change > 0, "up").when(change < 0, "down")
         .when(change == 0, "flat").alias("direction"))


def daily_moves(ticks: DataFrame) -> DataFrame:
    return company_moves(closes_from_ticks(ticks, "day"))


def member_returns(ticks: DataFrame, companies: DataFrame) -> DataFrame:
    """Daily returns of index members only (semi-join on the member list)."""
    return daily_moves(ticks).join(companies.select("ticker"), "ticker", "left_semi")


def enrich_company(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Attach company name and shares (the index weight); non-members keep NULLs.

    ``companies`` is a fixed dimension; Spark broadcasts it when its size
    estimate is under the broadcast threshold and shuffles otherwise.
    """
    return df.join(companies.select("ticker", "name", "shares"), "ticker", "left")


def moving_average(series: DataFrame, column: str, n: int, key: str = "ticker", order: str = "bar_date") -> DataFrame:
    """Add ``ma`` (mean of ``column`` over the last ``n`` rows of each key, this
    one included) and ``rows_used``."""
    w = Window.partitionBy(key).orderBy(order).rowsBetween(-(n - 1), 0)
    return series.withColumn("ma", F.avg(F.col(column).cast("double")).over(w)).withColumn(
        "rows_used", F.count(column).over(w).cast("int"))
