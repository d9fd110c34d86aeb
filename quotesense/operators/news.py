"""News sentiment: labels, lexicon scores and daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotesense.functions.stats import ratio
from quotesense.functions.sentiment import category_key, lexicon_score, sentiment_label
from quotesense.operators.cleaning import latest_news


def label_news(news: DataFrame) -> DataFrame:
    """Latest edition of each item with its feed label."""
    return latest_news(news, "ticker", "ts", "score").select("news_id", "ticker", "ts", "score",
                                    sentiment_label("score").alias("label"))


#: The lexicon becomes part of the plan, so it may not be larger than this.
MOST_TERMS = 20_000


def lexicon_weights(lexicon: DataFrame) -> dict[str, float]:
    """The lexicon as a dictionary; ValueError if it has more than ``MOST_TERMS`` terms."""
    rows = lexicon.select("term", "weight").limit(MOST_TERMS + 1).collect()
    if len(rows) > MOST_TERMS:
        raise ValueError(f"a lexicon may have at most {MOST_TERMS} terms")
    return {r.term: float(r.weight) for r in rows}


def lexicon_scores(news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score each row's ``text`` with the lexicon: (news_id, matched_tokens, lexicon_score).

    Text is composed to NFC, lower-cased and split into letter runs; each
    occurrence found in the lexicon counts once.  Nothing is shuffled.
    """
    scored = news.select("news_id", lexicon_score(F.col("text"), lexicon_weights(lexicon)).alias("found"))
    return scored.select("news_id", F.coalesce("found.matched", F.lit(0)).alias("matched_tokens"),
                         F.coalesce("found.score", F.lit(0.0)).alias("lexicon_score"))


def daily_scores(news: DataFrame) -> DataFrame:
    """Mean feed score per ticker and UTC date over latest editions with a score."""
    latest = latest_news(news, "ticker", "ts", "score")
    return (latest.filter(F.col("ticker").isNotNull() & F.col("score").isNotNull())
            .groupBy("ticker", F.to_date("ts").alias("bar_date"))
            .agg(F.avg(F.col("score").cast("double")).alias("mean_score")))


def sentiment_series(news: DataFrame) -> DataFrame:
    """Daily volume, mean score and label counts per ticker (NULL = market-wide)."""
    latest = latest_news(news, "ticker", "ts", "score").withColumn("label", sentiment_label("score"))
    return (latest.groupBy("ticker", F.to_date("ts").alias("news_date"))
            .agg(F.count("*").alias("items"),
                 F.count("score").alias("scored"),
                 F.avg(F.col("score").cast("double")).alias("mean_score"),
                 F.count_if(F.col("label") == "positive").alias("positive"),
                 F.count_if(F.col("label") == "negative").alias("negative"),
                 F.count_if(F.col("label") == "neutral").alias("neutral")))


def sentiment_moving_average(news: DataFrame, days: int = 7) -> DataFrame:
    """Rolling mean score over calendar days [day - days + 1, day] per ticker.

    Items are first reduced to (ticker, day, sum, count); a range window over
    the day number then adds up the preceding calendar days without filling
    empty days, and the mean weighs every item equally.
    """
    latest = latest_news(news, "ticker", "ts", "score").filter(F.col("ticker").isNotNull() & F.col("score").isNotNull())
    daily = (latest.groupBy("ticker", F.to_date("ts").alias("news_date"))
             .agg(F.count("*").alias("n"), F.sum(F.col("score").cast("double")).alias("s")))
    dayno = F.unix_date("news_date")
    w = Window.partitionBy("ticker").orderBy(dayno).rangeBetween(-(days - 1), 0)
    return daily.select("ticker", "news_date",
                        F.sum("n").over(w).alias("window_items"),
                        (F.sum("s").over(w) / F.sum("n").over(w)).alias("window_mean"))


def label_crosscheck(news: DataFrame, lexicon: DataFrame) -> DataFrame:
    latest = latest_news(news, "category", "text", "score").filter(F.col("score").isNotNull())
    scored = latest.join(lexicon_scores(latest, lexicon), "news_id")
    return (scored.groupBy(category_key("category").alias("category"),
                           sentiment_label("score").alias("feed_label"),
                           sentiment_label("lexicon_score").alias("lexicon_label"))
            .agg(F.count("*").alias("items")))


def extremes(news: DataFrame, k: int = 3) -> DataFrame:
    """Top-k most positive and most negative items per ticker; ties to the lower id."""
    latest = latest_news(news, "ticker", "ts", "score", "headline").filter(
        F.col("ticker").isNotNull() & F.col("score").isNotNull())
    pos = Window.partitionBy("ticker").orderBy(F.col("score").desc(), "news_id")
    neg = Window.partitionBy("ticker").orderBy(F.col("score").asc(), "news_id")
    cols = ["ticker", "news_id", "score", "ts", "headline"]
    top = (latest.select(*cols, F.row_number().over(pos).alias("rank"))
           .filter(F.col("rank") <= k).withColumn("side", F.lit("positive")))
    bottom = (latest.select(*cols, F.row_number().over(neg).alias("rank"))
              .filter(F.col("rank") <= k).withColumn("side", F.lit("negative")))
    return top.unionByName(bottom).select("ticker", "side", F.col("rank").cast("int"),
                                          "news_id", "score", "ts", "headline")


def source_bias(news: DataFrame) -> DataFrame:
    latest = latest_news(news, "source", "score").filter(F.col("score").isNotNull())
    s = F.col("score").cast("double")
    per_source = latest.groupBy("source").agg(
        F.count("*").alias("items"), F.sum(s).alias("total"),
        F.avg(s).alias("mean_score"),
        F.avg(F.when(s > 0.1, 1.0).otherwise(0.0)).alias("positive_share"),
        F.avg(F.when(s < -0.1, 1.0).otherwise(0.0)).alias("negative_share"))
    # The overall mean weighs every item: total of sums over total of counts.
    everything = Window.partitionBy()
    overall = F.sum("total").over(everything) / F.sum("items").over(everything)
    return per_source.select("source", "items", "mean_score",
                             (F.col("mean_score") - overall).alias("bias"),
                             "positive_share", "negative_share")


def burst_days(news: DataFrame, z: float = 2.0) -> DataFrame:
    """Days whose item count exceeds mean + z * sd of the group's daily counts.

    Counts are zero on days without news, so mean and variance come from the
    per-group sums over all D days of the input range:
    mean = S / D, var = Q / D - mean^2 with S, Q the sum and the sum of
    squares of the non-zero days.  No calendar grid is needed.
    """
    latest = latest_news(news, "ticker", "ts")
    daily = latest.groupBy("ticker", F.to_date("ts").alias("news_date")).agg(F.count("*").alias("items"))
    everything = Window.partitionBy()
    span_days = (F.datediff(F.max("news_date").over(everything),
                            F.min("news_date").over(everything)) + 1).cast("double")
    g = Window.partitionBy("ticker")
    total = F.sum("items").over(g).cast("double")
    squares = F.sum(F.col("items") * F.col("items")).over(g).cast("double")
    stats = daily.select("ticker", "news_date", "items",
                         (total / span_days).alias("mean_items"),
                         (squares / span_days).alias("mean_sq"))
    sd = F.sqrt(F.greatest(F.col("mean_sq") - F.col("mean_items") * F.col("mean_items"), F.lit(0.0)))
    out = stats.select("ticker", "news_date", "items", "mean_items", sd.alias("sd_items"))
    return (out.filter(F.col("items") > F.col("mean_items") + z * F.col("sd_items"))
            .withColumn("z", ratio(F.col("items") - F.col("mean_items"), F.col("sd_items"))))


def revision_audit(news: DataFrame) -> DataFrame:
    cols = ["version", "score", "text", "received_at"]
    per_item = (news.groupBy("news_id")
                .agg(F.count_distinct("version").alias("versions"),
                     F.min_by(F.struct(*cols), "version").alias("first"),
                     F.max_by(F.struct(*cols), "version").alias("last"))
                .filter(F.col("versions") > 1))
    delay = (F.unix_micros("last.received_at") - F.unix_micros("first.received_at")) / 60e6
    return per_item.select(
        "news_id", "versions",
        F.col("first.score").alias("first_score"),
        F.col("last.score").alias("last_score"),
        (F.col("last.score") - F.col("first.score")).alias("score_change"),
        (F.col("first.text") != F.col("last.text")).alias("text_changed"),
        delay.alias("delay_minutes"))


def report_cube(news: DataFrame) -> DataFrame:
    latest = latest_news(news, "ticker", "source", "score", "ts", "category").select(
        "news_id", "ticker", "source", "score",
        F.to_date("ts").alias("news_date"), category_key("category").alias("category"))
    cube = latest.cube("ticker", "news_date", "category").agg(
        F.grouping_id("ticker", "news_date", "category").alias("level"),
        F.count("news_id").alias("items"),
        F.count_distinct("source").alias("sources"),
        F.avg(F.col("score").cast("double")).alias("mean_score"))
    return cube.select("ticker", "news_date", "category", F.col("level").cast("int"),
                       "items", "sources", "mean_score")
