"""News against prices: as-of price at publication and the reaction after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesense.functions.stats import change_ratio
from quotesense.functions.sentiment import category_key, compose_accents, sentiment_label, tokens
from quotesense.operators.asof import asof_quotes
from quotesense.operators.cleaning import latest_news
from quotesense.sources.tables import Feeds, stored_once

HORIZON_MINUTES = 60


def price_at_news_of(news: DataFrame, quotes: DataFrame) -> DataFrame:
    latest = latest_news(news, "ticker", "ts").select("news_id", "ticker", F.col("ts").alias("news_ts"))
    probes = latest.filter(F.col("ticker").isNotNull()).select(
        F.col("news_id").alias("probe_id"), "ticker", F.col("news_ts").alias("probe_ts"))
    found = asof_quotes(probes, quotes).withColumnRenamed("probe_id", "news_id")
    return (latest.join(found, "news_id", "left")
            .select("news_id", "ticker", "news_ts", "quote_id", "quote_ts", "price"))


def price_at_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every news item, the company's last traded price at or before publication."""
    f = Feeds(spark, data_dir)
    return price_at_news_of(f.news_items, f.quote_ticks)


def impact_of(news: DataFrame, quotes: DataFrame, horizon_minutes: int = HORIZON_MINUTES) -> DataFrame:
    """price_before (as of publication), price_after (last quote in (ts, ts + horizon]) and impact.

    The last quote in (t, t + h] is the as-of quote at t + h when that quote
    is later than t, so both prices are as-of lookups.  Both probes of an
    item go through one lookup (probe id 2 * news_id + side), so the quotes
    are ordered once, not twice.
    """
    latest = latest_news(news, "ticker", "ts").filter(F.col("ticker").isNotNull()).select("news_id", "ticker", "ts")
    end = F.col("ts") + F.expr(f"INTERVAL {int(horizon_minutes)} MINUTES")
    probes = (latest.select((F.col("news_id") * 2).alias("probe_id"), "ticker", F.col("ts").alias("probe_ts"))
              .unionByName(latest.select((F.col("news_id") * 2 + 1).alias("probe_id"), "ticker",
                                         end.alias("probe_ts"))))
    found = asof_quotes(probes, quotes)
    side = F.col("probe_id") % 2
    news_id = F.shiftright(F.col("probe_id"), 1)
    before = found.filter(side == 0).select(news_id.alias("news_id"), F.col("price").alias("price_before"))
    after = found.filter(side == 1).select(news_id.alias("news_id"), F.col("quote_ts").alias("_after_ts"),
                                           F.col("price").alias("_after"))
    j = latest.join(before, "news_id", "left").join(after, "news_id", "left")
    j = j.withColumn("price_after", F.when(F.col("_after_ts") > F.col("ts"), F.col("_after")))
    impact = change_ratio(F.col("price_after"), F.col("price_before"))
    return j.select("news_id", "ticker", "price_before", "price_after", impact.alias("impact"))


def news_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price move of the company in the hour after each news item."""
    f = Feeds(spark, data_dir)
    return impact_of(f.news_items, f.quote_ticks)


def category_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean one-hour reaction by news category and sentiment label."""
    f = Feeds(spark, data_dir)
    impact = impact_of(f.news_items, f.quote_ticks)
    labels = latest_news(f.news_items, "category", "score").select(
        "news_id", category_key("category").alias("category"), sentiment_label("score").alias("label"))
    j = impact.join(labels, "news_id").filter(F.col("impact").isNotNull() & F.col("label").isNotNull())
    return (j.groupBy("category", "label")
            .agg(F.count("*").alias("items"), F.avg("impact").alias("mean_impact"),
                 F.avg(F.when(F.col("impact") > 0, 1.0).otherwise(0.0)).alias("positive_share")))


def term_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price reaction to news with and without each word, beside the word's lexicon weight."""
    f = Feeds(spark, data_dir)
    impacts = stored_once(impact_of(f.news_items, f.quote_ticks)
                          .filter(F.col("impact").isNotNull()).select("news_id", "impact"), "term_price_impact")
    texts = compose_accents(latest_news(f.news_items, "text").join(impacts, "news_id"), "text")
    terms = (texts.select("impact", F.explode(F.array_distinct(tokens("text"))).alias("term"))
             .groupBy("term").agg(F.count("*").alias("items"), F.sum("impact").alias("total")))
    n, total = (impacts.agg(a).scalar() for a in (F.count("*"), F.sum("impact")))
    return terms.join(f.lexicon, "term", "left").select(
        "term", "items", (F.col("total") / F.col("items")).alias("mean_impact"),
        F.try_divide(total - F.col("total"), n - F.col("items")).alias("other_impact"), "weight")


# Reference SQL (DuckDB) for the tests.
_ASOF_CTE = """
uq AS (
  SELECT quote_id, min(ticker) AS ticker, min(ts) AS ts, min(price) AS price
  FROM quote_ticks WHERE price IS NOT NULL GROUP BY quote_id
),
ln AS (
  SELECT * FROM news_items
  QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY version DESC) = 1
)"""

PRICE_AT_NEWS_SQL = f"""
WITH {_ASOF_CTE},
m AS (
  SELECT n.news_id, q.quote_id, q.ts AS quote_ts, q.price,
         row_number() OVER (PARTITION BY n.news_id ORDER BY q.ts DESC, q.quote_id DESC) AS rn
  FROM ln n JOIN uq q ON q.ticker = n.ticker AND q.ts <= n.ts
)
SELECT n.news_id, n.ticker, n.ts AS news_ts, m.quote_id, m.quote_ts, m.price
FROM ln n LEFT JOIN m ON m.news_id = n.news_id AND m.rn = 1
"""

NEWS_PRICE_IMPACT_SQL = f"""
WITH {_ASOF_CTE},
b AS (
  SELECT n.news_id, q.price,
         row_number() OVER (PARTITION BY n.news_id ORDER BY q.ts DESC, q.quote_id DESC) AS rn
  FROM ln n JOIN uq q ON q.ticker = n.ticker AND q.ts <= n.ts
),
a AS (
  SELECT n.news_id, q.price,
         row_number() OVER (PARTITION BY n.news_id ORDER BY q.ts DESC, q.quote_id DESC) AS rn
  FROM ln n JOIN uq q ON q.ticker = n.ticker AND q.ts > n.ts AND q.ts <= n.ts + INTERVAL 60 MINUTE
)
SELECT n.news_id, n.ticker, b.price AS price_before, a.price AS price_after,
       CAST(a.price AS DOUBLE) / CAST(b.price AS DOUBLE) - 1 AS impact
FROM ln n LEFT JOIN b ON b.news_id = n.news_id AND b.rn = 1
          LEFT JOIN a ON a.news_id = n.news_id AND a.rn = 1
WHERE n.ticker IS NOT NULL
"""

CATEGORY_IMPACT_SQL = NEWS_PRICE_IMPACT_SQL.replace(
    "SELECT n.news_id, n.ticker, b.price AS price_before, a.price AS price_after,",
    "SELECT n.news_id, lower(trim(n.category)) AS category,\n"
    "       CASE WHEN n.score IS NULL THEN NULL WHEN n.score > 0.1 THEN 'positive'\n"
    "            WHEN n.score < -0.1 THEN 'negative' ELSE 'neutral' END AS label,") .replace(
    "WITH", "WITH imp AS (WITH", 1) + """)
SELECT category, label, count(*) AS items, avg(impact) AS mean_impact,
       avg(CASE WHEN impact > 0 THEN 1.0 ELSE 0.0 END) AS positive_share
FROM imp WHERE impact IS NOT NULL AND label IS NOT NULL GROUP BY ALL
"""

TERM_PRICE_IMPACT_SQL = f"""
WITH impacts AS (SELECT news_id, impact FROM ({NEWS_PRICE_IMPACT_SQL}) WHERE impact IS NOT NULL),
texts AS (SELECT news_id, text FROM news_items
          QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY version DESC) = 1),
words AS (SELECT DISTINCT news_id, impact, unnest(regexp_extract_all(lower(nfc_normalize(text)), '\\p{{L}}+')) AS term
          FROM texts JOIN impacts USING (news_id)),
every AS (SELECT count(*) AS n, sum(impact) AS total FROM impacts)
SELECT w.term, count(*) AS items, avg(impact) AS mean_impact,
       CASE WHEN any_value(n) > count(*) THEN (any_value(total) - sum(impact)) / (any_value(n) - count(*)) END
       AS other_impact, any_value(weight) AS weight
FROM words w CROSS JOIN every LEFT JOIN lexicon USING (term) GROUP BY w.term
"""
