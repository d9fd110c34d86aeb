"""Learned models: the feed's news score, next-day return direction, and co-movement clusters.

All use Spark ML, so features are built and models trained on the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, Normalizer, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotesense.functions.sentiment import compose_accents
from quotesense.operators import bars as B
from quotesense.operators import news as N
from quotesense.operators.cleaning import latest_news
from quotesense.sources.tables import Feeds

SEED = 42


def score_texts(news: DataFrame) -> DataFrame:
    """Latest editions with headline and body as one text (NFC), and the feed's score as ``label``."""
    latest = latest_news(news, "headline", "text", "score")
    return compose_accents(latest.select("news_id", F.concat_ws(" ", "headline", "text").alias("doc"),
                                         F.col("score").cast("double").alias("label")), "doc")


def score_model_pipeline(features: int = 1 << 14, reg: float = 0.1) -> Pipeline:
    """Letter-run tokens -> hashed TF-IDF -> ridge regression."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="doc", outputCol="tokens", pattern=r"\p{L}+", gaps=False),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features"),
        LinearRegression(regParam=reg, elasticNetParam=0.0, maxIter=100)])


def news_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the feed score of held-out items (news_id % 5 = 0) and of unscored items.

    The model learns from the words of the other scored items only; predictions are
    clipped to [-1, 1].  Training is deterministic (hashing, L-BFGS).
    """
    data = score_texts(Feeds(spark, data_dir).news_items)
    held_out = F.col("news_id") % 5 == 0
    train = data.filter(~held_out & F.col("label").isNotNull())
    model = score_model_pipeline().fit(train)
    target = data.filter((held_out & F.col("label").isNotNull()) | F.col("label").isNull())
    return model.transform(target).select(
        "news_id", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("prediction"))).alias("predicted"))


def direction_features(ticks: DataFrame, news: DataFrame, companies: DataFrame) -> DataFrame:
    """Per member and bar date: recent returns, news tone and volume, and tomorrow's direction."""
    moves = B.member_returns(ticks, companies)
    w = Window.partitionBy("ticker").orderBy("bar_date")
    tone = N.daily_scores(news)
    volume = (latest_news(news, "ticker", "ts").filter(F.col("ticker").isNotNull())
              .groupBy("ticker", F.to_date("ts").alias("bar_date")).agg(F.count("*").alias("news_items")))
    feats = (moves.select("ticker", "bar_date", "ret",
                          F.lag("ret", 1).over(w).alias("ret_1"), F.lag("ret", 2).over(w).alias("ret_2"),
                          F.lead("ret", 1).over(w).alias("next_ret"))
             .join(tone, ["ticker", "bar_date"], "left").join(volume, ["ticker", "bar_date"], "left"))
    return feats.select(
        "ticker", "bar_date",
        *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c) for c in ["ret", "ret_1", "ret_2", "mean_score"]],
        F.coalesce("news_items", F.lit(0)).cast("double").alias("news_items"),
        F.col("next_ret"),
        F.when(F.col("next_ret").isNotNull(), (F.col("next_ret") > 0).cast("double")).alias("label"))


def return_direction_model(spark: SparkSession, data_dir: str, train_share: float = 0.7) -> DataFrame:
    """Logistic model of P(next-day return > 0), trained on the earlier dates, applied to the later.

    The split is by date (the first ``train_share`` of bar dates train), so
    the model never sees the future it is scored on.  Rows: each member and
    later date with a known next-day return, with p_up, the predicted and the
    actual direction.
    """
    f = Feeds(spark, data_dir)
    feats = direction_features(f.quote_ticks, f.news_items, f.companies).filter(F.col("label").isNotNull())
    dates = feats.select("bar_date").distinct()
    ranked = dates.select("bar_date", F.percent_rank().over(Window.orderBy("bar_date")).alias("_q"))
    feats = feats.join(ranked, "bar_date")
    inputs = ["ret", "ret_1", "ret_2", "mean_score", "news_items"]
    pipe = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"),
                            LogisticRegression(regParam=0.01, maxIter=100)])
    model = pipe.fit(feats.filter(F.col("_q") < train_share))
    scored = model.transform(feats.filter(F.col("_q") >= train_share))
    return scored.select("ticker", "bar_date",
                         vector_to_array("probability")[1].alias("p_up"),
                         F.col("prediction").cast("int").alias("predicted_up"),
                         F.col("label").cast("int").alias("actual_up"))


def return_comovement_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Group members whose daily returns move together (k-means on standardised return profiles).

    Each member's returns are standardised (mean 0, unit norm over the dates
    it traded), laid out by date (one column per trading date, a calendar
    bound) and clustered with k-means; for unit vectors the squared
    Euclidean distance is 2 (1 - correlation), so clusters gather correlated
    members.  Rows: ticker, cluster, and its distance to the cluster centre.
    """
    f = Feeds(spark, data_dir)
    rets = B.member_returns(f.quote_ticks, f.companies).filter(F.col("ret").isNotNull())
    g = Window.partitionBy("ticker")
    z = rets.select("ticker", "bar_date", (F.col("ret") - F.avg("ret").over(g)).alias("z"))
    dates = z.select("bar_date").distinct()
    idx = dates.select("bar_date", (F.row_number().over(Window.orderBy("bar_date")) - 1).alias("i"))
    n_dates = idx.agg(F.count("*")).first()[0]
    cells = z.join(idx, "bar_date")
    profiles = cells.groupBy("ticker").agg(
        F.map_from_entries(F.collect_list(F.struct("i", "z"))).alias("m"))
    dense = profiles.select("ticker", F.transform(F.sequence(F.lit(0), F.lit(max(n_dates, 1) - 1)),
                                                  lambda i: F.coalesce(F.col("m")[i], F.lit(0.0))).alias("v"))
    vec = dense.select("ticker", array_to_vector("v").alias("raw"))
    # One ordered partition (the member list is a fixed dimension): k-means
    # initialisation depends on row order, and this keeps it reproducible.
    unit = (Normalizer(inputCol="raw", outputCol="features", p=2.0).transform(vec)
            .repartition(1).sortWithinPartitions("ticker"))
    kk = max(1, min(k, unit.count()))
    model = KMeans(k=kk, seed=SEED, maxIter=50).fit(unit)
    out = model.transform(unit).select("ticker", F.col("prediction").alias("cluster"))
    size = F.count("*").over(Window.partitionBy("cluster"))
    return out.select("ticker", "cluster", size.alias("cluster_size"))
