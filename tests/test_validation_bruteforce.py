"""Feed validation against a plain-Python implementation of the same rules, message by message."""

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

import duckdb
import pytest

from quotesense.operators import validation as V
from quotesense.sources.tables import Feeds

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$")
DAY_FIRST = re.compile(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$")


def _ts(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return dt.datetime.fromtimestamp(v / 1000, dt.timezone.utc)
    if isinstance(v, str):
        s = v.strip()
        try:
            if ISO.match(s):
                x = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
                return x if x.tzinfo else x.replace(tzinfo=dt.timezone.utc)
            if DAY_FIRST.match(s):
                return dt.datetime.strptime(s, "%d/%m/%Y %H:%M:%S").replace(tzinfo=dt.timezone.utc)
        except ValueError:
            return None
    return None


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _price(p):
    try:
        if _is_num(p):
            d = Decimal(str(p))
        elif isinstance(p, str):
            d = Decimal(p.strip())
        else:
            return None
    except InvalidOperation:
        return None
    return d if d.is_finite() else None


def expected(topic, value):
    try:
        obj = json.loads(bytes(value).decode("utf-8")) if value else None
    except (UnicodeDecodeError, ValueError):
        obj = None
    if not isinstance(obj, dict):
        return "malformed"
    if topic == V.QUOTE_TOPIC:
        qid, ticker, price = obj.get("quote_id"), obj.get("ticker"), _price(obj.get("price"))
        if not (_is_int(qid) and qid > 0):
            return "bad_id"
        if ticker is None or not str(ticker).strip():
            return "bad_ticker"
        if _ts(obj.get("ts")) is None:
            return "bad_ts"
        if price is None or price <= 0:
            return "bad_price"
        return "ok"
    nid, text, score = obj.get("news_id"), obj.get("text"), obj.get("score", None)
    if not (_is_int(nid) and nid > 0):
        return "bad_id"
    if _ts(obj.get("ts")) is None:
        return "bad_ts"
    if text is None or not str(text).strip():
        return "bad_text"
    if score is not None and not (_is_num(score) and -1 <= score <= 1):
        return "bad_score"
    return "ok"


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_every_message_gets_the_same_outcome(spark, request, which):
    d = request.getfixturevalue(which)
    rows = duckdb.connect().execute(
        f"SELECT topic, kafka_partition, kafka_offset, value FROM read_parquet('{d}/feed_messages.parquet')").fetchall()
    want = {(t, p, o): expected(t, v) for t, p, o, v in rows}
    got = {(r.topic, r.kafka_partition, r.kafka_offset): r.outcome
           for r in V.outcomes(Feeds(spark, d).feed_messages).collect()}
    assert len(got) == len(want)
    diffs = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not diffs, diffs[:5]


def _decoded(topic, value):
    obj = json.loads(bytes(value).decode("utf-8"))
    ts = _ts(obj.get("ts")).astimezone(dt.timezone.utc).replace(tzinfo=None)
    if topic == V.QUOTE_TOPIC:
        return (obj["quote_id"], str(obj["ticker"]).strip().upper(), ts, _price(obj["price"]))
    ticker = obj.get("ticker")
    ticker = str(ticker).strip().upper() if ticker is not None and str(ticker).strip() else None
    category = obj.get("category")
    category = category.strip().lower() if isinstance(category, str) else None
    score = obj.get("score")
    return (obj["news_id"], ticker, ts, category, obj["text"],
            None if score is None else Decimal(str(score)).quantize(Decimal("0.0001")))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_accepted_messages_decode_to_the_same_values(spark, request, which):
    d = request.getfixturevalue(which)
    rows = duckdb.connect().execute(
        f"SELECT topic, kafka_partition, kafka_offset, value FROM read_parquet('{d}/feed_messages.parquet')").fetchall()
    ok = {(t, p, o): _decoded(t, v) for t, p, o, v in rows if expected(t, v) == "ok"}
    msgs = Feeds(spark, d).feed_messages
    quotes = V.validate_quotes(msgs.filter(msgs.topic == V.QUOTE_TOPIC)).filter("reason IS NULL").collect()
    news = V.validate_news(msgs.filter(msgs.topic == V.NEWS_TOPIC)).filter("reason IS NULL").collect()
    for r in quotes:
        want = ok[(r.topic, r.kafka_partition, r.kafka_offset)]
        assert (r.quote_id, r.ticker, r.ts, r.price) == want
    for r in news:
        want = ok[(r.topic, r.kafka_partition, r.kafka_offset)]
        assert (r.news_id, r.ticker, r.ts, r.category, r.text, r.score) == want
    assert len(quotes) + len(news) == len(ok)
