"""WARC archives, chat templates and url verdicts: round trips and brute-force versions."""

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from quotesense.llm.chat import canonical_turns, conversation_digests, format_turns, parse_turns
from quotesense.llm.url_filters import judge_urls
from quotesense.llm.warc import read_archives, resolve_revisits, write_archives
from quotesense.session import work_dir

PAGES = "page_id long, url string, html string"


def test_archives_give_pages_back(spark, sf001):
    # Made-up pages: repeated and empty payloads, and text that looks like a record.
    made = [(-1, None, None), (-2, "http://a.test/x\ny", ""), (-3, "http://b.test/", "WARC/1.1\r\n\r\n\r\n"),
            (-4, "http://c.test/", "WARC/1.1\r\n\r\n\r\n"), (-5, "http://d.test/", "é" * 50_000)]
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url", "html") \
        .unionByName(spark.createDataFrame(made, PAGES))
    path = work_dir(spark, "warc-test")
    write_archives(pages, path)
    found = {r.page_id: r for r in resolve_revisits(read_archives(spark, path, with_payload=True)).collect()}
    first, rows = {}, pages.collect()
    for row in rows:
        first[row.html or ""] = min(first.get(row.html or "", row.page_id), row.page_id)
    assert len(found) == len(rows)
    for row in rows:
        data, origin, record = (row.html or "").encode(), first[row.html or ""], found[row.page_id]
        assert record.payload.encode() == data and record.payload_bytes == len(data)
        assert record.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (record.record_type, record.refers_to) == (
            ("response", None) if origin == row.page_id else ("revisit", origin))


def test_no_pages_make_no_records(spark):
    path = work_dir(spark, "warc-test")
    write_archives(spark.createDataFrame([], PAGES), path)
    assert read_archives(spark, path).count() == 0


def test_layouts_give_the_same_turns(spark):
    # Made-up chat turns.
    tables = [
        spark.sql("SELECT 1 conv_id, 'hi' prompt, 'yo' response, 5 extra"),
        spark.sql("SELECT 1 conv_id, 'hi' instruction, '' input, 'yo' output"),
        spark.sql("SELECT 1 conv_id, array(struct('user' role, 'hi' content), struct('assistant' role, 'yo' content)) messages"),
        spark.sql("SELECT 1 conv_id, array(struct('human' `from`, 'hi' value), struct('gpt' `from`, 'yo' value)) conversations"),
        spark.sql("SELECT 1 conv_id, t.* FROM VALUES (0, 'user', 'hi'), (1, 'assistant', 'yo') t(turn, role, text)")]
    for table in tables:
        assert [tuple(r) for r in canonical_turns(table).orderBy("turn").collect()] == [
            (1, 0, "user", "hi"), (1, 1, "assistant", "yo")]
    with pytest.raises(ValueError, match="no known layout"):
        canonical_turns(spark.sql("SELECT 1 conv_id, 2 other"))


def test_template_round_trip(spark, sf001):
    # Made-up texts full of control strings.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\n", "\\<\\|\\\\<|", "<\\/s>", "", None, "[\\INST] é 😀\n"]
    made = spark.createDataFrame([(-1, i, "assistant" if i % 2 else "a b\n<|", t) for i, t in enumerate(texts)],
                                 "conv_id long, turn long, role string, text string")
    turns = canonical_turns(spark.read.parquet(f"{sf001}/conversations.parquet").unionByName(made))
    parsed = parse_turns(format_turns(turns))
    assert parsed.select(*turns.columns).exceptAll(turns).count() == 0
    assert turns.exceptAll(parsed.select(*turns.columns)).count() == 0
    wanted = F.when(F.col("role") == "assistant", F.col("text")).otherwise("")
    assert parsed.filter(F.col("masked") != wanted).count() == 0
    digest = conversation_digests(parsed.filter("conv_id = -1")).collect()
    loss = "".join(t or "" for i, t in enumerate(texts) if i % 2)
    assert [(r.n_turns, r.loss_chars, r.loss_sha256) for r in digest] == [
        (len(texts), len(loss), hashlib.sha256(loss.encode()).hexdigest())]
    assert conversation_digests(parsed.limit(0)).count() == 0


def test_url_verdicts(spark):
    urls = {"http://WWW.Example.com/en/1?q": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
            "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
            "x://b.com/de#/": ("b.com", "/de", "com/", "allow"), "http://c.net/fr/1": ("c.net", "/fr/1", "net/fr/", "block"),
            "http://com": ("com", "", None, "allow"), "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)] + [(99, None, None)], PAGES)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert found == dict(enumerate(urls.values())) | {99: ("", "", None, "allow")}
    assert judge_urls(pages.limit(0)).count() == 0


def test_templates_learn_from_ruled_urls(spark):
    """Urls that no rule decides follow those of the same template that rules decide."""
    from quotesense.llm.url_filters import HostRule

    rules = tuple(HostRule("shop.test", f"/deals/{i}", "block") for i in range(1, 10))
    pages = spark.createDataFrame([(i, f"http://shop.test/deals/{i}1", "") for i in range(1, 10)]
                                  + [(0, "http://shop.test/deals/0", ""), (10, "http://shop.test/about/us", "")], PAGES)
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found[0] == (None, "block") and found[10] == (None, "allow")


def test_url_verdicts_do_not_depend_on_the_number_of_siblings(spark):
    """Rules for /es/ and /fr/ say nothing about other folders, however many the host has."""
    for folders in (50, 150):
        names = ["es", "fr", "de", "en", *(f"part{'x' * (i % 12)}{chr(97 + i // 12)}" for i in range(folders))]
        pages = spark.createDataFrame([(i * 10 + j, f"http://big.net/{name}/{j}", "") for i, name in enumerate(names)
                                       for j in range(8)], PAGES)
        blocked = {r.path.split("/")[1] for r in judge_urls(pages).filter("verdict = 'block'").collect()}
        assert blocked == {"es", "fr"}


def test_a_host_of_many_folders_is_not_gathered(spark):
    """A host's folders are counted in parts: no task holds them all, and no row carries them."""
    pages = spark.range(30_000).selectExpr(
        "id page_id", "concat('http://big.net/', translate(id, '0123456789', 'abcdefghij'), '/x') url")
    judged = judge_urls(pages)
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "collect_set" not in plan
    assert judged.groupBy("template", "verdict").count().collect() == [("/*/x", "allow", 30_000)]


def test_templates_reach_below_the_deepest_rule(spark):
    from quotesense.llm.url_filters import HostRule

    pages = spark.createDataFrame([(i, f"http://deep.test/a/b/c/d/{'good' if i == 0 else 'bad'}/{i}", "")
                                   for i in range(20)], PAGES)
    found = judge_urls(pages, (HostRule("deep.test", "/a/b/c/d/bad/", "block"),))
    assert [r.page_id for r in found.filter("verdict = 'allow'").collect()] == [0]


def test_marked_pages_block_their_template(spark):
    # Made-up pages: a shop's spam folder, of which most pages are marked, beside a clean one with a single mark.
    rows = [(i, f"http://shop.test/win/{i}", None if i % 6 == 0 else True) for i in range(60)]
    rows += [(100 + i, f"http://shop.test/help/{i}", i == 0) for i in range(60)]
    rows += [(200, "http://other.test/win/1", None), (201, None, True), (202, None, None), (203, None, None)]
    # A rule that allows a page outweighs its mark.
    rows += [(300 + i, f"http://good.com/win/{i}", True) for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, spam boolean")
    blocked = {r.page_id for r in judge_urls(pages, label="spam").filter("verdict = 'block'").collect()}
    assert blocked == set(range(60))
    assert judge_urls(pages).filter("verdict = 'block'").count() == 0
