"""URL filters: fixed host rules first, then a tree of path templates per host.

The tree generalises path segments that vary (numbers, hashes, and segments with too
many siblings) to ``*``, but never those that a rule for the host names.  Urls that
a fixed rule blocks serve as labels, as do pages that the caller has marked as bad; all
others count as not blocked.  A branch
whose share of blocked urls is close to that of its siblings is merged with them.
A template is rejected if its smoothed share of blocked urls is high enough.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesense.llm.common import ascii_lower, read_corpus, saved

DEPTH = 4
MAX_SIBLINGS = 100
SMOOTHING = 5.0
BLOCK_FROM = 0.7


@dataclass(frozen=True)
class HostRule:
    """Decides for urls on ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def segments(self) -> list[str]:
        return [s for s in self.path.split("/") if s]

    def fits_host(self) -> Column:
        return (F.col("host") == self.host) | F.col("host").endswith("." + self.host)

    def fits(self) -> Column:
        return self.fits_host() & F.col("path").startswith(self.path)


RULES = (
    HostRule("com", "/", "allow"),
    HostRule("example.com", "/en/", "block"),
    HostRule("www.example.com", "/en/", "allow"),
    HostRule("net", "/es/", "block"),
    HostRule("net", "/fr/", "block"),
)


def split_url(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``, both empty for a null url or one without ``://``."""
    parts = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": ascii_lower(parts), "path": path})


def apply_rules(urls: DataFrame, rules: tuple[HostRule, ...] = RULES) -> DataFrame:
    """Add ``rule`` and ``ruled``, the name and verdict of the longest rule that fits; null if none does."""
    none = F.lit(None).cast("string")
    ordered = sorted(rules, key=lambda r: len(r.name))

    def pick(value) -> Column:
        return reduce(lambda rest, r: F.when(r.fits(), value(r)).otherwise(rest), ordered, none)

    return urls.withColumns({"rule": pick(lambda r: r.name), "ruled": pick(lambda r: r.verdict)})


def tree_depth(rules: tuple[HostRule, ...]) -> int:
    """One segment more than the deepest rule names, so that the tree tells apart all that rules do."""
    return max([DEPTH, *(len(rule.segments) + 1 for rule in rules)])


def add_raw(urls: DataFrame, rules: tuple[HostRule, ...] = RULES) -> DataFrame:
    """Add ``named``, how many of the path's first segments a rule for the host names, and ``raw``.

    ``raw`` holds the path's first segments, with numbers, hashes and long mixed ones
    as ``*`` unless they are named, and ``**`` for deeper ones.
    """
    segments, depth = F.col("_segments"), tree_depth(rules)
    starts = sorted(((n, rule) for rule in rules for n in range(1, len(rule.segments) + 1)), key=lambda s: s[0])
    named = reduce(lambda rest, s: F.when(
        s[1].fits_host() & (F.slice(segments, 1, s[0]) == F.array(*map(F.lit, s[1].segments[:s[0]]))), s[0])
        .otherwise(rest), starts, F.lit(0))
    general = F.transform(segments, lambda s, i: F.when((i >= F.col("named")) & s.rlike(
        r"^[0-9._-]+(\.[a-z]+)?$|^[0-9a-fA-F-]{16,}$|^(?=.*[0-9]).{20,}$"), "*").otherwise(s))
    raw = F.when(F.size(segments) > depth, F.concat(F.slice(general, 1, depth), F.array(F.lit("**")))).otherwise(general)
    return urls.withColumn("_segments", F.filter(F.split("path", "/"), lambda s: s != "")) \
        .withColumn("named", named).withColumn("raw", raw).drop("_segments")


def template_tree(urls: DataFrame, levels: int = DEPTH) -> DataFrame:
    """Per (``host``, ``raw``): the ``template`` it generalises to and the template's ``purity``.

    ``urls`` has ``host``, ``named``, ``raw`` and ``bad``.  ``purity`` is the share of
    bad urls among all of the template, smoothed towards one half.
    """
    leaves = saved(urls.groupBy("host", "raw").agg(
        F.max("named").alias("named"), F.count("*").alias("urls"), F.count_if("bad").alias("blocked"))
        .withColumn("template", F.col("raw")), "url-paths")
    for depth in range(1, levels + 1):
        # Siblings below one parent; where there are too many, the segment is a variable.
        leaves = leaves.withColumn("_parent", F.slice("template", 1, depth - 1))
        segment = F.get("template", F.lit(depth - 1))
        crowded = saved(leaves.filter(segment.isNotNull()).select("host", "_parent", segment.alias("_segment")).distinct()
                        .groupBy("host", "_parent").agg(F.count("*").alias("_siblings"))
                        .filter(F.col("_siblings") > MAX_SIBLINGS), "crowded-folders")
        general = F.concat("_parent", F.array(F.lit("*")), F.slice("template", depth + 1, levels + 1))
        leaves = leaves.join(crowded, ["host", "_parent"], "left").withColumn("template", F.when(
            F.col("_siblings").isNotNull() & segment.isNotNull() & (F.col("named") < depth), general)
            .otherwise(F.col("template"))).drop("_parent", "_siblings")
    own = leaves.groupBy("host", "template").agg(F.sum("urls").alias("n"), F.sum("blocked").alias("k")) \
        .withColumn("_parent", F.slice("template", 1, F.greatest(F.size("template") - 1, F.lit(0))))
    merged = own.join(own.groupBy("host", "_parent").agg(F.sum("n").alias("n_all"), F.sum("k").alias("k_all")),
                      ["host", "_parent"])
    # Within two standard errors of its siblings' share.  A branch without blocked urls is never
    # merged, as few urls would be near any share.
    share = F.col("k_all") / F.col("n_all")
    alike = (F.col("k") > 0) & (F.abs(F.col("k") / F.col("n") - share) <= 2 * F.sqrt(share * (1 - share) / F.col("n")))
    n, k = F.when(alike, F.col("n_all")).otherwise(F.col("n")), F.when(alike, F.col("k_all")).otherwise(F.col("k"))
    purity = merged.select("host", "template", ((k + SMOOTHING / 2) / (n + SMOOTHING)).alias("purity"))
    return leaves.join(purity, ["host", "template"]).select("host", "raw", "template", "purity")


def judge_urls(pages: DataFrame, rules: tuple[HostRule, ...] = RULES, label: str | None = None) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``template``.

    The longest fitting rule decides.  Other urls are blocked if their template's
    share of bad urls reaches ``BLOCK_FROM``.  Bad are urls that a rule blocks and, of those without a
    rule, the ones marked true in the boolean column ``label``.  Urls without a host belong to one template
    of their own.  Repeated rows are judged each; other columns are ignored.
    """
    marked = F.col(label) if label else F.lit(False)
    urls = add_raw(apply_rules(split_url(pages.select("page_id", "url", marked.alias("marked"))), rules), rules)
    urls = urls.withColumn("bad", F.coalesce(F.col("ruled") == "block", "marked", F.lit(False)))
    joined = urls.join(template_tree(urls, tree_depth(rules)), ["host", "raw"], "left")
    learnt = F.when(F.col("purity") >= BLOCK_FROM, "block").otherwise("allow")
    return joined.select("page_id", "host", "path", "rule", F.coalesce("ruled", learnt).alias("verdict"),
                         F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the url of every crawled page."""
    return judge_urls(read_corpus(spark, data_dir, "pages"))
