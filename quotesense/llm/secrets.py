"""Secret scans through a trigram index.

Every rule's regular expression yields a Boolean query over trigrams that any match
must contain.  The index keeps one bitmap per needed trigram: a boolean
column that says which documents contain it.  Combining the bitmaps gives each
rule's candidates, and only those run its expression.  A rule without mandatory
trigrams scans every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as kinds
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesense.llm.common import free_name, read_corpus

SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret.  A match counts if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# What may stand between the lines of a key: line ends, also as escapes in source code, quotes and comment signs.
_GAP = r"(?:\\[nr]|[\x00-/:-@\[-`{-~])"
_LINE_END = r"(?:\r?\n|(?:\\r)?\\n)"
# A private key up to its END line or, without one, to the end of its base64 text: long
# runs of base64, and shorter ones that fill a line.  No part gives back what it
# took, so that long texts need no stack.
PRIVATE_KEY = "".join((
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----",
    rf"(?:{_GAP}*+(?:Proc-Type|DEK-Info):[^\n\\]*+)*+",
    rf"(?:{_GAP}++[A-Za-z0-9+/]{{40,}}+={{0,2}}+",
    rf"|{_LINE_END}[ \t]*+[A-Za-z0-9+/]++={{0,2}}+(?=[ \t]*+(?:{_LINE_END}|$)))*+",
    rf"(?:{_GAP}*+(?:[A-Za-z0-9+/]++={{0,2}}+{_GAP}++)?END [A-Z ]*PRIVATE KEY-----)?+"))

BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               group=2, least=8),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=16),
    SecretRule("hex", r"[0-9a-f]{32,}", least=32),
)
RULES = BASE_RULES + (
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)


def trigram_query(pattern: str) -> list[frozenset]:
    """Lower-case trigrams that a match contains: all of at least one of the returned sets.

    An empty set among them means that nothing is mandatory.
    """

    def of(items) -> list[frozenset]:
        choices, run = [[frozenset()]], ""
        for op, value in [*items, (None, None)]:
            if op is kinds.LITERAL:
                run += chr(value).lower()
                continue
            choices.append([frozenset(run[i:i + 3] for i in range(len(run) - 2))])
            run = ""
            if op is kinds.SUBPATTERN:
                choices.append(of(value[-1]))
            elif op is kinds.BRANCH:
                choices.append([q for branch in value[1] for q in of(branch)])
            elif op in (kinds.MAX_REPEAT, kinds.MIN_REPEAT) and value[0] > 0:
                choices.append(of(value[2]))
        return [frozenset().union(*parts) for parts in product(*choices)]

    return of(regex_parser.parse(pattern))


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """The rule's matches as spans of code points, end exclusive."""
    pattern = F.lit(rule.pattern)
    # Texts between matches and the matches themselves add up to the positions.
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("match"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        end = begin + F.coalesce(part["match"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                        end.alias("end"))
        found = F.when(part["value"] >= rule.least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    return F.aggregate(parts, start, step, lambda state: state["found"])


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, name: str = "secrets") -> DataFrame:
    """Add the column ``name``: the spans of every rule's matches, by start and then by rule order.

    Matches of one rule are leftmost and do not overlap; those of different rules
    may.  A null or empty text has none.  All rows and other columns stay; an
    existing column ``name`` is replaced.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    grams = sorted({g for query in queries if all(query) for part in query for g in part})
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = [c for c in docs.columns if c != name]
    lower, has = free_name(docs, "lower"), free_name(docs, "has")
    lowered = docs.select(*kept, F.lower(text).alias(lower))
    index = lowered.select(*kept, F.struct(
        F.lit(True).alias("all"), *(F.contains(lower, F.lit(g)).alias(f"g{i}") for i, g in enumerate(grams))
    ).alias(has))

    def candidate(query: list[frozenset]) -> Column:
        if not all(query):
            return F.lit(True)
        bitmap = {g: F.col(has)[f"g{i}"] for i, g in enumerate(grams)}
        return reduce(Column.__or__, (reduce(Column.__and__, (bitmap[g] for g in sorted(part))) for part in query))

    found = [F.when(candidate(query) & F.regexp_like(text, F.lit(rule.pattern)), _spans(text, rule, rank))
             .otherwise(F.array().cast(SPANS)) for rank, (rule, query) in enumerate(zip(rules, queries))]
    return index.select(*kept, F.array_sort(F.concat(*found)).alias(name))


def redact_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; overlapping secrets get one mark.

    Texts without secrets, and all other columns, stay as they are; ``n_chars`` follows the new text.
    """
    text, secrets = F.col("text"), free_name(docs, "secrets")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        between = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(state["out"], between, F.lit(mark))).otherwise(state["out"]).alias("out"))

    clean = F.aggregate(secrets, start, step,
                        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.char_length(text))))
    found = find_secrets(docs, rules, secrets).withColumn("text", F.when(F.size(secrets) > 0, clean).otherwise(text))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        found = found.withColumn("n_chars", F.when(F.size(secrets) > 0, F.char_length("text").cast(kind))
                                 .otherwise(F.col("n_chars")))
    return found.select(*docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each base kind, a digest of their spans, and all spans."""
    found = find_secrets(read_corpus(spark, data_dir, "documents"))
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(count(rule.kind) for rule in BASE_RULES),
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
