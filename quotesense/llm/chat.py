"""Chat formatting: bring conversations of any known layout to one template.

A table's layout is recognised by a hash of its nested field paths.  Each known
layout has a declarative mapping to turns.  The template marks every turn, and
control strings inside texts are escaped so that they can be restored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, END = "<|im_start|>", "<|im_end|>\n"
#: Strings that chat templates give a meaning to.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TURNS = "array<struct<turn:bigint,role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Field paths of a layout, and the SQL expression of its turns."""

    paths: tuple[str, ...]
    turns: str

    @property
    def fingerprint(self) -> str:
        return paths_fingerprint(self.paths)


def paths_fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def field_paths(kind: T.DataType, at: str = "") -> list[str]:
    """Paths of all leaf fields, with ``[]`` for array elements."""
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{at}[]")
    return [at]


LAYOUTS = (
    Layout(("turn", "role", "text"), "array(named_struct('turn', turn, 'role', role, 'text', text))"),
    Layout(("messages[].role", "messages[].content"),
           "transform(messages, (m, i) -> named_struct('turn', i, 'role', m.role, 'text', m.content))"),
    Layout(("conversations[].from", "conversations[].value"),
           "transform(conversations, (m, i) -> named_struct('turn', i, 'role', "
           "CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END, 'text', m.value))"),
    Layout(("prompt", "response"), "array(named_struct('turn', 0, 'role', 'user', 'text', prompt), "
           "named_struct('turn', 1, 'role', 'assistant', 'text', response))"),
    Layout(("instruction", "input", "output"),
           "array(named_struct('turn', 0, 'role', 'user', "
           "'text', concat_ws('\\n\\n', instruction, nullif(input, ''))), "
           "named_struct('turn', 1, 'role', 'assistant', 'text', output))"),
)


def canonical_turns(table: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``role``, ``text``; null roles and texts are empty.

    Columns that no layout uses are ignored.  If several layouts fit, the one with most fields
    decides; if none does, a ``ValueError`` names the fields found.
    """
    paths = field_paths(table.schema)

    def fits(layout: Layout) -> bool:
        tops = {p.split(".")[0] for p in layout.paths}
        return paths_fingerprint(p for p in paths if p.split(".")[0] in tops) == layout.fingerprint

    known = max(filter(fits, layouts), key=lambda layout: len(layout.paths), default=None)
    if known is None:
        raise ValueError(f"no known layout has the fields {sorted(paths)}")
    turns = table.select("conv_id", F.explode(F.expr(known.turns).cast(TURNS)).alias("t"))
    return turns.select("conv_id", F.col("t.turn").alias("turn"), F.coalesce("t.role", F.lit("")).alias("role"),
                        F.coalesce("t.text", F.lit("")).alias("text"))


def escaped(text: Column) -> Column:
    """Double backslashes, then put one after the first character of every control string."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(f"{c[0]}\\{c[1:]}")), CONTROLS,
                  F.replace(text, F.lit("\\"), F.lit("\\\\")))


def unescaped(text: Column) -> Column:
    """Undo ``escaped``."""
    plain = reduce(lambda t, c: F.replace(t, F.lit(f"{c[0]}\\{c[1:]}"), F.lit(c)), CONTROLS[::-1], text)
    return F.replace(plain, F.lit("\\\\"), F.lit("\\"))


def format_turns(turns: DataFrame) -> DataFrame:
    """Write each turn in the template: ``conv_id``, ``turn``, ``formatted``, ``loss_start``, ``loss_end``.

    A conversation is its rows' ``formatted`` in the order of ``turn``, so it may have any length.
    The loss mask covers the code points from ``loss_start`` up to ``loss_end``:
    the texts of assistant turns and nothing else.
    """
    head = F.concat(F.lit(TURN), F.url_encode("role"), F.lit("\n"))
    body = escaped(F.col("text"))
    scored = F.col("role") == "assistant"
    return turns.select(
        "conv_id", "turn", F.concat(head, body, F.lit(END)).alias("formatted"),
        F.when(scored, F.char_length(head)).otherwise(0).alias("loss_start"),
        F.when(scored, F.char_length(head) + F.char_length(body)).otherwise(0).alias("loss_end"))


def parse_turns(formatted: DataFrame) -> DataFrame:
    """Read turns back from the template, with ``masked``: the original text under the loss mask."""
    text = F.col("formatted")
    role_end = F.instr(text, "\n")
    role = F.url_decode(F.substring(text, len(TURN) + 1, role_end - 1 - len(TURN)))
    body = F.substring(text, role_end + 1, F.char_length(text) - role_end - len(END))
    masked = F.substring(text, F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return formatted.select("conv_id", "turn", role.alias("role"), unescaped(body).alias("text"),
                            unescaped(masked).alias("masked"), F.char_length(text).cast("long").alias("chars"))


def conversation_digests(parsed: DataFrame) -> DataFrame:
    """Per conversation: turns, digests of all turns and of the masked texts, and lengths.

    Turns are read in order of ``turn``, and those that tie by role and text.  A
    conversation streams through its task, so its length is not bound by memory.
    Rows without ``conv_id`` form one conversation.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = pa.schema([(c, pa.string() if c.endswith("sha256") else pa.int64()) for c in columns])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = (), None, []

        def finished() -> list:
            turns, n, masked, loss, chars = state
            return [*current, n, turns.hexdigest(), loss, masked.hexdigest(), chars]

        for batch in batches:
            for conv, role, text, mask, size in zip(*(batch.column(c).to_pylist()
                                                      for c in ("conv_id", "role", "text", "masked", "chars"))):
                if (conv,) != current:
                    if current:
                        done.append(finished())
                    current, state = (conv,), [hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                state[0].update(f"{role}\n{text}\n".encode())
                state[2].update(mask.encode())
                for i, more in ((1, 1), (3, len(mask)), (4, size)):
                    state[i] += more
            yield pa.RecordBatch.from_pylist([dict(zip(columns, row)) for row in done], schema=schema)
            done = []
        if current:
            yield pa.RecordBatch.from_pylist([dict(zip(columns, finished()))], schema=schema)

    ordered = parsed.withColumn("conv_id", F.col("conv_id").cast("long")).repartition("conv_id") \
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    kinds = ", ".join(f"{c} {'string' if c.endswith('sha256') else 'long'}" for c in columns)
    return ordered.select("conv_id", "role", "text", "masked", "chars").mapInArrow(digest, kinds)
