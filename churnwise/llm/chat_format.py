"""Format conversations as training texts, with marks on what a model should learn to write."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from churnwise.llm.chat_template import Output, compile_template

CHAT_TEMPLATE = """{% for message in messages %}<|im_start|>{{ message.role | header }}
{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}\
{% else %}{{ message.text | escape }}{% endif %}<|im_end|>
{% endfor %}"""

#: Strings that steer a model in one format or another. They never appear in formatted texts as such.
CONTROLS = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]"]

# The first character of a control string, which backslashes may follow. Escaping adds one, unescaping takes one away.
_CONTROL = re.compile("|".join(
    rf"{re.escape(first)}\\*(?={'|'.join(re.escape(c[1:]) for c in CONTROLS if c[0] == first)})"
    for first in sorted({c[0] for c in CONTROLS})
))
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    """The text with a backslash inside every control string."""
    return _CONTROL.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    """Undoes ``escape``, whatever the text was."""
    return _CONTROL.sub(lambda found: found[0][0] + found[0][2:], text)


def header(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


FILTERS = {"escape": escape, "header": header, "trim": str.strip, "upper": str.upper, "lower": str.lower}


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a conversation that ``CHAT_TEMPLATE`` formatted."""
    role = lambda name: re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(name))
    return [(role(name), unescape(content)) for name, content in _TURN.findall(text)]


def format_conversations(conversations: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """One text per conversation: conv_id, n_turns, text and loss.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. ``loss`` lists
    the parts of the text to learn from, as character positions (the end is exclusive).

    Missing roles and texts count as empty. Rows with the same turn are ordered by role and text,
    and rows without a conversation form one of their own. A conversation becomes one text, so
    one task must hold it; conversations are spread over all tasks.
    """
    compile_template(template, FILTERS)  # a mistake shows here, not in a task

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formatted = compile_template(template, FILTERS)
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        done, size = [], 0
        for conv_id, turns in groupby(rows, key=lambda row: row[0]):
            messages = [{"role": role or "", "text": text or ""} for _, role, text in turns]
            out = Output()
            formatted({"messages": messages}, out)
            done.append((conv_id, len(messages), "".join(out.parts), [{"begin": b, "end": e} for b, e in out.spans]))
            size += out.length
            if size > 4_000_000:
                yield _batch(done)
                done, size = [], 0
        yield _batch(done)

    ordered = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text"
    )
    return ordered.select("conv_id", "role", "text").mapInArrow(
        render, "conv_id long, n_turns long, text string, loss array<struct<begin:int,end:int>>"
    )


_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("text", pa.string()),
    ("loss", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))),
])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_SCHEMA)
    return pa.record_batch([pa.array(x, field.type) for x, field in zip(columns, _SCHEMA)], schema=_SCHEMA)
