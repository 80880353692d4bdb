"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col
from pyspark.sql.pandas.types import from_arrow_type

from aisleflow.llm.layouts import LAYOUTS, Layout, with_canonical_turns

TRAINED_ROLE = "assistant"
# Strings that common tokenizers treat as special tokens.
RESERVED_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|endoftext|>",
)

_RENDERED_TYPE = pa.struct(
    {
        "formatted": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_AUDIT_TYPE = pa.struct(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_AUDITS_PER_BATCH = 1_000


class ChatTemplate:
    """Renders a turn as ``start_token``, role, newline, text and ``end_token``.

    Inside roles and texts, the first character of a delimiter, a reserved token or ``&#`` is
    escaped as ``&#<code>;``. This prevents content from ending its turn or injecting another, and
    is fully reversible.
    """

    def __init__(
        self,
        start_token: str = "<|im_start|>",
        end_token: str = "<|im_end|>",
        reserved_tokens: Sequence[str] = RESERVED_TOKENS,
    ):
        special_tokens = (start_token, end_token, *reserved_tokens)
        if not all(
            re.fullmatch(r"[^&#;0-9][^&#;]*", token) for token in special_tokens
        ):
            raise ValueError("Control strings must not resemble any part of an escape")
        if any(end_token.startswith(end_token[i:]) for i in range(1, len(end_token))):
            raise ValueError("The closing marker must not be able to overlap itself")
        self.opening = start_token
        self.closing = end_token
        self._control = re.compile(
            "|".join(
                f"{re.escape(text[0])}(?={re.escape(text[1:])})"
                for text in ("&#", *special_tokens)
            )
        )
        self._turn = re.compile(
            f"{re.escape(start_token)}([^\n]*)\n(.*?){re.escape(end_token)}\n", re.S
        )

    def escape(self, text: str) -> str:
        """Escape all special tokens and the ``&#`` escape prefix in ``text``."""
        return self._control.sub(lambda match: f"&#{ord(match[0])};", text)

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return re.sub("&#([0-9]+);", lambda match: chr(int(match[1])), text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered turns and the code point spans of the assistant's messages."""
        parts, spans, offset = [], [], 0
        for role, text in turns:
            header = self.opening + self.escape(role).replace("\n", "&#10;") + "\n"
            body = self.escape(text)
            if role == TRAINED_ROLE:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            parts.append(f"{header}{body}{self.closing}\n")
            offset += len(parts[-1])
        return "".join(parts), spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse rendered text back into ``(role, text)`` turns."""
        turns = self._turn.findall(formatted)
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def format_chats(
    records: DataFrame,
    record_col: str = "record",
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Add the :func:`with_canonical_turns` columns, the ``formatted`` text and its ``loss_spans``.

    The last two are null for a record that matches no layout. Turns are rendered independently,
    so a very long conversation can be split across records and the results concatenated.
    """

    @arrow_udf(from_arrow_type(_RENDERED_TYPE))
    def render(conversations: pa.Array) -> pa.Array:
        rendered = [
            (
                None
                if turns is None
                else template.render((turn["role"], turn["text"]) for turn in turns)
            )
            for turns in conversations.to_pylist()
        ]
        return pa.array(rendered, _RENDERED_TYPE)

    rendered = render("turns")
    normalized = with_canonical_turns(records, record_col, layouts)
    return normalized.withColumns(
        {name: rendered[name] for name in _RENDERED_TYPE.names}
    )


def _audit_conversation(parts: Iterable[dict], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted = part["formatted"] or ""
        formatted_chars += len(formatted)
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"] or []:
            text = template.unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def audit_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and checksum rendered records, per ``conv_id`` in ``part`` order, for round-trip checks.

    Returns per conversation: ``n_turns`` and ``turns_sha256`` (over roles and texts, each followed
    by a newline); ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans; and
    ``formatted_chars``. Parts are hashed incrementally, without buffering the whole conversation.
    Null ids are grouped as one conversation, and null text is treated as empty.
    """

    def audit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        audits = []
        for conv_id, parts in groupby(rows, lambda row: row["conv_id"]):
            audits.append((conv_id, *_audit_conversation(parts, template)))
            if len(audits) == _AUDITS_PER_BATCH:
                yield pa.RecordBatch.from_struct_array(pa.array(audits, _AUDIT_TYPE))
                audits = []
        yield pa.RecordBatch.from_struct_array(pa.array(audits, _AUDIT_TYPE))

    return (
        formatted.select(col("conv_id").cast("long"), "part", "formatted", "loss_spans")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("part"), "formatted")
        .mapInArrow(audit_partition, from_arrow_type(_AUDIT_TYPE))
    )
