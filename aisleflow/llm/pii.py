"""Detection and redaction of personally identifiable information (PII).

A conditional random field (CRF) tags the tokens of each line using the word shapes of each token
and its neighbours. It detects PII that regexes cannot identify reliably, such as names after a
title, street addresses and local phone numbers. CRF spans supplement the regex matches, which are
always kept.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length

from aisleflow.llm.arrays import find_segments
from aisleflow.llm.batches import (
    CHUNK_BYTES,
    decode_utf8,
    is_oversized_text,
    apply_text_udf,
)
from aisleflow.llm.crf import OUTSIDE_TAG, Crf
from aisleflow.llm.pii_patterns import Span, is_ipv4, passes_luhn, pattern_spans
from aisleflow.llm.word_shapes import CONTEXT_RADIUS, Tokenizer, Tokens

PATTERN_KINDS = ("email", "ip", "card", "phone")
MAX_TRAINING_BYTES = 2 << 20

_VALIDATORS = {"ip": is_ipv4, "card": passes_luhn}
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "learned": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class PiiTagger:
    """A trained BIO tagger. PII kind k has begin tag 2k + 1 and inside tag 2k + 2."""

    kinds: tuple[str, ...]
    tokenizer: Tokenizer
    crf: Crf

    def tagged_spans(
        self, texts: list[str], slice_size: int = CHUNK_BYTES
    ) -> list[list[Span]]:
        """Return the CRF spans for each text. Every span must start with a begin tag."""
        if is_oversized_text(texts, slice_size):
            return [list(self._sliced_spans(texts[0], slice_size))]
        return self._decoded_spans(self.tokenizer(texts), len(texts))

    def _sliced_spans(self, text: str, slice_size: int) -> Iterator[Span]:
        """Yield the CRF spans of one long text, slicing it at tokens certain to be tagged outside.

        Adjacent slices both include the boundary token's full context window, so the tags match
        those of the unsliced text. A slice grows until it contains such a token; its last token
        may be truncated.
        """
        start = end = cursor = 0
        while cursor < len(text):
            end += max(slice_size, end - start)
            tokens = self.tokenizer([text[start:end]])
            limit = next_start = len(text)
            if end < len(text):
                is_outside = self.crf.surely_outside(
                    self.crf.emissions(tokens.features)
                )
                if not len(
                    splits := np.flatnonzero(
                        is_outside[CONTEXT_RADIUS : -CONTEXT_RADIUS - 1]
                    )
                ):
                    continue
                next_start, limit = (
                    start + tokens.starts[[splits[-1], splits[-1] + CONTEXT_RADIUS]]
                ).tolist()
            for kind, span_start, span_end in self._decoded_spans(tokens, 1)[0]:
                if cursor <= start + span_start < limit:
                    yield kind, start + span_start, start + span_end
            start, cursor = next_start, limit

    def _decoded_spans(self, tokens: Tokens, text_count: int) -> list[list[Span]]:
        tags = self.crf.decode(tokens.features, tokens.opens)
        spans = [[] for _ in range(text_count)]
        if not len(pii_idx := np.flatnonzero(tags != OUTSIDE_TAG)):
            return spans
        kind_ids = (tags[pii_idx] - 1) // 2
        is_start = (tags[pii_idx] % 2 == 1) | tokens.opens[pii_idx]
        starts, lengths = find_segments(
            is_start[1:] | (np.diff(pii_idx) > 1) | (np.diff(kind_ids) != 0)
        )
        has_begin_tag = tags[pii_idx[starts]] % 2 == 1
        starts = starts[has_begin_tag]
        lengths = lengths[has_begin_tag]
        for kind_id, first_token, length in zip(
            kind_ids[starts], pii_idx[starts], lengths
        ):
            start = int(tokens.starts[first_token])
            end = int(tokens.ends[first_token + length - 1])
            spans[tokens.texts[first_token]].append((self.kinds[kind_id], start, end))
        return spans

    def _combined(
        self, text: str, crf_spans: Sequence[Span]
    ) -> list[tuple[str, int, int, bool]]:
        spans = [(*span, False) for span in pattern_spans(text)]
        regex_mask = bytearray(len(text) if crf_spans else 0)
        for _, start, end, _ in spans if crf_spans else []:
            regex_mask[start:end] = b"\1" * (end - start)
        for kind, start, end in crf_spans:
            if 0 in regex_mask[start:end] and _VALIDATORS.get(kind, bool)(
                text[start:end]
            ):
                spans.append((kind, start, end, True))
        return sorted(spans, key=lambda span: (self.kinds.index(span[0]), span[1:]))

    def spans(self, texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
        """Return each text's regex spans, plus any valid CRF spans they don't fully cover."""
        return list(map(self._combined, texts, self.tagged_spans(texts)))


def train_pii_tagger(
    labelled: DataFrame, max_bytes: int = MAX_TRAINING_BYTES
) -> PiiTagger:
    """Train a tagger on a small table of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Each token is labelled with the kind of a span it overlaps. Null texts and spans with a null
    field are ignored, and a null span list is treated as empty. Raises ``ValueError`` if the total
    text size exceeds ``max_bytes``. With no training rows, the tagger returns only regex matches.
    """
    examples = labelled.select("text", "spans").filter(col("text") != "")
    if (examples.agg(F.sum(octet_length("text"))).first()[0] or 0) > max_bytes:
        raise ValueError(f"The labelled table has more than {max_bytes} bytes of text")
    rows = sorted(examples.toArrow().to_pylist(), key=repr)
    annotations = [
        (row_idx, span["kind"], span["start"], span["end"])
        for row_idx, row in enumerate(rows)
        for span in filter(None, row["spans"] or [])
    ]
    annotations = [span for span in annotations if None not in span]
    kinds = (
        *PATTERN_KINDS,
        *sorted({span[1] for span in annotations} - {*PATTERN_KINDS}),
    )

    tokenizer = Tokenizer()
    tokens = tokenizer([row["text"] for row in rows])
    token_offsets = np.searchsorted(tokens.texts, np.arange(len(rows) + 1))
    tags = np.full(len(tokens.texts), OUTSIDE_TAG)
    for row_idx, kind, start, end in annotations:
        token_idx = np.arange(token_offsets[row_idx], token_offsets[row_idx + 1])
        token_idx = token_idx[
            (tokens.starts[token_idx] < end) & (tokens.ends[token_idx] > start)
        ]
        tags[token_idx] = 2 * kinds.index(kind) + 2
        tags[token_idx[:1]] -= 1
    crf = Crf.fit(tokens.features, tokens.opens, tags, 2 * len(kinds) + 1)
    return PiiTagger(kinds, tokenizer, crf)


def find_pii(documents: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add a ``pii_spans`` array of ``kind``, ``start``, ``end`` and ``learned`` (found by the CRF).

    Offsets are in code points of the full ``text``, end exclusive. Spans are sorted by kind and
    start, and spans of different kinds may overlap. Null or empty text has no spans. No shuffle is
    required.
    """
    spans = apply_text_udf(lambda texts: tagger.spans(decode_utf8(texts)), _SPANS_TYPE)
    return documents.withColumn("pii_spans", spans)


def _redact_spans(text: str, spans: Sequence[tuple]) -> str | None:
    if not spans:
        return None
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_pii(documents: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each :func:`find_pii` span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the earliest span, with ties going to the
    longest. Null text and text without spans are left unchanged.
    """

    def redact(chunk: list[bytes]) -> list[str | None]:
        texts = decode_utf8(chunk)
        return list(map(_redact_spans, texts, tagger.spans(texts)))

    return documents.withColumn(
        "text", coalesce(apply_text_udf(redact, pa.string()), "text")
    )
