"""Normalise chat records with different JSON layouts into canonical turns.

A record's schema *fingerprint* is a hash of its nested field paths, such as ``messages[].role``.
Each fingerprint is matched once against the declared layouts, and the result is cached for all
records that share it. To support another layout, declare the paths of its role and text fields.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_hexdigest

from aisleflow.llm.batches import apply_text_udf

TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
# Bound the cache, since records that use ids as field names each have a unique fingerprint.
FINGERPRINT_CACHE_SIZE = 10_000


@dataclass(frozen=True)
class Turn:
    """A fixed-role turn whose text joins the values at the ``texts`` paths with blank lines."""

    role: str
    texts: tuple[str, ...]
    optional: bool = False

    def needs(self) -> list[set[str]]:
        """Return the required path sets. A record must have at least one path from each."""
        return [] if self.optional else [{self.texts[0]}]

    def read(self, record: dict) -> list[tuple[str, str]]:
        """Extract the turn from a record, omitting it if it is optional and has no text."""
        text = "\n\n".join(
            filter(None, (_extract_text(record, path) for path in self.texts))
        )
        return [(self.role, text)] if text or not self.optional else []


@dataclass(frozen=True)
class TurnList:
    """A list of turns. ``role`` and ``texts`` are paths in each turn; ``roles`` maps aliases."""

    path: str
    role: str
    texts: tuple[str, ...]
    roles: tuple[tuple[str, str], ...] = ()

    def needs(self) -> list[set[str]]:
        """Return the required path sets. A record must have at least one path from each."""
        return [
            {f"{self.path}.{path}" for path in paths}
            for paths in ([self.role], self.texts)
        ]

    def read(self, record: dict) -> list[tuple[str, str]]:
        """Extract the turns from a record, preserving their order."""
        role_aliases, turns = dict(self.roles), []
        for item in _extract_values(record, self.path):
            role = _extract_text(item, self.role)
            turns.append(
                (
                    role_aliases.get(role, role),
                    "".join(_extract_text(item, path) for path in self.texts),
                )
            )
        return turns


@dataclass(frozen=True)
class Layout:
    """A named conversation format, defined by an ordered sequence of turn mappings."""

    name: str
    parts: tuple[Turn | TurnList, ...]

    def fits(self, paths: set[str]) -> bool:
        """Return whether a record with these field paths has all of the required fields."""
        return all(
            alternatives & paths for part in self.parts for alternatives in part.needs()
        )


_SYSTEM_TURN = Turn("system", ("system", "system_prompt"), optional=True)


def _build_qa_layout(
    name: str, question_paths: tuple[str, ...], answer_path: str
) -> Layout:
    return Layout(
        name,
        (_SYSTEM_TURN, Turn("user", question_paths), Turn("assistant", (answer_path,))),
    )


_ROLE_ALIASES = (
    ("human", "user"),
    ("gpt", "assistant"),
    ("model", "assistant"),
    ("bot", "assistant"),
)

# Common layouts of public chat and instruction datasets. The first matching layout is used.
LAYOUTS = (
    Layout(
        "messages",
        (_SYSTEM_TURN, TurnList("messages[]", "role", ("content", "content[].text"))),
    ),
    Layout(
        "conversations",
        (_SYSTEM_TURN, TurnList("conversations[]", "from", ("value",), _ROLE_ALIASES)),
    ),
    Layout(
        "contents",
        (
            _SYSTEM_TURN,
            TurnList("contents[]", "role", ("parts[].text",), _ROLE_ALIASES),
        ),
    ),
    Layout(
        "dialog",
        (
            _SYSTEM_TURN,
            TurnList("dialog.turns[]", "speaker", ("utterance",), _ROLE_ALIASES),
        ),
    ),
    _build_qa_layout("instruction_output", ("instruction", "input"), "output"),
    _build_qa_layout("instruction_response", ("instruction", "context"), "response"),
    _build_qa_layout("prompt_completion", ("prompt",), "completion"),
    _build_qa_layout("prompt_response", ("prompt",), "response"),
    _build_qa_layout("preference", ("prompt",), "chosen"),
    _build_qa_layout("question_answer", ("question", "context"), "answer"),
)


def _extract_values(record: object, path: str) -> list:
    values = [record]
    for segment in path.split("."):
        name = segment.removesuffix("[]")
        values = [
            value[name] for value in values if isinstance(value, dict) and name in value
        ]
        if segment != name:
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return values


def _extract_text(record: object, path: str) -> str:
    """Concatenate the scalars at a path into a string, replacing lone surrogates with ``?``."""
    scalars = [
        value
        for value in _extract_values(record, path)
        if isinstance(value, str | int | float)
    ]
    text = "".join(
        value if isinstance(value, str) else json.dumps(value) for value in scalars
    )
    return text.encode(errors="replace").decode()


def iter_field_paths(value: object, path: str = "") -> Iterator[str]:
    """Yield the path of every scalar and null in a JSON value. ``[]`` denotes any list index."""
    if isinstance(value, dict):
        for name, field in value.items():
            yield from iter_field_paths(field, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for item in value:
            yield from iter_field_paths(item, f"{path}[]")
    else:
        yield path


def with_canonical_turns(
    records: DataFrame, record_col: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (``role``, ``text``) from a JSON column.

    Fields that a layout doesn't reference change the fingerprint but not the mapping. A null role
    or text becomes an empty string. A record that matches no layout gets a null layout and null
    turns, but keeps its fingerprint so that unsupported layouts can be counted. All three columns
    are null for a null record or invalid JSON. No shuffle is needed.
    """
    layout_cache: dict[str, Layout | None] = {}

    def parse_record(raw_json: bytes) -> tuple:
        try:
            parsed = json.loads(raw_json)
            paths = set(iter_field_paths(parsed))
        except (ValueError, RecursionError):
            return None, None, None
        fingerprint = xxh64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in layout_cache:
            if len(layout_cache) >= FINGERPRINT_CACHE_SIZE:
                layout_cache.clear()
            layout_cache[fingerprint] = next(
                (candidate for candidate in layouts if candidate.fits(paths)), None
            )
        if not (layout := layout_cache[fingerprint]):
            return fingerprint, None, None
        return (
            fingerprint,
            layout.name,
            [turn for part in layout.parts for turn in part.read(parsed)],
        )

    return_type = pa.struct(
        {"fingerprint": pa.string(), "layout": pa.string(), "turns": TURNS_TYPE}
    )
    result = apply_text_udf(
        lambda raw_records: list(map(parse_record, raw_records)),
        return_type,
        text=record_col,
    )
    return records.withColumns({name: result[name] for name in return_type.names})
