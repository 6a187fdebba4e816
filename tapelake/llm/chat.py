"""Chat formatting for fine-tuning: convert each conversation to text, token ids and a loss mask."""

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapelake.llm.arrays import lengths_to_bounds, run_bounds
from tapelake.llm.conversations import TURNS_PER_PART, split_into_parts, slice_batches
from tapelake.llm.frames import CachedBroadcast
from tapelake.llm.offset_codecs import open_codec

# A turn is rendered as START, role, SEPARATOR, text, END. Each marker is one token, so no token spans two fields.
START, SEPARATOR, END = MARKERS = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

_PART_COLUMNS = ["conv_id", "part", "n_parts"]
_MARKER_START = re.compile(r"<(?=\\*+\|)")
_ESCAPED_MARKER_START = re.compile(r"<\\(?=\\*+\|)")

Turn = tuple[str, str]
Span = tuple[int, int]


def format_conversations(
    turns: DataFrame,
    tokenizer_file: str,
    *,
    learned_roles: Collection[str] = ("assistant",),
    learn_end: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation as one ``text``, tokenize it once, and return its ``input_ids`` and ``loss_mask``.

    The mask is true for tokens that overlap the text of a turn whose role is in ``learned_roles``. With ``learn_end``,
    it also covers that turn's end marker. Markers missing from the vocabulary are assigned the next available ids.
    Role and text content is never tokenized as a marker or any other special token.

    Returns one row per ``conv_id``, with ``part`` 0 and ``n_parts`` 1. Conversations longer than ``turns_per_part``
    turns are split across rows that concatenate to the unsplit result. See the ``conversations`` module for how nulls,
    ties, duplicate rows and extra columns are handled. An empty text keeps its markers but has no content to train on.
    Texts are never truncated, and empty input produces empty output.
    """
    codec, learned_roles = CachedBroadcast(
        turns.sparkSession, open_codec(tokenizer_file, MARKERS)
    ), frozenset(learned_roles)

    def encode_part(part_turns: list[dict]) -> tuple[str, np.ndarray, np.ndarray]:
        text, spans = render((turn["role"], turn["text"]) for turn in part_turns)
        loss_spans = compress(
            spans, (turn["role"] in learned_roles for turn in part_turns)
        )
        ids, offsets = codec.value.encode(text)
        return (
            text,
            ids,
            overlap_mask(
                offsets,
                ((start, end + learn_end * len(END)) for start, end in loss_spans),
            ),
        )

    output_ddl = "text string, input_ids array<int>, loss_mask array<boolean>"
    return _map_parts(
        split_into_parts(turns, turns_per_part), ["turns"], encode_part, output_ddl
    )


def decode_conversations(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode formatted rows from their token ids and loss masks alone, to show what a model would see.

    Returns the ``text``, its parsed ``turns``, and ``learned``, the unescaped spans that contribute to the loss. With a
    lossless tokenizer, these match the original texts.
    """
    codec = CachedBroadcast(formatted.sparkSession, open_codec(tokenizer_file, MARKERS))

    def decode_part(
        input_ids: np.ndarray, mask: np.ndarray
    ) -> tuple[str, list[Turn], list[str]]:
        ids = input_ids.tolist()
        decode = codec.value.decode
        runs = (
            ids[start:end] for start, end in pairwise(run_bounds(mask)) if mask[start]
        )
        text = decode(ids)
        return text, parse(text), [unescape(decode(run)) for run in runs]

    output_ddl = "text string, turns array<struct<role: string, text: string>>, learned array<string>"
    return _map_parts(formatted, ["input_ids", "loss_mask"], decode_part, output_ddl)


def escape(text: str) -> str:
    """Escape marker prefixes by adding a backslash after each ``<`` followed by zero or more backslashes and ``|``."""
    return _MARKER_START.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Remove the backslashes added by ``escape``."""
    return _ESCAPED_MARKER_START.sub("<", text)


def render(turns: Iterable[Turn]) -> tuple[str, list[Span]]:
    """Apply the chat template, and return the result with the span of each turn's escaped text, in code points."""
    pieces, spans, offset = [], [], 0
    for role, text in turns:
        header = f"{START}{escape(role)}{SEPARATOR}"
        body = escape(text)
        pieces += [header, body, END]
        spans.append((offset + len(header), offset + len(header) + len(body)))
        offset = spans[-1][1] + len(END)
    return "".join(pieces), spans


def parse(text: str) -> list[Turn]:
    """Parse text produced by ``render`` back into turns."""
    fields = (turn.removesuffix(END).split(SEPARATOR) for turn in text.split(START)[1:])
    return [(unescape(role), unescape(body)) for role, body in fields]


def overlap_mask(token_offsets: np.ndarray, spans: Iterable[Span]) -> np.ndarray:
    """Return a mask of the tokens that overlap any span by at least one code point.

    Uses two binary searches per span, so ``token_offsets`` must be sorted.
    """
    (starts, ends), mask = np.ascontiguousarray(token_offsets.T), np.zeros(
        len(token_offsets), bool
    )
    for start, end in spans:
        if start < end:
            mask[ends.searchsorted(start, "right") : starts.searchsorted(end)] = True
    return mask


def _map_parts(
    parts: DataFrame,
    columns: Sequence[str],
    func: Callable[..., tuple],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each part's ``columns``, and return the part's key plus the fields in ``output_ddl``.

    Numeric lists are passed and returned as NumPy arrays: per-element conversion would cost as much as tokenizing.
    """
    schema = StructType.fromDDL(
        "".join(f"{name} long, " for name in _PART_COLUMNS) + output_ddl
    )
    output_types = to_arrow_schema(schema).types[len(_PART_COLUMNS) :]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            outputs = zip(
                *map(func, *(_unpack_column(batch[name]) for name in columns)),
                strict=True,
            )
            yield pa.record_batch(
                [
                    *batch.select(_PART_COLUMNS).columns,
                    *map(_packed, outputs, output_types),
                ],
                schema.names,
            )

    return parts.select(*_PART_COLUMNS, *columns).mapInArrow(map_batches, schema)


def _unpack_column(column: pa.Array) -> list:
    if not _is_primitive_list(column.type):
        return column.to_pylist()
    return np.split(
        column.flatten().to_numpy(zero_copy_only=False),
        np.cumsum(column.value_lengths())[:-1],
    )


def _packed(values: Sequence, kind: pa.DataType) -> pa.Array:
    if not _is_primitive_list(kind):
        return pa.array(values, kind)
    return pa.ListArray.from_arrays(
        lengths_to_bounds([len(array) for array in values]),
        np.concatenate(values),
        kind,
    )


def _is_primitive_list(kind: pa.DataType) -> bool:
    return pa.types.is_list(kind) and pa.types.is_primitive(kind.value_type)
