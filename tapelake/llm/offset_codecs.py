"""Tokenizer wrappers that encode text to token ids with code point offsets, and decode ids back to text."""

import json
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import AddedToken, Tokenizer

from tapelake.llm.arrays import lengths_to_bounds, segment_sums

# The regex a byte-level pre-tokenizer uses to split text into words.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that a byte-level vocabulary maps to their own code point. The rest map to U+0100 onwards, in order.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_LONG_RUN = 4096
_HAS_LONG_RUN = re.compile(rf"(?<![^ ])[^ ]{{{_LONG_RUN}}}|(?<!\s)\s{{{_LONG_RUN}}}")


class Codec:
    """Wraps any tokenizer, encoding each of the ``markers`` as one token and other special tokens as plain text.

    Workers rebuild the tokenizer from its JSON definition, because not all of its settings survive pickling.
    """

    def __init__(self, definition: str, markers: Sequence[str]):
        self._definition = definition
        self._markers = markers
        self._marker_ids = (
            self._build().encode("".join(markers), add_special_tokens=False).ids
        )
        if len(self._marker_ids) != len(markers):
            raise ValueError(
                f"The tokenizer doesn't encode each of {', '.join(markers)} as one token"
            )

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids for the full text, and one row of (start, end) code point offsets per token."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, np.int32), np.array(
            encoding.offsets, np.int64
        ).reshape(-1, 2)

    def decode(self, ids: list[int]) -> str:
        return self._tokenizer.decode(ids, skip_special_tokens=False)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._build()

    def _build(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the post-processor, which may trim whitespace from the offsets.
        tokenizer.post_processor = None
        tokenizer.encode_special_tokens = True
        tokenizer.add_tokens(
            [AddedToken(marker, normalized=False) for marker in self._markers]
        )
        return tokenizer


class ByteCodec(Codec):
    """Fast path for plain byte-level BPE. Tokens cover the text contiguously, so offsets are cumulative sums of token
    lengths and the encoder doesn't need to track alignments.

    The fast encoder is quadratic in word length, so texts with a very long word fall back to ``Codec``.
    """

    def __init__(
        self, definition: str, markers: Sequence[str], ranks: dict[bytes, int]
    ):
        super().__init__(definition, markers)
        self._ranks = ranks

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        if len(text) >= _LONG_RUN and _HAS_LONG_RUN.search(text):
            return super().encode(text)
        ids = np.array(self._encoding.encode(text, allowed_special="all"), np.int32)
        start_counts, span_lengths = self._lengths.take(ids, axis=1)
        end_offsets = start_counts.cumsum()
        return ids, np.array([end_offsets - span_lengths, end_offsets]).T

    def decode(self, ids: list[int]) -> str:
        return self._encoding.decode(ids)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        markers = dict(zip(self._markers, self._marker_ids, strict=True))
        return tiktoken.Encoding(
            "bytes",
            pat_str=_WORD_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=markers,
        )

    @cached_property
    def _lengths(self) -> np.ndarray:
        """Lookup table, by token id, of how many code points start in the token and how many it overlaps."""
        ids = [*self._ranks.values(), *self._marker_ids]
        tokens = [*self._ranks, *map(str.encode, self._markers)]
        is_lead_byte = np.frombuffer(b"".join(tokens), np.uint8) & 0xC0 != 0x80
        bounds = lengths_to_bounds([len(token) for token in tokens])
        start_counts = segment_sums(is_lead_byte, bounds)
        lengths = np.zeros((2, max(ids) + 1), np.int64)
        lengths[:, ids] = start_counts, start_counts + ~is_lead_byte[bounds[:-1]]
        return lengths


def open_codec(tokenizer_file: str, markers: Sequence[str]) -> Codec:
    """Load a tokenizer JSON file and return the fastest codec that supports it."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    ranks = _byte_ranks(json.loads(definition))
    return (
        ByteCodec(definition, markers, ranks) if ranks else Codec(definition, markers)
    )


def _byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the tokenizer is plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += (not token["special"] for token in config.get("added_tokens", ()))
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
        or any(unsupported)
    ):
        return None

    remapped_bytes = sorted(set(range(256)).difference(_VISIBLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
        chr(code): byte for code, byte in enumerate(remapped_bytes, 256)
    }
    vocab = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if char_to_byte.keys() - vocab.keys() or any(
        vocab[first] >= vocab[second] for first, second in pairwise(merged_tokens)
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }
