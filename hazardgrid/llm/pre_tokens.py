"""Tokenization as two separate stages: pre-tokenization and subword encoding of each pre-token.

The tokenizer file is read on the driver and serialized to the executors with the tasks.
"""

import json
import re
import unicodedata
from collections.abc import Callable
from functools import cache, partial
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex, Tokenizer, pre_tokenizers

from hazardgrid.llm import pieces
from hazardgrid.llm.batches import to_code_points, to_object_array

# Default pre-tokenization regex for byte-level tokenizers that do not define their own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_SUPPORTED_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Like combining marks, capital sigma and conjoining Hangul have context-dependent normalization.
_CONTEXT_SENSITIVE_CHARS = re.compile("[Σ\u1100-\u11ff]")


class Splitter(Protocol):
    """The tokenizer interface used to count tokens within a task."""

    def pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        """Return the pre-tokens of each text."""

    def piece_count(self, pre_token: str) -> int:
        """Return the number of tokens that a pre-token encodes to."""


def load_splitter_factory(path: str) -> Callable[[], Splitter]:
    """Load a tokenizer file and return a per-task ``Splitter`` factory. Raise if unsupported."""
    if path.endswith(".model"):
        return partial(_PieceSplitter, pieces.load_model(path))
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    match _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            pattern = _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            pass
        case _:
            raise ValueError(
                f"{path} is not a byte-level tokenizer that cuts by one pattern"
            )
    normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
    added_tokens = config["added_tokens"]
    if any(step not in _SUPPORTED_NORMALIZERS for step in normalizers):
        raise ValueError(f"{path} has a normaliser that is not supported")
    if any(
        token[option] for token in added_tokens for option in _UNSUPPORTED_TOKEN_OPTIONS
    ):
        raise ValueError(f"{path} has added tokens that are not matched literally")
    return partial(_ByteLevelSplitter, tokenizer_json, pattern)


def _get_pipeline_steps(config: dict | None, steps_key: str) -> list[dict]:
    return config.get(steps_key, [config]) if config else []


class _ByteLevelSplitter:
    """A splitter that matches the output of the ``tokenizers`` library.

    The library tracks offsets during pre-tokenization, which makes it about 20x slower than the
    regex alone. A text takes the regex fast path if both implementations agree on each of its
    characters, and falls back to the library otherwise.
    """

    def __init__(self, tokenizer_json: str, pattern: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._fold_case = str.lower if self._normalize("A") == "a" else str
        self._pattern = regex.compile(pattern)
        self._cutter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self._is_plain = cache(self._both_ways_agree)

        self._added = {
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )

    def pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        distinct_chars = map(chr, np.flatnonzero(np.bincount(to_code_points(texts)[0])))
        fallback_chars = {char for char in distinct_chars if not self._is_plain(char)}

        def pre_tokenize(text: str) -> list[str]:
            use_fast_path = not fallback_chars or fallback_chars.isdisjoint(text)
            split = self._cut_by_pattern if use_fast_path else self._cut_by_library
            tokens = []
            for part in self._around_added.split(text):
                tokens += [part] if part in self._added else split(part)
            return tokens

        return pa.array(
            list(map(pre_tokenize, to_object_array(texts))), pa.list_(pa.string())
        )

    def piece_count(self, pre_token: str) -> int:
        return 1 if pre_token in self._added else len(self._bare.encode(pre_token))

    def _cut_by_pattern(self, text: str) -> list[str]:
        return self._pattern.findall(self._fold_case(text), concurrent=False)

    def _cut_by_library(self, text: str) -> list[str]:
        return [
            part for part, _ in self._cutter.pre_tokenize_str(self._normalize(text))
        ]

    def _both_ways_agree(self, char: str) -> bool:
        is_mark_or_unassigned = unicodedata.category(char) in ("Mn", "Mc", "Me", "Cn")
        if is_mark_or_unassigned or _CONTEXT_SENSITIVE_CHARS.match(char):
            return False
        probe = "a{0}a 1{0}1 !{0}! {0}{0}{0} '{0}".format(char)
        return self._cut_by_pattern(probe) == self._cut_by_library(probe)


class _PieceSplitter:
    """A splitter that matches the output of the ``sentencepiece`` library."""

    def __init__(self, model: pieces.PieceModel):
        self._encoder = pieces.Encoder(model)

    def pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        return self._encoder.fragments(texts)

    def piece_count(self, pre_token: str) -> int:
        return len(self._encoder.fragment_ids(pre_token))
