"""SentencePiece encoding and decoding for BPE models, using a backtracking encoder.

BPE starts from single characters and repeatedly merges the adjacent pair that forms the
highest-scoring piece. A sequence of pieces is the BPE encoding if and only if every adjacent pair
is compatible, meaning that re-encoding its characters yields the same two pieces. The encoder can
therefore avoid running merges over the full text: it greedily takes the longest piece compatible
with the previous one and backtracks when there is none.

The model file is loaded on the driver, and the model is serialized to executors with the tasks.
"""

import re
from array import array
from dataclasses import dataclass
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardgrid.llm.batches import (
    cut,
    from_raw_bytes,
    map_slices,
    map_texts,
    to_raw_bytes,
    to_object_array,
)

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"

# Per-task cache limits: bytes of distinct fragments, and number of pair compatibility results.
_MAX_CACHE_BYTES = 4 << 20
_MAX_CACHED_PAIRS = 1 << 17

# Detects unsupported models: other normalisation, trimming or segmentation changes its encoding.
_PROBE_TEXT = "  Unmistakably  ﬁne Ｗords,\te\u0301 1234\n\U0010fffd "


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary. ``ids`` and ``scores`` hold the regular pieces, with literal spaces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    prefix: str


def load_model(path: str) -> PieceModel:
    """Load a ``.model`` file. It must be a BPE model with byte fallback and no normalisation."""
    sp = sentencepiece.SentencePieceProcessor(model_file=path)
    ids, byte_ids, surfaces = {}, [], []
    for token_id in range(sp.get_piece_size()):
        piece = sp.id_to_piece(token_id).replace(_SPACE_MARK, " ")
        if sp.is_byte(token_id):
            byte_ids.append(token_id)
            surfaces.append(bytes.fromhex(piece[3:5]))
        elif sp.is_control(token_id) or sp.is_unknown(token_id):
            surfaces.append(sp.decode([token_id]).encode())
        else:
            ids[piece] = token_id
            surfaces.append(piece.encode())
    scores = {piece: sp.get_score(token_id) for piece, token_id in ids.items()}
    prefix = " " if sp.normalize("a").startswith(_SPACE_MARK) else ""
    model = PieceModel(ids, scores, byte_ids, surfaces, prefix)
    if not byte_ids or Encoder(model)(pa.array([_PROBE_TEXT]))[0].as_py() != sp.encode(
        _PROBE_TEXT
    ):
        raise ValueError(
            f"{path} is not a BPE model with byte fallback and no normalisation"
        )
    return model


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode text of any length as token ids, without BOS/EOS. Null or empty text yields ``[]``."""
    return map_texts(lambda: Encoder(model), text, "array<int>")


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids into text.

    A null array is treated as empty, and null and control ids are skipped. Each invalid UTF-8 byte
    is replaced with U+FFFD. An id outside the vocabulary raises an error.
    """
    non_null_ids = F.coalesce(F.array_compact(ids), F.array()).cast("array<int>")
    return map_slices(lambda: Decoder(model), non_null_ids, "string")


def round_trip(text: Column | str, model: PieceModel) -> Column:
    """Encode and decode in one pass, returning the token ``ids`` and the ``decoded`` text."""

    def make_round_trip_fn():
        encoder, decoder = Encoder(model), Decoder(model)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

        return encode_and_decode

    return map_texts(make_round_trip_fn, text, "ids array<int>, decoded string")


class Encoder:
    """Encodes slices of texts within one task."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._matcher = ahocorasick.Automaton()
        self._next_shorter = {}
        merged_pieces = [piece for piece in model.ids if len(piece) > 1]
        for piece in merged_pieces:
            self._matcher.add_word(piece, piece)
            prefix = piece[:-1]
            while len(prefix) > 1 and prefix not in model.ids:
                prefix = prefix[:-1]
            self._next_shorter[piece] = prefix
        self._matcher.make_automaton()

        # UTF-8 never uses the byte 0xFF, and uses 0x80 to 0xBF only as continuation bytes.
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in merged_pieces), np.uint8
        )
        self._never_joined = np.ones((256, 256), bool)
        self._never_joined[piece_bytes[:-1], piece_bytes[1:]] = False
        self._never_joined[:, 0x80:0xC0] = False

        self._are_compatible = lru_cache(_MAX_CACHED_PAIRS)(self._merge_to_themselves)
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        fragments = self.fragments(texts)
        n_cached = len(self._known)
        encoded = pa.concat_arrays(
            [self._known, fragments.flatten()]
        ).dictionary_encode()
        new_ids = map(self._packed_ids, to_object_array(encoded.dictionary[n_cached:]))
        packed = pa.concat_arrays([self._known_ids, pa.array(new_ids, pa.binary())])
        # When the cache is full, evict the newer half, as frequent fragments tend to appear early.
        n_retained = (
            len(packed)
            if encoded.dictionary.nbytes <= _MAX_CACHE_BYTES
            else n_cached // 2
        )
        self._known, self._known_ids = (
            encoded.dictionary[:n_retained],
            packed[:n_retained],
        )

        ids, offsets = to_raw_bytes(packed.take(encoded.indices[n_cached:]))
        return pa.ListArray.from_arrays(
            offsets[fragments.offsets] // 4, ids.view(np.int32)
        )

    def fragments(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize texts at boundaries that no piece can span, typically between words."""
        unescaped = pc.replace_substring(texts, _SPACE_MARK, " ")
        prefixes = pc.if_else(pc.equal(texts, ""), "", self._model.prefix)
        prefixed = pc.binary_join_element_wise(prefixes, unescaped, "")
        return cut(prefixed, lambda data: self._never_joined[data[:-1], data[1:]])

    def fragment_ids(self, fragment: str) -> list[int]:
        """Encode one fragment, using byte fallback for out-of-vocabulary characters."""
        model, ids = self._model, []
        for piece in self._backtrack(fragment):
            if piece in model.ids:
                ids.append(model.ids[piece])
            else:
                ids.extend(model.byte_ids[byte] for byte in piece.encode())
        return ids

    def _packed_ids(self, fragment: str) -> bytes:
        return array("i", self.fragment_ids(fragment)).tobytes()

    def _backtrack(self, fragment: str) -> list[str]:
        """Return the fragment's unique segmentation in which all adjacent pieces are compatible.

        At most one such sequence reaches any position, so failed positions are marked and never
        revisited. This keeps the running time linear in the fragment length.
        """
        longest = list(fragment)
        for match_end, match in self._matcher.iter(fragment):
            longest[match_end + 1 - len(match)] = match
        failed = bytearray(len(fragment) // 8 + 1)
        pieces, position, piece = [""], 0, longest[0]
        while True:
            end = position + len(piece)
            if not failed[end >> 3] & 1 << (end & 7) and self._are_compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                if end == len(fragment):
                    return pieces[1:]
                position, piece = end, longest[end]
            elif len(piece) > 1:
                piece = self._next_shorter[piece]
            else:
                failed[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)

    def _merge_to_themselves(self, left: str, right: str) -> bool:
        """Check whether BPE encodes ``left + right`` as the same pieces. ``left`` may be empty."""
        get_score = self._model.scores.get
        parts = list(left + right)
        scores = [
            get_score(first + second, -inf) for first, second in zip(parts, parts[1:])
        ]
        while scores and (best_score := max(scores)) > -inf:
            i = scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del scores[i]
            if i > 0:
                scores[i - 1] = get_score(parts[i - 1] + parts[i], -inf)
            if i < len(scores):
                scores[i] = get_score(parts[i] + parts[i + 1], -inf)
        return parts == ([left, right] if left else [right])


class Decoder:
    """Decodes slices of token id lists within one task."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._holds_prefix = np.zeros(len(model.surfaces), bool)
        if model.prefix:
            prefixed_ids = [
                token_id
                for piece, token_id in model.ids.items()
                if piece[0] == model.prefix
            ]
            self._holds_prefix[prefixed_ids] = True

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        list_offsets = id_lists.offsets.to_numpy()
        data, token_offsets = to_raw_bytes(self._surfaces.take(ids))
        offsets = token_offsets[list_offsets - list_offsets[0]]
        texts = from_raw_bytes(data, offsets, pa.binary())

        # Strip the encoder's leading space, which is part of the first non-empty piece.
        is_prefixed = np.diff(offsets) > 0
        first_token_indices = (
            token_offsets.searchsorted(offsets[:-1][is_prefixed], "right") - 1
        )
        is_prefixed[is_prefixed] = self._holds_prefix[
            ids.to_numpy()[first_token_indices]
        ]
        texts = pc.if_else(
            is_prefixed, pc.binary_replace_slice(texts, 0, 1, b""), texts
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [re.sub("[\udc80-\udcff]", "\ufffd", text) for text in escaped]
            )
