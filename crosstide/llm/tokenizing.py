"""Encoding batches of texts with a ``tokenizers`` vocabulary, inside a task."""

from __future__ import annotations

import json
import re
import string
import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from crosstide.llm.batches import flatten_to_bytes, split_at_offsets

_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_REMEMBERED = 600_000
_NEVER_FORGOTTEN = 400_000
# A longer piece, such as a paragraph in a script without spaces, is unlikely to recur.
_MAX_CACHED_PIECE_BYTES = 48
# Latin, Greek and Cyrillic ranges that are letters in every version of Unicode.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΣ-ώЀ-џ]+")
# Byte-level vocabularies spell the bytes that Latin-1 can't show with the characters from 256 on.
_NON_PRINTABLE_BYTES = [
    code for code in range(256) if code == ord(" ") or not chr(code).isprintable()
]
_BYTE_TO_CODEPOINT = [
    256 + _NON_PRINTABLE_BYTES.index(code) if code in _NON_PRINTABLE_BYTES else code
    for code in range(256)
]
# The first bytes of all white space beyond ASCII.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def _make_byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_ALPHANUMERIC = _make_byte_mask((string.ascii_letters + string.digits).encode())
_IS_WORD_TERMINATOR = _make_byte_mask((string.punctuation + string.whitespace).encode())
_IS_NON_SPACE_START = _make_byte_mask(
    bytes(
        code for code in range(ord("!"), 256) if code not in _UNICODE_SPACE_LEAD_BYTES
    )
)


class CachingEncoder:
    """Gives the ids that the tokenizer gives without adding special tokens, but never truncates or pads.

    A byte-level BPE tokenizer merges only within the pieces that its pattern splits off. Texts for one are therefore
    cut at places where that pattern always splits, and each distinct piece is encoded once and kept in ``memory``,
    which is several times faster. Other tokenizers, and texts that spell out an added token, are encoded whole.
    """

    def __init__(self, definition: str, memory: dict[bytes, bytes]) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = memory
        settings = json.loads(definition)
        self._added = [token["content"] for token in settings["added_tokens"]]
        self._splits_by_bytes = _is_plain_byte_level(settings)
        self._model = self._tokenizer.model
        self.max_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each of the texts, none of which may be null."""
        if not self._splits_by_bytes:
            return [self._whole(text.as_py()) for text in texts]
        data, bounds = flatten_to_bytes(texts)
        cuts = _find_safe_split_points(data, bounds)
        pieces = split_at_offsets(data, cuts).dictionary_encode()
        encoded = self._recall(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        packed, piece_bounds = flatten_to_bytes(encoded.take(pieces.indices))
        ids = np.split(
            packed.view(_TOKEN_ID_DTYPE),
            piece_bounds[np.searchsorted(cuts, bounds[1:-1])]
            // _TOKEN_ID_DTYPE.itemsize,
        )
        for token in self._added:
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                ids[row] = self._whole(texts[row].as_py())
        return ids

    def _whole(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, _TOKEN_ID_DTYPE
        )

    def _recall(self, pieces: Sequence[bytes]) -> pa.Array:
        """The packed ids of distinct pieces. Those not seen before are encoded now."""
        if len(self._memory) > _MAX_REMEMBERED:
            # Frequent pieces turn up early, so it is the latest that are forgotten.
            while len(self._memory) > _NEVER_FORGOTTEN:
                self._memory.popitem()
        return pa.array(
            [self._memory.get(piece) or self._learn(piece) for piece in pieces],
            pa.large_binary(),
        )

    def _learn(self, piece: bytes) -> bytes:
        """Encode a piece. A plain word needs no further splitting, so it goes straight to the merges."""
        if _PLAIN_WORD_PATTERN.fullmatch(text := piece.decode()):
            ids = [
                token.id
                for token in self._model.tokenize(
                    piece.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
                )
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= _MAX_CACHED_PIECE_BYTES:
            self._memory[piece] = packed
        return packed


def _is_plain_byte_level(settings: dict) -> bool:
    """Whether the tokenizer splits untouched text by the byte-level pattern, and encodes equal pieces alike."""
    splitter = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not model.get("dropout")
    )


def _find_safe_split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places where the byte-level pattern splits whatever surrounds them: before a word's space, and after a word."""
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = _IS_ALPHANUMERIC[data[:-1]] & _IS_WORD_TERMINATOR[data[1:]]
    is_cut[:-2] |= (data[:-1] == ord(" ")) & _IS_NON_SPACE_START[data[1:]]
    is_cut[bounds] = True
    return np.flatnonzero(is_cut)
