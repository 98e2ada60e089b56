"""Encode texts with a tokenizer file, reusing the ids of words seen before."""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Letters that no tokenizer's splitting rule separates from each other.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"

# Cuts a text only where byte-level and word-level BPE split it as well: after
# a whole word, after commas and dots, and before a space or line break that
# follows anything but white space. What fits no simple case stays together.
_PIECES = re.compile(
    rf" ?[{_LETTERS}]++(?![^ \n,.])|[,.]++(?![^ \n])|\n(?=[{_LETTERS}])|.*?\S(?![^ \n])|.+",
    re.DOTALL,
)

# Words remembered per worker; about 200 bytes each.
MAX_REMEMBERED_WORDS = 1_000_000


class TextEncoder(dict):
    """Maps texts to token ids. The dictionary holds ids by piece of text."""

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self._tokenizer.encode(piece, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(self) < MAX_REMEMBERED_WORDS and len(piece) < 64:
            self[piece] = ids
        return ids

    def encode(self, text: str | None, end_id: int) -> bytes:
        """Ids of the whole text and then ``end_id``, as little-endian unsigned
        32-bit integers; a null text counts as empty."""
        pieces = _PIECES.findall(text) if text else []
        return b"".join(map(self.__getitem__, pieces)) + end_id.to_bytes(4, "little")

    def encode_all(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end, each as from ``encode``, and the number of ids of each text.

        Each different word is looked up once, and new ones are encoded together.
        """
        texts = texts.fill_null("").cast(pa.large_string())
        _, starts, letters = texts.buffers()
        starts = np.frombuffer(starts, "<i8")[texts.offset : texts.offset + len(texts) + 1]
        letters = np.frombuffer(letters or b"", np.uint8)[starts[0] : starts[-1]]
        starts = starts - starts[0]
        # Words begin with a space or line break that follows visible ASCII, where ``_PIECES`` cuts too.
        before, after = letters[:-1], letters[1:]
        cut = np.zeros(len(letters) + 1, bool)
        cut[1:-1] = ((after == ord(" ")) | (after == ord("\n"))) & (before > ord(" ")) & (before < 127)
        cut[starts] = True
        # A comma or dot between a letter and the next word stands alone.
        is_letter = (before | 32) - np.uint8(ord("a")) < 26
        cut[1:-1] |= ((after == ord(",")) | (after == ord("."))) & is_letter & cut[2:]
        cuts = np.flatnonzero(cut)
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(letters)).dictionary_encode()
        different = self._encode_words(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        _, ends, ids = pa.array(different, pa.large_binary()).take(words.indices).buffers()
        ends = np.frombuffer(ends, "<i8")[np.searchsorted(cuts, starts)] // 4
        ids = np.frombuffer(ids or b"", "<i4")[: ends[-1]]
        return np.insert(ids, ends[1:], end_id), np.diff(ends) + 1

    def _encode_words(self, words: list[str]) -> list[bytes]:
        found = list(map(self.get, words))
        unknown = [i for i, ids in enumerate(found) if ids is None]
        # One flat list: many small ones would set off garbage collections, which walk all remembered words.
        pieces, ends = [], []
        for i in unknown:
            pieces += _PIECES.findall(words[i])
            ends.append(len(pieces))
        new = [piece for piece in set(pieces) if piece not in self]
        room = MAX_REMEMBERED_WORDS - len(self)
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            encoded = self._tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoded.ids, dtype="<u4").tobytes()
            cuts = (4 * np.searchsorted(encoded.word_ids, np.arange(len(part) + 1))).tolist()
            self.update(zip(part, map(ids.__getitem__, map(slice, cuts, cuts[1:]))))
        parts = list(map(self.__getitem__, pieces))
        for i, start, end in zip(unknown, [0, *ends], ends):
            found[i] = b"".join(parts[start:end])
        for i, piece in enumerate(new):
            if i >= room or len(piece) >= 64:
                del self[piece]
        return found


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for one tokenizer file."""
    return TextEncoder(path)
