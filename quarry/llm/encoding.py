"""Byte-level BPE encoding of whole texts that encodes each distinct word once.

Byte-level BPE splits a text before merging, and always splits in front of a space that
follows a visible character. A text can therefore be cut there, each distinct piece encoded
by the tokenizers library, and the ids put together again: the result equals encoding the
text in one go, for a fraction of the time.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from quarry.llm.textbytes import SPACES, TextBatch, fingerprints

#: First bytes of the UTF-8 forms of white space beyond ASCII (U+0085 and U+00A0; U+1680,
#: U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000).
_WIDE_SPACE_2 = (0xC2,)
_WIDE_SPACE_3 = ((0xE1, 0x9A), (0xE2, 0x80), (0xE2, 0x81), (0xE3, 0x80))
#: ASCII characters that some libraries count as white space and others don't.
_CONTROL = np.arange(256) < 0x20


def default_vocabulary() -> str:
    """Vocabulary file of the byte-level BPE tokenizer in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _cuts(data: np.ndarray) -> np.ndarray:
    """Positions of spaces that surely follow a visible character."""
    at = np.flatnonzero(data == 0x20)
    at = at[at >= 3]
    before = data[at - 1]
    safe = ~(SPACES | _CONTROL)[before]
    wide = np.flatnonzero(before >= 0x80)
    one, two = data[at[wide] - 2], data[at[wide] - 3]
    unsure = np.isin(one, _WIDE_SPACE_2)
    for lead, middle in _WIDE_SPACE_3:
        unsure |= (two == lead) & (one == middle)
    safe[wide[unsure]] = False
    return at[safe]


class WordCachedEncoder:
    """Encodes batches of texts; remembers the ids of about `max_words` distinct pieces."""

    def __init__(self, vocabulary: str, max_words: int = 3_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self._max_words = max_words
        self._bytes = np.array([len(t) for t in self.token_strings()], dtype=np.int64)
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, dtype=np.uint64)
        self._starts = np.zeros(0, dtype=np.int64)
        self._sizes = np.zeros(0, dtype=np.int32)
        self._ids = np.zeros(0, dtype=np.uint16 if len(self._bytes) <= 0x10000 else np.uint32)

    def token_strings(self) -> list[str]:
        """The vocabulary's token strings by id."""
        return [self._tokenizer.id_to_token(i) or "" for i in range(self._tokenizer.get_vocab_size())]

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Encode new pieces of `data`, joined where one surely ends before the next one's space.

        Every id stands for a known number of bytes, which tells the pieces' ids apart again.
        """
        ends = np.cumsum(sizes)
        begins = ends - sizes
        pieces = data[np.arange(ends[-1]) + np.repeat(starts - begins, sizes)]
        last = pieces[ends[:-1] - 1]
        alone = np.concatenate([[True], (pieces[begins[1:]] != 0x20) | (last <= 0x20) | (last >= 0x7F)])
        place = np.arange(len(keys))
        alone |= (place - np.maximum.accumulate(np.where(alone, place, 0))) % 256 == 0
        edges, raw = [*begins[alone].tolist(), len(pieces)], pieces.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(edges, edges[1:])]
        ids = np.concatenate([np.array(e.ids, dtype=self._ids.dtype) for e in
                              self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        covered = np.concatenate([[0], np.cumsum(self._bytes[ids])])
        bounds = np.searchsorted(covered, np.concatenate([[0], ends]))
        starts, at = len(self._ids) + bounds[:-1], np.searchsorted(self._keys, keys)
        self._ids = np.concatenate([self._ids, ids])
        self._keys = np.insert(self._keys, at, keys)
        self._starts = np.insert(self._starts, at, starts)
        self._sizes = np.insert(self._sizes, at, np.diff(bounds))

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of ids of each; null encodes as empty."""
        if max(len(self._keys), len(self._ids) // 8) > self._max_words:
            self._forget()
        batch = TextBatch.of(texts)
        begins, ends = batch.bounds[:-1], batch.bounds[1:] - 1
        cuts = _cuts(batch.body)
        starts = np.sort(np.concatenate([begins[ends > begins], cuts]))
        starts = starts[np.diff(starts, prepend=-1) > 0]
        if not len(starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(batch), dtype=np.int64)
        stops = np.minimum(np.concatenate([starts[1:], ends[-1:]]),
                           ends[np.searchsorted(begins, starts, side="right") - 1])
        keys, sample, rows = np.unique(fingerprints(batch.data, starts, stops - starts),
                                       return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self._keys, keys), max(len(self._keys) - 1, 0))
        unseen = np.flatnonzero(self._keys[at] != keys) if len(self._keys) else np.arange(len(keys))
        if len(unseen):
            new = sample[unseen]
            self._learn(keys[unseen], batch.data, starts[new], (stops - starts)[new])
        known = np.searchsorted(self._keys, keys)[rows]
        sizes = self._sizes[known].astype(np.int64)
        after = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.arange(after[-1]) + np.repeat(self._starts[known] - after[:-1], sizes)]
        return ids.astype(np.uint32), np.diff(after[np.searchsorted(starts, batch.bounds)])


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: str, run: str) -> WordCachedEncoder:
    """The encoder that all tasks of a run share in this process, so that each knows the words of those before it.

    Another run starts afresh, which frees the memory and keeps its cost independent of earlier ones.
    """
    return WordCachedEncoder(vocabulary)
