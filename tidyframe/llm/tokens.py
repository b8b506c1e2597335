"""Token ids of whole columns with a public tokenizer, encoding each distinct word once.

A text is cut before every space.  The tokenizers used here never join
characters across such a cut, except where a space stands between other white
space, so the ids of a text are the ids of its pieces in a row.  Texts with
such a space go through the tokenizer whole.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidyframe.llm.words import slices

_WHITE = r"[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]"
# A space with white space before it, and white space or the end after it.
_JOINED_SPACES = f"{_WHITE} (?:{_WHITE}|$)"
_SLICE_BYTES = 4 << 20
# Pieces without inner white space are encoded many at a time, each followed by a mark with an id of its own.
_PLAIN_PIECE = r"^ ?[^\x{1}\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+$"
_MARKS = ("\n", " \x01 ")
_PIECES_AT_ONCE = 256
_TEXTS_AT_ONCE = 64
_LOADED: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes columns of texts; keeps the ids of up to ``cache_words`` words between calls."""

    def __init__(self, path: str, cache_words: int = 500_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._cache_words = cache_words
        self._keys = pa.array([], pa.string())
        self._starts = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)
        marks = ((m, self._encode_whole([m])[1]) for m in _MARKS)
        self._mark, self._mark_id = next(((m, i[0]) for m, i in marks if len(i) == 1), (None, None))

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each piece, and the ids of all of them in a row."""
        plain = pc.match_substring_regex(pieces, _PLAIN_PIECE).to_numpy(zero_copy_only=False)
        if self._mark is None or not plain.any():
            return self._encode_whole(pieces.to_pylist())
        together = pieces.filter(pa.array(plain)).to_pylist()
        texts = [
            self._mark.join([*together[k : k + _PIECES_AT_ONCE], ""]) for k in range(0, len(together), _PIECES_AT_ONCE)
        ]
        _, marked = self._encode_whole(texts)
        is_mark = marked == self._mark_id
        ends = np.flatnonzero(is_mark)
        sizes = np.zeros(len(pieces), np.int64)
        sizes[plain] = np.diff(ends, prepend=-1) - 1
        sizes[~plain], rest = self._encode_whole(pieces.filter(pa.array(~plain)).to_pylist())
        ids = np.empty(int(sizes.sum()), np.uint32)
        from_plain = np.repeat(plain, sizes)
        ids[from_plain], ids[~from_plain] = marked[~is_mark], rest
        return sizes, ids

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.zeros(0, np.uint32)]
        # The tokenizer's own results take many times the room of the ids.
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            encoded = self._tokenizer.encode_batch_fast(texts[at : at + _TEXTS_AT_ONCE], add_special_tokens=False)
            found += [np.array(e.ids, np.uint32) for e in encoded]
        return np.fromiter(map(len, found[1:]), np.int64, len(texts)), np.concatenate(found)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets of each text in them; NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        parts = [self._encode_slice(texts.slice(a, b - a)) for a, b in slices(texts, _SLICE_BYTES)]
        sizes = np.concatenate([np.zeros(1, np.int64), *(p[0] for p in parts)])
        return np.cumsum(sizes), np.concatenate([np.zeros(0, np.uint32), *(p[1] for p in parts)])

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        whole = pc.match_substring_regex(texts, _JOINED_SPACES).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._encode_by_word(texts)
        sizes, ids = self._encode_by_word(pc.if_else(pa.array(whole), "", texts))
        rows = np.flatnonzero(whole)
        own_sizes, own = self._encode_whole(texts.take(pa.array(rows)).to_pylist())
        order = np.concatenate([np.repeat(np.arange(len(texts)), sizes), np.repeat(rows, own_sizes)])
        sizes[rows] = own_sizes
        return sizes, np.concatenate([ids, own])[np.argsort(order, kind="stable")]

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.split_pattern(texts, " ")
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        pieces = split.flatten()
        coded = pieces.dictionary_encode()
        first = pieces.take(pa.array(bounds[:-1])).dictionary_encode()
        codes = coded.indices.to_numpy().copy()
        codes[bounds[:-1]] = first.indices.to_numpy() + len(coded.dictionary)
        spaced = pc.binary_join_element_wise(pa.scalar(""), coded.dictionary, " ")
        starts, sizes, ids = self._look_up(pa.concat_arrays([spaced, first.dictionary]))
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        at = np.repeat(starts[codes] - ends + lengths, lengths) + np.arange(total)
        before = np.concatenate([[0], ends])[bounds]
        return np.diff(before), ids[at]

    def _look_up(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, number and pool of the ids of each distinct piece."""
        found = pc.index_in(keys, value_set=self._keys)
        new = found.is_null().to_numpy(zero_copy_only=False)
        place = pc.fill_null(found, 0).to_numpy().astype(np.int64)
        missing = keys.filter(pa.array(new))
        new_sizes, new_ids = self._encode_pieces(missing)
        place[new] = len(self._keys) + np.arange(len(missing))
        ends = np.concatenate([self._starts, self._starts[-1] + np.cumsum(new_sizes)])
        ids = np.concatenate([self._ids, new_ids])
        room = min(self._cache_words - len(self._keys), len(missing))
        if room > 0:
            self._keys = pa.concat_arrays([self._keys, missing.slice(0, room)])
            self._starts = ends[: len(self._keys) + 1].copy()
            self._ids = ids[: self._starts[-1]].copy()
        return ends[place], ends[place + 1] - ends[place], ids


def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, loaded once per Python process."""
    if path not in _LOADED:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _LOADED[path] = WordEncoder(path)
    return _LOADED[path]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of vocabulary file ``name`` in ``folder``, which defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def append_end(offsets: np.ndarray, ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Add ``end_id`` after the ids of every text."""
    return offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], end_id)
