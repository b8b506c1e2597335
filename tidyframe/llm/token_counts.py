"""Number of tokens of whole texts, without keeping their ids.

Spark hands texts to the tasks as Arrow batches; each task regroups them into batches of
about equal bytes, so that one batch of long texts takes no more memory than one of short
texts.  A text longer than a batch is cut.  Cuts stand only before a single space between
two other characters: no token of the public vocabularies reaches across such a place, so
the counts of the pieces add up to the count of the text.  The same cuts part a text into
words, and each different word is encoded once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from tidyframe.llm.words import bound_batches, text_bytes

BATCH_BYTES = 4 << 20
# Different words whose lengths a task remembers at most before it starts anew.
REMEMBERED_WORDS = 1_000_000
_WORDS_AT_ONCE = 4096
# First bytes of the characters beyond ASCII that may be white space.
_WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_PRINTED = (np.arange(256) > 32) & (np.arange(256) != 127)
_COUNTERS: dict[str, TokenCounter] = {}


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Places in the UTF-8 bytes ``data`` where a text may be cut without changing its tokens.

    Each is a space after and before a character that is surely no white space.
    """
    at = np.flatnonzero(data == 32)
    at = at[(at > 0) & (at < len(data) - 1)]
    after = data[at + 1]
    good = _PRINTED[after] & ~_WIDE_SPACE[after] & _PRINTED[data[at - 1]]
    for back in (2, 3):  # the character before may take two or three bytes
        wide = (data[at - 1] >= 128) & (at >= back)
        good &= ~(wide & _WIDE_SPACE[data[np.maximum(at - back, 0)]])
    return at[good]


class TokenCounter:
    """Counts tokens with the vocabulary file at ``path``, as its library does by default."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; NULL counts as empty."""
        offsets, data = text_bytes(texts)
        found = np.zeros(len(texts), np.int64)
        cuts = np.concatenate([offsets[:-1][np.diff(offsets) > 0], safe_cuts(data)])
        # A cut at the border of two texts is the border itself.
        cuts = np.unique(cuts)
        at = 0
        while at < len(cuts):
            end = max(int(np.searchsorted(cuts, cuts[at] + BATCH_BYTES, side="right")) - 1, at + 1)
            stop = cuts[end] if end < len(cuts) else len(data)
            places = np.append(cuts[at:end], stop)
            row = np.searchsorted(offsets, places[:-1], side="right") - 1
            found += np.bincount(row, self._lengths(data, places), len(texts)).astype(np.int64)
            at = end
        return found

    def _lengths(self, data: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Number of tokens of each piece between two ``places``."""
        low, high = int(places[0]), int(places[-1])
        bounds = pa.py_buffer(np.ascontiguousarray(places - low))
        pieces = pa.LargeStringArray.from_buffers(len(places) - 1, bounds, pa.py_buffer(data[low:high]))
        coded = pieces.dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        new = [w for w in words if w not in self._known]
        for k in range(0, len(new), _WORDS_AT_ONCE):
            some = new[k : k + _WORDS_AT_ONCE]
            self._known.update(zip(some, map(len, self._tokenizer.encode_batch_fast(some, add_special_tokens=False))))
        lengths = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        return lengths[coded.indices.to_numpy()]


def token_counter(path: str) -> TokenCounter:
    """The counter of a vocabulary file, loaded once per Python process."""
    if path not in _COUNTERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _COUNTERS[path] = TokenCounter(path)
    return _COUNTERS[path]


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with the sizes of each whole ``text`` in its place: ``n_bytes`` (UTF-8) and ``n_tokens``.

    A NULL or empty text has no bytes and no tokens.  Strings of special tokens within a text
    count as the tokenizer reads them by default; none are added.  All rows and all other
    columns stay, repeated rows included; columns named ``n_bytes`` or ``n_tokens`` are
    replaced.  An empty table gives an empty table.
    """
    bound_batches(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("text", "n_bytes", "n_tokens")]
    docs = docs.select(*kept, docs["text"].cast("string").alias("text"))
    sizes = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())]
    schema = StructType([*docs.schema.fields[:-1], *sizes])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary)
        for batch in batches:
            texts = batch.column(len(kept))
            n_bytes = pa.array(np.diff(text_bytes(texts)[0]))
            columns = [*batch.columns[:-1], n_bytes, pa.array(counter.count(texts))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(counted, schema)
