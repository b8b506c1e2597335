"""Documents that repeat a benchmark, word for word or in a paraphrase, by latent semantic retrieval.

Benchmark items are cut into pieces.  Documents are read as overlapping passages, of which
only the words that some piece holds matter.  Words weigh as much as they are rare in the
corpus.  A randomised singular value decomposition of the weighted passages, summed up over
all of them by Spark, gives one latent space of few dimensions for all pieces, in which passages
and pieces are compared by cosine.  Only the candidates found there are read word by word: one is
a leak if the piece's words stand in it in the same order (longest common subsequence) and its
informative words, and its answer if there is one, are there too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyframe.llm.blocks import pick_rows, read_block, write_blocks
from tidyframe.llm.shingles import without_marks
from tidyframe.llm.words import split_words
from tidyframe.sources.tables import write_snapshot
from tidyframe.workspace import fresh_path

# Share of a piece's words that a passage repeats in order, and of the weight of its words that it holds.
ORDERED_SHARE = 0.6
WEIGHT_SHARE = 0.5
# Share of a piece that a passage must seem to hold in the latent space; less, since that space is only close.
LATENT_SHARE = 0.4
# Dimensions of the latent space, however many pieces and words there are.
DIMENSIONS = 128
PIECE_WORDS = 64
# Shorter benchmark items stand in ordinary text by chance, so no document is held to repeat them.
LEAST_ITEM_WORDS = 8
# Benchmark items whose words the tasks look for in one reading of the documents.
_ITEMS_AT_ONCE = 20_000
# Passages whose vectors are added up at once, and pairs of a passage and a piece that are compared at once.
_PASSAGES_AT_ONCE = 1024
_PAIRS_AT_ONCE = 1 << 22


@dataclass
class Pieces:
    """Benchmark pieces as numbers of words in ``terms`` (ascending hashes)."""

    items: list[int]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    terms: np.ndarray


def cut_items(items: list[tuple[int, str | None, str | None]]) -> Pieces:
    """Cut each (id, text, answer) into even pieces of at most ``PIECE_WORDS`` words; too short items give none."""
    texts, answers = (split_words(without_marks(pa.array([row[k] for row in items], pa.string()))) for k in (1, 2))
    terms, numbers = np.unique(np.concatenate([texts.hashes, answers.hashes]), return_inverse=True)
    found = Pieces([], [], [], terms)
    for row, (item, _, _) in enumerate(items):
        words = numbers[texts.bounds[row] : texts.bounds[row + 1]]
        if len(words) < LEAST_ITEM_WORDS:
            continue
        answer = numbers[len(texts.hashes) :][answers.bounds[row] : answers.bounds[row + 1]]
        for piece in np.array_split(words, max(-(-len(words) // PIECE_WORDS), 1)):
            if len(piece):
                found.items.append(item)
                found.words.append(piece)
                found.answers.append(answer)
    return found


def _term_numbers(hashes: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """For each hash its place in ``terms``, or -1."""
    # Most words are no terms; a table of 2**20 bits sorts them out before the search.
    known = np.zeros(1 << 20, bool)
    known[(terms >> np.uint64(44)).astype(np.int64)] = True
    maybe = np.flatnonzero(known[(hashes >> np.uint64(44)).astype(np.int64)])
    place = np.minimum(np.searchsorted(terms, hashes[maybe]), len(terms) - 1)
    found = np.full(len(hashes), -1, np.int32)
    found[maybe] = np.where(terms[place] == hashes[maybe], place, -1)
    return found


def _term_weights(blocks: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each term over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, docs = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            for raw in batch.column("docs"):
                words = split_words(without_marks(read_block(raw)[1]))
                found = _term_numbers(words.hashes, terms)
                at = found >= 0
                pairs = np.unique(words.text_of[at] * len(terms) + found[at])
                total += np.bincount(pairs % len(terms), minlength=len(terms))
                docs += len(words.counts)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(some, -1)), pa.array(np.append(total[some], docs))], ["term", "docs"]
        )

    counts = blocks.mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect()
    held = dict(map(tuple, counts))
    docs = held.pop(-1, 0)
    number = np.array([held.get(k, 0) for k in range(len(terms))])
    return np.log((docs + 1) / (number + 0.5)).clip(0.01)


def _telling_values(pieces: Pieces, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """A value for each term (and 0 at the end), and the least sum of values in a passage that repeats a piece.

    A term's value is its largest share in the squared weight of a piece.  If only the
    rarest terms of each piece count, those that make up ``held`` of it, a leak still holds
    ``WEIGHT_SHARE`` less what the others could give.  The best ``held`` is the one that
    ordinary passages, judged by how many documents have each term, reach least.
    """
    squares, best, found = weights**2, -1.0, (np.zeros(0), 0.0)
    owned = [np.unique(piece) for piece in pieces.words]
    owned = [own[np.argsort(-weights[own], kind="stable")] for own in owned]
    shares = [squares[own] / squares[own].sum() for own in owned]
    for held in (0.6, 0.7, 0.8, 0.9, 1.0):
        values = np.zeros(len(weights) + 1)
        for own, share in zip(owned, shares):
            rarest = np.cumsum(share) - share < held
            np.maximum.at(values, own[rarest], share[rarest])
        needed = WEIGHT_SHARE - (1 - held) - 1e-9
        if (gain := needed / (values[:-1] @ np.exp(-weights) + 1e-9)) > best:
            best, found = gain, (values, needed)
    return found


def _passages(blocks: DataFrame, pieces: Pieces, weights: np.ndarray) -> DataFrame:
    """Passages with enough telling words to repeat a piece: block, row, doc_id and words (32-bit numbers of terms, or -1)."""
    values, needed = _telling_values(pieces, weights)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, raw in zip(batch.column("block").to_pylist(), batch.column("docs")):
                ids, texts = read_block(raw)
                words = split_words(without_marks(texts))
                terms = _term_numbers(words.hashes, pieces.terms)
                sums = np.concatenate([[0], np.cumsum(values[terms])])
                # Every run of PIECE_WORDS words lies within a passage of twice as many.
                number_of = np.maximum(-(-words.counts // PIECE_WORDS) - 1, 1)
                row = np.repeat(np.arange(len(ids)), number_of)
                turn = np.arange(len(row)) - np.repeat(np.cumsum(number_of) - number_of, number_of)
                starts = words.bounds[row] + turn * PIECE_WORDS
                ends = np.minimum(starts + 2 * PIECE_WORDS, words.bounds[row + 1])
                heavy = np.flatnonzero(sums[ends] - sums[starts] >= needed)
                packed = [terms[a:b].tobytes() for a, b in zip(starts[heavy], ends[heavy])]
                row = pa.array(row[heavy])
                found = [pa.array(np.full(len(heavy), number)), row, ids.take(row), pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(found, ["block", "row", "doc_id", "words"])

    return blocks.mapInArrow(read, "block long, row long, doc_id long, words binary")


def _word_lists(batch: pa.RecordBatch, at_once: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    raw = batch.column("words").to_pylist()
    for at in range(0, len(raw), at_once):
        yield at, [np.frombuffer(words, np.int32) for words in raw[at : at + at_once]]


def _held_terms(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of a text's position and a term that it holds, once, in ascending order."""
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    terms = np.concatenate([np.zeros(0, np.int64), *texts])
    width = int(terms.max(initial=0)) + 1
    return np.divmod(np.unique((owner * width + terms)[terms >= 0]), width)


def _sum_groups(groups: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values of ``groups``, which ascend, and the sum of the rows of each."""
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    return groups[starts], np.add.reduceat(rows, starts) if len(starts) else rows


def latent_vectors(texts: list[np.ndarray], places: np.ndarray) -> np.ndarray:
    """A vector for each text: the sum of the ``places`` of the terms that it holds."""
    owner, terms = _held_terms(texts)
    found = np.zeros((len(texts), places.shape[1]), np.float32)
    at, sums = _sum_groups(owner, places[terms])
    found[at] = sums
    return found


def _multiply(texts: list[np.ndarray], weights: np.ndarray, random: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms of ``texts`` and their rows in M'M ``random``, where M has a row of length 1 for each text."""
    owner, terms = _held_terms(texts)
    squares = np.bincount(owner, weights[terms] ** 2, len(texts))
    seen = latent_vectors(texts, weights[:, None] * random) / np.maximum(squares, 1e-9)[:, None].astype(np.float32)
    order = np.argsort(terms, kind="stable")
    return _sum_groups(terms[order], seen[owner[order]] * weights[terms[order], None])


def latent_axes(passages: DataFrame, pieces: Pieces, weights: np.ndarray, dimensions: int) -> np.ndarray:
    """Orthogonal axes (columns) over all terms that span passages and pieces best, by randomised decomposition."""
    shape = (len(weights), min(dimensions, len(weights)))

    def directions() -> np.ndarray:
        # The same in every task, so that they need not be sent.
        return np.random.default_rng(3).standard_normal(shape, np.float32)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, random = np.zeros(shape, np.float32), directions()
        for batch in batches:
            for _, texts in _word_lists(batch, _PASSAGES_AT_ONCE):
                terms, sums = _multiply(texts, weights, random)
                total[terms] += sums
        some = np.flatnonzero(total.any(axis=1))
        sums = pa.array([row.tobytes() for row in total[some]], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(some), sums], ["term", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(raw, np.float32) for raw in table["sums"].to_pylist())
        return pa.table({"term": table["term"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    columns = "term long, sums binary"
    seen, own = np.zeros(shape, np.float32), np.zeros(shape, np.float32)
    for term, sums in passages.select("words").mapInArrow(multiply, columns).groupBy("term").applyInArrow(add, columns).collect():
        seen[term] = np.frombuffer(sums, np.float32)
    terms, sums = _multiply(pieces.words, weights, directions())
    own[terms] = sums
    # Pieces weigh as much as the passages together, so that one that leaked once is not lost among frequent ones.
    product = seen / max(np.linalg.norm(seen), 1e-9) + own / np.linalg.norm(own)
    axes, widths, _ = np.linalg.svd(product, full_matrices=False)
    return axes[:, widths > 1e-6 * widths[0]]


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``a``."""
    places: dict[int, int] = {}
    for k, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        if held := row & places.get(word, 0):
            row = (row + held | row - held) & full
    return len(a) - row.bit_count()


def candidate_pairs(texts: list[np.ndarray], places: np.ndarray, latent: np.ndarray) -> np.ndarray:
    """Pairs (text, piece) close enough in the latent space; ``latent`` holds the vectors of the pieces."""
    found = latent_vectors(texts, places)
    lengths, norms = np.linalg.norm(found, axis=1)[:, None], np.linalg.norm(latent, axis=1)
    cosine = found @ latent.T / np.maximum(lengths * norms, 1e-9)
    # A passage is longer than a piece, so the least cosine falls with its length.
    return np.argwhere(cosine * lengths >= LATENT_SHARE * norms)


def _leaks(passages: DataFrame, pieces: Pieces, weights: np.ndarray, dimensions: int) -> DataFrame:
    """Passages that repeat a piece: block, row, doc_id, item_id, share."""
    weights = weights.astype(np.float32)
    places = weights[:, None] * latent_axes(passages, pieces, weights, dimensions)
    latent = latent_vectors(pieces.words, places)
    at_once = min(max(_PAIRS_AT_ONCE // len(latent), 1), _PASSAGES_AT_ONCE)

    def repeated_share(piece: int, passage: np.ndarray) -> float:
        """Share of the piece's words that the passage repeats in order, or 0 if it is no leak."""
        words, answer = pieces.words[piece], pieces.answers[piece]
        own = np.unique(words)
        held = own[np.isin(own, passage)]
        if (weights[held] ** 2).sum() < WEIGHT_SHARE * (weights[own] ** 2).sum():
            return 0.0
        share = common_subsequence(words, passage) / len(words)
        return share if share >= ORDERED_SHARE and common_subsequence(answer, passage) == len(answer) else 0.0

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, items, shares = [], [], []
            for at, texts in _word_lists(batch, at_once):
                for passage, piece in candidate_pairs(texts, places, latent).tolist():
                    if share := repeated_share(piece, texts[passage]):
                        rows.append(at + passage)
                        items.append(pieces.items[piece])
                        shares.append(share)
            place = batch.select(["block", "row", "doc_id"]).take(pa.array(rows, pa.int64()))
            found = [*place.columns, pa.array(items, pa.int64()), pa.array(shares, pa.float64())]
            yield pa.RecordBatch.from_arrays(found, ["block", "row", "doc_id", "item_id", "share"])

    return passages.mapInArrow(search, "block long, row long, doc_id long, item_id long, share double")


def leaked_rows(blocks: DataFrame, benchmark: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Documents in ``blocks`` that repeat an item of ``benchmark``: block, row, doc_id, item_id, share."""
    spark = blocks.sparkSession
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"), answer)
    turns = -(-items.count() // _ITEMS_AT_ONCE)
    found = spark.createDataFrame([], "block long, row long, doc_id long, item_id long, share double")
    for turn in range(turns):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn)
        pieces = cut_items([tuple(row) for row in own.collect()])
        if not pieces.words:
            continue
        weights = _term_weights(blocks, pieces.terms)
        passages = write_snapshot(_passages(blocks, pieces, weights), fresh_path(spark, "heavy-passages"))
        found = found.union(_leaks(passages, pieces, weights, dimensions))
    return found.groupBy("block", "row", "doc_id", "item_id").agg(F.max("share").alias("share"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Documents that repeat a benchmark item: doc_id, item_id, share (of a piece's words, in order).

    ``benchmark`` has item_id, text and perhaps answer.  Words are compared in lower case and
    without punctuation marks.  Documents that are NULL or have no words match nothing, and
    neither do items of fewer than ``LEAST_ITEM_WORDS`` words.  More ``dimensions`` lose fewer leaks
    that repeat hardly enough of an item, at the cost of longer vectors.  Rows with equal or NULL ids count
    one by one; other columns are ignored.
    """
    blocks = write_blocks(docs.select("doc_id", "text"))
    return leaked_rows(blocks, benchmark, dimensions).select("doc_id", "item_id", "share")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``find_leaks`` lists."""
    blocks = write_blocks(docs)
    return pick_rows(blocks, leaked_rows(blocks, benchmark), docs.schema, listed=False)
