"""Token counts, the filter audit and the manifest against plain Python over small tables."""

import hashlib
import os
import random
import re
import zlib
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidyframe.llm import jobs, manifest, term_matrix, token_counts
from tidyframe.llm.tokens import vocabulary_path
from tidyframe.sources.tables import read_table

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def _write(spark, folder, docs, labels=()):
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _odd_documents():
    """Made-up texts: empty, missing, very long, repeated, with marks and odd white space."""
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "ONE TWO", "a\x0bb\x0cc d", "Ünï cödé " * 40, "x " * 300_000]
    texts += [" ".join(rng.choice("abcdefghij") * rng.randint(1, 60) for _ in range(120)) for _ in range(12)]
    texts += ["cost $5", *texts[8:14], None, "QQQ " * 200, "plain words " * 60]
    langs = [None, "", "en", "en", "en", "de", "Zz", "ä"]
    return [(3 * k + 1, t, langs[k % 8], None if k % 5 == 0 else "web", None if k % 4 == 0 else len(t or "")) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    docs = _odd_documents()
    labels = [(d[0], k % 2, int(k % 3 == 0)) for k, d in enumerate(docs) if k % 7]
    return _write(spark, str(tmp_path_factory.mktemp("odd")), docs, labels)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return _write(spark, str(tmp_path_factory.mktemp("empty")), [])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_the_plain_tokenizer(name, monkeypatch):
    monkeypatch.setattr(token_counts, "BATCH_BYTES", 64)
    path = vocabulary_path(name)
    rng = random.Random(2)
    signs = [" ", " ", "a", "b'", "s", "é", " ", "\n", " ", "1", "Σ", "́", "日", "<|endoftext|>", "’", "\x1f", "　"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 14))) for _ in range(5000)] + [None, "a" * 500]
    plain = Tokenizer.from_file(path)
    want = [len(e) for e in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert token_counts.TokenCounter(path).count(pa.array(texts)).tolist() == want


def test_token_counts_per_document(spark, odd_folder, empty_folder):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for doc_id, text, *_ in _odd_documents():
        n = len(plain.encode(text or "", add_special_tokens=False))
        want.append((doc_id, len((text or "").encode()), n, n > 2048))
    assert _rows(jobs.token_counts_per_document(spark, odd_folder)) == sorted(want, key=repr)
    assert jobs.token_counts_per_document(spark, empty_folder).collect() == []


def test_counting_keeps_other_columns_and_replaces_its_own(spark):
    rows = spark.createDataFrame([(1, "a b", 7, "x"), (1, "a b", 7, "x")], "doc_id int, text string, n_tokens int, `odd name` string")
    found = token_counts.count_tokens(rows, vocabulary_path("word_bpe_49k.json"))
    assert [r.asDict() for r in found.collect()] == [{"doc_id": 1, "odd name": "x", "n_bytes": 3, "n_tokens": 2}] * 2


def _audit(docs, labels):
    """The audit of whole tables, one document at a time."""
    first, fails = {}, {}
    for doc_id, text, *_ in sorted(docs):
        first.setdefault(text or "", doc_id)
    for doc_id, text, lang, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < doc_id,
        }
        fails[doc_id] = lang or "", {k for k, v in failed.items() if v}, labels.get(doc_id, (0, 0))
    rows, shapley = {}, {}
    for part in {f[0] for f in fails.values()}:
        for order in map("".join, permutations("ABCDE")):
            left = [f for f in fails.values() if f[0] == part]
            for step, letter in enumerate(order, 1):
                out = [f for f in left if letter in f[1]]
                all_failing = [f for f in fails.values() if f[0] == part and letter in f[1]]
                left = [f for f in left if letter not in f[1]]
                alone = sum(f[1] == {letter} for f in all_failing)
                good, toxic = (sum(f[2][k] == 1 for f in out) for k in (0, 1))
                rows[part, order, step] = len(left), len(out), len(all_failing) - len(out), alone, good, toxic
                shapley[part, letter] = shapley.get((part, letter), 0) + len(out)
    return sorted(((*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in rows.items()), key=repr)


def test_audit_equals_filtering_row_by_row(spark, odd_folder, empty_folder):
    labels = {r[0]: r[1:] for r in read_table(spark, odd_folder, "labels").collect()}
    assert _rows(jobs.filter_order_audit(spark, odd_folder)) == _audit(_odd_documents(), labels)
    assert jobs.filter_order_audit(spark, empty_folder).collect() == []


def test_audit_of_the_test_tables(spark, small_folder):
    docs = [tuple(r) for r in read_table(spark, small_folder, "documents").select("doc_id", "text", "lang").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in read_table(spark, small_folder, "labels").collect()}
    assert _rows(jobs.filter_order_audit(spark, small_folder)) == _audit(docs, labels)


def test_words_that_share_a_hash_keep_ids_of_their_own(spark):
    docs = spark.createDataFrame([(1, "ab cd ab efg"), (2, "cd"), (3, None)], "doc_id long, text string")
    matrix = term_matrix.build_term_matrix(docs, ["doc_id"], first_id=lambda word: F.length(word).cast("long"))
    ids = {r.word: r.word_id for r in matrix.dictionary.collect()}
    assert set(ids) == {"ab", "cd", "efg"} and len(set(ids.values())) == 3
    assert _rows(term_matrix.count_terms(matrix)) == [(1, 4, 3), (2, 1, 1), (3, 0, 0)]
    cells = {}
    for shard in matrix.shards.collect():
        starts, columns, counts = (pa.array(memoryview(shard[c]).cast(t)) for c, t in (("starts", "q"), ("columns", "q"), ("counts", "i")))
        for k, row in enumerate(shard["rows"]):
            span = slice(starts[k].as_py(), starts[k + 1].as_py())
            cells[row.doc_id] = dict(zip(columns.to_pylist()[span], counts.to_pylist()[span]))
    assert cells == {1: {ids["ab"]: 2, ids["cd"]: 1, ids["efg"]: 1}, 2: {ids["cd"]: 1}, 3: {}}


def test_a_file_holds_few_shards(spark, monkeypatch):
    monkeypatch.setattr(term_matrix, "SHARD_BYTES", 10)
    docs = spark.createDataFrame([(k, f"word{k} again") for k in range(9)], "doc_id long, text string").coalesce(1)
    matrix = term_matrix.build_term_matrix(docs, ["doc_id"])
    assert matrix.shards.count() == 9 and len(matrix.shards.inputFiles()) == 3
    assert _rows(term_matrix.count_terms(matrix)) == [(k, 2, 2) for k in range(9)]


def test_a_shard_holds_at_most_four_megabytes_of_text(spark):
    megabyte = F.repeat(F.lit("abc "), F.lit(1 << 18))
    docs = spark.range(9).coalesce(1).select(F.col("id").alias("doc_id"), megabyte.alias("text"))
    matrix = term_matrix.build_term_matrix(docs, ["doc_id"])
    assert max(len(shard["rows"]) for shard in matrix.shards.select("rows").collect()) <= 4
    assert _rows(term_matrix.count_terms(matrix)) == [(k, 1 << 18, 1) for k in range(9)]


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return _h(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def _climb(nodes):
    """Root of a list of (digest, members), and for each member its steps: (digests left, digests right)."""
    steps = {m: [] for _, members in nodes for m in members}
    while len(nodes) > 1:
        above = []
        for k in range(0, len(nodes), 2):
            run = nodes[k : k + 2]
            for at, (_, members) in enumerate(run):
                for m in members:
                    steps[m].append(([d for d, _ in run[:at]], [d for d, _ in run[at + 1 :]]))
            above.append((_h(*(d for d, _ in run)), [m for _, members in run for m in members]))
        nodes = above
    return nodes[0][0], steps


def _manifest(docs):
    parts = {}
    for d in sorted(docs):
        parts.setdefault(d[2], []).append(d)
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    subtrees = {p: _climb([(_leaf(*d), [d[0]]) for d in parts[p]]) for p in order}
    root, upper = _climb([(subtrees[p][0], [p]) for p in order])
    rows = []
    for d in docs:
        subroot, steps = subtrees[d[2]]
        path = steps[d[0]] + upper[d[2]]
        tampered = zlib.crc32(str(d[0]).encode()) % 7 == 0 and d[4] is not None
        node = _leaf(*d[:4], d[4] + 1) if tampered else _leaf(*d)
        for left, right in path:
            node = _h(*left, node, *right)
        proof = _h(*(x for left, right in path for x in left + right))
        rows.append((d[0], _leaf(*d), subroot, root, proof, node, not tampered))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("stored_levels", [1, 2, 8])
def test_manifest_equals_hashing_level_by_level(spark, odd_folder, monkeypatch, stored_levels):
    monkeypatch.setattr(manifest.build_manifest, "__defaults__", (stored_levels,))
    assert _rows(jobs.document_manifest(spark, odd_folder)) == _manifest(_odd_documents())


def test_manifest_of_the_test_tables(spark, small_folder):
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    docs = [tuple(r) for r in read_table(spark, small_folder, "documents").select(*columns).collect()]
    assert _rows(jobs.document_manifest(spark, small_folder)) == _manifest(docs)


@pytest.mark.parametrize("size", [0, 1, 2, 3])
def test_manifest_of_few_documents(spark, tmp_path, size):
    docs = [(k, "text", "en", None, 4) for k in range(size)]
    folder = _write(spark, str(tmp_path), docs)
    assert _rows(jobs.document_manifest(spark, folder)) == (_manifest(docs) if docs else [])


def test_repeated_rows_are_leaves_of_their_own(spark):
    leaves = spark.createDataFrame([("en", 1, _h("x")), ("en", 1, _h("x")), (None, None, _h("y"))], "part string, doc_id long, leaf string")
    found = manifest.build_manifest(leaves).collect()
    root = _h(_h("y"), _h(_h("x"), _h("x")))
    assert len(found) == 3 and {r.root for r in found} == {root}
    assert all(manifest.fold(r.leaf, r.proof) == root for r in found)
