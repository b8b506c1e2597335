"""Operators on documents against brute force, on small texts made up for the tests."""

import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidyframe.llm import (
    benchmark_leaks,
    benchmark_repeats,
    near_copies,
    packing,
    personal_data,
    quality,
    repeats,
    token_files,
    toxicity,
)
from tidyframe.llm.labelled import held_out
from tidyframe.llm.shingles import shingle_sets, without_marks
from tidyframe.llm.tokens import encoder, vocabulary_path

SCHEMA = "doc_id long, text string, name string, spans string, score double, block long"
WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll larch".split()


def _sentence(rng, size):
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(size))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, runs of one word, odd white space, empty and missing texts."""
    rng = random.Random(4)
    passage = _sentence(rng, 20)
    found = {k: _sentence(rng, rng.choice([3, 15, 60, 200])) for k in range(40)}
    for k in range(40, 50):
        words = found[k - 40].split()
        words[len(words) // 2] = "changed"
        found[k] = " ".join(words)
    found |= {k: found[k - 20] for k in range(50, 56)}
    found |= {k: f"{_sentence(rng, 9)} {passage}\n{_sentence(rng, 9)}" for k in range(56, 60)}
    found |= {60: "", 61: None, 62: "again " * 40, 63: "other " + "again " * 20, 64: " \t\n ", 65: "é ö ü 漢字 one"}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, "x", "y", 0.1, 7) for k, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_match_a_search_over_all_windows(docs, texts):
    first, split = {}, {k: (text or "").split(None) for k, text in texts.items()}
    split[65] = ["é", "ö ü", "漢字", "one"]
    for k, words in split.items():
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at : at + 13]), k)
    for row in repeats.remove_repeats(docs).collect():
        words = split[row.doc_id]
        gone = [False] * len(words)
        for at in range(len(words) - 12):
            if first[tuple(words[at : at + 13])] < row.doc_id:
                gone[at : at + 13] = [True] * 13
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        assert (row.n_words, row.n_removed, row.text) == (len(words), sum(gone), kept)


def test_a_passage_in_every_document_is_dealt_once_for_each_block(spark, monkeypatch):
    dealt = []
    answer = repeats.answer
    monkeypatch.setattr(repeats, "answer", lambda names, question: dealt.append(names) or answer(names, question))
    passage = " ".join(f"shared{k}" for k in range(20))
    docs = spark.createDataFrame([(k, f"{passage} own{k}") for k in range(500)], "doc_id long, text string").repartition(3)
    removed = {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs).collect()}
    assert removed == {0: 0} | dict.fromkeys(range(1, 500), 20)
    for names in dealt:
        counts = {}
        for row in names.collect():
            for name in np.frombuffer(row.names, np.uint64).tolist():
                counts[row.block, name] = counts.get((row.block, name), 0) + 1
        assert set(counts.values()) == {1}


def test_near_duplicates_match_all_pairs(docs, texts):
    shingles, bounds = shingle_sets(pa.array(list(texts.values())))
    sets = [set(shingles[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])]
    ids = list(texts)
    linked = {k: {k} for k in ids}
    for a, one in zip(ids, sets):
        for b, other in zip(ids, sets):
            if a != b and one and len(one & other) >= 0.8 * len(one | other):
                linked[a].add(b)
    found = {r.doc_id: r for r in near_copies.near_duplicates(docs).collect()}
    assert len(found) == len(ids)
    for k in ids:
        reach, new = set(), {k}
        while new:
            reach |= new
            new = set().union(*(linked[n] for n in new)) - reach
        assert (found[k].class_id, found[k].n_links) == (min(reach), len(linked[k]) - 1)


def test_one_document_of_each_class_stays_with_all_columns(docs):
    kept = near_copies.drop_near_duplicates(docs)
    classes = near_copies.near_duplicates(docs).select("class_id").distinct().count()
    assert kept.schema == docs.schema
    assert kept.count() == classes


def test_large_groups_of_near_copies_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "_NODE_SETS", 4)
    monkeypatch.setattr(near_copies, "_PART_SETS", 5)
    words = [f"w{k}" for k in range(120)]
    rows = [(k, " ".join([*words[:k], "new", *words[k + 1 :]])) for k in range(0, 60, 2)]
    found = near_copies.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 29)}


def test_similar_pairs_are_found_where_nodes_split(spark, monkeypatch):
    """Texts share 40 % of their words, so that nodes split over and over; pairs agree to 82 %."""
    monkeypatch.setattr(near_copies, "_NODE_SETS", 16)
    rng, rows = random.Random(12), []
    common = [f"c{k}" for k in range(80)]
    for k in range(0, 1200, 2):
        words = common + [f"w{rng.randrange(10**6)}" for _ in range(120)]
        rows += [(k, " ".join(words)), (k + 1, " ".join(words[:90] + ["x"] * 4 + words[90:140] + ["y"] * 5 + words[140:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    shingles, bounds = shingle_sets(pa.array([text for _, text in rows]))
    sets = [set(shingles[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])]
    assert all(0.8 <= len(a & b) / len(a | b) < 0.9 for a, b in zip(sets[::2], sets[1::2]))
    classes = {r.doc_id: r.class_id for r in near_copies.near_duplicates(docs).collect()}
    assert all(classes[k] in (k, k - k % 2) for k in classes)
    assert sum(classes[k + 1] == k for k in range(0, 1200, 2)) >= 0.95 * 600


def test_runs_grow_with_the_recall_asked_for():
    assert near_copies.runs_for(0.5, 0.8) < near_copies.runs_for(0.9, 0.8) < near_copies.runs_for(0.999, 0.8)
    assert near_copies.runs_for(0.9, 1.0) == 1


def test_words_are_letters_marks_and_digits_of_any_script():
    texts = ["«Où est-ce?» – 12\u00a0km…", "नमस्ते, दुनिया! ½ 中文。漢字", "𝄞 𠀀x", "", None]
    found = [" ".join(t.split()) for t in without_marks(pa.array(texts)).to_pylist()]
    assert found == ["où est ce 12 km", "नमस्ते दुनिया 中文 漢字", "𠀀x", "", ""]


def test_repeated_items_match_a_search_word_by_word(spark):
    rng = random.Random(15)
    items = [(k, _sentence(rng, 7 + k)) for k in range(12)]
    items += [(20, "again " * 12), (21, None), (22, ""), (23, "a b c d e f g h a b c d e f g h i"), (None, items[5][1] + " more")]
    rows = [(k, f"{_sentence(rng, 9)} «{items[k][1].upper()}»… {_sentence(rng, 5)}") for k in range(12)]
    rows += [(20 + k, " ".join(items[11][1].split()[k : k + 9])) for k in range(4)]
    rows += [(30, "again " * 9), (31, "again, " * 300), (32, None), (33, ""), (34, "x a b c d e f g h i"), (35, rows[9][1] * 2)]
    expected = {}
    for doc, text in rows:
        words = f" {' '.join(without_marks(pa.array([text], pa.string()))[0].as_py().split())} "
        for item, wanted in items:
            own = (wanted or "").split()
            runs = [b - a for a in range(len(own)) for b in range(a + 8, len(own) + 1) if f" {' '.join(own[a:b])} " in words]
            if runs:
                expected[doc, item] = (len(own), max(runs))
    docs = spark.createDataFrame([(k, text, 1) for k, text in rows], "doc_id long, text string, item_id int").repartition(3)
    benchmark = spark.createDataFrame([(k, text, "z") for k, text in items], "item_id long, text string, doc_id string")
    found = benchmark_repeats.find_repeated_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id): (r.item_words, r.repeated_words) for r in found} == expected
    assert len(found) == len(expected)


def test_leaks_are_found_in_other_letter_case_and_with_a_few_words_changed(spark):
    rng = random.Random(8)
    items = [(k, _sentence(rng, 30)) for k in range(12)] + [(12, None), (13, "")]
    plain = [(k, _sentence(rng, 150)) for k in range(100)]
    changed = items[1][1].split()
    changed[4] = changed[17] = "swapped"
    leaks = [
        (100, f"{_sentence(rng, 70)} {items[0][1].upper()}! {_sentence(rng, 90)}"),
        (101, " ".join(changed)),
        (None, items[2][1]),
    ]
    docs = spark.createDataFrame([*plain, *leaks, (102, None), (103, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    assert found == {(100, 0), (101, 1), (None, 2)}
    assert benchmark_leaks.drop_leaks(docs, benchmark).count() == docs.count() - 3


def test_few_latent_dimensions_find_paraphrases_of_many_items(spark):
    rng = random.Random(21)
    vocabulary = [a + b + c for a in WORDS for b in WORDS for c in WORDS]
    items = [(k, " ".join(rng.choices(vocabulary, k=30))) for k in range(300)]

    def paraphrase(text):
        words = text.split()
        for at in rng.sample(range(len(words)), 7):
            words[at] = rng.choice(vocabulary)
        return " ".join([*rng.choices(vocabulary, k=20), *words, *rng.choices(vocabulary, k=20)])

    planted = [(k, paraphrase(text)) for k, text in items]
    plain = [(k, " ".join(rng.choices(vocabulary, k=100))) for k in range(300, 600)]
    docs = spark.createDataFrame([*planted, *plain], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaks = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark, dimensions=100).collect()}
    assert leaks <= {(k, k) for k in range(300)}
    assert len(leaks) >= 0.9 * len(planted)


def test_latent_axes_tell_items_apart_better_than_as_many_words(spark):
    rng = np.random.default_rng(5)
    pieces = benchmark_leaks.cut_items([(k, " ".join(f"w{n}" for n in rng.integers(0, 1500, 30)), None) for k in range(300)])
    size = len(pieces.terms)
    texts = [np.concatenate([words[:23], rng.integers(0, size, 40)]).astype(np.int32) for words in pieces.words]
    passages = spark.createDataFrame([(t.tobytes(),) for t in texts], "words binary")

    def right_and_all(axes):
        latent = benchmark_leaks.latent_vectors(pieces.words, axes)
        pairs = benchmark_leaks.candidate_pairs(texts, axes, latent)
        return (pairs[:, 0] == pairs[:, 1]).sum(), len(pairs)

    right, pairs = right_and_all(benchmark_leaks.latent_axes(passages, pieces, np.ones(size, np.float32), 100))
    assert right >= 0.95 * len(texts)
    assert pairs < 10 * len(texts)
    assert right_and_all(np.eye(size, 100, dtype=np.float32))[1] > 5 * pairs


def test_short_benchmark_items_flag_no_document(spark):
    docs = spark.createDataFrame([(k, f"The answer is number {k}, and the reason is simple.") for k in range(30)], "doc_id long, text string")
    items = [(1, "The"), (2, "The answer"), (3, "and the reason is simple the answer is")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert benchmark_leaks.find_leaks(docs, benchmark.where("item_id < 3")).collect() == []
    assert benchmark_leaks.drop_leaks(docs, benchmark.where("item_id < 3")).count() == 30


def test_common_subsequence():
    assert benchmark_leaks.common_subsequence(np.array([1, 2, 3, 2]), np.array([2, 9, 1, 3, 2])) == 3
    assert benchmark_leaks.common_subsequence(np.array([], int), np.array([1])) == 0


@pytest.mark.parametrize("part", [" @a.b", "+1 555 010 7209\n", "a1@b.cc a1 "])
def test_personal_data_in_very_long_texts_takes_time_in_proportion(part):
    # Made-up handles, numbers and addresses.
    def seconds(size):
        text = part * (size // len(part))
        started = time.process_time()
        personal_data.linked_spans([text], [personal_data.pattern_spans(text)], personal_data.Potentials())
        return time.process_time() - started

    assert seconds(1_600_000) < 25 * max(seconds(160_000), 0.05)


def test_personal_data_and_its_later_mentions(spark):
    # All personal data here is made up for the test.
    text = "Ask jo.5@mail.example.com, +1 (555) 010-7209, 10.0.0.1 or 999.1.1.1; card 4111 1111 1111 1111. 555 010 7209, jo.5!"
    docs = spark.createDataFrame([(1, text, 0), (2, None, 0), (3, "", 0), (4, "7 " * 30000, 0)], "doc_id long, text string, spans int")
    found = {r.doc_id: [(s.kind, text[s.start : s.end], s.base) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found[1] == [
        ("email", "jo.5@mail.example.com", True),
        ("email", "jo.5", False),
        ("ip", "10.0.0.1", True),
        ("card", "4111 1111 1111 1111", True),
        ("phone", "+1 (555) 010-7209", True),
        ("phone", "555 010 7209", False),
    ]
    assert found[2] == found[3] == found[4] == []
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[1] == "Ask <email>, <phone>, <ip> or 999.1.1.1; card <card>. <phone>, <email>!"
    assert masked[2] is None


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_by_word_equals_encoding_whole_texts(texts, name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    samples = [*texts.values(), "a  b", "a \n b ", "  ", "x  y", "<|endoftext|> it's 12 3", "a<|endoftext|>b <|endoftext|>\n<|endoftext|>"]
    offsets, ids = encoder(vocabulary_path(name)).encode(pa.array(samples))
    for text, a, b in zip(samples, offsets[:-1], offsets[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, texts):
    path = token_files.write_token_files(docs, vocabulary_path("byte_bpe_50k.json"), 2, block_tokens=500)
    start = 0
    for row in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        offsets, ids = encoder(vocabulary_path("byte_bpe_50k.json")).encode(pa.array([texts[row.doc_id]], pa.string()))
        ids = np.append(ids, 2).astype("<u4")
        assert (row.start, row.ids, row.ids_crc32) == (start, ids.tolist(), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("largest", [1, 256, 70_000, 2**25])
def test_ids_of_any_size_survive_encoding(largest):
    ids = np.random.default_rng(1).integers(0, largest, 5000).astype(np.uint32)
    assert (token_files.decode_ids(len(ids), *token_files.encode_ids(ids)) == ids).all()


def test_packing_is_whole_and_tight(docs):
    pieces = packing.cut_documents(docs, vocabulary_path("word_bpe_49k.json"), 0, size=256)
    placed = packing.place_pieces(pieces, 256).orderBy("sequence_id", "offset").collect()
    filled = {}
    for row in placed:
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    total = sum(filled.values())
    assert max(filled.values()) <= 256 and len(filled) <= total / 256 * 1.05 + 1
    assert total == pieces.agg(F.sum("length")).first()[0]


def test_classifiers_on_held_out_documents(spark):
    """A made-up insult marks toxic texts, and symbols mark poor ones; groups are named in both kinds."""
    rng = random.Random(6)
    rows, labels = [], []
    for k in range(900):
        toxic, good = rng.random() < 0.3, rng.random() < 0.6
        words = _sentence(rng, 40).split()
        words[3] = "grumbleface" if toxic else "neighbour"
        words[5] = "muslims" if rng.random() < (0.6 if toxic else 0.05) else "people"
        rows.append((k, " ".join(w + ("" if good else "%$") for w in words)))
        labels.append((k, int(good), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    ranking = quality.fit_quality(docs, labels)
    scored = [
        (toxicity.score_toxicity(docs, model), "toxic", 0.5),
        (quality.score_quality(docs, ranking), "quality", quality.PASSING_SCORE),
    ]
    for found, label, limit in scored:
        judged = found.join(labels, "doc_id").where(held_out(F.col("doc_id")))
        right = judged.agg(F.avg(((F.col("score") >= limit).cast("int") == F.col(label)).cast("int"))).first()[0]
        assert right > 0.97
    plain, swapped = model.score(pa.array(["our muslims are people", "our christians are people"]))
    assert abs(plain - swapped) < 0.1 and plain < 0.5


def test_quality_learns_from_every_label(spark):
    """Of many documents made up for the test, the only good one comes last by the hash of its id."""
    ids = spark.range(26_000).withColumnRenamed("id", "doc_id")
    last = ids.where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id").desc()).first()[0]
    good = F.col("doc_id") == last
    docs = ids.select("doc_id", F.when(good, "some plain words").otherwise("junk%$ junk%$").alias("text"))
    ranking = quality.fit_quality(docs, ids.select("doc_id", good.cast("int").alias("quality")))
    plain, junk = ranking.score(pa.array(["some plain words", "junk%$ junk%$"]))
    assert plain > quality.PASSING_SCORE and plain > junk + 0.1


def test_empty_tables_give_empty_results(spark, empty):
    benchmark = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        repeats.remove_repeats(empty),
        near_copies.near_duplicates(empty),
        near_copies.drop_near_duplicates(empty),
        benchmark_leaks.find_leaks(empty, benchmark),
        benchmark_leaks.drop_leaks(empty, benchmark.limit(0)),
        benchmark_repeats.find_repeated_items(empty, benchmark),
        benchmark_repeats.find_repeated_items(empty, benchmark.limit(0)),
        personal_data.find_personal_data(empty),
        toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels)),
        quality.score_quality(empty, quality.fit_quality(empty, labels)),
        packing.place_pieces(packing.cut_documents(empty, vocabulary_path("word_bpe_49k.json"), 0)),
        token_files.read_token_files(spark, token_files.write_token_files(empty, vocabulary_path("byte_bpe_50k.json"), 2)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_missing_and_repeated_ids_keep_their_rows(spark):
    text = " ".join(f"word{k}" for k in range(30))
    rows = [(None, text), (None, text), (5, text), (5, text), (9, "short one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    removed = sorted((r.doc_id or 99, r.n_removed) for r in repeats.remove_repeats(docs).collect())
    assert removed == [(5, 0), (5, 0), (9, 0), (99, 30), (99, 30)]
    classes = sorted((r.doc_id or 99, r.class_id, r.n_links) for r in near_copies.near_duplicates(docs).collect())
    assert classes == [(5, 5, 3), (5, 5, 3), (9, 9, 0), (99, 5, 3), (99, 5, 3)]
    assert near_copies.drop_near_duplicates(docs).count() == 2
