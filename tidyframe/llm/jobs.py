"""The text-preparation jobs over whole tables: functions of (spark, folder).

A folder holds the Parquet tables ``documents``, ``labels``, ``pages``,
``embeddings`` and ``benchmark``.  Each job applies one operator to its whole
table and returns a row for every document, page or vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.llm import (
    benchmark_leaks,
    benchmark_repeats,
    filter_audit,
    main_text,
    manifest,
    near_copies,
    near_vectors,
    packing,
    personal_data,
    quality,
    repeats,
    token_counts,
    token_files,
    toxicity,
)
from tidyframe.llm.labelled import held_out
from tidyframe.llm.tokens import vocabulary_path
from tidyframe.sources.tables import read_table, write_snapshot
from tidyframe.workspace import fresh_path

TEXT_VOCABULARY = "byte_bpe_50k.json"
TEXT_END_ID = 2
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 0
# What a document's leaf in the manifest stands for, in this order.
MANIFEST_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
# Texts of more tokens do not fit into one training sequence.
SEQUENCE_TOKENS = 2048


def binary_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as binary blocks, and list each document as read back.

    Columns: doc_id, start, n_tokens, ids_crc32.
    """
    docs = read_table(spark, folder, "documents")
    path = token_files.write_token_files(docs, vocabulary_path(TEXT_VOCABULARY), TEXT_END_ID)
    return token_files.read_token_files(spark, path, with_ids=False)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, and list each piece with its place.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    return packed_sequences_of(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates of each document, and how many documents it is linked with.

    Columns: doc_id, class_id, links.
    """
    return near_copies.near_duplicates(read_table(spark, folder, "documents")).withColumnRenamed("n_links", "links")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page.

    Columns: page_id, url, text, n_chars (code points).
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    found = main_text.extract_main_text(pages)
    return found.withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document, with a digest of what the fixed patterns found.

    Columns: doc_id, n_email, n_ip, n_card, n_phone (matches of the patterns), base_sha256
    (of those matches as ``kind:start:end``, joined by commas) and spans (all spans, joined
    likewise).
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs).drop("text")
    base = F.filter("spans", lambda s: s["base"])
    counts = [F.size(_of_kind(base, kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    digest = F.sha2(personal_data.list_spans(base), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, personal_data.list_spans(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 13 words and more that an earlier document holds, and digest what is left.

    Columns: doc_id, n_words, n_removed, kept_sha256.
    """
    kept = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat or paraphrase a benchmark item.

    Columns: doc_id, item_id, share (of a piece's words found in order).
    """
    docs, benchmark = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return benchmark_leaks.find_leaks(docs, benchmark)


def repeated_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat eight words or more of a benchmark item, and how much of it.

    Columns: doc_id, item_id, item_words, repeated_words.
    """
    docs, benchmark = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return benchmark_repeats.find_repeated_items(docs, benchmark)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of each embedding at a cosine of 0.9.

    Columns: vec_id, n_links, component_id, kept.
    """
    return near_vectors.near_vectors(read_table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, learned from ``labels.toxic``.

    Columns: doc_id, held_out, score, predicted (1 from a score of 0.5 on).
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels"))
    return _judged(toxicity.score_toxicity(docs, model), toxicity.TOXIC_SCORE)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from ``labels.quality``.

    Columns: doc_id, held_out, score, predicted (1 from a score of 0.3 on).
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return _judged(quality.score_quality(docs, model), quality.PASSING_SCORE)


def token_counts_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds one training sequence.

    Columns: doc_id, n_bytes, n_tokens, over_limit.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, vocabulary_path(PACKING_VOCABULARY))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Hash all documents to one root, prove each, and check the proofs against a table with tampered rows.

    Every seventh document or so (by a hash of its id) is checked with a character count that is
    one too high; its proof must fail.  Columns: doc_id, leaf, subroot, root, proof_sha256,
    folded_root (from the row as checked), verified.
    """
    docs = read_table(spark, folder, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    n_chars = F.when(tampered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaf = manifest.leaf_digest([F.col(c) for c in MANIFEST_COLUMNS])
    claimed = manifest.leaf_digest([n_chars if c == "n_chars" else F.col(c) for c in MANIFEST_COLUMNS])
    claimed = F.when(tampered, claimed).otherwise(leaf)
    leaves = docs.select(F.col("lang").alias("part"), "doc_id", leaf.alias("leaf"), claimed.alias("claimed"))
    # Written first, so that ordering the leaves does not read the texts again.
    leaves = write_snapshot(leaves, fresh_path(spark, "manifest-digests"))
    checked = manifest.check_proofs(manifest.build_manifest(leaves), "claimed")
    verified = (F.col("folded_root") == F.col("root")).alias("verified")
    return checked.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", verified)


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language, in every order they can run in.

    Columns: part, filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley; see ``filter_audit``.
    """
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return filter_audit.play_orders(filter_audit.failed_filters(docs, labels))


def packed_sequences_of(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences of 2048 tokens, and list each piece with its place."""
    pieces = packing.cut_documents(docs, vocabulary_path(PACKING_VOCABULARY), PACKING_END_ID)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    placed = packing.place_pieces(pieces)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _judged(scored: DataFrame, passing: float) -> DataFrame:
    predicted = (F.col("score") >= passing).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))
