"""Each operator over the whole table it is meant for: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campo.llm import decontamination, language_model, line_dedup, mixing, packing, quality_classifier, quality_rules, repeated_spans, simhash, spelling, token_files, tokens, vector_codes, vector_search
from campo.llm.text import id_bucket, n_bytes, pieces_of
from campo.session import scratch_path
from campo.sources.tables import read_table


def tokenizer_file() -> str:
    """The vocabulary file used by the queries, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document in windows of 4096 tokens, with a checksum of its ids."""
    docs = read_table(spark, root, "documents")
    pieces = packing.cut_documents(tokens.token_documents(docs, tokenizer_file()))
    narrow = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack_pieces(narrow, pieces_of(n_bytes(docs) // 2, packing.SHARD_TOKENS))


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files in id order and report what the files hold."""
    docs = read_table(spark, root, "documents")
    path = scratch_path(spark, "token-files")
    ordered = token_files.in_id_order(docs, pieces_of(n_bytes(docs), 16 << 20))
    token_files.write_token_files(ordered, path, tokens.id_encoder(ordered, tokenizer_file()))
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return token_files.read_token_files(spark, path, n_tokens, F.crc32("ids").alias("ids_crc32"))


def common_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the lines found in ten documents or more."""
    docs = read_table(spark, root, "documents")
    index = line_dedup.LineIndex(line_dedup.count_lines(docs), None).save(scratch_path(spark, "line-index"))
    left = line_dedup.drop_common_lines(docs.select("doc_id", "text"), index)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id in its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from labelled ones outside a fifth that is held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "quality")
    held_out = id_bucket(F.col("doc_id"), 5) == 0
    # Examples are chosen by id before any text is read; their number is bounded.
    usable = labels.where(~held_out & F.col("quality").isNotNull())
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(quality_classifier.MOST_EXAMPLES)
    weights = quality_classifier.fit(docs.join(F.broadcast(chosen), "doc_id"))
    scored = quality_classifier.score(docs, weights)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts behind the quality rules and their verdict for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_covered_words", "longest_repeat"]
    return quality_rules.rate_documents(docs).select("doc_id", *counts)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2, 1 in turn."""
    return mixing.words_taken(mixing.mix(read_table(spark, root, "documents")))


def best_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth id."""
    vectors = vector_search.whole_numbers(read_table(spark, root, "embeddings"))
    return vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def repeated_spans_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that also start elsewhere."""
    left = repeated_spans.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, learned from all but a fifth that is held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return language_model.score_documents(docs, id_bucket(F.col("doc_id"), 5) == 1)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items they are from."""
    docs, benchmark = (read_table(spark, root, name) for name in ("documents", "benchmark"))
    found = decontamination.find_benchmark_passages(docs, benchmark)
    items = F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, (F.col("n_hit") > 0).alias("contaminated"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every usable vector as a code of 16 bytes, with what the code loses."""
    codes = vector_codes.compress(vector_codes.whole_parts(read_table(spark, root, "embeddings")))
    books = F.sha2(F.lit(vector_codes.as_text(codes.codebooks)), 256)
    whole = vector_codes.with_total(codes.vectors, "error", "label", "label_error")
    return whole.select("vec_id", "code", "error", "label_error", books.alias("codebooks_sha256"))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every word used three times or more, with the more frequent word it may be a slip of."""
    return spelling.group_variants(spelling.count_words(read_table(spark, root, "documents")))
