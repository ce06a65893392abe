"""Jobs over a corpus folder, one function of (spark, folder) each."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import bpe, fingerprints, language_model, mixing, near_text, near_vectors, phrases, quality, repeated_passages, secrets, token_counts, warc, whitening, word_frequencies
from clinlake.llm.tables import checkpoint_folder, read_corpus, stored, whole_text


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A public tokenizer file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: number of ids, and digests of ids and text."""
    path = tokenizer or tokenizer_path("word_bpe_49k.json")
    docs = read_corpus(spark, folder).select("doc_id", whole_text().alias("text"))
    both = docs.select("doc_id", bpe.round_trip(spark, path, F.col("text")).alias("both")).select("doc_id", "both.*")
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str, words: int = 2, percent: int = 80) -> DataFrame:
    """Groups of documents with similar word shingles; the smallest id of a group is kept."""
    groups = near_text.near_duplicates(read_corpus(spark, folder), words=words, percent=percent)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, and its output shards."""
    mixed = mixing.mix(read_corpus(spark, folder))
    taken = (F.size("shards") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "shards")


# Documents scored at least this high count as good.
QUALITY_THRESHOLD = 0.3


def held_out(parts: int, remainder: int) -> Column:
    """Whether the hash of the document id, as text, leaves ``remainder``: rows never learnt from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == remainder


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.AdditiveModel:
    labels = read_corpus(spark, folder, "labels").where(~held_out(5, 0))
    return quality.train(docs, labels)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a model learnt from four fifths of the labels."""
    docs = read_corpus(spark, folder)
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), quality.score(quality_model(spark, docs, folder), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by known form, and all spans as text."""
    found = secrets.find_secrets(read_corpus(spark, folder).select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{secrets.KINDS[kind]}") for kind in range(3)]
    return found.select("doc_id", *counts, F.sha2(secrets.written_spans(known), 256).alias("base_sha256"),
                        secrets.written_spans(F.col("secrets")).alias("spans"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with equal labels and a cosine of 0.93 or more."""
    groups = near_vectors.near_vectors(read_corpus(spark, folder, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its half-replaced text, with their likeness.

    The edited text keeps the first half and ends with the start of the next document by descending id.
    """
    docs = read_corpus(spark, folder).select("doc_id", whole_text().alias("text"))
    own = docs.withColumn("print", fingerprints.fingerprint(F.col("text")))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = fingerprints.with_next(own, "doc_id", ["text", "print"]).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next_text", F.lit(1), half)))
    both = edited.withColumn("edited_print", fingerprints.fingerprint(F.col("edited")))
    return both.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.written(F.col("print")).alias("fingerprint"), fingerprints.written(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("print"), F.col("next_print")).alias("near_next"))


def count_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Tokens of every document, and how much of it fits a context of ``limit`` tokens."""
    path = tokenizer or tokenizer_path("byte_bpe_50k.json")
    docs = read_corpus(spark, folder).select("doc_id", whole_text().alias("text"))
    counted = docs.withColumn("counts", token_counts.prefix_counts(spark, path, F.col("text")))
    counted = counted.withColumn("n_tokens", token_counts.total_tokens(F.col("counts")))
    over = F.col("n_tokens") > limit
    fits = F.when(over, token_counts.fitting_characters(F.col("counts"), limit)).otherwise(F.size("counts"))
    return counted.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens", over.alias("over_limit"), fits.alias("fitting_chars"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to new web archives and read back: payload size and digest, and whether it is a revisit."""
    path = f"{checkpoint_folder(spark)}/warc-{uuid.uuid4()}"
    warc.write_archives(read_corpus(spark, folder, "pages"), path)
    captures = warc.transactions(warc.read_records(spark, path)).select(
        F.element_at("metadata", "pageId").cast("long").alias("page_id"), "record_id", "response.payload_bytes",
        "response.payload_digest", F.col("response.type").alias("record_type"), F.col("response.refers_to").alias("refers_id"), "target_uri",
        F.col("request.http").alias("request"))
    first = captures.where("record_type = 'response'").select(F.col("record_id").alias("refers_id"), F.col("page_id").alias("refers_to"))
    return captures.join(first, "refers_id", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri", "request")


def score_texts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Log10 probability of every document by a language model and by word frequencies.

    Both learn from the documents that are not held out.
    """
    path = tokenizer or tokenizer_path("word_bpe_49k.json")
    docs = read_corpus(spark, folder).select("doc_id", "text", held_out(7, 2).alias("held_out"))
    ids = stored(docs.select("doc_id", "held_out", bpe.encode_packed(spark, path, F.col("text")).alias("ids")))
    with open(path, encoding="utf-8") as file:
        strings = bpe.vocabulary(file.read()).strings
    model, pairs = language_model.fit(ids.where(~F.col("held_out")), "ids", strings, "</w>")
    scored = ids.select("doc_id", "held_out").join(language_model.score(ids, "doc_id", "ids", model, pairs), "doc_id")
    return scored.join(word_frequencies.word_scores(docs, docs.where(~F.col("held_out"))), "doc_id").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest set phrases of each language, with their counts."""
    return phrases.collocations(read_corpus(spark, folder))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the first whitened principal components."""
    return whitening.whitened(read_corpus(spark, folder, "embeddings"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of earlier ones, and a digest of the rest."""
    kept = repeated_passages.without_repeats(read_corpus(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
