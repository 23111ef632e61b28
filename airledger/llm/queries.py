"""Corpus jobs that each apply one operator to full input tables and return row-level results.

The data directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``benchmark`` (item_id, text), each as ``NAME.parquet``. Jobs
that train a model hold out a fixed fraction of the documents and flag them as ``held_out``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit

from airledger.llm.decontamination import find_overlaps, mark_contamination
from airledger.llm.html_extraction import extract_main_text
from airledger.llm.jaccard_join import group_near_duplicates
from airledger.llm.language_id import fit_language_identifier, identify_language
from airledger.llm.lm_scoring import fit_language_model, score_likelihood
from airledger.llm.packing import pack_documents
from airledger.llm.quality_classifier import fit_quality_classifier, score_quality
from airledger.llm.repetition import check_repetition
from airledger.llm.substring_dedup import remove_repeated_passages
from airledger.llm.toxicity import fit_toxicity_model, score_toxicity
from airledger.session import configure

END_ID = 1
DECISION_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_path() -> str:
    """Return the path of the word-level tokenizer file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds word_bpe_49k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with boosted trees trained on three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(2, of=4)
    model = fit_quality_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out, *_prediction_columns("quality_score")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(2, of=4)
    predictions = identify_language(
        docs, fit_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out, "lang_pred", col("lang_score").alias("score")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(1, of=3)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out, *_prediction_columns("toxicity_score")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of at least 100 bytes and report what is removed from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, min_bytes=100).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and report the position of each chunk."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, default_tokenizer_path(), end_id=END_ID, capacity=2048
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing two mismatched words."""
    docs = read_table(spark, data_dir, "documents")
    overlaps = find_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    return mark_contamination(docs.select("doc_id"), overlaps).selectExpr(
        "doc_id",
        "contaminated",
        "n_overlap_words",
        "bigint(size(overlap_spans)) AS n_spans",
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality filters."""
    return check_repetition(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "repeat_chars",
        "longest_repeat",
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on six sevenths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(2, of=7)
    model = fit_language_model(docs.filter(~held_out))
    return score_likelihood(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_log_probability").alias("base_score"),
        col("log_probability").alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, shingle_words=4, threshold=0.85)


def _is_held_out(bucket: int, of: int) -> Column:
    """Return a ``held_out`` flag for ids in the given hash bucket. Null ids are never held out."""
    return expr(f"crc32(string(doc_id)) % {of} <=> {bucket}").alias("held_out")


def _prediction_columns(score_col: str) -> list[Column]:
    predicted = (col(score_col) >= DECISION_THRESHOLD).cast("int")
    return [col(score_col).alias("score"), predicted.alias("predicted")]
