"""Queries that run the corpus operators on a data directory with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.llm.chat import extract_loss_texts, parse_turns
from tunemart.llm.decontamination import find_overlaps
from tunemart.llm.language import LanguageModel
from tunemart.llm.licenses import CORE_NOTICES, scan_licenses
from tunemart.llm.line_dedup import dedupe_lines
from tunemart.llm.packing import plan_sequences
from tunemart.llm.pii.candidates import PII_KINDS
from tunemart.llm.pii.detector import PiiDetector
from tunemart.llm.pii.examples import generate_synthetic_annotations
from tunemart.llm.quality import evaluate_documents
from tunemart.llm.simhash import find_near_duplicate_groups
from tunemart.llm.tokens import Tokenizer
from tunemart.llm.toxicity import (
    CATEGORY_KEYWORDS,
    ToxicityModel,
    sample_labelled_examples,
    with_keyword_categories,
)

LANGUAGE_FOLDS = 5
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count and matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    matched_positions = F.flatten(
        F.transform("spans", lambda x: F.sequence(x["start"], x["end"] - 1))
    )
    item_ids = F.array_distinct(F.array_compact("matches.item_id"))
    return find_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        _count(F.array_distinct(matched_positions)).alias("n_hit"),
        _count(item_ids).alias("n_items"),
        F.sha2(_concat_sorted_distinct(item_ids), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document and host checks."""
    base_rules = F.array(F.lit("too_short"), F.lit("repetitive"))
    return evaluate_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        _concat_sorted_distinct(F.col("failed_rules")).alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum doc_id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the removed runs."""
    return dedupe_lines(read_table(spark, data_dir, "documents"))


def compute_chat_checksums(formatted: DataFrame) -> DataFrame:
    """Compute checksums of each conversation's turns and loss mask by parsing its formatted parts.

    SHA-256 digests of separate parts cannot be combined, so long conversations are reassembled.
    """
    text, newline = F.col("text"), F.lit("\n")
    turns = F.transform(
        parse_turns(text), lambda x: F.concat(x["role"], newline, x["text"], newline)
    )
    part_loss_text = F.array_join(extract_loss_texts(text, F.col("loss_spans")), "")
    parsed = formatted.select(
        "conv_id",
        "n_parts",
        F.array(
            F.struct("part", turns.alias("turns"), part_loss_text.alias("loss"))
        ).alias("parts"),
        F.length(text).cast("long").alias("formatted_chars"),
        "escape_level",
    )
    reassembled = (
        parsed.filter("n_parts > 1")
        .groupBy("conv_id", "n_parts")
        .agg(
            F.sort_array(F.flatten(F.collect_list("parts"))),
            F.sum("formatted_chars"),
            F.max("escape_level"),
        )
    )
    conversations = parsed.filter("n_parts = 1").union(reassembled)
    all_turns = F.flatten("parts.turns")
    loss_text = F.array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        _count(all_turns).alias("n_turns"),
        F.sha2(F.array_join(all_turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "escape_level",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on four folds and holding out the fifth."""
    docs = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS
    predictions = LanguageModel.fit(docs.filter(fold != 0)).identify(docs)
    held_out = fold.eqNullSafe(0).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license notices in each document. Base notices are exact matches of `CORE_NOTICES`."""
    core_phrases = [notice.phrase for notice in CORE_NOTICES]
    base_notices = F.filter(
        "notices", lambda x: (x["edits"] == 0) & x["phrase"].isin(core_phrases)
    )
    similarities = F.transform(
        "notices", lambda x: 1 - x["edits"] / F.length(x["phrase"])
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _count(base_notices).alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        _concat_sorted_distinct(base_notices["label"]).alias("base_labels"),
        _concat_sorted_distinct(F.col("notices.label")).alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
        _format_spans(F.col("notices"), "label").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag, overall probability and per-category probabilities."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    examples = with_keyword_categories(
        sample_labelled_examples(docs, labels, ["toxic"])
    )
    scores = ToxicityModel.fit(examples, [*CATEGORY_KEYWORDS, "toxic"]).score(docs)
    return scores.select(
        "doc_id",
        (F.col("p_toxic") >= TOXICITY_THRESHOLD).alias("toxic"),
        F.col("p_toxic").alias("score"),
        *(f"p_{category}" for category in CATEGORY_KEYWORDS),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence and a position within it."""
    return plan_sequences(
        read_table(spark, data_dir, "documents"), Tokenizer.load(spark)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document. Base spans are those that pass format validation."""

    def format_by_kind(spans: Column) -> Column:
        def with_sort_key(span: Column) -> Column:
            return F.struct(
                F.array_position(F.lit(list(PII_KINDS)), span["kind"]),
                span.alias("span"),
            )

        return _format_spans(
            F.sort_array(F.transform(spans, with_sort_key))["span"], "kind"
        )

    def count_verified(kind: str) -> Column:
        return _count(
            F.filter(verified_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    verified_spans = F.filter("spans", lambda span: span["verified"])
    detector = PiiDetector.fit(generate_synthetic_annotations(spark))
    return detector.detect(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_verified, ["email", "ip", "card", "phone"]),
        F.sha2(format_by_kind(verified_spans), 256).alias("base_sha256"),
        format_by_kind(F.col("spans")).alias("spans"),
    )


def _count(values: Column) -> Column:
    return F.size(values).cast("long")


def _concat_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as comma-separated label:start:end entries."""
    return F.array_join(
        F.transform(
            spans, lambda x: F.concat_ws(":", x[label_field], x["start"], x["end"])
        ),
        ",",
    )
