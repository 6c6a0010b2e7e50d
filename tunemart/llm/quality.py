"""Document-level and host-level quality filters.

Hosts that mostly serve low-quality content also serve bad documents that no rule catches, so rule
failures are aggregated by host. Each host's failure rate is shrunk towards the mean across hosts,
using a beta prior estimated from all of them, so that a small host is not rejected for a few bad
pages. The host results are then joined back to the documents. Only built-in Spark functions are
used.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.functions.arrays import array_sum, index_range, let
from tunemart.llm.columns import WORD_PATTERN, row_struct, text_or_empty
from tunemart.operators.joins import lookup_join
from tunemart.storage.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5
# Prior strength, in documents. The lower bound matches a uniform prior. The upper bound lets one
# large bad host stand out when all others are similar. Strength is also capped at the sample size.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)
# Posterior standard deviations by which a host's failure rate must exceed the threshold.
_CONFIDENCE_Z_SCORE = 2
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#]*?)\.?(?::[0-9]+)?(?:[/?#]|$)"


@dataclass(frozen=True)
class QualityRules:
    """Rejection thresholds. `max_host_failure_rate` applies to hosts, the rest to documents."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5

    def failed_rules(self) -> Column:
        """Return the names of the rules a document fails, based on its metric columns."""
        n_words = F.col("n_words")
        n_lines = F.col("n_lines")
        min_length, max_length = self.mean_word_length
        violations = {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": F.col("n_dup_lines")
            > self.max_duplicate_line_share * n_lines,
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }
        return F.array_compact(
            F.array(
                *(F.when(condition, name) for name, condition in violations.items())
            )
        )


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on host failure rates, defined by its mean and a pseudo-count of documents."""

    mean: float
    documents: float

    @classmethod
    def estimate(cls, hosts: DataFrame) -> BetaPrior:
        """Estimate the prior by the method of moments, weighting all hosts equally.

        Rates of small hosts vary from sampling noise; only excess variance counts towards the prior.
        """
        host_size = F.col("n_docs")
        rate = F.col("n_failed") / host_size
        moments = hosts.agg(
            F.avg(rate), F.var_pop(rate), F.avg(1 / host_size), F.sum(host_size)
        )
        mean, variance, mean_inverse_size, n_docs = (
            value or 0.0 for value in moments.first()
        )
        min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
        if mean in (0.0, 1.0) or mean_inverse_size == 1.0:
            return cls(mean, min_strength)
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        strength = 1 / correlation - 1 if correlation > 0 else max_strength
        return cls(mean, min(max(strength, min_strength), max_strength, n_docs))

    def posterior(self, n_failed: Column, n_docs: Column) -> tuple[Column, Column]:
        """Return the posterior mean and standard deviation of a host's failure rate."""
        effective_count = n_docs + self.documents
        rate = (n_failed + self.mean * self.documents) / effective_count
        return rate, F.sqrt(rate * (1 - rate) / (effective_count + 1))


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_column: str = "source"
) -> DataFrame:
    """Return the quality metrics, failed rules, host result and `kept` flag for each row.

    Words are split on ASCII whitespace. The metrics are n_words, word_chars, n_symbols, n_lines
    (lines with a word), n_dup_lines (duplicates of an earlier line) and n_repeat_words (words in a
    repeated 5-gram). A row is kept if it passes every rule and its host's smoothed failure rate is
    not significantly above the threshold. `host_column` holds a URL, domain or name.

    Null text is treated as empty and fails as too short. Texts are never truncated. Rows without
    a host are evaluated on the document rules only. Duplicate rows and rows with null or duplicate
    ids are each counted and returned. A value equal to a threshold passes. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    return _apply_quality_rules(docs, F.col("doc_id"), rules, host_column)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_column: str = "source"
) -> DataFrame:
    """Return the rows that `evaluate_documents` marks as kept, with all original columns."""
    return (
        _apply_quality_rules(docs, row_struct(), rules, host_column)
        .filter("kept")
        .select("row.*")
    )


def extract_host(url: Column) -> Column:
    """Extract the lowercase host from a URL or domain, without `www.` or port; null if absent."""
    host = F.regexp_extract(F.lower(F.trim(url.cast("string"))), _HOST_PATTERN, 1)
    return F.nullif(host, F.lit(""))


def evaluate_hosts(doc_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate failed_rules by host, returning host, host_failure_rate and host_rejected."""
    by_host = doc_results.filter(F.col("host").isNotNull()).groupBy("host")
    n_failed = F.count_if(F.size("failed_rules") > 0)
    counts = by_host.agg(F.count("*").alias("n_docs"), n_failed.alias("n_failed"))
    hosts = materialize(counts, "hosts")
    rate, stddev = BetaPrior.estimate(hosts).posterior(
        F.col("n_failed"), F.col("n_docs")
    )
    is_rejected = rate - _CONFIDENCE_Z_SCORE * stddev > max_failure_rate
    return hosts.select(
        "host", rate.alias("host_failure_rate"), is_rejected.alias("host_rejected")
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough: Column, rules: QualityRules, host_column: str
) -> DataFrame:
    """Apply the rules, materializing metrics once for both the host aggregation and the join."""
    metrics = docs.select(
        passthrough,
        extract_host(F.col(host_column)).alias("host"),
        F.inline(_compute_metrics(text_or_empty())),
    )
    doc_results = materialize(
        metrics.withColumn("failed_rules", rules.failed_rules()), "measured"
    )
    joined = lookup_join(
        doc_results, evaluate_hosts(doc_results, rules.max_host_failure_rate), ["host"]
    )
    host_rejected = F.coalesce("host_rejected", F.lit(False))
    passes_checks = (F.size("failed_rules") == 0) & ~host_rejected
    return joined.withColumns({"host_rejected": host_rejected, "kept": passes_checks})


def _compute_metrics(text: Column) -> Column:
    """Return a single-element array holding a struct of the text's quality metrics."""

    def build_metrics(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(_word_ngrams(words), _count_words_in_repeated_ngrams),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return F.transform(
        F.array(F.struct(words.alias("words"), lines.alias("lines"))), build_metrics
    )


def _word_ngrams(words: Column) -> Column:
    """Build n-grams of `REPEAT_WINDOW` words. `concat_ws` is much slower inside array functions."""

    def ngram_at(start: Column) -> Column:
        return F.concat(
            *chain(*((words[start + i], F.lit(" ")) for i in range(REPEAT_WINDOW)))
        )

    return F.transform(index_range(F.size(words) - (REPEAT_WINDOW - 1)), ngram_at)


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes duplicate n-grams adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return array_sum(F.transform(starts, count_new_words))

    indexed_ngrams = F.transform(
        windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    starts = let(F.sort_array(indexed_ngrams), find_duplicate_starts)
    return F.when(all_distinct, 0).otherwise(let(starts, count_covered_words))
