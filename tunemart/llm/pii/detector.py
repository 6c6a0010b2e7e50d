"""Scoring of candidate PII spans with calibrated boosted trees, and redaction of selected spans."""

from __future__ import annotations

import codecs
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.functions.arrays import let, exclusive_scan
from tunemart.llm.columns import text_or_empty
from tunemart.llm.pii.boosting import BoostedTrees, sigmoid, fit_platt_scaling
from tunemart.llm.pii.candidates import PII_KINDS, find_candidates
from tunemart.storage.scratch import materialize

MAX_PATTERNS = 50_000
TARGET_PRECISION = 0.95
_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree PII classifier with Platt scaling and per-kind probability thresholds."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        annotated_df: DataFrame,
        target_precision: float = TARGET_PRECISION,
        max_patterns: int = MAX_PATTERNS,
    ) -> PiiDetector:
        """Train on `text` and its ground-truth `spans` (kind, start, end).

        A candidate is positive only if it exactly matches a ground-truth span. A quarter of the
        texts are held out for calibration. Each kind's threshold is the lowest probability, at
        least 0.5, at which its held-out candidates reach `target_precision`. If they never do, or
        there are none, only verified spans of that kind are selected.

        Args:
            max_patterns: Maximum distinct feature vectors to train on, most frequent first.
        """
        candidates = annotated_df.select(
            (F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0).alias(
                "held_out"
            ),
            "spans",
            F.inline(find_candidates(text_or_empty())),
        )

        def matches_candidate(span: Column) -> Column:
            same_offsets = (span["start"] == F.col("start")) & (
                span["end"] == F.col("end")
            )
            return same_offsets & (span["kind"] == F.col("kind"))

        is_positive = F.exists("spans", matches_candidate).alias("right")
        labelled_df = materialize(
            candidates.select("held_out", "kind", "features", is_positive), "candidates"
        )
        count_aggs = [F.count("*").alias("count"), F.count_if("right")]

        patterns = (
            labelled_df.filter("NOT held_out").groupBy("features").agg(*count_aggs)
        )
        top_patterns = patterns.orderBy(F.desc("count"), "features").limit(max_patterns)
        trees = BoostedTrees.fit(*_collect_as_arrays(top_patterns))

        margin = F.round(F.expr(trees.margin_sql("features")), 1).alias("margin")
        histogram = (
            labelled_df.filter("held_out").groupBy("kind", margin).agg(*count_aggs)
        )
        kinds, margins, counts, positives = _collect_as_arrays(histogram)
        slope, intercept = fit_platt_scaling(margins, counts, positives)
        bins = np.column_stack(
            [sigmoid(slope * margins + intercept), counts, positives]
        )
        thresholds = {
            x: _select_threshold(bins[np.isin(kinds, x)], target_precision)
            for x in PII_KINDS
        }
        return cls(trees, slope, intercept, thresholds)

    def detect(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, the detected spans and the redacted text for each row.

        Each span has a kind, start and end in code points, a probability, and a verified flag set
        by format validation. Verified spans are always kept. Other spans are kept if they meet
        their kind's threshold and are not nested in another accepted span. For identical offsets,
        the highest probability is preferred. Spans are replaced by `[KIND]` in the redacted text.

        Null and empty texts have no spans and are unchanged. Long texts are never truncated.
        Duplicate rows and rows with null or duplicate ids each produce an output row. Other columns
        are ignored. Empty input produces empty output.
        """
        log_odds = (
            f"{self.slope}D * {self.trees.margin_sql('x.features')} + {self.intercept}D"
        )
        probabilities = F.expr(
            f"transform(candidates, x -> 1 / (1 + exp(-({log_odds}))))"
        )
        thresholds = F.create_map(
            *(F.lit(x) for pair in self.thresholds.items() for x in pair)
        )

        def add_probability(candidate: Column, probability: Column) -> Column:
            return candidate.dropFields("features").withField(
                "probability", probability
            )

        accepted_spans = F.filter(
            F.zip_with("candidates", probabilities, add_probability),
            lambda x: x["verified"] | (x["probability"] >= thresholds[x["kind"]]),
        )
        candidates = docs.select(
            "doc_id", "text", find_candidates(text_or_empty()).alias("candidates")
        )
        detections = candidates.select(
            "doc_id",
            "text",
            _drop_nested_unverified_spans(accepted_spans).alias("spans"),
        )
        return detections.select(
            "doc_id", "spans", redact(F.col("text"), F.col("spans")).alias("redacted")
        )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with `[KIND]`. Spans must be sorted by start and may overlap."""

    def replace_spans(utf32_bytes: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not need to scan the preceding text.
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substr(
                utf32_bytes, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")

        def render_gap_and_label(span: Column, prev_max_end: Column) -> Column:
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["end"] > prev_max_end,
                F.concat(slice_text(prev_max_end, span["start"]), label),
            )

        parts = F.zip_with(
            spans, exclusive_scan(spans["end"], F.greatest), render_gap_and_label
        )
        return F.concat(
            F.array_join(parts, ""),
            slice_text(F.array_max(spans["end"]), F.length(text)),
        )

    utf32_bytes = F.encode(F.make_valid_utf8(text), "UTF-32")
    return F.when(F.size(spans) > 0, let(utf32_bytes, replace_spans)).otherwise(text)


def _drop_nested_unverified_spans(spans: Column) -> Column:
    """Sort spans by start and drop unverified spans contained in another span."""

    def add_sort_key(x: Column) -> Column:
        return F.struct(
            x["start"], -x["end"], ~x["verified"], -x["probability"], x.alias("span")
        )

    def drop_nested(sorted_spans: Column) -> Column:
        def null_if_redundant(span: Column, prev_max_end: Column) -> Column:
            return F.when(span["verified"] | (span["end"] > prev_max_end), span)

        nullable_spans = F.zip_with(
            sorted_spans,
            exclusive_scan(sorted_spans["end"], F.greatest),
            null_if_redundant,
        )
        return F.filter(nullable_spans, lambda span: span.isNotNull())

    return let(F.sort_array(F.transform(spans, add_sort_key))["span"], drop_nested)


def _select_threshold(bins: np.ndarray, target_precision: float) -> float:
    """Return the lowest threshold >= 0.5 that meets `target_precision`, or infinity if none does.

    Each row of `bins` holds a probability, a candidate count and a positive count.
    """
    probs, counts, positives = bins.T
    for threshold in [0.5, *np.sort(probs[probs > 0.5])]:
        selected = probs >= threshold
        if positives[selected].sum() >= target_precision * max(
            counts[selected].sum(), 1
        ):
            return float(threshold)
    return math.inf


def _collect_as_arrays(summary: DataFrame) -> list[np.ndarray]:
    """Collect a bounded-size DataFrame as one array per column, sorting rows for determinism."""
    rows = sorted(summary.collect())
    return [np.array([row[i] for row in rows]) for i in range(len(summary.columns))]
