"""Toxicity scoring with a classifier chain.

Each category's linear model also takes the earlier categories as inputs. Spark counts words and
stems in a bounded sample of labelled documents and selects those associated with any category. The
chain is fitted on that small matrix (Read et al., "Classifier Chains for Multi-label
Classification", 2011), and scores the corpus in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.llm.batches import (
    expand_ranges,
    tokenize_words,
    group_into_lists,
    shards,
    to_struct_array,
)
from tunemart.llm.chains import (
    CategoryClassifier,
    SparseBinaryMatrix,
    fit_chain,
    predict_chain,
)
from tunemart.llm.columns import text_or_empty
from tunemart.operators.ranking import top_n_per_group
from tunemart.storage.scratch import materialize

MAX_EXAMPLES = 20_000
MAX_FEATURES = 2048
STEM_LENGTHS = range(3, 9)
# Common English keywords used to categorize texts that are already labelled toxic.
CATEGORY_KEYWORDS = {
    "profanity": ("ass", "bastard", "bitch", "crap", "damn", "fuck", "fucking", "shit"),
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "degradation": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("hurt", "kill", "murder", "shoot", "stab", "strangle"),
}
# Chi-squared critical value for p = 1e-5.
_MIN_CHI_SQUARED = 19.5
_MIN_DOCUMENTS = 3
# Minimum factor by which a feature must raise a category's odds. In a large sample even common
# words are statistically significant; they would fill most of the matrix without adding signal.
_MIN_ODDS_RATIO = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier chain: ordered categories, a classifier for each, and the vocabulary."""

    categories: list[str]
    links: list[CategoryClassifier]
    vocabulary: list[str]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        categories: Sequence[str],
        max_features: int = MAX_FEATURES,
        n_folds: int = 3,
        l1: float = 0.5,
    ) -> ToxicityModel:
        """Fit a chain on the output of `sample_labelled_examples`, after deduplicating it.

        Args:
            categories: Binary (0/1) label columns, in chain order. A null label excludes the row
                from that category only. A category with no positive examples is never predicted.
            max_features: Maximum number of words and stems in the vocabulary.
            n_folds: Number of folds used for out-of-fold predictions.
            l1: L1 penalty: the evidence, in documents, a feature needs to get a nonzero weight.
        """
        labels = F.array(*(F.col(name).cast("double") for name in categories))
        examples = examples.select(
            _valid_utf8_bytes().alias("text"), labels.alias("labels")
        ).distinct()
        vocabulary = _select_features(examples, len(categories), max_features)

        @F.arrow_udf("array<int>")
        def vectorize(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _to_feature_lists(_build_presence_matrix(x, vocabulary))
                    for x in shards(texts)
                ]
            )

        encoded = examples.select(
            F.xxhash64("text").alias("hash"), vectorize("text"), "labels"
        )
        hashes, features, labels = (
            x.combine_chunks() for x in encoded.toArrow().sort_by("hash")
        )
        rows = pc.list_parent_indices(features).to_numpy()
        columns = features.flatten().to_numpy()
        presence = SparseBinaryMatrix.of(
            rows, columns, len(hashes) + 1, len(vocabulary)
        )
        # Append an empty, all-negative example so the model is well defined without training data.
        targets = np.append(labels.flatten().to_numpy(False), np.zeros(len(categories)))
        fold_ids = np.append(hashes.to_numpy() % n_folds, 0)
        classifiers, _ = fit_chain(
            presence, targets.reshape(-1, len(categories)), fold_ids, l1
        )

        active_features = np.flatnonzero(
            np.any([clf.weights for clf in classifiers], axis=0)
        )
        classifiers = [
            CategoryClassifier(clf.weights[active_features], clf.chain_weights)
            for clf in classifiers
        ]
        return cls(
            list(categories),
            classifiers,
            [vocabulary[feature] for feature in active_features],
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id and one probability column per category, p_<category>, for each row.

        Null and empty texts have no features and get the chain's baseline probabilities. Texts
        are never truncated. Duplicate rows and rows with null or duplicate ids are each returned.
        Other columns are ignored. Empty input returns an empty DataFrame.
        """
        names = [f"p_{category}" for category in self.categories]
        classifiers = self.links
        vocabulary = self.vocabulary

        @F.arrow_udf(", ".join(f"`{name}` double" for name in names))
        def predict(texts: pa.Array) -> pa.Array:
            probs = [
                predict_chain(classifiers, _build_presence_matrix(x, vocabulary))
                for x in shards(texts)
            ]
            return to_struct_array(**dict(zip(names, np.concatenate(probs).T)))

        return docs.select("doc_id", predict(_valid_utf8_bytes()).alias("p")).select(
            "doc_id", "p.*"
        )


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_columns: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Sample up to `max_examples` documents by doc_id hash, returning text and `label_columns`.

    Label rows with a null id or all-null labels are ignored. Conflicting labels resolve to the
    maximum. If several texts share an id, the one with the lowest hash is used.
    """
    valid_labels = labels.dropna(subset=["doc_id"]).dropna(
        how="all", subset=list(label_columns)
    )
    by_id = valid_labels.groupBy("doc_id").agg(
        *(F.max(name).cast("int").alias(name) for name in label_columns)
    )
    sample = by_id.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = top_n_per_group(texts, ["doc_id"], [F.xxhash64("text")], 1).select(
        "text", *label_columns
    )
    return materialize(examples, "examples")


def with_keyword_categories(
    examples: DataFrame, keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS
) -> DataFrame:
    """Derive category labels from `toxic`: a toxic text gets each category with a keyword match."""

    def derive_label(words: Sequence[str]) -> Column:
        has_keyword = text_or_empty().rlike(
            rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b"
        )
        return F.when(F.col("toxic") == 1, has_keyword.cast("int")).otherwise(
            F.col("toxic")
        )

    return examples.withColumns(
        {category: derive_label(words) for category, words in keywords.items()}
    )


def _valid_utf8_bytes() -> Column:
    return F.make_valid_utf8(text_or_empty()).cast("binary")


def _select_features(examples: DataFrame, n_categories: int, limit: int) -> list[str]:
    """Select the features most positively associated with any category, ranked by chi-squared.

    Among features that occur in exactly the same texts, only the longest is kept, so a stem is
    selected only if it generalizes beyond a single word.
    """
    labels = [
        F.zeroifnull(F.col("labels")[i]).alias(f"in_{i}") for i in range(n_categories)
    ]
    checksum = F.crc32("text").cast("double").alias("checksum")
    texts = examples.select("text", checksum, F.lit(1.0).alias("n"), *labels)
    sum_columns = texts.columns[1:]
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in sum_columns]
    _, n_texts, *positives = texts.agg(*sums).first()
    schema = ", ".join(["name string", *(f"{name} double" for name in sum_columns)])
    counts = texts.mapInArrow(_sum_by_feature, schema).groupBy("name").agg(*sums)

    def chi_squared(index: int) -> Column:
        n = F.col("n")
        observed = F.col(f"in_{index}")
        rate = positives[index] / max(n_texts, 1)
        excess = F.greatest(observed - n * rate - 0.5, F.lit(0))
        variance = n * (1 - n / max(n_texts, 1)) * rate * (1 - rate)
        meets_odds_ratio = (
            observed * (1 - rate) >= _MIN_ODDS_RATIO * (n - observed) * rate
        )
        is_informative = meets_odds_ratio & (observed >= _MIN_DOCUMENTS)
        return F.when(is_informative, F.try_divide(excess * excess, variance))

    max_chi_squared = F.greatest(
        F.lit(0), *map(chi_squared, range(n_categories))
    ).alias("strength")
    longest_name = F.max_by(
        "name", F.struct(F.length(F.replace("name", F.lit("-"))), "name")
    )
    selected = (
        counts.select("*", max_chi_squared)
        .filter(F.col("strength") >= _MIN_CHI_SQUARED)
        .groupBy("checksum", "n", "strength")
        .agg(longest_name.alias("name"))
    )
    return [
        row["name"] for row in selected.orderBy(F.desc("strength"), "name").take(limit)
    ]


def _sum_by_feature(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each feature in a shard, sum the non-text columns over the texts that contain it."""
    for batch in batches:
        values = batch.drop_columns("text")
        for texts in shards(batch["text"]):
            names, presence = _extract_features(texts)
            sums = [
                presence.sums_by_feature(column.to_numpy()) for column in values.columns
            ]
            yield pa.record_batch(
                [names, *np.array(sums, float)], ["name", *values.column_names]
            )
            values = values.slice(len(texts))


def _extract_features(texts: pa.Array) -> tuple[pa.Array, SparseBinaryMatrix]:
    """Return all feature names in `texts` and the binary document-term matrix."""
    terms = _TermFeatures(texts)
    encoded = terms.names.dictionary_encode()
    return encoded.dictionary, terms.presence(encoded.indices, len(encoded.dictionary))


def _build_presence_matrix(
    texts: pa.Array, vocabulary: list[str]
) -> SparseBinaryMatrix:
    terms = _TermFeatures(texts)
    feature_ids = pc.index_in(terms.names, pa.array(vocabulary, pa.string()))
    return terms.presence(feature_ids, len(vocabulary))


def _to_feature_lists(presence: SparseBinaryMatrix) -> pa.Array:
    row_order = np.argsort(presence.rows, kind="stable")
    features = pa.array(presence.features[row_order], pa.int32())
    return group_into_lists(features, presence.rows[row_order], presence.n_rows)


class _TermFeatures:
    """Term features for a batch of texts: each distinct word and its hyphen-suffixed stems.

    A stem is a proper prefix, which lets inflections and compounds share a feature.
    """

    def __init__(self, texts: pa.Array):
        words = tokenize_words(texts)
        encoded = words.values.dictionary_encode()
        self._n_texts = len(texts)
        self._owners = words.owners
        self._word_numbers = encoded.indices.to_numpy()
        distinct = encoded.dictionary.cast(pa.string())
        lengths = pc.utf8_length(distinct).to_numpy()
        ids_by_stem_size = {
            size: np.flatnonzero(lengths > size) for size in STEM_LENGTHS
        }
        stems = (
            pc.utf8_slice_codeunits(distinct.take(x), 0, size)
            for size, x in ids_by_stem_size.items()
        )
        hyphenated = (pc.binary_join_element_wise(stem, "-", "") for stem in stems)
        self.names = pa.concat_arrays([distinct, *hyphenated])
        self._n_words = len(distinct)
        self._word_of_name = np.concatenate(
            [np.arange(len(distinct)), *ids_by_stem_size.values()]
        )

    def presence(self, feature_ids: pa.Array, n_features: int) -> SparseBinaryMatrix:
        """Build the binary document-term matrix from each name's feature id, skipping nulls."""
        word_ids = self._word_of_name[feature_ids.is_valid().to_numpy(False)]
        features = feature_ids.drop_null().to_numpy()[
            np.argsort(word_ids, kind="stable")
        ]
        offsets = np.append(
            0, np.cumsum(np.bincount(word_ids, minlength=self._n_words))
        )
        positions, entries = expand_ranges(
            offsets[self._word_numbers], offsets[self._word_numbers + 1]
        )
        return SparseBinaryMatrix.of(
            self._owners[positions], features[entries], self._n_texts, n_features
        )
