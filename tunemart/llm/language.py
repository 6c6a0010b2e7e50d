"""Language identification by cross-parsing entropy.

Each language is modelled as a suffix automaton over its exemplar, a sample of its labelled text. A
document is greedily split into the longest phrases found in each exemplar, and the correct language
needs the fewest. Counts are normalised to bits: each phrase costs a pointer into the exemplar plus a
length (Ziv and Merhav, "A Measure of Relative Entropy Between Individual Sequences", 1993).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.llm.batches import (
    NORMALISATION_TABLE,
    SPACE,
    normalise_bytes,
    shards,
    to_struct_array,
)
from tunemart.llm.columns import text_or_empty
from tunemart.llm.cross_parsing import CrossParser, build_suffix_automaton
from tunemart.operators.ranking import top_n_per_group
from tunemart.storage.scratch import materialize

UNDETERMINED_LANGUAGE = "und"
PASSAGE_CHARS = 256
PASSAGES_PER_LANGUAGE = 256
MODEL_BYTES = 1 << 20
_LENGTH_BITS = 8
_LETTERS_ONLY_TABLE = re.sub(rb"[0-9]", b" ", NORMALISATION_TABLE)


@dataclass(frozen=True)
class LanguageModel:
    """The suffix automaton and per-phrase cost in bits for each language, sorted by language name."""

    languages: list[str]
    automata: list[np.ndarray]
    phrase_bits: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        passages_per_language: int = PASSAGES_PER_LANGUAGE,
        passage_chars: int = PASSAGE_CHARS,
        model_bytes: int = MODEL_BYTES,
    ) -> LanguageModel:
        """Fit the model on a bounded sample of each `lang` that has a `text` containing a letter.

        The sample depends only on the set of distinct texts, not on row order, ids or duplicates.

        Args:
            passages_per_language: Maximum number of texts sampled per language, one passage each.
            passage_chars: Passage length in characters. The start offset comes from the text's hash.
            model_bytes: Maximum total exemplar size across all languages. Each exemplar byte costs
                at most 36 broadcast bytes, and 8 times the alphabet size in each task's tables.
        """
        sample_df = _sample_passages(
            labelled_docs, passages_per_language, passage_chars
        )
        sample_df = materialize(sample_df, "passages")
        bytes_per_language = model_bytes // max(
            sample_df.select("lang").distinct().count(), 1
        )

        def build_automaton(passages: pa.Table) -> pa.Table:
            content, _ = _normalise_texts(
                passages.sort_by("place")["passage"].combine_chunks()
            )
            exemplar = content[:bytes_per_language].tobytes()
            edges = build_suffix_automaton(exemplar).tobytes()
            return pa.table(
                dict(lang=passages["lang"][:1], size=[len(exemplar)], edges=[edges])
            )

        automata_df = sample_df.groupBy("lang").applyInArrow(
            build_automaton, "lang string, size long, edges binary"
        )
        rows = sorted(automata_df.collect())
        return cls(
            [row["lang"] for row in rows],
            [np.frombuffer(row["edges"], np.int32).reshape(-1, 3) for row in rows],
            np.log2([row["size"] + 1 for row in rows]) + _LENGTH_BITS,
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each row, returning doc_id, lang_pred, score and bits_per_byte.

        The score, from 0 to 1, is the fraction of bits saved relative to the second-best language,
        or 1 if the model has only one language. Ties are broken by language name.

        Text that is null, empty or has no letters is labelled `und` with score 0, as is all text if
        the model has no languages. Text is never truncated. Duplicate rows and null or duplicate
        ids each produce an output row. Other columns are ignored, and empty input produces empty
        output.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED_LANGUAGE).alias("lang_pred"),
            F.lit(0.0).alias("score"),
            F.lit(None).cast("double").alias("bits_per_byte"),
        )
        if not self.languages:
            return docs.select("doc_id", undetermined.alias("best")).select(
                "doc_id", "best.*"
            )
        automata = docs.sparkSession.sparkContext.broadcast(self.automata)
        languages = self.languages
        phrase_bits = self.phrase_bits

        @F.arrow_udf("struct<lang_pred: string, score: double, bits_per_byte: double>")
        def cross_parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            parser = CrossParser(automata.value)
            for texts in batches:
                predictions = [
                    _predict_languages(shard, parser, languages, phrase_bits)
                    for shard in shards(texts)
                ]
                yield pa.concat_arrays(predictions)

        parsed = cross_parse(F.make_valid_utf8(text_or_empty()))
        prediction = F.when(_has_letter(), parsed).otherwise(undetermined)
        return docs.select("doc_id", prediction.alias("best")).select(
            "doc_id", "best.*"
        )


def _predict_languages(
    texts: pa.Array, parser: CrossParser, languages: list[str], phrase_bits: np.ndarray
) -> pa.Array:
    content, ends = _normalise_texts(texts)
    bits = parser.count_phrases(content, ends) * phrase_bits
    best_bits, second_best_bits = np.sort(
        np.pad(bits, ((0, 0), (0, 1)), constant_values=np.inf)
    )[:, :2].T
    return to_struct_array(
        lang_pred=pa.array(languages).take(bits.argmin(axis=1)),
        score=1 - best_bits / second_best_bits,
        bits_per_byte=best_bits / np.diff(ends, prepend=0),
    )


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse each run of ASCII non-letters into one space.

    Returns the concatenated bytes and the end offset of each text.
    """
    content, ends = normalise_bytes(
        pc.utf8_lower(texts).cast(pa.binary()), _LETTERS_ONLY_TABLE
    )
    is_space = content == SPACE
    is_redundant = is_space & np.append(is_space[1:], False)
    is_redundant[ends - 1] = False
    return content[~is_redundant], ends - np.searchsorted(
        np.flatnonzero(is_redundant), ends
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_passages(
    labelled_docs: DataFrame, limit: int, passage_chars: int
) -> DataFrame:
    """Return lang, passage and place for the `limit` lowest-hash distinct texts per language."""
    text_hash = F.xxhash64("text")
    start = F.pmod(
        text_hash, F.greatest(F.length("text") - passage_chars + 1, F.lit(1))
    ).cast("int")
    passages_df = labelled_docs.filter(
        F.col("lang").isNotNull() & _has_letter()
    ).select(
        F.col("lang").cast("string"),
        text_hash.alias("rank"),
        F.make_valid_utf8(F.substr("text", start + 1, F.lit(passage_chars))).alias(
            "passage"
        ),
    )

    def select_partition_top_n(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        top_n: list[pd.DataFrame] = []
        for batch in batches:
            distinct_pdf = pd.concat([*top_n, batch]).drop_duplicates(["lang", "rank"])
            top_n = [distinct_pdf.sort_values("rank").groupby("lang").head(limit)]
        yield from top_n

    candidates_df = passages_df.mapInPandas(
        select_partition_top_n, passages_df.schema
    ).distinct()
    return top_n_per_group(candidates_df, ["lang"], ["rank", "passage"], limit)
