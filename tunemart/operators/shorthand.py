"""Dictionary encoding of frequent strings to reduce shuffle size."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.operators.joins import get_broadcast_threshold, can_broadcast
from tunemart.operators.skew import SAMPLE_FRACTION
from tunemart.session import create_literal_df

_CODES = "shorthand_codes"
_CODE = "shorthand_code"
_TEXT = "shorthand_text"
_CODE_BITS = 12
_MAX_CODE = (1 << _CODE_BITS) - 1


@dataclass(frozen=True)
class DictionaryEncoding:
    """Encodes the most frequent strings of up to five columns as codes packed into one bigint.

    Strings not in `texts` stay in their column, so the dictionary's contents do not affect results.
    """

    texts: Mapping[str, Sequence[str]]

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> DictionaryEncoding:
        """Build an encoding from a sample; empty if `df` is small or broadcasting is disabled."""
        if len(columns) * _CODE_BITS > 64:
            raise ValueError(
                f"the codes of {len(columns)} columns do not fit one number"
            )
        if (
            not columns
            or get_broadcast_threshold(df.sparkSession) < 0
            or can_broadcast(df)
        ):
            return cls({})

        def get_frequent_values(column: str) -> list[str]:
            counts = (
                df.select(column)
                .dropna()
                .sample(SAMPLE_FRACTION, 0)
                .groupBy(column)
                .count()
            )
            return [
                value for value, _ in counts.orderBy(F.desc("count")).take(_MAX_CODE)
            ]

        return cls({column: get_frequent_values(column) for column in columns})

    def shorten(self, df: DataFrame) -> DataFrame:
        """Replace strings found in the dictionary with null and add a column of packed codes."""
        if not self.texts:
            return df
        df = df.withColumn(_CODES, F.expr("0L"))
        for index, (column, values) in enumerate(self.texts.items()):
            entries = (
                {_TEXT: x, _CODE: n << index * _CODE_BITS}
                for n, x in enumerate(values, 1)
            )
            lookup_df = create_literal_df(
                df.sparkSession, entries, f"{_TEXT} string, {_CODE} bigint"
            )
            updates = {
                column: F.when(F.col(_CODE).isNull(), F.col(column)),
                _CODES: F.col(_CODES) + F.zeroifnull(_CODE),
            }
            joined = df.join(
                F.broadcast(lookup_df), F.col(column) == F.col(_TEXT), "left"
            )
            df = joined.withColumns(updates).drop(_TEXT, _CODE)
        return df

    def expand(self, df: DataFrame) -> DataFrame:
        """Decode the strings encoded by `shorten` and drop the column of packed codes."""
        for index, (column, values) in enumerate(self.texts.items()):
            dictionary = F.from_json(
                F.lit(json.dumps([None, *values])), "array<string>"
            )
            code = F.shiftright(_CODES, index * _CODE_BITS).bitwiseAND(_MAX_CODE)
            df = df.withColumn(
                column, F.coalesce(column, F.get(dictionary, code.cast("int")))
            )
        return df.drop(_CODES)


NO_DICTIONARY_ENCODING = DictionaryEncoding({})
