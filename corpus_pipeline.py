"""Pipeline that cleans, deduplicates and packs raw documents into training sequences.

Each stage has the signature (spark, docs, sf_dir) and processes the full output of the previous
stage. All stages except the last preserve the input schema, including extra columns. Texts are
never truncated, and empty input produces an empty result.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tunemart.llm.decontamination import drop_contaminated
from tunemart.llm.line_dedup import drop_repeated_lines
from tunemart.llm.packing import plan_sequences
from tunemart.llm.quality import drop_low_quality
from tunemart.llm.queries import read_table
from tunemart.llm.simhash import drop_near_duplicates
from tunemart.llm.tokens import Tokenizer
from tunemart.session import build_session
from tunemart.storage.paths import SharedPath
from tunemart.storage.scratch import scratch_location, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a host where most documents fail.

    Null and empty texts fail. Documents with a null source skip the host-level check. Duplicate
    rows are kept or dropped together.
    """
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, and drop documents left empty.

    Null and empty texts pass through unchanged. Null IDs sort last, and duplicate rows are treated
    as one document.
    """
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each group of SimHash near-duplicates.

    Null and empty texts form one group. Duplicate rows are reduced to a single row.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark table in `sf_dir`.

    Null and empty texts never match. Each row is evaluated independently, regardless of its ID.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token of the remaining documents to a position in a training sequence.

    A null or empty text yields only the end-of-text token. Duplicate rows are each packed.
    """
    return plan_sequences(docs, Tokenizer.load(spark))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`.

    Each stage's output is checkpointed to Parquet, so losing an executor only recomputes part of
    one stage. A stage's scratch tables are deleted as soon as its output is written.

    Args:
        output_dir: Directory that stores each stage's output under the stage name. A rerun skips
            completed stages and fails rather than overwrite partial output. Defaults to a scratch
            location.
    """
    docs = read_table(spark, sf_dir, "documents")
    root = output_dir or scratch_location(spark, "corpus")
    for name, stage in STAGES:
        stage_dir = SharedPath(spark, root) / name
        if not (stage_dir / "_SUCCESS").exists():
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(str(stage_dir))
        docs = spark.read.parquet(str(stage_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "data", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a folder for the result of each stage")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
