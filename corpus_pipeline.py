"""Five-stage pipeline that converts raw documents into training tokens.

The stages are toxicity filtering, exact deduplication, near-duplicate removal, benchmark
decontamination and tokenization. Each stage is a function of ``(spark, docs, sf_dir)``, where
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.

Every stage except the last filters rows and preserves all input columns, regardless of their
names. Null text is treated as empty, identical rows as duplicates, and empty input produces
empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stallbook.llm.decontamination import drop_contaminated
from stallbook.llm.exact_dedup import drop_exact_duplicates
from stallbook.llm.queries import read_table, tokenize_documents, train_toxicity_model
from stallbook.llm.rows import checkpoint_table
from stallbook.llm.simhash import drop_near_duplicates
from stallbook.llm.toxicity import drop_toxic
from stallbook.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null ids rank last."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Null ids rank last."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, token count, and hashes of the ids and decoded text."""
    return tokenize_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the tokens as Parquet."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training tokens."
    )
    parser.add_argument("--input", required=True, help="folder with the tables")
    parser.add_argument("--output", required=True, help="new folder for the tokens")
    args = parser.parse_args()
    run_pipeline(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
