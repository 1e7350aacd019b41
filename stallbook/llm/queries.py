"""Queries that apply the operators to tables stored in a folder as ``<table>.parquet``.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
Large outputs are reported as SHA-256 digests so that runs are easy to compare.
"""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bool_or,
    col,
    crc32,
    greatest,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    trim,
)

from stallbook.llm import bpe
from stallbook.llm.chat import format_conversations
from stallbook.llm.decontamination import detect_contamination
from stallbook.llm.exact_dedup import find_exact_duplicates
from stallbook.llm.html_extraction import extract_main_text
from stallbook.llm.rows import as_utf8_bytes, as_valid_text
from stallbook.llm.sharding import write_shards
from stallbook.llm.simhash import find_near_duplicates
from stallbook.llm.substring_dedup import remove_duplicate_spans
from stallbook.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from stallbook.llm.url_filter import classify_urls, mine_rules, url_path, url_tokens
from stallbook.operators.joins import lookup_join
from stallbook.session import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"

# Explicit URL rules as (host, path, verdict).
URL_POLICY = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Host keywords that label a page as unwanted when mining URL rules.
SPAM_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its near-duplicate group's smallest id."""
    groups = find_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_shards(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the documents as shards and return each document's shard assignment.

    ``output`` must be a new folder, and defaults to one under the checkpoint folder.
    """
    sharded = write_shards(
        read_table(spark, folder, "documents"), output or new_scratch_path(spark)
    )
    return sharded.select(
        "doc_id",
        "shard",
        (length("shard") - 1).alias("depth"),
        octet_length(as_utf8_bytes("text")).cast("long").alias("n_bytes"),
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return tokenize_documents(
        read_table(spark, folder, "documents"), tokenizer_dir
    ).drop("token_ids")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents, returning the ``token_digests`` columns and the packed ``token_ids``.

    ``tokenizer_dir`` contains the vocabulary and defaults to the ``TOKENIZER_DIR`` environment
    variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return bpe.encode(docs, path, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words in duplicate spans and a digest of the remaining words."""
    deduplicated = remove_duplicate_spans(read_table(spark, folder, "documents"))
    normalized = trim(regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document is retained."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document contains benchmark items, and which ones."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, benchmark)


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text, with the spans that contribute to the loss."""
    return format_conversations(read_table(spark, folder, "conversations"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by ``URL_POLICY``, falling back to rules mined from ``label_urls``."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    mined_rules = mine_rules(label_urls(pages, read_table(spark, folder, "labels")))
    policy_rules = pa.table(list(zip(*URL_POLICY)), names=["host", "path", "verdict"])
    return classify_urls(pages, spark.createDataFrame(policy_rules), mined_rules).drop(
        "url"
    )


def label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each page's ``url`` with an ``unwanted`` label, which is null if unknown.

    A trailing number in the path is treated as a document id, and the page is unwanted if that
    document is labelled toxic or low quality. Pages whose host contains one of the
    ``SPAM_HOST_WORDS`` are also unwanted.
    """
    path_id = regexp_extract(
        url_path(as_valid_text("url")), r"/(\d++)(?:/|\.\w++)?$", 1
    )
    page_docs = pages.select("url", path_id.try_cast("long").alias("doc_id"))
    is_bad = greatest(col("toxic") == 1, col("quality") == 0)
    doc_labels = labels.groupBy("doc_id").agg(bool_or(is_bad).alias("bad"))
    spam_tokens = lit([f"host:{word}" for word in SPAM_HOST_WORDS])
    is_spam = arrays_overlap(url_tokens(as_valid_text("url")), spam_tokens)
    return lookup_join(page_docs, doc_labels, "doc_id").select(
        "url", (is_spam | col("bad")).alias("unwanted")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_shared_lines", "n_marked_lines"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity ``score``, ``predicted`` label and ``held_out`` flag."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(docs, train_toxicity_model(spark, folder)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labels, holding out a quarter for evaluation."""
    train_labels = read_table(spark, folder, "labels").filter(~_is_holdout())
    return fit_toxicity(read_table(spark, folder, "documents"), train_labels)


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
