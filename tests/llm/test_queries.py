"""Test the queries on the sample tables against SQL or plain Python reference implementations."""

import html
import re
from hashlib import sha256

import duckdb
import numpy as np
import pytest

from stallbook.definitions import get_sql_definition
from stallbook.llm import queries
from stallbook.llm.__main__ import main
from tests.llm.corpus import sha256_hex
from tests.llm.test_bpe import reference_token_ids
from tests.llm.test_simhash import reference_fingerprint
from tests.support import assert_same_rows, read_rows, collect_rows


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_groups, queries.repeated_passages]
)
def test_query_matches_sql_definition(spark, sample, query):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM read_parquet('{sample}/documents.parquet')"
    )
    expected = connection.execute(get_sql_definition(query))
    result_df = query(spark, sample)
    assert result_df.columns == [name for name, *_ in expected.description]
    assert_same_rows(result_df.collect(), expected.fetchall())


def test_near_duplicate_groups(spark, sample, texts):
    fingerprints = np.array(
        [reference_fingerprint(text) for text in texts.values()], np.uint64
    )
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    min_ids = np.array(list(texts))
    while (
        (next_ids := np.where(adjacency, min_ids, min_ids.max()).min(axis=1)) < min_ids
    ).any():
        min_ids = next_ids
    result_df = queries.near_duplicate_groups(spark, sample).drop("component_size")
    assert_same_rows(
        collect_rows(result_df),
        zip(texts, map("{:016x}".format, fingerprints), min_ids.tolist()),
    )


def test_token_digests(spark, sample, texts):
    token_ids = {
        doc_id: np.array(reference_token_ids(text), "<u4")
        for doc_id, text in texts.items()
    }
    expected = [
        (n, len(token_ids[n]), sha256(token_ids[n]).hexdigest(), sha256_hex(texts[n]))
        for n in texts
    ]
    assert_same_rows(collect_rows(queries.token_digests(spark, sample)), expected)


def test_document_shards(spark, sample, texts):
    actual = collect_rows(queries.document_shards(spark, sample), "doc_id", "n_bytes")
    assert_same_rows(
        actual, [(doc_id, len(text.encode())) for doc_id, text in texts.items()]
    )


def test_benchmark_contamination(spark, sample, texts):
    def get_ngrams(text: str, n: int) -> set[tuple]:
        words = re.findall(r"\w+", text.casefold())
        return set(zip(*(words[k:] for k in range(n))))

    def find_overlapping_ids(n: int) -> set[int]:
        items = read_rows(sample, "benchmark")
        benchmark_ngrams = set().union(*(get_ngrams(item["text"], n) for item in items))
        return {
            doc_id
            for doc_id, text in texts.items()
            if get_ngrams(text, n) & benchmark_ngrams
        }

    actual = queries.benchmark_contamination(spark, sample).collect()
    assert len(actual) == len(texts)
    assert (
        set()
        < find_overlapping_ids(10)
        <= {row.doc_id for row in actual if row.contaminated}
        <= find_overlapping_ids(6)
    )


def test_url_verdicts(spark, large_sample):
    actual = queries.url_verdicts(spark, large_sample).collect()
    assert len(actual) == len(read_rows(large_sample, "pages"))
    for row in actual:
        matching_rules = [
            (host + path, verdict)
            for host, path, verdict in queries.URL_POLICY
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        is_spam = not set(re.findall("[a-z]+", row.host)).isdisjoint(
            queries.SPAM_HOST_WORDS
        )
        fallback = (None, "block" if is_spam else "allow")
        assert (row.rule, row.verdict) == max(
            matching_rules, key=lambda r: len(r[0]), default=fallback
        )


def test_page_texts(spark, sample):
    def extract_article_text(page_html: str) -> str:
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    expected = [
        (
            row["page_id"],
            row["url"],
            text := extract_article_text(row["html"]),
            len(text),
        )
        for row in read_rows(sample, "pages")
    ]
    result_df = queries.page_texts(spark, sample)
    assert_same_rows(
        collect_rows(result_df, "page_id", "url", "text", "n_chars"), expected
    )


def test_cli_writes_query_result(spark, sample, tmp_path):
    main(
        [
            "formatted_conversations",
            "--input",
            sample,
            "--output",
            str(tmp_path / "chats"),
        ]
    )
    written_ids = [
        row.conv_id for row in spark.read.parquet(str(tmp_path / "chats")).collect()
    ]
    assert sorted(written_ids) == sorted(
        {row["conv_id"] for row in read_rows(sample, "conversations")}
    )
