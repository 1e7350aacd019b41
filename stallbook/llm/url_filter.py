"""URL filtering with allow/block lists and association rules mined from labelled URLs.

FP-growth finds the token itemsets that are frequent among unwanted URLs. Those with sufficient
support, confidence and lift become rules. An inverted index keys each rule by its rarest token,
so a URL is checked against only the few rules that could match it.

A URL's host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
path follows, up to ``?`` or ``#``. A null URL or one without ``://`` has no host, path or tokens,
and is allowed. Each distinct URL is processed only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    bit_get,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    forall,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stallbook.llm.rows import checkpoint_table, unique_column_name, as_valid_text
from stallbook.operators.joins import lookup_join, join_small_lookup
from stallbook.operators.reshape import create_empty_df
from stallbook.session import shuffle_partitions

MINED_RULES_SCHEMA = (
    "needed array<string>, anchor string, support double, confidence double"
)
_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds that determine which token itemsets become rules.

    A rule has at most ``max_rule_tokens`` tokens. It must match at least ``min_urls`` unwanted
    URLs, making up at least ``min_support`` of all labelled URLs. The unwanted fraction of its
    labelled matches must be at least ``min_confidence``, and ``min_lift`` times the base rate.

    FP-growth enumerates every subset of a frequent itemset, regardless of length. URLs with more
    than ``basket_tokens`` frequent tokens therefore have their short subsets counted level-wise
    instead. This bounds the cost without affecting the resulting rules.
    """

    min_support: float = 0.0005
    min_urls: int = 5
    min_confidence: float = 0.9
    min_lift: float = 1.2
    max_rule_tokens: int = 3
    basket_tokens: int = 10


def mine_rules(
    labelled_urls: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine blocking rules from a DataFrame with ``url`` and boolean ``unwanted`` columns.

    The result has ``MINED_RULES_SCHEMA``. Rules subsumed by a more general rule are pruned. Null
    labels are ignored, rows are deduplicated, and a URL with both labels counts in both classes.
    No rules are returned unless both classes are present.
    """
    deduplicated = (
        labelled_urls.select(as_valid_text("url").alias("url"), "unwanted")
        .dropna()
        .distinct()
    )
    examples = checkpoint_table(
        deduplicated.withColumn("tokens", url_tokens(col("url")))
    )
    n_total, n_unwanted = examples.agg(count("*"), count_if("unwanted")).first()
    min_count = max(config.min_urls, ceil(config.min_support * n_total))
    min_confidence = max(
        config.min_confidence, config.min_lift * n_unwanted / max(n_total, 1)
    )

    count_aggs = count("*").alias("urls"), count_if("unwanted").alias("hits")
    matches = _match_token_rules(
        examples,
        _generate_candidate_itemsets(examples, min_count, min_confidence, config),
    )
    frequent_itemsets = (
        matches.groupBy("needed", "anchor")
        .agg(*count_aggs)
        .filter(col("hits") >= min_count)
    )
    rule_metrics = frequent_itemsets.select(
        "needed",
        "anchor",
        (col("hits") / max(n_total, 1)).alias("support"),
        (col("hits") / col("urls")).alias("confidence"),
    )
    return checkpoint_table(
        _prune_redundant_rules(
            checkpoint_table(rule_metrics.filter(col("confidence") >= min_confidence))
        )
    )


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame,
    url_column: str = "url",
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` columns.

    ``listed_rules`` has the columns ``host``, ``path`` and ``verdict``. A listed rule matches its
    host and all subdomains when its path is a prefix of the URL's path. The longest match takes
    precedence and is reported in ``rule``; ties prefer the longer host, then ``block``. If no
    listed rule matches, the highest-confidence match in ``mined_rules`` blocks the URL. Otherwise
    the verdict is ``allow``.
    """
    join_key = unique_column_name(pages, "address")
    match_column = unique_column_name(pages, "found")
    keyed_pages = pages.withColumn(join_key, as_valid_text(url_column))
    urls = checkpoint_table(keyed_pages.select(col(join_key).alias("url")).distinct())

    token_matches = _match_token_rules(
        urls.withColumn("tokens", url_tokens(col("url"))), mined_rules
    )
    mined_matches = token_matches.select(
        "url", struct("confidence", "support", "needed").alias("mined")
    )
    all_matches = _match_listed_rules(urls, listed_rules).unionByName(
        mined_matches, allowMissingColumns=True
    )
    best_matches = all_matches.groupBy("url").agg(
        struct(F.max("listed").alias("listed"), F.max("mined").alias("mined"))
    )
    listed_match = col(match_column)["listed"]
    mined_match = col(match_column)["mined"]
    fallback_verdict = when(mined_match.isNull(), "allow").otherwise("block")
    classified = lookup_join(
        keyed_pages, best_matches.toDF(join_key, match_column), join_key
    ).withColumns(
        {
            "host": url_host(col(join_key)),
            "path": url_path(col(join_key)),
            "rule": listed_match["name"],
            "verdict": coalesce(listed_match["verdict"], fallback_verdict),
            "mined_rule": array_join(mined_match["needed"], " & "),
        }
    )
    return classified.drop(join_key, match_column)


def url_host(url: Column) -> Column:
    """Extract the host of a URL."""
    return _lower_ascii(regexp_extract(url, _URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path of a URL."""
    return regexp_extract(url, _URL_PARTS_PATTERN, 2)


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct alphabetic tokens, prefixed by component, such as ``host:shop``."""

    def tokenize_component(group: int, component: str) -> Column:
        text = lower(regexp_extract(url, _URL_PARTS_PATTERN, group))
        words = regexp_extract_all(text, lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return array_distinct(
        concat(
            tokenize_component(1, "host"),
            tokenize_component(2, "path"),
            tokenize_component(3, "query"),
        )
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _generate_candidate_itemsets(
    examples: DataFrame, min_count: int, min_confidence: float, config: RuleMiningConfig
) -> DataFrame:
    """Return short itemsets that include every rule, each with its rarest token as ``anchor``.

    An itemset shared by ``min_count`` unwanted URLs occurs either in more than ``long_allowance``
    long baskets or in at least ``min_count - long_allowance`` short ones, so one of the two
    searches finds it (Savasere et al., 1995).
    """
    spark = examples.sparkSession
    postings = examples.select(
        xxhash64("url").alias("example"), "unwanted", explode("tokens").alias("token")
    )
    token_counts = postings.groupBy("token").agg(
        count("*").alias("urls"), count_if("unwanted").alias("hits")
    )
    frequent_tokens = checkpoint_table(token_counts.filter(col("hits") >= min_count))
    if frequent_tokens.isEmpty():
        return create_empty_df(spark, StructType.fromDDL(MINED_RULES_SCHEMA)).select(
            "needed", "anchor"
        )

    frequent_postings = join_small_lookup(
        postings.filter("unwanted"), frequent_tokens, "token"
    ).filter("hits IS NOT NULL")
    low_confidence_token = when(
        col("hits") / col("urls") < min_confidence, col("token")
    )
    basket_aggs = collect_set("token").alias("items"), collect_set(
        low_confidence_token
    ).alias("weak")
    baskets = checkpoint_table(frequent_postings.groupBy("example").agg(*basket_aggs))
    is_long = size("items") > config.basket_tokens
    n_long, n_short = baskets.agg(count_if(is_long), count_if(~is_long)).first()
    long_allowance = min(n_long, min_count // 2)

    candidate_dfs = []
    if n_short >= min_count - long_allowance:
        min_support = (min_count - long_allowance - 0.5) / n_short
        fp_growth = FPGrowth(
            minSupport=min_support, numPartitions=shuffle_partitions(spark)
        )
        itemsets = fp_growth.fit(baskets.filter(~is_long)).freqItemsets
        short_itemsets = itemsets.filter(size("items") <= config.max_rule_tokens)
        candidate_dfs.append(short_itemsets.select(sort_array("items").alias("needed")))
    if n_long > long_allowance:
        candidate_dfs.extend(
            _mine_frequent_itemsets(
                baskets.filter(is_long), long_allowance + 1, config.max_rule_tokens
            )
        )

    itemset_tokens = reduce(DataFrame.union, candidate_dfs).withColumn(
        "token", explode("needed")
    )
    rarest_token = F.min(struct("urls", "token"))["token"].alias("anchor")
    return checkpoint_table(
        join_small_lookup(checkpoint_table(itemset_tokens), frequent_tokens, "token")
        .groupBy("needed")
        .agg(rarest_token)
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> Iterator[DataFrame]:
    """Yield the sorted itemsets found in at least ``min_count`` baskets, one DataFrame per size.

    Only ``weak`` (low-confidence) tokens are combined. Any other token is already a rule on its
    own, so its supersets would be redundant.
    """
    prefixes = baskets.select(
        array().cast("array<string>").alias("needed"), "items", "weak"
    )
    remaining_tokens = F.filter("weak", lambda token: token > col("token"))
    for _ in range(max_tokens):
        candidates = prefixes.withColumn("token", explode("items")).select(
            array_append("needed", col("token")).alias("needed"),
            when(array_contains("weak", col("token")), remaining_tokens).alias("weak"),
        )
        itemsets = checkpoint_table(
            candidates.groupBy("needed")
            .count()
            .filter(col("count") >= min_count)
            .drop("count")
        )
        yield itemsets
        prefixes = lookup_join(candidates, itemsets, "needed", "left_semi").withColumn(
            "items", col("weak")
        )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop each rule for which a proper subset of its tokens is also a rule."""
    subset_masks = explode(expr("sequence(1, shiftleft(1, size(needed)) - 2)"))
    subset = F.filter("needed", lambda _, index: bit_get("choice", index) == 1)
    rules_with_masks = rules.filter("size(needed) > 1").withColumn(
        "choice", subset_masks
    )
    rule_itemsets = rules.select(col("needed").alias("part"))
    redundant_rules = lookup_join(
        rules_with_masks.select("needed", subset.alias("part")),
        rule_itemsets,
        "part",
        "left_semi",
    )
    return rules.join(redundant_rules, "needed", "left_anti")


def _match_token_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``needed`` tokens are a subset of the row's ``tokens``."""
    probes = df.withColumn("anchor", explode("tokens"))
    return join_small_lookup(probes, rules, "anchor").filter(
        forall("needed", lambda token: array_contains("tokens", token))
    )


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Join each URL to every matching listed rule, given as a struct that sorts by precedence."""
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    rule_name = concat(host, path)
    precedence = struct(
        length(rule_name), length(host), "verdict", rule_name.alias("name")
    )
    rules = listed_rules.dropna(subset=["host", "verdict"]).select(
        host.alias("suffix"), path.alias("prefix"), precedence.alias("listed")
    )
    max_host_depth = rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    parsed_urls = urls.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    suffixes = array(
        *(substring_index("host", ".", -k) for k in range(1, max_host_depth + 1))
    )
    probes = parsed_urls.withColumn("suffix", explode(array_distinct(suffixes)))
    matches = join_small_lookup(probes, rules, "suffix").filter(
        startswith("path", "prefix")
    )
    return matches.select("url", "listed")
