"""Extract the main text of web pages by diffing each page against those with the nearest URLs.

Pages on the same host with similar paths share a template. Each page is aligned line by line with
its two nearest reference pages using longest common subsequence (LCS), and lines shared with all
references are removed as boilerplate. This needs no hints from the markup. Two rules prevent
content from being removed: a near-duplicate of a page is never used as its reference, and text
that the page marks up as its article is kept even if a neighbouring page quotes it. A ``<main>``
element alone does not count as article markup.

Adjacent duplicates and near-duplicates are grouped into a run, whose first page represents it as a
reference. The search starts with the runs around a page's own and widens until it finds enough
references or exhausts the host. It shuffles only page signatures, which store each line as a
64-bit hash.

Diffing cannot detect an advert or comment that appears on only one page, so a final step removes
lines that the markup identifies as boilerplate or that fall outside the article's container.
"""

from array import array
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, groupby
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_digest

from stallbook.functions.columns import column
from stallbook.llm.alignment import find_lcs_indices
from stallbook.llm.batches import ddl_to_arrow_schema, map_rows, lengths_to_offsets
from stallbook.llm.html_lines import ARTICLE, MAIN, UNMARKED, Layout, parse_layout
from stallbook.llm.neighbours import ROWS_PER_RANGE, range_partition_with_overlap
from stallbook.llm.rows import as_long_id, checkpoint_table, as_valid_text
from stallbook.llm.url_filter import url_host, url_path
from stallbook.operators.joins import lookup_join, join_small_lookup
from stallbook.session import shuffle_partitions

NUM_REFERENCE_PAGES = 2
# A page with the same title that contains this fraction of another's text is its near-duplicate.
NEAR_DUPLICATE_THRESHOLD = 0.8
# Factor by which the search radius for reference pages grows on each iteration.
SEARCH_EXPANSION_FACTOR = 4

_PAGE_SIGNATURE_SCHEMA = (
    "key binary, host string, path string, title binary, lines binary, weights binary"
)


class _PageSignature(NamedTuple):
    """A page's path, title hash, line hashes and number of content characters per line."""

    path: str
    title: bytes
    lines: bytes
    weights: bytes


def extract_main_text(
    pages_df: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    range_rows: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_shared_lines`` and ``n_marked_lines`` per row.

    The text has one line per block, with character references decoded and whitespace collapsed to
    single spaces. The counts are the lines removed by diffing and then by the markup rules.

    Null HTML produces empty text. If a page is the only one on its host, or its URL is null or has
    no host, only the markup rules apply. Null ids and duplicate rows are preserved, other columns
    are ignored, and empty input produces an empty result. ``range_rows`` controls the task size
    and does not affect the result.
    """
    url = make_valid_utf8(column(url_column).cast("string"))
    normalized_df = pages_df.select(
        as_long_id(id_column).alias("page_id"),
        url.alias("url"),
        url_host(as_valid_text(url_column)).alias("host"),
        url_path(as_valid_text(url_column)).alias("path"),
        as_valid_text(html_column).alias("html"),
    )
    content_hash = xxhash64("url", isnull("url"), "html")
    key = concat_ws("\0", "host", "path", "page_id", content_hash).cast("binary")
    keyed_df = normalized_df.withColumn("key", key)
    with_host_df = keyed_df.filter("host != ''").select("key", "host", "path", "html")
    signatures_df = checkpoint_table(
        map_rows(
            with_host_df, _compute_page_signatures, _PAGE_SIGNATURE_SCHEMA
        ).distinct()
    )
    diffed_df = lookup_join(
        keyed_df, _find_template_lines(_assign_runs(signatures_df, range_rows)), "key"
    )
    return map_rows(
        diffed_df.select("page_id", "url", "html", "shared"),
        _extract_rows,
        "page_id long, url string, text string, n_shared_lines int, n_marked_lines int",
    )


def _compute_page_signatures(rows: Iterator[tuple]) -> Iterator[tuple]:
    for key, host, path, html in rows:
        layout = parse_layout(html)
        _, content_indices = _find_content_lines(layout)
        title_hash = xxh3_64_digest(layout.title.encode()) if layout.title else b""
        line_hashes = b"".join(
            xxh3_64_digest(line.text.encode()) for line in layout.lines
        )
        weights = (
            len(line.text) * (i in content_indices)
            for i, line in enumerate(layout.lines)
        )
        yield key, host, path, title_hash, line_hashes, array("I", weights).tobytes()


def _assign_runs(signatures_df: DataFrame, range_rows: int) -> DataFrame:
    """Add a ``run`` id, numbered in key order, and a ``leads`` flag for each run's first page."""

    def assign_local_run_ids(rows: Iterator[tuple]) -> Iterator[tuple]:
        for range_id, partition_rows in groupby(rows, itemgetter(0)):
            run_id = 0
            for host, host_rows in groupby(partition_rows, itemgetter(1)):
                previous_page = None
                for _, _, key, in_own_range, *fields in host_rows:
                    page = _PageSignature(*fields)
                    if in_own_range:
                        is_run_start = (
                            previous_page is None
                            or not _are_near_duplicates(page, previous_page)
                        )
                        run_id += is_run_start
                        yield key, host, *page, range_id, run_id, is_run_start
                    previous_page = page

    partitioned_df = range_partition_with_overlap(signatures_df, 1, range_rows)
    projected_df = partitioned_df.select(
        "range", "host", "key", "at_home", *_PageSignature._fields
    )
    local_runs_df = checkpoint_table(
        map_rows(
            projected_df,
            assign_local_run_ids,
            f"{_PAGE_SIGNATURE_SCHEMA}, range int, run long, leads boolean",
        )
    )
    run_counts = dict(
        sorted(local_runs_df.groupBy("range").agg(F.max("run")).collect())
    )
    run_offsets = pa.table(
        [list(run_counts), lengths_to_offsets(list(run_counts.values()))[:-1]],
        schema=ddl_to_arrow_schema("range int, earlier long"),
    )
    with_offsets_df = join_small_lookup(
        local_runs_df,
        checkpoint_table(signatures_df.sparkSession.createDataFrame(run_offsets)),
        "range",
    )
    return with_offsets_df.withColumn("run", col("run") + col("earlier")).drop(
        "range", "earlier"
    )


def _find_template_lines(runs_df: DataFrame) -> DataFrame:
    """Return, per page ``key``, the indices of the lines ``shared`` with all its references."""
    reference_cols = [
        col(name).alias(f"their_{name}") for name in ("host", *_PageSignature._fields)
    ]
    representatives_df = runs_df.filter("leads").select(
        col("run").alias("their_run"), *reference_cols
    )
    iteration_dfs = []
    searched_radius = 0
    radius = NUM_REFERENCE_PAGES
    pending_df = runs_df.withColumn("missing", lit(NUM_REFERENCE_PAGES))
    while True:
        iteration_dfs.append(
            checkpoint_table(
                _find_reference_pages(
                    pending_df, representatives_df, searched_radius, radius
                )
            )
        )
        incomplete_df = (
            iteration_dfs[-1].filter("missing > 0 AND goes_on").select("key", "missing")
        )
        if incomplete_df.isEmpty():
            break
        pending_df = checkpoint_table(runs_df.join(incomplete_df, "key"))
        searched_radius = radius
        radius = radius * SEARCH_EXPANSION_FACTOR

    alignments_df = reduce(DataFrame.union, iteration_dfs).select(
        "key", explode("alignments").alias("places")
    )
    per_page_df = alignments_df.groupBy("key").agg(
        collect_list("places").alias("alignments")
    )
    shared_indices = aggregate(
        "alignments", col("alignments")[0], lambda acc, x: array_intersect(acc, x)
    )
    return checkpoint_table(
        per_page_df.select("key", shared_indices.alias("shared")).filter(
            "size(shared) > 0"
        )
    )


def _find_reference_pages(
    pending_df: DataFrame,
    representatives_df: DataFrame,
    searched_radius: int,
    radius: int,
) -> DataFrame:
    """Return each page's ``alignments`` with references ``(searched_radius, radius]`` runs away.

    The references with the most similar paths are selected. ``missing`` is the number of references
    the page still needs, and ``goes_on`` is true if its host extends as far as ``radius``. Pages
    with no content lines cannot have references and are omitted.
    """

    def align_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, n_missing, run_offset, *fields in rows:
            midpoint = len(fields) // 2
            page = _PageSignature(*fields[:midpoint])
            reference = _PageSignature(*fields[midpoint:])
            if any(page.weights):
                prefix_length = len(commonprefix([page.path, reference.path]))
                length_diff = abs(len(page.path) - len(reference.path))
                yield key, n_missing, -prefix_length, length_diff, run_offset, _align_pages(
                    page, reference
                )

    run_offsets = expr(
        f"concat(sequence({-radius}, {-searched_radius - 1}), sequence({searched_radius + 1}, {radius}))"
    )
    repartitioned_df = pending_df.repartition(
        shuffle_partitions(pending_df.sparkSession), "key"
    )
    probes_df = repartitioned_df.withColumn("step", explode(run_offsets))
    probes_df = probes_df.withColumn("their_run", col("run") + col("step"))
    pairs_df = lookup_join(probes_df, representatives_df, "their_run", "inner").filter(
        "host = their_host"
    )
    signature_columns = [
        prefix + name for prefix in ("", "their_") for name in _PageSignature._fields
    ]
    aligned_df = map_rows(
        pairs_df.select("key", "missing", "step", *signature_columns),
        align_pairs,
        "key binary, missing int, distance int, gap int, step long, places array<int>",
    )
    candidate = when(isnotnull("places"), struct("distance", "gap", "step", "places"))
    nearest = F.slice(sort_array(collect_list(candidate)), 1, col("missing"))
    selected_df = aligned_df.groupBy("key", "missing").agg(
        nearest["places"].alias("alignments"),
        (F.max(F.abs("step")) == radius).alias("goes_on"),
    )
    return selected_df.withColumn("missing", col("missing") - size("alignments"))


def _extract_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    for page_id, url, html, shared_indices in rows:
        yield page_id, url, *_extract_page_text(
            parse_layout(html), set(shared_indices or ())
        )


def _find_content_lines(layout: Layout) -> tuple[int, set[int]]:
    """Return the most likely content zone and its line indices, excluding link-only lines."""
    lines = layout.lines
    zone = max([UNMARKED, *(line.zone for line in lines)])
    content_indices = {
        i for i, line in enumerate(lines) if line.zone == zone and not line.only_links
    }
    return zone, content_indices


def _extract_page_text(
    layout: Layout, shared_indices: set[int]
) -> tuple[str, int, int]:
    lines = layout.lines
    zone, content_indices = _find_content_lines(layout)
    if zone == ARTICLE:
        shared_indices -= content_indices
    if zone >= MAIN:
        output_indices = {
            i for i, line in enumerate(lines) if line.zone == zone
        } - shared_indices
    else:
        output_indices = _filter_to_main_container(
            layout, content_indices - shared_indices
        )
    text = "\n".join(lines[i].text for i in sorted(output_indices))
    return (
        text,
        len(shared_indices),
        len(lines) - len(shared_indices) - len(output_indices),
    )


def _filter_to_main_container(layout: Layout, line_indices: set[int]) -> set[int]:
    """Keep the lines in the smallest container that holds the headline and most of the body text.

    All lines are kept if no candidate container qualifies.
    """
    body_indices = line_indices - {layout.headline}
    lengths = (
        len(line.text) * (i in body_indices) for i, line in enumerate(layout.lines)
    )
    prefix_sums = list(accumulate(lengths, initial=0))
    matching_containers = (
        container
        for container in layout.containers
        if 2 * (prefix_sums[container.stop] - prefix_sums[container.start])
        > prefix_sums[-1]
        and layout.headline in line_indices
        and layout.headline in container
    )
    return line_indices.intersection(
        min(matching_containers, key=len, default=line_indices)
    )


def _align_pages(page: _PageSignature, reference: _PageSignature) -> list[int] | None:
    """Return the indices of lines shared with ``reference``, or None if it is a near-duplicate."""
    shared_indices = find_lcs_indices(
        array("Q", page.lines), array("Q", reference.lines)
    )
    weights = array("I", page.weights)
    threshold = (
        NEAR_DUPLICATE_THRESHOLD if page.title and page.title == reference.title else 1
    )
    is_distinct = sum(weights[i] for i in shared_indices) < threshold * sum(weights)
    return sorted(shared_indices) if is_distinct else None


def _are_near_duplicates(left: _PageSignature, right: _PageSignature) -> bool:
    return _align_pages(left, right) is None and _align_pages(right, left) is None
