"""Split CSV files into records in parallel, including multiline records.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot know
whether it is inside a quoted field. This module evaluates every block of lines for both start
states. A one-row summary per block then resolves the actual state and the number of preceding
records. The block size affects only parallelism, never the result.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    format_string,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sort_array,
    struct,
    url_decode,
    when,
)

from stallbook.functions.csv_text import has_unclosed_quote
from stallbook.functions.numbers import coalesce_zero

MAX_RECORD_BYTES = 64 << 20

_BLOCK_KEYS = ("file_name", "block")


def lines_to_records(
    lines_df: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Group ``spark.read.text`` lines into ``file_name``, ``record_no`` and ``record_text`` rows.

    Blank lines between records are skipped. An unterminated quote fails the query, because later
    record boundaries cannot be determined. A record larger than ``max_record_bytes`` also fails
    it, before a task has to hold that record in memory.
    """
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line")
    text = col("value")
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    lines_df = _propagate_quote_state(
        lines_df.select(
            file_name.alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("line"),
            text,
            has_unclosed_quote(text).alias("open_from_outside"),
            has_unclosed_quote(concat(lit('"'), text)).alias("open_from_inside"),
        ),
        block_window,
    )
    is_open = _select_by_start_state("open")
    index_in_block = coalesce_zero(
        F.sum(_ends_record(is_open)).over(_preceding_rows_window(block_window))
    )
    record_lines = sort_array(collect_list(struct("block", "line", text)))
    record_text = col("record_text")
    validated_text = _fail_if_unterminated(
        record_text, octet_length(record_text) > max_record_bytes, "record_no"
    )
    return (
        lines_df.join(
            _compute_block_start_states(lines_df, max_record_bytes), list(_BLOCK_KEYS)
        )
        .filter(is_open | ~_is_blank())
        .withColumn("record_no", col("records_before") + index_in_block)
        .groupBy("file_name", "record_no")
        .agg(array_join(record_lines["value"], "\n").alias("record_text"))
        .withColumn("record_text", regexp_replace(validated_text, r"\r\z", ""))
    )


def _compute_block_start_states(
    lines_df: DataFrame, max_record_bytes: int
) -> DataFrame:
    """Return each block's quote state (``starts_inside``) and record offset (``records_before``)."""
    file_window = Window.partitionBy("file_name").orderBy("block")
    states = ("from_outside", "from_inside")
    blocks_df = lines_df.groupBy(*_BLOCK_KEYS).agg(
        *(max_by(f"open_{state}", "line").alias(f"open_{state}") for state in states),
        *(
            F.sum(_ends_record(col(f"open_{state}"))).alias(f"records_{state}")
            for state in states
        ),
        F.sum(octet_length("value")).alias("bytes"),
    )
    starts_inside = lag("open_from_outside", default=False).over(file_window)
    record_count = _select_by_start_state("records")
    is_unterminated = (
        col("open_from_outside") & lead("block").over(file_window).isNull()
    )
    # A block that starts inside a quoted field and ends no record lies entirely within one record.
    spanned_bytes = when((record_count == 0) & col("starts_inside"), col("bytes"))
    is_too_long = (
        F.sum(spanned_bytes).over(Window.partitionBy("file_name", "ended"))
        > max_record_bytes
    )
    record_offset = _fail_if_unterminated(
        col("ended") - record_count, is_unterminated | is_too_long, "ended"
    )
    return (
        _propagate_quote_state(blocks_df, file_window)
        .withColumn("starts_inside", starts_inside)
        .withColumn("ended", F.sum(record_count).over(file_window))
        .select(*_BLOCK_KEYS, "starts_inside", record_offset.alias("records_before"))
    )


def _fail_if_unterminated(
    value: Column, is_unterminated: Column, record_no_col: str
) -> Column:
    message = "Record %d of %s is too long or has a quote that is never closed"
    error = raise_error(format_string(message, record_no_col, "file_name"))
    return when(is_unterminated, error).otherwise(value)


def _propagate_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Make ``open_from_outside`` and ``open_from_inside`` cumulative over the window.

    The columns indicate whether a quote is open after a segment (a line or block), for each start
    state. A segment either preserves the state, flips it, or resets it to a fixed value. The
    cumulative state is therefore that of the last reset, flipped once per flipping segment since.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    from_outside = col("open_from_outside")
    from_inside = col("open_from_inside")
    flipped = col("flipped")
    last_reset = last(
        when(from_outside == from_inside, from_outside != flipped), ignorenulls=True
    )
    state = last_reset.over(running_window) != flipped
    return (
        segments_df.withColumn(
            "flipped",
            count_if(from_outside & ~from_inside).over(running_window) % 2 == 1,
        )
        .withColumns(
            {
                "open_from_outside": coalesce(state, flipped),
                "open_from_inside": coalesce(state, ~flipped),
            }
        )
        .drop("flipped")
    )


def _select_by_start_state(prefix: str) -> Column:
    """Select the variant of a column that matches the start state of the row's block."""
    inside = col(f"{prefix}_from_inside")
    outside = col(f"{prefix}_from_outside")
    return when(col("starts_inside"), inside).otherwise(outside)


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _is_blank() -> Column:
    return col("value").isin("", "\r")


def _ends_record(is_open: Column) -> Column:
    return (~is_open & ~_is_blank()).cast("int")
