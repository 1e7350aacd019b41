"""Format conversations for training and validate the output with a render/parse round trip.

Every rendered text is parsed and compared with its input turns, and content that breaks the round
trip is escaped (see ``ChatTemplate.render``). A message therefore cannot terminate its own turn or
inject another one.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
ignored. Turns are sorted by turn number (nulls last), with ties broken by role and text. A null
role or text is treated as empty, duplicate rows are separate turns, and rows with a null
``conv_id`` form a single conversation. Empty input produces an empty result.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, shiftright, xxhash64

from stallbook.llm.batches import map_rows, chunk_rows
from stallbook.llm.bloom import BloomFilter
from stallbook.llm.chat_grammar import INSTRUCTION_TAGS, ChatTemplate
from stallbook.llm.rows import as_long_id, as_valid_text

SECTION_BITS = 8
MAX_PART_TURNS = 1 << SECTION_BITS
MAX_PART_CHARS = 1 << 18
LAST_SECTION_ID = 1 << 62


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TAGS,
    loss_role: str = "assistant",
    loss_on_closing: bool = False,
) -> DataFrame:
    """Render conversations with a chat template and compute their loss spans.

    Returns ``conv_id``, ``section``, ``part``, ``text``, ``loss_spans`` and ``n_escaped``.

    A typical conversation produces one row. A very large one is split across tasks into sections
    of 256 turn numbers, then into parts of bounded size; concatenating their texts in that order
    gives the full conversation. ``loss_spans`` are the code point ranges (``end`` exclusive) in the
    row's text that cover the content of ``loss_role`` turns. With ``loss_on_closing``, they also
    cover the closing delimiter.
    """

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for section_key, section_rows in groupby(rows, itemgetter(0, 1)):
            parts = chunk_rows(
                (row[2:] for row in section_rows), MAX_PART_TURNS, MAX_PART_CHARS
            )
            for part_index, part in enumerate(parts):
                text, parsed_turns, n_escaped = template.render(part)
                loss_spans = [
                    (turn.start, turn.after if loss_on_closing else turn.end)
                    for turn in parsed_turns
                    if turn.role == loss_role
                ]
                yield *section_key, part_index, text, loss_spans, n_escaped

    sorted_df = (
        turns_df.select(
            as_long_id("conv_id"),
            _section_id(),
            "turn",
            as_valid_text("role"),
            as_valid_text("text"),
        )
        .toDF("conv_id", "section", "turn", "role", "text")
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
    )
    return map_rows(
        sorted_df.drop("turn"),
        render_partition,
        "conv_id long, section long, part int, text string,"
        " loss_spans array<struct<start: int, end: int>>, n_escaped int",
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCTION_TAGS
) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums for auditing.

    ``n_turns`` and ``turns_sha256`` (over role, LF, text, LF for each turn) come from parsing the
    text. ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans, and
    ``formatted_chars`` is the length of the full text. Hashing is order-dependent, so all parts of
    a conversation are streamed through one task, which keeps only a few in memory at a time.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return _digest_sorted_conversations(sorted_df, template)


def audit_formatting(
    turns_df: DataFrame, template: ChatTemplate = INSTRUCTION_TAGS
) -> DataFrame:
    """Format conversations and return their digests (see ``compute_conversation_digests``).

    Single-section conversations are parsed by the task that rendered them, so most rows avoid a
    second shuffle.
    """
    section_flags_df = turns_df.groupBy("conv_id").agg(
        (F.min(_section_id()) < F.max(_section_id())).alias("many")
    )
    conv_hash = xxhash64("conv_id")
    multi_section_df, single_section_df = BloomFilter.of(
        section_flags_df.filter("many"), conv_hash
    ).split(turns_df, conv_hash)
    local_digests_df = _digest_sorted_conversations(
        format_conversations(single_section_df, template), template
    )
    return local_digests_df.union(
        compute_conversation_digests(
            format_conversations(multi_section_df, template), template
        )
    )


def _section_id() -> Column:
    return coalesce(shiftright(as_long_id("turn"), SECTION_BITS), lit(LAST_SECTION_ID))


def _digest_sorted_conversations(
    sorted_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    def digest_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash, loss_hash = sha256(), sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, loss_spans in parts:
                formatted_chars += len(text)
                for turn in template.parse(text):
                    n_turns += 1
                    turns_hash.update(f"{turn.role}\n{turn.content}\n".encode())
                for span in loss_spans:
                    loss_text = template.unescape(text[span["start"] : span["end"]])
                    loss_chars += len(loss_text)
                    loss_hash.update(loss_text.encode())
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    return map_rows(
        sorted_df.select("conv_id", "text", "loss_spans"),
        digest_partition,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long",
    )
