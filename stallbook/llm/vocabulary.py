"""A task-local byte-level BPE vocabulary for encoding, decoding and merging tokenized chunks."""

import json
import re
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer

from stallbook.llm.batches import build_binary_array, get_binary_buffers

TOKEN_ID_DTYPE = np.dtype("<u4")
INITIAL_SEARCH_RADIUS = 32
LONG_RUN_THRESHOLD = 512

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_tokenizer_definition(path: str) -> tuple[str, str]:
    """Return a ``tokenizers`` JSON file's content and the characters safe for rank-based encoding.

    Merging by the rank of the merged token, as tiktoken does, is several times faster than applying
    the file's merge list. Both give the same ids if the ids follow merge order and every token
    encodes to itself; otherwise no character qualifies. Characters whose classification as a letter
    or digit differs between Unicode versions are also excluded.
    """
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_flags = ("lstrip", "rstrip", "single_word")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or model["dropout"]
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            f"{path} is not a plain byte-level BPE tokenizer that keeps text as it is"
        )

    merged_tokens = ["".join(pair) for pair in model["merges"]]
    added_tokens = [token["content"] for token in config["added_tokens"]]
    is_rank_compatible = (
        pre_tokenizer["use_regex"]
        and (np.diff([model["vocab"][token] for token in merged_tokens]) > 0).all()
        and all(
            len(pieces) == 1 for pieces in map(tokenizer.model.tokenize, merged_tokens)
        )
        and not any(
            token != other and token.startswith(other)
            for token in added_tokens
            for other in added_tokens
        )
    )
    return definition, (
        "".join(filter(_has_stable_unicode_category, map(chr, range(0x20000))))
        if is_rank_compatible
        else ""
    )


def _has_stable_unicode_category(character: str) -> bool:
    legacy = unicodedata.ucd_3_2_0.category(character)
    current = unicodedata.category(character)
    return current not in ("Cn", "Cs") and (
        legacy[0] == current[0] or not {legacy[0], current[0]} & {*"LNZ"}
    )


class Vocabulary:
    """Encodes and decodes packed token ids. Built from the result of ``read_tokenizer_definition``."""

    def __init__(self, definition: str, ranked_characters: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = {
            t.content: n for n, t in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._reach = max(
            [INITIAL_SEARCH_RADIUS, *(2 * len(text.encode()) for text in added_tokens)]
        )

        non_printable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        byte_decoder = {
            0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
        }
        vocab = self._tokenizer.get_vocab()
        self._bytes = [b""] * (max(vocab.values()) + 2)
        for token, token_id in vocab.items():
            self._bytes[token_id] = (
                token.encode()
                if token in added_tokens
                else token.translate(byte_decoder).encode("latin-1")
            )
        self._column = pa.array(self._bytes, pa.large_binary())

        ranks = {
            self._bytes[token_id]: token_id
            for token, token_id in vocab.items()
            if token not in added_tokens
        }
        self._by_rank = Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        self._ranked = ranked_characters and re.compile(
            f"[{_to_regex_ranges(ranked_characters)}]*+"
        )

    def encode(self, text: str) -> bytes:
        """Encode a text as packed token ids, without adding special tokens."""
        # Rank-based merging takes quadratic time on long runs without whitespace.
        segments = (
            text[end - LONG_RUN_THRESHOLD : end]
            for end in range(LONG_RUN_THRESHOLD, len(text), LONG_RUN_THRESHOLD)
        )
        has_no_long_runs = all(
            len(segment.split(maxsplit=1)) > 1 for segment in segments
        )
        if has_no_long_runs and self._ranked and self._ranked.fullmatch(text):
            ids = self._by_rank.encode_to_numpy(text, allowed_special="all")
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, TOKEN_ID_DTYPE).tobytes()

    def decode(self, packed_ids: pa.Array) -> list[str]:
        """Decode each row of ids to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        id_buffer, row_offsets = get_binary_buffers(packed_ids)
        clipped_ids = np.minimum(id_buffer.view(TOKEN_ID_DTYPE), len(self._bytes) - 1)
        text_buffer, token_offsets = get_binary_buffers(self._column.take(clipped_ids))
        texts = build_binary_array(
            text_buffer, token_offsets[row_offsets // TOKEN_ID_DTYPE.itemsize]
        )
        return [row.decode(errors="replace") for row in texts.to_pylist()]

    def concatenate(self, chunks: list[bytes]) -> np.ndarray:
        """Return a text's token ids by recursively merging the ids of its consecutive chunks."""
        if len(chunks) == 1:
            return np.frombuffer(chunks[0], TOKEN_ID_DTYPE)
        middle = len(chunks) // 2
        return self._join(
            self.concatenate(chunks[:middle]), self.concatenate(chunks[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Re-encode a window around the chunk boundary, doubling it until its margins are unchanged.

        If a margin encodes identically with and without the other chunk, no BPE merge beyond it can
        depend on that chunk. A chunk that lies entirely within the window needs no such check.
        """
        radius = self._reach
        while True:
            start = max(len(left) - radius, 0)
            end = min(radius, len(right))
            margin = radius // 2
            while start > 0 and self._starts_inside_character(left[start]):
                start -= 1
            while end < len(right) and self._starts_inside_character(right[end]):
                end += 1
            boundary_ids = np.concatenate([left[start:], right[:end]]).tolist()
            text = b"".join(map(self._bytes.__getitem__, boundary_ids)).decode()
            window = np.frombuffer(self.encode(text), TOKEN_ID_DTYPE)
            left_matches = np.array_equal(window[:margin], left[start:][:margin])
            right_matches = np.array_equal(window[-margin:], right[:end][-margin:])
            if (left_matches or start == 0) and (right_matches or end == len(right)):
                return np.concatenate([left[:start], window, right[end:]])
            radius *= 2

    def _starts_inside_character(self, token_id: int) -> bool:
        return self._bytes[token_id][0] & 0xC0 == 0x80


def _to_regex_ranges(characters: str) -> str:
    """Format characters, sorted in ascending order, as ranges for a regex character class."""
    code_points = np.array([ord(character) for character in characters])
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
