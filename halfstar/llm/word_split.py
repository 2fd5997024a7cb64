"""Pre-tokenization: split text into the words that byte-level tokenizers encode independently.

Running the regex over full texts is slow. Texts are first split into *spans* wherever two adjacent
ASCII characters indicate a word boundary, and the regex runs only on distinct spans that need it.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers

from halfstar.llm.arrays import (
    as_bytes,
    is_ascii_letter,
    lengths_to_offsets,
    run_offsets,
)

# Standard byte-level pre-tokenizer pattern: contractions, letters, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def make_splitter() -> Callable[[str], list[str]]:
    """Build a function that returns all matches of `SPLIT_PATTERN` in a text.

    The `regex` module may support a newer Unicode version than tokenizer libraries do. To keep
    token IDs consistent, letters and numbers they do not recognise are treated as symbols here too.
    """
    all_chars_utf32 = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4").tobytes()
    )
    alphanumerics = regex.sub(
        r"[^\p{L}\p{N}]+", "", all_chars_utf32.decode("utf-32-le")
    )
    unsupported_chars = normalizers.Replace(Regex(r"[\p{L}\p{N}]+"), "").normalize_str(
        alphanumerics
    )
    code_points = np.array([*map(ord, unsupported_chars), sys.maxunicode])
    runs = np.split(
        code_points, run_offsets(code_points - np.arange(len(code_points)))[1:-1]
    )
    excluded = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    restricted_pattern = regex.sub(
        r"\\p\{[LN]\}", lambda match: f"[{match[0]}--[{excluded}]]", SPLIT_PATTERN
    )
    ascii_regex = regex.compile(SPLIT_PATTERN)
    unicode_regex = regex.compile(restricted_pattern, regex.V1)
    return lambda text: (ascii_regex if text.isascii() else unicode_regex).findall(text)


def compile_boundary_pattern(
    special_tokens: Collection[bytes] = (),
) -> re.Pattern[bytes]:
    """Compile a pattern matching positions where text can be split without changing its words.

    It matches a space or line feed that follows a non-whitespace ASCII character, or a Chinese or
    Japanese comma or full stop, unless that pair occurs in one of the `special_tokens`.
    """
    endings = [
        *(bytes([byte]) for byte in range(0x21, 0x7F)),
        *map(str.encode, "、。，"),
    ]
    pairs = (ending + whitespace for ending in endings for whitespace in (b" ", b"\n"))
    safe_pairs = (
        re.escape(pair)
        for pair in pairs
        if not any(pair in token for token in special_tokens)
    )
    return re.compile(
        b"[ \n](?:%b)"
        % (b"|".join(b"(?<=%b)" % pair for pair in safe_pairs) or b"(?!)")
    )


def split_into_spans(
    texts: pa.Array, special_tokens: Collection[bytes] = ()
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at ASCII word boundaries: after a run of letters and before a space.

    Returns a ragged array as dictionary-encoded spans and per-text offsets. Each occurrence of a
    special token becomes its own span, with the longest match taking precedence.
    """
    contents = as_bytes(texts)
    data = np.frombuffer(b"".join(contents), np.uint8)
    text_offsets = lengths_to_offsets(list(map(len, contents)))
    is_letter = is_ascii_letter(data)
    is_ascii = data < 128
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & is_ascii[1:]
    is_boundary[1:-1] |= (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & is_ascii[:-1]
    is_boundary[text_offsets] = True
    if special_tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for offset, content in zip(text_offsets, contents):
            for match in pattern.finditer(content):
                start = offset + match.start()
                end = offset + match.end()
                is_boundary[start:end] = False
                is_boundary[[start, end]] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    spans = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    return spans.dictionary_encode(), np.searchsorted(boundaries, text_offsets)


def is_one_word(spans: pa.Array) -> np.ndarray:
    """Flag spans that are a single run of letters (the common case) and need no more splitting."""
    return pc.match_substring_regex(spans, r"^ ?\pL+$").to_numpy(zero_copy_only=False)
