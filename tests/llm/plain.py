"""Simple pure-Python reference implementations of the corpus operators."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from hashlib import sha256
from itertools import combinations

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    vertices: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each vertex to the minimum vertex in its connected component."""
    parent = {vertex: vertex for vertex in vertices}

    def find_root(vertex):
        while parent[vertex] != vertex:
            vertex = parent[vertex]
        return vertex

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {vertex: find_root(vertex) for vertex in parent}


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    """Return the distinct n-grams of `size` words; a shorter non-empty text is a single shingle."""
    tokens = words((text or "").translate(ASCII_LOWER))
    return {
        tuple(tokens[i : i + size]) for i in range(max(1, len(tokens) - size + 1))
    } - {()}


def find_similar_pairs(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple[int, int]]:
    """Return all ID pairs whose texts have a Jaccard similarity of at least `threshold_pct` percent."""
    shingle_sets = {
        doc_id: doc_shingles
        for doc_id, text in texts.items()
        if (doc_shingles := shingles(text, shingle_size))
    }
    return [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 100 * (overlap := len(shingle_sets[a] & shingle_sets[b]))
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]


def compute_text_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 5-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each match of the fixed secret patterns."""
    text = text or ""
    assignments = re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
    spans = [("assign", *m.span()) for m in assignments if len(m[2]) >= 8]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def count_phrases(rows: Iterable[tuple], max_words: int = 5) -> Counter:
    """Count word n-grams per language in (id, text, language) rows."""
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)
        ):
            tokens = words(segment)
            lang_code = "und" if lang is None else lang
            for start in range(len(tokens)):
                for end in range(start, min(start + max_words, len(tokens)) + 1):
                    counts[lang_code, " ".join(tokens[start:end])] += 1
    return counts


def find_collocations(
    counts: Counter, min_count: int, subsumption_pct: int = 100
) -> list[tuple]:
    """Return language, phrase, counts, score and split for frequent phrases no longer one subsumes."""
    frequent = {
        key: count
        for key, count in counts.items()
        if count >= min_count and " " in key[1]
    }
    rows = []
    for (lang, phrase), count in frequent.items():
        containing_counts = [
            n
            for (other_lang, other), n in frequent.items()
            if other_lang == lang and f" {phrase} " in f" {other} "
        ]
        if sum(100 * n >= subsumption_pct * count for n in containing_counts) > 1:
            continue
        tokens = phrase.split(" ")
        total_words = counts[lang, ""]
        splits = []
        for k in range(1, len(tokens)):
            left_count = counts[lang, " ".join(tokens[:k])]
            right_count = counts[lang, " ".join(tokens[k:])]
            splits.append(
                (
                    1000 * count * total_words // (left_count * right_count),
                    k,
                    left_count,
                    right_count,
                )
            )
        score, k, left_count, right_count = min(splits)
        rows.append(
            (lang, phrase, count, left_count, right_count, total_words, score, k)
        )
    return rows


def build_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return one row per distinct prefix of (role, text) turns, with its metrics and digest."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts, saved_tokens = Counter(), Counter()
    for prefix, conv_ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_tokens[prefix[:depth]] += (
                (len(conv_ids) - 1) * len(prefix[-1][1]) if prefix else 0
            )
    rows = []
    for prefix, conv_ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        position = (
            conv_ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
        )
        metrics = (
            len(conv_ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_tokens[prefix],
        )
        rows.append((*position, *metrics, sha256(terminal_ids.encode()).hexdigest()))
    return rows
