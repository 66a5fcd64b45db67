"""Brute-force reference implementations for testing the corpus operators."""

import base64
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations, groupby

import tiktoken

from shelfcast.llm.bpe import PRETOKENIZE_PATTERN

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def remove_repeated_bytes(
    texts: Sequence[str | None], length: int
) -> list[tuple[bytes, int]]:
    """Remove repeated byte n-grams and return each text's remaining bytes and number of removed spans."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length]
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded_texts:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (remaining, sum(is_removed for is_removed, _ in groupby(removal_mask)))
        )
    return results


def remove_duplicate_windows(rows: Sequence[tuple], window: int) -> list[list[str]]:
    """Return the words of each (doc_id, text) after removing windows that occur under a smaller id."""
    docs = [
        (
            math.inf if doc_id is None else doc_id,
            tuple(WORD_PATTERN.findall(text or "")),
        )
        for doc_id, text in rows
    ]
    min_doc_ids = {}
    for doc_id, words in sorted(docs):
        for i in range(len(words) - window + 1):
            min_doc_ids.setdefault(words[i : i + window], doc_id)
    results = []
    for doc_id, words in docs:
        starts = [
            i
            for i in range(len(words) - window + 1)
            if min_doc_ids[words[i : i + window]] < doc_id
        ]
        removed_indices = {i + offset for i in starts for offset in range(window)}
        results.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    return results


def count_shingles(texts: Sequence[str | None], length: int = 5) -> dict[str, Counter]:
    """Return the shingle counts of each distinct text."""
    counts = {}
    for text in {text or "" for text in texts}:
        words = tuple(WORD_PATTERN.findall(text.lower()))
        counts[text] = Counter(
            words[i : i + length]
            for i in range(max(len(words) - length + 1, bool(words)))
        )
    return counts


def tf_idf_shingles(texts: Sequence[str | None], length: int = 5) -> dict[str, dict]:
    """Return the TF-IDF shingle weights of each distinct text."""
    counts = count_shingles(texts, length)
    doc_freq = Counter(shingle for shingles in counts.values() for shingle in shingles)
    return {
        text: {
            key: tf * (1 + math.log((1 + len(counts)) / (1 + doc_freq[key])))
            for key, tf in shingles.items()
        }
        for text, shingles in counts.items()
    }


def weighted_jaccard(left: Mapping, right: Mapping) -> float:
    """Return the weighted Jaccard similarity: the sum of minimum weights over the sum of maximum weights."""
    intersection = sum(min(weight, right.get(key, 0)) for key, weight in left.items())
    return intersection / (sum(left.values()) + sum(right.values()) - intersection)


def assign_cluster_ids(
    rows: Sequence[tuple], *weightings: Mapping[str, Mapping], threshold: float = 0.8
) -> list[int | None]:
    """Return, for each (doc_id, text), the smallest id in its connected component of similar texts.

    Two texts are similar if they meet the threshold under any weighting. All weightings must have the
    same shingles.
    """
    inverted_index = defaultdict(list)
    weights = weightings[0]
    for text, shingles in weights.items():
        for shingle in shingles:
            inverted_index[shingle].append(text)
    clusters = {text: {text} for text in weights}
    for left, right in {
        pair
        for texts in set(map(tuple, inverted_index.values()))
        for pair in combinations(texts, 2)
    }:
        similarities = (
            weighted_jaccard(weighting[left], weighting[right])
            for weighting in weightings
        )
        if right not in clusters[left] and max(similarities) >= threshold - 1e-9:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    ids = defaultdict(list)
    for doc_id, text in rows:
        ids[text or ""] += [] if doc_id is None else [doc_id]
    return [
        min((i for member in clusters[text or ""] for i in ids[member]), default=None)
        for _, text in rows
    ]


def build_tiktoken_encoder(
    content: str, pattern: str = PRETOKENIZE_PATTERN
) -> Callable[[str], list[int]]:
    """Build a reference tiktoken encoder from the contents of a ranks file."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, content.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
