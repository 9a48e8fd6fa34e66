"""Brute-force reference implementations of the corpus operators. Corpora are given as ``{doc_id: text}``."""

import hashlib
import re
from collections import Counter
from itertools import combinations, groupby

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, width):
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return (
        {tuple(words[n : n + width]) for n in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def near_duplicates(texts, width, min_percent=80):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}

    def is_similar(a, b):
        if (
            not a
            or not b
            or 100 * min(len(a), len(b)) < min_percent * max(len(a), len(b))
        ):
            return False
        overlap = len(a & b)
        return 100 * overlap >= min_percent * (len(a) + len(b) - overlap)

    labels = components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingle_sets
    )


def repeats(texts, min_bytes):
    """Remove repeated substrings and return ``{doc_id: (removed byte spans, remaining bytes)}``."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            window = data[start : start + min_bytes]
            if window in seen:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return result


def repeat_digests(texts, min_bytes):
    rows = []
    for doc_id, (spans, kept_bytes) in repeats(texts, min_bytes).items():
        n_removed = sum(stop - start for start, stop in spans)
        rows.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    return rows


def text_counts(text):
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)``."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_dup_lines = sum(len(list(group)) - 1 for _, group in groupby(sorted(lines)))
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        n_dup_lines,
        len(repeat_positions),
    )


def smith_waterman_score(item, passage, match=2, mismatch=-1, gap=-1):
    """Return the best local alignment score using the standard Smith-Waterman recurrence."""
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        row = [0]
        for n, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[n] + (match if item_word == passage_word else mismatch),
                    prev_row[n + 1] + gap,
                    row[-1] + gap,
                )
            )
        prev_row, best_score = row, max(best_score, *row)
    return best_score
