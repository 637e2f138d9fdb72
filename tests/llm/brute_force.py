"""Pure Python references for the exact corpus operators, for small ``(doc_id, text)`` inputs."""

import re
from itertools import combinations, groupby


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def find_jaccard_pairs(
    rows, threshold_pct: int = 75, width: int = 5
) -> dict[tuple[int, int], int]:
    """Return the shared shingle count for each pair of ids that meets the Jaccard threshold."""
    shingle_sets = sorted((doc_id, shingles(text, width)) for doc_id, text in rows)
    return {
        (a, b): len(set_a & set_b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets, 2)
        if set_a and 100 * len(set_a & set_b) >= threshold_pct * len(set_a | set_b)
    }


def components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def remove_repeated_spans(rows, width: int = 50) -> list[tuple]:
    """Return each row with its removed spans and remaining bytes."""
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        raw = (text or "").encode()
        for start in range(len(raw) - width + 1):
            first_doc_ids.setdefault(raw[start : start + width], doc_id)
    result = []
    for doc_id, text in rows:
        raw = (text or "").encode()
        mask = bytearray(len(raw))
        for start in range(len(raw) - width + 1):
            if (
                doc_id is not None
                and first_doc_ids[raw[start : start + width]] < doc_id
            ):
                mask[start : start + width] = b"\1" * width
        runs = [
            list(run)
            for removed, run in groupby(range(len(raw)), mask.__getitem__)
            if removed
        ]
        kept_bytes = bytes(byte for byte, removed in zip(raw, mask) if not removed)
        result.append(
            (doc_id, text, [(run[0], run[-1] + 1) for run in runs], kept_bytes)
        )
    return result


def measure_contamination(
    text: str | None, items, ngram_size: int = 10
) -> tuple[int, int, list[str]]:
    """Return the text's word count, contaminated word count and matching benchmark item ids."""

    def tokenize(value: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(value))

    ngram_index = {}
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        for start in range(max(len(item) - ngram_size + 1, 1) if item else 0):
            ngram_index.setdefault(tuple(item[start : start + ngram_size]), set()).add(
                item_id
            )
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for width in set(map(len, ngram_index)):
        for start in range(len(words) - width + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + width])):
                hit_positions.update(range(start, start + width))
                matched_ids |= item_ids
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))
