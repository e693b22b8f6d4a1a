"""Brute-force reference implementations of the corpus operators."""

import re
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, cycle, pairwise
from math import floor

import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash


def normalize_words(text: str | None) -> list[str]:
    return [
        unicodedata.normalize("NFKC", word).lower() for word in (text or "").split()
    ]


def count_shingles(text: str | None, length: int = 5) -> Counter:
    words = normalize_words(text)
    return Counter(
        tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def duplicate_clusters(rows: list[tuple], threshold: float = 0.8) -> list[tuple]:
    """Return each row's id, the minimum id in its near-duplicate cluster, and the cluster size."""
    bags = [count_shingles(text) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if right in clusters[left] or bags[left].keys().isdisjoint(bags[right]):
            continue
        if weighted_jaccard(bags[left], bags[right]) >= threshold:
            merged = clusters[left] | clusters[right]
            for index in merged:
                clusters[index] = merged
    member_ids = [[rows[index][0] for index in cluster] for cluster in clusters]
    min_ids = [
        min((i for i in ids if i is not None), default=None) for ids in member_ids
    ]
    return [
        (row[0], min_id, len(ids))
        for row, min_id, ids in zip(rows, min_ids, member_ids)
    ]


def leaks(
    text: str | None, items: list[tuple], ngram_size: int = 13, max_mismatches: int = 2
) -> list[tuple]:
    """Find benchmark contamination by comparing every item n-gram at every position in the text."""

    def tokenize(text: str | None) -> list[str]:
        return regex.findall(r"\p{Han}|[^\W_\p{Han}]+", (text or "").lower())

    item_ngrams = set()
    for item_id, item in items:
        if tokens := tokenize(item):
            for start in range(max(1, len(tokens) - ngram_size + 1)):
                item_ngrams.add((tuple(tokens[start : start + ngram_size]), item_id))
    tokens = tokenize(text)
    matches_by_item = defaultdict(list)
    for ngram, item_id in item_ngrams:
        for start in range(len(tokens) - len(ngram) + 1):
            mismatches = sum(map(str.__ne__, ngram, tokens[start : start + len(ngram)]))
            if mismatches / len(ngram) <= max_mismatches / ngram_size:
                matches_by_item[item_id].append((start, start + len(ngram), mismatches))
    summaries = {
        item_id: list(zip(*matches)) for item_id, matches in matches_by_item.items()
    }
    return sorted((i, min(s), max(e), min(m)) for i, (s, e, m) in summaries.items())


def deduplicate_lines(rows: list[tuple]) -> dict[int, list[list[str]]]:
    """Return each document's lines as word lists, keeping only first occurrences in the corpus."""
    seen, unique_lines = set(), {}
    for doc_id, text in sorted(rows):
        unique_lines[doc_id] = []
        for line in text.split("\n"):
            if line.split() and tuple(normalize_words(line)) not in seen:
                seen.add(tuple(normalize_words(line)))
                unique_lines[doc_id].append(line.split())
    return unique_lines


def _split_mix(value: int) -> int:
    value %= 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def _select_candidate_runs(words: list[str]) -> set[tuple[int, int]]:
    """In each 50-word window, select the 26-word runs whose first trigram has the minimum hash."""
    normalized = pc.utf8_normalize(pa.array(words, pa.string()), "NFKC").to_pylist()
    hashes = list(map(xxhash.xxh3_64_intdigest, normalized))
    runs = set()
    trigrams = zip(hashes, hashes[1:], hashes[2:])
    keys = [_split_mix(a + _split_mix(b + _split_mix(c))) | 1 for a, b, c in trigrams]
    for start in range(len(words) - 49):
        min_key = min(keys[start : start + 25])
        runs |= {(i, i + 26) for i in range(start, start + 25) if keys[i] == min_key}
    return runs


def remove_repeated_text(rows: list[tuple]) -> dict[int, list[str]]:
    """Return each document's words after removing duplicate lines and runs.

    Duplicate runs are extended in both directions while they match their first occurrence.
    """
    words_by_id = {doc_id: normalize_words(text) for doc_id, text in rows}
    first_occurrences = {}
    remaining = {}
    for doc_id, text in sorted(rows):
        words, removed, groups = words_by_id[doc_id], set(), []
        line_spans = pairwise(
            accumulate((len(line.split()) for line in text.split("\n")), initial=0)
        )
        for start, end in sorted({*line_spans, *_select_candidate_runs(words)}):
            first = first_occurrences.setdefault(
                tuple(words[start:end]), (doc_id, start, end)
            )
            if first != (doc_id, start, end):
                removed.update(range(start, end))
                if (
                    end - start >= 26
                    and groups
                    and start < max(span[1] for span in groups[-1])
                ):
                    groups[-1].append((start, end, first))
                elif end - start >= 26:
                    groups.append([(start, end, first)])
        for group in groups:
            head = group[0]
            tail = max(group, key=lambda span: (span[1], span[0]))
            for offset, (source_id, *bounds), step in (
                (head[0] - 1, head[2], -1),
                (tail[1], tail[2], 1),
            ):
                source_offset = bounds[0] - 1 if step < 0 else bounds[1]
                for pos, source_pos in (
                    (offset + n * step, source_offset + n * step) for n in range(24)
                ):
                    in_bounds = 0 <= pos < len(words) and 0 <= source_pos < len(
                        words_by_id[source_id]
                    )
                    if (
                        not in_bounds
                        or words[pos] != words_by_id[source_id][source_pos]
                    ):
                        break
                    removed.add(pos)
        remaining[doc_id] = [
            word for i, word in enumerate(text.split()) if i not in removed
        ]
    return remaining


def find_plaintext_secrets(text: str | None) -> list[str]:
    """Return ``kind:start:end`` for each plaintext secret, sorted by start, then rule order."""
    assignment = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    """Allocate 150% of the total size across sources using the repeating weights 3, 1, 2.

    Each target is capped at twice the source's size, and any excess is redistributed.
    """
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    targets, excess = dict.fromkeys(sizes, Fraction()), Fraction(3, 2) * sum(
        sizes.values()
    )
    while excess:
        below_cap = [name for name in sizes if targets[name] < 2 * sizes[name]]
        for name in below_cap:
            targets[name] += excess * weights[name] / sum(map(weights.get, below_cap))
        excess = sum(max(0, targets[name] - 2 * sizes[name]) for name in sizes)
        targets = {
            name: min(targets[name], Fraction(2 * sizes[name])) for name in sizes
        }
    return targets


def prefix_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Return one tuple per trie node.

    Each holds the minimum conversation id, depth, parent's minimum conversation id, conversation
    count, child count, leaf count, saved tokens, and ids of the conversations ending at the node.
    """
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in members if prefix)
    nodes = []
    for prefix, ids in members.items():
        subtree = [other for other in members if other[: len(prefix)] == prefix]
        parent_id = members[prefix[:-1]][0] if prefix else None
        n_leaves = sum(not child_counts[other] for other in subtree)
        saved_tokens = sum(
            (len(members[other]) - 1) * len(other[-1][1]) for other in subtree if other
        )
        ending_ids = [
            conv_id for conv_id in ids if len(conversations[conv_id]) == len(prefix)
        ]
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent_id,
                len(ids),
                child_counts[prefix],
                n_leaves,
                saved_tokens,
                ending_ids,
            )
        )
    return nodes


def hard_negatives(rows: list[tuple], every: int) -> list[tuple]:
    """Mine hard negatives by ranking all ``(id, label, vector)`` rows against each anchor."""
    triplets = []
    for anchor, anchor_label, anchor_vector in rows:
        if anchor % every:
            continue
        scored = [
            (
                sum(
                    floor(256 * x) * floor(256 * y)
                    for x, y in zip(anchor_vector, vector)
                ),
                vec_id,
                label,
            )
            for vec_id, label, vector in rows
        ]
        scored.sort(key=lambda entry: (-entry[0], entry[1]))
        positives = [
            entry for entry in scored if entry[2] == anchor_label and entry[1] != anchor
        ]
        negatives = [entry for entry in scored if entry[2] != anchor_label]
        for pos_rank, (pos_score, positive, _) in enumerate(positives[:5], 1):
            in_range = [
                entry
                for entry in negatives
                if 30 * pos_score <= 100 * entry[0] <= 90 * pos_score
            ]
            for neg_rank, (neg_score, negative, _) in enumerate(in_range[:10], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        neg_rank,
                        negative,
                        pos_score,
                        neg_score,
                        pos_rank,
                    )
                )
    return triplets
