"""Brute-force reference implementations of the spelling and conversation operators."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Mapping


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return (
            sum(left_char != right_char for left_char, right_char in zip(left, right))
            == 1
        )
    prefix_len = next(
        (i for i, char in enumerate(shorter) if char != longer[i]), len(shorter)
    )
    return shorter[prefix_len:] == longer[prefix_len + 1 :]


def compute_spelling_groups(
    counts: Mapping[str, int], min_count_ratio: int = 5
) -> list[tuple]:
    words_by_length = defaultdict(list)
    for word in counts:
        words_by_length[len(word)].append(word)
    neighbors, parents = {}, {}
    for word, n in counts.items():
        candidates = (
            candidate
            for delta in (-1, 0, 1)
            for candidate in words_by_length.get(len(word) + delta, ())
        )
        neighbors[word] = [
            candidate for candidate in candidates if is_one_edit_apart(word, candidate)
        ]
        top_neighbor = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        parents[word] = (
            top_neighbor
            if top_neighbor and counts[top_neighbor] >= min_count_ratio * n
            else None
        )

    def find_root(word: str) -> str:
        return find_root(parents[word]) if parents[word] else word

    return [
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents[word]),
        )
        for word, n in counts.items()
    ]


def group_turns_by_conversation(
    rows: Iterable[tuple],
) -> dict[int, list[tuple[str, str]]]:
    """Group ``(conv_id, turn, role, text)`` rows into an ordered list of ``(role, text)`` per conversation."""
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_id[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: [entry[2:] for entry in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }


def build_trie_nodes(conversations: Mapping[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            ids_by_prefix[tuple(conversations[conv_id][:depth])].append(conv_id)
    rows = {}
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_rows = ids_by_prefix[node], [rows[child] for child in children[node]]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        leaf_count = sum(child[5] for child in child_rows) or 1
        saved_chars = sum(child[6] for child in child_rows) + (len(ids) - 1) * (
            len(node[-1][1]) if node else 0
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows[node] = (
            ids[0],
            len(node),
            parent_id,
            len(ids),
            len(child_rows),
            leaf_count,
            saved_chars,
            digest,
        )
        children[node[:-1]] += [node] if node else []
    return list(rows.values())
