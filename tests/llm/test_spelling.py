"""Test spelling groups against a brute-force all-pairs comparison. All words are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import frequency_trie
from quayside.llm.frequency_trie import (
    LetterGroups,
    TrieShards,
    Subtrie,
    EncodedWords,
    get_sort_keys,
)
from quayside.llm.spelling import count_words, group_spellings, extract_words
from quayside.sources.tables import literal_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, with_conflicting_columns
from tests.llm.plain import compute_spelling_groups


def vocabulary(spark, rows):
    return literal_table(spark, "word string, n long", rows).repartition(3)


def make_shards(words: EncodedWords, num_shards: int) -> TrieShards:
    keys = np.sort(get_sort_keys(words.paths(), words.halves()[0]))
    return TrieShards(
        np.unique(keys[np.arange(1, num_shards) * len(keys) // num_shards])
    )


@pytest.mark.parametrize("words_per_shard", [100_000, 90])
def test_matches_brute_force_regardless_of_sharding(spark, words_per_shard):
    rng = random.Random(1)
    alphabet = "aabbcdeéßz東🙂"
    words = {
        "".join(rng.choices(alphabet, k=length))
        for length in (1, 2, 3, 4, 6, 9, 30, 62, 63, 64) * 25
    }
    for _ in range(1000):
        word = rng.choice(sorted(words))
        position = rng.randint(0, len(word))
        words.add(
            word[:position]
            + rng.choice(["", *alphabet])
            + word[position + rng.randint(0, 1) :]
        )
    words |= set(map("".join, permutations("abcde")))
    counts = {word: 3 ** rng.randint(0, 8) for word in sorted(words - {""})}
    grouped_df = group_spellings(
        vocabulary(spark, counts.items()), words_per_shard=words_per_shard
    )
    assert_same_rows(grouped_df, compute_spelling_groups(counts))


def test_handles_chains_ties_duplicates_nulls_long_words_and_conflicting_columns(spark):
    chain_counts = {"x" * length: 5**length for length in range(1, 11)}
    long_word = "ab" * 500_000
    counts = chain_counts | {
        "colour": 2,
        "colours": 10,
        "color": 10,
        "colouré": 9,
        long_word: 50,
        long_word[1:]: 1,
        f"{long_word}ab": 1,
    }
    rows = [
        *(counts | {"color": 4}).items(),
        ("color", 3),
        ("color", 3),
        (None, 9),
        ("", 9),
        ("y", None),
        ("z", 0),
    ]
    grouped_rows = group_spellings(
        with_conflicting_columns(
            vocabulary(spark, rows), "form", "root", "shard", "n_near"
        )
    ).collect()
    assert_same_rows(grouped_rows, compute_spelling_groups(counts))
    assert {row.root for row in grouped_rows if row.word in ("x", "colour")} == {
        "x" * 10,
        "color",
    }
    assert group_spellings(vocabulary(spark, [])).count() == 0
    with pytest.raises(ValueError):
        group_spellings(vocabulary(spark, rows), dominance=1)


def test_extracts_maximal_letter_sequences_without_truncating_texts(spark):
    rows = [
        (1, "ÉCOLE's naïve-Naïve x2"),
        (2, None),
        (3, ""),
        (None, "naïve " * 300_000 + "last"),
        (4, "x"),
        (4, "x"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(*row, None) for row in rows]), "word", "n"
    )
    word_counts_df = count_words(extract_words(docs_df), min_length=1, min_count=1)
    assert_same_rows(
        word_counts_df,
        [("École", 1), ("s", 1), ("naïve", 300_002), ("x", 3), ("last", 1)],
    )
    assert_same_rows(
        count_words(extract_words(docs_df, 5), min_length=5), [("naïve", 300_002)]
    )
    assert extract_words(docs_df.limit(0)).count() == 0


def test_anagram_leaf_is_distributed_across_shards_and_avoids_all_pairs_comparison(
    monkeypatch,
):
    letter_groups = LetterGroups(Counter("abcdefgh"))
    words = EncodedWords(
        pa.array(map("".join, permutations("abcdefgh"))), letter_groups
    )
    row_indices, visited_shards = make_shards(words, 20).visits(words)
    assert np.median(np.bincount(visited_shards)) < 0.15 * len(words) and len(
        row_indices
    ) <= 4 * len(words)

    comparison_counts = []
    original_check = frequency_trie._one_edit_apart
    monkeypatch.setattr(
        frequency_trie,
        "_one_edit_apart",
        lambda *args: comparison_counts.append(len(args[1])) or original_check(*args),
    )
    assert not any(
        len(matches)
        for _, matches in Subtrie(words, make_shards(words, 1), 0).near(words)
    )
    assert sum(comparison_counts) < 50 * len(words)


def test_search_prunes_most_shards():
    rng = random.Random(2)
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    raw_words = {
        "".join(rng.choices(alphabet, k=rng.randint(6, 14))) for _ in range(30_000)
    }
    words = EncodedWords(pa.array(sorted(raw_words)), LetterGroups(Counter(alphabet)))
    assert len(make_shards(words, 2000).visits(words)[0]) < 40 * len(words)
