"""Benchmark passages with replaced words, next to a search that tries every alignment."""

import math
import random
import time
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from textsignal.llm import decontamination as dc
from textsignal.llm.words import LOWER, PUNCTUATION, split_words


def found_in(texts, items, **options):
    index = dc.SeedIndex(list(range(len(items))), items, dc.MASKS, **options)
    words = split_words(pa.array(texts, pa.large_string()), PUNCTUATION, LOWER)
    return {(r[0], r[1]): r[2:] for r in dc.overlaps(words, list(range(len(texts))), index, dc.OVERLAP, dc.SAME_WORDS)}


def longest_by_trying(text, item):
    """Length of the longest stretch, over all alignments and borders, with enough equal words."""
    a, b, best = text.split(), item.split(), 0
    need = min(dc.OVERLAP, len(b))
    for start in range(1 - len(b), len(a)):
        same = [i for i in range(max(start, 0), min(start + len(b), len(a))) if a[i] == b[i - start]]
        low, high = max(start, 0), min(start + len(b), len(a))
        for i in range(low, high):
            for j in range(i + need, high + 1):
                equal = [k for k in same if i <= k < j]
                if len(equal) >= dc.SAME_WORDS * (j - i) - 1e-9:
                    best = max(best, equal[-1] - equal[0] + 1)
    return best


@pytest.mark.parametrize("n", [7, 8, 9, 10, 11, 12, 13, 14, 15])
def test_every_pattern_of_replaced_words_is_found(n):
    item = [f"w{i}" for i in range(n if n < 13 else 40)]
    replaced = n - math.ceil(n * dc.SAME_WORDS - 1e-9)
    texts = [" ".join(["before"] * 5 + ["x" if i in gone else item[i] for i in range(n)] + ["after"] * 5)
             for gone in combinations(range(n), replaced)]
    assert len(found_in(texts, [" ".join(item)])) == len(texts)


def test_overlaps_equal_those_of_all_alignments():
    rng = random.Random(6)
    items = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(7, 22))) for _ in range(12)]
    texts = []
    for i in range(40):
        words = [rng.choice("abcdefghijkl") for _ in range(rng.randrange(25))]
        quote = items[i % 12].split()[rng.randrange(3):]
        texts.append(" ".join(words[:9] + [w if rng.random() > 0.12 else "z" for w in quote] + words[9:]))
    got = found_in(texts, items)
    want = {(i, j): n for i, t in enumerate(texts) for j, item in enumerate(items) if (n := longest_by_trying(t, item))}
    assert {k: v[1] for k, v in got.items()} == want and len(want) > 20


def test_repetitive_texts_end_soon():
    began = time.monotonic()
    got = found_in(["same " * 6400, "one two " * 1000], ["same " * 800, "two one " * 300])
    assert {k: v[1:] for k, v in got.items()} == {(0, 0): (800, 800), (1, 1): (600, 600)}
    assert time.monotonic() - began < 10


def test_short_items_can_take_part():
    assert not found_in(["so few words here"], ["few words here"])
    assert not found_in(["a b c d e f"], ["a b c d e f"]) and found_in(["a b c d e f"], ["a b c d e f"], least_words=5)


def test_empty_tables_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f g h"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a b c d e f g h", 1)], "item_id long, text string, doc_id long")
    assert [tuple(r) for r in dc.find_benchmark_passages(docs, items).collect()] == [(None, None, 0, 8, 8)]
    assert dc.find_benchmark_passages(docs, items.limit(0)).count() == 0
    assert dc.find_benchmark_passages(docs.limit(0), items).count() == 0
