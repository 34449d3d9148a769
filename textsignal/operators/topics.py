"""Topics of short texts, found by expectation maximization in passes over the posts.

A text mixes topics, and a topic is a distribution over terms. Both have a weak Dirichlet prior. In a pass every
text finds its best mix for the present topics; the expected terms per topic, summed over all texts, then
give the next topics. A text keeps no state between passes, so nothing but these sums is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from textsignal.operators.distributed import partition_sum
from textsignal.operators.sharedfits import chunks

PRIOR = 0.1         # what a prior adds to each expected count
TEXT_ROWS = 1_024   # texts that are mixed at once
TEXT_STEPS = 10     # of a text towards its best mix, per pass


def mixes(starts: np.ndarray, index: np.ndarray, value: np.ndarray, topics: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every text's shares of the topics, and each of its terms' expected counts per topic.

    ``topics`` has a row per term. Each text has at least one term.
    """
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    inside, shares = topics[index], np.full((len(starts) - 1, topics.shape[1]), 1 / topics.shape[1])
    for _ in range(TEXT_STEPS):
        expected = inside * shares[row]
        expected *= (value / expected.sum(axis=1))[:, None]
        shares = np.add.reduceat(expected, starts[:-1], axis=0) + PRIOR
        shares /= shares.sum(axis=1, keepdims=True)
    return shares, expected


def fit_topics(texts: DataFrame, width: int, topics: int, passes: int, seed: int) -> np.ndarray:
    """Each term's probability in each topic (terms by topics).

    ``texts`` has ``group`` and the ``indices`` and ``values`` of a text's terms, of which there are ``width``.
    """
    fitted = np.random.default_rng(seed).gamma(1.0, size=(width, topics)) + PRIOR
    for _ in range(passes):
        fitted /= fitted.sum(axis=0)

        def expect(batch: pa.RecordBatch, now: np.ndarray = fitted) -> np.ndarray:
            total = np.zeros_like(now)
            for _, starts, index, value in chunks(batch, TEXT_ROWS):
                expected = mixes(starts, index, value, now)[1]
                for topic in range(topics):
                    total[:, topic] += np.bincount(index, expected[:, topic], width)
            return total

        fitted = partition_sum(texts, expect, fitted.shape, arrow=True) + PRIOR
    return fitted / fitted.sum(axis=0)


def topic_shares(texts: DataFrame, topics: np.ndarray) -> DataFrame:
    """``post_id``, ``label`` (the texts' ``group``) and topic ``shares`` of each text."""

    def share(batches):
        for batch in batches:
            found = [mixes(starts, index, value, topics)[0] for _, starts, index, value in chunks(batch, TEXT_ROWS)]
            if found:
                yield pa.RecordBatch.from_pydict({"post_id": batch.column("post_id"), "label": batch.column("group"),
                                                  "shares": pa.array(list(np.concatenate(found)), pa.list_(pa.float64()))})

    return texts.mapInArrow(share, "post_id long, label int, shares array<double>")
