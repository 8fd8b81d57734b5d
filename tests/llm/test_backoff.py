"""Backoff scores of a corpus under its own counts against the formula, on words made up for the test."""

import math
import random
from collections import Counter

import pytest

from collospark.llm import backoff_batches
from collospark.llm.backoff import score_documents


def by_formula(texts):
    words = {i: (t or "").split() for i, t in texts}
    grams = Counter(tuple(w[i:i + n]) for w in words.values() for n in (1, 2, 3) for i in range(len(w) - n + 1))
    total = sum(len(w) for w in words.values())

    def chance(w, i):
        seen = w[max(0, i - 2):i + 1]
        return 0.4 ** (3 - len(seen)) * grams[tuple(seen)] / (grams[tuple(seen[:-1])] if len(seen) > 1 else total)

    return {i: (len(w), sum(math.log(chance(w, k)) for k in range(len(w))) / len(w) if w else None) for i, w in words.items()}


@pytest.mark.parametrize("frequent,piece,bucket", [(2000, 1_000_000, 4_000_000), (5, 300, 400), (1, 50, 100)])
def test_scores_equal_the_formula(spark, monkeypatch, frequent, piece, bucket):
    for name, value in (("FREQUENT", frequent), ("PIECE_WORDS", piece), ("BUCKET_PAIRS", bucket), ("SORTED_PAIRS", bucket // 3)):
        monkeypatch.setattr(backoff_batches, name, value)
    rng = random.Random(4)
    texts = [(i, " ".join(rng.choice("abcdefgh") * rng.choice((1, 1, 2)) for _ in range(rng.choice((0, 1, 2, 3, 40))))) for i in range(200)]
    texts += [(200, None), (201, "unheard"), (202, "a b " * 300)]
    got = {r.doc_id: (r.n_words, r.score) for r in score_documents(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()}
    want = by_formula(texts)
    assert got.keys() == want.keys()
    for i, (n, score) in want.items():
        assert got[i] == (n, None if score is None else pytest.approx(score, abs=1e-9)), texts[i]


def test_buckets_answer_a_piece_and_not_each_text(spark, monkeypatch):
    monkeypatch.setattr(backoff_batches, "FREQUENT", 1000)
    rng = random.Random(5)
    texts = [(i, "the same " * 20 + " ".join(rng.choice("abcdefgh") * rng.choice((1, 2)) for _ in range(60))) for i in range(150)]
    docs = spark.createDataFrame(texts, "doc bigint, body string").coalesce(1)
    assert backoff_batches.bucket_answers(docs, 7).count() <= 1 + 2 * 7
