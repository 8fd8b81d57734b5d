"""Backoff scores of a corpus under its own n-gram counts, in one exchange of packed n-grams.

Every three-word run of a text occurs in its own corpus, so its words never back off
after the second one, and the shorter counts cancel: with c the count of a run in the
corpus, a text of words w1, w2, w3... scores

    ln c(w1 w2) + sum of ln c(word and the two before it) - ln c(the two before it), less ln of all words,

and the usual factor for each word that its first two words lack before them.

Word pairs with the word that follows are dealt into buckets by the pair's hash; a bucket
holds all that is needed to count a pair and its followers. Texts are taken a piece at a time;
a piece sends each bucket its pairs in arrays, and each bucket answers with one row of sums,
which are added up per piece. A pair that is frequent within a piece is counted there first and
sent once per follower; the bucket answers with its scores, and the piece gives its texts their share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.llm.text import word_hashes
from collospark.session import materialize

#: Word pairs per bucket, which one task counts at a time.
BUCKET_PAIRS = 2_500_000
#: Pairs of a bucket that are sorted at once.
SORTED_PAIRS = 500_000
#: Occurrences in a piece from which a pair is counted there.
FREQUENT = 2000
#: Followers that are no words: the end of a text, and requests for the own count of its first pair or only word.
END, START, ALONE = 0, 1, 2
BACKOFF = 0.4
#: Words taken from a batch of texts at a time, and texts, whose numbers fit two bytes.
PIECE_WORDS, PIECE_TEXTS = 1_000_000, 1 << 16
#: Three kinds of rows: a piece's own (docs, sizes, and the texts and places of frequent pairs), pairs of texts, and counts.
SENT = "bucket int, piece bigint, docs binary, sizes binary, texts binary, places binary, pairs binary, followers binary, times binary"
#: A piece's own row again, sums of texts, or scores of places.
ANSWERED = "piece bigint, docs binary, sizes binary, texts binary, places binary, scores binary"
ANSWER_COLUMNS = ["piece", "docs", "sizes", "texts", "places", "scores"]
SCORED = "doc bigint, n_words bigint, score double"


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of two hashes."""
    out = (first ^ (first >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + second
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return out ^ (out >> np.uint64(32))


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of all batches, some at a time."""
    for batch in batches:
        ends = batch.column("words").offsets.to_numpy().astype(np.int64)
        crossed = np.flatnonzero(np.diff((ends[1:] - ends[0]) // PIECE_WORDS + np.arange(len(batch)) // PIECE_TEXTS))
        cuts = np.append(0, crossed + 1)
        for begin, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(batch)]):
            yield batch.slice(begin, end - begin)


def pairs_of(batch: pa.RecordBatch, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word pair and follower of every pair in a batch of texts, text by text; and all words.

    Hashes of pairs have ``bits`` bits. Each text has as many rows as words.
    """
    words = batch.column("words")
    offsets = words.offsets.to_numpy().astype(np.int64)
    flat = words.values.to_numpy(zero_copy_only=False).view(np.uint64)[offsets[0]:offsets[-1]]
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.flatnonzero(text[1:] == text[:-1])
    pair = mixed(flat[inside], flat[inside + 1])
    third = np.minimum(inside + 2, max(len(flat) - 1, 0))
    follows = (inside + 2 < len(flat)) & (text[third] == text[inside])
    follower = np.where(follows, np.maximum(flat[third] >> np.uint64(32), 3), END).astype(np.uint32)
    # The first pair of a text, or its only word, is also scored by its own count.
    begin = (offsets[:-1] - offsets[0])[sizes > 0]
    single = sizes[sizes > 0] == 1
    first = np.where(single, mixed(flat[begin], np.uint64(0)), mixed(flat[begin], flat[np.minimum(begin + 1, max(len(flat) - 1, 0))]))
    text, pair = np.append(text[inside], text[begin]), np.append(pair, first)
    follower = np.append(follower, np.where(single, ALONE, START).astype(np.uint32))
    order = np.argsort(text, kind="stable")
    return text[order], pair[order] >> np.uint64(64 - bits), follower[order], flat


def is_request(follower: np.ndarray) -> np.ndarray:
    return (follower == START) | (follower == ALONE)


def counted(pair: np.ndarray, follower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (pair, follower), how often each occurs, and the place among them of each one given."""
    order = np.lexsort((follower, pair))
    pair, follower = pair[order], follower[order]
    new = np.append(True, (pair[1:] != pair[:-1]) | (follower[1:] != follower[:-1]))[:len(pair)]
    place = np.empty(len(pair), dtype=np.uint32)
    place[order] = np.cumsum(new) - 1
    return pair[new], follower[new], np.diff(np.append(np.flatnonzero(new), len(pair))), place


def groups(labels: np.ndarray) -> list[np.ndarray]:
    """Places of equal labels, each in order."""
    order = np.argsort(labels, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(labels[order])) + 1) if len(order) else []


def send_pairs(buckets: int):
    # What is left of a pair's hash after dealing fits six bytes.
    bits = 47 + buckets.bit_length()

    def dealt(piece: int, pair: np.ndarray, follower: np.ndarray, texts=None, places=None, times=None) -> Iterator[tuple]:
        """A row for each bucket that has some of the pairs."""
        bucket = (pair % np.uint64(buckets)).astype(np.int64)
        rest = (pair // np.uint64(buckets)).view(np.uint8).reshape(-1, 8)[:, :6]
        for part in groups(bucket):
            taken = [b"" if c is None else c[part].astype(kind).tobytes() for c, kind in ((texts, np.uint16), (places, np.uint32), (times, np.uint32))]
            yield int(bucket[part[0]]), piece, b"", b"", taken[0], taken[1], rest[part].tobytes(), follower[part].tobytes(), taken[2]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(pieces(batches)):
            piece = (task << 32) + number
            text, pair, follower, flat = pairs_of(batch, bits)
            if not len(flat):
                continue
            _, place, occurs = np.unique(pair, return_inverse=True, return_counts=True)
            frequent = occurs[place] >= FREQUENT
            known, followers, times, places = counted(pair[frequent], follower[frequent])
            docs = batch.column("doc").to_numpy(zero_copy_only=False)
            sizes = np.bincount(text, minlength=len(docs)).astype(np.uint32)
            rows = [((task + number) % buckets, piece, docs.tobytes(), sizes.tobytes(), text[frequent].astype(np.uint16).tobytes(), places.tobytes(), b"", b"", b"")]
            rows += dealt(piece, pair[~frequent], follower[~frequent], texts=text[~frequent])
            rows += dealt(piece, known, followers, places=np.arange(len(known)), times=times)
            alone, times = np.unique(flat, return_counts=True)
            rows += dealt(piece, mixed(alone, np.uint64(0)) >> np.uint64(64 - bits), np.full(len(alone), END, dtype=np.uint32), times=times)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.int64()] + [pa.binary()] * 7)]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "piece", "docs", "sizes", "texts", "places", "pairs", "followers", "times"])

    return send


def pair_scores(pair: np.ndarray, follower: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The part of a text's score that each (pair, follower) has, where all rows of a pair are given."""
    own = np.unique(pair, return_inverse=True)[1]
    in_all = np.log(np.maximum(np.bincount(own, weights=times * ~is_request(follower)), 1))[own]
    both = np.unique(mixed(pair, follower.astype(np.uint64)), return_inverse=True)[1]
    followed = np.log(np.maximum(np.bincount(both, weights=times), 1))[both] - in_all
    # The first word lacks two words before it, the second one.
    opening = in_all + np.where(follower == START, 3, 2) * math.log(BACKOFF)
    return np.select([follower == END, is_request(follower)], [0.0, opening], followed)


def score_bucket(rows: list[tuple]) -> pd.DataFrame:
    """A bucket's answers: for each piece the sums of its texts over their pairs there, and the scores of what it had counted."""
    join = lambda column, kind: np.frombuffer(b"".join(getattr(r, column) for r in rows), dtype=kind)
    rows.sort(key=lambda r: len(r.times) > 0)
    short, follower, times = join("pairs", np.uint8).reshape(-1, 6), join("followers", np.uint32), join("times", np.uint32)
    asked = [(r.piece, r.texts, r.places, len(r.followers) // 4) for r in rows]
    rows.clear()
    pair = np.zeros((len(short), 8), dtype=np.uint8)
    pair[:, :6] = short
    pair = pair.view(np.uint64).ravel()
    times = np.append(np.ones(len(pair) - len(times), dtype=np.uint32), times)
    value = np.empty(len(pair))
    shares = 1 + len(pair) // SORTED_PAIRS
    share = (pair % np.uint64(shares)).astype(np.uint16)
    for part in range(shares):
        at = np.flatnonzero(share == part)
        value[at] = pair_scores(pair[at], follower[at], times[at])
    answers, begin = [], 0
    for piece, texts, places, size in asked:
        scores = value[begin:begin + size]
        begin += size
        if texts:
            text = np.frombuffer(texts, dtype=np.uint16)
            starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
            answers.append((piece, b"", b"", text[starts].tobytes(), b"", np.add.reduceat(scores, starts).tobytes()))
        elif places:
            answers.append((piece, b"", b"", b"", places, scores.tobytes()))
    return pd.DataFrame(answers, columns=ANSWER_COLUMNS)


def score_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Answers of one bucket after the other; a piece's own row passes through."""
    held: list[tuple] = []
    for batch in batches:
        own = batch["docs"].map(len) > 0
        yield batch[own].assign(scores=b"")[ANSWER_COLUMNS]
        for row in batch[~own].itertuples(index=False):
            if held and held[0].bucket != row.bucket:
                yield score_bucket(held)
                held = []
            held.append(row)
    if held:
        yield score_bucket(held)


def add_up(answers: pd.DataFrame) -> pd.DataFrame:
    """Number of words and sum of scores of every text of a piece that has words."""
    join = lambda rows, column, kind: np.frombuffer(b"".join(rows[column]), dtype=kind)
    filled = {c: answers[c].map(len) > 0 for c in ("docs", "texts", "scores")}
    own, sums, counts = answers[filled["docs"]], answers[filled["texts"] & filled["scores"]], answers[~filled["texts"] & filled["scores"]]
    sizes, places = join(own, "sizes", np.uint32), join(counts, "places", np.uint32)
    known = np.empty(len(places))
    known[places] = join(counts, "scores", np.float64)
    texts = np.append(join(sums, "texts", np.uint16), join(own, "texts", np.uint16))
    scores = np.append(join(sums, "scores", np.float64), known[join(own, "places", np.uint32)])
    total = np.bincount(texts, weights=scores, minlength=len(sizes))
    return pd.DataFrame({"doc": join(own, "docs", np.int64), "n_words": sizes.astype(np.int64), "score": total})[sizes > 0]


def bucket_answers(docs: DataFrame, buckets: int) -> DataFrame:
    """What the buckets answer to every piece of the texts: at most two rows for each bucket and piece, and one for the piece.

    Pieces are numbered by task, so rows must come in the same order where a task is repeated, as those of files do.
    """
    hashed = docs.select(F.xxhash64("doc").alias("doc"), word_hashes(F.col("body")).alias("words"))
    sent = hashed.mapInArrow(send_pairs(buckets), SENT).repartition(buckets, "bucket").sortWithinPartitions("bucket")
    return sent.mapInPandas(score_buckets, ANSWERED)


def score_within(docs: DataFrame, work: str) -> DataFrame:
    """seal (a hash of ``doc``), n_words and score of every text (``doc``, ``body``) with words, under the counts of them all.

    Texts with equal ids add up.
    """
    size = docs.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    texts = bucket_answers(docs, 1 + size // (6 * BUCKET_PAIRS)).groupBy("piece").applyInPandas(add_up, SCORED)
    sums = materialize(texts.groupBy("doc").agg(F.sum("n_words").alias("n_words"), F.sum("score").alias("score"), F.count(F.lit(1)).alias("n_texts")), f"{work}/sums")
    words = sums.agg(F.sum("n_words")).first()[0] or 1
    return sums.select(F.col("doc").alias("seal"), "n_words", ((F.col("score") - F.col("n_texts") * math.log(words)) / F.col("n_words")).alias("score"))
