"""Positive PMI matrices and their truncated SVD, per decade, as DataFrame joins.

A decade's PPMI matrix has a row per first word and a column per second word;
an entry is max(0, ln(c12 * N / (c1 * c2))) with N the decade's token count.
Only positive entries are stored, as rows (decade, w1, w2, value).

The factorisation is the randomised range finder of Halko, Martinsson and
Tropp (2011, "Finding structure with randomness"), with power iterations:
Y = (M M^T)^q M Omega, Q = orth(Y), B = Q^T M, then the small l x l matrix
B B^T = U_B S^2 U_B^T gives U = Q U_B. Word vectors are rows of U S^(1/2),
the eigenvalue weighting that Levy, Goldberg and Dagan (2015, "Improving
distributional similarity with lessons learned from word embeddings") found to
work well.

Dense blocks are arrays of ``width`` doubles per word. Sparse-times-dense
products are a join on the shared word and ``width`` sums per output word,
which Spark combines map-side; the per-decade Gram matrices (l x l numbers per
decade) are the only values that reach the driver, where numpy orthonormalises
them. Tasks multiply vectors by such small matrices in numpy, a batch of words at a time. The random test matrix Omega is a hash of (decade, word, slot), so it
needs no storage and is the same on every executor and every retry. Every
product is written to the checkpoint folder, so a lost executor repeats one
product, not the chain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.session import materialize, scratch_path

VECTOR_DIMENSIONS = 16
OVERSAMPLING = 8
POWER_ITERATIONS = 2
SEED = 20111


def ppmi_matrix(pairs: DataFrame) -> DataFrame:
    """Positive PMI entries (decade, w1, w2, value) from pair counts (decade, w1, w2, c12)."""
    counted = pairs.where(F.col("c12") > 0)
    firsts = counted.groupBy("decade", "w1").agg(F.sum("c12").alias("c1"))
    seconds = counted.groupBy("decade", "w2").agg(F.sum("c12").alias("c2"))
    tokens = counted.groupBy("decade").agg(F.sum("c12").alias("tokens"))
    joined = counted.join(firsts, ["decade", "w1"]).join(seconds, ["decade", "w2"]).join(F.broadcast(tokens),
                                                                                         "decade")
    # One logarithm of the ratio: a pair that is exactly as frequent as chance scores exactly 0.
    ratio = (F.col("c12").cast("double") * F.col("tokens").cast("double")
             / (F.col("c1").cast("double") * F.col("c2").cast("double")))
    pmi = F.log(ratio)
    return joined.select("decade", "w1", "w2", pmi.alias("value")).where(F.col("value") > 0)


def _gaussian(decade: F.Column, word: F.Column, slot: F.Column, seed: int) -> F.Column:
    """A standard normal number keyed by (decade, word, slot): Box-Muller over two 53-bit hashes."""
    scale = float(2 ** 53)

    def uniform(salt: int) -> F.Column:
        bits = F.pmod(F.xxhash64(decade, word, slot, F.lit(seed + salt)), F.lit(2 ** 53))
        return (bits.cast("double") + 0.5) / scale

    return F.sqrt(-2.0 * F.log(uniform(0))) * F.cos(2.0 * math.pi * uniform(1))


def random_block(matrix: DataFrame, side: str, width: int, seed: int = SEED) -> DataFrame:
    """Omega: one row (decade, word, vec) per distinct word on ``side`` of the matrix."""
    words = matrix.select("decade", F.col(side).alias("word")).distinct()
    vec = F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                      lambda j: _gaussian(F.col("decade"), F.col("word"), j, seed))
    return words.select("decade", "word", vec.alias("vec"))


def multiply(matrix: DataFrame, block: DataFrame, along: str, out: str, width: int) -> DataFrame:
    """Sparse matrix times dense block: joins ``block`` words to the matrix's ``along`` side, sums per ``out`` word.

    One aggregation with ``width`` sums per output word, combined map-side.
    """
    joined = matrix.join(block.withColumnRenamed("word", along), ["decade", along])
    sums = joined.groupBy("decade", F.col(out).alias("word")).agg(
        *[F.sum(F.col("vec")[i] * F.col("value")).alias(f"x{i}") for i in range(width)])
    return sums.select("decade", "word", F.array(*[F.col(f"x{i}") for i in range(width)]).alias("vec"))


def gram_matrices(block: DataFrame, width: int) -> dict:
    """Per decade, the width x width matrix sum over words of vec vec^T, as numpy arrays."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            if len(batch):
                decades = batch.column("decade").to_numpy(zero_copy_only=False)
                vectors = batch.column("vec").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                for d in np.unique(decades).tolist():
                    own = vectors[decades == d]
                    sums[d] = sums.get(d, 0.0) + own.T @ own
        for d, m in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([d] * width ** 2, pa.int32()), pa.array(np.arange(width ** 2), pa.int32()), pa.array(m.ravel())],
                                             ["decade", "cell", "value"])

    cells = block.select("decade", "vec").mapInArrow(partial, "decade int, cell int, value double").groupBy("decade", "cell").agg(F.sum("value").alias("value"))
    out: dict = {}
    for r in cells.collect():
        out.setdefault(r["decade"], np.zeros(width ** 2))[r["cell"]] = r["value"]
    return {d: m.reshape(width, width) for d, m in out.items()}


def apply_small(block: DataFrame, matrices: dict, width_out: int) -> DataFrame:
    """Each row's vec times its decade's small matrix (width_in x width_out), given per decade."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                decades = batch.column("decade").to_numpy(zero_copy_only=False)
                vectors = batch.column("vec").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                out = np.empty((len(batch), width_out))
                for d in np.unique(decades).tolist():
                    out[decades == d] = vectors[decades == d] @ matrices[d]
                ends = pa.array(np.arange(len(batch) + 1) * width_out, pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column("decade"), batch.column("word"), pa.ListArray.from_arrays(ends, pa.array(out.ravel()))],
                                                 ["decade", "word", "vec"])

    # One small matrix per decade goes with the tasks: the number of decades times width squared.
    return block.select("decade", "word", "vec").mapInArrow(apply, "decade int, word string, vec array<double>")


def _orthonormalise(block: DataFrame, width: int) -> DataFrame:
    """Q with orthonormal columns spanning the block's columns, per decade: Y (Y^T Y)^(-1/2), applied twice.

    The second pass repairs the rounding of the first; both small transforms
    compose into one matrix, so Q is a single map over the written block.
    """
    composed: dict = {}
    current = block
    for _ in range(2):
        step = {}
        for decade, g in gram_matrices(current, width).items():
            w, v = np.linalg.eigh((g + g.T) / 2.0)
            floor = max(w.max(), 0.0) * 1e-13
            inv_sqrt = np.where(w > floor, 1.0 / np.sqrt(np.maximum(w, floor)), 0.0)
            step[decade] = (v * inv_sqrt) @ v.T
        composed = {d: (composed[d] @ t if d in composed else t) for d, t in step.items()}
        current = apply_small(block, composed, width)
    return current


def truncated_svd(matrix: DataFrame, rank: int = VECTOR_DIMENSIONS, oversampling: int = OVERSAMPLING,
                  power_iterations: int = POWER_ITERATIONS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Rank-``rank`` SVD of each decade's sparse matrix (decade, w1, w2, value).

    Returns (left, singular): left holds (decade, word, u) with ``u`` the word's
    row of U; singular holds (decade, component, singular_value), largest first.
    """
    spark = matrix.sparkSession
    width = rank + oversampling
    work = scratch_path(spark, "svd")
    m = materialize(matrix.select("decade", "w1", "w2", "value"), f"{work}/matrix")
    y = materialize(multiply(m, random_block(m, "w2", width, seed), "w2", "w1", width), f"{work}/y0")
    q = _orthonormalise(y, width)
    for it in range(1, power_iterations + 1):
        z = _orthonormalise(materialize(multiply(m, q, "w1", "w2", width), f"{work}/z{it}"), width)
        q = _orthonormalise(materialize(multiply(m, z, "w2", "w1", width), f"{work}/y{it}"), width)
    b = materialize(multiply(m, q, "w1", "w2", width), f"{work}/b")
    bbt = gram_matrices(b, width)
    rotations, values = {}, []
    for decade, g in bbt.items():
        w, v = np.linalg.eigh((g + g.T) / 2.0)
        order = np.argsort(w)[::-1][:rank]
        w, v = np.maximum(w[order], 0.0), v[:, order]
        # Fix each component's sign: its largest coordinate is positive.
        signs = np.sign(v[np.abs(v).argmax(axis=0), np.arange(v.shape[1])])
        v = v * np.where(signs == 0, 1.0, signs)
        rotations[decade] = v
        values += [(int(decade), i + 1, float(math.sqrt(x))) for i, x in enumerate(w)]
    left = apply_small(q, rotations, rank).withColumnRenamed("vec", "u")
    singular = spark.createDataFrame(values, "decade int, component int, singular_value double")
    return left, singular


def word_vectors(matrix: DataFrame, rank: int = VECTOR_DIMENSIONS, **options) -> DataFrame:
    """(decade, word, vector): rows of U S^(1/2) for every first word of each decade's matrix."""
    left, singular = truncated_svd(matrix, rank, **options)
    per_decade = singular.groupBy("decade").agg(
        F.sort_array(F.collect_list(F.struct("component", "singular_value"))).alias("s"))
    weights = per_decade.select("decade", F.transform("s", lambda c: F.sqrt(c["singular_value"])).alias("w"))
    joined = left.join(F.broadcast(weights), "decade")
    vector = F.transform(F.arrays_zip(F.col("u").alias("a"), F.col("w").alias("b")), lambda p: p["a"] * p["b"])
    return joined.select("decade", "word", vector.alias("vector"))
