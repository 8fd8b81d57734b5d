"""Dense word vectors per decade from the positive PMI matrix of the decade's pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from collospark.operators.factorize import VECTOR_DIMENSIONS, ppmi_matrix, word_vectors
from collospark.plans.corpus import corpus, new_job


def ppmi_word_vectors(spark: SparkSession, tables_dir: str, dimensions: int = VECTOR_DIMENSIONS) -> DataFrame:
    """Per decade and first word: a ``dimensions``-long vector from the truncated SVD of the PPMI matrix.

    The matrix is built from the decade pair counts after stop-word removal
    (the collocation job's first stage); words that never occur first in a pair
    with positive PMI get no vector.
    """
    pairs = new_job(spark, "ppmi").pairs(*corpus(spark, tables_dir))
    return word_vectors(ppmi_matrix(pairs), dimensions)
