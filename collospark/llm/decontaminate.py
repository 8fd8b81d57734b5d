"""Keeping benchmark items out of training documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.llm.containment import MIN_CONTAINMENT, find_contained
from collospark.llm.text import unused


def contaminated(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``n_shingles``, ``n_found``, ``containment``.

    See ``find_contained`` for odd rows.
    """
    return find_contained(docs, benchmark, min_containment=min_containment)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all other rows and columns as they were."""
    leaking = unused("leaking_id", docs.columns)
    leaks = contaminated(docs, benchmark, min_containment).select(F.col("doc_id").alias(leaking)).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col(leaking)), "left_anti")
