"""Collocation extraction on Spark.

Finds word pairs that occur together more often than chance predicts, per
decade, in a corpus of dated bigram counts: drop stop words, roll counts up by
decade, score each pair by normalised pointwise mutual information (NPMI), keep
pairs meeting an absolute or a decade-relative threshold and rank them.
"""

__version__ = "0.1.0"
