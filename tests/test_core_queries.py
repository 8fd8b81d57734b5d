"""Core outputs checked against DuckDB SQL over the same small tables."""

import os

import pytest

from collospark.plans import corpus
from tests.support import assert_same_rows, rerank_without_ties, drop_threshold_ties, duck_frame

CASES = [
    ("stop_word_set", corpus.STOP_WORD_SET_SQL),
    ("remove_stopword_pairs", corpus.REMOVE_STOPWORD_PAIRS_SQL),
    ("count_pairs", corpus.COUNT_PAIRS_SQL),
    ("first_word_counts", corpus.FIRST_WORD_COUNTS_SQL),
    ("second_word_counts", corpus.SECOND_WORD_COUNTS_SQL),
    ("word_marginals", corpus.WORD_MARGINALS_SQL),
    ("decade_sizes", corpus.DECADE_SIZES_SQL),
    ("decade_token_totals", corpus.DECADE_TOKEN_TOTALS_SQL),
    ("pair_scores", corpus.PAIR_SCORES_SQL),
    ("decade_npmi_totals", corpus.DECADE_NPMI_TOTALS_SQL),
    ("score_violations", corpus.SCORE_VIOLATIONS_SQL),
    ("scored_pairs_detail", corpus.SCORED_PAIRS_DETAIL_SQL),
    ("absolute_npmi_pairs", corpus.ABSOLUTE_NPMI_PAIRS_SQL),
    ("relative_npmi_pairs", corpus.RELATIVE_NPMI_PAIRS_SQL),
    ("extract_collocations", corpus.EXTRACT_COLLOCATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_root, folder, name, sql):
    tables = os.path.join(tables_root, folder)
    actual = getattr(corpus, name)(spark, tables).toPandas()
    expected = duck_frame(tables, sql)
    assert list(actual.columns) == list(expected.columns)
    if name in ('extract_collocations',):
        actual, expected = rerank_without_ties(actual), rerank_without_ties(expected)
    if name in ("scored_pairs_detail", "relative_npmi_pairs"):
        ties = {"npmi": 0.5, "rel_npmi": 0.2}
        actual, expected = drop_threshold_ties(actual, ties), drop_threshold_ties(expected, ties)
    assert_same_rows(actual, expected)


def test_score_stage_commits_violations(spark, tables_root):
    tables = os.path.join(tables_root, "odd")
    job, inputs = corpus.scored_corpus(spark, tables, "violations-test")
    found = job.violations(*inputs)
    expected = duck_frame(tables, corpus.SCORE_VIOLATIONS_SQL)
    assert len(expected) > 0
    assert_same_rows(found.select(*expected.columns).toPandas(), expected)


def test_score_stage_alone(spark, small_tables):
    assert_same_rows(corpus.build_pair_scores(spark, small_tables).toPandas(), duck_frame(small_tables, corpus.PAIR_SCORES_SQL))
