"""The collocation job: from yearly bigram counts to each decade's ranked collocations.

Four stages, each written to the run folder and committed before the next one
starts (see ``StageStore``), so a stopped run resumes from the last complete
stage:

1. ``pairs``: drop uncountable and stop-word rows, roll years up to decades and
   sum the counts of each (decade, w1, w2): ``c12``.
2. ``pairs_c1`` and ``decade_sizes``: attach ``c1``, the first-word marginal,
   and count each decade's distinct pairs ``n`` (or its tokens, in token mode).
3. ``scores`` and ``decade_totals``: attach ``c2`` and ``n``, score every pair by
   normalised PMI and total the truncated scores per decade.
4. ``collocations`` and ``collocation_files``: keep pairs passing the absolute
   or the relative threshold, number them within each decade by score and write
   one folder of text lines per decade.

Each stage is a handful of DataFrame operations: aggregates with map-side
partial aggregation, joins against marginal tables (broadcast when their
checked size allows, shuffle joins with skew splitting otherwise), and
broadcast joins against the tiny per-decade tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.operators.counts import (decade_pairs, decade_sizes, decade_token_totals, first_word_counts,
                                         second_word_counts)
from collospark.operators.joins import join_small
from collospark.operators.scores import decade_npmi_totals, fail_on_violations, score_violations, with_npmi
from collospark.operators.selection import (attach_decade_npmi_total, order_collocations, select_collocations,
                                            validate_thresholds)
from collospark.plans.stages import StageStore
from collospark.sources.stage_files import read_collocation_files, write_collocation_files

STAGE_ORDER = ("pairs", "pairs_c1", "scores", "collocations")
SCORED_COLUMNS = ["decade", "w1", "w2", "c12", "c1", "c2", "n", "npmi"]


class CollocationJob:
    """One collocation run over a corpus, with its stages kept under ``work_dir``.

    ``n_mode="pairs"`` uses the number of distinct pairs as a decade's size;
    ``"tokens"`` uses the sum of its counts (the published NPMI definition).
    ``stabilize`` rounds each scaled score to six decimals before truncating it
    into the decade total. ``on_violation="null"`` leaves undefined scores null;
    ``"fail"`` stops the run at the first such pair. ``order`` is ``"numeric"``
    or ``"text"``. ``stage_format`` is ``"parquet"`` or ``"text"`` (headerless
    tab-separated lines, for tools that read the stages as text).
    """

    def __init__(self, spark: SparkSession, work_dir: str, min_npmi=0.5, rel_min_npmi=0.2,
                 n_mode: str = "pairs", stabilize: bool = True, on_violation: str = "null",
                 order: str = "numeric", stage_format: str = "parquet"):
        self.min_npmi, self.rel_min_npmi = validate_thresholds(min_npmi, rel_min_npmi)
        if n_mode not in ("pairs", "tokens"):
            raise ValueError(f"n_mode must be 'pairs' or 'tokens', not {n_mode!r}")
        if on_violation not in ("null", "fail"):
            raise ValueError(f"on_violation must be 'null' or 'fail', not {on_violation!r}")
        if order not in ("numeric", "text"):
            raise ValueError(f"order must be 'numeric' or 'text', not {order!r}")
        if stage_format not in ("parquet", "text"):
            raise ValueError(f"stage_format must be 'parquet' or 'text', not {stage_format!r}")
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.n_mode = n_mode
        self.stabilize = stabilize
        self.on_violation = on_violation
        self.order = order
        self.stage_format = stage_format
        self.store = StageStore(spark, self.work_dir)
        self._claim_folder()

    def _claim_folder(self) -> None:
        """Record the settings with the stages; a folder begun with other settings is refused."""
        settings = (f"min_npmi={self.min_npmi!r} rel_min_npmi={self.rel_min_npmi!r} n_mode={self.n_mode} "
                    f"stabilize={self.stabilize} order={self.order} stage_format={self.stage_format}")
        held = self.store.committed("settings")
        if held is None:
            self.store.commit("settings", settings)
        elif not held.endswith(f"/{settings}"):
            raise ValueError(f"{self.work_dir} holds a run with other settings: {held.rsplit('/', 1)[-1]}")

    # Stage 1 -------------------------------------------------------------
    def pairs(self, records: DataFrame | None = None, stop_words: DataFrame | None = None) -> DataFrame:
        """Decade pair counts (decade, w1, w2, c12)."""
        if not self.store.is_complete("pairs"):
            self._require(records, stop_words)
            self.store.write("pairs", decade_pairs(records, stop_words), fmt=self.stage_format,
                             text_stage="pairs")
        return self.store.read("pairs", fmt=self.stage_format, text_stage="pairs")

    # Stage 2 -------------------------------------------------------------
    def pairs_with_first_counts(self, records=None, stop_words=None) -> DataFrame:
        """Pairs with c1 (decade, w1, w2, c12, c1); also commits the decade sizes."""
        if not self.store.is_complete("pairs_c1") or not self.store.is_complete("decade_sizes"):
            pairs = self.pairs(records, stop_words)
            if not self.store.is_complete("decade_sizes"):
                sizes = decade_sizes(pairs) if self.n_mode == "pairs" else \
                    decade_token_totals(pairs).withColumnRenamed("tokens", "n")
                self.store.write("decade_sizes", sizes)
            if not self.store.is_complete("pairs_c1"):
                firsts = first_word_counts(pairs).persist()
                with_c1 = join_small(pairs, firsts, ["decade", "w1"])
                self.store.write("pairs_c1", with_c1.select("decade", "w1", "w2", "c12", "c1"),
                                 fmt=self.stage_format, text_stage="pairs_c1")
                firsts.unpersist()
        return self.store.read("pairs_c1", fmt=self.stage_format, text_stage="pairs_c1")

    def decade_sizes(self, records=None, stop_words=None) -> DataFrame:
        """Per decade: n (distinct pairs, or tokens in token mode)."""
        self.pairs_with_first_counts(records, stop_words)
        return self.store.read("decade_sizes")

    # Stage 3 -------------------------------------------------------------
    def scores(self, records=None, stop_words=None) -> DataFrame:
        """Every pair with its counts and score: decade, w1, w2, c12, c1, c2, n, npmi."""
        if not self.store.is_complete("scores") or not self.store.is_complete("decade_totals"):
            if not self.store.is_complete("scores"):
                with_c1 = self.pairs_with_first_counts(records, stop_words)
                seconds = second_word_counts(with_c1.select("decade", "w2", "c12")).persist()
                counted = join_small(with_c1, seconds, ["decade", "w2"])
                counted = join_small(counted, self.store.read("decade_sizes"), "decade")
                if self.on_violation == "fail":
                    counted = fail_on_violations(counted)
                self.store.write("scores", with_npmi(counted, literal=not self.stabilize).select(*SCORED_COLUMNS))
                seconds.unpersist()
            if not self.store.is_complete("decade_totals"):
                scored = self.store.read("scores")
                self.store.write("decade_totals", decade_npmi_totals(scored, self.stabilize))
        return self.store.read("scores")

    def violations(self, records=None, stop_words=None) -> DataFrame:
        """Pairs whose counts leave the score undefined, with the reason; committed beside the scores."""
        if not self.store.is_complete("violations"):
            self.store.write("violations", score_violations(self.scores(records, stop_words)))
        return self.store.read("violations")

    def decade_totals(self, records=None, stop_words=None) -> DataFrame:
        """Per decade: npmi_units and npmi_total."""
        self.scores(records, stop_words)
        return self.store.read("decade_totals")

    def scores_with_totals(self, records=None, stop_words=None) -> DataFrame:
        """Scored pairs with their decade's npmi_total attached."""
        scored = self.scores(records, stop_words)
        return attach_decade_npmi_total(scored, self.store.read("decade_totals"))

    def kept(self, records=None, stop_words=None) -> DataFrame:
        """Kept pairs (decade, npmi, w1, w2), not yet ranked."""
        return select_collocations(self.scores_with_totals(records, stop_words), self.min_npmi, self.rel_min_npmi)

    # Stage 4 -------------------------------------------------------------
    def collocations(self, records=None, stop_words=None, write_files: bool = True) -> DataFrame:
        """Kept pairs with their position: decade, npmi, w1, w2, position."""
        if not self.store.is_complete("collocations"):
            ranked = order_collocations(self.kept(records, stop_words), self.order)
            self.store.write("collocations", ranked.select("decade", "npmi", "w1", "w2", "position"))
        result = self.store.read("collocations")
        if write_files and not self.store.is_complete("collocation_files"):
            self._write_files(result)
        return result

    def _write_files(self, ranked: DataFrame) -> None:
        import uuid
        attempt = f"attempt-{uuid.uuid4().hex[:12]}"
        write_collocation_files(ranked, f"{self.work_dir}/collocation_files/{attempt}")
        self.store.commit("collocation_files", attempt)

    def collocation_files(self) -> DataFrame:
        """The written result folders read back: decade, line_no, line."""
        path = self.store.committed("collocation_files")
        if path is None:
            raise FileNotFoundError("collocation files are not written yet")
        return read_collocation_files(self.spark, path)

    def run(self, records: DataFrame, stop_words: DataFrame, stop_after: str | None = None) -> DataFrame | None:
        """Run (or resume) every stage up to ``stop_after`` (default: all) and return its output."""
        if stop_after is not None and stop_after not in STAGE_ORDER:
            raise ValueError(f"stop_after must be one of {STAGE_ORDER}")
        steps = {"pairs": self.pairs, "pairs_c1": self.pairs_with_first_counts,
                 "scores": self.scores, "collocations": self.collocations}
        last = stop_after or "collocations"
        for name in STAGE_ORDER:
            out = steps[name](records, stop_words)
            if name == last:
                return out
        return None

    @staticmethod
    def _require(records, stop_words) -> None:
        if records is None or stop_words is None:
            raise ValueError("the corpus and the stop words are needed to compute this stage")


def extract_collocations(spark: SparkSession, records: DataFrame, stop_words: DataFrame, work_dir: str,
                         min_npmi=0.5, rel_min_npmi=0.2, **options) -> DataFrame:
    """Each decade's collocations: decade, npmi, w1, w2, position (1 = strongest)."""
    job = CollocationJob(spark, work_dir, min_npmi, rel_min_npmi, **options)
    return job.run(records, stop_words)
