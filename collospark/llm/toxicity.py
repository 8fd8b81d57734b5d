"""Scoring texts for toxicity with boosted trees over a few dense features.

The features are densities per word: hits of a lexicon, hits close after a second
person, capitals, exclamation marks and letters mixed with symbols. The lexicon is
learned: word stems that are far more frequent in toxic examples than in others.
Labelled rows are dealt into three parts by their text, so that copies stay
together: half find the lexicon, a third fit the trees, the rest calibrate their output
by isotonic regression, and no part judges what it has learned from.

Scoring is a projection inside the scan: regular expressions count, trees and
calibration run in the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collospark.llm.text import words
from collospark.session import materialize, scratch_path

#: Labelled documents to learn from; of more, about this many are drawn by a hash.
MAX_EXAMPLES = 12_000
REJECT_SCORE = 0.7
STEM_CHARS = (4, 5, 6, 8)
#: A stem joins the lexicon if it occurs in this many toxic examples and this many times as often as elsewhere.
MIN_TOXIC_DOCS = 4
MIN_ODDS = 20.0
MAX_STEMS = 300
SECOND_PERSON = ["you", "your", "du", "dein", "ihr", "tu", "vous", "tú", "usted", "te"]
FEATURES = ["lexicon", "addressed", "capitals", "exclamations", "obfuscated"]


@dataclass
class ToxicityModel:
    stems: list[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def learn_lexicon(examples: DataFrame) -> list[str]:
    """Stems typical of toxic examples (``text``, ``toxic``), each the shortest that tells; words shorter than any stem count whole."""
    stems = F.array_distinct(F.flatten(F.transform(words(F.col("text")), lambda w: F.array(
        F.when(F.length(w) < STEM_CHARS[0], w), *[F.when(F.length(w) >= n, F.substring(w, 1, n)) for n in STEM_CHARS]))))
    counts = examples.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    toxic, clean = counts["toxic"] or 0, (counts["all"] or 0) - (counts["toxic"] or 0)
    if not toxic or not clean:
        return []
    seen = examples.select("toxic", F.explode(stems).alias("stem")).where(F.col("stem").isNotNull())
    odds = ((F.col("bad") + 0.5) / toxic) / ((F.col("good") + 0.5) / clean)
    telling = (seen.groupBy("stem").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
               .where((F.col("bad") >= MIN_TOXIC_DOCS) & (odds >= MIN_ODDS)))
    found = {r["stem"]: r["bad"] for r in telling.collect()}
    covered = {s for s in found if any(s[:n] in found for n in STEM_CHARS if n < len(s))}
    return sorted(sorted(found.keys() - covered, key=lambda s: (-found[s], s))[:MAX_STEMS])


def stem_pattern(stems: list[str]) -> str:
    """A regular expression for words that begin with a stem, or are one shorter than any stem."""
    if not stems:
        return "(?!)"
    return "(?<![\\p{L}])(?:" + "|".join(re.escape(s) + ("(?![\\p{L}])" if len(s) < STEM_CHARS[0] else "") for s in stems) + ")"


def features(text: Column, stems: list[str]) -> list[Column]:
    """The model's features of a text, in the order of ``FEATURES``; all 0 for null and blank texts."""
    body = F.coalesce(text, F.lit(""))
    lower = F.lower(body)
    per_word = F.greatest(F.regexp_count(body, F.lit("\\S+")), F.lit(1)).cast("double")
    hit = stem_pattern(stems)
    person = "(?<![\\p{L}])(?:" + "|".join(SECOND_PERSON) + ") (?:\\S+ ){0,3}?" + hit
    hits = F.regexp_count(lower, F.lit(hit))
    return [hits / per_word, F.when(hits > 0, F.regexp_count(lower, F.lit(person))).otherwise(0) / per_word,
            F.regexp_count(body, F.lit("[A-Z]")) / per_word,
            (F.length(body) - F.length(F.replace(body, F.lit("!"), F.lit("")))) / per_word,
            F.regexp_count(body, F.lit("[#*$%&@]+")) / per_word]


def with_features(rows: DataFrame, stems: list[str]) -> DataFrame:
    named = {f"_{n}": c.cast("double") for n, c in zip(FEATURES, features(F.col("text"), stems))}
    return VectorAssembler(inputCols=list(named), outputCol="_features").transform(rows.withColumns(named)).drop(*named)


def labelled_examples(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """``text`` and ``toxic`` of about ``max_examples`` labelled documents (all, if fewer).

    Labels are drawn by a hash of ``doc_id``. Only these few are broadcast; they pick their
    texts in the scan, and no text is shuffled. Labels with a null are left out.
    """
    known = labels.select("doc_id", "toxic").dropna()
    share = min(1.0, max_examples / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")


def fit_toxicity(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Learn from ``examples`` (``text``, ``toxic`` 0 or 1); rows with a null in either are left out.

    Without both labels in each part there is nothing to learn, and the model
    scores every text with the share of toxic examples (0 without any).
    """
    work = scratch_path(examples.sparkSession, "toxicity")
    usable = examples.select("text", F.col("toxic").cast("int").alias("toxic")).dropna()
    total = usable.count()
    share = min(1.0, max_examples / max(1, total))
    part = F.pmod(F.xxhash64("text"), F.lit(6_000_000))
    sample = usable.withColumn("part", part).where(F.floor(F.col("part") / 6) < share * 1_000_000)
    sample = materialize(sample.withColumn("part", F.element_at(F.array(*[F.lit(x) for x in (0, 0, 0, 1, 1, 2)]), (F.col("part") % 6 + 1).cast("int"))).repartition(8), f"{work}/examples")
    base_rate = float(sample.agg(F.avg("toxic")).first()[0] or 0.0)
    if sample.select("part", "toxic").distinct().count() < 6:
        return ToxicityModel([], None, None, base_rate)
    stems = learn_lexicon(sample.where(F.col("part") == 0))
    ready = materialize(with_features(sample.where(F.col("part") > 0), stems).drop("text"), f"{work}/features")
    trees = GBTClassifier(featuresCol="_features", labelCol="toxic", maxIter=12, maxDepth=3, seed=7).fit(ready.where(F.col("part") == 1))
    held = trees.transform(ready.where(F.col("part") == 2)).select("toxic", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(held)
    return ToxicityModel(stems, trees, calibration, base_rate)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, the calibrated probability of being toxic).

    Every row stays, null and empty texts included; a column named ``score`` is
    replaced.
    """
    kept = [c for c in docs.columns if c != "score"]
    if model.trees is None:
        return docs.select(*kept).withColumn("score", F.lit(model.base_rate))
    packed = docs.select(F.struct(*kept).alias("_row"), F.col(text).alias("text"))
    scored = model.trees.transform(with_features(packed, model.stems).drop("text"))
    scored = model.calibration.transform(scored.select("_row", vector_to_array("probability")[1].alias("raw")))
    return scored.select("_row.*", F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0)).alias("score"))
