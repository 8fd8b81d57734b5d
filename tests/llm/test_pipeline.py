"""The chain of stages on documents made up for the test: repeated and missing ids, odd texts and clashing column names."""

import random

import pytest

import corpus_pipeline as pipeline


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8))) + ("." if i % 8 == 7 else "") for i in range(n))


EXTRA = ["score", "copy_id", "removed_sentences", "leaking_id", "document", "raw"]
SCHEMA = "doc_id bigint, text string, n_chars bigint, " + ", ".join(f"{c} string" for c in EXTRA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = tmp_path_factory.mktemp("tables")
    texts = [(i, prose(i)) for i in range(30)] + [(30, prose(3)), (31, prose(4) + " " + prose(31, 9)), (7, prose(7)), (None, prose(90)), (None, prose(90)),
                                                  (40, None), (41, ""), (42, " \n"), (43, prose(5, 30) + " " + prose(77))]
    rows = [(i, t, len(t or ""), *["mine"] * len(EXTRA)) for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(1, prose(77))], "item_id bigint, text string").write.parquet(f"{out}/benchmark.parquet")
    spark.createDataFrame([(i, 0) for i in range(9)], "doc_id bigint, toxic int").write.parquet(f"{out}/labels.parquet")
    return str(out)


def test_each_stage_keeps_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        rows = docs.collect()
        assert docs.columns == columns and all(r[c] == "mine" for r in rows for c in EXTRA), name
        left[name] = rows
    assert len(left["toxicity"]) == 39
    ids = sorted((r.doc_id for r in left["near copies"]), key=lambda i: -1 if i is None else i)
    assert [i for i in ids if i is not None and i < 30] == list(range(30)) and 30 not in ids and ids.count(None) == 1
    assert 43 in ids and 43 not in {r.doc_id for r in left["benchmark leaks"]}
    assert {r.doc_id for r in left["benchmark leaks"]} >= {0, 1, 2, 40, 41, 42}


def test_the_whole_chain_and_an_empty_table(spark, folder, tmp_path):
    packed = pipeline.run(spark, folder)
    assert packed.count() > 0
    for name in ("benchmark", "labels", "documents"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
