"""Each stage of the corpus pipeline on small documents. All texts, insults and secrets here are made up."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("rn", "st", "l", "m")]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, secrets string, copy string, toxicity string, Size int"


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture()
def folder(spark, workdir):
    texts = [prose(30, k) + (" you grumblard and snortwit" if k % 4 == 0 else "") for k in range(200)]
    texts += [None, "", " \n", prose(20_000, 900), texts[1], texts[1] + " more", "password = 'kdjfh38dkfj3hd'"]
    rows = [(k, t, "en" if k % 2 else None, "s" if k % 3 else None, len(t or ""), "mine", "mine", "mine", k) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{workdir}/documents.parquet")
    labels = spark.range(200).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    labels.write.parquet(f"{workdir}/labels.parquet")
    return workdir


def test_stages_keep_clean_rows_and_their_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        rows = out.collect()
        assert all(r.secrets == r.copy == r.toxicity == "mine" for r in rows)
        kept[name] = {r.doc_id: r.text for r in rows}
        assert stage(spark, docs.limit(0), folder).count() == 0
    every = set(range(207))
    assert set(kept["toxicity"]) == {k for k in every if k >= 200 or k % 4}
    assert every - set(kept["near copies"]) == {204, 205}
    assert set(kept["secrets"]) == every and "kdjfh38dkfj3hd" not in kept["secrets"][206] and kept["secrets"][1] == prose(30, 1)
    assert set(kept["source mix"]) <= every


def test_the_whole_run_counts_tokens_of_what_is_kept(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and not {r.doc_id for r in rows} & {0, 4, 204, 205}
    assert all(r.n_tokens >= 2 and r.n_tokens * 4 == len(r.piece_ids) for r in rows)
