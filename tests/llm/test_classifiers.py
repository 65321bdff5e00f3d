"""Held-out accuracy and odd rows of the quality, language and toxicity classifiers."""

import pytest
from pyspark.sql import functions as F

from barsmith.llm import language, quality, queries, toxicity
from barsmith.llm.samples import fold

ODD_TEXTS = [None, "", "   ", "12 345 !!", "word", "é" * 3, "long text " * 20_000]


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def held_out(spark, folder, scored, column):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", column)
    return scored.where("held_out").join(labels, "doc_id").toPandas()


def test_quality_of_held_out_documents(spark, folder):
    scored = queries.document_quality(spark, folder).cache()
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = held_out(spark, folder, scored, "quality")
    assert (rows.predicted == rows.quality).mean() > 0.95
    assert rows.score.between(0, 1).all()


def test_quality_of_long_held_out_texts(spark, folder):
    """Held-out documents of one label, joined and repeated to 500,000 characters, keep their label."""
    docs = queries.read_table(spark, folder, "documents")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(docs, queries.outside_fold(labels, 3, 1))
    rows = docs.join(labels.where(fold(F.col("doc_id"), 3) == 1), "doc_id").toPandas()
    for label in (0, 1):
        parts = [t for t in rows[rows.label == label].sort_values("doc_id").text if t]
        joined = ["\n".join(parts[i::5]) + "\n" for i in range(5)]
        texts = [(t * (500_000 // len(t) + 1))[:500_000] for t in joined]
        assert ((model.scores(texts) >= 0.5) == label).all()


def test_toxicity_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = held_out(spark, folder, queries.document_toxicity(spark, folder), "toxic")
    assert rows[rows.toxic == 1].predicted.mean() > 0.7
    assert rows[rows.toxic == 0].predicted.mean() < 0.01


def test_language_of_held_out_documents(spark, folder):
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_language(spark, folder).where("held_out").join(known, "doc_id").toPandas()
    assert (rows.lang_pred == rows.lang).mean() > 0.97


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, "x") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None)],
                                 "doc_id long, text string, score string")


def test_odd_rows_without_any_label(spark, odd):
    """Without labels the scores are neutral and no language is known."""
    none = spark.createDataFrame([], "doc_id long, label int")
    scored = quality.score_quality(odd, quality.fit_quality(odd, none)).toPandas()
    assert len(scored) == len(ODD_TEXTS) + 2 and (scored.score == 0.5).all()
    toxic = toxicity.score_toxicity(odd, toxicity.fit_toxicity(odd, none)).toPandas()
    assert len(toxic) == len(ODD_TEXTS) + 2 and (toxic.score == 0.5).all()
    langs = none.select("doc_id", F.col("label").cast("string"))
    found = language.identify_languages(odd, language.fit_languages(odd, langs)).toPandas()
    assert set(found.lang_pred) == {"und"} and (found.score == 0).all()


def test_without_any_language_label_texts_with_letters_stay(spark, odd):
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    model = language.fit_languages(unlabelled, language.language_labels(unlabelled))
    kept = language.keep_identified(unlabelled, model)
    assert kept.columns == unlabelled.columns and kept.count() == odd.count() - 4


def test_odd_rows_with_a_fitted_model(spark, folder, odd):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = language.fit_languages(docs, language.language_labels(docs))
    assert [len(f) for f in model.families] == [2, 2]
    found = language.identify_languages(odd, model).where("doc_id is not null").toPandas()
    undetermined = set(found[found.lang_pred == "und"].doc_id)
    assert undetermined == {0, 1, 2, 3}
    kept = language.keep_identified(odd, model)
    assert kept.columns == odd.columns and kept.count() == odd.count() - 4
    assert language.identify_languages(odd.limit(0), model).count() == 0


def test_one_label_class_gives_its_share(spark, odd):
    good = odd.where("doc_id is not null").select("doc_id", F.lit(1).alias("label"))
    scores = quality.score_quality(odd, quality.fit_quality(odd, good)).toPandas().score
    assert (scores > 0.8).all()


def test_only_letters_count_as_letters():
    assert not any(map(language.has_letter, [None, "", "12 ½ ² Ⅷ _ !", "\u0301"]))
    assert all(map(language.has_letter, ["1a", "ß", "漢", "ª"]))
