import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, get, split

from mirante.llm import language, quality, toxicity
from mirante.llm.rows import sample_balanced_classes
from mirante.llm.tables import read_corpus
from tests.llm.support import documents, generate_text, table
from tests.support import create_df, get_executed_plan, collect_rows

TABLES = "sf0.1"

HOLDOUT_PREDICATE = "doc_id % 4 = 1"


@pytest.fixture(scope="module")
def docs(spark, tables):
    return read_corpus(spark, tables, "documents")


@pytest.fixture(scope="module")
def labels(spark, tables):
    return read_corpus(spark, tables, "labels")


def test_balanced_sample_is_bounded_and_retains_minority_class(spark):
    df = spark.range(5000).selectExpr(
        "id AS doc_id", "if(id < 20, 'rare', 'common') AS lang"
    )
    sample_df, class_counts = sample_balanced_classes(df, "lang", 200)
    assert class_counts == {"common": 4980, "rare": 20}
    assert dict(collect_rows(sample_df.groupBy("lang").count())) == {
        "common": pytest.approx(100, abs=30),
        "rare": 20,
    }
    assert (
        sample_balanced_classes(
            df.withColumn("doc_id", col("doc_id") % 50), "lang", 200
        )[0].count()
        <= 200
    )


def test_language_scores_are_calibrated_and_low_confidence_is_rejected(spark, docs):
    model = language.fit(docs.where(f"NOT {HOLDOUT_PREDICATE}"), sample_rows=2000)
    single_words_df = docs.where(HOLDOUT_PREDICATE).withColumn(
        "text", get(split("text", r"\s+"), 30)
    )
    predictions_df = language.identify(single_words_df, model)
    assert "Exchange" not in get_executed_plan(predictions_df)
    results = collect_rows(
        predictions_df.where("lang_pred <> 'und'"),
        "lang = lang_pred",
        "score",
        "rejected",
    )
    is_correct, scores, is_rejected = map(np.array, zip(*results, strict=True))
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.03)
    assert is_correct[~is_rejected].mean() > 0.97 > 0.8 > is_correct[is_rejected].mean()


def test_language_identification_handles_edge_cases(spark):
    # Synthetic languages, one in Greek script.
    rows = [
        *[(1, "the thing", "en")] * 2,
        (None, "άλφα βήτα", "el"),
        (2, "1 2", "xx"),
        (3, "zz", None),
    ]
    model = language.fit(
        documents(spark, [*rows, (4, None, "yy")]), steps_per_language=50
    )
    assert model.languages == ["el", "en"]
    texts = [
        None,
        "",
        "12 !? ½",
        "ΆΛΦΑ",
        "ΆΛΦΑ",
        "thing " * 10 + "βήτα " * 200_000,
        "«Thing»",
    ]
    predictions_df = language.identify(
        documents(spark, [(None, text) for text in texts]), model
    )
    actual = collect_rows(predictions_df, "lang_pred", "score", "rejected", "size")
    assert actual[:3] == [("und", 0, True, "extra")] * 3
    assert [row[0] for row in actual[3:]] == ["el", "el", "el", "en"]
    assert actual[3] == actual[4]
    assert collect_rows(
        language.identify(documents(spark, [(1, "thing")]), None), "lang_pred"
    ) == [("und",)]


def test_quality_model_is_accurate_on_holdout_and_independent_of_partitioning(
    docs, labels, monkeypatch
):
    model = quality.fit(docs, labels.where(f"NOT {HOLDOUT_PREDICATE}"))
    scored_df = quality.score(docs.where(HOLDOUT_PREDICATE), model).join(
        labels, "doc_id"
    )
    scores, true_labels = map(
        np.array, zip(*collect_rows(scored_df, "score", "quality"), strict=True)
    )
    assert ((scores >= 0.7) == true_labels).mean() > 0.99
    assert ((scores - true_labels) ** 2).mean() < 0.01

    monkeypatch.setattr(quality, "PARTITION_ROWS", 500)
    repartitioned_model = quality.fit(
        docs.repartition(7), labels.where(f"NOT {HOLDOUT_PREDICATE}")
    )
    assert repartitioned_model.weights == pytest.approx(model.weights, abs=1e-6)


def test_isotonic_curve_pools_adjacent_violators():
    scores, rates = quality.isotonic_curve(
        [(0.0, 0, 2), (0.2, 3, 4), (0.4, 1, 4), (0.6, 1, 2), (0.8, 2, 2)]
    )
    assert list(zip(scores, rates, strict=True)) == [
        (0.0, 0),
        (0.2, 0.5),
        (0.6, 0.5),
        (0.8, 1),
    ]


def test_quality_scoring_handles_edge_cases(spark):
    # Odd-numbered documents are synthetic spam.
    rows = [
        (doc_id, "BUY!! " * (20 + doc_id) if doc_id % 2 else generate_text(doc_id, 40))
        for doc_id in range(40)
    ]
    label_rows = [(doc_id, 1 - doc_id % 2) for doc_id in range(40)] + [
        (0, 1),
        (None, 0),
        (2, None),
        (4, 7),
        (99, 0),
    ]
    docs_df = documents(
        spark,
        [*rows, rows[0], (None, None), (50, ""), (51, generate_text("long", 300_000))],
    )
    score_rows = collect_rows(
        quality.score(
            docs_df, quality.fit(docs_df, table(spark, "labels", label_rows))
        ),
        "score",
    )
    scores = [score for (score,) in score_rows]
    assert [score > 0.5 for score in scores[:40]] == [True, False] * 20
    assert scores[40] == scores[0] and scores[41] == scores[42]
    assert all(0 <= score <= 1 for score in scores)
    assert set(
        collect_rows(
            quality.score(docs_df, quality.fit(docs_df, table(spark, "labels", []))),
            "score",
        )
    ) == {(0.5,)}


def test_toxicity_model_is_accurate_on_holdout(docs, labels):
    chain = toxicity.fit(
        docs, labels.where(f"NOT {HOLDOUT_PREDICATE}"), toxicity.seeded_categories()
    )
    scored_df = toxicity.score(docs.where(HOLDOUT_PREDICATE), chain)
    assert "Exchange" not in get_executed_plan(scored_df)
    labelled_df = scored_df.join(
        labels.withColumnRenamed("toxic", "label"), "doc_id"
    ).where("quality = 1")
    positive_rates = dict(
        collect_rows(labelled_df.groupBy("label").agg(avg(col("toxic").cast("int"))))
    )
    assert positive_rates[1] > 0.98 and positive_rates[0] < 0.005


def test_detects_toxic_passage_in_long_clean_text(spark, docs, labels):
    chain = toxicity.fit(
        docs, labels.where(f"NOT {HOLDOUT_PREDICATE}"), toxicity.seeded_categories()
    )
    toxic_df = docs.join(
        labels.where(f"{HOLDOUT_PREDICATE} AND toxic = 1 AND quality = 1"), "doc_id"
    )
    passages = [
        text
        for (text,) in collect_rows(
            toxic_df.where("lang IN ('es', 'fr', 'de')"), "text"
        )
    ]
    prefix = generate_text("before", 10_000)
    suffix = generate_text("after", 10_000)
    padded_df = documents(
        spark, [(None, f"{prefix} {passage} {suffix}") for passage in ["", *passages]]
    )
    baseline_flag, *passage_flags = (
        is_toxic
        for (is_toxic,) in collect_rows(toxicity.score(padded_df, chain), "toxic")
    )
    assert not baseline_flag
    # Allow some misses: some passages contain their toxic stem only once or twice, as clean texts also do.
    assert np.mean(passage_flags) > 0.8


def test_classifier_chain_uses_earlier_categories_and_handles_edge_cases(spark):
    # Synthetic toxic terms: "grr" is rude, "bam" is violent, and either makes a text toxic.
    rng, rows, label_rows = random.Random(0), [], []
    for doc_id in range(400):
        is_rude = rng.random() < 0.15
        is_violent = rng.random() < 0.15
        rows.append(
            (
                doc_id,
                generate_text(doc_id, 30, vocabulary=300)
                + " grr" * is_rude
                + " bam" * is_violent,
            )
        )
        label_rows.append(
            (doc_id, int(is_rude), int(is_violent) or None, int(is_rude or is_violent))
        )
    schema = dict.fromkeys(["doc_id", "rude", "violent", "toxic"], "bigint")
    labels_df = create_df(
        spark,
        schema,
        [*label_rows, label_rows[0], (None, 1, 1, 1), (1, 0, 0, None), (500, 0, 0, 0)],
    )
    categories = {name: col(name) == 1 for name in ("rude", "violent")}
    chain = toxicity.fit(
        documents(spark, [*rows, rows[0], (500, None), (None, "grr")]),
        labels_df,
        categories,
    )
    assert min(chain.link_weights[-1][1:]) > 2

    long_text = generate_text("long", 300_000, vocabulary=300)
    texts = [None, "", long_text, f"{long_text} “GRR”", "bam", "bam"]
    scored_df = toxicity.score(
        documents(spark, [(None, text) for text in texts]), chain
    )
    expected = (
        [(False, False, False)] * 3 + [(True, False, True)] + [(False, True, True)] * 2
    )
    assert (
        collect_rows(scored_df, "rude_score > 0.5", "violent_score > 0.5", "toxic")
        == expected
    )


@pytest.mark.parametrize(
    "marks", [[], [(1, 1, 0)]], ids=["no labels", "no toxic label"]
)
def test_drop_toxic_keeps_all_rows_without_positive_labels(spark, marks):
    docs_df = documents(spark, [(1, "one"), (2, "two")])
    chain = toxicity.fit(
        docs_df, table(spark, "labels", marks), toxicity.seeded_categories()
    )
    assert collect_rows(toxicity.drop_toxic(docs_df, chain)) == collect_rows(docs_df)
