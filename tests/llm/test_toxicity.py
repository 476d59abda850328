import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablelearn.llm.jobs import toxicity_report
from tablelearn.llm.toxicity import (
    PRIOR_WORDS,
    SAVING_THRESHOLDS,
    SHARE_THRESHOLDS,
    ToxicityModel,
    ToxicitySettings,
    fit_toxicity,
    threshold_errors,
)
from tablelearn.runtime import small_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_prose,
)
from tests.support import to_pandas, pairwise_auc

# Synthetic toxic vocabulary.
INSULTS = ["grumpwit", "grumpface", "zog", "blatherskite"]


def toxic_text(seed, num_words=100):
    rng = random.Random(seed)
    words = random_prose(seed, num_words).split()
    for _ in range(4):
        words.insert(rng.randrange(num_words), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        (doc_id, toxic_text(doc_id) if doc_id < 60 else random_prose(doc_id, 100))
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(300)]
    docs = documents(spark, [*texts, texts[0], (None, "no id"), (300, None), (301, "")])
    edge_case_labels = [
        (0, 0),
        (1, 1),
        (None, 1),
        (61, None),
        (300, 0),
        (301, 1),
        (999, 1),
    ]
    return docs, small_table(
        spark, labels + edge_case_labels, "doc_id bigint, toxic int"
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    report = to_pandas(toxicity_report(spark, data_dir))
    assert (
        report.score.between(0, 1).all()
        and (report.predicted == (report.score >= 0.5)).all()
    )
    held_out = report[report.held_out].merge(
        pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    )
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01
    assert pairwise_auc(held_out.score, held_out.toxic) > 0.93


def test_scores_edge_case_rows_and_detects_toxic_passage_at_end_of_long_text(
    spark, examples
):
    model = fit_toxicity(*examples)
    long_text = random_prose(1000, 100_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (None, random_prose(1001, 80)),
        (3, long_text),
        (3, long_text),
    ]
    docs = documents(
        spark,
        [
            *clean_rows,
            (3, toxic_text(1002).upper()),
            (None, f"{long_text} {toxic_text(1003)}"),
        ],
    )
    scores = [row[0] for row in docs.select(model.score()).collect()]
    assert (
        scores[:2] == [0, 0]
        and max(scores[:5]) < 0.5 <= min(scores[5:]) <= max(scores) < 1
    )
    filtered_rows = model.drop_toxic(docs).collect()
    assert [(row.doc_id, row.text) for row in filtered_rows] == clean_rows
    assert_conflicting_columns_preserved(filtered_rows)


def test_scores_match_brute_force_window_scoring(spark, examples):
    model = fit_toxicity(*examples)
    compute_saving = model.dictionaries.saving()

    def reference_score(text):
        positions = [
            pos
            for pos, word in enumerate(text.split())
            if compute_saving(word.encode()) >= model.min_saving
        ]
        windows = [
            positions[start:end]
            for end in range(len(positions) + 1)
            for start in range(end)
        ]
        candidates = [
            window for window in windows if len(window) in (1, 2, 3, 5, 8, 12, 18)
        ]
        density = max(
            (
                len(window) / (window[-1] - window[0] + 1 + PRIOR_WORDS)
                for window in candidates
            ),
            default=0,
        )
        return density and 1 / (1 + (model.min_share / density) ** 6)

    texts = [
        " ".join(toxic_text(seed + part, 10 * seed) for part in range(seed % 5))
        for seed in range(1, 60)
    ]
    scores = dict(
        documents(spark, enumerate(texts)).select("doc_id", model.score()).collect()
    )
    assert (
        scores == pytest.approx(dict(enumerate(map(reference_score, texts))))
        and len(set(scores.values())) > 30
    )


def test_model_is_independent_of_row_order(examples, many_partitions):
    docs, labels = examples
    settings = ToxicitySettings(max_examples=50, max_sample_bytes=20_000)
    assert fit_toxicity(docs, labels, settings) == fit_toxicity(
        docs.repartition(5), labels.repartition(3), settings
    )


@pytest.mark.parametrize("small", [True, False])
def test_threshold_errors_match_squared_errors_of_corresponding_models(examples, small):
    docs = examples[0].select(F.col("doc_id").alias("id"), "text")
    labels = (
        docs.filter("id % 3 = 0")
        .select("id", (F.col("id") < 30).alias("toxic"))
        .distinct()
    )
    dictionaries = fit_toxicity(*examples).dictionaries
    errors = threshold_errors(dictionaries, docs, labels, small)
    for saving_idx, share_idx in [(0, 0), (1, 35), (2, 99)]:
        model = ToxicityModel(
            dictionaries, SAVING_THRESHOLDS[saving_idx], SHARE_THRESHOLDS[share_idx]
        )
        scored = (
            docs.distinct().join(labels, "id").select(model.score(), "toxic").collect()
        )
        assert errors[saving_idx, share_idx] == pytest.approx(
            sum((score - label) ** 2 for score, label in scored)
        )


def test_labelled_documents_outside_sample_affect_thresholds(spark, examples):
    # These documents are too long to be sampled and are labelled non-toxic despite containing a few insults.
    rows = [
        (doc_id, f"{random_prose(doc_id, 8000)} grumpwit grumpface blatherskite")
        for doc_id in range(400, 500)
    ]
    extra_docs = documents(spark, rows)
    extra_labels = spark.range(400, 500).select("id", F.lit(0))
    (docs, labels), settings = examples, ToxicitySettings(max_sample_bytes=40_000)
    strict = fit_toxicity(docs, labels, settings)
    lenient = fit_toxicity(docs.union(extra_docs), labels.union(extra_labels), settings)
    assert lenient.dictionaries == strict.dictionaries
    assert (
        strict.drop_toxic(extra_docs).count(),
        lenient.drop_toxic(extra_docs).count(),
    ) == (0, len(rows))


@pytest.mark.parametrize("condition", ["toxic = 0", "toxic = 1", "false"])
def test_model_flags_nothing_when_a_class_is_missing(examples, condition):
    docs, labels = examples
    model = fit_toxicity(docs, labels.filter(condition))
    assert model == ToxicityModel() and model.drop_toxic(docs).count() == docs.count()


@pytest.mark.parametrize(
    "texts", [["you grumpwit", "you there"], [None, ""], ["same", "same"]]
)
def test_fits_with_one_example_per_class(spark, texts):
    docs = documents(spark, enumerate(texts))
    model = fit_toxicity(
        docs, small_table(spark, [(0, 1), (1, 0)], "doc_id bigint, toxic int")
    )
    toxic_score, clean_score = (row[0] for row in docs.select(model.score()).collect())
    assert toxic_score >= clean_score == 0
