import random

import numpy as np
import pytest

from ledgerwood.llm.toxicity import (
    DesignMatrix,
    drop_toxic,
    fit_from_labels,
    minimise_pu_risk,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, random_text, table
from tests.support import collect_sorted

# Synthetic insults: two fixed words and one stem with a variable suffix.
INSULTS = ("grunk", "blarg", "snerd{}")


def make_document_text(doc_id):
    words = random_text(doc_id, 40).split()
    if doc_id % 8 == 0:
        words[10:12] = (
            word.format(doc_id) for word in random.Random(doc_id).sample(INSULTS, 2)
        )
    return " ".join(words)


def labels(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [
            *((doc_id, make_document_text(doc_id)) for doc_id in range(880)),
            *EDGE_CASE_DOCUMENTS,
        ],
    )
    label_rows = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)]
    return fit_from_labels(
        docs_df, labels(spark, [*label_rows, (0, 0), (None, 1), (401, None)])
    )


def test_classifies_unseen_documents(spark, model):
    docs_df = documents(
        spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(1000, 1400)]
    )
    scores = dict(score_toxicity(docs_df, model).collect())
    assert {doc_id for doc_id in scores if scores[doc_id] >= 0.5} == set(
        range(1000, 1400, 8)
    )
    assert all(0 <= score <= 1 for score in scores.values())


def test_drop_toxic_scans_full_text_and_keeps_edge_case_rows(spark, model):
    clean_docs = [(1, random_text(1, 200_000)), *EDGE_CASE_DOCUMENTS]
    docs_df = documents(
        spark, [*clean_docs, (1, random_text(1, 200_000) + " GRUNK, blarg snerdling!")]
    )
    assert collect_sorted(drop_toxic(docs_df, model)) == collect_sorted(
        documents(spark, clean_docs)
    )


def test_predicts_non_toxic_without_positive_examples(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    scores = score_toxicity(
        docs_df, fit_from_labels(docs_df, labels(spark, [(12345, 1)]))
    ).collect()
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score < 0.5 for row in scores
    )


@pytest.mark.parametrize(("prior", "is_toxic"), [(0.2, True), (0.02, False)])
def test_class_prior_determines_toxicity_of_word_in_unlabelled_text(prior, is_toxic):
    is_positive = np.arange(1020) < 20
    rows_with_word = np.arange(220)
    design = DesignMatrix(
        rows_with_word, np.zeros_like(rows_with_word), np.ones(len(rows_with_word))
    )
    weight, bias = minimise_pu_risk(design, 1, is_positive, prior)
    assert bias < 0 and (weight + bias > 0) == is_toxic
