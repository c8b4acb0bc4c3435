"""The quality classifier on texts it has not seen."""

import numpy as np
import pyarrow as pa

from hirelake.llm import quality_classifier as classifier
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet").where("quality is not null")
    scored = classifier.run_quality_scores(spark, data_dir("sf0.01")).join(labels, "doc_id").where("held_out").collect()
    right = [r.predicted == r.quality for r in scored]
    assert len(right) > 50 and sum(right) >= 0.95 * len(right)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in scored)


def test_odd_texts_and_missing_labels(spark):
    # Made up: good texts are plain, bad ones full of symbols.
    texts = [(i, "it is a quiet day in the old town" if i % 2 else "BUY!! $$$ NOW!! $$$ BUY!!", i % 2) for i in range(40)]
    documents = spark.createDataFrame(texts + [(None, "x", None), (90, None, 1), (91, "", None), (92, " \n", 7), (93, "old town " * 20_000, None), (1, "a quiet day", None)],
                                      "doc_id bigint, text string, quality int")
    labels = documents.select("doc_id", "quality")
    model = classifier.train(documents, labels)
    scores = {(r.doc_id, r.predicted): r.score for r in classifier.quality_scores(documents, model).collect()}
    assert (1, 1) in scores and (0, 0) in scores and len({s for (i, _), s in scores.items() if i in (90, 91, 92)}) == 1
    untaught = classifier.train(documents, labels.limit(0))
    assert {r.score for r in classifier.quality_scores(documents, untaught).collect()} == {0.5}
    assert classifier.quality_scores(documents.limit(0), model).count() == 0


def test_each_text_has_each_feature_once():
    one, again, none = classifier.features(pa.array(["so it goes so it goes so it goes", "so it goes so it goes so it goes so it goes", None]))
    assert len(one) == len(np.unique(one)) and (one == again).all() and not len(none)
