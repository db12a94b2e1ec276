"""Training the toxicity classifier on a bounded sample, and scoring a whole corpus with it."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayflow.llm.toxicity.classifier import Classifier
from quayflow.llm.toxicity.training import fit
from quayflow.operators.frames import union_by_name
from quayflow.scratch import materialize

THRESHOLD = 0.7


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    texts_per_label: int = 6_000,
    bytes_per_label: int = 16 * 2**20,
    steps: int = 250,
    seed: int = 0,
) -> Classifier:
    """Fit a classifier to the documents that ``labels`` (``doc_id``, ``toxic``) marks 0 or 1.

    One task trains on a random sample of distinct texts: for each label at most
    ``texts_per_label`` of them, with at most ``bytes_per_label`` in all. The sample depends on the
    texts and the seed alone. Null labels and ids, and texts that are null, empty or larger than
    that bound, are passed over. A text with both labels counts as toxic. Without any example the
    classifier scores 0.5.
    """
    marks = labels.dropna(subset="toxic").groupBy("doc_id")
    marks = marks.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    texts = documents.select(
        "doc_id",
        "text",
        F.xxhash64(F.lit(seed), "text").alias("draw"),
        F.octet_length("text").alias("bytes"),
    )
    candidates = materialize(
        texts.filter(F.col("bytes").between(1, bytes_per_label))
        .join(marks, "doc_id")
        .groupBy("draw", "bytes")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    bytes_so_far = F.sum("bytes").over(Window.partitionBy("toxic").orderBy("draw"))
    chosen = union_by_name(
        candidates.filter(F.col("toxic") == label)
        .orderBy("draw")
        .limit(texts_per_label)
        .withColumn("bytes", bytes_so_far)
        .filter(F.col("bytes") <= bytes_per_label)
        for label in (False, True)
    )
    trained = (
        texts.join(F.broadcast(chosen), ["doc_id", "draw"])
        .select("draw", "toxic", "text")
        .distinct()
        .coalesce(1)
        .mapInArrow(partial(_train, steps=steps, seed=seed), "classifier binary")
        .collect()
    )
    if not trained:
        return fit(pa.array([], pa.string()), np.zeros(0, bool), steps, seed)
    return Classifier.from_bytes(trained[0].classifier)


def _train(
    batches: Iterator[pa.RecordBatch], steps: int, seed: int
) -> Iterator[pa.RecordBatch]:
    if held := list(batches):
        held = pa.concat_batches(held).sort_by("draw")
        texts = held["text"]
        labels = held["toxic"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {"classifier": [fit(texts, labels, steps, seed).to_bytes()]}
        )


def score_toxicity(
    documents: DataFrame, classifier: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Every row with its ``score`` from 0 to 1, and ``predicted``: 1 from ``threshold`` up, else 0.

    The score is the highest of all overlapping windows over the whole text, however long, and
    depends on nothing but the text. A text that is null or has no word scores 0. Repeated rows
    stay repeated. Nothing is shuffled.
    """
    scored = documents.withColumn("score", _score(documents, classifier))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, classifier: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """The rows, unchanged, that ``score_toxicity`` does not predict to be toxic."""
    return documents.filter(_score(documents, classifier) < threshold)


def _score(documents: DataFrame, classifier: Classifier) -> Column:
    """The classifier is broadcast; the bounds of its training sample bound its size."""
    shared = documents.sparkSession.sparkContext.broadcast(classifier.to_bytes())

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = Classifier.from_bytes(shared.value)
        for texts in batches:
            yield pa.array(model.scores(texts))

    return toxicity("text")
