"""Caller-supplied models. The models and their inputs are made up for these tests."""

import pandas as pd

from newslens.operators.inference import batch_infer


def test_only_the_failing_input_carries_an_error(spark):
    def load():
        def lengths(texts: pd.Series) -> pd.DataFrame:
            if texts.str.contains("bad").any():
                raise ValueError("cannot read this")
            return pd.DataFrame({"size": texts.str.len()})

        return lengths

    texts = [f"text {'x' * i}" for i in range(30)] + ["bad one", "bad two", None, "text x"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1)
    found = {r.id: (r.size, r.error) for r in batch_infer(rows, "text", load, "size long", batch_size=16).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        bad = text is not None and text.startswith("bad")
        assert found[i] == (None if text is None or bad else len(text), "cannot read this" if bad else None)


def test_a_model_can_take_question_and_context(spark):
    def load():
        def contained(rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"found": [q in c for q, c in zip(rows["question"], rows["context"], strict=True)]})

        return contained

    data = [(1, "sun", "the sun rose"), (2, "moon", "the sun rose"), (3, "sun", None), (4, "sun", "the sun rose"), (5, "sun", "rain")]
    rows = spark.createDataFrame(data, "id int, question string, context string")
    found = batch_infer(rows, ["question", "context"], load, "found boolean")
    assert found.columns == ["id", "question", "context", "found", "error"]
    assert {r.id: r.found for r in found.collect()} == {1: True, 2: False, 3: None, 4: True, 5: False}


def test_a_model_that_loses_rows_is_reported(spark):
    rows = spark.createDataFrame([("a",), ("b",)], "text string")
    found = batch_infer(rows, "text", lambda: lambda texts: pd.DataFrame({"n": []}), "n long").collect()
    assert all(r.n is None and "0 rows for 1 inputs" in r.error for r in found) and len(found) == 2
