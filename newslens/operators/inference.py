"""Batch inference with a caller-supplied model over Arrow batches.

Inputs are de-duplicated first (a shuffle on the inputs), so each distinct
input is scored once however many rows share it; the scored inputs are
joined back to every row. The model is loaded once per task and applied to
slices of ``batch_size`` inputs. A slice that fails is halved until the
failing inputs stand alone: they get null outputs and the error message, and
all others get their results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newslens.session import ship_package


def _predict(model: Callable, inputs: pd.DataFrame, alone: bool, names: list[str]) -> Iterator[pd.DataFrame]:
    """Outputs of ``inputs`` in order, with ``error`` set where the model fails on a single input."""
    try:
        res = model(inputs.iloc[:, 0] if alone else inputs)[names].reset_index(drop=True)
        if len(res) != len(inputs):
            raise ValueError(f"the model gave {len(res)} rows for {len(inputs)} inputs")
        yield res.assign(error=None)
    except Exception as e:  # reported with the input, not fatal
        if len(inputs) == 1:
            yield pd.DataFrame({**{n: [None] for n in names}, "error": [str(e)[:500]]})
            return
        half = len(inputs) // 2
        for part in (inputs.iloc[:half], inputs.iloc[half:]):
            yield from _predict(model, part.reset_index(drop=True), alone, names)


def batch_infer(
    df: DataFrame,
    input_col: str | Sequence[str],
    load_model: Callable[[], Callable[[pd.Series | pd.DataFrame], pd.DataFrame]],
    output_schema: str,
    batch_size: int = 64,
) -> DataFrame:
    """Rows of ``df`` with the model's output columns and ``error``.

    ``load_model()`` returns a function from a Series of texts to a DataFrame
    with the columns of ``output_schema``, one row per text, in order. Where
    ``input_col`` is a list, such as question and context, the function gets a
    DataFrame of these columns. Rows with a null input get null outputs.
    """
    ship_package(df.sparkSession)
    alone = isinstance(input_col, str)
    columns = [input_col] if alone else list(input_col)
    out = StructType.fromDDL(output_schema)
    names = [f.name for f in out.fields]
    keys = [f"_input{i}" for i in range(len(columns))]
    inputs = df.select(*[F.col(c).alias(k) for c, k in zip(columns, keys)]).dropna().distinct()
    types = ", ".join(f"{k} {t}" for k, t in inputs.dtypes)

    def run(batches):
        model = load_model()
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                rows = pdf.iloc[start:start + batch_size].reset_index(drop=True)
                given = rows.set_axis(columns, axis=1)
                for res in _predict(model, given, alone, names):
                    yield pd.concat([rows.iloc[:len(res)].reset_index(drop=True), res], axis=1)
                    rows = rows.iloc[len(res):]

    scored = inputs.mapInPandas(run, f"{types}, {output_schema}, error string")
    same = [df[c] == scored[k] for c, k in zip(columns, keys)]
    return df.join(scored, same, "left").drop(*keys)
