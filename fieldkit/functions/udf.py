"""Extension points for user code, all Arrow-batched.

* :func:`apply_scalar`: a function over one column, as a pandas UDF.
* :func:`apply_rows`: a function over whole rows with read-only side data, as
  ``mapInPandas`` (the side data is broadcast once per executor).
* :func:`map_filter`: a function returning a record or ``None`` per row; ``None`` drops
  the row.
* :class:`FunctionTransformer`: a function of a column or a whole DataFrame as a ``pyspark.ml``
  pipeline stage that is saved and loaded with its pipeline.

Prefer native column expressions where they can say the same thing; these run Python in
every task.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle, keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def apply_scalar(df: DataFrame, col: str, fn: Callable, return_type: DataType, out: str,
                 vectorised: bool = False) -> DataFrame:
    """Add ``out``: ``fn`` of each value of ``col``, or of whole pandas Series if ``vectorised``."""
    def run(s: pd.Series) -> pd.Series:
        return fn(s) if vectorised else s.map(fn)
    return df.withColumn(out, F.pandas_udf(run, return_type)(F.col(col)))


def apply_rows(df: DataFrame, fn: Callable[[pd.DataFrame, object], pd.DataFrame], schema: StructType | str,
               side=None) -> DataFrame:
    """Apply ``fn(batch, side)`` to each Arrow batch of rows; ``side`` is broadcast."""
    bc = df.sparkSession.sparkContext.broadcast(side) if side is not None else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        value = bc.value if bc is not None else None
        for b in batches:
            yield fn(b, value)
    return df.mapInPandas(run, schema)


def map_filter(df: DataFrame, fn: Callable[[dict], dict | None], schema: StructType | str) -> DataFrame:
    """Zero or one output record per row: ``fn(row_dict)`` returns a dict or ``None``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = [r for r in (fn(rec) for rec in b.to_dict("records")) if r is not None]
            yield pd.DataFrame(out, columns=names)
    return df.mapInPandas(run, schema)


class FunctionTransformer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage applying a function: ``fn(Column) -> Column`` from ``inputCol`` to ``outputCol``, or, without these,
    ``fn(DataFrame) -> DataFrame``.

    The function is saved with the stage. Loading a stage runs code from its file, so load only what you trust."""

    function = Param(Params._dummy(), "function", "the pickled function, as base64 text", TypeConverters.toString)

    @keyword_only
    def __init__(self, fn: Callable | None = None, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        given = {k: v for k, v in self._input_kwargs.items() if k != "fn" and v is not None}
        if fn is not None:
            given["function"] = base64.b64encode(cloudpickle.dumps(fn)).decode()
        self._set(**given)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fn = cloudpickle.loads(base64.b64decode(self.getOrDefault(self.function)))
        if not self.isSet(self.inputCol):
            return fn(dataset)
        return dataset.withColumn(self.getOutputCol(), fn(F.col(self.getInputCol())))
