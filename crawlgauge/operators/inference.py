"""Summary and emotion models that run as batch inference in the executors' Python workers.

Each model takes a framework-agnostic ``load`` function. A worker calls it once and caches the
result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@dataclass(frozen=True)
class BatchSummaryModel:
    """Batch summariser. ``load()`` returns a function from texts and a max length to summaries."""

    load: Callable[[], Callable[[list[str], int], Sequence[str]]]
    batch_size: int = 32

    def summarize(self, pages: DataFrame, column: str, max_length: int) -> DataFrame:
        """Add the model's ``summary`` of ``column``."""
        return pages.withColumn(
            "summary", _predict(column, self.load, self.batch_size, max_length)
        )


@dataclass(frozen=True)
class BatchEmotionModel:
    """Batch emotion classifier. ``load()`` returns a function from texts to labels."""

    load: Callable[[], Callable[[list[str]], Sequence[str | None]]]
    batch_size: int = 32

    def label(self, df: DataFrame, column: str) -> DataFrame:
        """Add the predicted ``emotion`` for ``column``."""
        return df.withColumn("emotion", _predict(column, self.load, self.batch_size))


def _predict(column: str, load: Callable, batch_size: int, *model_args) -> Column:
    def make_predictor() -> Callable[[np.ndarray], np.ndarray]:
        model = load()
        return lambda texts: np.array(model(list(texts), *model_args), dtype=object)

    predict = predict_batch_udf(
        make_predictor, return_type=StringType(), batch_size=batch_size
    )
    # The generator blocks predicate pushdown, so a downstream filter can't run the model twice.
    return F.explode(F.array(predict(F.coalesce(column, F.lit("")))))
