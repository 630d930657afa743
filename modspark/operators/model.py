"""Plugging a caller's model into tier 2.

``score_with`` runs any batch model over the text column with an iterator
pandas UDF (Arrow batches; the model is loaded once per task, not per row)
and returns the eight-field score record.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from modspark import policy
from modspark.operators.scoring import SCORE_COLUMNS

SCORE_SCHEMA = StructType([StructField(c, DoubleType()) for c in SCORE_COLUMNS])


def lexicon_model(texts: pd.Series) -> pd.DataFrame:
    """The lexicon text scorer as a pandas batch model."""
    t = texts.fillna("")
    low = t.str.lower()

    def hits(terms):
        return sum(low.str.contains(x, regex=False).astype(int) for x in terms)

    empty = t == ""
    pos, neg = hits(policy.POSITIVE_TERMS), hits(policy.NEGATIVE_TERMS)
    out = pd.DataFrame({
        "toxicity": (hits(policy.TOXICITY_TERMS) * policy.TOXICITY_WEIGHT).clip(upper=1.0),
        "spam_probability": (hits(policy.SPAM_TERMS) * policy.SPAM_WEIGHT).clip(upper=1.0),
        "hate_speech": 0.0,
        "harassment": (hits(policy.HARASSMENT_TERMS) * policy.HARASSMENT_WEIGHT).clip(upper=1.0),
        "violence": (hits(policy.VIOLENCE_TERMS) * policy.VIOLENCE_WEIGHT).clip(upper=1.0),
        "adult_content": 0.0,
        "sentiment": ((pos - neg) / (pos + neg).where(pos + neg > 0)).fillna(0.0),
        "confidence": (0.5 + t.str.len() / 1000.0).clip(upper=0.95),
    }).astype(float)
    out.loc[empty] = 0.0
    return out


def score_with(df: DataFrame, model: Callable[[pd.Series], pd.DataFrame],
               text_col: str = "text_content") -> DataFrame:
    """Add ``scores`` (the eight-field record) from ``model`` over ``text_col``."""
    @F.pandas_udf(SCORE_SCHEMA)
    def _score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield model(texts)[list(SCORE_COLUMNS)]

    return df.withColumn("scores", _score(F.col(text_col)))
