"""Text encoders for the vector collection.

``add_hashed_word_vectors`` is the offline default: lower-cased word tokens
counted into a fixed number of hashed buckets and scaled to unit length,
all with Spark built-ins (no Python).  ``encode_with`` wraps any caller
encoder (a function from a list of texts to a 2-D array) in an iterator
pandas UDF, so the encoder is created once per task and fed Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_DIM = 64


def add_hashed_word_vectors(df: DataFrame, text_col: str, out_col: str, dim: int = DEFAULT_DIM) -> DataFrame:
    """Add a unit-length hashed bag-of-words vector (array<float>); NULL for NULL text.

    Words are lower-cased runs of letters and digits, counted into ``dim``
    buckets by MLlib's ``HashingTF`` (JVM side).  Text without any word gives
    the zero vector.
    """
    words = F.filter(F.split(F.lower(F.col(text_col)), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    staged = df.withColumn("_words", F.coalesce(words, F.array().cast("array<string>")))
    counted = HashingTF(inputCol="_words", outputCol="_tf", numFeatures=dim).transform(staged)
    counts = vector_to_array(F.col("_tf"))
    norm = F.sqrt(F.aggregate(counts, F.lit(0.0), lambda acc, x: acc + x * x))
    unit = F.transform(counts, lambda x: F.when(norm > 0, x / norm).otherwise(F.lit(0.0)).cast("float"))
    vec = F.when(F.col(text_col).isNull(), F.lit(None).cast(T.ArrayType(T.FloatType()))).otherwise(unit)
    return counted.withColumn(out_col, vec).drop("_words", "_tf")


def encode_with(text: Column, make_encoder: Callable[[], Callable[[list[str]], np.ndarray]]) -> Column:
    """Apply a caller encoder to a text column in Arrow batches.

    ``make_encoder`` is called once per task; the encoder it returns maps a
    list of strings to an array of shape (n, dim).  NULL text gives NULL.
    """

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def _encode(batches):
        encoder = make_encoder()
        for texts in batches:
            present = texts.notna()
            out = pd.Series([None] * len(texts), dtype=object)
            if present.any():
                vecs = np.asarray(encoder(texts[present].tolist()), dtype=np.float32)
                out[present.to_numpy()] = list(vecs)
            yield out

    return _encode(text)
