"""Entity recognition in question text: a sequence model learnt from marked questions.

Each token gets a tag: outside, or the beginning or inside of a person, place, group or date.  A
multinomial logistic regression gives each token's tag probabilities from its spelling, its
neighbours and how the guideline corpus writes the word.  How tags follow each other is counted in
the marked questions.  The best path through both decides, so a name is one span and no span
begins in its middle.

Cutting texts into tokens and finding the best path run in Arrow batches; features, training and
prediction are Spark operations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTITIES = ("PERSON", "LOCATION", "NRP", "DATE_TIME")
# Tag 0 is outside; entity i begins with tag 2i + 1 and goes on with 2i + 2.
TAGS = 1 + 2 * len(ENTITIES)

TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]|_")
TOKENS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("token", T.StringType())]))
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("entity", T.StringType())]))
HASHED_FEATURES = 1 << 13
# Texts that a task works on at a time; bounds its memory.
TEXTS_AT_ONCE = 200


def parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for i in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch[i:i + TEXTS_AT_ONCE]


@F.arrow_udf(TOKENS)
def _tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("token", pa.string())]))
    for texts in parts(batches):
        yield pa.array([[{"start": m.start(), "end": m.end(), "token": m.group()} for m in TOKEN.finditer(t or "")] for t in texts.to_pylist()], kind)


def lower_case_share(pages: DataFrame) -> DataFrame:
    """For each word of the corpus, in lower case, the share of its uses that are written so."""
    words = pages.select(F.explode(F.split("text", r"[^\p{L}]+")).alias("w")).where(F.length("w") > 0)
    return words.groupBy(F.lower("w").alias("word")).agg(F.avg((F.col("w") == F.lower("w")).cast("double")).alias("lower_share"))


def token_features(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One row per token of each ``(id, text)``, with its place and features; other columns stay."""
    kept = [c for c in texts.columns if c != "text"]
    order = Window.partitionBy("id").orderBy("idx")
    tokens = texts.select(*kept, (F.col("text") == F.upper("text")).alias("capitals"), F.posexplode(_tokens("text")).alias("idx", "t")) \
        .select(*kept, "capitals", "idx", "t.start", "t.end", "t.token")
    token = F.col("token")
    shape = (
        F.when(token.rlike(r"^\d+$"), F.concat(F.lit("d"), F.length(token))).when(~token.rlike(r"^\p{L}+$"), token)
        .when(F.col("capitals"), "all").when(token == F.lower(token), "lower").when(token == F.upper(token), "upper").otherwise("title")
    )
    seen = tokens.withColumn("shape", shape).withColumn("word", F.lower("token")).join(vocabulary, "word", "left") \
        .withColumn("known", F.when(F.col("lower_share").isNull(), "new").when(F.col("lower_share") > 0.5, "word").otherwise("name"))
    named: list[Column] = [F.concat(F.lit("end3="), F.substring("word", -3, 3)), F.concat(F.lit("end2="), F.substring("word", -2, 2)),
                           F.concat_ws(" ", F.lit("own"), "shape", "known")]
    for step in (-3, -2, -1, 0, 1, 2, 3):
        near = {c: F.coalesce(F.lag(c, -step).over(order), F.lit("#")) for c in ("word", "shape", "known")}
        named += [F.concat(F.lit(f"word{step}="), near["word"]), F.concat_ws(" ", F.lit(f"shape{step}="), near["shape"], near["known"])]
    pair = F.concat_ws(" ", F.lit("before="), F.lag("word", 2).over(order), F.lag("word", 1).over(order))
    return seen.select(*kept, "idx", "start", "end", F.array(*named, pair).alias("named"),
                       F.coalesce("lower_share", F.lit(0.0)).alias("lower_share"), F.length("token").cast("double").alias("letters"))


def tag_of(spans: Column) -> Column:
    """The tag that marked ``spans`` give a token."""
    around = F.filter(spans, lambda s: (s["start"] <= F.col("start")) & (s["end"] >= F.col("end")))
    around = F.get(around, 0)
    tag = F.lit(0)
    for i, entity in enumerate(ENTITIES):
        begins = around["start"] == F.col("start")
        tag = F.when(around["entity"] == entity, F.when(begins, 2 * i + 1).otherwise(2 * i + 2)).otherwise(tag)
    return tag


def best_path(emissions: np.ndarray, steps: np.ndarray) -> list[int]:
    """The tags with the greatest sum of ``emissions`` (token, tag) and ``steps`` (tag, next tag).

    The last row of ``steps`` leads from the start of a text to its first tag.
    """
    if not len(emissions):
        return []
    score, back = emissions[0] + steps[-1], []
    for row in emissions[1:]:
        ways = score[:, None] + steps[:-1]
        back.append(ways.argmax(0))
        score = ways.max(0) + row
    path = [int(score.argmax())]
    for came in reversed(back):
        path.append(int(came[path[-1]]))
    return path[::-1]


def joined_spans(path: Sequence[int], starts: Sequence[int], ends: Sequence[int]) -> list[dict]:
    found: list[dict] = []
    for tag, start, end in zip(path, starts, ends, strict=True):
        if tag and tag % 2:
            found.append({"start": start, "end": end, "entity": ENTITIES[tag // 2]})
        elif tag:
            found[-1]["end"] = end
    return found


def spans_of(texts: pa.ListArray, common: np.ndarray, steps: np.ndarray) -> pa.Array:
    """The spans of each text, given as its tokens with their places and tag chances."""
    tokens, ends = texts.flatten(), np.cumsum(texts.value_lengths().to_numpy())
    chances = tokens.field("chances").flatten().to_numpy().reshape(-1, len(common))
    emissions = np.log(np.maximum(chances, 1e-12)) - common
    starts, stops = tokens.field("start").to_numpy(), tokens.field("end").to_numpy()
    found = [joined_spans(best_path(emissions[a:b], steps), starts[a:b].tolist(), stops[a:b].tolist()) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
    return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("entity", pa.string())])))


class EntityTagger:
    """A fitted tagger: the token classifier, the log weights between tags, and the corpus vocabulary."""

    def __init__(self, classifier: PipelineModel, steps: np.ndarray, common: np.ndarray, vocabulary: DataFrame):
        self.classifier, self.steps, self.common, self.vocabulary = classifier, steps, common, vocabulary

    @classmethod
    def fit(cls, marked: DataFrame, pages: DataFrame) -> EntityTagger:
        """Learn from ``(id, text, spans)``; rows without a text or whose spans are NULL say nothing."""
        vocabulary = lower_case_share(pages)
        tokens = token_features(marked.where("text is not null and spans is not null"), vocabulary).withColumn("label", tag_of(F.col("spans")).cast("double"))
        order = Window.partitionBy("id").orderBy("idx")
        # At most one row for each pair of tags.
        pairs = tokens.select(F.coalesce(F.lag("label").over(order), F.lit(TAGS)).cast("int").alias("a"), F.col("label").cast("int").alias("b")) \
            .groupBy("a", "b").count().collect()
        counts = np.full((TAGS + 1, TAGS), 0.1)
        for row in pairs:
            counts[row.a, row.b] += row["count"]
        for tag in range(2, TAGS, 2):  # only its own entity goes on
            counts[[a for a in range(TAGS + 1) if a not in (tag, tag - 1)], tag] = 0
        with np.errstate(divide="ignore"):
            steps = np.log(counts / counts.sum(1, keepdims=True))
        features = VectorAssembler(inputCols=["hashed", "lower_share", "letters"], outputCol="features")
        classifier = LogisticRegression(family="multinomial", maxIter=80, regParam=0.0005)
        model = MLPipeline(stages=[HashingTF(inputCol="named", outputCol="hashed", numFeatures=HASHED_FEATURES), features, classifier]).fit(tokens)
        common = counts[:TAGS + 1].sum(0) / counts.sum()
        # Tags that never occurred have no class in the classifier.
        return cls(model, steps, common[:model.stages[-1].numClasses], vocabulary)

    def tag(self, texts: DataFrame) -> DataFrame:
        """``(id, spans)`` for each ``(id, text)`` with at least one token; ids must be unique."""
        # The classifier and the steps both know how common a tag is; it shall count once.
        steps, common = self.steps[:, :len(self.common)], np.log(self.common)
        steps = np.vstack([steps[:len(common)], steps[-1]])

        @F.arrow_udf(SPANS)
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in parts(batches):
                yield spans_of(texts, common, steps)

        scored = self.classifier.transform(token_features(texts.select("id", "text"), self.vocabulary))
        rows = scored.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("idx", "start", "end", vector_to_array("probability").alias("chances")))).alias("tokens"))
        return rows.select("id", decoded("tokens").alias("spans"))


def detect_entities(questions: DataFrame, marked: DataFrame, pages: DataFrame) -> DataFrame:
    """Entity spans of each distinct question request: ``(request_id, start, end, entity, span_text)``.

    Offsets count code points from 0, end exclusive.  NULL questions have no spans.
    """
    tagger = EntityTagger.fit(marked.select(F.col("annotation_id").alias("id"), F.col("question").alias("text"), "spans"), pages)
    texts = questions.where("question is not null").groupBy(F.col("request_id").alias("id")).agg(F.min("question").alias("text"))
    found = tagger.tag(texts).join(texts, "id").select("id", "text", F.explode("spans").alias("s"))
    return found.select(F.col("id").alias("request_id"), "s.start", "s.end", "s.entity",
                        F.expr("substring(text, s.start + 1, s.end - s.start)").alias("span_text"))
