"""Lab results over time: which values were known when, and who is off target for how long."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.config import as_date
from clinlake.functions import tokenize
from clinlake.plans.silver import usable_lab_value

VALUE_COLUMNS = ("patient_id", "date", "test_name", "result_value", "unit", "flag")

# Hormone targets by therapy: (therapy category, test, lowest, highest value on target).
TARGETS = (
    ("Feminising HRT", "Estradiol", 100.0, 200.0),
    ("Feminising HRT", "Testosterone", 0.0, 55.0),
    ("Masculinising HRT", "Testosterone", 300.0, 1000.0),
)

# A patient's results are dealt over so many tasks, as one account holds a large share of all.
PARTS = 16


def lab_result_versions(labs: DataFrame) -> DataFrame:
    """Every value that each lab result has had, with the time from and to which it was known.

    Deliveries of a result are taken in the order of receipt.  One that changes nothing, or comes
    twice, opens no version; a value that returns after a correction opens a new one.  NULL equals
    NULL and NaN equals NaN.  All windows share one partitioning, by result.
    """
    order = Window.partitionBy("lab_id").orderBy("received_at")
    value = F.struct(*VALUE_COLUMNS)
    # The row number tells the first delivery from one whose predecessor is all NULL.
    marked = labs.withColumn("_opens", (F.row_number().over(order) == 1) | ~value.eqNullSafe(F.lag(value).over(order)))
    versions = marked.where("_opens").withColumn("_next", F.lead("received_at").over(order))
    return versions.select("lab_id", *VALUE_COLUMNS, F.col("received_at").alias("known_from"), F.col("_next").alias("known_to"),
                           F.col("_next").isNull().alias("is_current"))


def titration_worklist(labs: DataFrame, patients: DataFrame, as_of=None, targets: Sequence[tuple] = TARGETS) -> DataFrame:
    """Patients whose latest result misses the target of their own therapy, and since when.

    ``labs`` holds cleaned results, each once; ``patients`` the cleaned patients.  A first aggregate
    finds each patient's last result and last one on target, combining rows before they are shuffled.
    Only patients who are off target meet their results again, in parts, to count what came since.
    """
    options = F.array(*[F.struct(F.lit(c).alias("hrt_category"), F.lit(t).alias("test"), F.lit(float(low)).alias("low"), F.lit(float(high)).alias("high"))
                        for c, t, low, high in targets])
    aimed = labs.where(F.col("lab_date") <= F.lit(as_date(as_of))).select(
        "patient_id_raw", "test_name", "lab_date", "lab_id", "result_value",
        F.explode(F.filter(options, lambda o: o["test"] == F.col("test_name"))).alias("aim"),
    ).select("patient_id_raw", "test_name", "lab_date", "lab_id", "result_value", "aim.hrt_category", "aim.low", "aim.high")
    value, place = F.col("result_value"), F.struct("lab_date", "lab_id")
    group = ["patient_id_raw", "hrt_category", "test_name"]
    ends = aimed.groupBy(*group, "low", "high").agg(
        F.max(F.struct("lab_date", "lab_id", "result_value")).alias("last"),
        F.max(F.when(value.between(F.col("low"), F.col("high")), place)).alias("last_on"),
    ).where(~F.col("last.result_value").between(F.col("low"), F.col("high")))
    therapies = patients.select("patient_id_raw", "hrt_category").distinct()
    off = ends.join(therapies, ["patient_id_raw", "hrt_category"], "left_semi").select(
        *group, "low", "last", "last_on", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    since = aimed.select(*group, "low", "high", place.alias("place"), F.pmod(F.hash("lab_id"), F.lit(PARTS)).alias("part")) \
        .join(off.drop("low"), [*group, "part"]).where(F.col("last_on").isNull() | (F.col("place") > F.col("last_on")))
    streaks = since.groupBy(*group, "low", "last").agg(F.count(F.lit(1)).alias("results_off"), F.min("place.lab_date").alias("off_since"))
    return streaks.select(
        tokenize("patient_id_raw").alias("patient_token"), "hrt_category", "test_name", "last.lab_date", "last.result_value",
        F.when(F.col("last.result_value") < F.col("low"), "below").otherwise("above").alias("side"), "results_off", "off_since")


def utc_day(time: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def answers_to_review(questions: DataFrame, labs: DataFrame) -> DataFrame:
    """Questions whose patient's latest results, as known when they were asked, are not those known now.

    Only results dated up to the day of the question count.  One account has a large share of both
    questions and results, so they are not paired one by one.  A version known all day is the same to
    every question of that day: such versions are reduced to the greatest of each span of days and meet
    the days asked about.  Only versions that came or went on the very day meet single questions.
    """
    asked = questions.dropDuplicates(["request_id"]).where(F.col("patient_token").isNotNull()) \
        .select("request_id", "asked_at", "patient_token", utc_day(F.col("asked_at")).alias("day"))
    known = lab_result_versions(labs.where(F.col("lab_id").isNotNull())).where(F.col("patient_id").isNotNull() & usable_lab_value(F.col("result_value")))
    versions = known.select(tokenize("patient_id").alias("patient_token"), "test_name", "date", "known_from", "known_to",
                            utc_day(F.col("known_from")).alias("came"), utc_day(F.col("known_to")).alias("went"),
                            F.struct("date", "lab_id", "result_value", "unit", "flag").alias("result"))

    spans = versions.groupBy("patient_token", "test_name", "date", "came", "went").agg(F.max("result").alias("result"))
    all_day = (F.col("came") < F.col("day")) & (F.col("went").isNull() | (F.col("went") > F.col("day")))
    by_day = asked.select("patient_token", "day").distinct().join(spans, "patient_token").where("date <= day") \
        .groupBy("patient_token", "day", "test_name").agg(
            F.max(F.when(all_day, F.col("result"))).alias("then"), F.max(F.when(F.col("went").isNull(), F.col("result"))).alias("now"))
    steady = asked.join(by_day, ["patient_token", "day"]).select("request_id", "asked_at", "patient_token", "test_name", "then", "now")

    changing = versions.withColumn("day", F.explode(F.array_distinct(F.array_compact(F.array("came", "went"))))).where("date <= day")
    in_time = (F.col("known_from") <= F.col("asked_at")) & (F.col("known_to").isNull() | (F.col("known_to") > F.col("asked_at")))
    same_day = asked.join(changing, ["patient_token", "day"]).where(in_time) \
        .select("request_id", "asked_at", "patient_token", "test_name", F.col("result").alias("then"), F.lit(None).alias("now"))

    latest = steady.unionByName(same_day).groupBy("request_id", "asked_at", "patient_token", "test_name").agg(F.max("then").alias("then"), F.max("now").alias("now"))
    shown = [F.col(f"{when}.{c}").alias(f"{when}_{name}") for when in ("then", "now")
             for c, name in (("lab_id", "lab_id"), ("date", "date"), ("result_value", "value"), ("flag", "flag"))]
    return latest.where(~F.col("then").eqNullSafe(F.col("now"))).select("request_id", "asked_at", "patient_token", "test_name", *shown)
