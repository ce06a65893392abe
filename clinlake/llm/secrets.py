"""Secrets in texts: credentials of known form, and strings that look random.

Known forms (letters of a keyword in either case):

* ``assign``: a keyword such as ``password`` or ``api_key``, ``=`` or ``:``, and a value of 6 or
  more characters;
* ``access``: ``AKIA`` and capitals or digits, 20 or more characters in all;
* ``hex``: 24 or more lower-case hexadecimal digits.

``random`` spans are found by a test battery.  A candidate is an unbroken run of 20 or more
letters, digits and ``+/_=-`` that overlaps none of the above.  Its encoding is inferred from
its characters, and three tests ask whether it could be uniform random symbols of that encoding:
a chi-squared test of the alphabet, a runs test, and the serial correlation of neighbours.  The
strings that pass are then tested against written language, which has uneven letters and seldom
changes between small letters, capitals, digits and signs.  If random symbols make a string r times
as likely as written language does, its p-value is at most 1 / r.  The rate of false discoveries is
controlled over the whole corpus from a histogram of the p-values, separately for each encoding
of short, medium and long strings.

Offsets count code points from 0, the end is exclusive.  Null and empty texts hold no secrets.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Longest runs: a run that is too short holds no match of the same kind.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
LEAST_VALUE = 6

# Symbols of each encoding, in the order of their values.
HEX_DIGITS = "0123456789abcdef"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

# Standard deviations from uniform symbols at which a test of the battery rejects a string.
BATTERY_LIMIT = 3.5
# Percentages of the letters a to z in written English.
LETTERS = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074)
# Small letters, capitals, digits and signs; written language changes between them at most every third character.
CHARACTER_KINDS = r"[a-z]+|[A-Z]+|[0-9]+|[+/_=-]+"
MOST_CHANGES = 1 / 3
# Share of reported random strings that may be ordinary text.
FALSE_DISCOVERIES = 0.01
LENGTH_CLASSES = (32, 64)
STEPS_PER_DECADE = 10
SPAN = "array<struct<start:int,kind:int,end:int>>"


def spans_of(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """Start, kind and end of every match; the texts between matches give the offsets."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        kept = pair["match"].isNotNull() if keep is None else pair["match"].isNotNull() & keep(pair["match"])
        return F.struct(F.coalesce(end, start).alias("at"), F.when(kept, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(pairs, empty, add, lambda state: state["spans"])
    return F.when(F.rlike(text, F.lit(pattern)), spans).otherwise(F.array().cast(SPAN))


def known_secrets(text: Column) -> Column:
    """Spans of the known forms, by start and kind."""
    long_enough = lambda match: F.char_length(F.regexp_extract(match, ASSIGN, 2)) >= LEAST_VALUE
    return F.array_sort(F.concat(spans_of(text, ASSIGN, 0, long_enough), spans_of(text, ACCESS, 1), spans_of(text, HEX, 2)))


def written_log(text: Column) -> Column:
    """Log10 probability of a string as written language, at the rate of changes of kind that suits it best."""
    logs = F.array(*[F.lit(math.log10(p)) for p in (1 / 4, *(x / sum(LETTERS) for x in LETTERS), *[1 / 10] * 10)])
    symbols = F.filter(F.split(F.lower(text), ""), lambda c: c != "")
    order = F.lit(string.ascii_lowercase + string.digits)
    drawn = F.aggregate(symbols, F.lit(0.0), lambda a, c: a + F.element_at(logs, F.instr(order, c) + 1))
    changes, places = F.regexp_count(text, F.lit(CHARACTER_KINDS)) - 1, F.char_length(text) - 1
    rate = F.greatest(F.least(changes / places, F.lit(MOST_CHANGES)), F.lit(1e-9))
    # The first kind is one of four, each change leads to one of three others.
    return drawn - math.log10(4) + changes * F.log10(rate / 3) + (places - changes) * F.log10(1 - rate)


def battery(word: Column) -> Column:
    """``(group, step)`` of a string: its encoding and length class, and its p-value.

    ``step`` is the p-value against written language in tenths of a decade, -1 for strings that don't pass as random.
    """
    text = F.regexp_replace(word, "=+$", "")
    is_hex, is_32 = F.rlike(text, F.lit("^([0-9a-f]+|[0-9A-F]+)$")), F.rlike(text, F.lit("^[A-Z2-7]+$"))
    alphabet = F.when(is_hex, HEX_DIGITS).when(is_32, BASE32).otherwise(BASE64)
    plain = F.when(is_hex, F.lower(text)).otherwise(F.translate(text, "-_", "+/"))
    encoding = F.when(is_hex, 0).when(is_32, 1).otherwise(2)
    given = F.struct(plain.alias("text"), alphabet.alias("alphabet"), encoding.alias("encoding"), written_log(text).alias("written"), F.char_length(plain).cast("double").alias("n"),
                     F.char_length(alphabet).cast("double").alias("size"))

    def tested(x: Column) -> Column:
        n, size = x["n"], x["size"]
        values = F.transform(F.split(x["text"], ""), lambda c: F.instr(x["alphabet"], c) - (size + 1) / 2)
        values = F.filter(values, lambda v: v > -size / 2)
        squares = F.aggregate(F.split(x["alphabet"], ""), F.lit(0.0),
                              lambda a, c: a + F.pow(n - F.char_length(F.replace(x["text"], c, F.lit(""))), F.lit(2)))
        return F.struct(n.alias("n"), (size - 1).alias("free"), (size / n * squares - n).alias("chi"), values.alias("v"),
                        x["encoding"].alias("encoding"), (-n * F.log10(size) - x["written"]).alias("decades"))

    def judged(x: Column) -> Column:
        n, free, v = x["n"], x["free"], x["v"]
        next_to = F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        uniform = (F.cbrt(x["chi"] / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        changes = F.size(F.filter(next_to, lambda p: (p["a"] > 0) != (p["b"] > 0)))
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        products = F.aggregate(next_to, F.lit(0.0), lambda a, p: a + p["a"] * p["b"])
        serial = F.try_divide(products, F.aggregate(v, F.lit(0.0), lambda a, y: a + y * y)) * F.sqrt(n)
        passes = (uniform < BATTERY_LIMIT) & (F.abs(runs) < BATTERY_LIMIT) & (F.abs(serial) < BATTERY_LIMIT) & (x["decades"] > 0)
        step = F.when(passes, F.least(F.floor(x["decades"] * STEPS_PER_DECADE), F.lit(300))).otherwise(-1)
        length_class = sum(((n >= limit).cast("int") for limit in LENGTH_CLASSES), F.lit(0))
        return F.struct((3 * length_class + x["encoding"]).alias("group"), step.cast("int").alias("step"))

    # Each array step names its argument, so that nothing is computed twice.
    return F.transform(F.transform(F.array(given), tested), judged)[0]


def candidates(text: Column, known: Column) -> Column:
    """Unbroken strings outside the known secrets that hold letters and digits."""
    spans = F.filter(spans_of(text, CANDIDATE, 3), lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    tested = F.transform(spans, lambda s: F.struct(s.alias("span"), F.substring(text, s["start"] + 1, s["end"] - s["start"]).alias("word")))
    mixed = F.filter(tested, lambda s: F.rlike(s["word"], F.lit("[0-9]")) & F.rlike(s["word"], F.lit("[A-Za-z]")))
    return F.transform(mixed, lambda s: F.struct(s["span"].alias("span"), battery(s["word"]).alias("verdict")))


def least_steps(tested: DataFrame) -> dict[int, int]:
    """For each group of strings the smallest p-value step to report, by the step-up rule.

    A step is accepted if the strings expected there among the group's ordinary text are few against
    those found.  The histogram has at most 302 steps for each of nine groups.
    """
    rows = tested.select(F.explode("candidates").alias("c"))
    steps = rows.groupBy("c.verdict.group", "c.verdict.step").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("group")
    accepted = steps.withColumn("found", F.sum("n").over(group.orderBy(F.desc("step")))).withColumn("all", F.sum("n").over(group)) \
        .where((F.col("step") >= 0) & (F.col("all") * F.pow(F.lit(10.0), -F.col("step") / STEPS_PER_DECADE) <= FALSE_DISCOVERIES * F.col("found")))
    return {r.group: r.least for r in accepted.groupBy("group").agg(F.min("step").alias("least")).collect()}


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with column ``secrets``: spans ``(start, kind, end)`` by start and kind.

    ``kind`` is the position in ``KINDS``.  A column that was named ``secrets`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    held = F.array(F.struct(known_secrets(whole).alias("known")))
    # The known spans are bound to an array step's argument; else every candidate would look for them anew.
    least = least_steps(docs.select(F.transform(held, lambda h: candidates(whole, h["known"]))[0].alias("candidates")))

    def reported(c: Column) -> Column:
        hits = [(c["verdict"]["group"] == k) & (c["verdict"]["step"] >= v) for k, v in sorted(least.items())]
        result = F.lit(False)
        for hit in hits:
            result = result | hit
        return F.coalesce(result, F.lit(False))

    random = lambda k: F.transform(F.filter(candidates(whole, k), reported), lambda c: c["span"])
    spans = F.transform(held, lambda h: F.array_sort(F.concat(h["known"], random(h["known"]))))[0]
    return docs.withColumn("secrets", spans)


def written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans share one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        new = F.when(span["start"] >= state["at"], F.concat(state["out"], between, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), new.alias("out"))

    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.char_length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, cut, rest))
