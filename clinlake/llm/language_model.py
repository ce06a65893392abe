"""A small causal language model that scores whole texts, learnt from the corpus itself.

Texts are sequences of subword ids, ended by an end token.  The model gives each token the
probability of its class after the tokens before it, times its share of the class after the
token just before.  A causal self-attention layer over the subword ids before it predicts the class;
its scores are added to what the token just before tells by itself.

Learning covers all training texts.  Classes gather tokens that occur in like company: each
token's profile is summed over the texts that hold it, and profiles are clustered.  Neighbouring
tokens are counted over the whole corpus, and all pairs count: the most frequent ones, a fixed
number, are sent to all tasks, and rarer ones are joined to the scored texts.  The attention layer starts from a first fit on the driver; then every partition trains on all of its own
windows, and the parameters are averaged by number of tokens, those of a token by how often it occurs.

Texts longer than a window are cut into windows that overlap by half.  Each token is scored once, in the
window where it has the most tokens before it.  Null and empty texts are the end token alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.bpe import unpacked
from clinlake.llm.tables import stored

WINDOW, STRIDE, WIDTH, CLASSES, PROFILE = 24, 12, 8, 32, 16
# The most frequent pairs of neighbours, a few megabytes on every worker; all others are joined.
PAIRS = 500_000
# Ids worked on at a time; bounds the memory of a worker.
SLICE_TOKENS = 400_000
SCORED_TOKENS = 100_000
# Counted pairs that a worker holds before it hands them on.
HELD_PAIRS = 1_000_000
DISCOUNT = 0.75
BATCH_WINDOWS = 512
# Texts of the first fit, which only gives all partitions the same start.
START_TEXTS = 400
START_PASSES = 4
RATE = 0.01
SMOOTHING = 0.5


def windows(ids: np.ndarray, lengths: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of all windows of all texts, which of them to score, and the text of each window.

    A position past the end of its text is -1.  The first window of a text is scored whole, the
    others behind their overlap.
    """
    counts = 1 + np.maximum(0, -(-(lengths - WINDOW) // stride))
    text = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    inside = number[:, None] * stride + np.arange(WINDOW)
    real = inside < lengths[text][:, None]
    places = np.where(real, inside + (np.cumsum(lengths) - lengths)[text][:, None], -1)
    return places, real & ((number == 0)[:, None] | (np.arange(WINDOW) >= WINDOW - stride)), text


def out_of_range(values: np.ndarray) -> bool:
    """Whether powers of ``values``, or their sums, could leave single precision."""
    return values.max(initial=0) > 80 or values.min(initial=0) < -80


def row_sums(values: np.ndarray) -> np.ndarray:
    """Sums along the last axis, which stays with length 1; a product is faster than a sum over short rows."""
    return (values.reshape(-1, values.shape[-1]) @ np.ones(values.shape[-1], np.float32)).reshape(*values.shape[:-1], 1)


class Attention:
    """One masked self-attention layer with a softmax over classes, in single precision.

    A token enters as the vector of its class plus its own, so that rare tokens start from their class.
    """

    MASK = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)
    SEEN = np.tri(WINDOW, dtype=np.float32)

    def __init__(self, tokens: int, values: dict[str, np.ndarray] | None = None):
        draw = np.random.default_rng(5)
        shapes = {"token": (CLASSES + 2, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
                  "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES + 1), "bias": (CLASSES + 1,)}
        self.values = values or {k: (draw.normal(size=s) * 0.2).astype(np.float32) for k, s in shapes.items()}
        if values is None:
            self.values["out"] *= 0
            # Small but different, else tokens of one class could never part.
            self.values["own"] = (draw.normal(size=(tokens, WIDTH)) * 0.05).astype(np.float32)
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.values.items()}
        self.steps = 0

    def rows(self) -> np.ndarray:
        """All parameters in rows of ``WIDTH`` values, the tokens' own vectors last."""
        shared = np.concatenate([v.ravel() for k, v in self.values.items() if k != "own"])
        return np.vstack([np.resize(shared, (-(-len(shared) // WIDTH), WIDTH)), self.values["own"]])

    def with_rows(self, rows: np.ndarray) -> Attention:
        """A layer of the same shape with the parameters in ``rows``."""
        tokens = len(self.values["own"])
        shared = {k: v for k, v in self.values.items() if k != "own"}
        cuts = np.cumsum([v.size for v in shared.values()])
        values = {k: part.reshape(v.shape).copy() for (k, v), part in zip(shared.items(), np.split(rows[:-tokens].ravel(), cuts)[:-1], strict=True)}
        return Attention(tokens, values | {"own": rows[-tokens:].copy()})

    def projections(self) -> np.ndarray:
        """The weights of queries, keys and values side by side, queries scaled by the vectors' width."""
        p = self.values
        return np.hstack([p["query"] * np.float32(WIDTH ** -0.5), p["key"], p["value"]])

    def forward(self, before: np.ndarray, ids: np.ndarray, prior: np.ndarray, first: int = 0) -> tuple:
        """Class scores of the places from ``first`` on, and the steps to them."""
        p = self.values
        # Taking whole rows is many times faster than indexing.
        x = p["token"].take(before, 0)
        x += p["own"].take(ids, 0)
        x += p["place"]
        # One product for all windows; the parts are views.
        q, k, v = np.split((x.reshape(-1, WIDTH) @ self.projections()).reshape(*ids.shape, 3 * WIDTH), 3, 2)
        a = q[:, first:] @ k.transpose(0, 2, 1)
        if out_of_range(a):
            a += self.MASK[first:]
            a -= a.max(2, keepdims=True)
        np.exp(a, out=a)
        a *= self.SEEN[first:]
        a /= row_sums(a)
        y = a @ v
        logits = (x[:, first:] + y).reshape(-1, WIDTH) @ p["out"]
        logits += p["bias"]
        logits += prior
        if out_of_range(logits):
            logits -= logits.max(1, keepdims=True)
        return x, q, k, v, a, y, logits

    def scores(self, before: np.ndarray, ids: np.ndarray, prior: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Natural log-probability of each class in ``after``, which holds the last places of each window."""
        logits = self.forward(before, ids, prior, ids.shape[1] - after.shape[1])[-1]
        hit = logits[np.arange(len(logits)), after.ravel()]
        return (hit - np.log(row_sums(np.exp(logits, out=logits))[:, 0])).reshape(after.shape)

    def learn(self, before: np.ndarray, ids: np.ndarray, prior: np.ndarray, after: np.ndarray, scored: np.ndarray) -> None:
        """One step of gradient descent with moments on a batch of windows."""
        p = self.values
        x, q, k, v, a, y, g = self.forward(before, ids, prior)
        np.exp(g, out=g)
        weight = (scored.ravel() / max(1, scored.sum()))[:, None].astype(np.float32)
        g *= weight / row_sums(g)
        g[np.arange(len(g)), after.ravel()] -= weight[:, 0]
        flat = lambda m: m.reshape(-1, m.shape[-1])
        slopes = {"out": flat(x + y).T @ g, "bias": np.ones(len(g), np.float32) @ g}
        dz = (g @ p["out"].T).reshape(x.shape)
        ds = dz @ v.transpose(0, 2, 1)
        ds -= row_sums(dz * y)
        ds *= a
        d = np.concatenate([ds @ k, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dz], 2)
        dx = dz + (flat(d) @ self.projections().T).reshape(x.shape)
        slopes |= dict(zip(("query", "key", "value"), np.split(flat(x).T @ flat(d), 3, 1), strict=True))
        slopes["query"] = slopes["query"] * np.float32(WIDTH ** -0.5)
        slopes["place"] = (np.ones(len(dx), np.float32) @ dx.reshape(len(dx), -1)).reshape(-1, WIDTH)
        # Of the tokens' own vectors, only those in the batch move.
        # Small numbers sort faster.
        order = np.argsort(ids.astype(np.min_scalar_type(len(p["own"]))), axis=None, kind="stable")
        ranked = ids.ravel()[order]
        starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        held = ranked[starts]
        slopes["own"] = np.add.reduceat(flat(dx).take(order, 0), starts)
        # All places of a token are of one class.
        kinds = before.ravel().take(order.take(starts))
        slopes["token"] = np.stack([np.bincount(kinds, column, CLASSES + 2) for column in slopes["own"].T], 1).astype(np.float32)
        self.steps += 1
        for name, slope in slopes.items():
            at = held if name == "own" else slice(None)
            mean, square = self.moments[name]
            mean[at] += 0.1 * (slope - mean[at])
            square[at] += 0.01 * (slope * slope - square[at])
            p[name][at] -= RATE * (mean[at] / (1 - 0.9 ** self.steps)) / (np.sqrt(square[at] / (1 - 0.99 ** self.steps)) + 1e-8)


@dataclass
class LanguageModel:
    """Token classes, counts of neighbouring tokens as log-probabilities, and the attention layer."""

    classes: np.ndarray
    # Log-share of each token in its class.
    shares: np.ndarray
    # Log-probability of each class after each token.
    prior: np.ndarray
    # Log-share of a class after a certain token that is left for tokens never seen there.
    other_shares: np.ndarray
    # What frequent pairs add to that.
    pair_keys: np.ndarray
    pair_gains: np.ndarray
    layer: Attention

    @cached_property
    def slots(self) -> np.ndarray:
        """Numbers of the frequent pairs, each at the place that ``pair_slots`` tells or at the next free one, else -1."""
        slots = np.full(4 << len(self.pair_keys).bit_length(), -1, np.int32)
        at, left = self.pair_slots(self.pair_keys, len(slots)), np.arange(len(self.pair_keys))
        while len(left):
            free = left[slots[at[left]] < 0]
            slots[at[free]] = free
            left = left[slots[at[left]] != left]
            at[left] = (at[left] + 1) % len(slots)
        return slots

    def pair_slots(self, pairs: np.ndarray, size: int = 0) -> np.ndarray:
        return (pairs * 0x9E3779B1 >> 16) & ((size or len(self.slots)) - 1)

    def pair_score(self, ids: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-share of each token in its class, and the pair it forms if that is not a frequent one, else -1."""
        keys = before * len(self.classes) + ids
        at = self.pair_slots(keys)
        held = self.slots.take(at)
        # Most pairs lie at their first place.
        other = np.flatnonzero((self.pair_keys.take(held) != keys) & (held >= 0))
        while len(other):
            at[other] = (at[other] + 1) % len(self.slots)
            held[other] = self.slots.take(at[other])
            other = other[(self.pair_keys.take(held[other]) != keys[other]) & (held[other] >= 0)]
        others = self.other_shares.ravel().take(before * (CLASSES + 1) + self.classes.take(ids)) + self.shares.take(ids)
        return others + np.where(held >= 0, self.pair_gains.take(held), 0), np.where(held >= 0, -1, keys)

    def _batches(self, ids: np.ndarray, lengths: np.ndarray, stride: int) -> Iterator[tuple]:
        """Windows, some at a time: what stands before each place, and the classes of the last places with what tells them.

        Those are all places if the windows are the first of their texts, else the places behind the overlap.
        """
        own = np.append(self.classes[ids], CLASSES)
        # Places past the end of a text look like the start of one.
        before, known = np.append(np.roll(own[:-1], 1), CLASSES + 1), np.append(tokens_before(ids, lengths), ids[-1])
        before[np.cumsum(lengths) - lengths] = CLASSES + 1
        places, scored, text = windows(ids, lengths, stride)
        groups = [(0, np.arange(len(places)))]
        if stride < WINDOW:
            groups = [(0, np.flatnonzero(scored[:, 0])), (WINDOW - stride, np.flatnonzero(~scored[:, 0]))]
        for first, chosen in groups:
            for i in range(0, len(chosen), BATCH_WINDOWS):
                at = chosen[i:i + BATCH_WINDOWS]
                part = places[at]
                last = part[:, first:]
                tokens = known.take(part)
                yield before.take(part), tokens, self.prior.take(tokens[:, first:].ravel(), 0), own.take(last), scored[at, first:], text[at]

    def learn(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        for before, known, prior, after, scored, _ in self._batches(ids, lengths, WINDOW):
            self.layer.learn(before, known, prior, after, scored)

    def score(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """Log10 probability of each text, given as its ids with the end token last, and its rarer pairs.

        What the rarer pairs add is not in the probability yet.
        """
        shares, pairs = self.pair_score(ids, tokens_before(ids, lengths))
        starts = np.cumsum(lengths) - lengths
        total = np.add.reduceat(shares, starts).astype(float)
        ends = np.cumsum(np.add.reduceat((pairs >= 0).astype(np.int64), starts))
        rare = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(pairs[pairs >= 0], pa.int64()))
        for before, known, prior, after, scored, text in self._batches(ids, lengths, STRIDE):
            total += np.bincount(text, (self.layer.scores(before, known, prior, after) * scored).sum(1), len(lengths))
        return total / np.log(10), rare


def tokens_before(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The token before each one; before the first of a text, the end token of the last text."""
    before = np.roll(ids, 1)
    before[np.cumsum(lengths) - lengths] = ids[-1]
    return before


def slices(texts: pa.Array, end: int, size: int = SLICE_TOKENS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of consecutive texts in flat arrays, an end token after each text, and the lengths; about ``size`` ids at a time."""
    flat, bounds = unpacked(texts, end)
    cuts = np.flatnonzero(np.diff(bounds // size)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(texts)], strict=True):
        if stop > start:
            own = bounds[start:stop + 1]
            ids = np.full(own[-1] - own[0] + stop - start, end, np.int64)
            inside = np.ones(len(ids), bool)
            inside[own[1:] - own[0] + np.arange(stop - start)] = False
            ids[inside] = flat[own[0]:own[-1]]
            yield ids, np.diff(own) + 1


def token_profiles(batches: Iterator[pa.RecordBatch], end: int) -> Iterator[pa.RecordBatch]:
    """Count of each token, and the company it keeps: hashed token counts of its texts."""
    counts, company = np.zeros(end + 1), np.zeros((PROFILE, end + 1))
    buckets = np.arange(end + 1) * 2654435761 % 2 ** 32 % PROFILE
    for ids, lengths in (part for batch in batches for part in slices(batch.column(0), end)):
        text, bucket = np.repeat(np.arange(len(lengths)), lengths), buckets[ids]
        held = np.bincount(text * PROFILE + bucket, minlength=len(lengths) * PROFILE).reshape(-1, PROFILE) / lengths[:, None]
        counts += np.bincount(ids, minlength=end + 1)
        for i in range(PROFILE):
            company[i] += np.bincount(ids, np.repeat(held[:, i], lengths), end + 1)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"id": seen, "n": counts[seen], **{f"p{i}": company[i, seen] for i in range(PROFILE)}})


def classes_of(counts: np.ndarray, company: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Clusters of like tokens, inner and word-ending ones apart, and log-shares within them.

    The most frequent tokens are classes by themselves.
    """
    end = len(counts) - 1
    classes = np.zeros(end + 1, np.int64)
    seen = counts > 0
    mean = company.sum(0) / max(1.0, counts.sum())
    profile = (company + 5 * mean) / (counts[:, None] + 5) / np.maximum(mean, 1e-9)
    own = CLASSES // 2
    for side, kind in enumerate((inner, ~inner)):
        first = own + side * (CLASSES - own) // 2
        last = own + (side + 1) * (CLASSES - own) // 2
        rows = np.flatnonzero(kind & seen)
        ranked = rows[np.argsort(-counts[rows], kind="stable")]
        centres = profile[ranked[np.linspace(0, max(0, min(len(ranked), 400) - 1), last - first).astype(int)]] if len(ranked) else profile[:last - first]
        for _ in range(15):
            near = ((profile ** 2).sum(1)[:, None] - 2 * profile @ centres.T + (centres ** 2).sum(1)).argmin(1)
            for c in range(last - first):
                mine = rows[near[rows] == c]
                if len(mine):
                    centres[c] = np.average(profile[mine], axis=0, weights=counts[mine])
        classes[kind] = first + near[kind]
    classes[np.argsort(-counts[:end], kind="stable")[:own]] = np.arange(own)
    classes[end] = CLASSES
    smoothed = counts + SMOOTHING
    return classes, np.log(smoothed / np.bincount(classes, smoothed, CLASSES + 1)[classes])


def neighbours(batches: Iterator[pa.RecordBatch], end: int) -> Iterator[pa.RecordBatch]:
    """How often each token follows each other one, counted for several slices together."""
    held = []
    for ids, lengths in (part for batch in batches for part in slices(batch.column(0), end)):
        held.append(np.unique(tokens_before(ids, lengths) * (end + 1) + ids, return_counts=True))
        if sum(len(pairs) for pairs, _ in held) > HELD_PAIRS:
            yield summed(held)
            held = []
    if held:
        yield summed(held)


def summed(counts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Sorted pairs and their counts in one table, each pair once."""
    pairs, found = map(np.concatenate, zip(*counts, strict=True))
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    return pa.RecordBatch.from_pydict({"pair": pairs[starts], "n": np.add.reduceat(found[order], starts)})


def class_counts(batches: Iterator[pa.RecordBatch], classes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each class follows each token, and with how many different tokens."""
    for batch in batches:
        pairs, found = batch.column("pair").to_numpy(), batch.column("n").to_numpy()
        cells, at = np.unique(pairs // len(classes) * (CLASSES + 1) + classes[pairs % len(classes)], return_inverse=True)
        yield pa.RecordBatch.from_pydict({"cell": cells, "seen": np.bincount(at, found, len(cells)), "kinds": np.bincount(at, minlength=len(cells)).astype(float)})


def pair_gains(batches: Iterator[pa.RecordBatch], classes: np.ndarray, shares: np.ndarray, spare) -> Iterator[pa.RecordBatch]:
    """What each pair adds to the log-share that its second token has after tokens it never followed."""
    for batch in batches:
        pairs, found = batch.column("pair").to_numpy(), batch.column("n").to_numpy()
        before, after = pairs // len(classes), pairs % len(classes)
        gains = np.log1p((found - DISCOUNT) / (spare.value[before, classes[after]] * np.exp(shares[after])))
        yield pa.RecordBatch.from_pydict({"pair": pairs, "n": found, "gain": gains})


def trained(batches: Iterator[pa.RecordBatch], model, end: int) -> Iterator[pa.RecordBatch]:
    """The layer's rows after learning from all texts of a partition, each times its weight.

    The weight is the partition's token count, for a token's own vector that token's.
    """
    start, counts = model.value, np.zeros(end + 1)
    own = replace(start, layer=start.layer.with_rows(start.layer.rows()))
    for ids, lengths in (part for batch in batches for part in slices(batch.column(0), end)):
        own.learn(ids, lengths)
        counts += np.bincount(ids, minlength=end + 1)
    rows = own.layer.rows()
    weights = np.append(np.full(len(rows) - end - 1, counts.sum()), counts)
    at = np.flatnonzero(weights)
    yield pa.RecordBatch.from_pydict({"at": at, "weight": weights[at], **{f"v{i}": rows[at, i] * weights[at] for i in range(WIDTH)}})


def fit(texts: DataFrame, ids: str, strings: list[str], word_end: str) -> tuple[LanguageModel, DataFrame]:
    """A model of the packed subword ids in column ``ids`` of all ``texts``, and its table of all pairs.

    ``strings`` names the tokens.
    """
    end, rows = len(strings), texts.select(ids)
    parts = [f"p{i}" for i in range(PROFILE)]
    sums = rows.mapInArrow(partial(token_profiles, end=end), ", ".join(["id long", "n double", *(f"{c} double" for c in parts)])) \
        .groupBy("id").agg(*[F.sum(c).alias(c) for c in ("n", *parts)]).toPandas()
    held = np.zeros((end + 1, PROFILE + 1))
    held[sums.id] = sums[["n", *parts]].to_numpy()
    inner = np.array([not s.endswith(word_end) for s in [*strings, word_end]])
    classes, shares = classes_of(held[:, 0], held[:, 1:], inner)
    pairs = stored(rows.mapInArrow(partial(neighbours, end=end), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    # At most one row for each token and class, whatever the size of the corpus.
    cells = pairs.mapInArrow(partial(class_counts, classes=classes), "cell long, seen double, kinds double") \
        .groupBy("cell").agg(F.sum("seen").alias("seen"), F.sum("kinds").alias("kinds")).toPandas()
    table = lambda values: np.bincount(cells.cell.to_numpy(np.int64), values, (end + 1) * (CLASSES + 1)).reshape(end + 1, CLASSES + 1)
    seen, spare = table(cells.seen), DISCOUNT * table(cells.kinds) + 0.01
    whole = np.bincount(classes, held[:, 0] + SMOOTHING, CLASSES + 1)
    prior = np.log((seen + 5 * whole / whole.sum()) / (seen.sum(1, keepdims=True) + 5)).astype(np.float32)
    sent = texts.sparkSession.sparkContext.broadcast(spare)
    gains = pairs.mapInArrow(partial(pair_gains, classes=classes, shares=shares, spare=sent), "pair long, n long, gain double")
    frequent = gains.orderBy(F.desc("n"), "pair").limit(PAIRS).toPandas().sort_values("pair")
    keys, added = (frequent.pair.to_numpy(np.int64), frequent.gain.to_numpy(np.float32)) if len(frequent) else (np.array([-1]), np.zeros(1, np.float32))
    model = LanguageModel(classes, shares.astype(np.float32), prior, np.log(spare / (seen + 0.01)).astype(np.float32), keys, added, Attention(end + 1))

    first = rows.limit(START_TEXTS).toArrow().column(0).combine_chunks()
    if not len(first):
        return model, gains
    first_ids, lengths = next(slices(first, end, np.iinfo(np.int64).max))
    for _ in range(START_PASSES):
        model.learn(first_ids, lengths)
    start = texts.sparkSession.sparkContext.broadcast(model)
    values = [f"v{i}" for i in range(WIDTH)]
    total = rows.mapInArrow(partial(trained, model=start, end=end), ", ".join(["at long", "weight double", *(f"{v} double" for v in values)])) \
        .groupBy("at").agg(*[(F.sum(v) / F.sum("weight")).alias(v) for v in values]).toPandas()
    learnt = model.layer.rows()
    learnt[total["at"]] = total[values].to_numpy(np.float32)
    model.layer = model.layer.with_rows(learnt)
    return model, gains


def score(texts: DataFrame, key: str, ids: str, model: LanguageModel, pairs: DataFrame) -> DataFrame:
    """``(key, score)``: log10 probability of each text, given as packed subword ids, its end included; keys must be unique."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<score:double,rare:array<bigint>>")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        for batch in batches:
            for part in slices(batch, len(own.classes) - 1, SCORED_TOKENS):
                found, rare = own.score(*part)
                yield pa.StructArray.from_arrays([pa.array(found), rare], ["score", "rare"])

    found = stored(texts.select(F.col(key).alias("key"), scores(ids).alias("f")).select("key", "f.*"))
    more = found.select("key", F.explode("rare").alias("pair")).join(pairs.select("pair", "gain"), "pair") \
        .groupBy("key").agg((F.sum("gain") / float(np.log(10))).alias("more"))
    return found.join(more, "key", "left").select(F.col("key").alias(key), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"))
