"""Exact token counts of every prefix of a text, for length limits and budgets.

Within a word the counts follow from one another.  The encoding of a prefix is the encoding of a
shorter prefix plus one last token, and of all tokens that could stand last only one fits: that
which the merges leave apart from the token before it.  So each prefix of a word needs a few look-ups,
and a word takes time and memory in proportion to its length.  Counts of words add up along the text.

``counts[i]`` is the number of tokens of the first i + 1 code points, encoded by themselves.  Null
and empty texts have no counts.  Special tokens that stand in a text count as one; a prefix that
ends inside one counts the part before it and its own part separately.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.bpe import BytePairVocabulary, Runs, chunks, shared_file, vocabulary

STORED_WORDS = 500_000
STORED_PAIRS = 1_000_000
# Neighbours whose fit is looked up for many words at once; a power of two.
PAIR_SLOTS = 1 << 18
# Code points of a word that is counted together with others; a longer one is counted by itself.
SHORT_WORD = 48
# Contractions are one word only when complete; one letter short, the letter stands alone.
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
SPACE_RUN = regex.compile(r"\s{2,}(?=\S)")
# A plain space with other white space on both sides, or at the end: no word begins there.
SPACE_WITHIN = regex.compile(r"\s (?!\S)")


class TokenEndings:
    """Finds the longest token that ends at each byte, in a tree of the tokens read backwards."""

    SLOTS = 1 << 20

    def __init__(self, tokens: dict[int, bytes]):
        steps: dict[int, int] = {}
        own = {}
        for i, token in tokens.items():
            node = 0
            for byte in reversed(token):
                node = steps.setdefault(node * 257 + byte, len(steps) + 1)
            own[node] = i
        # The longest token on the way to each node, and the next shorter one of each token.
        self.longest, self.shorter = np.full(len(steps) + 1, -1), np.full(max(tokens) + 1, -1)
        for step, node in steps.items():
            above = self.longest[step // 257]
            self.longest[node] = own.get(node, above)
            if node in own:
                self.shorter[own[node]] = above
        # Steps lie at a place that their number tells, or at the next free one.
        self.steps, self.nodes = np.full(self.SLOTS, -1, np.int32), np.zeros(self.SLOTS, np.int32)
        places = self._places(np.fromiter(steps, np.int64, len(steps))).tolist()
        taken: dict[int, int] = {}
        for place, step in zip(places, steps, strict=True):
            while place in taken:
                place = (place + 1) % self.SLOTS
            taken[place] = step
        self.steps[list(taken)], self.nodes[list(taken)] = list(taken.values()), list(steps.values())

    def _places(self, steps: np.ndarray) -> np.ndarray:
        return (steps * 0x9E3779B1 >> 12) & (self.SLOTS - 1)

    def _next(self, steps: np.ndarray) -> np.ndarray:
        """The node that each step leads to, 0 if there is none."""
        places = self._places(steps)
        held = self.steps[places]
        other = np.flatnonzero((held != steps) & (held >= 0))
        while len(other):
            places[other] = (places[other] + 1) % self.SLOTS
            held = self.steps[places[other]]
            other = other[(held != steps[other]) & (held >= 0)]
        return self.nodes[places]

    def __call__(self, data: np.ndarray) -> np.ndarray:
        """The token for each of ``data``: bytes, or 256 where no token may reach across (there -1)."""
        found, at, nodes, depth = np.full(len(data), -1), np.arange(len(data)), np.zeros(len(data), np.int64), 0
        while len(at):
            nodes = self._next(nodes * 257 + data[at - depth])
            further = nodes > 0
            at, nodes = at[further], nodes[further].astype(np.int64)
            found[at] = self.longest[nodes]
            depth += 1
            inside = at >= depth
            if not inside.all():
                at, nodes = at[inside], nodes[inside]
        return found


class PrefixCounter:
    """Token counts by prefix for a byte-level tokenizer file without a normal form."""

    def __init__(self, own: BytePairVocabulary):
        if own.suffix or own.compose or own.lower_case:
            raise ValueError("prefix counts need a tokenizer file that encodes the text's own bytes")
        self.own = own
        tokens = {i: bytes(own.bytes_of[c] for c in t) for t, i in own.ids.items() if t not in own.special}
        self.bytes_of = tokens
        self.endings = TokenEndings(tokens)
        self.lengths = [len(tokens.get(i, b"")) for i in range(own.size)]
        self.length_of, self.shorter = np.array(self.lengths), self.endings.shorter.tolist()
        self.merged = own.merged.tolist()
        self.apart: dict[int, bool] = {}
        # Each slot holds twice a pair's number, plus one if the two fit.
        self.slots = np.full(PAIR_SLOTS, np.iinfo(np.int64).min)
        self.forget()

    def forget(self) -> None:
        """Empty the store of counted words."""
        if len(self.apart) > STORED_PAIRS:
            self.apart.clear()
        # Different stretches often hold the same words, with other signs around them.
        self.piece_codes, self.piece_counts = defaultdict(count().__next__), Runs()
        self.codes, self.counts = defaultdict(count().__next__), Runs()

    def encoded(self, word: bytes) -> list[int]:
        """The merges of one short word, lowest rank first."""
        ids = self.own.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        rank_of, none = self.own.ranks.get, len(self.own.ranks)
        ranks = [rank_of(pair, none) for pair in zip(ids, ids[1:], strict=False)]
        while ranks and (rank := min(ranks)) < none:
            at = ranks.index(rank)
            ids[at:at + 2] = [self.merged[rank]]
            del ranks[at]
            for near in range(max(at - 1, 0), min(at + 1, len(ranks))):
                ranks[near] = rank_of((ids[near], ids[near + 1]), none)
        return ids

    def fits(self, before: int, token: int) -> bool:
        """Whether ``token`` stays a token of its own after ``before`` (-1: at the start of a word)."""
        ids = [token] if before < 0 else [before, token]
        return self.encoded(b"".join(map(self.bytes_of.__getitem__, ids))) == ids

    def word_counts(self, word: str) -> list[int]:
        raw, apart, known, size, lengths = word.encode(), self.apart, self.apart.get, self.own.size, self.lengths
        # Last token and number of tokens by length of the prefix.
        last, found, shorter = [-1], [0], self.shorter
        for end, token in enumerate(self.endings(np.frombuffer(raw, np.uint8)).tolist(), 1):
            while True:
                start = end - lengths[token]
                pair = last[start] * size + token
                fits = known(pair)
                if fits is None:
                    fits = apart[pair] = self.fits(last[start], token)
                if fits:
                    break
                token = shorter[token]
            last.append(token)
            found.append(found[start] + 1)
        if len(raw) > len(word):
            found = [n for n, following in zip(found, raw + b" ", strict=True) if following & 0xC0 != 0x80]
        if word in LONG_CONTRACTIONS:
            found[2] = 2
        return found[1:]

    def all_fit(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """``fits`` of many pairs."""
        pairs = before * self.own.size + tokens
        slots = (pairs * 0x9E3779B1 >> 20) & (PAIR_SLOTS - 1)
        found = self.slots[slots]
        new = np.flatnonzero(found >> 1 != pairs)
        if len(new):
            known = self.apart
            for i, pair in zip(new.tolist(), pairs[new].tolist(), strict=True):
                fits = known.get(pair)
                if fits is None:
                    fits = known[pair] = self.fits(int(before[i]), int(tokens[i]))
                found[i] = 2 * pair + fits
            self.slots[slots[new]] = found[new]
        return found & 1 == 1

    def short_word_counts(self, words: list[bytes]) -> np.ndarray:
        """``word_counts`` of many short words in one flat array, found side by side, one more byte of each at a time."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        starts = np.cumsum(sizes + 1) - sizes - 1
        data = np.frombuffer(b" ".join([*words, b""]), np.uint8)
        parted = data.astype(np.int64)
        parted[starts + sizes] = 256
        longest = self.endings(parted)
        # Last token and number of tokens of each prefix, the empty one included.
        last, found = np.full(len(data), -1), np.zeros(len(data), np.int32)
        starts_, sizes_ = starts[order], -sizes[order]
        for done in range(sizes.max(initial=0)):
            at = starts_[:np.searchsorted(sizes_, -done)] + done
            token = longest[at]
            while len(at):
                before = at + 1 - self.length_of[token]
                fits = self.all_fit(last[before], token)
                ends = at[fits] + 1
                last[ends], found[ends] = token[fits], found[before[fits]] + 1
                at, token = at[~fits], self.endings.shorter[token[~fits]]
        # A code point has the count of its last byte.
        whole = data & 0xC0 != 0x80
        whole[starts] = False
        return found[whole]

    def new_pieces(self, words: list[str]) -> None:
        """Store the counts of ``words``."""
        alone = [i for i, w in enumerate(words) if len(w) > SHORT_WORD or w in LONG_CONTRACTIONS]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        others = sizes.copy()
        others[np.array(alone, np.int64)] = 0
        flat = self.short_word_counts([w.encode() for w, n in zip(words, others.tolist(), strict=True) if n])
        if alone:
            places = np.repeat((np.cumsum(others) - others)[alone], sizes[alone])
            flat = np.insert(flat, places, [n for i in alone for n in self.word_counts(words[i])])
        self.piece_counts.add(flat, sizes)

    def new_units(self, units: list[str]) -> None:
        """Store the counts along stretches of text that no word crosses."""
        sizes, codes = [], []
        for unit in units:
            own = self.own.pieces_of(unit)
            sizes.append(len(own))
            codes += map(self.piece_codes.__getitem__, own)
        self.new_pieces(list(islice(self.piece_codes, len(self.piece_counts), None)))
        flat, lengths = running_counts(self.piece_counts, sizes, codes)
        special = [i for i, u in enumerate(units) if u in self.own.special]
        flat[np.cumsum(lengths)[np.array(special, np.int64)] - 1] = 1
        self.counts.add(flat, lengths)

    def units(self, text: str) -> list[str]:
        """``text`` cut before spaces; a text with spaces inside a run of white space stays whole."""
        parts = self.own.words(text)
        return [u for p in parts for u in ([p] if "  " in p or SPACE_WITHIN.search(p) or p in self.own.special else self._spaced(p))]

    @staticmethod
    def _spaced(part: str) -> list[str]:
        first, *others = part.split(" ")
        return ([first] if first else []) + [" " + w for w in others]

    def text_counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The counts of all ``texts`` in one flat array, and the number of counts of each text."""
        if len(self.codes) > STORED_WORDS:
            self.forget()
        codes, sizes = [], []
        for text in texts:
            own = self.units(text)
            sizes.append(len(own))
            codes += map(self.codes.__getitem__, own)
        self.new_units(list(islice(self.codes, len(self.counts), None)))
        flat, lengths = running_counts(self.counts, sizes, codes)
        self._join_spaces(texts, flat, np.cumsum(lengths) - lengths)
        return flat, lengths

    def _join_spaces(self, texts: list[str], flat: np.ndarray, starts: np.ndarray) -> None:
        """A prefix that ends in white space takes the whole run as one word, not all but its last."""
        for text, start in zip(texts, starts.tolist(), strict=True):
            for run in SPACE_RUN.finditer(text):
                before = flat[start + run.start() - 1] if run.start() else 0
                flat[start + run.end() - 1] = before + self.word_counts(run[0])[-1]


def running_counts(counts: Runs, sizes: list[int], picks: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """``counts.gather`` with each run counted on from the one before it in the same result."""
    sizes, picks = np.array(sizes, np.int64), np.array(picks, np.int64)
    flat, lengths = counts.gather(sizes, picks)
    starts, ends = counts.bounds[picks], counts.bounds[picks + 1]
    totals = np.append(0, np.cumsum(counts.values[ends - 1], dtype=np.int64))
    base = totals[np.cumsum(sizes) - sizes]
    flat += np.repeat((totals[:-1] - np.repeat(base, sizes)).astype(np.int32), ends - starts)
    return flat, lengths


@lru_cache(maxsize=2)
def counter(spec: str) -> PrefixCounter:
    """The counter of a tokenizer file, kept with its stores for the life of a Python worker."""
    return PrefixCounter(vocabulary(spec))


def prefix_counts(spark: SparkSession, path: str, text: Column) -> Column:
    """``array<int>`` with the token count of every prefix of ``text``."""
    spec = shared_file(spark, path)

    @F.arrow_udf("array<int>")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = counter(spec.value)
        for batch in batches:
            for part in chunks(batch):
                flat, lengths = own.text_counts(part)
                offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
                yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))

    return counts(text)


def total_tokens(counts: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.get(counts, F.size(counts) - 1), F.lit(0)).cast("long")


def fitting_characters(counts: Column, budget: int) -> Column:
    """Length of the longest prefix of at most ``budget`` tokens."""
    return F.coalesce(F.array_max(F.transform(counts, lambda n, i: F.when(n <= budget, i + 1).otherwise(0))), F.lit(0))
