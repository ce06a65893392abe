"""Byte-pair encoding and decoding with a public tokenizer file.

The words of a whole batch are merged together.  Their symbols lie in one flat
array, each neighbouring pair carries the rank of its merge (found by binary
search over the sorted pair keys), and every round merges the lowest-ranked pair
of each unfinished word.  All places of that pair in a word merge in the same
round: the file creates every token by exactly one merge, so a merge never
opens a pair that ranks before it.

Null and empty texts encode to no ids and decode to the empty text.  Special
tokens that stand in a text are matched as the tokenizer file declares them.
"""

from __future__ import annotations

import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.word_arrays import hashes_of

# Bytes of text that are read into Python strings, split, merged and assembled at a time.
CHUNK_BYTES = 500_000
# Different words whose ids a worker remembers before it starts afresh, and their characters; both
# bound its memory only.
STORED_WORDS = 200_000
STORED_CHARS = 4_000_000
# Places where the numbers of stored words are found by hash; a power of two.
WORD_SLOTS = 1 << 20
NO_MERGE = np.iinfo(np.int64).max
# A split that depends on kinds of characters only, so it can be made in all texts at once.
KINDS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE, LETTER, NUMBER, OTHER = range(4)
# The split of byte-level tokenizer files that name no pattern of their own.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, all others for the code points from 256 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Whether each code point is white space, a letter, a number or another sign."""
    kinds, every = np.full(0x110000, OTHER, np.uint8), np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start():run.end()] = kind
    return kinds


def split_by_kind(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of ``KINDS_PATTERN`` start and end in texts, which lie in ``data`` between ``bounds``."""
    kinds = character_kinds()
    kind, high = kinds[data], np.flatnonzero(data > 127)
    if len(high):
        others = data[high]
        points = np.frombuffer(others.tobytes().decode().encode("utf-32-le"), "<u4")
        kind[high] = np.repeat(kinds[points], np.diff(np.append(np.flatnonzero(others >= 0xC0), len(others))))
    opens = (kind == NUMBER) & (data & 0xC0 != 0x80)
    opens[1:] |= kind[1:] != kind[:-1]
    opens[bounds[bounds < len(data)]] = True
    start = np.flatnonzero(opens)
    end = np.append(start[1:], len(data))
    # An apostrophe by itself takes the letters of a contraction from the word behind it.
    at = np.flatnonzero((data[start[:-1]] == ord("'")) & (end[:-1] - start[:-1] == 1) & (kind[start[1:]] == LETTER))
    at = at[~np.isin(end[at], bounds)]
    if len(at):
        one = np.isin(data[end[at]], np.frombuffer(b"stmd", np.uint8))
        both = data[end[at]].astype(np.int64) * 256 + data[np.minimum(end[at] + 1, end[at + 1] - 1)]
        two = np.isin(both, [int.from_bytes(c) for c in (b"re", b"ve", b"ll")]) & (end[at + 1] - end[at] > 1)
        taken = np.where(one, 1, 2 * two)
        end[at] += taken
        start[at + 1] += taken
    # A word that lost all its letters starts where it ends, maybe past the last byte.
    held = start < end
    start, end = start[held], end[held]
    word = kind[start] != SPACE
    return start[word], end[word]


class BytePairVocabulary:
    """Symbols, merges and text rules of one byte-pair tokenizer file."""

    def __init__(self, spec: str):
        file = json.loads(spec)
        model = file["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.suffix = suffix
        self.ids = vocab
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.size = 1 + max([*vocab.values(), *self.special.values()])
        self.strings = [""] * self.size
        for token, i in [*vocab.items(), *self.special.items()]:
            self.strings[i] = token
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(merges)}
        keys = np.array([a * self.size + b for a, b in self.ranks], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        if len(np.unique(self.merged)) != len(merges):
            raise ValueError("the tokenizer file makes one token by several merges")
        characters = byte_characters()
        self.byte_ids = np.array([vocab[c] for c in characters], np.int64)
        self.last_byte_ids = np.array([vocab[c + suffix] for c in characters], np.int64)
        self.bytes_of = {c: b for b, c in enumerate(characters)}
        # Ranks of two bytes side by side, the second one inside a word or at its end.
        self.byte_ranks = self.pair_rank(self.byte_ids[:, None], np.append(self.byte_ids, self.last_byte_ids)).ravel()
        steps = (file["normalizer"] or {}).get("normalizers", [])
        self.lower_case = any(s["type"] == "Lowercase" for s in steps)
        self.compose = any(s["type"] == "NFC" for s in steps)
        splits = [s for s in file["pre_tokenizer"].get("pretokenizers", []) if s["type"] == "Split"]
        pattern = splits[0]["pattern"]["Regex"] if splits else BYTE_LEVEL_PATTERN
        self.by_kind = pattern == KINDS_PATTERN
        self.pieces_of = regex.compile(pattern).findall
        self.keeps_spaces = self.pieces_of(" a") == [" a"]
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.byte_decoder = (file["decoder"] or {}).get("type") == "ByteLevel"
        self.forget()

    def words(self, text: str) -> list[str]:
        """``text`` in normal form, cut so that no token spans a cut; special tokens stand alone."""
        if any(s in text for s in self.special):
            parts = self.special_split(text)
            return [w for part in parts for w in ([part] if part in self.special else self._words(part))]
        return self._words(text)

    def normal(self, text: str) -> str:
        """``text`` in the normal form of the tokenizer file."""
        if self.compose:
            text = unicodedata.normalize("NFC", text)
        # Letter by letter: the word-final form of sigma is not wanted.
        return text.replace("Σ", "σ").lower() if self.lower_case else text

    def _words(self, text: str) -> list[str]:
        text = self.normal(text)
        return [text] if self.keeps_spaces else text.split(" ")

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_MERGE)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``words`` in one flat array, and the number of ids of each word."""
        return self.merge_bytes(np.frombuffer(b"".join(words), np.uint8), np.fromiter(map(len, words), np.int64, len(words)))

    def merge_bytes(self, raw: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``merge`` of words that lie in ``raw`` one behind the other."""
        if not len(lengths):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        last = np.cumsum(lengths) - 1
        symbols = self.byte_ids[raw]
        symbols[last] = self.last_byte_ids[raw[last]]
        word = np.repeat(np.arange(len(lengths)), lengths)
        ranks = np.full(len(symbols), NO_MERGE)
        second = raw.astype(np.int64)
        second[last] += 256
        ranks[:-1] = self.byte_ranks[raw[:-1] * np.int64(512) + second[1:]]
        ranks[last] = NO_MERGE
        done_symbols, done_words = [], []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.r_[starts, len(word)]))
            open_ = best != NO_MERGE
            if not open_.all():
                done_symbols.append(symbols[~open_])
                done_words.append(word[~open_])
                symbols, word, ranks, best = symbols[open_], word[open_], ranks[open_], best[open_]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == best)
            # A run such as "aaaa" matches at every place; every second one merges.
            place = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) != 1], place, 0))
            at = at[(place - run) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            moved = at - np.arange(len(at))
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            changed = np.concatenate([moved, moved[moved > 0] - 1])
            inside = (changed + 1 < len(word)) & (word[np.minimum(changed + 1, len(word) - 1)] == word[changed])
            ranks[changed] = NO_MERGE
            changed = changed[inside]
            ranks[changed] = self.pair_rank(symbols[changed], symbols[changed + 1])
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))

    def forget(self) -> None:
        """Empty the store of encoded words."""
        self.codes = defaultdict(count(len(self.special)).__next__)
        self.codes.update({s: i for i, s in enumerate(self.special)})
        self.word_ids = Runs()
        self.word_ids.add(np.array(list(self.special.values()), np.int64), np.ones(len(self.special), np.int64))
        self.stored_chars = 0
        # The hash and number of the last word that came to each place.
        self.slot_hashes, self.slot_codes = np.zeros(WORD_SLOTS, np.uint64), np.full(WORD_SLOTS, -1, np.int32)

    def word_codes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of words of each text, and the numbers of all words in the store; new words are encoded and added to it.

        Words are told apart by their hashes, so none becomes a Python string.
        """
        parts, parts_in_text, special = [], np.ones(len(texts), np.int64), {}
        for i, text in enumerate(texts):
            if any(s in text for s in self.special):
                own = self.special_split(text)
                special |= {len(parts) + j: self.codes[p] for j, p in enumerate(own) if p in self.special}
                parts += ["" if p in self.special else self.normal(p) for p in own]
                parts_in_text[i] = len(own)
            else:
                parts.append(self.normal(text))
        encoded = [p.encode() for p in parts]
        raw, bounds = b"".join(encoded), np.cumsum([0, *map(len, encoded)])
        data = np.frombuffer(raw, np.uint8)
        start, end = split_by_kind(data, bounds) if raw else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        hashes = hashes_of(data, start, end)
        slots = (hashes & np.uint64(WORD_SLOTS - 1)).astype(np.int64)
        codes = self.slot_codes[slots]
        new = np.flatnonzero((self.slot_hashes[slots] != hashes) | (codes < 0))
        if len(new):
            _, first, same = np.unique(hashes[new], return_index=True, return_inverse=True)
            codes[new] = len(self.word_ids) + same
            self.slot_hashes[slots[new]], self.slot_codes[slots[new]] = hashes[new], codes[new]
            begin = start[new[first]]
            sizes = end[new[first]] - begin
            total = np.cumsum(sizes)
            self.word_ids.add(*self.merge_bytes(data[np.repeat(begin - total + sizes, sizes) + np.arange(total[-1])], sizes))
            self.stored_chars += int(total[-1])
        firsts = np.searchsorted(start, bounds)
        if special:
            places = np.array(list(special), np.int64)
            codes = np.insert(codes, firsts[places], list(special.values()))
            firsts += np.searchsorted(places, np.arange(len(bounds)))
        return np.diff(firsts[np.append(0, np.cumsum(parts_in_text))]), codes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``texts`` in one flat array, and the number of ids of each text."""
        if len(self.codes) > STORED_WORDS or self.stored_chars > STORED_CHARS:
            self.forget()
        if self.by_kind:
            return self.word_ids.gather(*self.word_codes(texts))
        word_codes, words_in_text = [], []
        for text in texts:
            own = self.words(text)
            words_in_text.append(len(own))
            word_codes += map(self.codes.__getitem__, own)
        pieces, piece_codes, pieces_in_word = defaultdict(count().__next__), [], []
        for word in islice(self.codes, len(self.word_ids), None):
            self.stored_chars += len(word)
            own = self.pieces_of(word)
            pieces_in_word.append(len(own))
            piece_codes += map(pieces.__getitem__, own)
        merged = Runs()
        merged.add(*self.merge([p.encode() for p in pieces]))
        self.word_ids.add(*merged.gather(pieces_in_word, piece_codes))
        return self.word_ids.gather(words_in_text, word_codes)

    def decode(self, ids: list[int]) -> str:
        """The text that a list of ids stands for, special tokens included."""
        if not self.byte_decoder:
            return " ".join(map(self.strings.__getitem__, ids))
        raw = "".join(map(self.strings.__getitem__, ids))
        return b"".join(bytes([self.bytes_of[c]]) if c in self.bytes_of else c.encode() for c in raw).decode(errors="replace")


class Runs:
    """Runs of numbers in one flat array with room to grow, so that adding some doesn't copy all others."""

    def __init__(self):
        self.values, self.bounds, self.size = np.zeros(0, np.int32), np.zeros(1, np.int64), 0

    def __len__(self) -> int:
        return self.size

    def add(self, values: np.ndarray, lengths: np.ndarray) -> None:
        """Append ``values``, cut into runs of ``lengths``."""
        start, size = self.bounds[self.size], self.size + len(lengths)
        if start + len(values) > len(self.values):
            self.values = np.concatenate([self.values[:start], np.zeros(start // 2 + len(values), np.int32)])
        if size >= len(self.bounds):
            self.bounds = np.concatenate([self.bounds[:self.size + 1], np.zeros(size // 2 + len(lengths), np.int64)])
        self.values[start:start + len(values)] = values
        self.bounds[self.size + 1:size + 1] = start + np.cumsum(lengths)
        self.size = size

    def gather(self, sizes: list[int] | np.ndarray, picks: list[int] | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs put together anew: result number i holds the next ``sizes[i]`` runs of ``picks``.

        Returns all results in one flat array, and the length of each.
        """
        picks = np.array(picks, np.int64)
        starts = self.bounds[picks]
        lengths = self.bounds[picks + 1] - starts
        ends = np.r_[0, np.cumsum(lengths)]
        places = np.repeat(starts - ends[:-1], lengths)
        places += np.arange(ends[-1])
        return self.values[places], np.diff(ends[np.r_[0, np.cumsum(np.array(sizes, np.int64))]])


@lru_cache(maxsize=4)
def vocabulary(spec: str) -> BytePairVocabulary:
    """The parsed tokenizer file, kept for the life of a Python worker."""
    return BytePairVocabulary(spec)


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about ``size`` bytes and at least one text; null is read as empty."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // size, prepend=0)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(texts)], strict=True):
        if stop > start:
            yield [t or "" for t in texts[start:stop].to_pylist()]


def shared_file(spark: SparkSession, path: str):
    """A tokenizer file (a few megabytes) read once and sent to every executor."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoded(own: BytePairVocabulary, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
    """Lists of token ids of all texts, some texts at a time."""
    for batch in batches:
        for part in chunks(batch):
            flat, lengths = own.encode(part)
            yield pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32)), pa.array(flat.astype(np.int32)))


def decoded(own: BytePairVocabulary, ids: pa.ListArray) -> pa.Array:
    """The text of each list of token ids."""
    flat, offsets = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
    bounds = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
    return pa.array([own.decode(flat[a:b].tolist()) for a, b in bounds], pa.string())


def packed(ids: pa.ListArray, size: int) -> pa.Array:
    """Each list of ids as the bytes of its numbers, in the narrowest type that holds ``size``."""
    flat = ids.values.to_numpy().astype(np.min_scalar_type(size))
    offsets = ids.offsets.to_numpy() * np.int32(flat.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])


def unpacked(rows: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``packed`` rows in one flat array, and the bounds of each row in it."""
    rows, kind = rows.cast(pa.large_binary()), np.min_scalar_type(size)
    if not len(rows):
        return np.zeros(0, kind), np.zeros(1, np.int64)
    bounds = np.frombuffer(rows.buffers()[1], np.int64)[rows.offset:rows.offset + len(rows) + 1]
    held = rows.buffers()[2]
    flat = np.frombuffer(held, kind, (bounds[-1] - bounds[0]) // kind.itemsize, bounds[0]) if bounds[-1] > bounds[0] else np.zeros(0, kind)
    return flat, (bounds - bounds[0]) // kind.itemsize


def encode_packed(spark: SparkSession, path: str, text: Column) -> Column:
    """``packed`` token ids of ``text``, A-Z read as a-z.

    Spark moves and stores each text's ids as one value, which takes far less time than an array.
    """
    spec = shared_file(spark, path)

    @F.arrow_udf("binary")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = vocabulary(spec.value)
        for ids in encoded(own, map(pc.ascii_lower, batches)):
            yield packed(ids, own.size)

    return token_ids(text)


def encode(spark: SparkSession, path: str, text: Column) -> Column:
    """Token ids of ``text`` as ``array<int>``, without added begin or end tokens."""
    spec = shared_file(spark, path)

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encoded(vocabulary(spec.value), batches)

    return token_ids(text)


def decode(spark: SparkSession, path: str, ids: Column) -> Column:
    """The text of an ``array<int>`` of token ids, special tokens included."""
    spec = shared_file(spark, path)

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = vocabulary(spec.value)
        for batch in batches:
            yield decoded(own, batch)

    return texts(ids)


def round_trip(spark: SparkSession, path: str, text: Column) -> Column:
    """``encode`` of ``text`` and ``decode`` of its ids, as ``struct<ids, decoded>``.

    One worker does both, so a task holds the vocabulary and a batch of texts once.
    """
    spec = shared_file(spark, path)

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = vocabulary(spec.value)
        for ids in encoded(own, batches):
            yield pa.StructArray.from_arrays([ids, decoded(own, ids)], ["ids", "decoded"])

    return both(text)
