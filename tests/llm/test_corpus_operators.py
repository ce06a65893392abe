"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, pages, vectors and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinlake.llm import bpe, fingerprints, graph, jobs, language_model, mixing, near_text, near_vectors, quality, secrets, token_counts, warc, word_frequencies

WORDS = "the of and reading water stone river light under morning paper garden seven letters quiet".split()
ODD = [None, "", "  ", "one", "a<|endoftext|>b", "İ ΑΣ 漢字 🙂 it's  x\n\n y", "word " * 3000, "x" * 3000]


def texts(n: int, seed: int = 1) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(draw.choices(WORDS, k=draw.randrange(3, 60))) for _ in range(n)]


def documents(spark, rows, extra: bool = True):
    df = spark.createDataFrame([(i, t, "s" + str(i % 3) if i % 5 else None) for i, t in enumerate(rows)], "doc_id long, text string, source string")
    # Columns that share names with the operators' own.
    return df.withColumns({c: F.lit("x") for c in ("node", "component", "size", "shards", "key")}) if extra else df


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_tokenizers_library(spark, name):
    path = jobs.tokenizer_path(name)
    library, rows = Tokenizer.from_file(path), ODD + texts(20)
    ids = documents(spark, rows).select("doc_id", bpe.encode(spark, path, F.col("text")).alias("ids"))
    for row in ids.withColumn("back", bpe.decode(spark, path, F.col("ids"))).collect():
        expected = library.encode(rows[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.back == library.decode(expected, skip_special_tokens=False)


def test_a_round_trip_takes_one_worker_for_each_task(spark, capsys, tmp_path):
    path, df = jobs.tokenizer_path("word_bpe_49k.json"), documents(spark, ODD + texts(20))
    both = df.select(bpe.round_trip(spark, path, F.col("text")).alias("both")).select("both.*")
    apart = df.select(bpe.encode(spark, path, F.col("text")).alias("ids")).withColumn("decoded", bpe.decode(spark, path, F.col("ids")))
    assert both.collect() == apart.collect()
    df.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    jobs.encode_documents(spark, str(tmp_path)).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_remembered_words_are_bounded_by_their_characters(monkeypatch):
    monkeypatch.setattr(bpe, "STORED_CHARS", 10_000)
    with open(jobs.tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        own = bpe.BytePairVocabulary(file.read())
    for i in range(40):
        own.encode([str(i) * 1000])
    assert sum(map(len, own.codes)) <= 13_000


def test_words_are_split_and_encoded_in_all_texts_at_once(monkeypatch):
    path, draw = jobs.tokenizer_path("word_bpe_49k.json"), random.Random(3)
    with open(path, encoding="utf-8") as file:
        own, library = bpe.BytePairVocabulary(file.read()), Tokenizer.from_file(path)
    # No word is looked at by itself.
    monkeypatch.setattr(own, "pieces_of", None)
    monkeypatch.setattr(bpe, "STORED_CHARS", 2000)
    signs = ["'s", "'re", "'", "l", "'ll", "ve", "e\u0301", " ", "\n", "é", "—", "²", "٣", "12", "Σ", "İ", "漢", "🙂", "<|endoftext|>", "<|ENDOFTEXT|>", "The", ",", "."]
    rows = ["", "'", "a'", *("".join(draw.choices(signs, k=draw.randrange(25))) for _ in range(2000))]
    for i in range(0, len(rows), 50):
        flat, lengths = own.encode(rows[i:i + 50])
        expected = [library.encode(t, add_special_tokens=False).ids for t in rows[i:i + 50]]
        assert flat.tolist() == sum(expected, []) and lengths.tolist() == [len(e) for e in expected]
        assert own.word_ids.bounds[own.word_ids.size] < 2000 + 50 * 25 * 15


def test_packed_ids_come_back_some_texts_at_a_time():
    rows = [[], [1, 2, 3], [], [65534], list(range(50)), [7]]
    for size in (200, 65_535, 70_000):
        own = [[min(i, size - 1) for i in row] for row in rows]
        column = bpe.packed(pa.array(own, pa.list_(pa.int32())), size)[1:]
        for most in (10, 1000):
            parts = list(language_model.slices(column, size, most))
            assert np.concatenate([ids for ids, _ in parts]).tolist() == [i for row in own[1:] for i in [*row, size]]
            assert np.concatenate([lengths for _, lengths in parts]).tolist() == [len(row) + 1 for row in own[1:]]


def test_frequent_pairs_are_found_and_others_told():
    size, draw = 300, np.random.default_rng(4)
    pairs, cells = np.unique(draw.integers(0, size * size, 20_000)), (size, language_model.CLASSES + 1)
    gains = draw.normal(size=len(pairs))
    model = language_model.LanguageModel(np.zeros(size, int), np.zeros(size), np.zeros(cells), np.zeros(cells), pairs, gains, language_model.Attention(size))
    ids, before = draw.integers(0, size, (2, 5000))
    known = dict(zip(pairs.tolist(), gains.tolist(), strict=True))
    scores, others = model.pair_score(ids, before)
    keys = (before * size + ids).tolist()
    assert scores.tolist() == [known.get(k, 0) for k in keys] and others.tolist() == [-1 if k in known else k for k in keys]


def test_prefix_counts_equal_encoding_every_prefix(spark):
    path = jobs.tokenizer_path("byte_bpe_50k.json")
    library, rows = Tokenizer.from_file(path), [*ODD[:6], "we'll  they're \n x", " \xa0 \xa0", "a \xa0b\xa0 c", *texts(5)]
    counted = documents(spark, rows).select("doc_id", token_counts.prefix_counts(spark, path, F.col("text")).alias("counts"))
    for row in counted.withColumn("fits", token_counts.fitting_characters(F.col("counts"), 3)).collect():
        text = rows[row.doc_id] or ""
        expected = [len(library.encode(text[:i + 1], add_special_tokens=False).ids) for i in range(len(text))]
        assert row.counts == expected
        assert row.fits == max((i + 1 for i, n in enumerate(expected) if n <= 3), default=0)


def test_short_words_are_counted_side_by_side(monkeypatch):
    path = jobs.tokenizer_path("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        own = token_counts.PrefixCounter(bpe.vocabulary(file.read()))
    alone, one_word = [], own.word_counts
    monkeypatch.setattr(own, "word_counts", lambda word: alone.append(word) or one_word(word))
    draw, long_word = random.Random(7), "y" * 200
    rows = ["", long_word, *[" ".join("".join(draw.choices("aeinrst漢é.,", k=draw.randrange(1, 12))) for _ in range(50)) for _ in range(20)]]
    flat, lengths = own.text_counts(rows)
    library = Tokenizer.from_file(path)
    assert flat.tolist() == [len(library.encode(t[:i + 1], add_special_tokens=False).ids) for t in rows for i in range(len(t))]
    assert lengths.tolist() == list(map(len, rows)) and alone == [long_word]


def test_near_duplicates_equal_brute_force(spark):
    base = [" ".join(random.Random(i).choices(WORDS + [f"w{i}x{j}" for j in range(80)], k=80)) for i in range(12)]
    rows = [None, "", "one", "one", *base, *[b.replace("river", "sea", 1) + " end" for b in base for _ in range(3)]]
    sets = []
    for t in rows:
        words = (t or "").lower().split()
        sets.append({tuple(words[i:i + 2]) for i in range(len(words) - 1)} if len(words) > 1 else {tuple(words)} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_text.near_duplicates(documents(spark, rows)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_set_bitmaps_never_overstate_a_difference():
    draw = np.random.default_rng(3)
    for size in (0, 1, 50, 3000):
        common, left, right = (draw.integers(0, 2**64, n, dtype=np.uint64) for n in (size, size // 9, size // 7))
        bitmaps = [near_text.parities(np.concatenate([common, own]), near_text.SET_BITS) for own in (left, right)]
        differing = np.unpackbits((bitmaps[0] ^ bitmaps[1]).view(np.uint8)).sum()
        assert differing <= len(left) + len(right)
        assert differing >= 0.8 * (len(left) + len(right)) or size > 50


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80)], "a long, b long")
    assert {r.node: r.component for r in graph.components(links, "a", "b").collect()} == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 16))
    values = [(centres[i % 6] + draw.normal(size=16) * 0.28).tolist() for i in range(120)]
    values += [values[0], values[0], [0.0] * 16, None, [float("nan")] * 16, [None] * 16]
    rows = [(i, v, None if i == 5 else i % 2) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    sound = [i for i, v, label in rows if v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links, group = dict.fromkeys(range(len(rows)), 0), list(range(len(rows)))
    for i in sound:
        for j in sound:
            a, b = np.array(values[i]), np.array(values[j])
            if j < i and i % 2 == j % 2 and a @ b / np.sqrt(a @ a) / np.sqrt(b @ b) >= 0.93:
                links[i], links[j] = links[i] + 1, links[j] + 1
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert sum(links.values()) > 40
    for block in (8, 2048):
        got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(df, block=block).collect()}
        assert got == {i: (links[i], group[i]) for i in links}


def test_secrets_of_known_form_and_random_ones(spark):
    draw = random.Random(7)
    key = lambda n: "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=n))
    rows = ["é Password = 'abc123' token=ab", "AKIA" + "A1" * 8, "f" * 24 + " " + "a" * 23, None, "", *[f"see {key(60)} here" for _ in range(30)],
            "averyveryveryverylongwordindeed1"]
    found = secrets.find_secrets(documents(spark, rows)).select("doc_id", secrets.written_spans(F.col("secrets")).alias("s"),
                                                                secrets.redacted(F.col("text"), F.col("secrets")).alias("t"))
    got = {r.doc_id: (r.s, r.t) for r in found.collect()}
    assert got[0] == ("assign:2:20", "é [SECRET]' token=ab")
    assert got[1][0] == "access:0:20" and got[2][0] == "hex:0:24"
    assert got[3] == ("", None) and got[4] == ("", "") and got[35][0] == ""
    assert sum(got[i] == ("random:4:64", "see [SECRET] here") for i in range(5, 35)) >= 25


def test_random_keys_in_small_alphabets_are_found_among_written_strings(spark):
    # Keys and identifiers are made up: 40 keys of each kind, and nine times as many written strings.
    draw = random.Random(8)
    kinds = [("0123456789ABCDEF", 32), ("0123456789ABCDEF", 40), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 20)]
    keys = ["".join(draw.choices(symbols, k=n)) for symbols, n in kinds for _ in range(40)]
    joined = [draw.choice("-_/").join([*draw.choices(WORDS, k=5), str(draw.randrange(2030))]) for _ in range(720)]
    capitals = ["".join(draw.choices(WORDS, k=5)).upper() + str(draw.randrange(2, 8)) for _ in range(360)]
    found = secrets.find_secrets(documents(spark, [f"see {t} here" for t in keys + joined + capitals])).select("doc_id", F.size("secrets").alias("n"))
    hits = {r.doc_id for r in found.collect() if r.n}
    assert all(len(hits & set(range(i, i + 40))) >= 34 for i in (0, 40, 80))
    assert len([i for i in hits if i >= 120]) <= 3


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(3, "http://a/x y", "<p>é</p>\r\n\r\nWARC/1.1\r\n"), (1, None, "<p>é</p>\r\n\r\nWARC/1.1\r\n"), (2, "u", None), (4, "u", "")],
                                  "page_id long, url string, html string")
    path = os.path.join(tempfile.mkdtemp(prefix="archives-"), "a")
    warc.write_archives(pages, path, captures_per_file=2)
    rows = {int(r.metadata["pageId"]): r for r in warc.transactions(warc.read_records(spark, path)).collect()}
    assert bytes(rows[1].response.payload).decode() == "<p>é</p>\r\n\r\nWARC/1.1\r\n"
    assert [rows[i].response.type for i in (1, 2, 3, 4)] == ["response", "response", "revisit", "revisit"]
    assert rows[3].response.refers_to == rows[1].record_id and rows[3].response.payload_bytes == rows[1].response.payload_bytes == 23
    assert rows[3].target_uri == "http://a/x%20y" and rows[1].target_uri is None


def test_fingerprints(spark):
    rows = ["a b\nc d", "c d\na b", *texts(40), None, ""]
    df = documents(spark, rows, extra=False).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), fingerprints.fingerprint(F.col("text")).alias("p"))
    got = {r.doc_id: r for r in fingerprints.with_next(df, "doc_id", ["text", "p"], buckets=5)
           .withColumn("near", fingerprints.likeness(F.col("p"), F.col("next_p"))).collect()}
    assert got[42].p == got[43].p and got[43].near == 1.0
    assert all(got[i].next_text == (rows[i - 1] or "") for i in range(len(rows)))
    assert got[0].next_text == "" and len({str(got[i].p) for i in range(2, 42)}) == len(set(rows[2:42]))


def test_fingerprints_add_up_by_paragraph(spark):
    # Pieces of six words change places inside a paragraph; blank lines and indents differ.
    pieces = ["a b c d e f ", "g h i j k l ", "m n o p q r "]
    rows = ["".join(pieces), pieces[1] + pieces[0] + pieces[2], "x\ny", "x\n\ny", "x\n y", "y\nx", "\n", "", None]
    p = {r.doc_id: r.p for r in documents(spark, rows).select("doc_id", fingerprints.fingerprint(F.col("text")).alias("p")).collect()}
    assert p[2] == p[5] and p[7] == p[8] and len({str(p[i].strict) for i in (0, 1, 2, 3, 4, 6, 7)}) == 7
    both = documents(spark, ["first one\nsecond", "third", "third\nfirst one\nsecond"]).select("doc_id", fingerprints.fingerprint(F.col("text")).alias("p"))
    one, two, sum_ = [r.p for r in both.orderBy("doc_id").collect()]
    assert [(a + b) % 2 ** 32 for a, b in zip(one.strict, two.strict, strict=True)] == sum_.strict


def test_very_long_words_are_counted(spark):
    path = jobs.tokenizer_path("byte_bpe_50k.json")
    word = "".join(random.Random(5).choices("abcdefgh", k=100_000))
    got = documents(spark, [word]).select(token_counts.total_tokens(token_counts.prefix_counts(spark, path, F.col("text")))).first()[0]
    assert got == len(Tokenizer.from_file(path).encode(word, add_special_tokens=False).ids)


def test_mix_reaches_targets_and_repeats(spark):
    df = documents(spark, [*texts(600), None, ""])
    rows = mixing.mix(df).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix(df.repartition(3)).collect()), key=str)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * len(r.shards) for r in own) - own[0].target) <= 60
        assert max(len(r.shards) for r in own) <= 3
    assert mixing.mix(df.limit(0)).count() == 0


def test_mix_fills_the_gap_that_a_very_long_document_leaves(spark):
    # Wherever the long document lies in the permuted order, shorter ones fill its place.
    df = documents(spark, [*texts(300), *["word " * 1500] * 3], extra=False).withColumn("source", F.when(F.col("doc_id") < 300, F.col("doc_id") % 3).otherwise(F.col("doc_id") - 300).cast("string"))
    for seed in range(3):
        rows = mixing.mix(df, seed=seed).collect()
        for source in "012":
            own = [r for r in rows if r.source == source]
            gap = own[0].target - sum(r.size * len(r.shards) for r in own)
            least = min(len(r.shards) for r in own)
            assert 0 <= gap < min((r.size for r in own if len(r.shards) == least), default=1)


def test_quality_model_on_held_out_rows():
    draw = random.Random(3)
    good = texts(300)
    junk = [" | ".join(t.upper().split()) if draw.random() < 0.5 else (t.split()[0] + " ") * 30 for t in texts(300, 2)]
    figures, labels = np.array([quality.describe(t) for t in good + junk]), np.repeat([1.0, 0.0], 300)
    model = quality.fit(figures[::2], labels[::2])
    assert ((model.scores(figures[1::2]) >= 0.5) == labels[1::2]).mean() > 0.97
    assert np.isfinite(model.scores(np.array([quality.describe("")]))).all()


def test_word_frequencies(spark):
    df = documents(spark, ["a a b", "A c", None], extra=False)
    rows = {r.doc_id: r for r in word_frequencies.word_scores(df, df.where("doc_id = 0")).collect()}
    # Training words: a twice, b, one end; 4 in all, 3 different.
    assert [(rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) for i in range(3)] == [(4, 4, 4), (3, 2, 4), (1, 1, 4)]
    assert rows[1].base_score == pytest.approx(np.log10(3 / 8) + np.log10(1 / 8) + np.log10(2 / 8))


def test_rare_words_count_once_when_ids_repeat(spark, monkeypatch):
    monkeypatch.setattr(word_frequencies, "FREQUENT_WORDS", 1)
    df = spark.createDataFrame([(1, "a b b"), (1, "a c"), (None, "b")], "doc_id long, text string")
    rows = word_frequencies.word_scores(df, df).collect()
    assert sorted((r.n_tokens, r.n_known) for r in rows) == [(2, 2), (3, 3), (4, 4)]


def test_words_are_counted_some_texts_at_a_time(monkeypatch):
    monkeypatch.setattr(word_frequencies, "SLICE_BYTES", 200)
    rows = [None, "", "A a b\tzz", "b" * 1000] + texts(20)
    batch = pa.RecordBatch.from_pydict({"body": rows})
    parts = list(word_frequencies.partition_counts(iter([batch]), "body"))
    assert len(parts) > 5
    counts = Counter(w for row in rows for w in (row or "").lower().split())
    found = pa.Table.from_batches(parts).group_by("word").aggregate([("n", "sum")]).to_pydict()
    assert sorted(found["n_sum"]) == sorted([len(rows), *counts.values()])
    # Half of the words are frequent; the others come with their counts.
    frequent = np.append(np.sort(found["word"])[::2], np.iinfo(np.int64).max)
    for row, got in zip(rows, word_frequencies.look_up(batch.column(0), frequent, np.ones(len(frequent))).to_pylist(), strict=True):
        own = Counter((row or "").lower().split())
        assert got["words"] == own.total() == got["known"] + sum(r["n"] for r in got["rare"])
        assert got["logs"] == got["known"] and not {r["word"] for r in got["rare"]} & set(frequent.tolist())
        assert len({r["word"] for r in got["rare"]}) == len(got["rare"]) <= len(own)


def test_language_model_beats_word_frequencies_on_held_out_texts(spark, sf_dir):
    rows = jobs.score_texts(spark, os.path.join(os.path.dirname(sf_dir), "sf0.1")).where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_language_model_scores_by_all_pairs(spark, sf_dir, monkeypatch):
    def scores():
        return {r.doc_id: r.score for r in jobs.score_texts(spark, sf_dir).select("doc_id", "score").collect()}

    expected = scores()
    monkeypatch.setattr(language_model, "PAIRS", 1000)
    assert scores() == pytest.approx(expected, abs=0.01)


def test_attention_tells_tokens_of_one_class_apart():
    # Tokens 0 and 1 are of one class; what follows token 2 depends on which of them came first.
    classes, cells = np.array([0, 0, 1, 2, 3, language_model.CLASSES]), (6, language_model.CLASSES + 1)
    model = language_model.LanguageModel(classes, np.zeros(6), np.zeros(cells, np.float32), np.zeros(cells), np.array([-1]), np.zeros(1), language_model.Attention(6))
    for _ in range(900):
        model.learn(np.array([0, 2, 3, 5, 1, 2, 4, 5] * 20), np.full(40, 4))
    scores, _ = model.score(np.array([0, 2, 3, 5, 0, 2, 4, 5, 1, 2, 4, 5, 1, 2, 3, 5]), np.full(4, 4))
    assert scores[0] > scores[1] + 0.5 and scores[2] > scores[3] + 0.5


def test_only_new_places_of_a_window_are_worked_out(monkeypatch):
    size, draw = 60, np.random.default_rng(2)
    classes, cells = np.append(draw.integers(0, language_model.CLASSES, size - 1), language_model.CLASSES), (size, language_model.CLASSES + 1)
    layer = language_model.Attention(size)
    layer.values["out"] = draw.normal(size=layer.values["out"].shape).astype(np.float32)
    prior = draw.normal(size=cells).astype(np.float32)
    model = language_model.LanguageModel(classes, np.zeros(size), prior, np.zeros(cells), np.array([-1]), np.zeros(1), layer)
    lengths = np.array([1, 24, 25, 150])
    ids = draw.integers(0, size - 1, lengths.sum())
    ids[np.cumsum(lengths) - 1] = size - 1
    worked, forward = [], language_model.Attention.forward
    monkeypatch.setattr(language_model.Attention, "forward", lambda *given: worked.append(forward(*given)) or worked[-1])
    scores, _ = model.score(ids, lengths)
    # Four first windows, and a dozen places of each later one.
    later = 1 + 11
    assert sum(len(w[-1]) for w in worked) == 4 * language_model.WINDOW + later * language_model.STRIDE
    # Attention written out for one place at a time.
    p, known = layer.values, language_model.tokens_before(ids, lengths)
    expected = np.zeros(len(lengths))
    for text, (start, length) in enumerate(zip(np.cumsum(lengths) - lengths, lengths, strict=True)):
        for at in range(length):
            begin = max(0, -(-(at + 1 - language_model.WINDOW) // language_model.STRIDE)) * language_model.STRIDE
            seen = known[start + begin:start + at + 1]
            kinds = np.where(seen == size - 1, language_model.CLASSES + 1, classes[seen])
            x = (p["token"][kinds] + p["own"][seen] + p["place"][:len(seen)]).astype(float)
            weights = np.exp(x @ p["key"] @ (x[-1] @ p["query"]) / language_model.WIDTH ** 0.5)
            logits = (x[-1] + weights @ (x @ p["value"]) / weights.sum()) @ p["out"] + p["bias"] + prior[seen[-1]]
            expected[text] += (logits[classes[ids[start + at]]] - np.log(np.exp(logits).sum())) / np.log(10)
    assert scores == pytest.approx(expected, rel=1e-4)


def test_every_token_is_scored_once_behind_half_a_window():
    lengths = np.array([1, 24, 25, 100])
    places, scored, _ = language_model.windows(np.arange(150), lengths, language_model.STRIDE)
    assert sorted(places[scored]) == list(range(150))
    starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
    for window, chosen in zip(places, scored, strict=True):
        for at in np.flatnonzero(chosen):
            assert at >= min(language_model.WINDOW // 2, window[at] - starts[window[at]])
