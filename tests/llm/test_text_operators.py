"""Every text operator against a plain brute-force version, on rows made up for the test.

The rows hold what corpora hold: nulls, empty and very long texts, repeated rows,
near copies, and columns whose names an operator might want for itself.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from importlib.resources import files

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from flowprofiler.llm import infill, language, leaks, licences, likelihood, lines, mixing, periodic, quality, repeats, simhash, tokens

SCHEMA = "doc_id long, text string, lang string, source string, row long, kept boolean, size string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def made_up_rows() -> list[tuple]:
    rng = random.Random(5)
    syllables = {"en": "th er on an re ing".split(), "de": "sch ein ung ß ver ü".split()}

    def prose(lang: str, n: int) -> str:
        words = ["".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(n)]
        return "".join(w + ("\n" if rng.random() < 0.08 else ".  " if rng.random() < 0.1 else " ") for w in words)

    texts = [(prose(lang, rng.choice((30, 80, 200))), lang) for lang in ("en", "de") * 30]
    long, common = prose("en", 20_000), prose("en", 120)
    texts += [(long, "en"), (None, "en"), ("", None), (" \t\n", "de"), ("12 .,", "en"), ("É € \U0001f600 x", "de")]
    texts += [(texts[3][0], "de"), (texts[3][0] + " more", "de"), ("Before. " + common + texts[5][0], "de"), (common + "after", "en")]
    texts += [("Start, " + ITEM.upper().replace(" ", " - ") + "! end", "en"), ("short   ITEM.", "en"), ("ab " * 900, "en")]
    rows = [(i * 3, text, lang, rng.choice(("a", "b", "é", None)), i, False, "x") for i, (text, lang) in enumerate(texts)]
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [(1, ITEM), (12, "Short item"), (2, ITEM + " nu"), (None, ITEM), (3, None), (4, " . "), (5, "absent words here")]
    return spark.createDataFrame(items, "item_id long, text string")


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def test_text_counts(documents, rows):
    found = by_id(quality.judge_quality(documents))
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        words = WORDS.findall(text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        full = [x for x in (text or "").split("\n") if WORDS.search(x)]
        expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)), len(repeated)
        r = found[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r["base_failed"] and r["kept"])


def test_outliers_are_rejected_and_clean_text_stays(spark):
    rng = random.Random(1)
    clean = [(i, " ".join("".join(rng.choices("etaoins", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 600))), "en", "a") for i in range(300)]
    junk = [(1000 + i, clean[i][1].replace(" ", "### "), "en", "a") for i in range(60)]  # a fifth of the source
    found = by_id(quality.judge_quality(spark.createDataFrame(clean + junk, "doc_id long, text string, lang string, source string")))
    assert all(r["kept"] == (doc_id < 1000) for doc_id, r in found.items())


def test_verdicts_stay_while_a_source_grows(spark):
    """No number of documents changes how a source is judged: its own estimate gains weight step by step."""
    rng = random.Random(2)
    prose = lambda mark="": " ".join("".join(rng.choices("etaoins", k=rng.randint(2, 9))) + mark for _ in range(rng.randint(60, 600)))
    wide = [(i, prose(), "en", "wide") for i in range(150)]
    grown = [(1000 + i, prose("###" if i % 10 == 0 else ""), "en", "small") for i in range(110)]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    distances = []
    for size in (90, 110):
        found = by_id(quality.judge_quality(frame(wide + grown[:size])))
        assert all(found[1000 + i]["kept"] == (i % 10 != 0) for i in range(size)) and all(found[i]["kept"] for i in range(150))
        distances.append({d: r["distance"] for d, r in found.items() if d >= 1000 and r["kept"]})
    assert all(distances[1][d] == pytest.approx(x, abs=0.5, rel=0.2) for d, x in distances[0].items())


def test_near_duplicates(documents, rows):
    prints = {}
    for doc_id, text, *_ in rows:
        words = WORDS.findall(lower(text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
        prints[doc_id] = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    group = {d: d for d in prints}
    for _ in prints:
        group = {d: min(group[o] for o in prints if (prints[o] ^ p).bit_count() <= 4) for d, p in prints.items()}
    found = by_id(simhash.near_duplicates(documents))
    assert {d: (r["bits"] % 2**64, r["component_id"]) for d, r in found.items()} == {d: (prints[d], group[d]) for d in prints}


def test_close_fingerprints_in_a_crowd(spark):
    """A chain and a dense crowd: few links, but all connected that should be."""
    rng = np.random.default_rng(2)
    centre = int(rng.integers(0, 2**62))
    crowd = {centre ^ sum(1 << int(b) for b in rng.choice(62, 2, replace=False)) for _ in range(900)}
    chain = [int(rng.integers(0, 2**62))]
    while len(chain) < 12:
        chain.append(chain[-1] ^ sum(1 << (4 * len(chain) + b) for b in range(4)))
    lone = {int(x) for x in rng.integers(0, 2**62, 500)}
    prints = spark.createDataFrame([(p,) for p in crowd | set(chain) | lone], "bits long")
    roots = {r["node"]: r["root"] for r in simhash.connected_components(simhash.close_links(prints, 4)).collect()}
    assert {roots[p] for p in crowd} == {min(crowd)} and {roots[p] for p in chain} == {min(chain)}
    assert simhash.close_links(prints, 4).count() < 20 * len(crowd)


@pytest.mark.parametrize("block_bytes", [leaks.BLOCK_TEXT, 60])
def test_leaks(documents, rows, benchmark, monkeypatch, block_bytes):
    monkeypatch.setattr(leaks, "BLOCK_TEXT", block_bytes)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    windows: dict = {}
    for item in benchmark.collect():
        words = split(item["text"])
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).update({str(item["item_id"])} - {"None"})
    found, hits = by_id(leaks.find_leaks(documents, benchmark)), 0
    for doc_id, text, *_ in rows:
        words, hit, items = split(text), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    items |= names
        r = found[doc_id]
        assert r["n_words"] == len(words) and set(r["items"]) == items
        assert {i for s in r["spans"] for i in range(s["first"], s["last"] + 1)} == hit
        hits += bool(hit)
    assert hits == 2


def test_mixture(spark, documents, rows):
    found = mixing.schedule_mixture(documents).collect()
    sizes = Counter()
    for doc_id, text, _, source, *_ in rows:
        sizes[source] += len(WORDS.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    low, high = 0.0, 2.0 * sum(sizes.values())
    for _ in range(200):  # the level at which all targets add up to the budget
        level = (low + high) / 2
        low, high = (level, high) if sum(min(2 * sizes[s], level * weight[s]) for s in order) < 1.5 * sum(sizes.values()) else (low, level)
    taken = Counter()
    for r in found:
        taken[r["source"]] += r["taken"]
        assert r["target"] == pytest.approx(min(2 * sizes[r["source"]], level * weight[r["source"]]), rel=1e-6) and r["taken"] <= 2 * r["size"]
    assert all(abs(taken[r["source"]] - r["target"]) <= 1 for r in found)
    assert found == mixing.schedule_mixture(documents.repartition(2)).collect()
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    for other in ("5", "40"):
        spark.conf.set("spark.sql.shuffle.partitions", other)
        assert found == mixing.schedule_mixture(documents).collect()
    spark.conf.set("spark.sql.shuffle.partitions", setting)
    whole = mixing.take_mixture(documents)
    assert whole.columns == documents.columns
    copies = Counter(r["doc_id"] for r in whole.collect())
    assert all(abs(copies[r["doc_id"]] * r["size"] - r["taken"]) <= r["size"] / 2 for r in found if r["size"])


def test_token_store_round_trip(documents, rows):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found, start = by_id(tokens.store_tokens(documents)), 0
    for doc_id, text, *_ in sorted(rows):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_languages(documents, rows):
    filters = language.learn_languages(documents.where("doc_id % 2 = 0"), least_share=0.1)
    found = by_id(language.identify_languages(documents, filters).select("doc_id", "lang_pred", "score"))
    for doc_id, text, lang, *_ in rows:
        if not re.search(r"[^\W\d_]", text or ""):
            assert found[doc_id]["lang_pred"] == "und"
        elif len(text) > 150 and "common" not in text and doc_id < 180:
            assert found[doc_id]["lang_pred"] == lang
        assert 0 <= found[doc_id]["score"] <= 1


def test_repeats(documents, rows):
    length = 60
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    keyed = documents.select("doc_id", F.col("doc_id").alias("row"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = {r["row"]: r for r in repeats.cut_repeats(keyed.select("row", "text"), length, anchor=20).collect()}
    for doc_id, text in texts.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (bytes(found[doc_id]["kept"]) if doc_id in found else text) == kept
    assert any(r["n_removed"] for r in found.values())


@pytest.mark.parametrize("common_events", [likelihood.COMMON_EVENTS, 3000])
def test_likelihood(documents, rows, monkeypatch, common_events):
    monkeypatch.setattr(likelihood, "COMMON_EVENTS", common_events)
    learn = {r[0]: r[0] % 7 != 0 for r in rows}
    found = by_id(likelihood.score_documents(documents.withColumn("learn", F.col("doc_id") % 7 != 0)))
    words = {r[0]: [*WORDS.findall(lower(r[1] or "")), "\n"] for r in rows}
    counts = Counter(w for d, ws in words.items() if learn[d] for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for doc_id, ws in words.items():
        r = found[doc_id]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(w in counts for w in ws), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws))
        assert r["score"] < 0
    long = [d for d, ws in words.items() if len(ws) > 70 and not learn[d]]
    bits = [-found[d]["score"] / math.log10(2) / len(dict((r[0], r[1]) for r in rows)[d].encode()) for d in long]
    assert bits and max(bits) < 4  # against 8 without a model


@pytest.mark.parametrize("common_events", [0, 40])
def test_joined_prices_give_the_same_scores(spark, monkeypatch, common_events):
    """Also for texts without an id of their own."""
    rows = [(None, "one text without an id", True), (None, "another", True), (4, "two texts share this id", True), (4, "short", True), (4, "short", True)]
    table = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    scores = lambda: sorted((r["doc_id"] or 0, r["n_tokens"], r["score"]) for r in likelihood.score_documents(table).collect())
    whole = scores()
    monkeypatch.setattr(likelihood, "COMMON_EVENTS", common_events)
    assert [x for row in scores() for x in row] == pytest.approx([x for row in whole for x in row])


def test_context_tree_prices_are_probabilities(spark):
    """All bytes that can follow one context share a probability of at most one."""
    codes = [(b << 0 | sum(ord(c) << 8 * (i + 1) for i, c in enumerate("abcde")), 5 if b < 3 else 0, 5) for b in range(256)]
    prices = likelihood.price_events(spark.createDataFrame(codes, "key long, learned long, seen long")).collect()
    assert sum(10 ** r["price"] for r in prices) == pytest.approx(1.0)


def test_recurring_lines(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=7))
    rows = [(i, f"{word()} {word()} {word()}\nPage {i} of this site was printed by {word()} today\n\n{word()} {word()}", "x") for i in range(40)]
    rows += [(100, None, "x"), (101, "", "x"), (102, "Page 7 of something else entirely, which nobody repeats", "x"), rows[0]]
    found = lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string, row string"), least_documents=10).collect()
    assert len(found) == len(rows)
    for r in found:
        original = next(t for d, t, _ in rows if d == r["doc_id"])
        assert r["text"] == (original if r["doc_id"] >= 100 else "\n".join(x for x in original.split("\n") if "printed" not in x))
        assert r["n_dropped"] == (r["doc_id"] < 100)


@pytest.mark.parametrize("size", [300, 3000, 12_000])
def test_one_template_in_a_corpus_of_any_size(spark, size):
    """Variable fields stay variable when each of their values is frequent; a rare template beside a frequent one is found too."""
    rng = random.Random(3)
    pick = lambda kind: f"{kind}{chr(97 + rng.randrange(10))}{chr(97 + rng.randrange(10))}"
    rows = [(i, f"This report was written by {pick('name')} for the {pick('desk')} desk today") for i in range(size)]
    rows += [(size + i, f"This report was printed at {pick('name')} in some {pick('desk')} room yesterday") for i in range(25)]
    found = lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("n_dropped = 1").count() == len(rows)


def test_rows_of_figures_stay(spark):
    """Different figures are content, however many lines have as many of them; a line repeated word for word is not."""
    rows = [(i, f"{i * 7 + 1000} {i * 13 + 2000} {i * 3}.5 {i + 40}%\nmean {i * 11} {i * 17} {i}\n1 of 12, 2024") for i in range(200)]
    found = by_id(lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(found[i]["text"] == text.rsplit("\n", 1)[0] for i, text in rows)


def test_licences(spark):
    texts = [
        ("Copyright (c) 2001 Nobody\n\n" + licences._MIT.upper().replace(",", " ;"), "MIT", []),
        ("Some prose.\n* Released under the MIT Licence *\nAll rights reserved.", None, ["MIT"]),
        ("A text about the MIT License.", None, []), ("", None, []), (None, None, []),
    ]
    table = spark.createDataFrame([(i, t[0]) for i, t in enumerate(texts)], "doc_id long, text string")
    found = by_id(licences.find_licences(table, spark.createDataFrame(licences.KNOWN, "licence string, text string")))
    assert [(found[i]["licence"], found[i]["notices"]) for i in range(len(texts))] == [(t[1], t[2]) for t in texts]


def test_full_licence_texts(spark):
    """Whole texts as projects pass them on, with their own names and line breaks."""
    stored = lambda name: files("flowprofiler.llm").joinpath("licence_texts", f"{name}.txt").read_text()
    names = "Apache-2.0 BSD-2-Clause BSD-3-Clause CC0-1.0 GPL-2.0-only GPL-3.0-only LGPL-2.1-only LGPL-3.0-only MPL-2.0".split()
    texts = [(name, stored(name)) for name in names] + [(name, "\n\n".join(" ".join(p.split()) for p in stored(name).split("\n\n"))) for name in names]
    texts += [("Apache-2.0", stored("Apache-2.0").split("END OF TERMS")[0]), ("BSD-3-Clause", "Copyright 2020 Example\n" + stored("BSD-3-Clause").replace("the University", "Example Ltd."))]
    texts += [(None, stored("MPL-2.0") + "\nAnd more.")]
    table = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    found = by_id(licences.find_licences(table, spark.createDataFrame(licences.KNOWN, "licence string, text string")))
    assert [found[i]["licence"] for i in range(len(texts))] == [name for name, _ in texts]


def test_filters_judge_rows_not_ids(spark, benchmark):
    """Null, repeated and shared ``doc_id``s: every row is judged by its own text."""
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choices("etaoinshr", k=rng.randint(2, 9))) for _ in range(90))
    frame = lambda rows: spark.createDataFrame([(*r, "en", "a") for r in rows], "doc_id long, text string, lang string, source string")
    texts = lambda frame: sorted((r["doc_id"] or 0, r["text"]) for r in frame.collect())
    one, two, three, leaked = prose(), prose(), prose(), prose() + " " + ITEM
    copies = [(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (3, three), (3, two)]
    assert texts(simhash.drop_near_duplicates(frame(copies))) == sorted([(1, one), (3, three), (3, two)])
    assert texts(simhash.drop_near_duplicates(frame([(None, one), (None, one)]))) == [(0, one)]
    assert texts(leaks.drop_leaked(frame([(None, leaked), (5, leaked), (5, one), (None, two)]), benchmark)) == sorted([(5, one), (0, two)])
    assert texts(quality.drop_low_quality(frame([(None, "too short"), (5, "too short"), (5, one), (None, two)]))) == sorted([(5, one), (0, two)])


def test_columns_named_like_internal_ones(spark, benchmark, tmp_path):
    """Extra columns may have any name, those that the operators use inside included."""
    names = "_row _letters _document _key _source _turn _slice _at _times _copy _gone _groups _words document letters row hash line leaf template key learned n words group start bits node root runs frames spans items size target".split()
    rng = random.Random(6)
    prose = lambda: " ".join("".join(rng.choices("etaoinshr", k=rng.randint(2, 9))) for _ in range(60))
    rows = [(i, prose(), "en", "a", *(f"{c}{i}" for c in names)) for i in range(12)]
    table = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    extra = lambda found: [c for c in names if c in found.columns and {r[c] for r in found.select(f"`{c}`").collect()} != {r[4 + names.index(c)] for r in rows}]
    for cut in (quality.drop_low_quality(table), simhash.drop_near_duplicates(table), leaks.drop_leaked(table, benchmark), lines.drop_recurring_lines(table)):
        assert cut.count() == len(rows) and set(table.columns) <= set(cut.columns) and not extra(cut)
    named = language.identify_languages(table, language.learn_languages(table))
    assert named.count() == len(rows) and not extra(named)
    assert mixing.take_mixture(table).columns == table.columns
    known = spark.createDataFrame(licences.KNOWN[:3], "licence string, text string")
    infill.write_frames(table, f"{tmp_path}/frames")
    for found in (
        quality.judge_quality(table), simhash.near_duplicates(table), leaks.find_leaks(table, benchmark), mixing.schedule_mixture(table), tokens.store_tokens(table),
        likelihood.score_documents(table.withColumn("learn", F.lit(True))), licences.find_licences(table, known), periodic.collapse_runs(table),
        infill.rearrange(spark.read.parquet(f"{tmp_path}/frames")), repeats.cut_repeats(table.select(F.col("doc_id").alias("row"), F.col("text").cast("binary").alias("text"))),
    ):
        assert found.count() in (0, len(rows))


def test_empty_tables(spark, documents, benchmark):
    none = documents.limit(0)
    known = spark.createDataFrame(licences.KNOWN, "licence string, text string")
    binary = none.select("row", F.col("text").cast("binary").alias("text"))
    for result in (
        quality.judge_quality(none), simhash.near_duplicates(none), leaks.find_leaks(none, benchmark), mixing.schedule_mixture(none), mixing.take_mixture(none),
        tokens.store_tokens(none), language.identify_languages(none, language.learn_languages(none)), repeats.cut_repeats(binary),
        likelihood.score_documents(none.withColumn("learn", F.lit(True))), lines.drop_recurring_lines(none), licences.find_licences(none, known),
    ):
        assert result.count() == 0
    assert leaks.find_leaks(documents, benchmark.limit(0)).where("size(spans) > 0").count() == 0


def test_pipeline_stages(spark, documents, benchmark, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path)).cache()
        assert after.columns == documents.columns and 0 < after.count(), name
        docs = after
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()
