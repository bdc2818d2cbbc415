"""Corpus operators against brute force on small made-up rows, odd ones included."""

import json
import os
import random
import re
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchback.llm import (
    decontamination, imatch, language_id, line_dedup, minhash, mixture, revisits, substring_dedup,
    token_counts, toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Invented word salad with copies, shared passages, repeated words, nulls and a long text."""
    pick = random.Random(3)
    words = ["".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 6))) for _ in range(400)]
    say = lambda n: " ".join(pick.choice(words) for _ in range(n))
    shared = say(60)
    out = [say(pick.randint(1, 150)) + "\n" + say(12) for _ in range(60)]
    out += [out[i] for i in range(0, 20, 2)] + [f"{say(9)} {shared}\t{say(5)}" for _ in range(12)]
    out += [out[5].replace(" ", " changed ", 1), out[7].upper(), "a " * 90, "one two", "One TWO", "", None,
            None, " \n ", say(20000), shared]
    return list(enumerate(out))


def frame(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, doc string, component long")


def test_repeated_windows_match_brute_force(spark, texts, monkeypatch):
    seen, expected = set(), {}
    for i, text in texts:
        words, gone = WORD.findall(text or ""), set()
        for a in range(len(words) - 19):
            window = tuple(words[a:a + 20])
            if window in seen:
                gone.update(range(a, a + 20))
            seen.add(window)
        expected[i] = (" ".join(w for j, w in enumerate(words) if j not in gone), len(words), len(gone))
    for runs_per_task in (2000, 3):  # the second deals common minimisers over several tasks
        monkeypatch.setattr(substring_dedup, "RUNS_PER_TASK", runs_per_task)
        found = substring_dedup.remove_repeated_windows(frame(spark, texts)).collect()
        assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found} == expected


def test_near_duplicates_match_brute_force(spark, texts, monkeypatch):
    sets = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()  # bytes: A-Z only
        sets[i] = {tuple(words[a:a + 3]) for a in range(len(words) - 2)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * len(sets[i] | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    for block in (2000, 2):
        monkeypatch.setattr(minhash, "BLOCK", block)
        found = minhash.duplicate_groups(frame(spark, texts), shingle=3, percent=85).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
            i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_repeated_lines_keep_the_earliest(spark):
    line = "this line has more than ten words so that one may change"
    rows = [(1, f"{line}\nshort one"), (2, f"own words here are kept whole\n{line}\nshort one"),
            (3, line.replace("ten", "eleven")), (4, line.replace("ten", "9").replace("one", "two")), (5, None), (6, "")]
    found = line_dedup.remove_repeated_lines(frame(spark, rows)).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in found} == {
        1: (rows[0][1], 0), 2: ("own words here are kept whole", 2), 3: ("", 1), 4: (rows[3][1], 0),
        5: (None, 0), 6: ("", 0)}


def test_repeated_lines_match_brute_force(spark):
    """Invented lines with words changed, added, dropped and moved, in one place or in two far apart."""
    pick = random.Random(11)
    lines = []
    for _ in range(40):
        words = [f"word{pick.randrange(5000)}" for _ in range(pick.randint(10, 17))]
        lines.append(words)
        for _ in range(5):
            other = list(words)
            moved = other.pop(pick.randrange(len(other)))
            added = pick.choice([[], [moved], ["new"], [moved, "new"]])
            for word in added:
                other.insert(pick.randrange(len(other) + 1), word)
            lines.append(other)
    pick.shuffle(lines)

    def shorter(words):
        return {tuple(words)} | {tuple(words[:i] + words[i + 1:]) for i in range(len(words))}

    forms = [shorter(words) for words in lines]
    expected = {i for i in range(len(lines)) if any(forms[i] & forms[j] for j in range(i))}
    found = line_dedup.remove_repeated_lines(frame(spark, [(i, " ".join(w)) for i, w in enumerate(lines)])).collect()
    assert {r.doc_id for r in found if r.n_removed} == expected


def test_short_lines_and_scripts_without_blanks(spark):
    chinese = "我们每天早上都会沿着河边散步然后回家吃饭"
    rows = [(1, f"yes\n\n{chinese}\nEnvironmental organisations welcomed yesterday's announcement\nsee 甲乙丙"),
            (2, f"Yes\n\n{chinese}"), (3, chinese.replace("早", "晚")), (4, "他昨天买了一本很有意思的历史书送给朋友"),
            (5, "Environmental organisations welcomed today's announcement"), (6, "see 甲乙丁")]
    found = line_dedup.remove_repeated_lines(frame(spark, rows)).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in found} == {
        1: (rows[0][1], 0), 2: ("", 2), 3: ("", 1), 4: (rows[3][1], 0), 5: ("", 1),
        6: (rows[5][1], 0)}


def test_token_counts_equal_the_tokenizer_library(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [*texts, (900, "aaaa<|endoftext|> 12²\x1c\xa0 it's"), (901, "é" * 3000)]
    tokenizer = Tokenizer.from_file(path)
    found = token_counts.count_tokens(frame(spark, rows), path).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == {
        i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows}
    definition = json.load(open(path)) | {"normalizer": {"type": "Lowercase"}}
    with pytest.raises(ValueError):
        token_counts.BytePairCounter(json.dumps(definition))


def test_languages_and_texts_without_letters(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate(
        [("the cat and the dog are with that man", "en"), ("der hund und die katze sind nicht hier", "de")] * 5)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(labelled)
    asked = [(1, "that dog and the man"), (2, "die katze und der hund"), (3, "12 !?"), (4, None), (5, "")]
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(frame(spark, asked), profiles).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    nothing = language_id.learn_profiles(labelled.limit(0))
    assert nothing.identify("the cat") == ("und", 0.0)


def test_toxicity_sees_through_disguise_and_spares_exceptions():
    lexicon = toxicity.Lexicon({" idiot ": 5.0, " clown ": 5.0}, curve=(-4.0, 2.0, 1.0))
    plain = lexicon.score("you idiot")
    # Made-up insults: a digit for a letter, a Cyrillic letter, capitals.
    assert plain > 0.5 and lexicon.score("you 1d10t") == lexicon.score("you IDІOT!") == plain
    assert lexicon.score("a clown fish") == lexicon.score("") == lexicon.score(None) < 0.1


def test_toxic_terms_are_learned_where_toxic_texts_are_rare(spark):
    # A made-up insult in all of 10 toxic texts and in 12 of 400 clean ones.
    said = [(f"zorp {i}", 1) for i in range(10)] + [(f"zorp {i}" if i < 22 else f"fine {i}", 0) for i in range(10, 410)]
    documents = frame(spark, [(i, t) for i, (t, _) in enumerate(said)])
    labels = spark.createDataFrame([(i, x) for i, (_, x) in enumerate(said)], "doc_id long, toxic int")
    assert any("zorp".startswith(t.strip()) for t in toxicity.learn_lexicon(documents, labels).weights)


def test_equal_texts_have_equal_fingerprints(spark, texts):
    documents = frame(spark, texts)
    band = imatch.frequency_band(documents, least=0.01, most=0.5)
    prints = {r.doc_id: r.fingerprint for r in imatch.fingerprint_documents(documents, band).collect()}
    assert prints[0] == prints[60] and len({prints[i] for i in range(60)}) == 60


def test_raking_meets_all_margins():
    cells = np.random.default_rng(1).random((4, 3, 2))
    wanted = [np.full(4, 1 / 4), np.array([0.5, 0.3, 0.2]), np.array([0.6, 0.4])]
    weighted = cells * mixture.rake(cells, wanted)
    for axis, target in enumerate(wanted):
        assert np.allclose(weighted.sum(tuple(i for i in range(3) if i != axis)), target, atol=1e-6)


def test_every_source_has_its_own_target(spark):
    sources = [i for i in range(1100) for _ in range(1 + i % 3)]
    documents = spark.createDataFrame([(i, "same words here", f"s{s}", "en") for i, s in enumerate(sources)],
                                      "doc_id long, text string, source string, lang string")
    wanted = {"source": {f"s{i}": 2.0 if i < 10 else 1.0 for i in range(1100)}}
    found = mixture.mix_sources(documents, wanted, share=0.2).collect()
    assert len({r.source for r in found if int(r.source[1:]) % 3 == 0}) > 50
    for r in found:
        i = int(r.source[1:])
        assert abs(r._probability * (1 + i % 3) - (2 if i < 10 else 1) * 0.2 * len(sources) / 1110) < 1e-4


def test_a_mixture_can_be_mixed_again(spark):
    documents = spark.range(60).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("some words "), "id").alias("text"), F.lit("a").alias("source"),
        F.lit("en").alias("lang"), F.lit("own").alias("_s"))
    once = mixture.mix_sources(documents, share=1.0)
    again = mixture.mix_sources(once, share=1.0)
    assert again.columns == once.columns == [*documents.columns, "_topic", "_tokens", "_probability"]
    assert {(r.doc_id, r._s) for r in again.collect()} == {(i, "own") for i in range(60)}


def test_rare_topics_get_a_centre(spark):
    said = ["ball goal team match"] * 300 + ["flour sugar butter oven"] * 300 + ["comet orbit moon star", "", None]
    documents = frame(spark, list(enumerate(said)))
    found = mixture.with_topics(documents, mixture.learn_topics(documents, topics=3)).filter("doc_id < 601").collect()
    assert len({r.text for r in found}) == len({r._topic for r in found}) == len({(r.text, r._topic) for r in found}) == 3


def test_benchmark_copies_and_paraphrases_are_found(spark, texts):
    item = "which river crosses the old town before it meets the northern sea answer the silver brook"
    asked = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id int, text string")
    rows = [*texts, (500, f"{texts[3][1]} {item} {texts[4][1]}"), (501, item.replace("old", "quiet").replace("meets", "joins"))]
    found = decontamination.find_contamination(frame(spark, rows), asked).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(500, 7), (501, 7)}
    assert decontamination.find_contamination(frame(spark, rows), asked.filter("item_id > 7")).count() == 0


def test_items_that_much_of_the_corpus_repeats_are_found(spark, texts):
    item = "which river crosses the old town before it meets the northern sea answer the silver brook"
    asked = spark.createDataFrame([(7, item)], "item_id int, text string")
    rows = [*texts, *[(1000 + i, f"{texts[i % 50][1]} {item}") for i in range(300)]]
    found = decontamination.find_contamination(frame(spark, rows), asked).collect()
    assert {r.doc_id for r in found} == set(range(1000, 1300))


def test_long_benchmark_items_are_found(spark, texts):
    pick = random.Random(8)
    items = [" ".join(f"{pick.choice('klmnop')}{pick.randrange(3000)}" for _ in range(n)) for n in (40, 150, 400, 1000)]
    asked = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    rows = [*texts, *[(500 + i, f"{texts[i][1]} {item} {texts[i + 9][1]}") for i, item in enumerate(items)]]
    found = decontamination.find_contamination(frame(spark, rows), asked).collect()
    assert {(r.doc_id, r.item_id, r.common, r.answer) for r in found} == {(500 + i, i, 1.0, True) for i in range(4)}


def test_revisits_take_the_latest_earlier_response(spark):
    start = datetime(2024, 1, 1, 10)
    records = [(i, kind, url, start + timedelta(minutes=at) if at is not None else None, headers, body) for i, kind, url, at, headers, body in [
        ("a", "response", "http://Site.example:80/x/", 0, {"ETag": "1", "Content-Length": "3", "Age": "5"}, "old"),
        ("b", "response", "http://site.example/x", 90, {"ETag": "2"}, "new"),
        ("r1", "revisit", "http://site.example/x#part", 30, {"etag": "W/1", "Content-Length": "0", "age": "9"}, None),
        ("r2", "revisit", "http://site.example/x", 300, {"etag": "1"}, None),
        ("r3", "revisit", "http://site.example/x", 0, None, None),
        ("r4", "revisit", None, None, {}, None),
        ("r5", "revisit", "http://site.example/x", 91, {}, None)]]
    frame = spark.createDataFrame(records, "record_id string, warc_type string, target_uri string, date timestamp, "
                                           "headers map<string,string>, payload string")
    found = {r.record_id: r for r in revisits.resolve_revisits(frame).collect()}
    assert {k: (r.status, r.refers_to, r.payload) for k, r in found.items()} == {
        "r1": ("resolved", "a", "old"), "r2": ("changed", "b", None), "r3": ("missing", None, None),
        "r4": ("missing", None, None), "r5": ("unverified", "b", "new")}
    assert found["r1"].headers == {"etag": "W/1", "content-length": "3", "age": "9"}


def test_empty_tables(spark):
    documents = frame(spark, [(1, "x")]).filter(F.lit(False))
    for operator in (substring_dedup.remove_repeated_windows, minhash.duplicate_groups,
                     line_dedup.remove_repeated_lines):
        assert operator(documents).count() == 0
    with_source = documents.withColumns({"source": F.lit("s"), "lang": F.lit("en")})
    assert mixture.mix_sources(with_source).count() == 0
