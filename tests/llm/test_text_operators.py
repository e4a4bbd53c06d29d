"""Operators on single texts, against plain versions of the same rules.  All texts are made up."""

import os
import random
import re
from collections import Counter
from math import comb, log

import numpy as np
import pytest

from starforge.llm import mixing, packing, quality_cnn, quality_rules, token_counts, toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "a", "one two three four", "x  y\t\tz\n\n\n", "# $ %\n#\n# $ %",
       "a b c d e f a b c d e f g", "é ß 日本 " * 40, "<|endoftext|> <s> end", "word " * 3_000]


def frame(spark, texts):
    """Rows with a further column whose name an operator also uses inside."""
    return spark.createDataFrame([(i, t, "en", 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, n_words int")


def test_counts_match_a_plain_version(spark):
    found = {r.doc_id: r for r in quality_rules.with_measures(frame(spark, ODD)).collect()}
    for i, text in enumerate(ODD):
        words, seen, repeated = WORDS.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            if WORDS.search(line):
                repeated += line in seen
                seen.add(line)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        expected = (len(words), sum(map(len, words)),
                    sum(c in "#*$%&|<>" for c in text or ""), repeated, len(covered))
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines,
                r.n_repeat_words) == expected, text


def test_binomial_bound_is_exact(spark):

    from pyspark.sql import functions as F
    rows = spark.createDataFrame([(0, 20), (3, 50), (7, 400)], "k long, n long")
    for r in rows.withColumn("p", quality_rules.binomial_log_cdf(F.col("k"), F.col("n"),
                                                                 0.05)).collect():
        exact = sum(comb(r.n, i) * 0.05 ** i * 0.95 ** (r.n - i) for i in range(r.k + 1))
        assert r.p == pytest.approx(log(exact))


def test_cutoffs_need_enough_good_documents(spark):
    docs = spark.createDataFrame([("few", 100, 500, 0, 0, 0)] * 50 + [("many", 100, 500, 0, 0, 0)]
                                 * 3_000, "lang string, n_words long, word_chars long, "
                                 "n_symbols long, n_dup_lines long, n_repeat_words long")
    cuts = {r.lang: r for r in quality_rules.certified_cutoffs(docs, "lang").collect()}
    assert cuts["few"].symbols_per_word is None
    assert cuts["many"].symbols_per_word == quality_rules.CUTOFFS["symbols_per_word"][0]


def test_cutoffs_are_the_strictest_that_an_exact_test_allows(spark):
    # Made-up measures: every 400th good document has many symbols, every 90th repeats lines.
    sizes = {"a": 1_100, "b": 3_000, "c": 900}
    docs = spark.createDataFrame(
        [(lang, 100, 500, 30 if i % 400 == 0 else 0, 15 if i % 90 == 0 else 0, 0)
         for lang, n in sizes.items() for i in range(n)],
        "lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    found = {r.lang: r for r in quality_rules.certified_cutoffs(docs, "lang").collect()}
    share, error = quality_rules.FALSE_REJECTION, quality_rules.ERROR / (3 * len(quality_rules.CUTOFFS))
    for lang, n in sizes.items():
        for rule, value, every in (("symbols_per_word", 0.3, 400), ("repeated_line_share", 0.15, 90),
                                   ("repeated_word_share", 0.0, 1)):
            expected = None
            for cut in sorted(quality_rules.CUTOFFS[rule], reverse=True):
                k = sum(i % every == 0 for i in range(n)) if value > cut else 0
                if sum(comb(n, j) * share ** j * (1 - share) ** (n - j) for j in range(k + 1)) > error:
                    break
                expected = cut
            assert found[lang][rule] == expected, (lang, rule)
    assert found["a"].repeated_word_share is not None and found["c"].repeated_word_share is None


def test_spliced_chunks_count_like_whole_texts():
    model = token_counts.load_model(os.path.join(os.environ["TOKENIZER_DIR"],
                                                 token_counts.MODEL_FILE))
    rng = random.Random(3)
    texts = [t or "" for t in ODD] + ["".join(rng.choices("abc é▁\n ", k=900)) for _ in range(60)]
    for text in texts:
        for chunk, overlap in ((40, 2), (333, 20)):
            assert token_counts.count_tokens(model, text, chunk, overlap) == len(model.encode(text))


def test_packed_pieces_hold_every_token_once(spark):
    folder = os.environ["TOKENIZER_DIR"]
    encoder = packing.load_encoder(folder)
    rows = packing.pack(frame(spark, ODD), folder, longest=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(ODD):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(r.length == 1 << r.bucket <= 64 and len(r.ids) == 4 * r.length for r in own)


def sentences(rng, count, extra=()):
    own = random.Random(0)  # one vocabulary for all texts
    base = ["".join(own.choices("aeiourstln", k=own.randint(2, 8))) for _ in range(400)]
    return [" ".join(rng.choices(base, k=40) + rng.sample(list(extra), min(1, len(extra))))
            for _ in range(count)]


def test_toxic_words_are_found_where_they_stand(spark):
    rng = random.Random(1)
    toxic, clean = sentences(rng, 200, ["zzgrub", "zzgrubs", "qqvile"]), sentences(rng, 600)
    model = toxicity.fit_toxicity(toxic[:150], clean[:450])
    scored = toxicity.score_toxicity(frame(spark, toxic[150:] + clean[450:] + [None, ""]), model)
    rows = sorted(scored.collect(), key=lambda r: r.doc_id)
    assert all(r.toxicity.score >= 0.7 for r in rows[:50])
    assert all(r.toxicity.score < 0.1 and not r.toxicity.spans for r in rows[50:])
    assert {r.text[s.start:s.end] for r in rows[:50] for s in r.toxicity.spans} <= {
        "zzgrub", "zzgrubs", "qqvile"}


def test_words_that_only_toxic_texts_repeat_are_found():
    # Made-up texts: clean ones hold the word too, but once.
    rng = random.Random(8)
    toxic = [f"qqvile {t} qqvile qqvile" for t in sentences(rng, 150)]
    clean = [t + " qqvile" * (i % 3 == 0) for i, t in enumerate(sentences(rng, 450))]
    model = toxicity.fit_toxicity(toxic[:100], clean[:300])
    assert all(score >= 0.7 for score, _ in toxicity.tag_texts(toxic[100:], model))
    assert all(score < 0.5 for score, _ in toxicity.tag_texts(clean[300:], model))


def test_only_similar_texts_are_copies():
    rng = random.Random(9)
    texts = sentences(rng, 60)
    shared = [f"{t} the same few words close every one of these notes" for t in texts]
    assert toxicity.without_copies(shared) == shared
    assert toxicity.without_copies(shared + [f"{t} again" for t in shared]) == shared


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(2)
    odds, move = rng.normal(0, 2, 7), np.array([[0.4, 0.1], [0.2, 0.3]])
    first = np.array([True, False, False, True, False, False, False])
    got, _ = toxicity.chain_marginals(odds, first, move)
    for start, end in ((0, 3), (3, 7)):
        total, toxic = 0.0, np.zeros(end - start)
        for state in np.ndindex(*[2] * (end - start)):
            weight = np.prod([np.exp(odds[start + i] * s) for i, s in enumerate(state)])
            weight *= np.prod([move[a, b] for a, b in zip(state, state[1:])])
            total += weight
            toxic += weight * np.array(state)
        assert got[start:end] == pytest.approx(toxic / total)


def test_quality_of_noisy_and_clean_texts(spark):
    rng = random.Random(4)
    good = sentences(rng, 260)
    bad = [re.sub(" ", "### ", t) for t in sentences(rng, 260)]
    model = quality_cnn.fit_quality(good[:200], bad[:200])
    assert np.mean([p > 0.7 for p in quality_cnn.quality_of(good[200:], model)]) > 0.95
    assert np.mean([p < 0.3 for p in quality_cnn.quality_of(bad[200:], model)]) > 0.95
    rows = quality_cnn.score_quality(frame(spark, ODD), model).collect()
    assert all(0 <= r.quality_score <= 1 for r in rows)


def test_rates_meet_the_targets(spark):
    rows = [(10, [1.0, 0.0])] * 60 + [(10, [0.0, 1.0])] * 30 + [(10, [0.5, 0.5])] * 10
    members = spark.createDataFrame(rows, "n_tokens long, posterior array<double>")
    from pyspark.sql import functions as F
    rates = mixing.fit_rates(members, [0.3, 0.7])
    got = members.withColumn("r", rates.column(F.col("posterior"))).collect()
    first = sum(r.n_tokens * r.r * r.posterior[0] for r in got) / 1_000
    assert first == pytest.approx(0.3, abs=1e-3) and min(r.r for r in got) >= 0
    empty = members.limit(0)
    assert mixing.fit_rates(empty, [0.5, 0.5]).steps == []


def test_documents_are_drawn_as_often_as_their_rate_says(spark):
    model = mixing.DomainModel(["en"], [0.0], [[0.0] * mixing.VOCABULARY])
    docs = frame(spark, ["some words"] * 2_000)
    for rate in (0.4, 1.0, 2.3):
        drawn = mixing.drawn(docs, model, mixing.Rates([1.0], [[1.0 - rate]]))
        copies = Counter(r.doc_id for r in drawn.collect())
        assert drawn.columns == docs.columns
        assert sum(copies.values()) == pytest.approx(rate * 2_000, rel=0.08)
        assert set(copies.values()) <= {int(rate), int(rate) + 1}
        assert rate < 1 or len(copies) == 2_000


def test_every_labelled_domain_is_known(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_LABELLED", 20)
    docs = spark.createDataFrame([(i, f"d{i % 60:02}", f"word{i % 60} here") for i in range(180)],
                                 "doc_id long, lang string, text string")
    model = mixing.fit_domains(docs, docs.select("doc_id"))
    assert model.domains == [f"d{i:02}" for i in range(60)]
