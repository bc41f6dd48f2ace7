"""Language, quality, secrets, near copies and mixing on small built tables."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from netpulse.llm import language, mixing, near_dedup, quality, secret_scan
from netpulse.llm.automaton import compile_patterns

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, rank string"


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source), with extra columns that operators use as names."""
    full = [(i, t, lang, src, None if t is None else len(t), "x", "y") for i, t, lang, src in rows]
    return spark.createDataFrame(full, DOCS)


ODD = [(1, None, None, None), (2, "", "en", "a"), (None, "some words here", "en", "a"), (3, "漢字 é 12 " * 9000, None, "b"), (3, "漢字 é 12 " * 9000, None, "b"), (4, "\n \t", "de", None), (5, "x" * 300_000, "en", "a")]


def test_language_profiles_tell_held_out_texts_apart(spark):
    rng = random.Random(1)
    parts = {"aa": ["lo", "ra", "mi", "ten"], "bb": ["sch", "ung", "keit", "ver"]}  # made-up syllables

    def text(lang):
        return " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(60))

    profiles = language.learn_profiles(documents(spark, [(i, text(k), k, "s") for i in range(40) for k in parts]))
    found = language.identify_languages(documents(spark, [(i, text(k), k, "s") for i in range(10) for k in parts]), profiles).collect()
    assert [r["lang_pred"] for r in found] == ["aa", "bb"] * 10
    assert all(0 <= r["score"] <= 1 for r in found)


def test_language_of_odd_rows(spark):
    docs = documents(spark, ODD)
    profiles = language.learn_profiles(docs.where("doc_id = 5 or lang is null"))
    found = {r["doc_id"]: r for r in language.identify_languages(docs, profiles).collect()}
    assert found[1]["lang_pred"] == found[2]["lang_pred"] == found[4]["lang_pred"] == "und"
    assert found[5]["lang_pred"] == "en"
    assert language.learn_profiles(docs.limit(0)) == {}
    assert language.identify_languages(docs, {}).where("lang_pred != 'und'").count() == 0


def test_ranking_orders_pairs_and_keeps_all_without_both_labels():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 3))
    good = x[:, 0] + 0.1 * rng.normal(size=400) > -1
    ranking = quality.fit_ranking(x, good)
    score = ranking.score(x)
    assert score[good].mean() > 0.6 > 0.3 > score[~good].mean()
    assert ((score >= quality.KEEP_FROM) == good).mean() > 0.95
    assert (quality.fit_ranking(x, np.ones(400, bool)).score(x) >= quality.KEEP_FROM).all()


def test_ranking_learns_from_every_pair():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3))
    good = x @ [1.0, -0.5, 0.2] + rng.normal(size=300) > 0.5
    ranking = quality.fit_ranking(x, good)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    apart = (z[good][:, None] - z[~good]).reshape(-1, 3)
    slope = apart.T @ (1 / (1 + np.exp(apart @ ranking.weights))) / len(apart) - 1e-3 * ranking.weights
    assert np.abs(slope).max() < 2e-4  # at the optimum over all pairs, as near as the score's levels tell
    assert (ranking.raw(x) < ranking.cutoff).sum() == (~good).sum()


def test_ranking_reads_every_labelled_document(spark):
    # made-up texts; one bad document among many good ones has to count
    docs = documents(spark, [(i, "some plain words of text " * (1 + i % 9) if i != 77 else "#### $$$$ %%%%", "en", "s") for i in range(200)])
    x = np.array([quality.features(r["text"]) for r in docs.collect()])
    ranking = quality.learn_ranking(docs, docs.selectExpr("doc_id", "int(doc_id != 77) AS quality"))
    whole = quality.fit_ranking(x, np.arange(200) != 77)
    assert np.allclose(ranking.mean, x.mean(axis=0)) and np.allclose(ranking.weights, whole.weights, atol=1e-4)


def test_quality_filter_keeps_columns_and_odd_rows(spark):
    docs = documents(spark, ODD)
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert quality.keep_good_documents(docs, labels).exceptAll(docs).count() == 0
    assert quality.keep_good_documents(docs, labels).count() == len(ODD)
    assert quality.keep_good_documents(docs.limit(0), labels).count() == 0


#: The base rules as plain regular expressions, with the part whose length counts.
PLAIN = {
    "assign": (re.compile(r"""(?:%s)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""" % "|".join("".join(f"[{c}{c.upper()}]" for c in w) for w in ("password", "passwd", "secret", "token", "apikey", "api_key")).replace("[__]", "_")), 6),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]+)"), 24),
}


def test_secret_spans_equal_plain_expressions():
    scanner = secret_scan.TextScanner(secret_scan.build_scanner())
    rng = random.Random(4)
    # made-up fragments of credentials, and characters that fold to ASCII letters
    bits = ["password", "PassWd", "token", "api_key", "=", ":", " ", '"', "'", "AKIA", "abc", "0123456789", "deadbeef", "AB12CD34", "é", "ſ", "K", "漢", "\n", "a1b2c3d4e5f6a7b8c9d0"]
    for _ in range(4000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 14)))
        expected = sorted((m.start(), k, kind, m.end()) for k, (kind, (rule, least)) in enumerate(PLAIN.items()) for m in rule.finditer(text) if len(m[1]) >= least)
        assert [s for s in scanner.spans(text) if s[0] in PLAIN] == [(kind, start, end) for start, _, kind, end in expected], text


def test_automaton_is_minimal():
    assert len(compile_patterns([("(ab|cb)", False)], anywhere=False).moves) == 4


def test_redaction_hides_secrets_and_leaves_the_rest(spark):
    # a made-up password
    docs = documents(spark, [*ODD, (9, "é password=hunter22x end", "en", "a")])
    found = {r["doc_id"]: r for r in secret_scan.redact_secrets(docs).collect()}
    assert found[9]["text"] == "é [ASSIGN] end" and found[9]["n_chars"] == 14
    assert found[3]["text"] == ODD[3][1] and found[1]["text"] is None
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\\n", " ", '"\n  "'])
@pytest.mark.parametrize("headers", [[], ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]])
def test_nothing_of_a_private_key_is_left(line_end, headers):
    # a made-up key: random letters, not a real one
    rng = random.Random(8)
    body = ["".join(rng.choices("ABCxyz019+/", k=64)) for _ in range(9)] + ["Qx9/a=="]
    first, last = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    scanner = secret_scan.TextScanner(secret_scan.build_scanner())

    def clean(text):
        return secret_scan.redacted(text, scanner.spans(text))

    whole = line_end.join([first, *headers, *body, last])
    assert clean(f"é {whole} and {whole}\nafter it") == "é [PRIVATE_KEY] and [PRIVATE_KEY]\nafter it"
    cut = line_end.join([first, *headers, *body])
    assert clean(f"é {cut}\nsome words after it") == "é [PRIVATE_KEY]\nsome words after it"
    assert clean(f"{cut}\n{whole}\nend of it").replace("\n", "") == "[PRIVATE_KEY][PRIVATE_KEY]end of it"
    assert clean(f"{first} is how it begins") == "[PRIVATE_KEY] is how it begins"
    prose = " is the first line of a key.\n" + "Then comes some text about it.\n" * 100 + f"The last line reads {last} and no more."
    assert clean(first + prose) == "[PRIVATE_KEY]" + prose


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("block", [500_000, 3_000])
def test_near_duplicate_groups_equal_brute_force(spark, block):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = []
    for family in range(12):
        base = rng.choices(vocabulary, k=rng.randint(2, 160))
        for _ in range(8):
            own = list(base)
            for _ in range(rng.randint(0, 5)):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            rows.append((len(rows) + 100, " ".join(own), None, None))
    rows += [(900, "Two words", None, None), (901, "two  WORDS", None, None), *[r for r in ODD if r[0]]]
    sets = {r[0]: shingles(r[1], 3) for r in rows}
    parent = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    found = near_dedup.near_duplicate_groups(documents(spark, rows), 3, 85, block).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {k: (len(sets[k]), parent[k]) for k in sets}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_dedup.drop_near_duplicates(documents(spark, ODD).limit(0)).count() == 0


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "one text of some words", "en", "a"), (2, "quite another text", "en", "b"), (2, "quite another text", "en", "b"), (3, "one text of some words", "en", "c")]
    rows += [(None, "no id but words", "en", "d")] * 3 + [(None, "quite another text", "en", "d"), (None, "", "en", "e"), (None, None, "en", "f"), (4, "", "en", "g")]
    docs = documents(spark, rows + rows[:1])
    found = near_dedup.drop_near_duplicates(docs)
    assert found.columns == docs.columns
    assert sorted(r["source"] for r in found.collect()) == ["a", "b", "d", "e", "f", "g"]
    clashing = docs.withColumnsRenamed({"score": "_id", "rank": "n", "n_chars": "doc"})
    again = near_dedup.drop_near_duplicates(clashing)
    assert again.columns == clashing.columns and again.count() == 6


def test_raking_meets_reachable_targets():
    tokens = np.array([600.0, 100.0, 200.0, 100.0])
    axes = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    targets = [np.array([0.5, 0.5]), np.array([0.7, 0.3])]
    sampled = tokens * mixing.rake(tokens, axes, targets, 0.5)
    for axis, target in zip(axes, targets, strict=True):
        assert np.allclose(np.bincount(axis, sampled) / 500, target, atol=1e-4)


def test_mixing_odd_rows(spark):
    docs = documents(spark, ODD)
    mixed = mixing.mix_documents(docs)
    assert mixed.count() == len(ODD)
    assert mixed.where("tokens = 0 and not sampled").count() == 0
    assert mixing.sample_to_targets(docs).columns == docs.columns
    assert mixing.sample_to_targets(docs.limit(0)).count() == 0
    assert mixing.mix_documents(docs).where(F.col("probability") > 1).count() == 0


def test_documents_without_an_id_are_drawn_one_by_one(spark):
    docs = documents(spark, [(None, f"text number {i}", "en", "a") for i in range(300)])
    assert 150 < mixing.sample_to_targets(docs, 0.7).count() < 260


@pytest.mark.parametrize("sources", [400, 600])
def test_every_source_has_its_own_target(spark, sources):
    cells = spark.range(sources).selectExpr("cast(id as string) source", "'en' lang", "0 topic", "1000 tokens")
    columns = {name: name for name in ("source", "lang", "topic")}
    found = [r["probability"] for r in mixing.sampling_rates(cells, columns, "tokens", 0.7).collect()]
    assert len(found) == sources and np.allclose(found, 0.7)


def test_raking_in_spark_equals_raking_on_the_driver(spark):
    rng = np.random.default_rng(9)
    rows = [(f"s{i % 12}", f"l{i % 5 % 3}", i % 4, int(rng.integers(1, 2000) ** 1.5)) for i in range(60)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic long, tokens long")
    columns = {name: name for name in ("source", "lang", "topic")}
    flatten = {"source": 0.9, "lang": 0.9, "topic": 0.9}
    small, large = (mixing.sampling_rates(cells, columns, "tokens", 0.4, flatten, most).orderBy(*columns).collect() for most in (1000, 1))
    assert [r[:3] for r in small] == [r[:3] for r in large]
    assert np.allclose([r[3] for r in small], [r[3] for r in large], atol=1e-7)
