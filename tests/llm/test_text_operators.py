"""Main text, secrets, personal data, quality rules and the quality score, against plain restatements and small cases."""

from __future__ import annotations

import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow.llm import main_text, personal_data, quality_classifier, rule_forest, secrets

ODD_TEXTS = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "word " * 50_000), (5, "word " * 50_000), (None, "no id"), (6, "é \x85 ü")]

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/a>Home</a></nav>
<div class="cookie-notice">We use cookies. Accept them all, please, for a better visit.</div>
<article><header><h1>Tea &amp; rain</h1></header><p>The first paragraph is about tea,<br>and <b>rain</b>.<p>Short.
<aside>Read also: ten other stories about weather.</aside><p>A last one, with 1 &lt; 2.
<div id="comments"><p>Great story, I liked it very much indeed!</p></div></article>
<form>Subscribe to our letter</form><footer>&copy; Nobody</footer><script>var t="</p>";</script></body></html>"""


def test_main_text_keeps_the_article_and_leaves_the_rest():
    assert main_text.main_text(PAGE) == "Tea & rain The first paragraph is about tea, and rain. Short. A last one, with 1 < 2."


def test_main_text_without_an_article_element():
    long = "This sentence has enough words to be read as running text by anyone, and it ends well."
    page = f"<div id=top><ul><li><a href=1>News</a><li><a href=2>Sport</a></ul></div><div><p>{long}</p><p>Yes.</p><p>{long}</p></div>"
    assert main_text.main_text(page) == f"{long} Yes. {long}"


def test_main_text_survives_class_words_and_drawings():
    text = "This sentence has enough words to be read as running text by anyone, and it ends well."
    for page in (
        f'<div class="content has-sidebar"><p>{text}</p></div>',
        f'<div class="sidebar-layout"><article><p>{text}</p></article></div>',
        f"<p><svg viewBox='0 0 1 1'/>{text}</p>",
        f"<svg-icon></svg-icon><p>{text}</p>",
    ):
        assert main_text.main_text(page) == text
    assert main_text.main_text(f'<div class="widget"><p>{" ".join([text] * 3)}</p></div>') == " ".join([text] * 3)
    assert main_text.main_text(f'<article><header class="entry-header"><h1>Tea</h1></header><p>{text}</p></article>') == f"Tea {text}"


def test_main_text_leaves_long_boilerplate_and_finds_short_articles():
    # Made-up pages: long comments, notices, adverts and sidebars beside an article, and pages without an article element.
    text = "This sentence has enough words to be read as running text by anyone, and it ends well."
    long = " ".join([text] * 4)
    for label in ("comments", "cookie-notice", "advert", "sidebar"):
        assert main_text.main_text(f'<article><h1>Tea</h1><p>{text}</p></article><div class="{label}"><p>{long}</p></div>') == f"Tea {text}"
    assert main_text.main_text(f"<article><p>{text}</p></article><div id=comments><article><p>Nice.</p></article><article><p>{long}</p></article></div>") == text
    assert main_text.main_text("<nav><a href=1>Home</a></nav><div><h1>Rain</h1><p>It rained.</p><p>A lot.</p></div><footer>Us</footer>") == "Rain It rained. A lot."
    listed = f"<div><p>{text}</p><ul><li>Tea</li><li>Rain water</li><li>Salt</li></ul><p>{text}</p></div>"
    assert main_text.main_text(listed) == f"{text} Tea Rain water Salt {text}"


def test_minimum_cut_matches_trying_every_labelling():
    rng = random.Random(3)
    for _ in range(60):
        n = rng.randint(1, 8)
        scores = [rng.randint(-30, 30) / 10 for _ in range(n)]
        edges = [(a, b, rng.randint(0, 20) / 10) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5]

        def cost(keep):
            wrong = sum(abs(s) for s, k in zip(scores, keep) if (s > 0) != k and s)
            return wrong + sum(c for a, b, c in edges if keep[a] != keep[b])

        best = min(cost([bool(mask >> i & 1) for i in range(n)]) for mask in range(1 << n))
        assert cost(main_text.minimum_cut(scores, edges)) == pytest.approx(best)


def test_main_text_of_odd_pages(spark):
    pages = [(1, None, None), (2, "u", ""), (2, "u", ""), (3, "u", "<p"), (4, "u", "<script>x"), (5, "u", "<div><p>" * 20_000 + PAGE)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = sorted((r["page_id"], r["n_chars"]) for r in main_text.extract_main_text(df).collect())
    assert [n for _, n in got[:5]] == [0] * 5 and len(got) == 6
    assert main_text.extract_main_text(df.limit(0)).count() == 0


@pytest.mark.parametrize(
    "scan, text",
    [
        (main_text.main_text, "<div>x" * 100_000 + "</section>" * 50_000),
        (secrets.scan_text, "aB3dE5gH7jK9mN1pQ3sT5vX7z deadbeefdeadbeefdeadbeef " * 20_000),  # made-up keys
        (personal_data.scan_text, "1" * 1_000_000),
        (personal_data.scan_text, "a@" * 500_000),
        (personal_data.scan_text, "ssn 1" * 100_000),
    ],
)
def test_time_grows_with_the_length_of_a_text_only(scan, text):
    start = time.process_time()
    scan(text)
    assert time.process_time() - start < 20  # seconds; each takes about one, and hours if tried anew at every place


def test_uncertain_keys_inside_certain_ones_are_left_out():
    key = "aB3dE5gH7jK9mN1pQ3sT5vX7z"  # made up
    assert [f[:3] for f in secrets.scan_text(f"token={key} {key}")] == [("assign", 0, 31), ("key", 32, 57)]


def test_secrets_by_ownership(spark):
    own, copied = "gk7Qz0LmX2vB9nTr4WcYp6Hs", "Aa1Bb2Cc3Dd4Ee5Ff6Gg7Hh8"  # made-up key-shaped strings
    rows = [(1, f"use {own} here", "a"), (2, f"sample {copied}", "a"), (3, f"a sample {copied}", "b"), (4, 'token = "abcdef1"', "b"), (5, None, None)]
    # Made up as well: one text copied twenty times by its owner, and one copied by twenty owners.
    rows += [(i, "key zQ8wE2rT6yU1iO5pA9sD3fG7", "a") for i in range(10, 30)] + [(i, "key Lm3Nb7Vc2Xz9Qw5Er1Ty8Ui4", f"o{i}") for i in range(30, 50)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"], live) for s, live in zip(r["spans"], r["live"])] for r in found.collect()}
    copies = {i: [("key", 4, 28, i < 30)] for i in range(10, 50)}
    assert got == {1: [("key", 4, 28, True)], 2: [("key", 7, 31, False)], 3: [("key", 9, 33, False)], 4: [("assign", 0, 16, True)], 5: [], **copies}


def test_secrets_of_repeated_and_odd_rows(spark, documents):
    found = secrets.find_secrets(documents(ODD_TEXTS), owner_col="start")
    assert found.count() == len(ODD_TEXTS)
    assert found.where("size(spans) > 0").count() == 0
    assert secrets.find_secrets(documents([]), owner_col="start").count() == 0


def plain_personal_data(text):
    """The four base kinds by their patterns over the whole text."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        yield "email", m.start(), m.end()
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        if 12 <= len(digits(m[0])) <= 19 and personal_data.luhn(digits(m[0])):
            yield "card", m.start(), m.end()
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(digits(m[0])) <= 15:
            yield "phone", m.start(), m.end()


def test_personal_data_matches_the_patterns_on_random_texts():
    rng = random.Random(7)
    pieces = ["@", ".", "a", "b-c", "+", "1", "22", "255", "256", "-", " ", "(", ")", "4111 1111 1111 1111", "a@b.c", "10.0.0.1", "+44 20 7946 0958", "é", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        got = {f for f in personal_data.scan_text(text) if f[0] in ("email", "ip", "card", "phone")}
        assert got == set(plain_personal_data(text)), text


def test_redaction_keeps_rows_and_columns(spark, documents):
    df = documents([(1, "write to a.b@example.org or 10.0.0.1, IBAN GB82 WEST 1234 5698 7654 32"), *ODD_TEXTS])
    got = personal_data.redact(df)
    assert got.columns == df.columns and got.count() == df.count()
    assert got.where("doc_id = 1 and text like 'write%'").first()["text"] == "write to <email> or <ip>, IBAN <account>"
    assert got.where("text is null").count() == 1


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]


def test_text_statistics_match_a_plain_count():
    rng = random.Random(5)
    for _ in range(500):
        text = "".join(rng.choices(["a", "b", "é", " ", " ", "\n", "\t", "\x1c", "#", "|", " "], k=rng.randint(0, 60)))
        assert rule_forest.text_statistics(text)[0] == plain_statistics(text)


def labelled(spark, n=400):
    """Made-up prose and made-up junk; every fourth document is unlabelled."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 8)))
    good = lambda: " ".join(word() for _ in range(80)) + "."
    bad = lambda: " ".join(word() + rng.choice(["***", "###", "$$$"]) for _ in range(80))
    rows = [(i, bad() if i % 5 == 0 else good(), i % 5 != 0) for i in range(n)]
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows], "doc_id bigint, text string")
    labels = [(i, int(ok)) for i, _, ok in rows if i % 4] + [(1, None), (None, 1), (5, 0)]
    return docs, spark.createDataFrame(labels, "doc_id bigint, quality int"), {i: ok for i, _, ok in rows}


def test_quality_rules_reject_junk_and_keep_prose(spark, documents):
    docs, labels, truth = labelled(spark)
    got = rule_forest.judge_documents(docs, labels).collect()
    assert {r["doc_id"]: r["kept"] for r in got} == truth
    odd = rule_forest.judge_documents(documents(ODD_TEXTS), labels.limit(0))
    assert odd.count() == len(ODD_TEXTS) and odd.where("kept").count() == 0


@pytest.mark.parametrize("bad", [0.14, 0.5])
def test_forests_reject_bad_rows_whatever_their_share(bad):
    rng = np.random.default_rng(2)
    rates, labels = rng.normal(5, 0.5, (4000, 6)), np.ones(4000, int)
    labels[: int(4000 * bad)] = 0
    rates[labels == 0, 2] += 4
    judges = rule_forest.choose_judges(rates, labels)
    rejected = np.max([rule_forest._scores(forest, rate, rates) / least for rate, forest, least in judges], axis=0) >= 1
    assert rejected[labels == 0].mean() >= 0.99 and rejected[labels == 1].mean() <= 0.01


def test_judges_learn_from_every_labelled_document(spark):
    # Made-up rates: one bad document in twenty is odd, and one rare kind of good document must not be lost.
    rate = F.when(F.col("label") == 0, 9.0).otherwise(F.when(F.col("doc_id") % 50 == 1, 7.0).otherwise(5.0)) + F.rand(3) / 2
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), (F.col("id") % 20 != 0).cast("int").alias("label"))
    rows = rows.select("*", F.array(rate, *[F.rand(n) for n in range(5)]).alias("rates")).localCheckpoint()
    grown = dict(rule_forest.grow_forests(rows.where("label = 1"), "doc_id"))
    assert len(grown[None].paths) == 100 and set(grown) == {None, *range(6)}
    seen = []
    choose = rule_forest._choose
    try:
        rule_forest._choose = lambda forests, count: seen.append(count({})) or choose(forests, count)
        judges = rule_forest.learn_judges(rows)
    finally:
        rule_forest._choose = choose
    assert (seen[0].sum(axis=2) == [1500, 28500]).all()
    found = rows.collect()
    rates, labels = np.array([r.rates for r in found]), np.array([r.label for r in found])
    rejected = np.max([rule_forest._scores(forest, rate, rates) / least for rate, forest, least in judges], axis=0) >= 1
    assert rejected[labels == 0].mean() >= 0.99 and rejected[labels == 1].mean() <= 0.01


def test_the_joint_forest_isolates_rows_that_are_odd_in_several_statistics():
    rng = np.random.default_rng(4)
    forest = rule_forest.grow_joint_forest(rng.normal(0, 1, (2000, 6)))
    ordinary, odd = forest.score(rng.normal(0, 1, (500, 6))), forest.score(np.full((1, 6), 2.5))
    assert odd[0] > np.quantile(ordinary, 0.99)


def test_quality_scores_on_held_out_documents(spark, documents):
    docs, labels, truth = labelled(spark)
    model = quality_classifier.train(docs, labels)
    got = quality_classifier.score_documents(docs, model).collect()
    unseen = [r for r in got if zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2]
    assert len(unseen) > 20 and np.mean([(r["score"] >= 0.7) == truth[r["doc_id"]] for r in unseen]) >= 0.97
    kept = quality_classifier.keep_good(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(r["score"] >= 0.7 for r in got)
    odd = {r["doc_id"]: r["score"] for r in quality_classifier.score_documents(documents(ODD_TEXTS), model).collect()}
    assert odd[1] == odd[2] == odd[3] == 0.0
    untrained = quality_classifier.train(docs, labels.limit(0))
    assert {r["score"] for r in quality_classifier.score_documents(docs, untrained).collect()} == {0.5}
