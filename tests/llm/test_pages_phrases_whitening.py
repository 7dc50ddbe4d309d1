"""Main texts of pages, phrases and whitened vectors on small rows. All pages, texts and vectors are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from adpulse.llm import pages, phrases, queries, whitening


def prose(word: str, n: int) -> str:
    return " ".join([word] * n) + "."


TEXT = [prose("alpha", 30), prose("beta", 50), prose("gamma", 40)]
BODY = "".join(f"<p>{t}</p>" for t in TEXT)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (f"<nav><a href=/>Home</a></nav><article><h1>T &amp; U</h1>{BODY}</article><footer>&copy; me</footer>", ["T & U", *TEXT]),
        # No element says what it is: the densest block and the heading before it are the text.
        (
            f"<div><a href=/>Home</a> <a href=/n>News</a></div><div><h1>Title</h1><div>{BODY}</div></div><div>Copyright</div>",
            ["Title", *TEXT],
        ),
        # Parts of an article in blocks of their own, beside adverts, forms and reader comments.
        (
            f"<header><h1>Site</h1></header><div><section><h2>One</h2><p>{TEXT[0]}</p></section><div class='ad box'><p>{TEXT[2]}</p></div>"
            f"<section><h2>Two</h2><p>{TEXT[1]}</p></section></div><form><p>{TEXT[2]}</p></form><div id=comments><p>{TEXT[2]}</p></div>",
            ["One", TEXT[0], "Two", TEXT[1]],
        ),
        # Open tags, scripts with tags inside, white space, and characters that look like markup.
        ("<p><b>one\n\t two<br>three<p>4 < 5<script>'</p>'</script>&lt;b&gt;<!-- no --> a<i>b</i>c", ["one two three", "4 < 5<b> abc"]),
        ("<ul><li>first thing<li>second thing</ul>", ["first thing", "second thing"]),
        ("just text", ["just text"]),
        ("<script>never closed", []),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ('<a href="' * 20_000, []),
        ("", []),
    ],
)
def test_main_text(html, text):
    assert pages.main_text(html) == "\n".join(text)


def test_main_texts_of_a_table(spark):
    rows = [(1, "u", f"<article>{BODY}</article>", "x"), (1, "u", f"<article>{BODY}</article>", "x"), (2, None, None, "y"), (None, "v", "", "z")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = pages.main_texts(table)
    assert found.columns == ["page_id", "url", "text"]
    assert Counter(map(tuple, found.collect())) == {(1, "u", "\n".join(TEXT)): 2, (2, None, ""): 1, (None, "v", ""): 1}
    assert pages.main_texts(table.limit(0)).count() == 0


def counted_phrases(rows, best, min_uses):
    """All phrases by plain counting."""
    texts, found = {}, {}
    for text, lang in rows:
        texts.setdefault("und" if lang is None else lang, []).append(text or "")
    for lang, group in texts.items():
        uses, n = Counter(), 0
        for piece in re.split("[.,;:!?\n-\r]", "\n".join(group)):
            words = [w for w in re.split("[ \t]", re.sub("[A-Z]", lambda m: m[0].lower(), piece)) if w]
            n += len(words)
            uses.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        phrases_ = [p for p, a in uses.items() if len(p) > 1 and a >= min_uses]
        inner = {p[i:j] for p in phrases_ for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and uses[p[i:j]] == uses[p]}
        scored = []
        for p in phrases_:
            if p not in inner:
                score, cut = min((1000 * uses[p] * n // (uses[p[:k]] * uses[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -uses[p], " ".join(p).encode(), uses[p[:cut]], uses[p[cut:]], n))
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(scored)[:best], 1):
            found[lang, rank] = (phrase.decode(), -a, left, right, n, -score)
    return found


@pytest.mark.parametrize(("best", "min_uses"), [(25, 4), (10_000, 3)])
def test_phrases_equal_plain_counts(spark, best, min_uses):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Étude", "ÉTUDE", "a b", "X"]
    weights = [1 / (i + 1) for i in range(len(words))]
    fixed = ["new york city hall opens", "New York", "w1 w1 w1 w1 w1 w1"]
    rows = [(None, "en"), ("", None), (" . ", "en"), ("same same", "de"), ("same same", "de")]
    for i in range(240):
        text = " ".join(rng.choices(words, weights, k=rng.randint(1, 40)))
        rows.append((text + rng.choice([" ", ", ", "\t", "\r\n"]) + rng.choice(fixed), ["en", None, "fr"][i % 3]))
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, n int")
    found = {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in phrases.collocations(docs, best=best, min_uses=min_uses).collect()}
    assert found == counted_phrases(rows, best, min_uses)


def test_few_words_are_searched_in_one_tier(spark, monkeypatch):
    """First words from rare to frequent are grown together in small texts, and tier by tier in large ones, with equal results."""
    rng, tiers, grow = random.Random(6), [], phrases._phrases
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) ** 2 for i in range(40)], k=30)) for _ in range(150)]
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
    monkeypatch.setattr(phrases, "_phrases", lambda *args: tiers.append(args) or grow(*args))
    at_once = phrases.collocations(docs, min_uses=2).collect()
    assert len(tiers) == 1
    monkeypatch.setattr(phrases, "FEW_WORDS", 0)
    assert phrases.collocations(docs, min_uses=2).collect() == at_once and len(tiers) > 2


def test_phrases_of_nothing(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(docs).collect() == []


def test_eigenpairs_of_close_values():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((90, 90)))[0]
    values = np.r_[9.0, 8.999, 8.99, 8.98, 8.97, np.linspace(8.9, 0, 85)]
    found, axes = whitening.eigenpairs(lambda x: turn @ (values[:, None] * (turn.T @ x)), 90, 4)
    assert np.allclose(found, values[:4], rtol=1e-13)
    assert np.allclose(np.abs(np.sum(axes * turn[:, :4], axis=0)), 1, atol=1e-12)


def test_whitened_components(spark):
    rng = np.random.default_rng(2)
    good = [list(map(float, v)) for v in rng.standard_normal((300, 12)) * np.linspace(2, 0.5, 12)]
    good += good[:40] + [good[0]] * 100
    odd = [None, [], [1.0, 2.0], [float("nan")] * 12, [None] + [1.0] * 11, [float("inf")] * 12]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(good + odd)], "vec_id long, embedding array<double>, n int")
    rows = whitening.whitened_components(table).collect()
    assert len(rows) == 4 * len(good)

    x = np.floor(256 * np.array(good)).astype(int)
    fit = np.unique(x, axis=0)
    n, centred = len(fit), fit - fit.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    white = (x - fit.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.zeros((len(good), 4))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], fit.sum(0))))
        assert abs(r.explained - values[::-1][r.component - 1] / values.sum()) < 1e-12
        assert r.identity_error < 1e-10
    assert np.allclose(got * np.sign((got * white).sum(0)), white, atol=1e-9)


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whitened_components(same).collect() == []
    assert whitening.whitened_components(same.limit(0)).collect() == []
    line = same.union(spark.createDataFrame([(3, [2.0, 4.0])], same.schema))
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in whitening.whitened_components(line).collect()) == [(1, 1, 1), (2, 1, 1), (3, 1, 1)]


def test_queries_return_whole_tables(spark, odd):
    texts = queries.page_texts(spark, odd)
    assert texts.columns == ["page_id", "url", "text", "n_chars"]
    assert texts.count() == spark.read.parquet(f"{odd}/pages.parquet").count()
    assert texts.where("n_chars != length(text)").count() == 0
    white = queries.whitened_vectors(spark, odd)
    assert white.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert queries.language_phrases(spark, odd).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
