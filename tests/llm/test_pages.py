"""Article extraction: accuracy on made-up pages the model has not seen, and odd pages."""

import numpy as np

from probeflow.llm.boosting import train
from probeflow.llm.pages import Page, decode, extract, learn

SAID = "The ship left early, and nobody on the quay had seen it go; the wind came later."


def page(i, body):
    return f"<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/>Home {i}</a></ul></nav>{body}<footer>&copy; {i}</footer></body>"


def test_extract(spark):
    train_on = [(page(i, f"<div class=ad>Buy {i}</div><article><h1>Title {i}</h1><p>{SAID * (i % 5 + 1)}</p></article>"),) for i in range(60)]
    model = learn(spark.createDataFrame(train_on, "html string"))
    odd = [
        (1, page(1, f"<article><h1>A &amp; B</h1><p>{SAID}<br>x<b>y</b></p><div class=comments><p>{SAID}</p></div><form>Mail</form></article>")),
        (2, None),
        (3, ""),
        (4, "<p" * 50),
        (5, "<article><p>" + f"{SAID} " * 20_000),
        (6, "<div>" * 3000 + "x"),
    ]
    rows = {r.page_id: r for r in extract(spark.createDataFrame(odd, "page_id long, html string"), model).collect()}
    assert rows[1].text == f"A & B {SAID} xy"
    assert [rows[i].text for i in (2, 3, 4)] == ["", "", ""]
    assert len(rows[5].text) == (len(SAID) + 1) * 20_000 - 1
    assert extract(spark.createDataFrame(odd, "text long, html string").limit(0), model).count() == 0


def test_hidden_elements_end_without_their_end_tag():
    seen = lambda html: " ".join("".join(text for _, text in Page(html).pieces).split())
    assert seen("<html><head><title>T</title><meta name=a><body><p>One</p></body></html>") == "One"
    assert seen("<head><title>T</title><style>p {}</style><p>One<p>Two") == "One Two"
    assert seen("<head><noscript><link href=/a><body><p>One</p>") == "One"
    for tag in ("button", "select", "noscript"):
        assert seen(f"<body><div><{tag}>x<b>y</b></div><p>One</p></body>") == "One"
        assert seen(f"<body><div><{tag}><div>x</div>y</{tag}>One</div></body>") == "One"


def test_decoding_keeps_nothing_under_a_dropped_element():
    parent = [-1, 0, 1, 2, 1]
    assert decode(parent, [-1.0, 2.0, -3.0, 1.0, 1.0]) == [False, True, False, False, True]


def test_boosting_learns_a_nested_rule():
    x = np.random.default_rng(0).random((3000, 4))
    y = ((x[:, 0] > 0.5) != (x[:, 2] > 0.3)).astype(float)
    model = train(x[:2000], y[:2000], np.ones(2000))
    assert np.mean((model.log_odds(x[2000:]) > 0) == y[2000:]) > 0.97
