"""Main text of web pages, by boosted trees over the nodes of the document tree.

The trees judge each block element by its markup, text and surroundings.  Where
the article starts and what is left out of it is then decided for the whole
page at once, so that no part is kept under an element that is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.llm.boosting import Trees, train
from probeflow.llm.text import map_texts
from probeflow.sources import table_path

INLINE = set("a abbr b bdi bdo big cite code data dfn em font i img input kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head script style noscript template title svg math iframe object select textarea button".split())
#: Any other start tag ends the head of a page.
IN_HEAD = set("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: A start tag of the key ends an open element of the values.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CLOSES_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

MAIN_TAGS = {"article", "main"}
SIDE_TAGS = {"nav", "footer", "header", "aside", "form", "dialog", "menu"}
MAIN_WORDS = set("article body content entry main post story text".split())
SIDE_WORDS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies dialog disqus discussion "
    "footer form header login menu modal nav navbar navigation newsletter notice popup promo promotion related replies reply search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
KINDS = [{"p", "pre", "blockquote"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "li", "dl", "dt", "dd"}, {"div", "section"}, {"table", "tr", "td", "th", "tbody"}]

#: Made-up pages that show what a corpus may lack: comments, forms, notices and plain markup.
LESSONS = [
    "<body><header><a href=/>Home</a></header><div class=cookie-notice>We use cookies. Accept?</div><main><h1>A day at sea</h1>"
    "<p>The boat left early, before the wind rose, and the harbour was still dark.</p><p>By noon we saw land again, low and green.</p>"
    "<form><p>Your mail address</p></form></main><aside class=sidebar><p>More stories from the coast this week</p></aside>"
    "<section id=comments><h2>Comments</h2><div class=comment><p>I was there too, and it was much colder than that.</p></div></section></body>",
    "<body><div id=menu><ul><li><a href=/a>News</a><li><a href=/b>Sport</a></ul></div><div class=content><h2>New bridge opens</h2>"
    "<p>After four years of work, the bridge over the river opened to traffic on Monday.</p><ul><li>Two lanes each way<li>A path for bicycles</ul>"
    "<div class=share><a href=/s>Share</a></div></div><div class=related><a href=/c>Old bridge closes</a></div><div id=footer>All rights reserved</div></body>",
]


class Page(HTMLParser):
    """Block elements in page order, and the text pieces with the element each stands in.

    Tags may be left out: what cannot stand in a head ends it, and the end of an
    element also ends the hidden ones that are still open in it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.words = ["html"], [-1], [[]]
        self.own, self.linked = [0], [0]
        self.pieces: list[tuple[int, str]] = []
        self.open, self.links, self.hidden = [0], 0, []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or self.hidden == ["head"] and tag not in IN_HEAD:
            self.hidden = []
        if self.hidden:
            if tag not in EMPTY:
                self.hidden.append(tag)
            return
        if tag in UNSEEN:
            self.hidden.append(tag)
        if tag == "a":
            self.links += 1
        if tag in INLINE or tag in ("html", "body"):
            return
        self.pieces.append((self.open[-1], " "))
        if tag in EMPTY or tag in UNSEEN:
            return
        ends = ENDS.get(tag, {"p"} if tag in CLOSES_P else ())
        if self.tag[self.open[-1]] in ends:
            self.open.pop()
        said = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        self.tag.append(tag)
        self.parent.append(self.open[-1])
        self.words.append(re.findall("[a-z]+", said.lower()))
        self.own.append(0)
        self.linked.append(0)
        self.open.append(len(self.tag) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                while self.hidden.pop() != tag:
                    pass
                return
            if tag not in ("head", "body", "html") and all(self.tag[node] != tag for node in self.open[1:]):
                return
            self.hidden = []
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE or tag in EMPTY or tag in ("html", "body"):
            return
        self.pieces.append((self.open[-1], " "))
        for at in range(len(self.open) - 1, 0, -1):
            if self.tag[self.open[at]] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self.hidden = []
        if self.hidden:
            return
        node, size = self.open[-1], len(data.strip())
        self.pieces.append((node, data))
        self.own[node] += size
        if self.links:
            self.linked[node] += size


#: Features that say what the markup claims; lessons are also given without them.
MARKUP = 4


def features(page: Page) -> np.ndarray:
    """One row per element: claims of the markup here and above, kind, text, density, place."""
    n = len(page.tag)
    parent = page.parent
    main = [int(t in MAIN_TAGS) + sum(w in MAIN_WORDS for w in ws) for t, ws in zip(page.tag, page.words)]
    side = [int(t in SIDE_TAGS) + sum(w in SIDE_WORDS for w in ws) for t, ws in zip(page.tag, page.words)]
    text, linked, below, children = page.own[:], page.linked[:], [1] * n, [0] * n
    depth, place, main_above, side_above = [0] * n, [0] * n, [0] * n, [0] * n
    for i in range(1, n):
        up = parent[i]
        depth[i], place[i] = depth[up] + 1, children[up]
        children[up] += 1
        main_above[i], side_above[i] = min(main_above[up] + main[up], 3), min(side_above[up] + side[up], 3)
    for i in range(n - 1, 0, -1):
        up = parent[i]
        text[up] += text[i]
        linked[up] += linked[i]
        below[up] += below[i]
    rows = []
    for i in range(n):
        up = max(parent[i], 0)
        rows.append(
            [
                main[i], side[i], main_above[i], side_above[i],
                *[page.tag[i] in kind for kind in KINDS],
                np.log1p(text[i]), np.log1p(page.own[i]), linked[i] / (text[i] + 1), np.log1p(text[i] / below[i]),
                depth[i], children[up], place[i] / (children[up] or 1), text[i] / (text[up] + 1), linked[up] / (text[up] + 1),
            ]
        )
    return np.array(rows, np.float64)


def taught(x: np.ndarray) -> np.ndarray:
    """What markup says outright: 1 in the article, 0 outside; needs a page that marks one."""
    inside = (x[:, 0] + x[:, 2] > 0) & (x[:, 1] + x[:, 3] == 0)
    return inside.astype(float)


def learn(pages: DataFrame, html: str = "html", sample: int = 2000) -> Trees:
    """Train on about ``sample`` pages, picked by hash, that mark their article, and on ``LESSONS``.

    Elements are also shown without the claims of their markup, so that text,
    density and place decide on pages that claim nothing.
    """
    pages = pages.select(F.col(f"`{html}`").alias("html")).where("html is not null")
    share = max(1, round(pages.count() / sample))

    def function(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([features(Page(h)).ravel().tolist() for h in texts.to_pylist()], pa.list_(pa.float64()))]

    picked = pages.where(F.pmod(F.xxhash64("html"), F.lit(share)) == 0)
    found = map_texts(picked, "html", "x array<double>", function, []).toArrow()["x"].to_pylist()
    lessons = [features(Page(h)) for h in LESSONS]
    width = lessons[0].shape[1]
    shown = [x for x in (np.array(row).reshape(-1, width) for row in found) if taught(x).any()]
    x = np.concatenate([*shown, *lessons])
    weight = np.concatenate([np.ones(sum(map(len, shown))), np.full(sum(map(len, lessons)), max(1.0, len(shown) / 50))])
    y, plain = taught(x), x.copy()
    plain[:, :MARKUP] = 0
    return train(np.concatenate([x, plain]), np.concatenate([y, y]), np.concatenate([weight, weight / 4]))


def decode(parent: list[int], odds: list[float]) -> list[bool]:
    """The most likely choice in which each way down goes into the article once and out of it once."""
    n = len(parent)
    inside, outside, dropped = odds[:], [-x for x in odds], [-x for x in odds]
    for i in range(n - 1, 0, -1):
        up = parent[i]
        inside[up] += max(inside[i], dropped[i])
        outside[up] += max(outside[i], inside[i])
        dropped[up] += dropped[i]
    state = [1 if inside[0] > outside[0] else 0] + [0] * (n - 1)
    for i in range(1, n):
        above = state[parent[i]]
        if above == 0:
            state[i] = int(inside[i] > outside[i])
        else:
            state[i] = 1 if above == 1 and inside[i] >= dropped[i] else 2
    return [s == 1 for s in state]


def main_texts(pages: list[str], model: Trees) -> list[str]:
    parsed = [Page(html) for html in pages]
    made = [features(page) for page in parsed]
    odds = model.log_odds(np.concatenate(made)) if made else np.zeros(0)
    out, first = [], 0
    for page, x in zip(parsed, made):
        kept = decode(page.parent, odds[first : first + len(x)].tolist())
        first += len(x)
        out.append(" ".join("".join(text if kept[node] else " " for node, text in page.pieces).split()))
    return out


def extract(pages: DataFrame, model: Trees, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the article of each page in one line.

    Character references are decoded, white space in and between blocks is one
    space.  Null, empty and text-free pages give an empty text.
    """

    def function(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(main_texts([h or "" for h in texts.to_pylist()], model), pa.string())]

    return map_texts(pages, html, "text string", function, keep)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    found = extract(pages, learn(pages), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))
