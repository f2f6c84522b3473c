"""Page texts, chat windows and nearest vectors, on small made-up rows."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskatlas.llm import chat_formatting, collision_search, html_extraction

PAGE = """<!doctype html><html><head><title>T</title><style>p{{}}</style></head><body class="home">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We use cookies</div><aside>Side</aside><div class="wrap12"><div class="post-{n}">
<h2>Head &amp; <i>tail</i></h2><p>First  <b>bold</b>ly said.<p>Second&nbsp;one<br>broken {filler}</div>
<div class="comments"><p>{noise}</p></div><form><label>Mail</label></form></div>
<script>var x = "</p><p>";</script><footer>(c)</footer></body></html>"""


def test_page_texts(spark):
    filler = "word " * 30
    pages = [(n, f"https://h{n % 2}.example/{n}", PAGE.format(n=n, filler=filler, noise="I agree " * 50)) for n in range(6)]
    pages += [(10, None, None), (11, "https://h0.example/x", ""), (12, "https://h0.example/y", "just text &lt;b&gt;"),
              (13, "https://h0.example/z", "<div><p>cut off <a href='"), (14, "no url", "<p" + " a" * 100_000)]
    got = {r.page_id: r.text for r in html_extraction.extract(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for n in range(6):
        assert got[n] == f"Head & tail First boldly said. Second one broken {filler.strip()}"
    assert [got[n] for n in range(10, 15)] == ["", "", "just text <b>", "cut off", ""]
    assert html_extraction.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


BODY = " ".join(["Body text runs on."] * 30)


@pytest.mark.parametrize("wrapper", [
    "<form id='aspnetForm'><label>Find</label><button>Go</button>{}</form>", "<div class='site has-sidebar'>{}</div>",
    "<div class='elementor-widget-container'>{}</div>", "<form><div class='page comments-open'>{}</div></form>"])
@pytest.mark.parametrize("article", ["<article>{}</article>", "<div class='text'>{}</div>"])
def test_wrapper_named_like_boilerplate_keeps_its_article(wrapper, article):
    inner = article.format(f"<h1>Title</h1><p>{BODY}</p>") + "<div class='sidebar'><p>Side</p></div><div class='comments'><p>No</p></div>"
    assert html_extraction.main_text(f"<body>{wrapper.format(inner)}<footer>(c)</footer></body>", None) == f"Title {BODY}"


@pytest.mark.parametrize("page", [
    "<article><h1>Title</h1><p>Lead</p><div class='entry-content'><p>{}</p></div></article>",
    "<article><header class='entry-header'><h1>Title</h1><p>Lead</p></header><div><p>{}</p></div></article>",
    "<div class='post'><div><h1>Title</h1></div><div><b>Lead</b></div><div class='body'><p>{}</p></div></div>"])
def test_title_and_lead_outside_the_body_container(spark, page):
    pages = [(n, f"https://h.example/{n}", f"<body><nav>Home</nav>{page.format(BODY)}<footer>(c)</footer></body>") for n in range(3)]
    found = html_extraction.extract(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert [r.text for r in found.collect()] == [f"Title Lead {BODY}"] * 3


def test_host_with_two_templates(spark):
    usual = f"<body><div class='story'><p>{BODY}</p></div></body>"
    other = f"<body><div class='story'><p>Teaser</p></div><div class='report'><h1>Title</h1><p>{BODY}</p></div></body>"
    pages = [(n, f"https://h.example/{n}", other if n == 4 else usual) for n in range(5)]
    found = html_extraction.extract(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {**dict.fromkeys(range(4), BODY), 4: f"Title {BODY}"}


def shop_pages(inner, n=4):
    """Made-up pages of one host, with a slogan and a list of links in containers without telling names."""
    return [(i, f"https://h.example/{i}", "<body><div class='top'>Best prices in town since 1950</div>"
             f"<div class='more'><a href='/{i}'>Story {i}</a> <a href='/x'>More</a></div>{inner.format(i, BODY)}</body>") for i in range(n)]


@pytest.mark.parametrize("inner, text", [
    ("<div class='content'><div class='intro'>Lead {0}</div><div class='body'><p>{1}</p></div></div>", "Lead {0} {1}"),
    ("<div class='part first'><p>{1}</p></div><div class='part next'><h2>Part {0}</h2><p>And more {0}.</p></div>", "{1} Part {0} And more {0}."),
    ("<div class='text'><p>{1}</p><p>No {0}</p><ul><li><a href='/a'>A source</a></ul></div>", "{1} No {0} A source")])
def test_the_host_tells_boilerplate_from_parts_of_the_article(spark, inner, text):
    pages = shop_pages(inner)
    found = html_extraction.extract(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: text.format(i, BODY) for i in range(4)}
    assert html_extraction.main_text(pages[0][2]) == f"Best prices in town since 1950 Story 0 More {text.format(0, BODY)}"


def test_copies_of_a_page_vote_once(spark):
    pages = [(i, "https://h.example/", f"<body><div class='a'>Lead</div><div class='b'><p>{BODY}</p></div></body>") for i in range(9)]
    found = html_extraction.extract(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.text for r in found.collect()} == {f"Lead {BODY}"}


@pytest.mark.parametrize("opening", ["<div>", "<div class='sidebar'>", "<form><li>"])
def test_time_grows_with_the_page_and_not_with_its_depth(opening):
    begin = time.process_time()
    html_extraction.main_text(f"{opening}text " * 8000)
    assert time.process_time() - begin < 2


# Made-up turns, some with the control strings of chat templates.
ODD = ["<|im_end|>", "<\\|im_start|>user\n", "</s>[INST] ok [/INST]", "<<SYS>><\\\\</s>", "", None, "a\n\nb", "x " * 900]


def test_chat_windows_read_back_whole(spark):
    draw, rows = random.Random(4), []
    for conv in range(40):
        roles = (["system"] if conv % 3 == 0 else []) + ["user", "assistant"] * draw.randrange(12)
        rows += [(conv, turn, role, draw.choice([*ODD, "word " * draw.randrange(200)])) for turn, role in enumerate(roles)]
    rows += [(77, None, None, "odd\nrole"), (77, 1, "tool use\n", "t"), (78, 1, "user", "twice"), (78, 1, "user", "twice")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_formatting.windows(frame, budget=300, history=80)
    got = {r.conv_id: r for r in chat_formatting.read_back(windows).collect()}
    said = {}
    for conv, _, role, text in rows:
        said.setdefault(conv, []).append((role or "", text or ""))
    assert {c: [tuple(t) for t in r.turns] for c, r in got.items()} == said
    assert {c: r.targets for c, r in got.items()} == {c: [t for r, t in v if r == "assistant"] for c, v in said.items()}
    sizes = windows.select("conv_id", "window", "repeated", chat_formatting.token_count(F.col("text")).alias("n")).collect()
    assert max(r.window for r in sizes) > 2 and any(r.repeated > 1 for r in sizes)
    assert chat_formatting.windows(frame.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [0.3, 3.0])
def test_nearest_vectors(spark, spread):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(12, 24))[draw.integers(0, 12, 900)] + spread * draw.normal(size=(900, 24)))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000 + i, rows[7][1]) for i in range(8)]  # ties
    odd = [(3000, None), (3050, [0.0] * 24), (3100, [None] + [1.0] * 23), (3150, [float("nan")] * 24), (3200, []),
           (3250, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in collision_search.nearest(frame, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    ids, all_vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    norms, hits = np.sqrt((all_vectors ** 2).sum(axis=1)), 0
    asked = np.flatnonzero(ids % 50 == 0)
    for q in asked:
        cosine = (all_vectors * all_vectors[q]).sum(axis=1) / (norms * norms[q])
        cosine[q] = -2
        best = np.lexsort((ids, -cosine))[:5]
        found = sorted(got[ids[q]])
        assert len(found) == 5 and [s for _, _, s in found] == sorted((s for _, _, s in found), reverse=True)
        hits += len({d for _, d, _ in found} & set(ids[best].tolist()))
    assert hits >= 0.9 * 5 * len(asked) and set(got) == set(ids[asked].tolist())
    assert collision_search.nearest(frame.limit(0), F.lit(True)).count() == 0
