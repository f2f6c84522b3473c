"""Main text of web pages, by the container paths that the pages of a host agree on.

A path names an element by the tags and classes of the containers down to it,
with digits left out, such as ``body/div.content/article``.  Every page scores its
containers outside boilerplate by their text, links counting against them, and
votes with these scores.  Spark adds up the votes of each host.  A path loses
where it mostly holds links, or the same text on most pages of the host, as
slogans and notices do.  Every page is then read again without the losing paths.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.byte_bpe import in_slices
from riskatlas.session import checkpoint_root

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|math|iframe|object|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[!?/a-z][^>]*(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"([a-z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CONTAINERS = frozenset("html body main article section div td th table tbody tr ul ol li dl dd dt blockquote figure "
                       "details center nav header footer aside form menu dialog button fieldset".split())
BREAKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 br hr pre address figcaption caption summary legend option "
                                "label input head".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside menu dialog button head".split())
# Names of what is never the article, and of page parts whose names wrappers of the whole page often carry too.
ASIDES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|comments?|disqus\w*|replies|cookies?|consent|notices?|gdpr|pop-?up"
    r"|modal|newsletter|subscribe|sign-?up|login)(?:$|[\s_-])", re.I)
PARTS = re.compile(
    r"(?:^|[\s_-])(?:banner|nav\w*|menu|breadcrumbs?|masthead|footer|side-?bar|share|sharing|social|related|recommend\w*"
    r"|(?<![_-])widget|search|pagination|pager|toolbar|skip\w*)(?:$|[\s_-])", re.I)
PAGE_HEADER = re.compile(r"(?:^|[\s_-])(?<!post[_-])(?<!entry[_-])(?<!story[_-])(?<!article[_-])header(?:$|[\s_-])", re.I)
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alert menu menubar toolbar".split())
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
HEADINGS = frozenset(f"h{n}" for n in range(1, 7))
LONG = 80  # characters from which text outside paragraphs is prose too
MOST = 0.7  # share of a page's text that counts as most of it
REPEATED = 0.5  # share of a host's pages with the same text at a path from which that is no article
LEAST_PAGES = 3  # different pages from which repeats are judged
LEAST_SHARE = 0.01  # of a host's pages that have a path, for it to be judged; so a host has few losing paths


class Run(NamedTuple):
    """Text without a block's edge in it."""

    text: str
    unit: int  # path of the container it is judged with
    score: int  # its characters, those in links taken off twice
    title: bool


class _Open(NamedTuple):
    tag: str
    node: int  # its container's place in the page's list
    away: bool
    inside: bool  # an article or main element, where a header is the article's own
    form: bool
    around: int  # the container around the article or main element that the text is in


class _Containers:
    """The containers of a page in page order; each follows the one around it."""

    def __init__(self):
        self.above, self.path, self.doubt, self.whole = [0], [0], [""], [False]
        self.own: list[int] = [0]  # characters that stand directly in it
        self.prose, self.article, self.titled = [0], [0], [False]

    def add(self, above: int, step: str, doubt: str, whole: bool) -> int:
        self.above.append(above)
        self.path.append(xxhash.xxh64_intdigest(step, self.path[above]) >> 1)
        self.doubt.append(doubt)
        self.whole.append(whole)
        for column in (self.own, self.prose, self.article):
            column.append(0)
        self.titled.append(False)
        return len(self.above) - 1

    def boilerplate(self) -> list[bool]:
        """Whether each lies in a container that looks like boilerplate and does not enclose the page's own text.

        Such a container encloses it if it holds more text in an article or main
        element than there is outside boilerplate, or most of the page's prose; or
        if it is a form and there is no other text.  What is inside is then judged
        in the same way.
        """
        doubtful = [0]  # the innermost container that looks like boilerplate, itself included
        inner: dict[int, list[int]] = {0: []}
        text = Counter({0: self.own[0]})
        for n in range(1, len(self.above)):
            over = doubtful[self.above[n]]
            if self.doubt[n]:
                inner[over].append(n)
                inner[n] = []
            doubtful.append(n if self.doubt[n] else over)
            text[doubtful[n]] += self.own[n]
        most = MOST * sum(self.prose)
        prose, article, titled = self.prose[:], self.article[:], self.titled[:]
        for n in range(len(self.above) - 1, 0, -1):
            above = self.above[n]
            prose[above] += prose[n]
            article[above] += article[n]
            titled[above] |= titled[n]
        cleared, outside, judged = {0}, text[0], inner[0]
        while True:
            own = [d for d in judged if (self.doubt[d] != "aside" or titled[d]) and (
                article[d] > outside or prose[d] >= most > 0 or self.doubt[d] == "form" and not outside)]
            if not own:
                return [d not in cleared for d in doubtful]
            best = max(own, key=lambda d: (article[d], prose[d], -d))
            cleared.add(best)
            outside += text[best]
            judged = [d for d in judged if d != best] + inner[best]

    def units(self) -> list[int]:
        """The path each is judged with: that of the outermost article element or container of prose around it."""
        claimed = [0]
        for n in range(1, len(self.above)):
            claimed.append(claimed[self.above[n]] or (n if self.whole[n] else 0))
        return [self.path[c or n] for n, c in enumerate(claimed)]


def blocks(html: str) -> list[Run]:
    """The runs of text outside boilerplate, in page order.

    Inline markup does not end a run.  Unclosed elements end with the element
    around them; markup cut off at the end of the page is left out.  Forms and
    containers named like boilerplate count as such unless they enclose the
    page's own text; form controls are left out in any case.
    """
    stack = [_Open("", 0, False, False, False, 0)]
    opened: Counter[str] = Counter()
    page = _Containers()
    found: list[tuple[int, str, int, bool]] = []
    run: list[str] = []
    at = linked = 0
    in_link = False
    block = ""

    def finish() -> None:
        nonlocal linked, in_link
        text = " ".join(unescape("".join(run)).split())
        run.clear()
        _, node, _, _, form, around = stack[-1]
        if text and not (form and block in ("label", "legend", "option")):
            found.append((node, text, len(text) - 2 * min(linked, len(text)), block == "h1"))
            page.own[node] += len(text)
            page.article[around] += len(text)
            if block in ("p", "pre") or len(text) >= LONG and block not in HEADINGS:
                page.prose[node] += len(text)
                page.whole[node] |= stack[-1].tag not in ("", "html", "body")
        linked, in_link = 0, False

    for mark in MARKUP.finditer(html):
        if mark.start() > at and not stack[-1].away:
            run.append(html[at:mark.start()])
            linked += in_link * len(run[-1].strip())
        at = mark.end()
        tag = (mark[3] or "").lower()
        if tag == "a":
            in_link = not mark[2] and "href" in mark[4].lower()
        if tag not in BREAKS:
            continue
        finish()
        if tag not in ("br", "hr", "input"):
            block = "" if mark[2] else tag
        if tag in ("h1", "main"):  # what holds these is more than an aside
            page.titled[stack[-1].node] = True
        if tag not in CONTAINERS and tag != "head":
            continue
        if mark[2]:
            while opened[tag]:
                closed = stack.pop().tag
                opened[closed] -= 1
                if closed == tag:
                    break
        else:
            if tag in ("li", "dd", "dt", "td", "th", "tr") and stack[-1].tag == tag:
                opened[stack.pop().tag] -= 1
            if tag == "body":
                del stack[1:]
                opened.clear()
            attributes = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(mark[4])} if mark[4] else {}
            names = attributes.get("class", "")
            named = f"{names} {attributes.get('id', '')}"
            _, above, away, inside, form, around = stack[-1]
            away = (away or tag in BOILERPLATE_TAGS and not (tag == "header" and inside)
                    or "hidden" in mark[4].lower().split()
                    or attributes.get("role", "").lower() in BOILERPLATE_ROLES
                    or bool(HIDDEN.search(attributes.get("style", ""))))
            aside = named != " " and bool(ASIDES.search(named))
            doubt = ""
            if tag in ("main", "article"):
                around = around if aside else above
            elif tag not in ("html", "body"):
                if aside:
                    doubt = "aside"
                elif tag in ("form", "fieldset") or attributes.get("role", "").lower() == "form":
                    doubt = "form"
                elif named != " " and (PARTS.search(named) or not inside and PAGE_HEADER.search(named)):
                    doubt = "part"
            step = ".".join([tag, *sorted({re.sub(r"[\d/]+", "", name) for name in names.split()} - {""})])
            node = page.add(above, step, doubt, tag == "article")
            stack.append(_Open(tag, node, away, inside or tag in ("main", "article"),
                               form or tag in ("form", "fieldset"), around))
            opened[tag] += 1
    if at < len(html) and not stack[-1].away:
        run.append(html[at:])
        linked += in_link * len(run[-1].strip())
    finish()
    away, unit = page.boilerplate(), page.units()
    return [Run(text, unit[node], score, title) for node, text, score, title in found if not away[node]]


def ballots(html: str) -> list[tuple[int, int, int, int]]:
    """(page, path, content, score) of each path judged: hashes of the page's text and of its part there, and the score.

    Path -1 stands for the page itself.
    """
    parts: dict[int, list[str]] = {}
    score: Counter[int] = Counter()
    for r in blocks(html):
        parts.setdefault(r.unit, []).append(r.text)
        score[r.unit] += r.score
    content = {path: xxhash.xxh64_intdigest(" ".join(some)) >> 1 for path, some in parts.items()}
    page = xxhash.xxh64_intdigest(repr(sorted(content.items()))) >> 1
    return [(page, -1, 0, 0), *((page, path, content[path], score[path]) for path in parts)] if parts else []


def main_text(html: str | None, losing: list[int] | None = None) -> str:
    """The page's text outside boilerplate and ``losing`` paths; the part with the highest score always stays.

    Where a title is followed by most of the text, parts that end before it, such as teasers, are left out.
    """
    found = blocks(html or "")
    title = next((n for n, r in enumerate(found) if r.title), 0)
    if title and sum(len(r.text) for r in found[title:]) >= MOST * sum(len(r.text) for r in found):
        begun = {r.unit for r in found[title:]}
        found = [r for n, r in enumerate(found) if n > title or r.unit in begun]
    if losing:
        score: Counter[int] = Counter()
        for r in found:
            score[r.unit] += r.score
        dropped = set(losing) - {max(score, key=score.__getitem__, default=0)}
        found = [r for r in found if r.unit not in dropped]
    return " ".join(r.text for r in found)


def losing_paths(votes: DataFrame) -> DataFrame:
    """(host, losing): the paths of each host that hold mostly links, or the same text on most of its pages.

    Copies of a page vote once.  A path that fewer than one in a hundred of the
    host's pages have is not judged.
    """
    content = votes.distinct().groupBy("host", "path", "content").agg(F.count("*").alias("pages"), F.sum("score").alias("score"))
    path = content.groupBy("host", "path").agg(F.sum("pages").alias("pages"), F.max("pages").alias("same"), F.sum("score").alias("score")).checkpoint()
    all_pages = path.where("path = -1").select("host", F.col("pages").alias("all_pages"))
    repeated = (F.col("pages") >= LEAST_PAGES) & (F.col("same") > REPEATED * F.col("pages"))
    return (path.where("path <> -1").where((F.col("score") <= 0) | repeated).join(all_pages, "host")
            .where(F.col("pages") >= LEAST_SHARE * F.col("all_pages"))
            .groupBy("host").agg(F.collect_list("path").alias("losing")))


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
            broadcast_rows: int = 50_000) -> DataFrame:
    """(page_id, url, text) of every page: the main text, white space made single spaces.

    Null, empty and textless pages give the empty text; pages without a url
    agree among themselves; repeated rows are kept; an empty table gives no
    rows; other columns are not read.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), F.col(html).cast("string").alias("html"),
                        host.alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (some for batch in batches for some in in_slices(batch, "html")):
            cast = [(host, *ballot) for host, html in zip(*(batch.column(c).to_pylist() for c in ("host", "html")))
                    for ballot in ballots(html or "")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(list(zip(*cast)) or [()] * 5, [pa.string()] + [pa.int64()] * 4)],
                ["host", "page", "path", "content", "score"])

    votes = rows.select("host", "html").mapInArrow(vote, "host string, page long, path long, content long, score long")
    checkpoint_root(pages.sparkSession)
    losing = losing_paths(votes).checkpoint()
    if losing.count() <= broadcast_rows:
        losing = F.broadcast(losing)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (some for batch in batches for some in in_slices(batch, "html")):
            text = list(map(main_text, batch.column("html").to_pylist(), batch.column("losing").to_pylist()))
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"),
                                   "text": pa.array(text, pa.string())})

    kinds = dict(rows.dtypes)
    return rows.join(losing, "host", "left").mapInArrow(
        read, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
