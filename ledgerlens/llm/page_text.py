"""Extract the main text of web pages by the layout that a host's pages share.

Every page scores its containers and votes for the best one's path, made of
tags and classes with numbers blotted out.  The votes of a host's pages settle
one path, and each page is then read again at that path.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import broadcast_if_small
from ledgerlens.session import materialize

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.S)
_CLASS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements whose content is no text, that never have content, and that end a block of text.
_RAW = {"script", "style", "noscript", "template", "textarea", "svg", "iframe", "title", "select", "object", "canvas"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_CONTAINER = {"article", "body", "center", "div", "main", "section", "td"}
_BLOCK = _CONTAINER | set("address aside blockquote dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li nav ol p pre summary table tbody tfoot th thead tr ul".split())
# Elements that a new one of their kind closes.
_CLOSES = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "option": {"option"}}
# Elements, classes and roles that hold page furniture rather than the article.
_ASIDE = {"nav", "header", "footer", "aside", "button", "dialog", "menu"}
_FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|menu|nav|navbar|navigation|breadcrumbs?|sidebar|widget|related|"
    r"recommended|share|sharing|social|comments?|disqus|replies|respond|footer|header|masthead|newsletter|subscribe|signup|login|search|popup|modal|complementary|contentinfo)(?=$|[\s_-])", re.I)


# Names that tell of an element's surroundings ("has-sidebar"), not of itself, and those of articles.
_ABOUT = re.compile(r"(?:^|\s)(?:has|with|without|no|is)[-_]\S+", re.I)
_ARTICLE = re.compile(r"^(?:article|\w+\.(?:\S*[.\s])?(?:article|post|entry|story|hentry)(?:$|[.\s-]))", re.I)


class Block(NamedTuple):
    """A run of text in container ``inside`` (-1: none); ``linked`` are its characters in links."""

    text: str
    inside: int
    linked: int
    in_form: bool


class Layout:
    """The containers of a page, each by the one around it and its place in a tree of labels.

    A place is told by the one above it and a label, so that deep pages take no
    more memory than their elements.
    """

    def __init__(self) -> None:
        self.around: list[int] = []
        self.place: list[int] = []
        self._places: dict[tuple[int, str], int] = {}
        self._labels: list[tuple[int, str]] = []

    def below(self, place: int, label: str) -> int:
        """The place of an element with this label inside ``place`` (-1: the page)."""
        found = self._places.setdefault((place, label), len(self._labels))
        if found == len(self._labels):
            self._labels.append((place, label))
        return found

    def path(self, place: int) -> str:
        """Labels from the page down to a place."""
        labels = []
        while place >= 0:
            place, label = self._labels[place]
            labels.append(label)
        return "\n".join(reversed(labels))

    def find(self, path: str) -> int | None:
        """The outermost article on the way to a path's end, or the end itself; None where the page lacks the path."""
        place, article = -1, None
        for label in path.split("\n"):
            place = self._places.get((place, label))
            if place is None:
                return None
            if article is None and _ARTICLE.match(label):
                article = place
        return place if article is None else article

    def within(self, place: int) -> list[bool]:
        """Whether each container is at a place or inside one there."""
        out: list[bool] = []
        for around, mine in zip(self.around, self.place):
            out.append(mine == place or around >= 0 and out[around])
        return out


class _Open(NamedTuple):
    """An open element; ``inside`` is the container that it is or stands in."""

    tag: str
    place: int
    aside: bool
    inside: int
    link: bool
    form: bool


def read_page(page: str | None) -> tuple[list[Block], Layout]:
    """Text blocks outside page furniture, and the page's containers.

    A form is furniture too, unless most of the page's text stands in forms.
    """
    page, at = page or "", 0
    stack: list[_Open] = []
    layout, parts, linked = Layout(), [], 0
    blocks: list[Block] = []
    outside = _Open("", -1, False, -1, False, False)

    def end_block() -> None:
        nonlocal linked
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                above = stack[-1] if stack else outside
                blocks.append(Block(text, above.inside, linked, above.form))
            parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        above = stack[-1] if stack else outside
        if text and not above.aside:
            parts.append(text)
            if above.link:
                linked += len(text)

    while found := _TOKEN.search(page, at):
        add(page[at : found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if tag in _BLOCK:
            end_block()
        elif tag == "br":
            add(" ")
        if found[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if stack[depth].tag in _CONTAINER and tag not in _BLOCK:
                    break
            continue
        if tag in _RAW:
            close = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
            continue
        if tag in _VOID or found[3].endswith("/") and tag not in _BLOCK:
            continue
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth].tag in _CLOSES.get(tag, ()):
                del stack[depth:]
                break
            if stack[depth].tag in _BLOCK:
                break
        names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _CLASS.finditer(found[3])} if found[3] else {}
        above = stack[-1] if stack else outside
        aside = above.aside or tag in _ASIDE or tag not in ("html", "body") and any(_FURNITURE.search(_ABOUT.sub(" ", v)) for v in names.values())
        place, inside = above.place, above.inside
        if tag in _BLOCK:
            place = layout.below(place, tag + "".join("." + re.sub(r"\d+", "#", c) for c in sorted(names.get("class", "").split())))
        if tag in _CONTAINER:
            layout.around.append(inside)
            layout.place.append(place)
            inside = len(layout.place) - 1
        stack.append(_Open(tag, place, aside, inside, above.link or tag == "a", above.form or tag == "form"))
    add(page[at:])
    end_block()
    in_forms = sum(len(b.text) for b in blocks if b.in_form)
    if 2 * in_forms <= sum(len(b.text) for b in blocks):
        blocks = [b for b in blocks if not b.in_form]
    return blocks, layout


def best_path(blocks: list[Block], layout: Layout) -> str | None:
    """Path of the container with most text of its own outside links; the one around it gets half of it."""
    score: Counter[int] = Counter()
    for block in blocks:
        own = max(0, len(block.text) - 2 * block.linked)
        if block.inside >= 0:
            score[block.inside] += own
            if layout.around[block.inside] >= 0:
                score[layout.around[block.inside]] += own / 2
    best = max(score.items(), key=lambda s: (s[1], -s[0]), default=(0, 0))
    return layout.path(layout.place[best[0]]) if best[1] > 0 else None


def main_text(page: str | None, path: str | None) -> str:
    """Blocks inside the containers at ``path``, or in the article around them; a page without it is read at its own best path."""
    blocks, layout = read_page(page)
    for wanted in (path, best_path(blocks, layout)):
        place = None if wanted is None else layout.find(wanted)
        if place is not None:
            within = layout.within(place)
            if found := [b.text for b in blocks if b.inside >= 0 and within[b.inside]]:
                return "\n".join(found)
    return "\n".join(b.text for b in blocks)


def page_texts(pages: DataFrame, page_id: str = "page_id", url: str = "url", body: str = "html") -> DataFrame:
    """Main text of every page.

    Returns per row: the id, the url, ``text`` (blocks joined by line breaks,
    empty for a null or empty page) and ``n_chars``.  Pages with a null url
    count as one host; a host whose votes tie takes the first path in order.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.col(body).alias("html"), host.alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes: Counter[tuple[str, str]] = Counter()
        for batch in batches:
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                if path := best_path(*read_page(page)):
                    votes[host, path] += 1
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in votes], pa.string()), pa.array([k[1] for k in votes], pa.string()), pa.array(list(votes.values()), pa.int64())], names=["host", "path", "votes"])

    votes = rows.select("host", "html").mapInArrow(vote, "host string, path string, votes long").groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    winners = materialize(votes.groupBy("host").agg(F.min_by("path", F.struct(-F.col("votes"), F.col("path"))).alias("path")), "layouts")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p, w) for p, w in zip(batch["html"].to_pylist(), batch["path"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=[page_id, url, "text", "n_chars"])

    kind = pages.schema[page_id].dataType.simpleString()
    return rows.join(broadcast_if_small(winners, 200_000), "host", "left").select("id", "url", "html", "path").mapInArrow(extract, f"`{page_id}` {kind}, `{url}` string, text string, n_chars long")
