"""Main text of web pages: a tree-structured model of content and boilerplate over the DOM.

Every element and every run of text is a node that is either content or boilerplate. A node's
own features give evidence, and a potential ties it to its parent. Sum-product messages, first
from the leaves to the root, then back, give each node's exact probability of being content.
All potentials are counted from labelled pages.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from math import exp, log
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"  # closes itself, unlike the elements below
    r"|<(script|style|template|noscript|textarea|select|svg|iframe)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?/][^>]*+>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_MARK = re.compile(r"""\bdata-content=["']([01])""")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: An element of the first kind ends when one of the second begins within the same parent.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
#: What a new element of the kinds above doesn't close beyond.
BOUNDS = frozenset("ul ol dl table tbody thead tfoot body html article section div main aside nav header footer".split())
#: Parts of class names, ids and roles that tell something of an element.
HINTS = (
    "comment advert ads ad banner promo sponsor cookie consent notice popup modal newsletter subscribe sidebar menu nav "
    "breadcrumb footer header share social related widget login search pagination copyright article content post entry "
    "story main body text"
).split()


class Node(NamedTuple):
    parent: int  # index of the parent, -1 for the root
    features: tuple[str, ...]
    text: str | None  # of a run of text; None for an element
    label: bool | None  # content or not, on labelled pages


def _hints(attributes: str) -> tuple[str, ...]:
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
    words = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))
    return tuple(f"hint:{h}" for h in HINTS if h in words or h + "s" in words)


def _text_features(text: str, linked: int) -> tuple[str, ...]:
    words = text.count(" ") + 1
    size = "word" if words < 4 else "phrase" if words < 12 else "sentence" if words < 40 else "paragraph"
    return f"size:{size}", f"linked:{2 * linked > len(text)}", f"stop:{text[-1] in '.!?:'}"


def parse(page: str) -> list[Node]:
    """Elements and runs of text in page order, each after its parent.

    A run of text ends where a block element begins or ends; inline elements and line breaks
    don't end it. Scripts, styles and form fields hold no text. Unclosed and misnested elements end
    with their parent.
    """
    nodes = [Node(-1, ("tag:root",), None, None)]
    stack: list[tuple[str, int]] = [("root", 0)]  # open elements; an inline one has its block's index
    labels = [None]
    pieces: list[str] = []
    linked = links = 0

    def end_run() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                at = stack[-1][1]
                nodes.append(Node(at, _text_features(text, linked), text, nodes[at].label))
            pieces.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal links
        if any(tag not in INLINE for tag, _ in stack[depth:]):
            end_run()
        links -= sum(tag == "a" for tag, _ in stack[depth:])
        del stack[depth:]

    def add_text(raw: str) -> None:
        nonlocal linked
        text = html.unescape(raw) if "&" in raw else raw
        pieces.append(text)
        if links:
            linked += len(text)

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            add_text(page[at : token.start()])
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if token[2]:  # an end tag
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    close(depth)
                    break
            continue
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif tag not in VOID and not token[4].endswith("/"):
                links += tag == "a"
                stack.append((tag, stack[-1][1]))
            continue
        ends = CLOSES.get(tag, set()) | {"p"}  # every block ends an open paragraph
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in ends:
                close(depth)
                break
            if stack[depth][0] in BOUNDS:
                break
        end_run()
        if tag in VOID:
            continue
        mark = _MARK.search(token[4]) if "data-content" in token[4] else None
        parent = stack[-1][1]
        nodes.append(
            Node(parent, (f"tag:{tag}", *_hints(token[4])), None, mark[1] == "1" if mark else nodes[parent].label)
        )
        stack.append((tag, len(nodes) - 1))
    add_text(page[at:])
    end_run()
    return nodes


class ContentModel:
    """Log potentials: `own[feature]` for content over boilerplate, `tie[parent][child]` for a link."""

    def __init__(self, pages: Iterable[str]):
        """Count the potentials from pages that mark their content.

        data-content="1" on an element marks it and what it holds as content, "0" as
        boilerplate; the rest of the page is boilerplate.
        """
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        total, ties = [0, 0], [[1.0, 1.0], [1.0, 1.0]]
        for page in pages:
            nodes = parse(page)
            for node in nodes:
                state = bool(node.label)
                total[state] += 1
                seen[state].update(node.features)
                if node.parent >= 0:
                    ties[bool(nodes[node.parent].label)][state] += 1
        share = lambda state, f: (seen[state][f] + 0.5) / (total[state] + 1)
        self.own = {f: log(share(1, f) / share(0, f)) for f in seen[0] | seen[1]}
        self.tie = [[n / sum(row) for n in row] for row in ties]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """The log odds of each node being content, given the whole page."""
        (stay0, up0), (down1, stay1) = self.tie
        own = self.own
        belief = [sum(own.get(f, 0.0) for f in node.features) for node in nodes]
        to_parent = [0.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):  # children before parents
            odds = exp(min(max(belief[i], -50.0), 50.0))
            to_parent[i] = log((down1 + stay1 * odds) / (stay0 + up0 * odds))
            belief[nodes[i].parent] += to_parent[i]
        for i in range(1, len(nodes)):  # parents before children
            odds = exp(min(max(belief[nodes[i].parent] - to_parent[i], -50.0), 50.0))
            belief[i] += log((up0 + stay1 * odds) / (stay0 + down1 * odds))
        return belief

    def extract(self, page: str | None) -> str:
        """The content's runs of text in page order, with an empty line between them."""
        nodes = parse(page or "")
        odds = self.marginals(nodes)
        return "\n\n".join(n.text for n, o in zip(nodes, odds) if n.text is not None and o > 0)


def labelled_pages(pages: int = 400, seed: int = 5) -> Iterator[str]:
    """Pages made up for training: common layouts with filler words, their content marked."""
    pick = random.Random(seed)
    words = lambda least, most: " ".join("x" * pick.randint(1, 9) for _ in range(pick.randint(least, most)))
    sentence = lambda: words(3, 60) + pick.choice([".", ".", ".", "!", "?", ""])
    linked = lambda: f"<li><a href='/'>{words(1, 5)}</a></li>"
    content = (
        lambda: f"<p>{sentence()}</p>", lambda: f"<p>{sentence()}</p>", lambda: f"<p>{sentence()}</p>",
        lambda: f"<h{pick.randint(1, 4)}>{words(1, 12)}</h2>", lambda: f"<ul>{''.join(f'<li>{sentence()}</li>' for _ in range(3))}</ul>",
        lambda: f"<blockquote><p>{sentence()}</p></blockquote>", lambda: f"<p><b>{words(1, 12)}.</b><br>{sentence()}</p>",
        lambda: f"<p>{sentence()} <a href='/'>{words(1, 3)}</a> {sentence()}</p>", lambda: f"<div>{sentence()}</div>",
        lambda: f"<figure><img src='x'><figcaption>{sentence()}</figcaption></figure>",
        lambda: f"<table><tr><td>{words(1, 4)}</td><td>{words(1, 4)}</td></tr></table>", lambda: f"<pre>{words(3, 30)}</pre>",
    )
    fill = lambda: pick.choice([sentence(), f"<p>{sentence()}</p><p>{sentence()}</p>", f"<ul>{linked()}{linked()}{linked()}</ul>"])
    boxes = (
        "nav", "header", "footer", "aside", "form", "nav class='menu'", "ul class='nav'", "div class='ad'", "div class='ads banner'",
        "div id='advert'", "div class='cookie-notice'", "div class='consent popup'", "div class='newsletter subscribe'", "div class='sidebar'",
        "section class='comments'", "div id='comments'", "div class='comment'", "ol class='comment-list'", "div class='share social'",
        "div class='related'", "div class='widget'", "div class='breadcrumb'", "div class='notice'", "div class='promo sponsor'",
        "div id='footer'", "div id='header'", "div class='login'", "div class='pagination'", "p class='copyright'",
    )
    frames = (
        "article", "article", "article class='post'", "main", "div class='content'", "div class='post-content'", "div class='entry'",
        "section class='story'", "div id='main'", "div class='article-body'", "div",
    )

    def box() -> str:
        kind = pick.choice(boxes)
        return f"<{kind} data-content=\"0\">{fill()}</{kind.split()[0]}>"

    for _ in range(pages):
        frame = pick.choice(frames)
        inside = [pick.choice(content)() for _ in range(pick.randint(2, 12))]
        if pick.random() < 0.3:
            inside.insert(pick.randint(1, len(inside)), box())
        bare = pick.random() < 0.2  # no element of its own around the content
        body = "".join(inside) if bare else f"<{frame} data-content=\"1\">{''.join(inside)}</{frame.split()[0]}>"
        around = [box() for _ in range(pick.randint(0, 6))]
        around.insert(pick.randint(0, len(around)), body)
        wrap = "{}" if bare else pick.choice(["{}", "{}", "<div>{}</div>", "<div id='page'><div>{}</div></div>"])
        head = f"<html><head><title>{words(2, 9)}</title></head><body data-content='{int(bare)}'>"
        yield f"{head}{wrap.format(''.join(around))}</body></html>"


def main_text(page: Column, model: ContentModel | None = None) -> Column:
    """The main text of a column of whole HTML pages; empty for null, empty or text-free pages."""
    model = model or ContentModel(labelled_pages())

    def of_pages(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(model.extract, na_action=None).astype(object)

    return F.pandas_udf(of_pages, "string")(page)


def extract_pages(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """The id and url of every page with its main text and the text's length in code points."""
    return pages.select(F.col(id_col), F.col(url_col), main_text(F.col(html_col)).alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
