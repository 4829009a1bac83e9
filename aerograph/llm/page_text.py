"""Main text of web pages from a probabilistic model of the page tree.

Block elements and the runs of text between them are nodes of a tree.  Each is
either main text or page furniture.  The length and links of a text speak for one
or the other, and so does the state of the parent.  How a parent sways a node
depends on the node's tag and class names: a paragraph follows its parent, an
advert does not.  Sum-product messages, first from the leaves up and then from the root
down, give every node's exact probability under the whole page.  All tables of
the model are counted from labelled pages, which this module composes.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter, defaultdict
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerograph.llm.text_arrays import with_columns
from aerograph.sources.tables import read_table

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head iframe noscript script select style svg template textarea title".split())
RAW = set("iframe script style textarea title".split())       # hold no tags, so they last until their own end tag
# A start tag in a row's second set ends an open element of its first.
CLOSES = [({"p"}, set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                      "main nav ol p pre section table ul".split())),
          ({"li"}, {"li"}), ({"dt", "dd"}, {"dt", "dd"}), ({"td", "th"}, {"td", "th", "tr"}), ({"tr"}, {"tr"}),
          ({"option"}, {"option"})]
BLOCK = "|".join(sorted(CLOSES[0][1] | set("body center dd dt html li tbody td th tr".split())))
# What class names, ids and roles hint at; the first match counts.  See ``hint_of``.
HINTS = {name: re.compile(rf"(?<![a-z])(?:{words})", re.I) for name, words in {
    "comments": "comment|respond|repl(?:y|ies)|disqus|discussion|reader",
    "advert": "ads?(?![a-z])|advert|sponsor|promo|banner|outbrain",
    "notice": "cookie|consent|notice|gdpr|newsletter|subscribe|signup|popup|modal|alert|paywall",
    "menu": "nav|menu|breadcrumb|toolbar|tabs|pagination|pager|skip",
    "side": "side|widget|related|recommend|popular|trending|rail|aside|share|social|tags?(?![a-z])",
    "edge": "foot|head(?:er)?(?![a-z])|masthead|copyright|legal|logo|top-?bar",
    "main": "article|content|post|entry|story|main|body|text"}.items()}
# Names that tell what an element holds, is about or looks like, not what it is.
ASIDES = re.compile(r"(?:has|with|without|no|is|show|hide|tag|category|topic|format|status|type)[-_].|.*[-_](?:open|closed|enabled|disabled)$", re.I)
SMOOTH = 5.0             # added to every count of a sign, as layouts vary more than the labelled pages
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>[^<>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*+)>|[^<]+|<",
                   re.S)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


def matched_ends(page: str, tag: str) -> dict[int, int]:
    """Where each element of one tag that has an end tag ends, by the end of its start tag."""
    open_, ends = [], {}
    for match in re.finditer(rf"<(/?){tag}(?![\w-])[^>]*>", page, re.I):
        if not match[1]:
            if tag != "svg" or not match[0].endswith("/>"):
                open_.append(match.end())
        elif open_:
            ends[open_.pop()] = match.end()
    return ends


def hidden_end(page: str, at: int, tag: str, parent: str, ends: dict[str, dict[int, int]]) -> int:
    """Where a hidden element ends whose start tag ends at ``at``; ``ends`` keeps the ``matched_ends`` of the page.

    Without an end tag, one that may hold tags ends with its parent or at the next block tag.
    """
    if tag in RAW or tag == "head":
        end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
        return end.end() if end else at if tag == "head" else len(page)
    if tag not in ends:
        ends[tag] = matched_ends(page, tag)
    if at in ends[tag]:
        return ends[tag][at]
    end = re.compile(rf"</?(?:{BLOCK})(?![\w-])|</{re.escape(parent or 'body')}\s*>", re.I).search(page, at)
    return end.start() if end else len(page)


def hint_of(tag: str, names: str) -> str:
    """The key of ``HINTS`` that fits an element's names, or "none".

    The names of the whole page's body say nothing about its parts.  An article or main
    element that calls itself main text is taken at its word, whatever else it is called.
    """
    said = [name for name in " ".join("".join(x) for x in NAMES.findall(names)).split() if not ASIDES.match(name)]
    if not said or tag in ("html", "body"):
        return "none"
    if tag in ("article", "main") and HINTS["main"].match(said[0]):
        return "main"
    return next((hint for hint, words in HINTS.items() if words.search(" ".join(said))), "none")


def page_tree(page: str) -> tuple[list[int], list[list[str]], list[str | None]]:
    """Parent, signs (its kind first) and text (None for elements) of each node, in page order."""
    parents, signs, texts = [-1], [["root"]], [None]
    stack: list[tuple[str, int]] = [("", 0)]       # open block elements and their nodes
    opened: Counter[str] = Counter()               # how many of each tag are open
    pieces: list[str] = []
    linked, links = 0, 0
    ends: dict[str, dict[int, int]] = {}
    at = 0

    def flush() -> None:
        nonlocal pieces, linked
        text = " ".join("".join(pieces).split())
        if text:
            words = text.count(" ") + 1
            parents.append(stack[-1][1])
            signs.append(["text", f"length {min(words.bit_length(), 6)}", f"links {round(2 * linked / max(len(text), linked))}",
                          f"sentence {text[-1] in '.!?:;'}"])
            texts.append(text)
        pieces, linked = [], 0

    while match := TOKEN.match(page, at):
        at = match.end()
        closing, tag, names = match.groups()
        if tag is None:
            raw = match[0]
            if raw[0] != "<" or raw == "<":
                pieces.append(html.unescape(raw))
                linked += len(raw) if links else 0
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if closing else 1
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            continue
        flush()
        if closing:
            if opened[tag]:
                last = ""
                while last != tag:
                    last = stack.pop()[0]
                    opened[last] -= 1
                links = 0
            continue
        if tag in HIDDEN:
            if tag != "svg" or not names.endswith("/"):
                at = hidden_end(page, at, tag, stack[-1][0], ends)
            continue
        for open_, starts in CLOSES:
            if stack[-1][0] in open_ and tag in starts:
                opened[stack.pop()[0]] -= 1
        if tag in VOID:
            continue
        parents.append(stack[-1][1])
        signs.append([f"{tag} {hint_of(tag, names)}"])
        texts.append(None)
        opened[tag] += 1
        stack.append((tag, len(parents) - 1))
    flush()
    return parents, signs, texts


def kinds_of(kind: str) -> tuple[str, str, str]:
    """A kind of node and the wider ones that stand in where it was never seen."""
    return kind, "any " + kind.partition(" ")[2], "any"


class PageModel:
    """Probabilities of signs given a node's state, and of its state given its kind and its parent's state."""

    def __init__(self, pages: list[tuple[str, str]]):
        """``pages``: each page with the word that marks its main text."""
        moves = defaultdict(lambda: [[0.3, 0.1], [0.1, 0.3]])
        seen = [Counter(), Counter()]
        for page, mark in pages:
            parents, signs, texts = page_tree(page)
            # An element counts as main text if it holds any.
            states = [int(mark in (text or "")) for text in texts]
            for i in range(len(parents) - 1, 0, -1):
                states[parents[i]] |= states[i]
            for i in range(len(parents)):
                seen[states[i]].update(signs[i][1:])
                if i:
                    for kind in kinds_of(signs[i][0]):
                        moves[kind][states[parents[i]]][states[i]] += 1
        self.moves = {kind: [[x / sum(row) for x in row] for row in rows] for kind, rows in moves.items()}
        kinds = [defaultdict(float), defaultdict(float)]
        for state in (0, 1):
            for sign, n in seen[state].items():
                kinds[state][sign.split()[0]] += n
        every = set(seen[0]) | set(seen[1])
        # A page without any furniture that was seen before is main text.
        self.root = (sum(1 for page, mark in pages if mark in page) + 1) / (len(pages) + 2)
        counted = {s: tuple((seen[k][s] + SMOOTH) / (kinds[k][s.split()[0]] + SMOOTH * len(every)) for k in (0, 1))
                   for s in every}

        def errors(weight: float) -> int:
            self.signs = {s: (a ** weight, b ** weight) for s, (a, b) in counted.items()}
            return sum((p > 0.5) != (mark in text) for page, mark in pages[::4] for parents, signs, texts in [page_tree(page)]
                       for text, p in zip(texts, self.marginals(parents, signs)) if text)

        # Signs of one text, and texts side by side, are not independent; this weight makes up for it.
        self.weight = min((0.05, 0.1, 0.2, 0.35, 0.6, 1.0), key=errors)
        errors(self.weight)

    def marginals(self, parents: list[int], signs: list[list[str]]) -> list[float]:
        """Probability that each node is main text."""
        moves = [next(self.moves[k] for k in kinds_of(names[0]) if k in self.moves) for names in signs]
        n = len(parents)
        low, high = [1.0] * n, [1.0] * n            # evidence at and below each node
        for i, names in enumerate(signs):
            for name in names[1:]:
                a, b = self.signs.get(name, (1.0, 1.0))
                low[i] *= a / (a + b)
                high[i] *= b / (a + b)
        up0, up1 = [1.0] * n, [1.0] * n
        for i in range(n - 1, 0, -1):
            total = low[i] + high[i]
            a, b = low[i] / total, high[i] / total
            (t00, t01), (t10, t11) = moves[i]
            up0[i], up1[i] = t00 * a + t01 * b, t10 * a + t11 * b
            p = parents[i]
            low[p], high[p] = low[p] * up0[i], high[p] * up1[i]
            if low[p] + high[p] < 1e-100:
                low[p], high[p] = low[p] * 1e100, high[p] * 1e100
        low[0], high[0] = low[0] * (1 - self.root), high[0] * self.root
        out = [high[0] / (low[0] + high[0])] + [0.0] * (n - 1)
        for i in range(1, n):
            p = out[parents[i]]
            (t00, t01), (t10, t11) = moves[i]
            rest0, rest1 = (1 - p) / up0[i], p / up1[i]        # the parent without this child
            a, b = low[i] * (rest0 * t00 + rest1 * t10), high[i] * (rest0 * t01 + rest1 * t11)
            out[i] = b / (a + b)
        return out

    def text(self, page: str) -> str:
        """Main text of a page, one line per block."""
        parents, signs, texts = page_tree(page)
        return "\n".join(t for t, p in zip(texts, self.marginals(parents, signs)) if t and p > 0.5)


def labelled_pages(count: int = 400, seed: int = 7) -> list[tuple[str, str]]:
    """Made-up pages of many layouts; blocks of main text hold the word ``zmain``."""
    rng = random.Random(seed)

    def words(low: int, high: int, mark: str = "") -> str:
        return " ".join([mark] * bool(mark) + ["word"] * rng.randint(low, high))

    def main(low: int, high: int) -> str:
        return words(low, high, "zmain") + rng.choice(["."] * 4 + [""])

    def links(low: int, high: int) -> str:
        return "".join(f'<li><a href="/x">{words(1, 3)}</a></li>' for _ in range(rng.randint(low, high)))

    blocks = [lambda: f"<p>{main(15, 90)}</p>"] * 8 + [lambda: f"<p>{main(0, 12)}</p>"] * 5 + [
        lambda: f"<h2>{words(2, 7, 'zmain')}</h2>", lambda: f"<blockquote><p>{main(8, 30)}</p></blockquote>",
        lambda: f"<ul><li>{main(3, 15)}</li><li>{main(3, 15)}</li></ul>", lambda: f"<pre>{main(5, 30)}</pre>",
        lambda: f"<p>{main(9, 40)} <a href='/y'>{words(1, 4)}</a> {words(4, 20)}.</p>", lambda: f"<div>{main(15, 60)}</div>",
        lambda: f"<table><tr><td>{main(1, 9)}</td><td>{main(1, 9)}</td></tr></table>"]
    inner = [lambda: f'<div class="ad">{words(3, 20)}.</div>', lambda: f'<div class="share"><ul>{links(2, 4)}</ul></div>',
             lambda: f'<aside class="related"><h3>{words(1, 3)}</h3><ul>{links(2, 5)}</ul></aside>',
             lambda: f'<div class="newsletter"><form><p>{words(4, 12)}.</p><button>{words(1, 2)}</button></form></div>']
    outer = inner + [
        lambda: f"<nav><ul>{links(3, 9)}</ul></nav>", lambda: f"<header><div class='logo'>{words(1, 3)}</div></header>",
        lambda: f'<div id="sidebar"><h3>{words(1, 3)}</h3><p>{words(5, 25)}.</p><ul>{links(2, 6)}</ul></div>',
        lambda: f'<div class="cookie-notice"><p>{words(8, 30)}.</p><button>{words(1, 1)}</button></div>',
        lambda: f'<div class="menu">{links(3, 7)}</div>', lambda: f"<form><label>{words(1, 3)}</label><input></form>",
        lambda: f"<aside><p>{words(5, 30)}.</p></aside>"]
    ends = [lambda: f"<footer>&copy; {words(3, 25)}.</footer>", lambda: f"<footer><p>{words(3, 15)}</p><ul>{links(2, 5)}</ul></footer>",
            lambda: f'<div class="footer">{words(3, 15)}.</div>']

    def comments() -> str:
        kind = rng.choice(['<section class="comments">{}</section>', '<div id="comments">{}</div>', '<ol class="comment-list">{}</ol>'])
        one = rng.choice(['<div class="comment"><p>{}</p></div>', '<article class="comment"><p>{}</p></article>', "<li>{}</li>"])
        return kind.format(f"<h3>{words(1, 2)}</h3>" + "".join(one.format(words(3, 50) + ".") for _ in range(rng.randint(1, 6))))

    frames = ["<article>{}</article>"] * 3 + ["<main>{}</main>", "<main><article>{}</article></main>", "<div>{}</div>",
              '<div class="post-content">{}</div>', '<div id="content"><div class="entry">{}</div></div>',
              '<section class="article-body">{}</section>', "<table><tr><td>{}</td></tr></table>", "{}"]
    pages = []
    for _ in range(count):
        body = [rng.choice(blocks)() for _ in range(rng.randint(1, 14))]
        for _ in range(rng.choice([0, 0, 1, 2])):
            body.insert(rng.randint(0, len(body)), rng.choice(inner)())
        if rng.random() < 0.7:
            body.insert(0, f"<h1>{words(2, 12, 'zmain')}</h1>")
        if rng.random() < 0.2:
            body.append(comments())
        parts = [rng.choice(outer)() for _ in range(rng.randint(0, 4))] + [rng.choice(frames).format("".join(body))]
        parts += [comments()] * (rng.random() < 0.3) + [rng.choice(outer)()] * (rng.random() < 0.4)
        pages.append((f"<html><head><title>x</title></head><body>{''.join(parts)}{rng.choice(ends)()}</body></html>", "zmain"))
    return pages


@lru_cache(maxsize=1)
def trained_model() -> PageModel:
    """The model of the composed pages, fitted once per process."""
    return PageModel(labelled_pages())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by line ends.  Null and empty pages, and pages without main text,
    have an empty text.
    """
    def compute(_, column: pa.Array) -> list:
        model = trained_model()
        texts = [model.text(page) if page else "" for page in column.to_pylist()]
        return [texts, pa.array(map(len, texts), pa.int64())]

    fields = [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return with_columns(pages, "html", fields, compute).drop("html")
