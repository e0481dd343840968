"""Main text of web pages by tag-path ratios.

The blocks of one article share a path from the root of the page, while menus,
teasers and notices have paths of their own. So text length and punctuation are
gathered per path, not per block: a one-word paragraph counts with its long
neighbours. The ratios are smoothed in page order, fused into one score per
path, and the paths above a threshold give the content.

Article tags and class names weigh these scores but decide nothing alone, as
teaser cards are articles too and a wrapper of the whole page may be named after
its sidebar. An article counts by the share of the page's text that it holds, and
a name that speaks against a part is ignored where nearly all text lies in it.

Headings and lists of links say little by themselves, so they follow what they
belong to: a heading or headline stays with the content right below it, and links
listed inside the article element that holds most of the page's text are its sources.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold no article text, and words that mostly mark such parts in class, id and role.
LEFT_OUT = frozenset("nav footer aside script style noscript template iframe object svg math canvas button select textarea dialog menu head title audio video".split())
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "disclaimer discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo "
    "promotion related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
ARTICLE = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("ul ol dl table tbody thead tr blockquote figure".split())  # a heading can stand above these
PARAGRAPH_ENDS = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？…]")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A tag with its attributes. A quoted value can be of any length and hold ">"; without its closing quote it ends at the next ">".
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>""")
NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
RAW_TEXT_END = {tag: re.compile(f"(?i)</{tag}") for tag in ("script", "style", "textarea", "title", "noscript", "iframe")}

# A path is content when its weighted score reaches this share of the page's mean.
SHARE = 0.2
NAMED = 0.01  # weight of a part whose name or tag speaks against it
OVERRULED = 5  # such a part is content all the same when it holds this many times the text of all others
ARTICLE_WEIGHT = 1000.0  # to the power of an article's share of the page's text, less that of a mere card
CARD = 1 / 3
LEAST_ARTICLE = 5e4  # an article counts against named parts like a paragraph of 120 characters at least
OUTSIDE = 0.3  # weight of text outside an article that holds all other text


class _Blocks:
    """Splits a page into blocks of text, each with its path and its link text.

    Elements with the same tags above them share a path unless their marks differ:
    ``article``, the words that speak against a part, or none.
    """

    def __init__(self):
        self.paths: dict[tuple[int, str, str], int] = {}  # (path above, tag, mark), in the order of their numbers from 1
        self.open: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]  # tag, path, left out, in an article
        # Left out is 0 for text that is read, -1 for text that is not, and in a header outside an article the path around it.
        self.headers: list[tuple[int, str, int]] = []  # text of such headers: number of the block that follows, text, path around
        self.count: dict[str, int] = defaultdict(int)
        self.text: list[str] = []
        self.links = self.link_chars = 0
        self.blocks: list[tuple[str, int, int]] = []

    def end_block(self):
        if self.text:
            text = " ".join("".join(self.text).split())
            _, path, left_out, _ = self.open[-1]
            if text and not left_out:
                self.blocks.append((text, path, min(self.link_chars, len(text))))
            elif text and left_out > 0:
                self.headers.append((len(self.blocks), text, left_out))
            self.text = []
        self.link_chars = 0

    def read(self, html: str):
        """Walk the page once; what an unclosed comment, script or tag swallows is no text."""
        at = 0
        while (start := html.find("<", at)) >= 0:
            self.add_text(html[at:start])
            if html.startswith("<!--", start):
                end = html.find("-->", start + 4)
                at = end + 3
            elif html[start + 1 : start + 2] in ("!", "?"):
                end = html.find(">", start)
                at = end + 1
            elif tag := TAG.match(html, start):
                end = at = tag.end()
                name = tag[2].lower()
                if tag[1]:
                    self.end_tag(name)
                else:
                    self.start_tag(name, tag[3])
                    if name in RAW_TEXT_END:
                        closing = RAW_TEXT_END[name].search(html, at)
                        end = at = closing.start() if closing else -1
            elif re.match("</?[a-zA-Z]", html[start : start + 3]):
                end = html.find(">", start)
                at = end + 1
            else:
                self.text.append("<")
                end = at = start + 1
            if end < 0:
                self.end_block()
                return
        self.add_text(html[at:])
        self.end_block()

    def add_text(self, raw: str):
        if raw:
            data = unescape(raw) if "&" in raw else raw
            self.text.append(data)
            if self.links:
                self.link_chars += len(data)

    def start_tag(self, tag: str, attributes: str):
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            self.links += tag == "a"
            return
        if self.count["p"] and tag in PARAGRAPH_ENDS:
            self.close_element("p")
        if self.open[-1][0] == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            self.close_element(tag)
        self.end_block()
        if tag in EMPTY:
            return
        around, path, left_out, in_article = self.open[-1]
        in_article = in_article or tag in ARTICLE
        names = " ".join(NAMES.findall(attributes)) if attributes else ""
        words = {w.lower() for w in WORD.findall(names)} if names and tag not in ("html", "body", "article", "main") else set()
        named = words & LEFT_OUT_NAMES
        if "related" in named and words & {"work", "works"}:  # a section of a paper, not a list of teasers
            named -= {"related"}
        if tag in LEFT_OUT or named and left_out:
            left_out = -1
        elif tag == "header" and not in_article and not left_out:
            left_out = -1 if named or around in ("", "html", "body") else path
        mark = " ".join(sorted(named)) or ("article" if tag in ARTICLE else "form" if tag == "form" else "")
        self.open.append((tag, self.paths.setdefault((path, tag, mark), len(self.paths) + 1), left_out, in_article))
        self.count[tag] += 1

    def end_tag(self, tag: str):
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
        else:
            self.end_block()
            self.close_element(tag)

    def close_element(self, tag):
        if self.count[tag]:
            self.end_block()
            while True:
                last = self.open.pop()[0]
                self.count[last] -= 1
                if last == tag:
                    break


def _smoothed(values: list[float]) -> list[float]:
    padded = [values[0], *values, values[-1]]
    return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]


def _weights(paths: list[tuple[int, str, str]], text: dict[int, float]) -> tuple[list[float], list[float], list[bool]]:
    """Two weights of each path, one that compares parts of the page and one for text inside an article, and whether it lies in the main article.

    ``text`` is how much text each path holds, weighted by how much it reads like prose.
    """
    named, article = [0], [0]  # the innermost part around a path whose name speaks against it, and the innermost article
    for path, (above, _, mark) in enumerate(paths, 1):
        named.append(path if mark not in ("", "article") else named[above])
        article.append(path if mark == "article" else 0 if mark else article[above])
    held: dict[tuple[int, int], float] = defaultdict(float)
    for path, amount in text.items():
        held[named[path], article[path]] += amount
    parts: dict[int, float] = defaultdict(float)
    for (part, within), amount in held.items():
        parts[part] += max(amount, LEAST_ARTICLE) if within else amount
    ignored = set()
    largest = max(parts, key=parts.get)
    if parts[largest] > OVERRULED * parts[0]:
        while largest:
            ignored.add(largest)
            largest = named[paths[largest - 1][0]]
    against, article = [False], [0]
    for path, (above, _, mark) in enumerate(paths, 1):
        against.append(against[above] or named[path] == path and path not in ignored)
        article.append(0 if against[path] else path if mark == "article" else article[above])
    inside = [0.0 if against[path] else text.get(path, 0.0) for path in range(len(paths) + 1)]
    for path in range(len(paths), 0, -1):
        inside[paths[path - 1][0]] += inside[path]
    share = [amount / inside[0] if inside[0] else 0.0 for amount in inside]
    most = max((share[a] for a in article if a), default=0.0)
    part = [NAMED if n else 1.0 if a else OUTSIDE**most for n, a in zip(against, article)]
    main = [a > 0 and share[a] > 0.5 and paths[a - 1][1] == "article" for a in article]
    return part, [ARTICLE_WEIGHT ** (share[a] - CARD) if a else 1.0 for a in article], main


def main_text(html: str) -> str:
    """The article's blocks in page order, one a line; empty if there are none."""
    page = _Blocks()
    page.read(html)
    blocks = page.blocks
    if not blocks:
        return ""
    count, chars, marks, linked = (defaultdict(int) for _ in range(4))
    for text, path, link_chars in blocks:
        count[path] += 1
        chars[path] += len(text) - link_chars
        marks[path] += len(PUNCTUATION.findall(text)) if not link_chars else 0
        linked[path] += link_chars
    length = _smoothed([chars[path] / count[path] for _, path, _ in blocks])
    punctuation = _smoothed([marks[path] / count[path] for _, path, _ in blocks])
    score = defaultdict(float)
    for (_, path, _), a, b in zip(blocks, length, punctuation):
        score[path] += (a * (1 + b)) ** 0.5 / count[path]
    read = {path: chars[path] for path in count if linked[path] <= chars[path]}
    if not read:
        return ""
    paths = list(page.paths)
    part, article, main = _weights(paths, {path: n * (n / count[path]) * (1 + marks[path] / count[path]) for path, n in read.items()})
    least = SHARE * sum(part[path] * score[path] * n for path, n in read.items()) / sum(read.values())
    content = {path for path in count if (part[path] * article[path] * score[path] >= least if path in read else main[path])}
    return "\n".join(_with_headings(page, paths, content, part))


def _with_headings(page: _Blocks, paths: list[tuple[int, str, str]], content: set[int], part: list[float]) -> list[str]:
    """The blocks of the content paths in page order, with the headings and headers right above them."""
    kept: list[str] = []  # from the last block to the first
    headers = list(page.headers)
    below = 0  # path around the content that follows, if the next block that is no heading is content
    for number in range(len(page.blocks) - 1, -1, -1):
        text, path, link_chars = page.blocks[number]
        above, tag, _ = paths[path - 1] if path else (0, "", "")
        heads = tag in HEADINGS and above and above == below and part[path] > NAMED and 2 * link_chars <= len(text)
        if path in content or heads:
            kept.append(text)
        if path in content:
            while above and tag not in HEADINGS and paths[above - 1][1] in LISTS:
                above = paths[above - 1][0]
            below = above
        elif not heads:
            below = 0
        while headers and headers[-1][0] >= number:
            following, text, around = headers.pop()
            if following == number and around == below:
                kept.append(text)
    return kept[::-1]


def with_main_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of each whole page; a null or empty page has an empty text.

    A column named ``out`` is replaced, all others pass through.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py() or "") for page in batch], pa.string())

    return pages.withColumn(out, extract(F.col(html)))
