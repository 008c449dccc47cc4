"""Main text of web pages by wrapper induction.

Pages of a host share a template.  One page per host and layout serves as the pattern; simple tree
matching aligns every other page with it.  Blocks whose text stays the same across the aligned pages
are template, and the slots that vary are content.  Only parts that vary from page to page but are
no content either (menus, adverts, comments, forms) are known by their markup and left out before.
"""

from __future__ import annotations

import html
import re
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.workspace import materialize

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd "
                   "mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr"
                   .split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("script style title textarea noscript template iframe object svg canvas math "
                   "select button audio video head".split())
RAW = frozenset("script style title textarea iframe".split())
OUTSIDE = frozenset("nav aside footer menu dialog".split())
# Class names and roles of parts that are never content, not even inside an article.
INSERTED = frozenset(
    "ad ads advert adverts advertisement adsbygoogle sponsored comments comment-list comments-area "
    "comment-form comment-respond disqus login-form signup-form search-form newsletter-form "
    "subscribe-form".split())
# Those of parts around an article; within one, the same names belong to its own sections.
AROUND = INSERTED | frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar masthead footer site-footer pagination "
    "pager toolbar widget related related-posts share sharing newsletter popup modal "
    "contentinfo complementary".split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table article section div body html".split())
MAX_DEPTH = 200
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)"
                 r"((?:=\s*(?:\"[^\"]*\"|'[^']*')?|[^>=])*+)>|<[/a-zA-Z!?][^<>]*\Z", re.S)
NAMED = re.compile(r"(?:^|[\s\"'])(?:class|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*.?true", re.I)
MIN_PAGES = 5
CONSTANT_SHARE = 0.8


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


HEADLINE = _hash("h1")


class Page:
    """The blocks of a page's content with the elements around them.

    `blocks` holds (element, text); `names`, `labels` and `parents` describe the elements.
    """

    def __init__(self, source: str | None):
        self.names, self.labels, self.parents = ["html"], ["html"], [0]
        self.marked, self.holds = [0], [True]  # marked: 2 never the article, 1 unless it holds it
        self.stack, self.buffer, self.links, self.buffer_links = [0], [], 0, 0
        self.found: list[tuple[int, str, bool]] = []
        self._read(source or "")
        self.blocks = self._article()

    def _read(self, source: str) -> None:
        at = 0
        while True:
            tag = TAG.search(source, at)
            self._text(source[at:tag.start() if tag else len(source)])
            if not tag:
                break
            at = tag.end()
            if not tag[2]:
                continue
            name = tag[2].lower()
            if tag[1]:
                self._end(name)
                continue
            self._start(name, tag[3])
            if name in RAW:
                close = re.compile(f"</{name}", re.I).search(source, at)
                at = close.start() if close else len(source)
        self._flush()

    def _text(self, text: str) -> None:
        if text and self.marked[self.stack[-1]] < 3:
            self.buffer.append(text)
            if self.links:
                self.buffer_links += len(text)

    def _flush(self) -> None:
        if self.buffer:
            text = " ".join(html.unescape("".join(self.buffer)).split())
            if text:
                self.found.append((self.stack[-1], text, 2 * self.buffer_links > len(text)))
            self.buffer, self.buffer_links = [], 0

    def _start(self, name: str, attributes: str) -> None:
        if name in INLINE and not attributes:
            if name == "br":
                self.buffer.append(" ")
            return
        if name in INLINE and name != "span":
            self.links += name == "a"
            return
        mark, inside = 0, any(self.names[x] == "article" for x in self.stack)
        if attributes:
            given = {w for v in NAMED.findall(attributes) for w in v.strip("\"'").lower().split()}
            mark = 1 if given & (INSERTED if inside else AROUND) else 0
            if HIDDEN.search(attributes):
                mark = 2
        if name in INLINE and not mark:
            return
        self._flush()
        closed = CLOSED_BY.get(name, ())
        for depth in range(len(self.stack) - 1, 0, -1):
            open_name = self.names[self.stack[depth]]
            if open_name == "p" and name not in INLINE or open_name in closed:
                del self.stack[depth:]
            elif open_name in SCOPES:
                break
        if name in VOID:
            return
        inside = any(self.names[x] == "article" for x in self.stack)
        if name in UNREAD:
            mark = 3
        elif name in OUTSIDE or name == "header" and not inside:
            mark = 2
        elif name == "form":
            mark = max(mark, 1)
        elif name in ("body", "main") or name == "article" and not inside:
            mark = 0 if mark < 2 else mark
        parent = self.stack[-1]
        if name in ("article", "main", "h1") and not mark:
            for x in self.stack:
                self.holds[x] = True
        self.names.append(name)
        self.labels.append(name)
        self.parents.append(parent)
        self.marked.append(3 if self.marked[parent] == 3 else mark)
        self.holds.append(False)
        if len(self.stack) < MAX_DEPTH or mark:
            self.stack.append(len(self.names) - 1)

    def _end(self, name: str) -> None:
        if name == "a":
            self.links = max(0, self.links - 1)
        if name in INLINE and name != "span":
            return
        for depth in range(len(self.stack) - 1, 0, -1):
            open_name = self.names[self.stack[depth]]
            if open_name == name:
                self._flush()
                del self.stack[depth:]
                return
            if name in ("p", "li", "span") and open_name in SCOPES:
                return

    def _article(self) -> list[tuple[int, str]]:
        """All blocks but those of parts left out, and of lists of links around the articles and the
        main part."""
        outside, within = [False], [False]
        for x in range(1, len(self.names)):
            up = self.parents[x]
            outside.append(outside[up] or self.marked[x] > 1
                           or self.marked[x] == 1 and not self.holds[x])
            within.append(within[up] or self.names[x] in ("article", "main"))
        return [(x, text) for x, text, linked in self.found
                if not outside[x] and (within[x] or not linked)]

    def layout(self) -> int:
        """Tells templates of one host apart: the kinds of elements that hold its blocks."""
        return _hash(" ".join(sorted({self.names[self.parents[x]] for x, _ in self.blocks})))

    def tree(self) -> tuple[list[int], list[int], list[int]]:
        """(parents, labels, texts) of the blocks and the elements around them, in page order; an
        element without text of its own has text 0, one with several a node for each."""
        order, parents, labels, texts = {0: 0}, [0], [_hash("html")], [0]

        def place(x: int) -> int:
            chain = []
            while x not in order:
                chain.append(x)
                x = self.parents[x]
            for y in reversed(chain):
                order[y] = len(parents)
                parents.append(order[self.parents[y]])
                labels.append(_hash(self.labels[y]))
                texts.append(0)
            return order[chain[0]] if chain else order[x]

        for x, text in self.blocks:
            up = place(x)
            parents.append(up)
            labels.append(1)
            texts.append(_hash(text))
        return parents, labels, texts


class _Outline:
    """A tree prepared for matching.

    Most elements of a page hold nothing but one text.  Such a chain is told by `chain`, a hash of its
    labels (0 for all other nodes), its `length` and the text at its `end`, so that two lists of
    paragraphs are compared without walking through each pair.
    """

    def __init__(self, parents: list[int], labels: list[int], texts: list[int]):
        self.labels, self.end = np.array(labels), np.array(texts)
        self.chain, self.length = self.labels.copy(), np.ones(len(parents))
        self.below: list[list[int]] = [[] for _ in parents]
        for x in range(1, len(parents)):
            self.below[parents[x]].append(x)
        for x in reversed(range(len(parents))):  # children come after their parent
            if len(self.below[x]) == 1 and self.chain[self.below[x][0]]:
                only = self.below[x][0]
                self.chain[x] = hash((labels[x], int(self.chain[only])))
                self.length[x], self.end[x] = self.length[only] + 1, self.end[only]
            elif self.below[x]:
                self.chain[x] = 0


def align(a: tuple, b: tuple) -> list[tuple[int, int]]:
    """Simple tree matching: the pairs of nodes in the largest order-preserving match of two trees
    that maps children to children.  Among equal matches, equal texts are preferred.

    Two lists of children take one pass over the second for each child of the first, and two bits of
    memory for each pair."""
    one, two, known = _Outline(*a), _Outline(*b), {}
    # Plain Python calls need no stack of their own; the depth is that of the page.
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 2 * min(len(a[0]), len(b[0])) + 1000))

    def weights(x: int, others: np.ndarray) -> np.ndarray:
        """The sizes of the matches of node `x` with each of `others`."""
        found = np.zeros(len(others))
        alike = two.labels[others] == one.labels[x]
        if one.chain[x]:
            same = two.chain[others] == one.chain[x]
            found[same] = 1.5 * one.length[x] - 0.5 * (two.end[others[same]] != one.end[x])
            alike &= ~same
        for at in np.flatnonzero(alike).tolist():
            found[at] = match(x, int(others[at]))
        return found

    def match(x: int, y: int) -> float:
        """The size of the match of two nodes with equal labels; an element has no text of its own."""
        if not one.below[x] or not two.below[y]:
            return 1.5 if a[2][x] == b[2][y] else 1.0
        others = np.array(two.below[y])
        last, up, left = np.zeros(len(others) + 1), [], []
        for child in one.below[x]:
            row = np.zeros(len(others) + 1)
            np.maximum.accumulate(np.maximum(last[1:], last[:-1] + weights(child, others)), out=row[1:])
            up.append(np.packbits(row == last))
            left.append(np.packbits(row[1:] == row[:-1]))
            last = row
        known[x, y] = up, left
        return 1.5 + float(last[-1])

    def bit(row: np.ndarray, at: int) -> int:
        return row[at >> 3] >> (7 - (at & 7)) & 1

    pairs, todo = [], [(0, 0)] if a[1][0] == b[1][0] else []
    while todo:
        x, y = todo.pop()
        pairs.append((x, y))
        if (x, y) not in known and one.below[x] and two.below[y]:
            match(x, y)
        up, left = known.pop((x, y), ((), ()))
        i, j = (len(one.below[x]), len(two.below[y])) if up else (0, 0)
        while i and j:
            if bit(up[i - 1], j):
                i -= 1
            elif bit(left[i - 1], j - 1):
                j -= 1
            else:
                i, j = i - 1, j - 1
                todo.append((one.below[x][i], two.below[y][j]))
    return pairs


def same_article(one: tuple, pattern: tuple, pairs: list[tuple[int, int]]) -> bool:
    """Whether two aligned trees show one article: most blocks are equal, and so is a headline, if
    both have any.  Pages with a long template and different articles differ in their headlines."""
    def headlines(tree: tuple) -> set[int]:
        return {text for up, text in zip(tree[0], tree[2]) if text and tree[1][up] == HEADLINE}

    equal = sum(one[2][x] != 0 and one[2][x] == pattern[2][y] for x, y in pairs)
    ours, theirs = headlines(one), headlines(pattern)
    return (2 * equal > sum(text != 0 for text in one[2])
            and (not ours or not theirs or bool(ours & theirs)))


TREE = "parents array<int>, labels array<long>, texts array<long>"


def induce(pages: DataFrame) -> DataFrame:
    """(host, constants) of `pages` (page_id, host, html): the template blocks of each host as
    (layout, text), by 64-bit hashes of the texts.

    Every distinct text counts once, however many pages show it.  A block is template when at least
    CONSTANT_SHARE of the texts aligned with the pattern, and MIN_PAGES of them, show it unchanged;
    copies and near copies of the pattern don't count, since they share its article too.
    """
    def outline(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for host, source in zip(frame["host"], frame["html"]):
                page = Page(source)
                if page.blocks:
                    rows.append((host, page.layout(), *page.tree()))
            yield pd.DataFrame(rows, columns=["host", "layout", "parents", "labels", "texts"])

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            same: dict[tuple, int] = defaultdict(int)
            for row in frame.itertuples(index=False):
                one = tuple(x.tolist() for x in (row.parents, row.labels, row.texts))
                pattern = tuple(x.tolist() for x in row.pattern_tree)
                if one[2] == pattern[2]:
                    continue
                pairs = align(one, pattern)
                if same_article(one, pattern, pairs):
                    continue
                same[row.host, row.layout, 0] += 1
                for text in {one[2][x] for x, y in pairs if one[2][x] == pattern[2][y]}:
                    same[row.host, row.layout, text] += text != 0
            yield pd.DataFrame([(*k, n) for k, n in same.items()],
                               columns=["host", "layout", "text", "pages"])

    trees = materialize(pages.select("host", "html").mapInPandas(
        outline, f"host string, layout long, {TREE}").groupBy("host", "layout", "texts").agg(
            F.min(F.struct("parents", "labels")).alias("shape"))
        .select("host", "layout", "shape.parents", "shape.labels", "texts"), "page_trees")
    tree = F.struct("parents", "labels", "texts")
    patterns = materialize(trees.groupBy("host", "layout").agg(
        F.min_by(tree, F.xxhash64("texts")).alias("pattern")), "page_patterns")
    paired = trees.join(patterns, ["host", "layout"]).select(
        "host", "layout", "parents", "labels", "texts",
        F.array(F.col("pattern.parents").cast("array<long>"), "pattern.labels", "pattern.texts")
        .alias("pattern_tree"))
    counts = materialize(paired.mapInPandas(
        compare, "host string, layout long, text long, pages long")
        .groupBy("host", "layout", "text").agg(F.sum("pages").alias("pages")), "template_counts")
    aligned = counts.where("text = 0").select("host", "layout", F.col("pages").alias("aligned"))
    constant = (F.col("pages") >= MIN_PAGES) & (F.col("pages") >= CONSTANT_SHARE * F.col("aligned"))
    return materialize(counts.where("text <> 0").join(aligned, ["host", "layout"]).where(constant)
                       .groupBy("host").agg(F.collect_set(F.struct("layout", "text"))
                                            .alias("constants")), "page_templates")


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of `pages` (page_id, url, html).

    `text` is the content's blocks in page order, one per line, with character references decoded
    and white space within a block made one space; n_chars counts its code points.  Null, empty and
    textless pages give an empty text; pages without a host form one host; repeated rows come back
    each time.  Broken markup is read as browsers do, as far as the end of the page.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][^:/]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"), host.alias("host"))
    templates = induce(rows)

    @F.pandas_udf("string")
    def article(sources: pd.Series, constants: pd.Series) -> pd.Series:
        texts = []
        for source, known in zip(sources, constants):
            page = Page(source)
            if known is not None and len(known) and page.blocks:
                layout = page.layout()
                fixed = {c["text"] for c in known if c["layout"] == layout}
                page.blocks = [b for b in page.blocks if _hash(b[1]) not in fixed]
            texts.append("\n".join(text for _, text in page.blocks))
        return pd.Series(texts, dtype=object)

    found = rows.join(templates, "host", "left").select(
        "page_id", "url", article("html", "constants").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(f"{data_dir}/pages.parquet"))
