"""The main text of web pages, without what surrounds it.

Markup settles most of it: scripts, styles, forms, menus, footers, sidebars and
elements whose class, id or role names them as adverts, notices or comments go,
and the text of a page's article (or ``main``) stays whole. Pages that mark no
article are compared with all others of their host: the word streams of a group
of pages are put together and their suffixes sorted, so that long runs of words
found on more than one page lie side by side. Runs that several groups have are
found by their hashes. All those runs are boilerplate; what only one page says
is its text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.llm.frames import saved, slices
from arenalake.llm.words import mixed, powers

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>",
    re.S | re.I,
)
DROPPED = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "iframe", "noscript", "svg", "template"}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "ol", "p", "pre", "section", "summary", "table",
    "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Whole names that, as an element's class, id or role, mark it as no part of the text.
ASIDE = frozenset("""
    ad ads advert adverts advertisement advertisements ad-banner ad-container ad-slot ad-unit ad-wrapper adsbygoogle sponsored
    sponsored-content promo banner cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice consent notice notices
    newsletter newsletter-signup subscribe popup modal sidebar comment comments comment-list comments-area comments-section replies
    share share-bar share-buttons social social-links social-share related related-articles related-links related-posts nav navbar
    navigation menu breadcrumb breadcrumbs footer site-footer page-footer search search-form contentinfo complementary
""".split())
LABEL = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Labels that go on, such as cookie-popup or newsletter_box.
ASIDE_BEGINS = re.compile(r"(?:ad|advert|cookie|comments?|consent|newsletter|popup|sponsored)-|commentlist")
ADVERTS = ("ad", "sponsored", "promo")
WORDING = {"a", "abbr", "b", "cite", "code", "em", "i", "mark", "q", "strong", "sub", "sup", "time", "u"}  # parts of a sentence
QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
HIDDEN = re.compile(r"(?<![\w-])hidden(?![\w-])", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
REGIONS = ("article", "main")
TEASER, SHORT = 3, 400  # an article is a teaser where so many times its text, and more than so many signs, stand outside
# What an element's start tag ends (the outermost of these), unless it stands in a newer one of the second group.
CELLS = ("td", "th", "caption")
ROWS = (*CELLS, "tr")
TABLE_PARTS = (*ROWS, "tbody", "thead", "tfoot")
ENDS = {
    "li": (("li",), ("ul", "ol", "menu", "table", *REGIONS)),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl", "table", *REGIONS))),
    **dict.fromkeys(("td", "th"), (CELLS, ("table",))),
    "tr": (ROWS, ("table",)),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (TABLE_PARTS, ("table",))),
}
PARAGRAPH = (("p",), ("button", "iframe", "noscript", "select", "svg", "template"))
FENCES = ("table", *CELLS, *REGIONS)  # an end tag inside them ends nothing outside


def _labelled_aside(name: str, attributes: str) -> bool:
    """Whether its labels say that an element is no part of the text, or that it isn't shown."""
    if name in HEADINGS:
        return False
    for values in LABEL.findall(attributes):
        for label in "".join(values).lower().replace("_", "-").split():
            if (label in ASIDE or ASIDE_BEGINS.match(label)) and (name not in WORDING or label.startswith(ADVERTS)):
                return True
    return "hidden" in attributes.lower() and bool(HIDDEN.search(QUOTED.sub("", attributes)))


class _Open:
    """The elements open at one place of a page, outermost first."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.sides: list[int] = []  # those that are no part of the text, as indices
        self.places: dict[str, list[int]] = {}
        self.blocks: list[int] = []

    def last(self, names: tuple[str, ...]) -> int:
        return max((self.places[n][-1] for n in names if self.places.get(n)), default=-1)

    def start(self, name: str, side: bool) -> None:
        at = len(self.names)
        self.names.append(name)
        self.places.setdefault(name, []).append(at)
        if side:
            self.sides.append(at)
        if name in BLOCKS or name in DROPPED:
            self.blocks.append(at)

    def cut(self, at: int) -> None:
        while len(self.names) > at:
            self.places[self.names.pop()].pop()
        for some in (self.sides, self.blocks):
            while some and some[-1] >= at:
                some.pop()

    def make_room(self, name: str) -> None:
        """End what HTML ends where an element of this name starts."""
        if self.places.get("p") and (name in BLOCKS or name in DROPPED) and name not in PARAGRAPH[1]:
            self._end_any(*PARAGRAPH)
        if name in ENDS:
            self._end_any(*ENDS[name])

    def _end_any(self, names: tuple[str, ...], within: tuple[str, ...]) -> None:
        fence = self.last(within)
        ended = [self.places[n][-1] for n in names if self.places.get(n) and self.places[n][-1] > fence]
        if ended:
            self.cut(min(ended))

    def end(self, name: str) -> None:
        """End the newest element of this name, with all in it, if the end tag can reach it."""
        at = self.last((name,))
        if name in REGIONS or name == "table":
            fence = -1
        elif name in BLOCKS or name in DROPPED:
            fence = self.last(("table",) if name in TABLE_PARTS else FENCES)
        else:
            fence = self.blocks[-1] if self.blocks else -1
        if at > fence:
            self.cut(at)


def _read(page: str, kept: dict[int, str]) -> tuple[dict[str, list[str]], set[str], dict[int, str]]:
    """The blocks of each region and of the whole body (""), the regions that the
    text has, and where the dropped elements start that hold a region, with their names.
    Those in ``kept`` are not dropped."""
    found: dict[str, list[str]] = {"article": [], "main": [], "": []}
    seen: set[str] = set()
    holders: dict[int, str] = {}
    starts: list[int] = []  # of the dropped elements that are open
    now, text = _Open(), []

    def close() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block:
            for region in REGIONS:
                if now.places.get(region):
                    found[region].append(block)
            found[""].append(block)

    at = 0
    for tag in TOKEN.finditer(page):
        if not now.sides and tag.start() > at:
            text.append(page[at: tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or name in ("html", "body"):
            continue
        if name in BLOCKS or name in DROPPED:
            close()
        elif name == "br" and not now.sides:
            text.append(" ")
        if tag[2]:
            now.end(name)
            continue
        now.make_room(name)
        if name in VOID:
            continue
        inside = now.last(REGIONS) >= 0
        # An article within the text may be a reader's comment; the outermost one never is.
        side = tag.start() not in kept and (inside and name == "article" or name not in REGIONS) and (
            name in DROPPED or name == "header" and not inside or _labelled_aside(name, tag[4]))
        if side:
            close()
        del starts[len(now.sides):]
        if name in REGIONS and not side:
            if not now.sides:
                seen.add(name)
            # An article in a sidebar or menu is a teaser, but no page has its main part there.
            holders.update((start, now.names[i]) for i, start in zip(now.sides, starts)
                           if name == "main" or now.names[i] == "form" or now.names[i] not in DROPPED)
        now.start(name, side)
        if side:
            starts.append(tag.start())
    if not now.sides:
        text.append(page[at:])
        close()
    return found, seen, holders


def blocks_of(page: str) -> tuple[bool, list[str]]:
    """Whether the page marks its article, and the text blocks of it (or of the
    whole body), character references decoded and white space made uniform.

    An element that looks like no part of the text stays if it holds the page's
    only article or its main part: then it is the frame of the page. Beside a main part
    only a form is such a frame. A page that says far more outside its article, which
    may then be a teaser, counts as one that marks none."""
    found, seen, holders = _read(page, {})
    if "main" in seen:
        holders = {start: name for start, name in holders.items() if name == "form"}
    if holders and "article" not in seen:
        whole, regions, _ = _read(page, holders)
        if "main" in seen:
            return True, whole["main"]
        region = next(r for r in REGIONS if r in regions)
        if "main" in regions or sum(map(len, whole[region])) >= sum(map(len, found[""])):
            return True, whole[region]
    for region in REGIONS:
        if region in seen:
            own, whole = (sum(map(len, found[r])) for r in (region, ""))
            if region == "article" and "main" in seen:
                whole = sum(map(len, found["main"]))
            if whole - own <= max(TEASER * own, SHORT):
                return True, found[region]
    return False, found[""]


def repeated_runs(words: np.ndarray, page: np.ndarray, run: int) -> np.ndarray:
    """Which words lie in a run of at least ``run`` words that another page has too.

    The suffixes are ranked by their first ``run`` words, by doubling; those of
    equal rank stand side by side, and a rank found on two pages starts a repeated run.
    """
    n = len(words)
    covered = np.zeros(n + 1, np.int64)
    if n:
        rank, width = np.unique(words, return_inverse=True)[1] + 1, 1
        while width < run:
            step = min(width, run - width)
            later = np.zeros(n, np.int64)
            later[: n - step] = np.where(page[step:] == page[: n - step], rank[step:], 0)
            rank = np.where((rank > 0) & (later > 0), np.unique(rank * (n + 2) + later, return_inverse=True)[1] + 1, 0)
            width += step
        suffixes = np.lexsort((page, rank))
        ranks, pages = rank[suffixes], page[suffixes]
        edges = np.flatnonzero(np.diff(ranks, prepend=-1))
        last = np.append(edges[1:], n) - 1
        shared = np.repeat((ranks[edges] > 0) & (pages[edges] != pages[last]), last - edges + 1)
        begins = suffixes[shared]
        np.add.at(covered, begins, 1)
        np.add.at(covered, np.minimum(begins + run, n), -1)
    return np.cumsum(covered)[:n] > 0


def _unique_words(words: list[str], covered: np.ndarray, run: int) -> Iterator[str]:
    """The words of a block without its repeated runs. A shorter repeated stretch
    only goes if it is the whole block: else it belongs to the sentence beside it."""
    edges = [0, *(np.flatnonzero(np.diff(covered)) + 1), len(words)]
    for a, b in zip(edges, edges[1:]):
        if not covered[a] or b - a < min(run, len(words)):
            yield from words[a:b]


def _words(pages: pa.Table) -> tuple[list[list[list[str]]], list[str], np.ndarray]:
    """The words of each block of each page, all of them in a row, and their pages' indices."""
    split = [[block.split() for block in page] for page in pages["blocks"].to_pylist()]
    words = [w for page in split for block in page for w in block]
    return split, words, np.repeat(np.arange(len(split)), [sum(map(len, page)) for page in split])


def run_hashes(words: list[str], page: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of ``run`` words within a page begin, and the hash of each."""
    n = max(0, len(words) - run + 1)
    own = {w: int.from_bytes(blake2b(w.encode(), digest_size=8).digest(), "little") for w in set(words)}
    hashes, total = np.array([own[w] for w in words], np.uint64), np.zeros(n, np.uint64)
    for i, power in enumerate(powers(run)):
        total += hashes[i: i + n] * power
    begins = np.flatnonzero(page[:n] == page[len(page) - n:])
    return begins, mixed(total[begins]).view(np.int64)


def _distinct_runs(run: int):
    def distinct(pages: pa.Table) -> pa.Table:
        _, words, owner = _words(pages)
        hashes = np.unique(run_hashes(words, owner, run)[1])
        return pa.table({"host": pa.array([pages["host"][0].as_py()] * len(hashes), pa.string()),
                         "part": pa.array([pages["part"][0].as_py()] * len(hashes), pa.int64()), "run": hashes})

    return distinct


def _unique_text(run: int):
    def keep(pages: pa.Table, elsewhere: pa.Table) -> pa.Table:
        split, words, owner = _words(pages)
        codes = np.unique(np.array(words, object), return_inverse=True)[1] if words else np.empty(0, np.int64)
        covered, at, texts = repeated_runs(codes, owner, run), 0, []
        if len(elsewhere):
            begins, hashes = run_hashes(words, owner, run)
            for begin in begins[np.isin(hashes, elsewhere["run"].to_numpy())]:
                covered[begin: begin + run] = True
        for page in split:
            kept = []
            for block in page:
                left = " ".join(_unique_words(block, covered[at: at + len(block)], run))
                at += len(block)
                if left:
                    kept.append(left)
            texts.append("\n\n".join(kept))
        return pages.select(["page_id", "url"]).append_column("text", pa.array(texts, pa.string()))

    return keep


def main_text(
    pages: DataFrame, html_column: str = "html", key: str = "page_id", url: str = "url",
    run: int = 8, group_pages: int = 256,
) -> DataFrame:
    """The main text of every page: ``page_id, url, text``, its blocks joined by blank lines.

    A null or empty page gives an empty text, and so does one without any
    text. Rows are never merged, whatever repeats; other columns are ignored.
    Pages that mark no article are read in groups of about ``group_pages`` of one
    host, so a host holding most pages is spread over many tasks; what repeats
    is told over the whole host, however many groups it has.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 2):
                marked, blocks = zip(*map(blocks_of, batch.column(2).fill_null("").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(marked), pa.array(blocks, pa.list_(pa.string()))],
                    names=["page_id", "url", "marked", "blocks"])

    kind = pages.schema[key].dataType.simpleString()
    rows = pages.select(pages[key].alias("page_id"), pages[url].cast("string").alias("url"),
                        pages[html_column].cast("string").alias("html"))
    read_pages = saved(rows.mapInArrow(read, f"page_id {kind}, url string, marked boolean, blocks array<string>"))
    marked = read_pages.where("marked").select("page_id", "url", F.array_join("blocks", "\n\n").alias("text"))

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    others = read_pages.where(~F.col("marked")).withColumn("host", host)
    sizes = saved(others.groupBy("host").agg(F.ceil(F.count("*") / group_pages).alias("groups")))
    grouped = saved(
        others.join(sizes, "host").withColumn("part", F.pmod(F.xxhash64("page_id", "url"), "groups"))
        .select("page_id", "url", "blocks", "host", "part", "groups"))
    # A page is in one group only, so a run that two groups have is on two pages.
    runs = saved(grouped.where("groups > 1").groupBy("host", "part").applyInArrow(_distinct_runs(run), "host string, part long, run long"))
    several = runs.groupBy("host", "run").agg(F.count("*").alias("groups")).where("groups > 1").drop("groups")
    unique = grouped.groupBy("host", "part").cogroup(runs.join(several, ["host", "run"]).groupBy("host", "part")).applyInArrow(
        _unique_text(run), f"page_id {kind}, url string, text string")
    return marked.unionByName(unique)
