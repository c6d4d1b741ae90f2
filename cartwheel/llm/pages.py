"""Extract the main text of web pages by the container that a host's pages agree on."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.llm.storage import read_table, saved

CONTAINERS = frozenset("html body main article section div table tbody tr td center".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are never main text.
SKIPPED = frozenset("aside button dialog footer head iframe menu nav noscript object script select style svg template textarea title".split())
#: Class names, ids and roles that mark other matter. Every part of a name must fit, as themes also name
#: whole pages and articles after what stands beside them (content-sidebar-wrap, no-comments, category-social).
_OTHER = r"(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|comment(?:form|list)|consent|cookies?|copyright|disqus|footer|masthead|menu|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|reply|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)"
_PLACE = r"(?:area|articles|bar|bottom|box|buttons|container|form|icons|inner|left|links|list|main|posts?|primary|right|secondary|section|signup|site|slot|thread|top|unit|wrap|wrapper|\d+)"
SKIPPED_NAMES = re.compile(rf"(?:{_PLACE}[_-]+)*{_OTHER}(?:[_-]+(?:{_OTHER}|{_PLACE}))*", re.IGNORECASE)
#: Names of a site's header. Articles have headers of their own, so a name like post-header doesn't count.
HEADER_NAME = re.compile(r"(?:(?:site|top|global)[_-]*)?header(?:[_-]*(?:area|bar|container|inner|wrap|wrapper|\d+))*", re.IGNORECASE)
#: Paths within an article.
ARTICLE = re.compile(r"/(?:article|main)\b|\.(?:article|entry|h-?entry|post|story)\b")
#: Elements that end open ones before them, as closing tags are optional there, and the elements that shield outer ones.
ENDED = {"td": "td th", "th": "td th", "tr": "td th tr", "tbody": "td th tr tbody thead", "li": "li", "dt": "dt dd", "dd": "dt dd"}
SHIELDS = frozenset("table ul ol dl".split())
#: Elements nested more deeply stand side by side, as in browsers.
DEEPEST = 512
#: Elements that no name marks as other matter.
NEVER_SKIPPED = frozenset("html body main article".split())
HEADINGS = frozenset("h1 h2 h3".split())
#: Paths of article and main elements.
MAIN = re.compile(r"/(?:article|main)(?:\.[^/]*)?$")
#: Elements that don't end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())


class Page(HTMLParser):
    """Blocks of text of a page, each with the paths of the containers around it, outermost first.

    A container's path is generalised: tags with their first class, without digits.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, str | None]] = []  # tag, whether skipped, path of a container
        self.marks: list[tuple[int, int]] = []  # of open elements named as other matter: place in open, first block
        self.marked: list[tuple[int, int]] = []  # first block and end of all such elements
        self.headings: set[int] = set()
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        self.feed(html)
        self.close()
        self.end_block()
        self.close_marks(0)
        self.drop_marked()

    def close_marks(self, depth: int) -> None:
        while self.marks and self.marks[-1][0] >= depth:
            self.marked.append((self.marks.pop()[1], len(self.blocks)))

    def drop_marked(self) -> None:
        """Drop what is named as other matter.

        Forms are treated like named elements, as some sites wrap the whole page in one.
        An element with most of the page's prose stays, whatever its name, unless the
        page has an article beside it, or a heading and text come before it, as
        they do before long comments.
        """
        prose = [max(0, len(text) - 2 * linked) for _, text, linked in self.blocks]
        before = [0, *accumulate(prose)]
        dropped: set[int] = set()
        done = 0
        for first, end in sorted(self.marked, key=lambda m: (m[0], -m[1])):
            if end <= done:
                continue
            if 2 * (before[end] - before[first]) > before[-1]:
                earlier = [i for i in range(first) if i not in dropped]
                title = next((i for i in earlier if i in self.headings), first)
                around = self.blocks[first][0]
                beside = any(MAIN.search(path) and path not in around for i in (*earlier, *range(end, len(prose))) if prose[i] for path in self.blocks[i][0])
                if not beside and not any(prose[i] and i not in self.headings for i in earlier if i > title):
                    continue
            dropped.update(range(first, end))
            done = end
        self.blocks = [block for i, block in enumerate(self.blocks) if i not in dropped]

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            if any(tag in HEADINGS for tag, _, _ in self.open):
                self.headings.add(len(self.blocks))
            self.blocks.append((tuple(path for _, _, path in self.open if path), text, self.linked))
        self.parts, self.linked = [], 0

    def skipping(self) -> bool:
        return bool(self.open) and self.open[-1][1]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            if self.open and self.open[-1][0] == tag == "p":
                self.open.pop()
                self.close_marks(len(self.open))
            self.end_implied(ENDED.get(tag, "").split())
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        names = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        outer = next((path for _, _, path in reversed(self.open) if path), "")
        page = tag in ("html", "body")
        within = ARTICLE.search(outer)
        skip = self.skipping() or tag in SKIPPED or (tag == "header" and not within)
        if not skip and (tag == "form" or tag not in NEVER_SKIPPED and self.is_other(names, bool(within))):
            if tag in INLINE:
                self.end_block()
            self.marks.append((len(self.open), len(self.blocks)))
        if len(self.open) >= DEEPEST:
            self.open.pop()
            self.close_marks(len(self.open))
        label = re.sub(r"\d+", "", (names.get("class", "").split() or [""])[0])
        self.open.append((tag, skip, f"{outer}/{tag}{'.' + label if label and not page else ''}" if tag in CONTAINERS else None))

    @staticmethod
    def is_other(names: dict[str, str], within_article: bool) -> bool:
        """Whether a class, id or role marks an element as other matter."""
        every = [n for value in names.values() for n in value.split()]
        return any(SKIPPED_NAMES.fullmatch(n) or (not within_article and HEADER_NAME.fullmatch(n)) for n in every)

    def end_implied(self, tags: list[str]) -> None:
        """Close the open elements that a new one ends, up to the table or list that it belongs to."""
        last = None
        for i in range(len(self.open) - 1, -1, -1) if tags else ():
            if self.open[i][0] in SHIELDS:
                break
            if self.open[i][0] in tags:
                last = i
        if last is not None:
            self.close_marks(last)
            del self.open[last:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if self.marks and self.marks[-1][0] >= i:
                    self.end_block()
                    self.close_marks(i)
                del self.open[i:]
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.skipping():
            self.parts.append(data)
            self.linked += len(data) * any(tag == "a" for tag, _, _ in self.open)

    def scores(self) -> dict[str, float]:
        """Share of the page's prose in each container, less a little for each level further out."""
        found: dict[str, float] = {}
        total = sum(max(0, len(text) - 2 * linked) for _, text, linked in self.blocks) or 1
        for paths, text, linked in self.blocks:
            for path in dict.fromkeys(paths):
                found[path] = found.get(path, 0.0) + max(0, len(text) - 2 * linked) / total
        return {path: share - 0.2 / (1 + path.count("/")) for path, share in found.items() if share > 0}

    def sizes(self) -> dict[str, tuple[int, int]]:
        """Characters in each container, and those of them in links."""
        found: dict[str, tuple[int, int]] = {}
        for paths, text, linked in self.blocks:
            for path in dict.fromkeys(paths):
                chars, links = found.get(path, (0, 0))
                found[path] = chars + len(text), links + linked
        return found

    def text(self, path: str | None) -> str:
        """Blocks within the containers of this path; of the page's best container if it has none such."""
        if not any(path in paths for paths, _, _ in self.blocks):
            scores = self.scores()
            path = max(scores, key=lambda p: (scores[p], p), default=None)
            if path:
                sizes = self.sizes()
                chars, links = sizes[path]
                path = min((p for p, (c, n) in sizes.items() if f"{path}/".startswith(f"{p}/") and 2 * (n - links) <= c - chars), key=len)
        return "\n".join(text for paths, text, _ in self.blocks if path is None or path in paths)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page, from the container path that wins on the page's host.

    Each page scores its containers, the scores are added up by host and path, and
    all pages of the host are then read at the path with the highest sum. So a page
    with little text or a long notice is read like its neighbours. The path is widened to
    the outermost container that adds no more links than text, so headings and leads outside
    the container of the prose stay.

    Returns one row per row of ``pages``: the id column, the url column, ``text``
    (blocks in page order, one per line; empty if there's none) and ``n_chars``. A
    null page is empty. Pages without a readable host vote together.

    Votes are added up before they are exchanged, so a host with most of the pages is no burden.
    """
    host = F.coalesce(F.lower(F.try_parse_url(F.col(url_col), F.lit("HOST"))), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple[str, str], tuple[float | None, int, int]] = {}
            for name, html in zip(batch.column("host").to_pylist(), batch.column("html")):
                page = Page(html.as_py() or "")
                scores = page.scores()
                for path, (chars, links) in page.sizes().items():
                    score, c, n = sums.get((name, path), (None, 0, 0))
                    sums[name, path] = (score or 0.0) + scores[path] if path in scores else score, c + chars, n + links
            found = [(*key, *values) for key, values in sums.items()]
            columns = zip(*found) if found else ((),) * 5
            kinds = (pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["host", "path", "score", "chars", "links"])

    votes = rows.select("host", "html").mapInArrow(vote, "host string, path string, score double, chars long, links long")
    sums = (F.round(F.sum("score"), 6).alias("score"), F.sum("chars").alias("chars"), F.sum("links").alias("links"))
    votes = saved(votes.groupBy("host", "path").agg(*sums), "host-votes")
    best = votes.where("score is not null").groupBy("host").agg(F.max_by(F.struct("path", "chars", "links"), F.struct("score", "path")).alias("best"))
    around = F.concat("best.path", F.lit("/")).startswith(F.concat("path", F.lit("/")))
    texty = 2 * (F.col("links") - F.col("best.links")) <= F.col("chars") - F.col("best.chars")
    wide = votes.join(best, "host").where(around & texty)
    winners = saved(wide.groupBy("host").agg(F.min_by("path", F.length("path")).alias("path")), "host-paths")

    schema = StructType([rows.schema["id"], rows.schema["url"]]).add("text", "string")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(html.as_py() or "").text(path.as_py()) for html, path in zip(batch.column("html"), batch.column("path"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], names=schema.names)

    texts = rows.join(winners, "host", "left").select("id", "url", "html", "path").mapInArrow(read, schema)
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.char_length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read_table(spark, tables_dir, "pages"))
