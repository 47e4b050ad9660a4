"""Main text of web pages, by comparing each page with its nearest neighbour.

Pages of a site share their menus, notices and footers.  Every page is paired with the
page of the same host whose URL path is nearest to its own, the two are aligned
line by line by their longest common subsequence, and the lines that they share are
deleted.  Two corrections follow: lines in elements that are never main text
(navigation, forms, adverts, reader comments) go, since neighbours may differ there,
and shared lines inside an article element come back, since a neighbour may carry the
same story.  Where a page without any neighbour has an article element, that is its text.

Elements that are never text are also known by class, id or role.  Such labels say nothing
on the page's frame ("has-sidebar" on the body, "category-social" on an article), so
they are ignored there, and on elements around the article if no article text is left
otherwise.  An article inside another, such as a reader's comment, is judged by its labels.

A line is the text of one block element: markup removed, character references
decoded, white space reduced to single spaces.

Neighbours are found in the global order of (host, path), so a host with very many
pages is spread over tasks like any other.  Only hashes of lines travel to the
neighbour.

Odd input: a null or empty page has empty text; a page without a URL, or alone on its
host, has no neighbour and loses no shared lines; rows that are equal in all three
columns give equal results, one each.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.session import checkpoint_root

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?>[^>\"']+|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-z][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
LABEL = re.compile(r"(?:class|id|role)\s*=\s*[\"']?([^\"'>]*)", re.IGNORECASE)

INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset("article main".split())
FRAME = frozenset("html body main article".split())
# Elements whose end tag may be missing: they end where one of these begins.
PARAGRAPH_ENDS = frozenset(
    "address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre search section summary table ul".split()
)
CELLS, GROUPS = frozenset("td th".split()), frozenset("thead tbody tfoot".split())
ENDED_BY = {
    **{name: frozenset(["p"]) for name in PARAGRAPH_ENDS},
    "li": frozenset("p li".split()), "dt": frozenset("p dt dd".split()), "dd": frozenset("p dt dd".split()),
    "td": CELLS, "th": CELLS, "tr": CELLS | {"tr"}, **{name: CELLS | GROUPS | {"tr"} for name in GROUPS},
}
# Nothing outside these ends with an element inside them.
ENCLOSING = frozenset("ol ul dl table td th button article section aside nav main body".split())
NEVER_TEXT = frozenset("nav header footer aside form button select menu dialog head".split())
NEVER_TEXT_LABELS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer header menu modal nav navbar navigation newsletter notice popup promo related share sidebar "
    "social sponsored subscribe".split()
)


def main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and ``n_chars`` of every page."""
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")
    ).withColumn("page_key", F.xxhash64("page_id", "url", "html"))
    located = rows.where("url IS NOT NULL").select(
        F.try_parse_url("url", F.lit("HOST")).alias("host"),
        F.coalesce(F.try_parse_url("url", F.lit("PATH")), F.lit("")).alias("path"),
        "page_key", "html",
    )
    lines = located.where("host IS NOT NULL").mapInArrow(
        _line_hashes, "host string, path string, page_key bigint, lines array<bigint>"
    )
    return (
        rows.join(nearest_lines(lines.dropDuplicates(["page_key"])), "page_key", "left")
        .select("page_id", "url", "html", "nearest")
        .mapInArrow(_main_text, "page_id bigint, url string, text string, n_chars bigint")
    )


def nearest_lines(pages: DataFrame) -> DataFrame:
    """For each ``page_key``, the lines of the page with the nearest path on its host."""
    checkpoint_root(pages.sparkSession)
    order = ["host", "path", "page_key"]
    ranged = pages.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    page = F.struct(*order, "lines")
    within = Window.partitionBy("part").orderBy(*order)
    inner = ranged.select(
        "part", page.alias("page"), F.lag(page).over(within).alias("before"), F.lead(page).over(within).alias("after")
    )
    at_edge = F.col("before").isNull() | F.col("after").isNull()
    # Two pages for each part at most.
    across = Window.orderBy("part", "page.host", "page.path", "page.page_key")
    edges = inner.where(at_edge).select(
        "page",
        F.coalesce("before", F.lag("page").over(across)).alias("before"),
        F.coalesce("after", F.lead("page").over(across)).alias("after"),
    )

    def closeness(other: str) -> Column:
        """How many leading folders the paths share; null on another host."""
        equal = F.zip_with(F.split("page.path", "/"), F.split(f"{other}.path", "/"), lambda a, b: a.eqNullSafe(b))
        differs = F.array_position(equal, F.lit(False))
        return F.when(
            F.col(f"{other}.host") == F.col("page.host"), F.when(differs > 0, differs - 1).otherwise(F.size(equal))
        )

    both = inner.where(~at_edge).select("page", "before", "after").unionByName(edges)
    after_is_nearer = F.coalesce(closeness("after"), F.lit(-1)) > F.coalesce(closeness("before"), F.lit(-1))
    nearest = F.when(after_is_nearer, F.col("after")).otherwise(F.col("before"))
    return both.withColumn("other", nearest).where("other.host = page.host").select(
        "page.page_key", F.col("other.lines").alias("nearest")
    )


def page_lines(page: str, unlabelled: frozenset[int] = frozenset()) -> list[tuple[str, bool | None]]:
    """The page's lines; true if in an article, false if in an element that is never text.

    Labels are ignored on the elements that begin at the positions ``unlabelled``.
    """
    lines: list[tuple[str, bool | None]] = []
    pieces: list[str] = []
    opened: list[tuple[str, bool | None, int | None]] = []  # with the position of labelled elements
    around: list[int] | None = None  # the labelled elements around the least hidden article
    kind = None

    def end_line() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            lines.append((text, kind))
        pieces.clear()

    at = 0
    for match in MARKUP.finditer(page):
        pieces.append(page[at : match.start()])
        at = match.end()
        name = (match[3] or "").lower()
        if name == "br":
            pieces.append(" ")
        if not name or name in VOID or name in INLINE:
            continue
        end_line()
        if not match[2]:
            del opened[_still_open(name, [other for other, *_ in opened]) :]
            kind = opened[-1][1] if opened else None
            framed = name in FRAME and not (name == "article" and any(other == name for other, *_ in opened))
            labelled = not framed and match.start() not in unlabelled and _is_labelled(match[4])
            if name in ARTICLE and not any(other in NEVER_TEXT for other, *_ in opened):
                hiding = [start for *_, start in opened if start is not None]
                if hiding and (around is None or len(hiding) < len(around)):
                    around = hiding
            opened.append((name, _kind(name, labelled, kind), match.start() if labelled else None))
        elif any(name == other for other, *_ in opened):
            while opened.pop()[0] != name:
                pass
        kind = opened[-1][1] if opened else None
    pieces.append(page[at:])
    end_line()
    if around and not any(kind for _, kind in lines):
        return page_lines(page, unlabelled | frozenset(around))
    return lines


def _still_open(name: str, opened: list[str]) -> int:
    """How many of the ``opened`` elements go on when an element ``name`` begins."""
    ended, count = ENDED_BY.get(name, ()), len(opened)
    for i in reversed(range(len(opened))):
        if opened[i] in ended:
            count = i
        elif opened[i] in ENCLOSING:
            break
    return count


def _is_labelled(attributes: str) -> bool:
    labels = {label for found in LABEL.findall(attributes) for label in re.split(r"[\s_-]+", found.lower())}
    return bool(labels & NEVER_TEXT_LABELS)


def _kind(name: str, labelled: bool, outer: bool | None) -> bool | None:
    if name in NEVER_TEXT or labelled:
        return False
    return True if name in ARTICLE and outer is not False else outer


def common_lines(lines: list[int], others: list[int]) -> set[int]:
    """Positions in ``lines`` of a longest common subsequence with ``others``.

    Bit-parallel: after each other line, a zero in the row marks a position where the
    subsequence grows.
    """
    where: dict[int, int] = {}
    for i, line in enumerate(lines):
        where[line] = where.get(line, 0) | 1 << i
    full = (1 << len(lines)) - 1
    rows = [full]
    for other in others:
        hit = rows[-1] & where.get(other, 0)
        rows.append((rows[-1] + hit | rows[-1] - hit) & full)
    found, i, j = set(), len(lines) - 1, len(others)
    while i >= 0 and j:
        if rows[j] >> i & 1:
            i -= 1
        elif rows[j - 1] >> i & 1:
            found.add(i)
            i, j = i - 1, j - 1
        else:
            j -= 1
    return found


def extract(page: str, nearest: list[int] | None) -> str:
    lines = page_lines(page)
    if nearest is None and any(kind for _, kind in lines):
        return "\n".join(text for text, kind in lines if kind)
    shared = common_lines([_hash(text) for text, _ in lines], nearest or [])
    return "\n".join(
        text for i, (text, kind) in enumerate(lines) if kind is not False and (kind or i not in shared)
    )


def _hash(line: str) -> int:
    data = line.encode("utf-8", "surrogatepass")
    return zlib.crc32(data) << 31 | zlib.adler32(data) >> 1


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = [[_hash(text) for text, _ in page_lines(page.as_py() or "")] for page in batch.column(3)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(lines, pa.list_(pa.int64()))], names=["host", "path", "page_key", "lines"]
        )


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [extract(page.as_py() or "", nearest.as_py()) for page, nearest in zip(batch.column(2), batch.column(3))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )
