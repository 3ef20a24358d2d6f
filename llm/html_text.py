"""Main text of web pages, by containers that the pages of a host agree on.

Each page is cut into text blocks, each with the path of its containers: tag
and class names from the outermost in, with digits generalised, so that
pages made from one template have equal paths.  Blocks marked as lying beside
the article (navigation, advertisements, comments and the like) go at once.

A page votes for the path whose direct blocks hold most text outside links,
and headings, leads and sections around that path stay with it.
Containers beside it go only if most pages of the host repeat them with the
same text, or if they hold nothing but links and lie outside any article or
main element.  Spark counts the votes and the repeated containers per host.
"""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import blake2b
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import corpus_table, ship, stored

#: Elements whose content is never text of the page.
_OPAQUE = "script|style|template|noscript|svg|iframe|textarea|select|button|title"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])[^>]*/>"
    rf"|<({_OPAQUE})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-z][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements that hold blocks; their names make up the paths.
_CONTAINERS = frozenset("article aside blockquote body details div dl fieldset figure footer form header main nav ol section table td th tr ul".split())
#: Elements that end the block before them.
_BLOCKS = _CONTAINERS | frozenset("address dd dt figcaption h1 h2 h3 h4 h5 h6 head hr html li p pre summary tbody thead".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements beside the article, and words in class, id or role that mark such.
_ASIDE = frozenset("aside dialog footer form head menu nav".split())
_ASIDE_NAMES = re.compile(
    r"(?<![a-z])(?<!has-)(?<!no-)(?<!with-)(?<!without-)(?<!elementor-)(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|respond|"
    r"search|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])"
)
_ARTICLE = re.compile(r">(?:article|main)(?![^.>])")
#: A container repeats on a host if it has the same text on this many pages and on more than half of all.
REPEATED_PAGES = 3


def _attributes(tag: str) -> dict[str, str]:
    """class, id and role of a tag, in lower case."""
    return {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _NAMES.finditer(tag)}


def _names(tag: str) -> str:
    return " ".join(_attributes(tag).values())


def text_blocks(html: str) -> list[tuple[str, str, int]]:
    """(container path, text, characters in links) of each block, in page order, without what lies beside the article.

    A form or a container with a telling name lies beside the article, unless
    it holds the page's main heading or main element and most of its text.
    """
    blocks: list[tuple[str, str, int, tuple[int, ...]]] = []
    stack: list[tuple[str, str, tuple[int, ...]]] = []  # tag, path, numbers of containers beside the article
    parts: list[str] = []
    in_link = linked = 0
    doubtful: dict[int, int] = {}  # containers that are beside by name, with the characters they hold
    central: set[int] = set()  # those that hold the main heading or main element
    marked = False  # the block itself is named as an advertisement or the like

    def end_block() -> None:
        nonlocal linked, marked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text and not marked:
                _, path, beside = stack[-1] if stack else ("", "", ())
                blocks.append((path, text, linked, beside))
            parts.clear()
        linked, marked = 0, False

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if in_link:
            linked += len(text)

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            add(html[at : token.start()])
        at = token.end()
        if token[3] is None:
            continue
        tag, closing = token[3].lower(), token[2] == "/"
        if tag == "a":
            in_link = 0 if closing else 1
        elif tag == "br":
            parts.append(" ")
        if tag not in _BLOCKS and tag not in _ASIDE:
            continue
        end_block()
        if tag in ("h1", "main") and not closing and stack:
            central.update(stack[-1][2])
        if tag == "p" and not closing:
            marked = bool(_ASIDE_NAMES.search(_names(token[4])))
        if tag in _VOID or tag not in _CONTAINERS and tag not in _ASIDE:
            continue
        if closing:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        names = _attributes(token[4])
        path, beside = stack[-1][1:] if stack else ("", ())
        in_article = any(up == "article" for up, _, _ in stack)
        if tag in _ASIDE - {"form"} or (tag == "header" and not in_article):
            beside = (*beside, -1)
        elif tag == "form" or (tag not in ("body", "article", "main") and _ASIDE_NAMES.search(_names(token[4]))):
            beside = (*beside, len(doubtful))
            doubtful[len(doubtful)] = 0
        name = ".".join([tag, *sorted(re.sub(r"\d+", "#", names.get("class", "").replace(">", "")).split())])
        stack.append((tag, f"{path}>{name}", beside))
    if at < len(html):
        add(html[at:])
    end_block()
    for _, text, _, beside in blocks if central else ():
        for container in beside:
            if container >= 0:
                doubtful[container] += len(text)
    half = sum(len(text) for _, text, _, _ in blocks) / 2
    around = {container for container in central if container >= 0 and doubtful[container] > half}
    return [(path, text, links) for path, text, links, beside in blocks if around.issuperset(beside)]


def best_path(blocks: list[tuple[str, str, int]]) -> str | None:
    """The path whose direct blocks hold most text outside links; of equal ones the first."""
    scores: dict[str, int] = defaultdict(int)
    for path, text, linked in blocks:
        scores[path] += max(0, len(text) - 2 * linked)
    return max(scores, key=scores.get) if scores else None


def _digest(texts: list[str]) -> int:
    return int.from_bytes(blake2b("\n".join(texts).encode(), digest_size=8).digest(), signed=True)


def _branch(path: str, main: str) -> str | None:
    """The outermost container of ``path`` beside ``main``; None if one of the two paths holds the other."""
    own, other = path.split(">"), main.split(">")
    same = next((k for k, (a, b) in enumerate(zip(own, other)) if a != b), None)
    return None if same is None else ">".join(own[: same + 1])


def branches(blocks: list[tuple[str, str, int]], main: str) -> tuple[list[str | None], dict[str, int]]:
    """The container beside ``main`` that each block lies in, if any, and a digest of each such container with its text."""
    of = {path: _branch(path, main) for path in {path for path, _, _ in blocks}}
    texts: dict[str, list[str]] = defaultdict(list)
    for path, text, _ in blocks:
        if of[path] is not None:
            texts[of[path]].append(text)
    return [of[path] for path, _, _ in blocks], {branch: _digest([branch, *held]) for branch, held in texts.items()}


def extract(blocks: list[tuple[str, str, int]], path: str | None, repeated: Iterable[int] = ()) -> str:
    """All blocks but those in ``repeated`` containers and link lists beside ``path``, or else beside the page's own best path."""
    if not blocks:
        return ""
    if path is None or not any(own == path or own.startswith(path + ">") for own, _, _ in blocks):
        path = best_path(blocks)
    beside, digests = branches(blocks, path)
    repeated = set(repeated)
    worded = {branch for branch, (_, text, linked) in zip(beside, blocks) if linked < len(text)}
    gone = {
        branch
        for branch, digest in digests.items()
        if digest in repeated or branch not in worded and not _ARTICLE.search(branch)
    }
    return "\n\n".join(text for branch, (_, text, _) in zip(beside, blocks) if branch not in gone)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row with the best path of each page, and one with the digest of each container beside it."""
    for batch in batches:
        rows = []
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if blocks := text_blocks(html or ""):
                path, page = best_path(blocks), _digest([text for _, text, _ in blocks])
                rows.append((host, path, None, page))
                rows.extend((host, None, digest, page) for digest in branches(blocks, path)[1].values())
        columns = list(zip(*rows)) or [()] * 4
        types = [pa.string(), pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["host", "path", "container", "page"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        html, paths, repeated = (batch.column(k).to_pylist() for k in (2, 3, 4))
        texts = [extract(text_blocks(h or ""), p, r or ()) for h, p, r in zip(html, paths, repeated)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars, one row per row of ``pages`` (page_id, url, html).

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by an empty line.  A page without text, or
    with null html, gives an empty text.  Pages without a host in their url
    vote together.  Other columns are ignored.
    """
    ship(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    votes = pages.select("host", "html").mapInArrow(_votes, "host string, path string, container long, page long")
    # copies of one page are no sign of a repeated container
    counts = stored(
        votes.groupBy("host", "path", "container")
        .agg(F.count("*").alias("count"), (F.min("page") != F.max("page")).alias("differ"))
        .filter(f"path IS NOT NULL OR differ AND count >= {REPEATED_PAGES}"),
        "host-votes",
    )
    winners = (
        counts.filter("path IS NOT NULL")
        .groupBy("host")
        .agg(F.max_by("path", F.struct("count", "path")).alias("path"), F.sum("count").alias("pages"))
    )
    repeated = (
        counts.filter("path IS NULL")
        .join(winners.select("host", "pages"), "host")
        .filter("2 * count > pages")
        .groupBy("host")
        .agg(F.collect_list("container").alias("repeated"))
    )
    hosts = stored(winners.join(repeated, "host", "left").select("host", "path", "repeated"), "host-paths")
    return (
        pages.join(hosts, "host", "left")
        .select("page_id", "url", "html", "path", "repeated")
        .mapInArrow(_texts, "page_id long, url string, text string, n_chars long")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(corpus_table(spark, tables_dir, "pages"))
