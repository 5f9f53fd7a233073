"""The main text of web pages: the article, without what surrounds it on every page of its site.

A page's markup is cut into blocks.  Scripts, menus, forms, adverts, reader
comments and the like are known by their elements or class names.  What is left
is compared with the other pages of its site: a suffix array over the tokens of
the site's pages shows which strings of ``RUN`` tokens or more are shared, and by
how many distinct pages.  Tokens within strings that belong to the site are removed.

How many pages make a string the site's own depends on where it stands:

* Text within an ``article`` or ``main`` element, unless that is a comment or
  teaser, is most likely the page's.  Articles quote and copy each other, so only
  strings on nearly all of the site's pages go.  An article that would lose more
  than half of its tokens is a copy of others and stays whole.
* On pages without such an element, strings on ``MIN_PAGES`` pages or more go.

Large sites are sorted in parts that share out the pages.  Their counts are put
together for each string, so results don't depend on the parts.

A null or empty page has an empty text.  Pages with a null or unusual address
are compared with each other.  Repeated rows with one page id count as one page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_dir

#: Tokens (a power of two) and pages that make a repeated run.
RUN = 8
MIN_PAGES = 3

#: Share of a site's pages, and pages at least, that make a run within articles the site's.
SITE_SHARE = 0.9
SITE_PAGES = 10

#: Pages of a site whose tokens are sorted together.
PART_PAGES = 1000

#: Elements that never hold article text.
ASIDE = frozenset("head nav footer aside form noscript template svg iframe object button select textarea dialog menu".split())

#: Words in a class, id or role that mark the same.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo banner cookie cookies consent notice alert popup modal "
    "nav navbar navigation menu breadcrumb breadcrumbs header masthead footer contentinfo sidebar complementary widget search "
    "comment comments disqus replies share sharing social newsletter subscribe related recommended".split()
)

#: Elements that hold a page's own text, and first words of class names that make them comments or teasers.
MAIN = ("article", "main")
NOT_MAIN_NAMES = frozenset("comment comments reply replies disqus related recommended teaser sponsored advertisement".split())

#: First words of names that mark parts within an article that are none of its text.
ASIDE_FIRSTS = NOT_MAIN_NAMES | frozenset("ad ads advert advertising sponsor promo cookie cookies disqus share sharing social newsletter sidebar breadcrumbs".split())

#: Elements that begin or end a block; a line break within a block is white space.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:script|style)\b.*?(?:</(?:script|style)\s*>|\Z)|<[!?][^>]*>"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true""", re.I)


def _is_aside(name: str, attributes: str, inside: bool) -> bool:
    """Whether an element holds no article text; ``inside`` an article, a header holds its title."""
    if name in ASIDE or name == "header" and not inside:
        return True
    if not attributes or name in ("html", "body"):
        return False
    if name in MAIN:  # classes such as tag-search or has-sidebar say nothing against an article
        firsts = {re.split(r"[^a-z]", w)[0] for found in NAMED.findall(attributes) for w in "".join(found).lower().split()}
        return bool(firsts & NOT_MAIN_NAMES)
    names = [w for found in NAMED.findall(attributes) for w in "".join(found).lower().split()]
    if inside:  # an article's own parts may be called entry-header or search-engines
        aside = any(re.split(r"[^a-z]", name)[0] in ASIDE_FIRSTS for name in names)
    else:
        aside = any(w in ASIDE_NAMES for name in names for w in re.split(r"[^a-z]+", name))
    return aside or bool(HIDDEN.search(attributes))


def _closed(tags: list[re.Match]) -> set[int]:
    """Where the opening tags start that have an end of their own; the tags in an article are matched by themselves."""
    closed: set[int] = set()
    scopes: list[dict[str, list[int]]] = [{}]
    for tag in tags:
        name, closing = (tag[2] or tag[5] or "").lower(), tag[1] or tag[4]
        if name in MAIN and not closing:
            scopes.append({name: [tag.start()]})
        elif name in MAIN:
            if len(scopes) > 1:
                closed.update(*(scopes[-1].get(x, ()) for x in MAIN))
                scopes.pop()
        elif not closing:
            scopes[-1].setdefault(name, []).append(tag.start())
        elif scopes[-1].get(name):
            closed.add(scopes[-1][name].pop())
    return closed


def blocks_of(html: str) -> list[tuple[str, bool, bool]]:
    """The page's blocks in order: text, whether it is in an article, and whether an element marks it as aside."""
    blocks: list[tuple[str, bool, bool]] = []
    parts: list[str] = []
    skipped, depth, since = "", 0, 0  # the element that is left out, how often it is open, and where it starts
    outer: list[tuple[str, int, int]] = []  # the same around each open article

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((text, bool(outer) and not skipped, bool(skipped)))
        parts.clear()

    at = 0
    tags = list(MARKUP.finditer(html))
    closed = _closed(tags)
    for tag in tags:
        parts.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        closing = bool(tag[1] or tag[4])
        main = name in MAIN
        if name in BLOCKS or name in ASIDE:
            end_block()
        elif name == "br":
            parts.append(" ")
        if main and not closing:
            end_block()
            if since not in closed:
                skipped = ""  # an article ends what was left open before it
            outer.append((skipped, depth, since))
            if skipped:
                skipped = name  # until the article's end
            elif _is_aside(name, tag[3] or tag[6] or "", True):
                skipped, since = name, tag.start()
        elif main:
            end_block()
            if outer:
                skipped, depth, since = outer.pop()
        elif skipped:
            if name == skipped:
                depth += -1 if closing else 1
                if depth == 0:
                    end_block()
                    skipped = ""
        elif not closing and name not in VOID and _is_aside(name, tag[3] or tag[6] or "", bool(outer)):
            end_block()
            skipped, depth, since = name, 1, tag.start()
    parts.append(html[at:])
    end_block()
    return blocks


def _joined_hashes(hashes: np.ndarray, run: int = RUN) -> np.ndarray:
    """A hash of the ``run`` tokens from each token on, made of the tokens' hashes; the last tokens start no run."""
    length = 1
    while length < run:  # two neighbours make one of twice the length
        hashes = hashes[:-length] * np.uint64(0x9E3779B97F4A7C15) + hashes[length:]
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        length *= 2
    return hashes.view(np.int64)


def run_hashes(tokens: list[str], run: int = RUN) -> np.ndarray:
    """A hash of the ``run`` tokens from each token on, equal in every process."""
    if len(tokens) < run:
        return np.zeros(0, np.int64)
    return _joined_hashes(pd.util.hash_array(np.array(tokens, object), categorize=False), run)


def suffix_array(codes: np.ndarray, depth: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """Where the suffixes of a token sequence start, in sorted order, and which of them begin unlike the one before.

    They are sorted, and compared, by their first ``depth`` tokens (a power of
    two, 2 at least): whether so many are shared does not depend on those after.
    """
    rank, width = codes.astype(np.int64), 1
    while width < depth:  # ranks of two neighbours rank strings of twice the length
        after = np.zeros_like(rank)
        after[:-width] = rank[width:] + 1
        pairs = rank * (rank.max() + 2) + after
        order = np.argsort(pairs)
        differs = np.diff(pairs[order], prepend=-1) != 0
        rank[order] = np.cumsum(differs) - 1
        width *= 2
    return order, differs


SHARED = "host string, run bigint, on_pages bigint"


def _shared_runs(part: pa.Table) -> pa.Table:
    """The runs that ``least`` distinct pages of a part of a site share; a null run tells that some pages have no text here."""
    host, least = part["host"][0].as_py(), part["least"][0].as_py()
    found = [(host, None, 0)] if part["text"].null_count else []
    part = part.filter(pc.is_valid(part["text"]))
    if part.num_rows >= least:
        words = [text.split() for text in part["text"].to_pylist()]
        codes, vocabulary = pd.factorize(np.array([word for page in words for word in (*page, None)], object))
        hashes = np.append(pd.util.hash_array(vocabulary, categorize=False), np.uint64(0))[codes]
        ends = np.flatnonzero(codes < 0)
        codes[ends] = len(vocabulary) + np.arange(len(ends))  # all ends differ, so no shared run crosses one
        order, differs = suffix_array(codes)
        group, row = np.cumsum(differs) - 1, np.searchsorted(ends, order)
        often = (np.bincount(group)[group] >= least) & (order + RUN <= ends[row])
        group, row, order = group[often], row[often], order[often]
        page = pd.factorize(part["page"].to_numpy())[0][row]
        held = np.unique(group * len(ends) + page) // len(ends)  # each page once
        on_pages = np.unique(held, return_counts=True)[1]
        first = order[np.unique(group, return_index=True)[1]]
        enough = on_pages >= least
        if enough.any():
            found += zip(repeat(host), _joined_hashes(hashes)[first[enough]].tolist(), on_pages[enough].tolist())
    columns = zip(*found) if found else ([], [], [])
    return pa.table([pa.array(x, kind) for x, kind in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["host", "run", "on_pages"])


def _without_runs(blocks: list[str], common: list[int]) -> tuple[list[str], float]:
    """The blocks less the tokens in common runs, and the share of tokens that is left."""
    words = [block.split() for block in blocks]
    tokens = [word for block in words for word in block]
    often = np.flatnonzero(np.isin(run_hashes(tokens), np.array(common, np.int64)))
    edges = np.zeros(len(tokens) + 1, np.int64)
    np.add.at(edges, often, 1)
    np.add.at(edges, often + RUN, -1)
    unique = np.cumsum(edges[:-1]) == 0
    each = iter(unique)
    return [" ".join([word for word in block if next(each)]) for block in words], unique.mean() if tokens else 1.0


def _runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The distinct runs of each text."""
    for batch in batches:
        yield pa.array([np.unique(run_hashes((text.as_py() or "").split())) for text in batch], pa.list_(pa.int64()))


def _held(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Which of the wanted runs each text holds."""
    for texts, wanted in batches:
        rows = zip(texts.to_pylist(), wanted.to_pylist())
        yield pa.array([np.intersect1d(run_hashes((text or "").split()), np.array(runs, np.int64)) for text, runs in rows], pa.list_(pa.int64()))


def _unique_text(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The blocks of each page less the aside ones and the tokens in its common runs."""
    for batch in batches:
        texts = []
        for blocks, aside, common in zip(*(column.to_pylist() for column in batch)):
            left, _ = _without_runs(blocks, common or [])
            texts.append("\n".join(block for block, apart in zip(left, aside) if block and not apart))
        yield pa.array(texts, pa.string())


PARSED = "struct<article: string, blocks: array<string>, aside: array<boolean>>"


def _own_text(blocks: list[str], common: list[int] | None) -> str | None:
    """The text of a page's articles less what is the site's, null if it has none."""
    if common and blocks:
        left, share = _without_runs(blocks, common)
        if share >= 0.5:  # else the article is a copy of others
            blocks = [block for block in left if block]
    return "\n".join(blocks) or None


def _parsed(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The text of the page's articles less the site's runs, null if it has none, and its other blocks."""
    for batch, common in batches:
        pages = [blocks_of(x.as_py() or "") for x in batch]
        articles = [_own_text([text for text, own, _ in page if own], runs) for page, runs in zip(pages, common.to_pylist())]
        others = [[(text, aside) for text, own, aside in page if not own] for page in pages]
        columns = [
            pa.array(articles, pa.string()),
            pa.array([[text for text, _ in page] for page in others], pa.list_(pa.string())),
            pa.array([[aside for _, aside in page] for page in others], pa.list_(pa.bool_())),
        ]
        yield pa.StructArray.from_arrays(columns, ["article", "blocks", "aside"])


def _shared(texts: DataFrame, least: Column) -> DataFrame:
    """``(host, run, on_pages)`` for each part of a site, from ``(host, parts, page_id, text)``."""
    page = F.xxhash64("page_id")
    texts = texts.select("host", F.pmod(page, "parts").alias("part"), page.alias("page"), least.cast("long").alias("least"), "text")
    return texts.groupBy("host", "part").applyInArrow(_shared_runs, SHARED)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """The rows, written once.  Their size is known then, so small ones are joined without moving pages."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _site_runs(articles: DataFrame, shared: DataFrame, sites: DataFrame, path: str) -> DataFrame:
    """``(host, common)``: the runs that nearly all pages of a site hold within their articles.

    They are on as large a share of the pages in one part of the site at least.
    If there are several parts, the pages that hold them are counted in all.
    """
    found = shared.where("run is not null").join(sites, "host")
    wanted = _stored(found.where("parts > 1").groupBy("host").agg(F.collect_set("run").alias("wanted")), f"{path}/wanted")
    held = F.explode(F.arrow_udf(_held, "array<bigint>")("text", "wanted")).alias("run")
    held = articles.join(wanted, "host").select("host", "needed", "page_id", held).groupBy("host", "needed", "run")
    held = held.agg(F.count_distinct(F.struct("page_id")).alias("on_pages")).where("on_pages >= needed")
    common = found.where("parts = 1").select("host", "run").unionByName(held.select("host", "run"))
    return _stored(common.groupBy("host").agg(F.collect_list("run").alias("common")), f"{path}/common")


def _texts_without_articles(compared: DataFrame, path: str) -> DataFrame:
    """``(page_id, url, text)`` of the pages that mark no article, from all pages of their sites."""
    bare = compared.where("parsed.article is null").select("page_id", "url", "host", "parsed.blocks", "parsed.aside")
    bare = _stored(bare.withColumn("row", F.monotonically_increasing_id()), f"{path}/bare")  # so the numbers stay
    around = compared.select("host", "page_id", "parts", F.array_join("parsed.blocks", " ").alias("text"))
    shared = _shared(around, F.when(F.col("parts") > 1, 1).otherwise(MIN_PAGES))
    often = shared.groupBy(F.xxhash64("host", "run").alias("run")).agg(F.sum("on_pages").alias("on_pages")).where(F.col("on_pages") >= MIN_PAGES)
    runs = F.arrow_udf(_runs, "array<bigint>")(F.array_join("blocks", " "))
    own = bare.select("host", "row", runs.alias("runs")).select("host", "row", F.explode("runs").alias("own"))
    own = own.select("row", "own", F.xxhash64("host", "own").alias("run"))
    found = own.join(often, "run").groupBy("row").agg(F.collect_list("own").alias("common"))
    text = F.arrow_udf(_unique_text, "string")("blocks", "aside", "common")
    return bare.join(found, "row", "left").select("page_id", "url", text.alias("text"))


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id, url, text)`` of every page, the text's blocks joined by line ends."""
    path = work_dir(pages.sparkSession, "page-texts")
    parse = F.arrow_udf(_parsed, PARSED).asNondeterministic()  # else filters on its result would run it again
    whole = parse("html", F.lit(None).cast("array<bigint>")).alias("parsed")
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[a-zA-Z]+://([^/?#]+)", 1))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).alias("html"))

    n_pages = F.count_distinct(F.struct("page_id"))
    needed = F.greatest(F.lit(SITE_PAGES), F.ceil(n_pages * SITE_SHARE))
    sites = _stored(rows.groupBy("host").agg(needed.alias("needed"), F.ceil(n_pages / PART_PAGES).alias("parts")), f"{path}/sites")
    articles = rows.join(sites, "host").select("host", "page_id", "needed", "parts", whole)
    articles = articles.select("host", "page_id", "needed", "parts", F.col("parsed.article").alias("text"))
    shared = _stored(_shared(articles, F.ceil(F.col("needed") / F.col("parts"))), f"{path}/shared")

    common = _site_runs(articles, shared, sites, path)
    texts = rows.join(common, "host", "left").select("page_id", "url", parse("html", "common").alias("parsed"))
    texts = texts.where("parsed.article is not null").select("page_id", "url", F.col("parsed.article").alias("text"))
    compared = rows.join(shared.where("run is null"), "host", "left_semi").join(sites, "host").select("page_id", "url", "host", "parts", whole)
    texts = texts.unionByName(_texts_without_articles(compared, path))
    return texts.select(F.col("page_id").alias(id_col), F.col("url").alias(url_col), "text")
