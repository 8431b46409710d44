"""Main text of web pages, by their markup and by a suffix array of each host.

Markup takes away menus, notices and the like wherever it names them. What it doesn't name shows in
what a host's pages have in common: their words are put one after the other, the suffixes of that
stream are sorted, and neighbours in that order tell which runs of words lie in several pages.

On pages without a marked article, text that any other page shares is taken for the host's template.
Marked articles quote each other, so there only blocks that most articles of the host have are
template, such as a call to subscribe below each of them. Hosts with too much text for one suffix
array have their runs of words hashed and counted across the cluster, with the same result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html import unescape
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotstats.llm.batches import append_columns
from lotstats.llm.linking import whole_groups
from lotstats.llm.url_filter import host_of
from lotstats.session import checkpoint_root

#: Words that pages of a host must have in common, in a row, to be template text.
REPEATED_WORDS = 8
#: Different pages of a host whose suffixes are sorted together; runs of a larger host are compared by their hashes.
HOST_PAGES = 2_000
#: Characters of html whose articles are sorted together.
HOST_CHARS = 10_000_000
#: Part of a host's different articles that have a block of its template, and how many they are at least.
TEMPLATE_SHARE = 0.75
TEMPLATE_ARTICLES = 10
#: Rows about hosts that are sent to all pages; of more, each goes to the pages of its host.
SENT_HOSTS = 10_000

MAIN = {"article", "main"}
#: Elements that hold no main text, wherever they are.
ASIDE = {"nav", "header", "footer", "aside", "form", "head", "button", "select", "iframe", "object", "svg", "dialog", "menu"}
#: Elements whose content is no text at all.
RAW = "script|style|noscript|template|textarea|title"
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
          "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre", "section",
          "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Words that a class, id or role of notices, adverts, sidebars, menus and readers' comments is made of.
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
               "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter",
               "notice", "notices", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
#: Elements and names that hold further articles beside the page's own: teasers and readers' comments.
SECONDARY = {"aside", "nav", "footer", "comment", "comments", "disqus", "related", "sidebar"}
#: Elements whose id may name what they hold; on others, such as headings, it is an anchor.
NAMED = {"div", "section", "ul", "ol", "table"}

#: What follows an element's name in its tag. As in browsers, a quote opens a value only right after the equals sign.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+"
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({RAW})\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]{2,}")


def stays_empty(name: str, attributes: str) -> bool:
    """Whether an element ends with its start tag. A closing slash does that for a drawing alone."""
    return name in VOID or name == "svg" and attributes.endswith("/")


def aside_names(element: str, attributes: str) -> set[str]:
    """Words of those classes, roles and ids that are made of ``ASIDE_NAMES`` only: "cookie-notice", but not "no-comments"."""
    found: set[str] = set()
    for kind, *values in _NAMES.findall(attributes):
        if kind.lower() != "id" or element in NAMED:
            for name in "".join(values).lower().split():
                parts = _WORD.findall(name)
                if ASIDE_NAMES.issuperset(parts):
                    found.update(parts)
    return found


def article_holders(tokens: list[re.Match]) -> set[int]:
    """Places in ``tokens`` of the elements that an article or main element lies in."""
    holders: set[int] = set()
    opened: list[tuple[str, int]] = []
    count: Counter[str] = Counter()
    marked = 0  # so many of the outermost open elements are known to be holders
    for place, found in enumerate(tokens):
        if found[3] is None or stays_empty(name := found[3].lower(), found[4]):
            continue
        if not found[2]:
            if name in MAIN:
                holders.update(at for _, at in opened[marked:])
                marked = len(opened)
            opened.append((name, place))
            count[name] += 1
        elif count[name]:
            closed = ""
            while closed != name:
                closed, _ = opened.pop()
                count[closed] -= 1
            marked = min(marked, len(opened))
    return holders


def text_blocks(html: str | None) -> tuple[list[str], bool]:
    """The page's blocks of text outside its asides, and whether they are those of a marked article."""
    blocks: dict[bool, list[str]] = {True: [], False: []}
    parts: list[str] = []
    main = 0  # open article and main elements
    aside, depth, inner = "", 0, 0  # the element that is passed over, how often it is open, and open articles in it

    def end_block() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks[main > 0].append(text)
            parts.clear()

    def is_aside(name: str, attributes: str, place: int) -> bool:
        names = aside_names(name, attributes) if attributes and name not in ("html", "body") else set()
        if name in MAIN or place in holders:
            return seen and not SECONDARY.isdisjoint(names | {name})
        return name in ASIDE or bool(names)

    html, at, seen = html or "", 0, False  # seen: an article has begun
    tokens = list(_TOKEN.finditer(html))
    holders = article_holders(tokens)
    for place, found in enumerate(tokens):
        if not aside and found.start() > at:
            parts.append(html[at:found.start()])
        at = found.end()
        if (name := found[3]) is None:
            continue
        name, closes = name.lower(), bool(found[2])
        if aside:
            if name == aside:
                depth += -1 if closes else not stays_empty(name, found[4])
            elif name in MAIN and (not closes or inner):
                inner += -1 if closes else 1
            elif name in MAIN:
                depth = 0  # the article ends, whatever was left open in it
                main = max(0, main - 1)
            if depth <= 0:
                aside = ""
            continue
        if name == "br":
            parts.append(" ")
        if name in BLOCKS or name in ASIDE:
            end_block()
        if closes:
            main -= name in MAIN and main > 0
        elif not stays_empty(name, found[4]):
            if is_aside(name, found[4], place):
                end_block()
                aside, depth, inner = name, 1, 0
            else:
                main += name in MAIN
                seen |= name == "article"
    if not aside:
        parts.append(html[at:])
    end_block()
    return (blocks[True], True) if blocks[True] else (blocks[False], False)


def shared_runs(pages: list[list[str]], size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``size`` words that ``least`` different pages have begin in the stream of all words, and a number for each such run.

    Suffixes are sorted by their first ``size`` words, doubling the sorted length each time.
    """
    page = np.repeat(np.arange(len(pages)), [len(p) for p in pages])
    if len(page) < size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    rank = pa.array(chain.from_iterable(pages), pa.string()).dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    width = 1
    while width < size:
        step = min(width, size - width)
        later = np.concatenate([rank[step:], np.zeros(step, np.int64)])
        rank = np.unique(rank * (len(rank) + 2) + later, return_inverse=True)[1].astype(np.int64) + 1
        width += step
    places = np.flatnonzero(page[:len(page) - size + 1] == page[size - 1:])
    suffixes = places[np.argsort(rank[places], kind="stable")]  # those of a run stay in the order of their pages
    first = np.diff(rank[suffixes], prepend=0) != 0
    group = np.cumsum(first) - 1
    often = (np.bincount(group, first | (np.diff(page[suffixes], prepend=-1) != 0)) >= least)[group]
    return suffixes[often], group[often]


def covered_words(starts: np.ndarray, size: int, words: int) -> np.ndarray:
    """Which of so many words lie in a run of ``size`` that begins at one of ``starts``."""
    edge = np.zeros(words + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + size, -1)
    return np.cumsum(edge[:-1]) > 0


def repeated_words(pages: list[list[str]], size: int = REPEATED_WORDS) -> list[np.ndarray]:
    """For each page's words, which lie in a run of ``size`` words that another page has too."""
    ends = np.cumsum([len(p) for p in pages])
    return np.split(covered_words(shared_runs(pages, size, 2)[0], size, ends[-1]), ends[:-1])


def _uncovered(blocks: list[list[str]], covered: np.ndarray) -> list[str]:
    """The blocks without their covered words; emptied blocks go."""
    at, kept = 0, []
    for block in blocks:
        left = [w for w, c in zip(block, covered[at:at + len(block)]) if not c]
        at += len(block)
        if left:
            kept.append(" ".join(left))
    return kept


def without_template(pages: list[list[str]], size: int = REPEATED_WORDS) -> list[list[str]]:
    """Each page's blocks without the runs of words that other pages share; emptied blocks go."""
    words = [[b.split() for b in blocks] for blocks in pages]
    return [_uncovered(*page) for page in zip(words, repeated_words([[w for b in blocks for w in b] for blocks in words], size))]


def run_hashes(words: list[str], size: int, host: int) -> np.ndarray:
    """A hash of the host and the ``size`` words that begin at each word."""
    own = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))
    out = np.full(max(0, len(words) - size + 1), host & (1 << 64) - 1, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + own[i:i + len(out)]
    return out.view(np.int64)


def _without_shared_runs(texts: DataFrame, size: int, schema: T.StructType) -> DataFrame:
    """What ``without_template`` gives, for hosts of any size: runs of words meet by their hashes, wherever their pages are."""
    def runs(batches):
        for batch in batches:
            for page, host, text in zip(*(batch.column(c) for c in ("__page", "__host", "main_text"))):
                found = np.unique(run_hashes(text.as_py().split(), size, host.as_py()))
                yield pa.RecordBatch.from_arrays([pa.array([page.as_py()] * len(found), pa.binary()), pa.array(found)], names=["__page", "run"])

    def cut(batches):
        for batch in batches:
            out = []
            for host, text, shared in zip(*(batch.column(c) for c in ("__host", "main_text", "shared"))):
                blocks = [b.split() for b in text.as_py().split("\n")]
                words = [w for b in blocks for w in b]
                starts = np.flatnonzero(np.isin(run_hashes(words, size, host.as_py()), np.array(shared.as_py() or [], np.int64)))
                out.append("\n".join(_uncovered(blocks, covered_words(starts, size, len(words)))))
            yield pa.RecordBatch.from_arrays([batch.column("__page"), pa.array(out, pa.string())], names=schema.fieldNames())

    found = texts.mapInArrow(runs, "__page binary, run long")
    several = found.groupBy("run").agg(F.count(F.lit(1)).alias("pages")).filter("pages > 1").select("run")
    shared = found.join(several, "run").groupBy("__page").agg(F.collect_list("run").alias("shared"))
    return texts.join(shared, "__page", "left").mapInArrow(cut, schema)


def _with_host_rows(pages: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    return pages.join(F.broadcast(rows) if rows.count() <= SENT_HOSTS else rows, "__host", how)


def article_templates(pages: DataFrame, size: int = REPEATED_WORDS, host_pages: int = HOST_PAGES) -> DataFrame:
    """``(__host, __runs)``: hashes of the runs of words that most articles of a host have, from ``pages (__host, html)``.

    Copies of an article count once. A run that most articles of a host have is in most articles of
    one of its parts at least. So the suffix array of each part finds the candidates, and these alone
    are counted over the whole host.
    """
    def articles(batches):
        seen = set()  # copies in one task needn't move
        for batch in batches:
            found = []
            for host, parts, html in zip(*(batch.column(c).to_pylist() for c in ("__host", "__parts", "html"))):
                text = "\n".join(text_blocks(html)[0])
                key = xxhash.xxh3_64_intdigest(text, host & (1 << 64) - 1)
                if text and key not in seen:
                    seen.add(key)
                    found.append({"__host": host, "__part": key % parts, "__parts": parts, "text": text})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("__host", pa.int64()), ("__part", pa.int64()), ("__parts", pa.int64()), ("text", pa.string())]))

    def candidates(batches):
        for table, begin in whole_groups(batches, ["__host", "__part"]):
            for a, z in zip(begin, [*begin[1:], table.num_rows]):
                host, parts = table.column("__host")[a].as_py(), table.column("__parts")[a].as_py()
                words = [t.split() for t in dict.fromkeys(table.column("text").slice(a, z - a).to_pylist())]
                if parts == 1 and len(words) < TEMPLATE_ARTICLES:
                    continue
                starts, run = shared_runs(words, size, math.ceil(TEMPLATE_SHARE * len(words)))
                stream = list(chain.from_iterable(words)) if len(starts) else []
                found = [run_hashes(stream[i:i + size], size, host)[0] for i in starts[np.unique(run, return_index=True)[1]].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array([host] * len(found), pa.int64()), pa.array(found, pa.int64())], names=["__host", "run"])

    def occurrences(batches):
        for batch in batches:
            found = []
            for host, runs, html in zip(*(batch.column(c).to_pylist() for c in ("__host", "__runs", "html"))):
                if text := "\n".join(text_blocks(html)[0]):
                    own = np.intersect1d(run_hashes(text.split(), size, host), runs).tolist()
                    found.append({"__host": host, "key": xxhash.xxh3_128_digest(text), "runs": [None, *own]})  # None stands for the article
            yield pa.RecordBatch.from_pylist(found, pa.schema([("__host", pa.int64()), ("key", pa.binary()), ("runs", pa.list_(pa.int64()))]))

    parts = F.ceil(F.greatest(F.count(F.lit(1)) / host_pages, F.sum(F.length("html")) / HOST_CHARS))
    large = pages.groupBy("__host").agg(parts.alias("__parts")).filter("__parts > 1")
    found = (pages.join(F.broadcast(large), "__host", "left").select("__host", F.coalesce("__parts", F.lit(1)).cast("bigint").alias("__parts"), "html")
             .mapInArrow(articles, "__host long, __part long, __parts long, text string")
             .repartition("__host", "__part").sortWithinPartitions("__host", "__part").mapInArrow(candidates, "__host long, run long")
             .groupBy("__host").agg(F.collect_set("run").alias("__runs")).checkpoint())
    if found.isEmpty():
        return found
    counts = (_with_host_rows(pages, found, "inner").mapInArrow(occurrences, "__host long, key binary, runs array<long>")
              .dropDuplicates(["__host", "key"]).select("__host", F.explode("runs").alias("run")).groupBy("__host", "run").agg(F.count(F.lit(1)).alias("n")))
    hosts = counts.groupBy("__host").agg(F.max(F.when(F.col("run").isNull(), F.col("n"))).alias("articles"), F.collect_list(F.struct("run", "n")).alias("counted"))
    often = F.filter("counted", lambda c: c.run.isNotNull() & (c.n >= F.greatest(F.lit(TEMPLATE_ARTICLES), F.col("articles") * TEMPLATE_SHARE)))
    return hosts.select("__host", often.getField("run").alias("__runs")).filter(F.size("__runs") > 0).checkpoint()


def without_runs(text: str, runs: list[int], size: int, host: int) -> str:
    """An article without the blocks that lie in ``runs`` whole. If these are most of it, it is another version of the same article, and stays."""
    blocks = text.split("\n")
    lengths = np.array([len(b.split()) for b in blocks])
    words = text.split()
    covered = covered_words(np.flatnonzero(np.isin(run_hashes(words, size, host), runs)), size, len(words))
    keep = np.array([not c.all() for c in np.split(covered, np.cumsum(lengths)[:-1])])
    return "\n".join(b for b, k in zip(blocks, keep) if k) if 2 * lengths[keep].sum() > len(words) else text


def extract_text(pages: DataFrame, trust_markup: bool = True, repeated: int = REPEATED_WORDS, host_pages: int = HOST_PAGES) -> DataFrame:
    """``pages (url, html)`` plus ``main_text``: the blocks of the main text, one a line.

    Character references are decoded and white space in a block becomes one space. Null, empty and
    textless pages get an empty text. With ``trust_markup`` false, marked articles too lose all
    that another page shares. A column ``main_text`` is replaced; other columns and all rows stay.
    """
    marked = F.coalesce(F.col("html").rlike(r"(?i)<(article|main)[\s>]"), F.lit(True)) & F.lit(trust_markup)
    field = T.StructField("main_text", T.StringType())

    def by_markup():
        return lambda column: [pa.array(["\n".join(text_blocks(h.as_py())[0]) for h in column], pa.string())]

    def without_templates():
        return lambda texts, hosts, runs: [pa.array([without_runs(t, r, repeated, h) if r and t else t for t, h, r in
                                                     zip(texts.to_pylist(), hosts.to_pylist(), runs.to_pylist())], pa.string())]

    host = host_of(F.col("url"))
    checkpoint_root(pages.sparkSession)
    direct = append_columns(pages.filter(marked), ["html"], [field], by_markup)
    templates = article_templates(pages.filter(marked & F.col("html").isNotNull()).select(F.xxhash64(host).alias("__host"), "html"), repeated, host_pages)
    if not templates.isEmpty():
        direct = append_columns(_with_host_rows(direct.withColumn("__host", F.xxhash64(host)), templates, "left"),
                                ["main_text", "__host", "__runs"], [field], without_templates).drop("__host", "__runs")
    others = (append_columns(pages.filter(~marked), ["html"], [field], by_markup)
              .withColumn("__page", F.unhex(F.md5(F.concat(host, F.lit("\n"), "main_text").cast("binary")))))
    # Copies of a page share its text, which doesn't make the text a template: each text of a host counts once.
    texts = others.select("__page", F.xxhash64(host).alias("__host"), "main_text").dropDuplicates(["__page"]).checkpoint()
    if texts.isEmpty():
        return direct
    schema = T.StructType([texts.schema["__page"], field])

    def by_host(batches):
        for table, begin in whole_groups(batches, ["__host"]):
            blocks = [t.split("\n") for t in table.column("main_text").to_pylist()]
            cut = ["\n".join(b) for a, z in zip(begin, [*begin[1:], len(blocks)]) for b in without_template(blocks[a:z], repeated)]
            yield from table.select(["__page"]).append_column("main_text", pa.array(cut, pa.string())).combine_chunks().to_batches()

    sizes = texts.groupBy("__host").agg((F.count(F.lit(1)) > host_pages).alias("__large"))
    sized = texts.join(sizes, "__host")
    small = sized.filter(~F.col("__large")).select(*texts.columns).repartition("__host").sortWithinPartitions("__host").mapInArrow(by_host, schema)
    large = _without_shared_runs(sized.filter("__large").select(*texts.columns), repeated, schema)
    return direct.unionByName(others.drop("main_text").join(small.unionByName(large), "__page").drop("__page"))
