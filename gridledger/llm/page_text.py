"""Main text of web pages, found through the template that pages of one host share.

A page is read as text blocks, each with the path of elements around it. The words of a block are
told apart by that path and by the block's first two words. Words that occur on the same pages of a
host equally often form an equivalence class; a class on most of the host's pages whose words
follow each other is template text. What stands in the slots between is the text of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.tables import cut, free_name, read, small

# Hosts with fewer different pages show too little to tell their template from words that agree by chance.
TEMPLATE_PAGES = 10
# So many word pairs in a row make template text at least, unless they are a whole block. Many paragraphs
# begin with the same two or three words.
TEMPLATE_PAIRS = 5

# Elements whose content is never text, elements that end a block, and elements that can hold a slot.
_SILENT = "script style noscript template svg iframe object select button textarea canvas title".split()
_BLOCKS = set("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 "
              "h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul"
              .split())
_HOLDERS = set("article aside body details dialog div fieldset figure footer form head header main menu nav ol section "
               "table ul".split())
# Elements, classes and ids that hold something other than the article.
_ASIDE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "head"}
_ASIDE_NAMES = re.compile(
    r"ads?|advert\w*|sponsor(?:s|ed)?|promo(?:s|tions?)?|banner|(?:(?:site|main|top|page|primary|post)[_-]?)?"
    r"(?:nav|navbar|navigation|menu|footer|sidebar)|breadcrumbs?|widget(?:[_-]area)?|related(?:[_-](?:posts|articles|links))?|"
    r"share(?:[_-](?:buttons|links))?|social(?:[_-](?:buttons|links|share))?|cookies?(?:[_-](?:banner|notice|consent|bar))?|"
    r"consent|notice|popup|modal|newsletter|subscribe|comments?(?:[_-](?:area|list|section))?|disqus(?:[_-]thread)?|"
    r"respond|replies|(?:site|main|top)[_-]?header|masthead", re.I)
# Elements around the article, whose names describe the layout of the page.
_FRAMES = {"body", "main", "article"}
# A tag ends before the next "<" outside quotes, so that tags without an end don't each read the rest of the page.
_ATTRIBUTES = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(" + "|".join(_SILENT) + r")\b" + _ATTRIBUTES + r">.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][\w:-]*)(" + _ATTRIBUTES + r")>|<[!?][^<>]*>", re.S | re.I)
# Elements nested deeper than this open no level of their own, as in browsers.
_MOST_LEVELS = 256
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


def blocks_of(page: str | None) -> list[tuple[str, bool, str]]:
    """``(path, aside, text)`` for each text block in page order; ``path`` names the elements around it.

    ``aside`` is set inside menus, notices, comments and the like. A missing end tag ends with
    the element around it; an end tag that fits no open element is ignored.
    """
    page = page or ""
    found, text, stack = [], [], []

    def close():
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            found.append((*(stack[-1][1:] if stack else ("", False)), joined))
        text.clear()

    at = 0
    for m in _MARKUP.finditer(page):
        text.append(page[at:m.start()])
        at = m.end()
        tag = (m.group(3) or "").lower()
        if tag == "br":
            text.append(" ")
        if tag not in _BLOCKS and tag not in _HOLDERS:
            continue
        close()
        if tag not in _HOLDERS:
            continue
        if m.group(2):
            if any(x[0] == tag for x in stack):
                while stack.pop()[0] != tag:
                    pass
        elif not m.group(4).endswith("/") and len(stack) < _MOST_LEVELS:
            names = " ".join("".join(x) for x in _NAMES.findall(m.group(4))).split()
            top = not stack or stack[-1][0] == "body"
            aside = tag in _ASIDE_TAGS or (tag == "header" and top) or (
                tag not in _FRAMES and any(_ASIDE_NAMES.fullmatch(n) for n in names))
            path, within = stack[-1][1:] if stack else ("", False)
            stack.append((tag, f"{path}/{tag}", aside or within))
    text.append(page[at:])
    close()
    return found


def in_article(path: str) -> bool:
    """Whether an ``article`` or ``main`` element is anywhere around a block."""
    return "/article" in path or "/main" in path


def opening(path: str, words: list[str]) -> str:
    """The elements around a block and its first two words."""
    return " ".join([path, *(words + [""])[:2]])


def word_pairs(words: list[str]) -> list[str]:
    """Each word with the next one, from the start of a block to its end; repeated pairs are numbered."""
    seen, pairs = Counter(), []
    for pair in zip(["", *words], [*words, ""]):
        seen[pair] += 1
        pairs.append(f"{seen[pair]} {pair[0]} {pair[1]}")
    return pairs


def template_classes(template: str | None) -> dict[str, dict[str, str]]:
    """The class of each word pair by the opening of its block, from the lines of a host's template."""
    classes = {}
    for line in template.split("\n") if template else ():
        start, pair, name = line.split("\t")
        classes.setdefault(start, {})[pair] = name
    return classes


def slots(path: str, text: str, classes: dict[str, dict[str, str]]) -> str:
    """The text of a block without the template's words.

    Only pairs of the class that the block begins with count, and only where they follow each other.
    """
    words = text.split(" ")
    known = classes.get(opening(path, words)) if classes else None
    if not known:
        return text
    found = [known.get(p) for p in word_pairs(words)]
    kept, at = [True] * (len(words) + 2), 0
    while at < len(found):
        end = at
        while end < len(found) and found[end] is not None and found[end] == found[0]:
            end += 1
        if end - at >= min(TEMPLATE_PAIRS, len(found)):
            kept[at:end + 1] = [False] * (end + 1 - at)
        at = end + 1
    return " ".join(w for w, k in zip(words, kept[1:]) if k)


def main_text(page: str | None, article: bool | None, classes: dict[str, dict[str, str]] | None = None) -> str:
    """The text blocks that are not aside, without template text, joined by blank lines.

    With ``article`` set, only those inside ``article`` and ``main`` elements, if the page has any.
    """
    kept = [b for b in blocks_of(page) if not b[1]]
    inside = [b for b in kept if article and in_article(b[0])]
    return "\n\n".join(filter(None, (slots(b[0], b[2], classes or {}) for b in inside or kept)))


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def _distinct_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pages with ``share``, by which equal pages of a host count as one, and each host's number of different pages.

    ``share`` is 0 on hosts with too few pages for a template.
    """
    copies = cut(pages.groupBy("host", "key").agg(F.count("*").alias("copies")))
    hosts = copies.groupBy("host").agg(F.count("*").alias("all_pages")).where(f"all_pages >= {TEMPLATE_PAGES}")
    shared = (pages.join(small(copies.where("copies > 1")), ["host", "key"], "left").join(small(hosts), "host", "left")
              .withColumn("share", F.expr("if(all_pages is null, 0D, 1D / coalesce(copies, 1))")))
    return shared.select("host", "key", "html", "share"), hosts


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, article, template)`` for each host, from all its pages; ``pages`` holds ``host``, ``key`` and ``html``.

    ``article`` tells whether ``article`` and ``main`` elements hold most of the host's text that is
    not aside; else it may stand anywhere on the page. ``template`` lists the word pairs of template
    text with their class. Occurrence vectors are compared by a fingerprint that adds up page by
    page, so a host of any size needs no task of its own.
    """
    pages, hosts = _distinct_pages(pages)

    def open_blocks(batches):
        for batch in batches:
            inside, total, seen = Counter(), Counter(), Counter()
            for host, page, share in zip(*(c.to_pylist() for c in batch.columns)):
                starts = set()
                for path, aside, text in blocks_of(page):
                    if not aside:
                        total[host, None] += len(text)
                        inside[host, None] += len(text) * in_article(path)
                        if share:
                            starts.add(opening(path, text.split(" ", 2)[:2]))
                for start in starts:
                    seen[host, start] += share
            keys = [*total, *seen]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()),
                 pa.array([float(seen[k]) for k in keys], pa.float64()), pa.array([inside[k] for k in keys], pa.int64()),
                 pa.array([total[k] for k in keys], pa.int64())], ["host", "start", "pages", "inside", "total"])

    # Shares add up to whole pages but for rounding.
    most = "pages * 2 > all_pages - 0.001"
    counted = cut(pages.select("host", "html", "share").mapInArrow(
        open_blocks, "host string, start string, pages double, inside long, total long")
        .groupBy("host", "start").agg(*[F.sum(c).alias(c) for c in ("pages", "inside", "total")]))
    starts = (counted.where("start is not null").join(small(hosts), "host").where(most)
              .groupBy("host").agg(F.collect_list("start").alias("starts")))

    def count_pairs(batches):
        for batch in batches:
            seen, prints = Counter(), Counter()
            for host, key, page, share, known in zip(*(c.to_pylist() for c in batch.columns)):
                times, known = Counter(), set(known)
                for path, aside, text in blocks_of(page):
                    if not aside and opening(path, text.split(" ", 2)[:2]) in known:
                        words = text.split(" ")
                        start = opening(path, words)
                        times.update((start, pair) for pair in word_pairs(words))
                for (start, pair), n in times.items():
                    seen[host, start, pair] += share
                    prints[host, start, pair] += hash((key, n)) % (1 << 40)
            keys = list(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[i] for k in keys], pa.string()) for i in range(3)]
                + [pa.array([float(seen[k]) for k in keys], pa.float64()), pa.array([prints[k] for k in keys], pa.int64())],
                ["host", "start", "pair", "pages", "vector"])

    vectors = (pages.join(small(starts), "host").select("host", "key", "html", "share", "starts").mapInArrow(
        count_pairs, "host string, start string, pair string, pages double, vector long")
        .groupBy("host", "start", "pair")
        .agg(F.sum("pages").alias("pages"), F.sum(F.col("vector").cast("decimal(20,0)")).alias("vector")))
    template = (vectors.join(small(hosts), "host").where(most).groupBy("host").agg(F.array_join(F.sort_array(
        F.collect_list(F.concat_ws("\t", "start", "pair", F.col("vector").cast("string")))), "\n").alias("template")))
    article = counted.where("start is null").select("host", F.expr("inside * 2 >= total").alias("article"))
    return article.join(template, "host", "left")


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", out: str = "text") -> DataFrame:
    """The rows with the main text of their page in column ``out``; empty for null or empty pages.

    Character references are decoded and white space inside a block becomes one space. Rows
    may repeat. Pages without a host share one template. ``out`` must be a new column.
    """
    host, article, template = (free_name(pages, x) for x in ("page_host", "page_article", "page_template"))
    marked = pages.withColumn(host, host_of(F.col(url_col)))
    templates = cut(host_templates(marked.select(
        F.col(host).alias("host"), F.xxhash64(html_col).alias("key"), F.col(html_col).alias("html"))))
    joined = marked.join(small(templates.toDF(host, article, template)), host, "left")

    @F.pandas_udf("string")
    def text_of(page, inside, words):
        classes = {t: template_classes(t) for t in words.unique()}
        return pd.Series([main_text(*x[:2], classes[x[2]]) for x in zip(page, inside, words)], dtype=object)

    return joined.withColumn(out, text_of(html_col, article, template)).select(*pages.columns, out)


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    found = extract_main_text(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
