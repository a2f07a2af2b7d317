"""Main text of web pages by the maximum-scoring subsequence.

A page is a run of words and tags.  Words score positive and tags negative,
each tag by how much more often labelled pages have it outside their article
than inside.  One linear scan finds the contiguous region with the largest sum.
Elements that are never article text, such as menus, adverts, forms and reader
comments, are taken out first, by their name, class, id or role.  One that the
article itself stands in is no such element, whatever it is called: only what
is to be taken out inside it goes.

Defined results:

* a null or empty page, or one without text, gives an empty text;
* character references are decoded, white space within a block becomes one
  space, and blocks are joined by an empty line; nothing else is dropped;
* an element that is never closed is not taken out as a whole;
* an element stays if it holds the ``main`` or ``article`` element within the
  fewest elements to be taken out, or most of the words that are not links while
  no such ``main`` or ``article`` stands beside it;
* of regions with equal sums the first counts; rows and extra columns stay,
  and a column named like the new one is replaced.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from html import unescape
from itertools import accumulate
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpair.llm.frames import batch_with, hashed_sample, schema_with
from adpair.plans.inputs import table

_TOKEN = re.compile(
    r"""(?isx)
    <!--.*?(?:-->|\Z) | <[!?][^<>]*+>
    | <(script|style|template|noscript|svg|iframe|textarea|title)\b[^<>]*+>.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/<>]*+)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>
    | ([^<]+|<)""")
_NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")

# Tags that stand within a line of text; all others begin and end blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr br".split())
# Elements that hold no article text.
ASIDE = frozenset("head nav aside footer form button select menu dialog".split())
# Words in class, id or role that mark such elements.
ASIDE_WORDS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie "
                        "cookies consent disqus footer masthead menu nav navbar navigation newsletter notice popup promo "
                        "related search share sharing sidebar social sponsor sponsored subscribe widget complementary "
                        "contentinfo".split())
ARTICLE = frozenset(("article", "main"))
COMMON = 0.01

# ("text", its text), a tag as ("<", name) or ("</", name), or ("gap", "") where an aside was
Token = tuple[str, str]


def tokens_of(html: str) -> list[Token]:
    """Texts and tags of a page without scripts, comments and asides."""
    found, opened, closed_by = [], {}, {}
    articles, words, linked = {"main": [], "article": []}, [0], False
    for raw, slash, name, attributes, text in _TOKEN.findall(html):
        if text:
            found.append(("text", text, False))
            words.append(0 if linked else len(text.split()))
        elif name:
            name = name.lower()
            if name == "a":
                linked = not slash and "href" in attributes.lower()
            elif name in ARTICLE:
                if not slash:
                    articles[name].append(len(found))
                name = "article"
            words.append(0)
            if slash:
                if opened.get(name):
                    closed_by[opened[name].pop()] = len(found)
                found.append(("</", name, False))
            else:
                opened.setdefault(name, []).append(len(found))
                found.append(("<", name, bool(attributes) and name not in ARTICLE and name != "body" and _marked(attributes)))
    asides = {i: end for i, end in closed_by.items() if found[i][2] or found[i][1] in ASIDE or found[i][1] == "header"}
    wrappers = _wrappers(asides, closed_by, articles, list(accumulate(words)))
    out, skip_to, within = [], 0, 0
    for i, (kind, value, marked) in enumerate(found):
        if i < skip_to:
            continue
        if i in asides and i not in wrappers and (marked or value in ASIDE or not within):
            skip_to = asides[i] + 1
            out.append(("gap", ""))
            continue
        within += (kind == "<") - (kind == "</") if value in ARTICLE else 0
        out.append((kind, value))
    return out


def _wrappers(asides: Mapping[int, int], closed_by: Mapping[int, int], articles: Mapping[str, list[int]],
              words: Sequence[int]) -> set[int]:
    """Those of ``asides`` (start to end) that the article stands in.  ``words``
    counts the words before each place that are not links."""
    if not asides:
        return set()
    last = len(words) - 1
    steps = [0] * (last + 1)
    for start, end in asides.items():
        steps[start] += 1
        steps[end] -= 1
    around = list(accumulate(steps))

    def outermost(places: list[int]) -> list[int]:
        least = min((around[i] for i in places), default=0)
        return [i for i in places if around[i] == least]

    own = outermost(articles["main"])
    first, end = (own[0], max(closed_by.get(i, last) for i in own)) if own else (0, last)
    own = sorted(own + outermost([i for i in articles["article"] if first <= i < end]))
    first_end = min((closed_by.get(i, last) for i in own), default=last)
    last_start = max(own, default=0)
    return {start for start, end in asides.items()
            if bisect(own, start) < bisect(own, end)
            or 2 * (words[end] - words[start]) > words[-1] and first_end >= start and last_start <= end}


def _marked(attributes: str) -> bool:
    words = " ".join(filter(None, (w for m in _NAMES.findall(attributes) for w in m)))
    return bool(words) and not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", words.lower()))


def best_region(tokens: Sequence[Token], weights: Mapping[Token, float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the largest sum of scores."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, token in enumerate(tokens):
        total += len(token[1].split()) if token[0] == "text" else weights.get(token, -COMMON)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i + 1)
    return region


def text_of(tokens: Sequence[Token]) -> str:
    """The blocks of some tokens, in page order."""
    blocks, parts = [], []
    for kind, value in [*tokens, ("</", "p")]:
        if kind == "text":
            parts.append(value)
        elif value == "br":
            parts.append(" ")
        elif value not in INLINE:
            if parts and (block := " ".join(unescape("".join(parts)).split())):
                blocks.append(block)
            parts = []
    return "\n\n".join(blocks)


def learn_weights(pages: Sequence[str], scales: Sequence[float] = (256, 64, 16, 4, 1)) -> dict[Token, float]:
    """Tag weights from pages whose article is labelled by an ``article`` or
    ``main`` element.  The largest scale that finds those articles best is kept,
    so that tags never seen inside one part it from what stands around it."""
    inside, outside, labelled = Counter(), Counter(), []
    for page in pages:
        tokens, depth, labels = tokens_of(page), 0, []
        for kind, value in tokens:
            own = kind != "text" and value in ARTICLE
            depth += (kind == "<") - (kind == "</") if own else 0
            labels.append(depth > 0 and not own)
            if kind in ("<", "</"):
                (inside if labels[-1] else outside)[kind, value] += 1
        labelled.append((tokens, labels))
    seen = inside.keys() | outside.keys()
    total_in, total_out = inside.total() + len(seen), outside.total() + len(seen)
    odds = {t: log((outside[t] + 1) / total_out) - log((inside[t] + 1) / total_in) for t in seen}

    def agreement(weights: dict[Token, float]) -> int:
        right = 0
        for tokens, labels in labelled:
            start, end = best_region(tokens, weights)
            right += sum(len(t[1].split()) * (1 if (start <= i < end) == label else -1)
                         for i, (t, label) in enumerate(zip(tokens, labels)) if t[0] == "text")
        return right

    choices = [{t: -COMMON - scale * max(0.0, o) for t, o in odds.items()} for scale in scales]
    return max(choices, key=agreement)


def labelled_pages(pages: DataFrame, most: int = 300, html: str = "html") -> list[str]:
    """About ``most`` pages with an article element, chosen by a hash."""
    marked = pages.where(F.col(html).rlike(r"(?i)<(article|main)\b")).select(F.col(html).alias("html"))
    return sorted(r.html for r in hashed_sample(marked, most, "html").collect())


def extract_text(pages: DataFrame, weights: Mapping[Token, float], html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column(html):
                tokens = tokens_of(page.as_py() or "")
                start, end = best_region(tokens, weights)
                texts.append(text_of(tokens[start:end]))
            yield batch_with(batch, **{text: pa.array(texts, pa.string())})

    return pages.mapInArrow(run, schema_with(pages, **{text: "string"}))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = table(spark, tables, "pages").select("page_id", "url", "html")
    found = extract_text(pages, learn_weights(labelled_pages(pages)), text="html")
    return found.select("page_id", "url", F.col("html").alias("text"), F.length("html").cast("long").alias("n_chars"))
