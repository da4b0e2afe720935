"""Main text of web pages as the maximum-scoring run of words and tags.

A page is read as a sequence of words and tags. Words score positive and tags negative; words
inside menus, footers, adverts and the like score negative too, except inside an open article,
where such an insert scores nothing. The weights are log odds learned
from labelled pages: those that mark their own main text with one ``article`` element. One pass
finds the contiguous run with the highest sum, and what it holds of scripts, menus and other
page furniture is left out.

Blocks are joined in page order by a line break, with white space inside a block as one space.
A NULL or empty page, or one without a positive run, has an empty text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.sources.tables import read_table

#: A comment or declaration, an element whose content is no text, a tag, or a text. A quote opens a value only after "=".
PART = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(script|style|template|noscript|textarea|title|svg|iframe|select)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*(?:"[^"]*"|'[^']*')?)*+)>|([^<]+|<)""", re.S | re.I)
#: Elements that end a line of text.
BLOCKS = frozenset("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements inside a line of text. All that HTML doesn't know count as one kind, however many a page invents.
INLINE = frozenset("a abbr audio b bdi bdo big canvas caption cite code data datalist del dfn em font i ins kbd label legend map mark math meter object optgroup option output picture progress q rp rt ruby s samp search small span strong sub sup time tt u var video".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements, and words in an element's class, id or role, that mark page furniture.
FURNITURE = frozenset("nav footer aside form menu dialog button".split())
MARKS = frozenset("ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus discussion footer login masthead menu modal nav navbar navigation newsletter notice notification popup promo promoted promotion recommended related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that only say what kind of box or list a name stands for.
BOXES = frozenset("area bar block box container holder inner item items link links list outer panel post posts section slot stories story text thread unit wrap wrapper zone".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
TABLE = frozenset("table tbody tfoot thead tr".split())
#: Elements that end tags and new blocks inside them don't reach out of.
SCOPE = frozenset("table td th caption button".split())
#: For an opening tag, the open elements that it ends, and the elements where the search for them stops.
IMPLIED = {
    "li": ({"li"}, SCOPE | {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, SCOPE | {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table", "tr"})),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("tbody", "tfoot", "thead"), ({"tbody", "tfoot", "thead"}, {"table"})),
}
PRIOR = {"word": 1.0, "furniture": -1.0}
TAG = -0.5


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    """A header is furniture only outside an article; inside, it holds the title."""
    if tag in FURNITURE or tag == "header" and not in_article:
        return True
    return tag not in ("body", "html", "article", "main") and any(_is_mark(name) for names in NAMES.findall(attributes) for name in names.lower().strip("\"'").split())


def _is_mark(name: str) -> bool:
    """Whether a name consists of marks, with or without a box: ``ad-slot`` is furniture, ``has-sidebar`` tells of the page around it."""
    words = set(re.findall("[a-z]+", name))
    return bool(words & MARKS) and words <= MARKS | BOXES


class _Open:
    """The open elements, and how many there are of each name."""

    def __init__(self):
        self.names: list[str] = []
        self.counts: Counter = Counter()

    def start(self, tag: str) -> None:
        self.names.append(tag)
        self.counts[tag] += 1

    def end(self, tag: str, closing: str) -> None:
        """Take away those that a tag ends, also where HTML lets their own end tag be left out."""
        if closing:
            rules = [({tag}, {"table"} if tag in TABLE else SCOPE if tag in BLOCKS or tag in FURNITURE else BLOCKS)]
        else:
            rules = [({"p"}, SCOPE)] * (tag in BLOCKS or tag in FURNITURE) + ([IMPLIED[tag]] if tag in IMPLIED else [])
        for ended, stops in rules:
            if not any(self.counts[name] for name in ended):
                continue
            for at in range(len(self.names) - 1, -1, -1):
                if self.names[at] in ended:
                    self.counts.subtract(self.names[at:])
                    del self.names[at:]
                    break
                if self.names[at] in stops:
                    break


def parts(html: str) -> Iterator[tuple[str, str, bool | None]]:
    """The page as (kind, text, whether an article is open); kind is ``word``, ``furniture`` or a tag's name.

    For furniture inside an article, the last is None: it tells nothing of where the article ends.
    """
    elements = _Open()
    furniture, articles = 0, 0  # number of open elements down to the outermost one of furniture, or 0
    for found in PART.finditer(html):
        _, closing, tag, attributes, text = found.groups()
        if text:
            yield "furniture" if furniture else "word", text, None if furniture and articles else articles > 0
        elif tag:
            tag = tag.lower()
            if tag in ("article", "main"):
                furniture = furniture if articles else 0  # an unclosed menu ends where the article begins
                articles = max(0, articles + (-1 if closing else 1)) if tag == "article" else articles
            before = furniture
            elements.end(tag, closing)
            furniture = furniture if len(elements.names) >= furniture else 0
            if not closing and tag not in VOID:
                elements.start(tag)
                if not furniture and _is_furniture(tag, attributes, articles > 0):
                    furniture = len(elements.names)
            yield tag if tag in BLOCKS or tag in VOID or tag in INLINE or tag in FURNITURE else "other", "", None if articles and (before or furniture) else articles > 0


def extract(html: str | None, weights: dict[str, float]) -> str:
    """Text of the page's best run."""
    found = list(parts(html or ""))
    best, best_run, total, start = 0.0, (0, 0), 0.0, 0
    for i, (kind, text, inside) in enumerate(found):
        if inside is not None:
            total += weights[kind] * len(text.split()) if text else weights.get(kind, TAG)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, best_run = total, (start, i + 1)
    blocks, own = [], []
    for kind, text, _ in found[slice(*best_run)]:
        if kind == "word":
            own.append(text)
        elif kind == "br":
            own.append(" ")
        elif kind in BLOCKS:
            blocks.append("".join(own))
            own = []
    blocks.append("".join(own))
    lines = (" ".join(unescape(b).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def learn_weights(pages: DataFrame, html: str = "html") -> dict[str, float]:
    """Log odds of each kind of word and tag inside and outside the article, over all pages that have exactly one."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for page in batch["html"]:
                found = list(parts(page or ""))
                if sum(kind == "article" and inside is not False for kind, _, inside in found) == 1:
                    for kind, text, inside in found:
                        if inside is not None:
                            seen[kind, inside] += len(text.split()) if text else 1
        yield pd.DataFrame([(k, i, n) for (k, i), n in seen.items()], columns=["kind", "inside", "n"])

    rows = pages.select(F.col(html).alias("html")).mapInPandas(count, "kind string, inside boolean, n long")
    totals = rows.groupBy("kind").agg(*(F.coalesce(F.sum(F.when(F.col("inside") == i, F.col("n"))), F.lit(0)).alias(name) for i, name in ((True, "inside"), (False, "outside"))))
    counts = {r["kind"]: (r["inside"] + 1, r["outside"] + 1) for r in totals.collect()}
    if "word" not in counts:
        return dict(PRIOR)
    inside, outside = (sum(c[i] for c in counts.values()) for i in (0, 1))
    odds = {k: math.log(a / inside) - math.log(b / outside) for k, (a, b) in counts.items() if k != "article"}
    return PRIOR | {k: max(o, 0.1) if k == "word" else min(o, -0.1 if k == "furniture" else 0.0) for k, o in odds.items()}


def main_text(html: Column, weights: dict[str, float]) -> Column:
    """``extract`` for a column of pages."""
    @F.pandas_udf(StringType())
    def run(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: extract(page, weights))

    return run(html)


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``."""
    pages = read_table(spark, folder, "pages")
    found = pages.select("page_id", "url", main_text(F.col("html"), learn_weights(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
