"""Main text of web pages, by wrappers learned from the pages of each host."""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricewise.llm.storage import slices, stored

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|textarea|title|svg)\b.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)[^>]*>?|<[!?/][^>]*>?", re.S | re.I)
#: Elements that do not end a line of text.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup "
             "time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that name what follows: they stay if it stays.
LABELS = HEADINGS | {"dt", "th"}
#: Elements whose text ends where the next of them begins, also without an end tag.
LEAVES = HEADINGS | {"p", "li", "dt", "dd", "td", "th", "tr", "option"}
#: Elements that hold no main text, unless an article stands in them.
ASIDE = set("nav footer aside button select noscript iframe object dialog menu form".split())
ARTICLES = {"article", "main"}
#: What elements with adverts or readers' comments are called. Their text differs from page to page, as an article's does.
OTHER_VOICES = set("ad ads advert adverts advertisement advertisements sponsored comment comments disqus".split())
#: Words that may stand beside those in such a name.
PLAIN_WORDS = set("area block body box container content footer form group holder inline item list main page post reader readers section "
                  "slot text thread unit user users wrap wrapper".split())
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)


@lru_cache(10_000)
def labelled(tag: str, attributes: str) -> str:
    """An element as a step of a path: its tag and names, without digits, which often number the page."""
    if tag in HEADINGS | ARTICLES:
        return tag
    names = {re.sub(r"\d+", "", name).replace("/", "_") for value in NAMES.findall(attributes) for name in value.strip("\"'").split()}
    return " ".join([tag, *sorted(names - {""})])


@lru_cache(100_000)
def other_voice(path: str, main: str = "") -> bool:
    """Whether an element between ``main`` and the text at ``path`` is named as adverts or readers' comments."""
    for step in path.split("/")[len(main.split("/")) if main else 0:]:
        for name in step.split(" ")[1:]:
            words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
            if words & OTHER_VOICES and words <= OTHER_VOICES | PLAIN_WORDS:
                return True
    return False


@lru_cache(100_000)
def set_aside(path: str, main: str) -> bool:
    """Whether an element between ``main`` and the text at ``path`` is a form, menu, footer or the like."""
    return any(step.split(" ")[0] in ASIDE for step in path.split("/")[len(main.split("/")) if main else 0:])


def blocks(page: str | None) -> list[tuple[str, str, bool]]:
    """The lines of text of a page that are not hidden or in a menu element: path of elements, text, and if it is all links."""
    found, line, opened, at = [], [], [], 0  # opened: tag, step of the path, and 1 or 2 if left out as an aside or hidden
    link, plain = None, False  # how many elements were open where a link began; whether the line has text outside of links

    def add(text: str) -> None:
        nonlocal plain
        line.append(html.unescape(text))
        plain = plain or link is None and not text.isspace() and text != ""

    def end_line() -> None:
        nonlocal plain
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            found.append(("/".join(step for _, step, _ in opened), text, not plain))
        plain = False

    for mark in MARKUP.finditer(page or ""):
        if not (opened and opened[-1][2]):
            add(page[at:mark.start()])
        at, closing, tag = mark.end(), mark[2], (mark[3] or "").lower()
        if tag == "a":
            link = None if closing else len(opened)
        if tag in INLINE or not tag and not mark[1]:
            continue
        end_line()
        if not tag or tag in VOID or tag in ("html", "body"):
            continue
        if closing:
            names = [name for name, _, _ in opened]
            if tag in names:
                del opened[len(names) - 1 - names[::-1].index(tag):]
                link = None if link is not None and link > len(opened) else link
            continue
        if opened and opened[-1][0] in LEAVES and (tag == opened[-1][0] or opened[-1][0] in HEADINGS | {"p"}):
            opened.pop()
        attributes, aside = mark[4] or "", opened[-1][2] if opened else 0
        if attributes and HIDDEN.search(attributes):
            aside = 2
        elif aside < 2:
            aside = int(tag not in ARTICLES and (aside or tag in ASIDE))
        opened.append((tag, labelled(tag, attributes), aside))
    if not (opened and opened[-1][2]):
        add((page or "")[at:])
    end_line()
    return found


def digest(text: str) -> int:
    return xxh64_intdigest(text) >> 1


class Item:
    """The text at one path of elements, over all pages of a host that have it.

    ``texts`` counts the pages on which each text stands there. Only about
    ``TEXTS`` of them are kept: where more come together, all counts fall by the
    next highest. So a text of most pages stays, with a count a little too low.
    """

    TEXTS = 256

    def __init__(self, pages: int = 1, repeated: bool = False, optional: bool = False, size: int = 0, linked: int = 0,
                 texts: dict[int, int] | None = None):
        self.pages, self.repeated, self.optional, self.size, self.linked = pages, repeated, optional, size, linked
        self.texts = Counter({int(text): n for text, n in (texts or {}).items()})

    def merge(self, other: Item) -> None:
        self.pages, self.size, self.linked = self.pages + other.pages, self.size + other.size, self.linked + other.linked
        self.repeated, self.optional = self.repeated or other.repeated, self.optional or other.optional
        self.texts.update(other.texts)
        if len(self.texts) > self.TEXTS:
            less = sorted(self.texts.values(), reverse=True)[self.TEXTS]
            self.texts = Counter({text: n - less for text, n in self.texts.items() if n > less})

    def template(self) -> dict[int, int]:
        """Texts of half of the pages or more, at least of three: parts of the template. All else is a text slot."""
        return {text: n for text, n in self.texts.items() if n >= max(3, self.pages / 2)}


class Wrapper:
    """What the pages of one host have in common: a sequence of items without alternatives.

    An item is a path of elements, in the order of the pages. It may be optional
    or repeated, and holds texts of the template or a slot for other text.
    """

    #: Above so many items, as on hosts that name elements at random, those of the fewest pages are forgotten.
    ITEMS = 2000

    def __init__(self, items: dict[str, Item] | None = None):
        self.items = items or {}

    @classmethod
    def of_page(cls, page: str | None) -> Wrapper:
        items: dict[str, Item] = {}
        for path, text, linked in blocks(page):
            item = items.setdefault(path, Item())
            item.repeated = item.size > 0
            item.size += len(text)
            item.linked += len(text) * linked
            item.texts[digest(text)] = 1
        return cls(items)

    @classmethod
    def from_json(cls, text: str) -> Wrapper:
        return cls({path: Item(*item) for path, *item in json.loads(text)})

    def to_json(self) -> str:
        return json.dumps([[path, i.pages, i.repeated, i.optional, i.size, i.linked, i.texts] for path, i in self.items.items()])

    def align(self, other: Wrapper) -> None:
        """Generalise to the other's pages as well: items that only one side has become optional and keep their place."""
        if not self.items or not other.items:
            self.items = self.items or other.items
            return
        mine, theirs = list(self.items), list(other.items)
        if mine != theirs:
            order: dict[str, None] = {}
            for kind, a0, a1, b0, b1 in SequenceMatcher(None, mine, theirs, False).get_opcodes():
                order |= dict.fromkeys(mine[a0:a1] if kind == "equal" else mine[a0:a1] + theirs[b0:b1])
            for path in order:
                if path not in self.items or path not in other.items:
                    (self.items.get(path) or other.items[path]).optional = True
            new = {path: other.items.pop(path) for path in theirs if path not in self.items}
            self.items = {path: self.items.get(path) or new[path] for path in order}
        for path, item in other.items.items():
            self.items[path].merge(item)
        if len(self.items) > 2 * self.ITEMS:
            kept = set(sorted(self.items, key=lambda path: (-self.items[path].pages, path))[:self.ITEMS])
            self.items = {path: item for path, item in self.items.items() if path in kept}

    def main(self) -> str:
        """Path of the article: the way down to most of the text, no further than an article or main element.

        Only text slots count in full. Links, texts of the template, adverts and comments weigh a quarter.
        """
        sizes, path = Counter(), ""
        for step, item in self.items.items():
            other = other_voice(step) or set_aside(step, "") or len(item.template()) >= max(len(item.texts) / 2, 1)
            weight = item.size / 4 if other else item.size - item.linked * 3 / 4
            parts = step.split("/")
            for k in range(1, len(parts) + 1):
                sizes["/".join(parts[:k])] += weight
            sizes[""] += weight
        while True:
            inner = [p for p in sizes if p and p.rpartition("/")[0] == path and p.rpartition("/")[2].split(" ")[0] not in LEAVES]
            best = max(inner, key=lambda p: (p.rpartition("/")[2] in ARTICLES, sizes[p]), default="")
            known = best.rpartition("/")[2] in ARTICLES
            if not best or not known and 2 * sizes[best] < sizes[path]:
                return path
            path = best
            if path.rpartition("/")[2] == "article":
                return path

    def rules(self) -> str:
        """What extraction needs: the main element, items that hold links only, and the template's texts with their pages."""
        main = self.main()
        inside = {path: item for path, item in self.items.items() if not main or f"{path}/".startswith(f"{main}/")}
        linked = [path for path, item in inside.items() if item.linked > 0.8 * item.size]
        template = {path: found for path, item in inside.items() if (found := item.template())}
        return json.dumps([main, linked, template])


class Rules:
    """A host's wrapper, ready to be applied to its pages."""

    def __init__(self, text: str):
        self.main, linked, template = json.loads(text)
        self.linked = set(linked)
        self.template = {(path, int(text)): n for path, texts in template.items() for text, n in texts.items()}


@lru_cache(1000)
def read_rules(text: str) -> Rules:
    return Rules(text)


def main_text(page: str | None, rules: Rules) -> str:
    """The lines of a page in its main element that fill text slots, with the headings of what stays.

    On a page that others copy, all text stands on several pages. So a line
    counts as template only if it stands on more than twice as many pages as the
    page's text at large.
    """
    lines = blocks(page)
    inside = [line for line in lines if not rules.main or f"{line[0]}/".startswith(f"{rules.main}/")]
    if not inside and lines:
        rules = Rules(Wrapper.of_page(page).rules())
        inside = [line for line in lines if not rules.main or f"{line[0]}/".startswith(f"{rules.main}/")]
    inside = [line for line in inside if not set_aside(line[0], rules.main) and not other_voice(line[0], rules.main)]
    seen = [rules.template.get((path, digest(text)), 1) for path, text, _ in inside]
    usual, half = 1, sum(len(text) for _, text, _ in inside) / 2
    for n, size in sorted(zip(seen, (len(text) for _, text, _ in inside))):
        usual, half = n, half - size
        if half <= 0:
            break
    kept, below, dropped = [], "", False  # below: the element of the next line that stays; dropped: lines were left out before it
    for (path, text, linked), n in zip(reversed(inside), reversed(seen)):
        tag = path.rpartition("/")[2].split(" ")[0]
        if tag in LABELS:
            # A label goes with its text: when all lines up to the next label of its rank or higher are left out.
            out = dropped and (not below or below in LABELS and below <= tag)
        else:
            out = n > 2 * usual or linked and path in rules.linked
        dropped = out or dropped and tag in LABELS and not kept
        if not out:
            kept.append(text)
            below, dropped = tag, False
    return "\n".join(reversed(kept))


def host(url: str = "url"):
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def host_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row ``host, rules`` per host, learned from all its pages.

    Each task aligns its pages of a host to one wrapper. These wrappers are
    brought together in two steps, so a host with most of the pages costs no
    task more than a share of them.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Wrapper] = {}
        for hosts, texts in slices(batches):
            for name, text in zip(hosts, texts):
                known.setdefault(name, Wrapper()).align(Wrapper.of_page(text))
            if len(known) >= 10_000:
                yield rows(known)
                known.clear()
        yield rows(known)

    def rows(known: dict[str, Wrapper]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(known), pa.string()), pa.array([w.to_json() for w in known.values()], pa.string())],
                               ["host", "wrapper"])

    def whole(group: pd.DataFrame) -> Wrapper:
        wrapper = Wrapper()
        for text in group["wrapper"].sort_values():
            wrapper.align(Wrapper.from_json(text))
        return wrapper

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": group["host"].iloc[:1], "wrapper": [whole(group).to_json()]})

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": group["host"].iloc[:1], "rules": [whole(group).rules()]})

    parts = stored(pages.select(host(url_col).alias("host"), html_col).mapInArrow(learn, "host string, wrapper string"), "page-wrappers")
    shares = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(16)).alias("share")).applyInPandas(merge, "host string, wrapper string")
    return stored(shares.groupBy("host").applyInPandas(finish, "host string, rules string"), "host-wrappers")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of each page, one line per block, as ``id_col, url_col, text``.

    White space within a block is one space; line break elements end a block.
    Text is left out, also inside an article, where

    - it stands in an element for menus, forms, footers and the like;
    - the wrapper of the page's host holds it as a text of the template, as with
      notices and buttons: three pages or more must share it;
    - the wrapper finds nothing but links in its place, as in related articles;
    - its element is named as adverts or readers' comments.

    On hosts with one or two pages, the second rule finds nothing. A page
    without its host's main element is read by its own. NULL and empty pages
    have an empty text. Pages without a readable url are taken for one host.
    Each row gives a row, also with a repeated or NULL id.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, urls, pages_, rules in slices(batches):
            texts = [main_text(page, read_rules(text)) for page, text in zip(pages_, rules)]
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string())],
                                  ["id", "url", "text"])

    wrappers = host_wrappers(pages, url_col, html_col)
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        host(url_col).alias("host"))
    return (stored(rows.join(wrappers, "host").select("id", "url", "html", "rules").mapInArrow(extract, "id long, url string, text string"),
                   "page-texts").withColumnsRenamed({"id": id_col, "url": url_col}))
