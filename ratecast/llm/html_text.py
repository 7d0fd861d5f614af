"""Main text of web pages, by the container that the pages of a host agree on.

Pages of one host come from one template. Each page scores its containers and votes for
the best one's path of tags and classes; Spark counts the votes of each host, and every
page is then read again at the path that its host prefers among those that it has. A host
can have any number of layouts, as long as each is more than a stray page or two of many.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.workspace import materialize

#: Share of a host's votes from which a path counts as one of its layouts. A page that has no such
#: path uses its own best.
LEAST_SHARE = 0.01

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not page text.
UNREAD = frozenset(
    "audio button canvas datalist dialog form head iframe math menu nav noscript object "
    "select svg template video footer aside header".split()
)
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption "
    "figure h1 h2 h3 h4 h5 h6 hgroup hr html li main ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
#: Elements that can hold a page's main text.
CONTAINERS = frozenset("article body center div main section table td".split())
#: Start tags that end an open element of the same group, as authors leave out those end tags.
IMPLIED_END = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
#: Words in a class or id that mark what surrounds the main text.
AROUND = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|"
    r"header|masthead|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[^a-z])"
)
#: Those that mark text beside the main text however long it is.
BESIDE = re.compile(r"(?:^|[^a-z])(?:ads?|advert\w*|comments?|consent|cookies?|disqus|gdpr|related|replies|sponsor\w*)(?:$|[^a-z])")
#: Elements that show that the main text is around or in them.
MAIN = frozenset("article h1 main".split())
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|xmp)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[/a-z][^>]*\Z",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
CLASS = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


def _named(pattern: re.Pattern, attributes: str) -> str:
    return " ".join("".join(found) for found in pattern.findall(attributes)).lower()


def _step(tag: str, attributes: str) -> str:
    """A tag and its classes without numbers, so that pages with numbered classes agree.

    Slashes go, too, as they part the steps of a path.
    """
    classes = sorted(set(re.sub(r"[\d/]+", "", _named(CLASS, attributes)).split()))
    return ".".join([tag, *classes])


#: Readings of a page, each of which opens one more element; after that all that may be opened are.
MOST_READINGS = 8


@dataclass
class Page:
    """What one reading finds.

    Containers are numbered in the order in which they begin, so each one's number is above
    its parent's (-1 for none). ``blocks`` are (container, text, letters in links).
    """

    parents: list[int] = field(default_factory=list)
    steps: list[str] = field(default_factory=list)
    blocks: list[tuple[int, str, int]] = field(default_factory=list)


def read_page(html: str) -> Page:
    """The readable blocks of a page and the containers around them.

    Navigation, forms, scripts and elements whose class or id names them as something around
    the main text are passed over, with all they hold. But a form or a named element that
    holds most of the page's text outside links is read, and only what is so in it is passed
    over. White space in a block is one space.
    """
    opened: set[int] = set()
    for _ in range(MOST_READINGS):
        passed: dict[int, int] = {}
        page = _read(html, opened, passed)
        most = max(passed, key=passed.__getitem__, default=None)
        if most is None:
            return page
        shown = sum(max(0, len(text) - linked) for _, text, linked in page.blocks)
        if 2 * passed[most] <= shown + sum(passed.values()):
            return page
        opened.add(most)
    return _read(html, None, {})


def _read(html: str, opened: set[int] | None, passed: dict[int, int]) -> Page:
    """One reading of a page, in which elements that start at a place in ``opened`` are not passed over.

    None opens all that may be. ``passed`` gets the letters outside links of each element
    that could be opened.
    """
    page = Page()
    open_tags: list[tuple[str, bool]] = []  # tag, and whether it opened a container
    depths: dict[str, list[int]] = {}  # where each tag is open
    inside = -1  # the innermost open container
    skipped = 0  # depth at which an unread element began, plus one
    parts: list[str] = []
    linked, in_link, at = 0, False, 0
    inner, letters, may_open = -1, 0, False  # the element passed over: its start, letters, whether it can be opened

    def block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            page.blocks.append((inside, text, linked))
        parts.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal skipped, inside
        if skipped > depth and may_open and letters:
            passed[inner] = letters
        while len(open_tags) > depth:
            tag, held = open_tags.pop()
            depths[tag].pop()
            if held:
                inside = page.parents[inside]
        if skipped > depth:
            skipped = 0

    for token in TOKEN.finditer(html):
        if token.start() > at and not skipped:
            text = html[at : token.start()]
            parts.append(text)
            linked += len(text) * in_link
        elif skipped and not in_link:
            letters += len(html[at : token.start()].strip())
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        ends = bool(token[2])
        if tag == "a":
            in_link = not ends
            continue
        if tag == "br":
            parts.append(" " * (not skipped))
            continue
        may_open = may_open or bool(skipped) and inner >= 0 and tag in MAIN
        breaks = tag in BLOCKS or tag in UNREAD
        if breaks:
            block()
        if ends:
            if depths.get(tag) and depths[tag][-1] >= skipped - 1:
                close(depths[tag][-1])
            continue
        if tag in VOID or skipped and token[4].endswith("/"):
            continue
        if tag in IMPLIED_END and open_tags and open_tags[-1][0] in IMPLIED_END[tag]:
            close(len(open_tags) - 1)
        names = _named(ATTRIBUTE, token[4]) if token[4] and tag not in ("html", "body") else ""
        around = tag in UNREAD or bool(AROUND.search(names))
        can_open = (tag == "form" or tag not in UNREAD) and not BESIDE.search(names)
        around = around and not (can_open if opened is None else token.start() in opened)
        if not (skipped or around or tag in CONTAINERS or tag in IMPLIED_END):
            continue
        holds = tag in CONTAINERS and not around and not skipped
        if holds:
            page.parents.append(inside)
            page.steps.append(_step(tag, token[4]))
            inside = len(page.steps) - 1
        depths.setdefault(tag, []).append(len(open_tags))
        open_tags.append((tag, holds))
        if around and not skipped:
            skipped = len(open_tags)
            inner, letters = token.start() if tag == "form" or tag not in UNREAD else -1, 0
            may_open = inner >= 0 and not BESIDE.search(names)
    if not skipped:
        parts.append(html[at:])
    elif may_open and letters:
        passed[inner] = letters
    block()
    return page


#: What a container keeps of the text of the containers in it, for each level between.
INHERITED = 0.8
#: Weight of elements that say that they hold the main text.
MEANT = {"article": 4.0, "main": 4.0}


def _tag(step: str) -> str:
    return step.partition(".")[0]


def _own_path(page: Page) -> str | None:
    worth = [0.0] * len(page.steps)
    best, score = -1, 0.0
    for container, text, linked in page.blocks:
        if container >= 0:
            worth[container] += max(0, len(text) - 2 * linked)
            best = max(best, container)
    for number in range(len(page.steps) - 1, -1, -1):  # a container comes after those around it
        here = worth[number] * MEANT.get(_tag(page.steps[number]), 1.0)
        if here > score:
            best, score = number, here
        if page.parents[number] >= 0:
            worth[page.parents[number]] += worth[number] * INHERITED
    steps = []
    while best >= 0:
        steps.append(page.steps[best])
        best = page.parents[best]
    return "/".join(reversed(steps)) or None


def best_path(html: str | None) -> str | None:
    """The path of the container that holds most of the text outside links, as near as can be."""
    return _own_path(read_page(html or ""))


def _with_surroundings(page: Page, path: list[str]) -> list[str]:
    """The texts at a path, with headings and text that stand beside it in the containers around.

    Goes outwards until a container says that it holds the main text, or has links beside
    the path. Other containers beside the path stay out.
    """
    agreed: list[int] = []  # steps of the path that lead to a container, -1 if it lies elsewhere
    found: list[int] = []  # the container at the path that this one is or lies in, or -1
    for number, (parent, step) in enumerate(zip(page.parents, page.steps)):
        upto = agreed[parent] if parent >= 0 else 0
        agreed.append(upto + 1 if 0 <= upto < len(path) and path[upto] == step else -1)
        found.append(number if agreed[number] == len(path) else found[parent] if parent >= 0 else -1)
    held: dict[int, list[int]] = {}
    for at, (container, _, _) in enumerate(page.blocks):
        held.setdefault(container, []).append(at)
    chosen = {at for container, blocks in held.items() if container >= 0 and found[container] >= 0 for at in blocks}
    around = {found[page.blocks[at][0]] for at in chosen}
    for length in range(len(path), 1, -1):
        if not chosen or _tag(path[length - 1]) in MEANT:
            break
        around = {page.parents[number] for number in around}
        beside = [at for number in around for at in held.get(number, ())]
        if any(2 * page.blocks[at][2] >= len(page.blocks[at][1]) for at in beside):
            break
        chosen.update(beside)
    return [page.blocks[at][1] for at in sorted(chosen)]


def text_at(html: str | None, paths: list[str]) -> str:
    """The blocks, one a line, at and around the first of ``paths`` that the page has text at.

    Without one, at the page's own best path; a page without containers is read whole.
    """
    page = read_page(html or "")
    steps = set(page.steps)
    for path in [*paths, None]:
        if path is None:
            path = _own_path(page)
        elif not steps.issuperset(path.split("/")):
            continue
        found = _with_surroundings(page, path.split("/")) if path else [text for _, text, _ in page.blocks]
        if found:
            return "\n".join(found)
    return ""


def host(url: Column) -> Column:
    """Host name of a URL in lower case; empty for null or where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def host_paths(pages: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """For each host the paths that its pages vote for: host, paths (most votes first).

    Each has at least ``least_share`` of the host's votes, so a host has at most
    1 / ``least_share`` of them.
    """
    vote = F.pandas_udf(lambda htmls: htmls.map(best_path), "string")
    votes = materialize(
        pages.select(host(F.col("url")).alias("host"), vote("html").alias("path")).where("path is not null").groupBy("host", "path").count(),
        columnar=True,
    )
    totals = votes.groupBy("host").agg(F.sum("count").alias("total"))
    layouts = votes.join(totals, "host").where(F.col("count") >= F.lit(least_share) * F.col("total"))
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("votes"), "path")))
    return layouts.groupBy("host").agg(F.transform(ordered, lambda x: x["path"]).alias("paths"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The rows of ``pages`` as struct ``row``, each with ``text``, its main text.

    Needs columns url and html; others are carried along. The whole html is read. A null
    or empty page has an empty text; pages without a host vote together. A bounded number of
    paths is kept for each host, so Spark broadcasts them while they are small and can
    split the pages of a large host otherwise.
    """
    paths = materialize(host_paths(pages), columnar=True)

    @F.pandas_udf("string")
    def read(htmls: pd.Series, wanted: pd.Series) -> pd.Series:
        return pd.Series([text_at(html, [] if at is None else list(at)) for html, at in zip(htmls, wanted)], dtype=object)

    placed = pages.select(F.struct("*").alias("row"), host(F.col("url")).alias("page_host"))
    joined = placed.join(paths, placed["page_host"] == paths["host"], "left")
    return joined.select("row", read("row.html", "paths").alias("text"))
