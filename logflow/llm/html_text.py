"""Main text of web pages by two passes over their blocks.

The first pass cuts a page into blocks of text and labels each by its length,
its share of linked text and its density of function words. Elements that
exist to hold an article, or anything but one, are evidence as well. Short
blocks without clear evidence stay undecided. In the second pass they take the
label of the nearest decided blocks.

Class names only hint at what an element holds. Blocks in elements named like
surroundings are left out at first. Where nothing else is an article, the named
element with the most text counts as if it had no such name.
"""

from __future__ import annotations

import html
from functools import partial

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.texts import map_columns

# Elements whose content is never text of the page.
HIDDEN = {"script", "style", "noscript", "template", "svg", "math", "head", "title", "iframe", "object",
          "select", "textarea", "button", "canvas", "audio", "video"}
# Elements that hold what surrounds an article.
AROUND = {"nav", "footer", "aside", "form", "menu", "dialog"}
MAIN = {"article", "main"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Words in a class, id or role that name such surroundings. "no-sidebar" names none.
NAMED_AROUND = regex.compile(
    r"(?<![a-z])(?<!(?<![a-z])(?:no|non|not|without|hide|hidden)[-_])(ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|disclaimer|footer|header|"
    r"masthead|menu|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|search|"
    r"share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])", regex.I)

# Frequent function words of the languages that pages are mostly written in.
FUNCTION_WORDS = frozenset(
    "the of and to in is that for it was on are with as be at by this have from or an not but "
    "der die das und ist nicht ein eine mit von für auf den dem des sich zu im auch als "
    "le la les un une des du et est que qui dans pour pas sur avec par au ce il "
    "el los las una y es en de se no por con para su al lo como más o".split())

LONG_CHARS = 140
FUNCTION_SHARE = 0.15
LINKED_SHARE = 0.5

TOKEN = regex.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)"
    # A quote that is never closed ends with its tag.
    r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?=>)|[^>]*)>|([^<]+|<)", regex.S)
NAMING = regex.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", regex.I)

LINK = regex.compile(r"(?:^|\s)href\s*=", regex.I)
HEADING_NAMES = regex.compile(r"(?<![a-z])(?:header|masthead)(?![a-z])", regex.I)

GOOD, BAD, OPEN = 1, -1, 0


def blocks(page: str) -> list[tuple[str, int, int, tuple]]:
    """(text, characters in links, evidence, elements around it that are named like surroundings) per block."""
    found: list[tuple[str, int, int, tuple]] = []
    stack: list[tuple[str, int, tuple]] = []  # open elements with the evidence and the names that hold inside
    pieces: list[str] = []
    linked = links = 0
    evidence, hints = OPEN, ()

    def close_block() -> None:
        nonlocal linked, links
        # References are decoded before white space is joined: some stand for it.
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found.append((text, linked, evidence, hints))
        pieces.clear()
        linked = links = 0

    at, end = 0, len(page)
    while at < end and (token := TOKEN.match(page, at)):
        at = token.end()
        closing, name, attributes, text = token.groups()
        if text:
            pieces.append(text)
            linked += len(text) if links else 0
            continue
        if name is None:
            continue
        name = name.lower()
        if name == "a":
            links = 0 if closing or not LINK.search(attributes) else 1
        if name not in INLINE:
            close_block()
        elif name in ("br", "img"):
            pieces.append(" ")
        if closing:
            if any(open_name == name for open_name, *_ in stack):
                while stack.pop()[0] != name:
                    pass
                evidence, hints = stack[-1][1:] if stack else (OPEN, ())
            continue
        if name in HIDDEN:
            rest = regex.compile(rf"</{regex.escape(name)}\s*>", regex.I).search(page, at)
            # An unclosed head ends where the body starts.
            if not rest and name in ("head", "title"):
                continue
            at = rest.end() if rest else end
            continue
        if name in VOID or attributes.endswith("/") and name in INLINE:
            continue
        inside, named_inside = evidence, hints
        named = " ".join("".join(groups) for groups in NAMING.findall(attributes)) if "=" in attributes else ""
        if inside == GOOD:
            named = HEADING_NAMES.sub("", named)  # an article has a header of its own
        if inside != BAD:
            if name in MAIN:
                inside = GOOD
            elif name in AROUND or name == "header" and inside != GOOD:
                inside = BAD
            elif named and name not in ("html", "body") and NAMED_AROUND.search(named):
                named_inside = (*hints, at)
        changed = (inside, named_inside) != (evidence, hints)
        if changed:
            close_block()
        if name not in INLINE or changed:
            stack.append((name, inside, named_inside))
            evidence, hints = inside, named_inside
    close_block()
    return found


def dense(text: str) -> bool:
    words = text.lower().split()
    return sum(word.strip(".,;:!?\"'()") in FUNCTION_WORDS for word in words) >= FUNCTION_SHARE * len(words)


def first_label(text: str, linked: int, evidence: int, known_language: bool) -> int:
    """The label a block earns by itself; function words only tell in a language whose words are known."""
    if evidence != OPEN:
        return evidence
    if linked > LINKED_SHARE * len(text):
        return BAD
    if len(text) >= LONG_CHARS:
        return GOOD if not known_language or dense(text) else BAD
    return OPEN


def main_text(page: str | None) -> str:
    """The page's article, one line per block."""
    found = blocks(page or "")
    text = _chosen([(*block, BAD if hints else evidence) for *block, evidence, hints in found])
    if text or not any(hints for *_, hints in found):
        return text
    # Nothing is left without the named elements, so one of them holds the article.
    sizes: dict[tuple, int] = {}
    for block, linked, evidence, hints in found:
        if evidence != BAD and len(hints) == 1:
            sizes[hints] = sizes.get(hints, 0) + len(block) - linked
    largest = max(sizes, key=sizes.get, default=())
    return _chosen([(*block, BAD if hints not in ((), largest) else evidence) for *block, evidence, hints in found])


def _chosen(found: list[tuple[str, int, int]]) -> str:
    unlinked = [text for text, linked, evidence in found if evidence == OPEN and linked <= LINKED_SHARE * len(text)]
    known_language = dense(" ".join(unlinked))
    labels = [first_label(*block, known_language) for block in found]
    decided = [i for i, label in enumerate(labels) if label != OPEN]
    kept, following = [], 0
    for i, (text, _, _) in enumerate(found):
        label = labels[i]
        if label == OPEN:
            while following < len(decided) and decided[following] < i:
                following += 1
            near = [(abs(i - j), -labels[j]) for j in decided[max(following - 1, 0):following + 1]]
            # Between equally near neighbours, text wins over surroundings.
            label = -min(near)[1] if near else GOOD
        if label == GOOD:
            kept.append(text)
    return "\n".join(kept)


def _extract_columns(ids: list, pages: list) -> tuple:
    return ids, [main_text(page) for page in pages]


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """(id, url, text): the main text of every whole page.

    White space inside a block is one space and blocks are lines. A null or
    empty page, or one without an article, has an empty text. Rows come back
    one for one, repeated and null ids included. Other columns of ``pages``
    play no part.
    """
    rows = pages.select(F.struct(F.col(id_col).alias("id"), F.col(url_col).alias("url")).alias("page"),
                        F.col(html_col).alias("html"))
    page_type = rows.schema["page"].dataType.simpleString()
    return map_columns(rows, partial(_extract_columns), f"page {page_type}, text string").select(
        F.col("page.id").alias(id_col), F.col("page.url").alias(url_col), "text")
