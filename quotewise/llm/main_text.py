"""The main text of web pages, by two passes of rules over their blocks.

A page is cut into blocks at block-level tags.  The first pass decides blocks
by what they are made of: running text is long, full of stop words and has few
links, and menus are the opposite.  Blocks in elements that never hold an
article, such as menus, footers, forms and adverts, are decided by those.  A
class name alone does not reject an element that the article itself lies in.
Pages in languages without a stop list are judged by length and links.  Short
blocks stay open.  In the second pass each takes the label of the nearest
block decided in the first, the good one of two at the same distance.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a about an and are as at be been but by can for from had has have he her his i if in is it its not of on or
    our she so that the their there they this to was we were which who will with would you your
    aber als am auch auf aus bei das dass dem den der des die ein eine einer es für hat ich im ist mit nach nicht
    noch nur oder sich sie sind über um und von vor war wie wird zu zum zur
    au aux avec ce cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus
    pour qu que qui sa se ses son sont sur un une vous
    al como con del el ella era es esta este fue ha hay la las lo los más muy no o para pero por se sin sobre su
    sus también una y ya
    """.split()
)

#: Elements whose content is never text, and those that never hold an article.
SILENT = "script style noscript template svg math canvas iframe object select textarea title audio video".split()
APART = "nav footer aside form button dialog menu header".split()
#: Words in class, id or role that mark an element as not part of the article.
APART_NAMES = """
    ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disclaimer footer form gdpr login masthead menu menubar modal nav navbar navigation newsletter notice notices
    notification pagination popup privacy promo promotion recommended related replies respond search share sharing
    sidebar signup social sponsor sponsored subscribe tags toc toolbar topbar widget
    """.split()
SECTIONS = ("article", "main")
BLOCKS = """
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
    """.split()
VOID = "area base br col embed hr img input link meta param source track wbr".split()
CLOSED_BY_NEXT = {"p": BLOCKS, "li": ["li"], "dt": ["dt", "dd"], "dd": ["dt", "dd"], "tr": ["tr"], "td": ["td", "th", "tr"], "th": ["td", "th", "tr"]}

#: First-pass bounds: characters, share of stop words, share of linked text.
SHORT, LONG = 70, 200
FEW_STOP_WORDS, MANY_STOP_WORDS = 0.12, 0.25
MANY_LINKS = 0.35
#: The same for running text inside an article.
MOST_LINKS = 0.8

_TOKENS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?!(?:svg|math)\b[^>]*/>)({'|'.join(SILENT)})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PART = re.compile(r"[a-z]+")
_HIDDEN = re.compile(r"""\bhidden\b(?!\s*=)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


@dataclass
class Block:
    """Text between two block-level tags.  ``section`` numbers the article it
    lies in, 0 for none; ``named`` numbers the elements around it whose names
    speak against an article; ``good`` is None while undecided."""

    section: int
    apart: bool
    named: tuple[int, ...] = ()
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    good: bool | None = None


def _apart(tag: str, attributes: str, in_section: bool) -> bool:
    if tag in APART and not (tag == "header" and in_section):
        return True
    return tag not in ("body", "html", *SECTIONS) and bool(_HIDDEN.search(attributes))


def _named_apart(tag: str, attributes: str) -> bool:
    if tag in ("body", "html", *SECTIONS) or not attributes:
        return False
    names = {part for found in _NAMES.findall(attributes) for part in _PART.findall("".join(found).lower())}
    return not names.isdisjoint(APART_NAMES)


def _is_running(block: Block) -> bool:
    return not block.apart and len(block.text.encode()) >= SHORT and block.linked <= MANY_LINKS * len(block.text)


def _reject_named(found: list[Block], sections: list[int]) -> None:
    """Reject what lies in elements with telling names, outer ones first, but for
    those that hold an article or most of the page's running text while none
    stands free before them.  ``sections`` has the section around each element."""
    total = sum(len(b.text) for b in found if _is_running(b))
    inside: dict[int, list[int]] = {}
    for k, block in enumerate(found):
        for element in block.named:
            inside.setdefault(element, []).append(k)
    kept: set[int] = set()
    for element in sorted(inside):
        first = inside[element][0]
        named = found[first].named
        if not kept.issuperset(named[: named.index(element)]):
            continue
        running = [found[k] for k in inside[element] if _is_running(found[k])]
        if any(b.section > sections[element] for b in running):
            keep = not any(b.section and _is_running(b) and kept.issuperset(b.named) for b in found[:first])
        else:
            keep = 2 * sum(len(b.text) for b in running) > total and not any(_is_running(b) and kept.issuperset(b.named) for b in found[:first])
        if keep:
            kept.add(element)
    for block in found:
        block.apart = block.apart or not kept.issuperset(block.named)


def blocks(page: str) -> list[Block]:
    """The page's blocks with text, in order, white space made single spaces."""
    stack: list[tuple[str, bool, int, tuple[int, ...]]] = []  # tag, apart, section, named
    open_tags: Counter[str] = Counter()
    sections, links = 0, 0
    around = [0]  # the section around each element with a telling name
    found = [Block(0, False)]

    def cut() -> None:
        found.append(Block(stack[-1][2] if stack else 0, bool(stack) and stack[-1][1], stack[-1][3] if stack else ()))

    for match in _TOKENS.finditer(page):
        token, tag = match[0], (match[3] or "").lower()
        if not tag:
            if token[0] != "<" or token == "<":
                found[-1].parts.append(token)
                found[-1].linked += len(token.strip()) if links else 0
            elif match[1]:
                found[-1].parts.append(" ")
            continue
        if tag == "a":
            links = 0 if match[2] else 1
        if tag in VOID:
            found[-1].parts.append(" ")
        elif match[2]:
            while open_tags[tag]:
                closed = stack.pop()[0]
                open_tags[closed] -= 1
                if closed == tag:
                    break
        elif not match[4].endswith("/"):
            while stack and tag in CLOSED_BY_NEXT.get(stack[-1][0], ()):
                open_tags[stack.pop()[0]] -= 1
            above = stack[-1] if stack else ("", False, 0, ())
            inner = above[2]
            if tag in SECTIONS:
                sections += 1
                inner = sections
            named = above[3]
            if _named_apart(tag, match[4]):
                named = (*named, len(around))
                around.append(above[2])
            open_tags[tag] += 1
            stack.append((tag, above[1] or _apart(tag, match[4], inner > 0), inner, named))
        if tag in BLOCKS or stack and (stack[-1][1], stack[-1][3]) != (found[-1].apart, found[-1].named):
            cut()
    for block in found:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
    found = [b for b in found if b.text]
    _reject_named(found, around)
    return found


def _stop_words(text: str) -> tuple[int, int]:
    """Stop words and all words."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words), len(words)


def decide(found: list[Block]) -> None:
    """Label every block, first by its own make-up and then by neighbours."""
    counts = [_stop_words(block.text) for block in found]
    running = [count for block, count in zip(found, counts, strict=True) if _is_running(block)]
    listed = sum(s for s, _ in running) >= MANY_STOP_WORDS * sum(n for _, n in running)
    for block, (stop, n) in zip(found, counts, strict=True):
        stops, links = stop / n, block.linked / len(block.text)
        in_article = block.section and len(block.text.encode()) >= SHORT and (stops >= MANY_STOP_WORDS or not listed)
        if block.apart or links > (MOST_LINKS if in_article else MANY_LINKS):
            block.good = False
        elif not listed and len(block.text.encode()) >= LONG:
            block.good = True
        elif len(block.text) >= SHORT and stops >= MANY_STOP_WORDS or len(block.text) >= LONG and stops >= FEW_STOP_WORDS:
            block.good = True
        elif len(block.text) >= LONG and not block.section:
            block.good = False
    before, after = _nearest(found, range(len(found))), _nearest(found, range(len(found) - 1, -1, -1))
    for k, block in enumerate(found):
        if block.good is None:
            near = [(abs(j - k), j) for j in (before[k], after[k]) if j is not None]
            closest = min(near, default=(0, 0))[0]
            labels = [found[j].good for distance, j in near if distance == closest]
            block.good = any(labels) if near else bool(block.section)


def _nearest(found: list[Block], order: range) -> list[int | None]:
    """For each block, the last decided one that ``order`` passes before it.
    Inside an article only its own blocks count; without any there, and none
    decided outside articles, a block has no neighbour."""
    out: list[int | None] = [None] * len(found)
    last: dict[int, int] = {}  # by section; 0 for the whole page
    for k in order:
        block = found[k]
        out[k] = last.get(block.section)
        if block.good is not None:
            last[0] = k
            if block.section and not block.apart:
                last[block.section] = k
    return out


def main_text(page: str | None) -> str:
    """The article's blocks, one per line; empty if the page has none."""
    found = blocks(page or "")
    decide(found)
    good = [b for b in found if b.good]
    # Where a page names its article, text outside is not part of it.
    if any(b.section for b in good):
        good = [b for b in good if b.section]
    return "\n".join(b.text for b in good)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page) for page in batch.column("html").to_pylist()]
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page.

    Character references are decoded.  A null page or one without an article
    has an empty text.  Rows that repeat stay.  An empty table gives an empty
    result.
    """
    return pages.selectExpr("CAST(page_id AS BIGINT) AS page_id", "url", "html").mapInArrow(_extract, "page_id BIGINT, url STRING, text STRING, n_chars BIGINT")
