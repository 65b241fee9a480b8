"""Cut web pages into blocks of text, each with the tags that it stands in."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

#: A comment, a tag with its attributes, or a declaration; a lone "<" stays text.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that hold plain characters up to their end tag, none of them shown as text of the page.
_RAW = frozenset("script style title textarea".split())
#: Elements with markup inside that is not shown as text of the page.
HIDDEN = frozenset("template noscript select svg iframe object annotation annotation-xml".split())
#: Elements in which "/>" ends a tag's element, as it does for themselves.
_DRAWN = frozenset(("svg", "math"))
#: Elements that stand inside a line of text and do not end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr br img input "
                   "math semantics maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom "
                   "mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder "
                   "munderover none".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind ends.
_SELF_ENDING = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())


@dataclass
class _Hidden:
    """A hidden element that is open: its place among the open tags, and what had been read before it."""

    place: int
    blocks: int
    parts: int
    linked: int
    line: list[str] | None = None


@dataclass(eq=False)
class Element:
    """An element that blocks stand in: its tag, its class, id and role names, and the element around it."""

    names: tuple[str, ...]
    around: Element | None = None
    depth: int = 0


@dataclass
class Block:
    """The text of a block, the innermost element that it stands in, and the share of its text in links."""

    text: str
    element: Element | None
    linked: float


def blocks(html: str) -> list[Block]:
    """All shown blocks with text, in page order, white space turned into single spaces.

    Elements left open are closed by the end of the element around them, so
    broken markup costs no text.  For the same reason a hidden element hides
    only what stands before its own end tag; without one, what follows it is shown.
    """
    found: list[Block] = []
    open_tags: list[tuple[str, Element | None]] = []
    count: Counter[str] = Counter()
    hidden: list[_Hidden] = []
    parts: list[str] = []
    linked = at = 0

    def end_block() -> None:
        nonlocal linked
        for element in reversed(hidden):
            if element.line is not None:
                break
            element.line = parts[:element.parts]
        text = " ".join(unescape("".join(parts)).split())
        if text and not (open_tags and open_tags[-1][0] == "option"):
            found.append(Block(text, open_tags[-1][1] if open_tags else None, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    while mark := _MARKUP.search(html, at):
        text, at = html[at:mark.start()], mark.end()
        parts.append(text)
        if any(tag == "a" for tag, _ in open_tags[-3:]):
            linked += len(text)
        closing, tag = mark[1], (mark[2] or "").lower()
        if not tag:
            continue
        closed = mark[3].endswith("/") and (tag in _DRAWN or any(count[one] for one in _DRAWN))
        if tag in _RAW and not closing and not closed:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in HIDDEN and not closing and not closed:
            hidden.append(_Hidden(len(open_tags), len(found), len(parts), linked))
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE and tag not in HIDDEN:
            end_block()
        if closing:
            if count[tag]:
                place = next(i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag)
                count.subtract(one for one, _ in open_tags[place:])
                del open_tags[place:]
                while hidden and hidden[-1].place >= place:
                    element = hidden.pop()
                    if element.place == place:  # the line goes on as it was before the element
                        del found[element.blocks:]
                        parts[:] = parts[:element.parts] if element.line is None else element.line
                        linked = element.linked
        elif tag not in _EMPTY and not closed:
            if tag in _SELF_ENDING:
                while open_tags and (open_tags[-1][0] == tag or open_tags[-1][0] in INLINE):
                    count[open_tags.pop()[0]] -= 1
            around = open_tags[-1][1] if open_tags else None
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(mark[3]))
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
            own = around if tag in INLINE else Element((tag, *words), around, around.depth + 1 if around else 0)
            open_tags.append((tag, own))
            count[tag] += 1
    parts.append(html[at:])
    end_block()
    return found
