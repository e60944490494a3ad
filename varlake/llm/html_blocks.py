"""Blocks of text in a web page, with what their surroundings say about them."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|$)")
DECLARATION = re.compile(r"<[!?/][^>]*(?:>|$)")
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|hidden|aria-hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""", re.I)

# Elements whose content is no text to read.
RAW = frozenset("script style noscript template iframe textarea title svg object annotation annotation-xml".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr br "
    # Formulas.
    "math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot msub msup msubsup munder mover munderover mstyle mpadded mphantom menclose mfenced".split()
)

# An open paragraph or item ends where one of these begins.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p "
    "pre section table ul".split()
)
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = frozenset("article aside body div footer form header main nav ol section table ul".split())

ASIDE = frozenset("head nav footer aside button select menu dialog".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())

# Words of class names and ids that mark menus, notices, adverts and reader comments.
CLEAR_WORDS = (
    r"adverts?|advertisement|breadcrumbs?|captcha|disqus|footer|gdpr|modal|nav|navbar|navigation|newsletter|paywall|pager|pagination|"
    r"popup|sidebar|signup|sponsored|subscribe|toolbar"
)
# Words that also occur in names made from what an article is about.
DOUBTFUL_WORDS = (
    r"ads?|banner|comments?|consent|cookies?|copyright|disclaimer|login|menu|notice|notification|promo|promotion|recommended|related|"
    r"replies|respond|share|sharing|social|sponsor|subscription|widget"
)
ASIDE_NAMES = re.compile(rf"(?:^|[\s_-])(?:{CLEAR_WORDS}|{DOUBTFUL_WORDS})(?:$|[\s_-])", re.I)
CLEAR_NAME = re.compile(rf"(?:^|[_-])(?:{CLEAR_WORDS})(?:$|[_-])", re.I)
# Inside an article doubtful words only count beside words that say nothing of its content:
# "share-buttons" is an aside, "related-work" and "table-widget" are not.
WHOLE_NAME = re.compile(
    rf"(?:(?:{CLEAR_WORDS}|{DOUBTFUL_WORDS}|area|articles|bar|block|bottom|box|buttons?|column|container|form|icons|inline|inner|items?|"
    r"left|links?|list|panel|posts|right|section|slot|stories|top|unit|wrap|wrapper|[0-9]+)(?:[_-]+|$))+",
    re.I,
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Class names that tell how a page is laid out, such as "no-sidebar", say nothing about the element itself.
LAYOUT_NAMES = re.compile(r"(?:^|(?<=\s))(?:no|has|with|without)[_-]\S+", re.I)
READER_NAMES = re.compile(r"(?:^|\s)(?:comments?|disqus|replies|respond|related|recommended)(?:$|[\s_-])", re.I)
HEAD_NAMES = re.compile(r"(?:^|[\s_-])(?:header|masthead|topbar)(?:$|[\s_-])", re.I)
MAIN_NAMES = re.compile(r"(?:^|\s)(?:article|content|entry|main|post|story)(?:[_-]?(?:body|content|text|main))?(?:$|\s)", re.I)


@dataclass(slots=True)
class Block:
    """``main`` is 2 inside a declared article, 1 inside a container named like one, else 0."""

    path: str
    text: str
    main: int
    linked: float


@dataclass(slots=True)
class Element:
    tag: str
    path: str
    aside: bool
    main: int
    named: tuple[int, ...] = ()  # places of the elements around it that only their names mark as an aside
    article: int = -1  # place of the declared article it is in
    in_form: bool = False  # in a form that begins inside the article, or outside any


def describe(attributes: str) -> tuple[str, str, str, bool]:
    """Classes, id, role and invisibility of an element."""
    classes, name, role, hidden = "", "", "", False
    for m in ATTRIBUTE.finditer(attributes):
        key, value = m[1].lower(), m[2] or m[3] or m[4] or ""
        if key == "class":
            classes = value
        elif key == "id":
            name = value
        elif key == "role":
            role = value.lower()
        elif key == "itemprop":
            role = "main" if value == "articleBody" else role
        elif key == "hidden" or key == "aria-hidden" and value == "true":
            hidden = True
        elif key == "style":
            hidden = hidden or "display:none" in value.replace(" ", "").lower()
    return classes, name, role, hidden


def telling_names(tag: str, classes: list[str], name: str) -> list[str]:
    """Names that can mark an element inside an article as an aside; ids of headings and sections may be made from their text."""
    found = [n for n in classes if CLEAR_NAME.search(n) or WHOLE_NAME.fullmatch(n)]
    if tag not in HEADINGS and (WHOLE_NAME.fullmatch(name) or tag != "section" and CLEAR_NAME.search(name)):
        found.append(name)
    return found


def enter(parent: Element, tag: str, attributes: str, at: int) -> Element:
    classes, name, role, hidden = describe(attributes) if attributes.strip() else ("", "", "", False)
    names = f"{classes} {name}".strip()
    main, article, in_form = parent.main, parent.article, parent.in_form or tag == "form"
    if tag in ("article", "main") or role in ("main", "article"):
        main, article, in_form = 2, at, False
    elif MAIN_NAMES.search(names):
        main = max(main, 1)
    # Inside an article a header holds its title.
    aside = parent.aside or hidden or tag == "header" and not parent.main or tag in ASIDE or role in ASIDE_ROLES
    named = parent.named
    if names and tag not in ("html", "body", "main"):
        own = LAYOUT_NAMES.sub("", names)
        if parent.main:
            own = " ".join(telling_names(tag, LAYOUT_NAMES.sub("", classes).split(), name))
        aside = aside or bool(READER_NAMES.search(own))
        if tag != "article" and (ASIDE_NAMES.search(own) or not parent.main and HEAD_NAMES.search(own)):
            named = (*named, at)
    return Element(tag, f"{parent.path}/{tag}.{names}" if names else f"{parent.path}/{tag}", aside, main, named, article, in_form)


def outside_asides(found: list[tuple[Block, Element]]) -> list[Block]:
    """Blocks outside forms that no name marks as an aside; names around the page's longest article don't count.

    If none is left, a form may hold the whole page, as some servers write it;
    then those in a container named like an article count.
    """
    sizes: dict[int, float] = {}
    around: dict[int, tuple[int, ...]] = {}
    for block, here in found:
        if here.article >= 0:
            sizes[here.article] = sizes.get(here.article, 0) + len(block.text) * (1 - block.linked)
            around.setdefault(here.article, tuple(n for n in here.named if n <= here.article))
    lifted = around[max(sizes, key=sizes.__getitem__)] if sizes else ()
    kept = [(block, here.in_form) for block, here in found if all(n in lifted for n in here.named)]
    return [block for block, in_form in kept if not in_form] or [block for block, _ in kept if block.main]


def parse(html: str) -> tuple[list[Block], list[str]]:
    """The readable blocks outside menus and the like, and the path of every element that isn't inline."""
    blocks: list[tuple[Block, Element]] = []
    paths: list[str] = []
    stack = [Element("", "", False, 0)]
    words: list[str] = []
    linked = total = at = in_link = 0

    def flush() -> None:
        nonlocal linked, total
        if words:
            text = " ".join(unescape("".join(words)).split())
            here = stack[-1]
            if text and not here.aside:
                block = next((e for e in reversed(stack) if e.tag not in INLINE), here)
                blocks.append((Block(block.path, text, here.main, linked / max(total, 1)), here))
            words.clear()
            linked = total = 0

    def leave(depth: int) -> None:
        nonlocal in_link
        in_link -= sum(e.tag == "a" for e in stack[depth:])
        del stack[depth:]

    while at < len(html):
        if html[at] != "<":
            end = html.find("<", at)
            end = len(html) if end < 0 else end
            words.append(html[at:end])
            total += end - at
            linked += (end - at) * (in_link > 0)
            at = end
            continue
        if html.startswith("<!--", at):
            end = html.find("-->", at + 4)
            at = len(html) if end < 0 else end + 3
            continue
        m = TAG.match(html, at) or LOOSE_TAG.match(html, at)
        if not m:
            m = DECLARATION.match(html, at)
            if not m:  # a plain "<"
                words.append("<")
            at = m.end() if m else at + 1
            continue
        at, tag = m.end(), m[2].lower()
        if tag not in INLINE:
            flush()
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                leave(depth)
        elif tag in RAW:
            if not m[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|$)", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif tag in VOID:
            words.extend([" "] if tag == "br" else [])
        else:
            closes = {"p"} if tag in ENDS_PARAGRAPH else SIBLINGS.get(tag, ())
            if closes:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].tag in closes:
                        leave(i)
                        break
                    if stack[i].tag in CONTAINERS:
                        break
            stack.append(enter(stack[-1], tag, m[3], at))
            in_link += tag == "a"
            if tag not in INLINE:
                paths.append(stack[-1].path)
    flush()
    return outside_asides(blocks), paths
