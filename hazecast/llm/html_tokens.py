"""Tokenize an HTML page into block element starts, block element ends, and the text blocks between them."""

import html
import re
from collections import Counter
from typing import NamedTuple

import xxhash

# Token kinds. Text is PROSE, LINKS (mostly anchor text), or FURNITURE (boilerplate according to its markup).
START, ARTICLE_START, END, PROSE, LINKS, FURNITURE = range(6)

_BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section select summary table tbody td
    tfoot th thead tr ul""".split()
)
# Elements whose content is never rendered as page text.
_NON_CONTENT_TAGS = (
    "script|style|title|textarea|noscript|template|iframe|svg|object|canvas|video|audio"
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
# Tags, and words in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)
# Names such as "has-sidebar" describe the surrounding layout, not the boilerplate itself.
_LAYOUT_PREFIXES = ("has", "with", "no", "layout")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(?i:({_NON_CONTENT_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z))"
    rf"|(/?[a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.DOTALL,
)
_NAMING_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE
)
_HIDDEN = re.compile(
    r"""^(?:[^"]*"[^"]*")*?[^"]*\shidden(?![\w-])|display\s*:\s*none""", re.IGNORECASE
)


class Tokens(NamedTuple):
    """Tokens as parallel lists. A role is a hash of the token's name or text and its ancestor path."""

    roles: list[int]
    kinds: list[int]
    texts: list[str]


class _Element(NamedTuple):
    name: str
    role: int
    furniture: bool
    in_article: bool


def tokenize(page: str | None) -> Tokens:
    """Tokenize HTML, tolerating unclosed, misnested and truncated markup.

    Every start token has a matching end token, and the whole page is wrapped in a root element.
    """
    tokens, stack, open_tag_counts = (
        [(0, START, "")],
        [_Element("", 0, False, False)],
        Counter(),
    )
    text_buffer, link_chars, in_link = [], 0, False

    def flush_text() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_buffer).split()):
            kind = (
                FURNITURE
                if stack[-1].furniture
                else LINKS if 2 * link_chars > len(text) else PROSE
            )
            tokens.append((_hash_role(text, stack[-1].role), kind, text))
        text_buffer.clear()
        link_chars = 0

    def close_element() -> str:
        element = stack.pop()
        open_tag_counts[element.name] -= 1
        tokens.append((element.role ^ 1, END, ""))
        return element.name

    parts = _MARKUP.split(page or "")
    for text, tag, attributes in zip(
        parts[::4], [*parts[2::4], "hr"], [*parts[3::4], ""]
    ):
        if text:
            text_buffer.append(html.unescape(text))
            link_chars += in_link and len(text_buffer[-1])
        if not tag:
            continue
        name = tag.lower().removeprefix("/")
        if name in _BLOCK_TAGS:
            if text_buffer:
                flush_text()
            if tag[0] != "/":
                while (
                    stack[-1].name == "p"
                    and name != "button"
                    or stack[-1].name in _IMPLIED_END_TAGS.get(name, ())
                ):
                    close_element()
                stack.append(element := _build_element(name, attributes, stack[-1]))
                open_tag_counts[name] += 1
                tokens.append(
                    (element.role, ARTICLE_START if name == "article" else START, "")
                )
            elif open_tag_counts[name]:
                while close_element() != name:
                    pass
                in_link = False
        elif name == "a":
            in_link = tag[0] != "/" and "href" in attributes.lower()
        elif name == "br":
            text_buffer.append(" ")
        elif name == "hr":
            flush_text()
    while stack:
        close_element()
    return Tokens(*map(list, zip(*tokens)))


def _build_element(name: str, attributes: str, parent: _Element) -> _Element:
    """Build an element with its role hash and boilerplate flag.

    Digits in attribute values are excluded from the hash because they are often page-specific. A header inside an
    article holds its title, so it is not treated as boilerplate.
    """
    identifiers, is_boilerplate = [], False
    if attributes:
        identifiers = re.findall(
            r"[^\s\d\"']+", " ".join(_NAMING_ATTRIBUTES.findall(attributes))
        )
        for words in (
            re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", ident).lower())
            for ident in identifiers
        ):
            if (
                words
                and words[0] not in _LAYOUT_PREFIXES
                and name not in ("article", "main")
            ):
                is_boilerplate |= (
                    not _BOILERPLATE_WORDS.isdisjoint(words)
                    or "header" in words
                    and not parent.in_article
                )
        is_boilerplate |= "comment" in identifiers or bool(_HIDDEN.search(attributes))
    is_boilerplate |= (
        name in _BOILERPLATE_TAGS or name == "header" and not parent.in_article
    )
    role = _hash_role(" ".join(["<", name, *identifiers]), parent.role)
    return _Element(
        name,
        role,
        parent.furniture or is_boilerplate,
        parent.in_article or name == "article",
    )


def _hash_role(text: str, parent_role: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), parent_role) >> 1
