"""Parse an HTML page into text blocks and nodes that can be merged into a site style tree."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from xxhash import xxh3_64_intdigest


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Node roles inferred from the markup; FURNITURE means boilerplate. Styled prose has a class, so it
# may be part of a template.
PLAIN, PROSE, STYLED_PROSE, CELLS, TITLE, SECTION, ARTICLE, FURNITURE = range(8)

_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _name_set(
    "audio button canvas datalist head iframe noscript object script select style svg template "
    "textarea title video"
)
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _HEADING_TAGS | _name_set(
    "blockquote caption dd dl dt figcaption figure li ol p pre summary ul"
)
_TABLE_TAGS = _name_set("table tbody td tfoot th thead tr")
_INLINE_TAGS = _name_set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var"
)

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (_name_set("li"), _name_set("ul ol menu")),
    "dd": (_name_set("dd dt"), _name_set("dl")),
    "dt": (_name_set("dd dt"), _name_set("dl")),
    "td": (_name_set("td th"), _name_set("table")),
    "th": (_name_set("td th"), _name_set("table")),
    "tr": (_name_set("tr"), _name_set("table")),
}

# Tags, ARIA roles and keywords in class names, ids or labels that indicate boilerplate. The last
# line of keywords is German, French and Spanish.
_BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav")
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
_BOILERPLATE_WORDS = _name_set(
    "ad ads adsense advert adverts advertisement advertising aside banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies copyright crumbs discussion disqus foot footer gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo recommended related replies reply respond share sharing side sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget "
    "anzeige kommentare werbung commentaires publicite anuncio comentarios publicidad"
)

# A header with one of these words, or inside the article, holds the title and is not boilerplate.
_ARTICLE_WORDS = _name_set("article entry post story")

# Upper bound on the length of a site's name and tagline.
_MASTHEAD_CHARS = 200

_STATE_CLASS_RE = re.compile(r"(?<!\S)(?:category|tag|has|no|with|is)[-_]\S*")
_CLASS_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBER_RE = re.compile(r"\d{2,}")

# Python rejects integer strings with thousands of digits; nine already exceed the Unicode range.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{10})0*([0-9]{1,9})[0-9]*")


@dataclass(slots=True)
class Node:
    """A page's elements that share a position in the site tree. Parents precede their children."""

    index: int
    parent: int
    look: int
    role: int
    ordinal: int = 0
    key: int = 0
    elements: int = 0
    chars: int = 0
    link_chars: int = 0
    child_looks: list[str] = field(default_factory=list)
    marks_content: bool = False

    @property
    def style(self) -> int:
        """The node's presentation style: a hash of its children's signatures, in order."""
        return short_hash("/".join(self.child_looks))


@dataclass(slots=True)
class _OpenElement:
    tag: str
    node: Node
    unseen: bool = False
    in_link: bool = False
    in_prose: bool = False
    in_article: bool = False
    siblings: dict[str, int] = field(default_factory=dict)


def short_hash(text: str | bytes, seed: int = 0) -> int:
    """Return a 63-bit hash that fits in a signed long."""
    return (
        xxh3_64_intdigest(text.encode() if isinstance(text, str) else text, seed) >> 1
    )


def _is_hidden(attributes: dict) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _classify_role(
    tag: str, attributes: dict, class_and_id: str, in_article: bool
) -> int:
    boilerplate_hints = {tag} & _BOILERPLATE_TAGS
    if attributes and attributes.get("itemprop") != "articleBody":
        words = {
            word.lower()
            for word in _CLASS_WORD_RE.findall(_STATE_CLASS_RE.sub("", class_and_id))
        }
        words |= {
            (attributes.get(name) or "").lower() for name in ("aria-label", "itemprop")
        }
        boilerplate_hints |= (
            words & _BOILERPLATE_WORDS | {attributes.get("role")} & _BOILERPLATE_ROLES
        )
        in_article |= not words.isdisjoint(_ARTICLE_WORDS)
    if in_article:
        boilerplate_hints.discard("header")
    if boilerplate_hints:
        return FURNITURE
    if tag in _PROSE_TAGS:
        return TITLE if tag == "h1" else STYLED_PROSE if class_and_id else PROSE
    if tag in _TABLE_TAGS:
        return CELLS
    return {"article": ARTICLE, "section": SECTION}.get(tag, PLAIN)


class PageOutline(HTMLParser):
    """Parse a page into ``nodes`` and ``blocks``, a list of (node index, text) in document order.

    A node's key is a hash of its host and its path of tags and class names. Containers with the
    same signature (``look``) are distinguished by position and sibling count; paragraphs, headings
    and list items are merged.
    """

    def __init__(self, host: str, html: str):
        super().__init__()
        self.nodes = [Node(0, -1, 0, PLAIN, key=short_hash(host), elements=1)]
        self.blocks: list[tuple[int, str]] = []
        self._by_place: dict[tuple, Node] = {}
        self._stack = [_OpenElement("", self.nodes[0])]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self.feed(
            _LONG_CHAR_REF_RE.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
        )
        self.close()
        self._end_block()
        self._add_keys()
        self._spread_furniture()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            self.handle_endtag("head")
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag not in _VOID_TAGS:
            if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
                self._end_implied(tag)
            self._stack.append(self._open(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _HEADING_TAGS and not self._open_tags[tag]:
            tag = min(
                (name for name in _HEADING_TAGS if self._open_tags[name]), default=tag
            )
        while self._open_tags[tag]:
            if self._stack[-1].node is not self._stack[-2].node:
                self._end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.unseen:
            self._pending.append(data)
            if element.in_link:
                element.node.link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do, instead of failing on malformed input."""
        return self.parse_bogus_comment(i)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is not needed."""
        return j

    def _end_implied(self, tag: str) -> None:
        if self._stack[-1].tag == "head":
            self.handle_endtag("head")
        if self._open_tags["p"] and (
            self._stack[-1].tag == "p" or not self._stack[-1].unseen
        ):
            self.handle_endtag("p")
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if tags_to_close and any(self._open_tags[name] for name in tags_to_close):
            nearest_tag = next(
                e.tag
                for e in reversed(self._stack)
                if e.tag in tags_to_close or e.tag in scope_tags
            )
            if nearest_tag in tags_to_close:
                self.handle_endtag(nearest_tag)

    def _open(self, tag: str, attributes: dict) -> _OpenElement:
        parent = self._stack[-1]
        if (
            parent.unseen
            or tag in _NON_TEXT_TAGS
            or (attributes and _is_hidden(attributes))
        ):
            return _OpenElement(tag, parent.node, unseen=True)
        # A heading's id is usually a slug of its text and says nothing about its role.
        element_id = "" if tag in _HEADING_TAGS else attributes.get("id")
        class_and_id = f"{attributes.get('class') or ''} {element_id or ''}".strip()
        role = _classify_role(tag, attributes, class_and_id, parent.in_article)
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        if tag in _INLINE_TAGS and (role != FURNITURE or parent.in_prose):
            return _OpenElement(
                tag,
                parent.node,
                False,
                in_link,
                parent.in_prose,
                parent.in_article,
                parent.siblings,
            )

        self._end_block()
        signature = (
            f"{tag} {_NUMBER_RE.sub('', attributes.get('class') or class_and_id)}"
            if class_and_id
            else tag
        )
        if tag not in _PROSE_TAGS and role != FURNITURE:
            parent.siblings[signature] = parent.siblings.get(signature, 0) + 1
        parent.node.child_looks.append(signature)
        position = (
            parent.node.index,
            short_hash(signature),
            role,
            parent.siblings.get(signature, 0),
        )
        if position not in self._by_place:
            self._by_place[position] = Node(len(self.nodes), *position)
            self.nodes.append(self._by_place[position])
        node = self._by_place[position]
        node.elements += 1
        node.marks_content = tag in ("main", "h1")
        in_article = parent.in_article or role == ARTICLE or tag == "main"
        return _OpenElement(tag, node, False, in_link, tag in _PROSE_TAGS, in_article)

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                node = self._stack[-1].node
                node.chars += len(text)
                self.blocks.append((node.index, text))
            self._pending.clear()

    def _add_keys(self) -> None:
        sibling_counts = Counter((node.parent, node.look) for node in self.nodes)
        for node in self.nodes[1:]:
            path_segment = f"{node.look} {node.role} {node.ordinal} of {sibling_counts[node.parent, node.look]}"
            node.key = short_hash(path_segment, self.nodes[node.parent].key)

    def _spread_furniture(self) -> None:
        """Propagate the boilerplate role from each node to its descendants.

        A node that wraps the title or ``main`` and most of the text is reclassified as plain. If
        the page has no title outside boilerplate, text in other boilerplate nodes, such as long
        comments, doesn't count against the wrapper.
        """
        subtree_chars = [node.chars - node.link_chars for node in self.nodes]
        content_chars = subtree_chars.copy()
        has_title = [node.role == TITLE for node in self.nodes]
        for node in self.nodes[:0:-1]:
            subtree_chars[node.parent] += subtree_chars[node.index]
            self.nodes[node.parent].marks_content |= node.marks_content
            has_title[node.parent] |= has_title[node.index] and node.role != FURNITURE
            if node.role != FURNITURE or node.marks_content:
                content_chars[node.parent] += content_chars[node.index]

        def has_most_text(index: int) -> bool:
            has_most_content = content_chars[index] > max(
                content_chars[0] / 2, _MASTHEAD_CHARS
            )
            return 2 * subtree_chars[index] > subtree_chars[0] or (
                has_most_content and not has_title[0]
            )

        for node in self.nodes[1:]:
            if self.nodes[node.parent].role == FURNITURE:
                node.role = FURNITURE
            elif (
                node.role == FURNITURE
                and node.marks_content
                and has_most_text(node.index)
            ):
                node.role = PLAIN
