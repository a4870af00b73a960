"""Parse an HTML page into a tree of elements and text blocks, tolerating malformed markup."""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|template"
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_RAW_TEXT_TAG_PATTERN})(?=[\s>]).*?(?:</\1[^>]*+>?|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)|[!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NUMBER_PATTERN = re.compile(r"[0-9]+")

# HTML tags grouped by layout role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp
    select small span strike strong sub sup svg time tt u var wbr""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SUBHEADING_TAGS = _HEADING_TAGS - {"h1"}
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_LINK_LIST_TAGS = frozenset("div dl ol section td ul".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "option": {"option"}}

# Tags, ARIA roles and words in class, id or itemprop that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disqus footer gdpr header masthead menu modal nav navigation newsletter
    notice pagination popup promo related replies reply respond responses share sharing sidebar social sponsor
    sponsored subscribe toolbar widget""".split()
# These words often have a position prefix or a component suffix, as in `topnav` and `cookiebar`.
_BOILERPLATE_WORD_PATTERN = re.compile(
    rf"(?:bottom|left|main|page|right|side|site|top)?(?:{'|'.join(_BOILERPLATE_WORDS)})"
    r"(?:area|bar|block|box|form|links|list|slot|unit|wrap|wrapper)?"
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Comment section headings in English, German, Spanish and French.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:[0-9]+ )?(?:(?:reader )?comments|kommentare|comentarios|commentaires)(?: \([0-9]+\))?:?"
    r"|[0-9]+ (?:comment|replies|reply|responses?)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
# Class names with these prefixes describe an element's state or topic rather than its role.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_DECAY_PER_CONTAINER = 0.7
_ARTICLE_BONUS = 2.0
_MENU_LINK_DENSITY = 0.8
# Share of all prose above which apparent boilerplate is a content wrapper, for explicit and inferred titles.
_WRAPPER_SHARE, _UNTITLED_WRAPPER_SHARE = 0.5, 0.9


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its text lengths: `prose` outside links and `linked` inside them.

    `chrome` flags boilerplate. `headed` is true if an `h1` is a direct child of the element or of its own header.
    """

    tag: str
    parent: "Element | None" = None
    names: str = ""
    chrome: bool = False
    holds_title: bool = False
    headed: bool = False
    texts_before: int = 0
    prose: int = 0
    linked: int = 0
    links: int = 0
    content: int = 0
    near_content: float = 0.0

    @property
    def step(self) -> str:
        """The path segment: tag and first class or id, with numbers masked (`div.post-17` becomes `div.post-#`)."""
        name = self.names.partition(" ")[0]
        return f"{self.tag}.{_NUMBER_PATTERN.sub('#', name)}" if name else self.tag

    @property
    def score(self) -> float:
        """The content score, favouring the innermost element with most prose. Articles get a bonus and no decay."""
        return (
            _ARTICLE_BONUS * self.content
            if self.tag == "article"
            else self.near_content
        )

    @property
    def heads_article(self) -> bool:
        """Whether this is an article header, whose headings are part of the main text."""
        words = _tokenise_names(self.names)
        if self.tag != "header" and "header" not in words:
            return False
        return self.parent.tag in ("article", "main") or not _ARTICLE_WORDS.isdisjoint(
            words
        )


class Page:
    """A parsed page: its elements in document order, and its text nodes paired with their parent elements."""

    def __init__(self, html: str) -> None:
        self._root = self._current = Element("body")
        self._elements: list[Element] = []
        self._pieces: list[tuple[Element, str]] = []
        self._open: defaultdict[str, int] = defaultdict(int)
        self._blocks = [self._root]
        self._texts_read = 0
        self._read(html)
        self._settle_chrome()
        self._score()

    def best_path(self) -> str | None:
        """Return the normalised path of the highest-scoring container, or None if the page has no prose."""
        element, segments = self._best(), []
        while element:
            segments.append(element.step)
            element = element.parent
        return " ".join(reversed(segments)) or None

    def main_text(self, paths: list[str]) -> str:
        """Extract the text under the first matching path in `paths`, falling back to the page's best container."""
        matches = next(filter(None, map(self._at, paths)), None) or [
            self._best() or self._root
        ]
        best = max(matches, key=lambda element: element.score)
        # An article may span several similar elements, but a `div` or `td` with no class or id may be unrelated.
        allow_multipart = best.names or best.tag in ("article", "section")
        included = {
            match
            for match in matches
            if match is best or allow_multipart and match.names == best.names
        }
        for element in self._elements:
            if element.parent in included and not element.chrome:
                included.add(element)
            elif (
                element.tag in _HEADING_TAGS
                and element.parent.heads_article
                and element.parent.parent in included
            ):
                included.add(element)
        return " ".join(
            "".join(
                text if parent in included else " " for parent, text in self._pieces
            ).split()
        )

    def _best(self) -> Element | None:
        candidates = {self._root: None}
        for element in self._elements:
            if element.parent in candidates and not element.chrome:
                candidates[element] = None
        containers = [
            element
            for element in candidates
            if element.tag in _CONTAINER_TAGS or element is self._root
        ]
        best = max(reversed(containers), key=lambda element: element.score)
        return self._with_title(best) if best.score else None

    def _with_title(self, body: Element) -> Element:
        """Return the ancestor containing the title if `body` is at least half of its content, otherwise `body`."""
        ancestor = body
        while ancestor.parent and ancestor.tag != "article" and not ancestor.headed:
            ancestor = ancestor.parent
        return (
            ancestor
            if ancestor.headed
            and ancestor.parent
            and ancestor.content <= 2 * body.content
            else body
        )

    def _at(self, path: str) -> list[Element]:
        segments = path.split(" ")
        depths = {self._root: 1}
        for element in self._elements:
            depth = depths.get(element.parent, len(segments))
            if (
                depth < len(segments)
                and not element.chrome
                and element.step == segments[depth]
            ):
                depths[element] = depth + 1
        return [element for element, depth in depths.items() if depth == len(segments)]

    def _read(self, html: str) -> None:
        parts = _MARKUP_PATTERN.split(html)
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            tag = tag and tag.lower()
            if tag and tag not in _INLINE_TAGS:
                self._pieces.append((self._root, " "))
            if closing:
                self._end(tag)
            elif tag and tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
                self._start(tag, attributes)
            if text:
                self._add_text(text)

    def _add_text(self, text: str) -> None:
        text = unescape(text)
        self._pieces.append((self._current, text))
        if not (text := text.strip()):
            return
        if self._open["a"]:
            self._current.linked += len(text)
        else:
            self._current.prose += len(text)
        block = self._blocks[-1]
        if (
            block.tag in _SUBHEADING_TAGS
            and block.parent.texts_before == self._texts_read
        ):
            block.parent.chrome |= block.parent is not self._root and bool(
                _COMMENTS_HEADING_PATTERN.fullmatch(text)
            )
        self._texts_read += 1

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS:
            while (
                open_tag := self._blocks[-1].tag
            ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ()):
                self._end(open_tag)
        element = Element(
            tag, self._current, chrome=tag in _BOILERPLATE_TAGS, links=tag == "a"
        )
        element.holds_title, element.texts_before = (
            tag in ("h1", "main"),
            self._texts_read,
        )
        if tag == "h1":
            (
                self._current.parent if self._current.heads_article else self._current
            ).headed = True
        if attributes and (tag != "a" or attributes.count("=") > 1):
            _apply_attributes(element, attributes)
        self._elements.append(element)
        self._current = element
        self._open[tag] += 1
        if tag not in _INLINE_TAGS:
            self._blocks.append(element)
        if attributes.endswith("/") and self._open["svg"]:
            self._end(tag)

    def _end(self, tag: str) -> None:
        """Close the innermost open `tag` and its descendants. An unmatched inline end tag never closes a block."""
        while self._open[tag] and (
            tag not in _INLINE_TAGS
            or tag in _BOILERPLATE_TAGS
            or self._current.tag in _INLINE_TAGS
        ):
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed is self._blocks[-1]:
                self._blocks.pop()
            if closed.tag == tag:
                return

    def _settle_chrome(self) -> None:
        """Flag unnamed menus as boilerplate, and unflag wrappers that only look like it but contain the article."""
        self._mark_inner_articles()
        min_share = _WRAPPER_SHARE
        if not any(element.holds_title for element in self._elements):
            fallbacks = (
                element
                for tag in ("article", "h2")
                for element in self._elements
                if element.tag == tag
            )
            next(fallbacks, self._root).holds_title, min_share = (
                True,
                _UNTITLED_WRAPPER_SHARE,
            )
        total_prose = self._root.prose + sum(
            element.prose for element in self._elements
        )
        for element in reversed(self._elements):
            if element.holds_title and element.prose > min_share * total_prose:
                element.chrome &= element.tag in ("header", "footer", "nav")
            elif (
                element.links > 1
                and element.tag in _LINK_LIST_TAGS
                and not element.holds_title
            ):
                element.chrome |= element.linked >= _MENU_LINK_DENSITY * (
                    element.linked + element.prose
                )
            parent = element.parent
            parent.prose += element.prose
            parent.holds_title |= element.holds_title
            if not element.chrome:
                parent.linked += element.linked
                parent.links += element.links

    def _mark_inner_articles(self) -> None:
        """Flag articles nested in a titled article, which per the HTML standard are comments or teasers."""
        article_elements = set()
        for element in self._elements:
            if element.parent in article_elements:
                element.chrome |= element.tag == "article"
            if (
                element.parent in article_elements
                or element.headed
                and element.tag == "article"
            ):
                article_elements.add(element)

    def _score(self) -> None:
        for parent, text in self._pieces:
            if text != " ":
                parent.content += len(text.strip())
                parent.near_content = parent.content
        for element in reversed(self._elements):
            if not element.chrome and element.tag != "a":
                decay = _DECAY_PER_CONTAINER if element.tag in _CONTAINER_TAGS else 1.0
                element.parent.content += element.content
                element.parent.near_content += decay * element.near_content


def _apply_attributes(element: Element, attributes: str) -> None:
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = [*values.get("class", "").split(), *values.get("id", "").split()]
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    has_boilerplate_name = any(
        map(
            _BOILERPLATE_WORD_PATTERN.fullmatch,
            _tokenise_names(" ".join([*names, values.get("itemprop", "")])),
        )
    )
    element.names = " ".join(values.get("class", "").split() or names)
    element.chrome |= (
        bool(is_hidden)
        or values.get("role") in _BOILERPLATE_ROLES
        or has_boilerplate_name
    )


@lru_cache(maxsize=256)
def _tokenise_names(names: str) -> frozenset[str]:
    """Split the space-separated `names` into lowercase words, skipping names with a modifier prefix."""
    semantic_names = (
        name for name in names.split() if not name.startswith(_MODIFIER_PREFIXES)
    )
    return frozenset(
        word.lower()
        for name in semantic_names
        for word in _NAME_PART_PATTERN.findall(name)
    )
