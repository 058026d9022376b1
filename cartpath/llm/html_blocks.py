"""Parse an HTML page into a flat list of text blocks. Accepts any string, including malformed markup."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Page zones inferred from the markup, from least likely to be main content (boilerplate) to most likely.
FURNITURE, BESIDE_ARTICLE, UNMARKED, ARTICLE = range(4)

# Elements whose content is never extracted as page text.
_SKIPPED_TAGS = "script style title textarea noscript template iframe svg select object audio video".split()

# Inline elements do not end a block; void elements have no end tag.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture q "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that contain prose, and elements that are implicitly closed when a sibling opens.
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = set("p pre blockquote".split())
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option td th tr".split())

# Tags, and keywords in a class, id or role, that indicate boilerplate around an article.
_BOILERPLATE_TAGS = set("aside button dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)

# Keywords in a class, id, role or itemprop that suggest article content, and confidence levels for semantic tags.
_ARTICLE_KEYWORDS = set("article content entry main post story".split())
_ARTICLE_LEVELS = {"main": 2, "article": 3}

# Teasers also use article markup, so it is only trusted if it covers more than this fraction of the page's prose.
_MIN_ARTICLE_SHARE = 0.2

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_PATTERN = re.compile(
    rf"""((?:[^<]++|<(?![a-z/!?]))++)
    |<!--(?:-?>|.*?(?:-->|\Z))
    |<({"|".join(_SKIPPED_TAGS)})(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}(?:(?<=/)>|.*?(?:</\2\b[^>]*+>?|\Z))
    |<(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?
    |<[^>]*+>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Names such as "has-sidebar" and "tag-social" describe an element's context or topic, not the element itself.
_IGNORED_NAME_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")

# A decimal character reference with eight or more digits, excluding leading zeros, is not a valid code point.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    text: str
    n_words: int
    link_density: float
    is_heading: bool
    is_paragraph: bool
    zone: int


class _Scope(NamedTuple):
    """Parsing context that text inherits from an open element and its ancestors."""

    tag: str = ""
    block_tag: str = ""
    article_level: int = 0
    is_furniture: bool = False
    is_header: bool = False
    is_link: bool = False
    is_hidden: bool = False


def blocks_of(page: str) -> list[Block]:
    """Return non-empty text blocks in document order, with HTML entities decoded and whitespace collapsed."""
    raw_blocks = []
    for fragments in _extract_text_runs(page):
        if words := "".join([text for text, _ in fragments]).split():
            fragment_sizes = [(len(text.strip()), scope) for text, scope in fragments]
            link_density = sum(
                [size for size, scope in fragment_sizes if scope.is_link]
            ) / sum([size for size, _ in fragment_sizes])
            raw_blocks.append(
                (" ".join(words), len(words), link_density, max(fragment_sizes)[1])
            )

    words_by_level = [0.0] * 4
    for _, n_words, link_density, scope in raw_blocks:
        words_by_level[scope.article_level] += (
            0 if scope.is_furniture else n_words * (1 - link_density)
        )
    page_level = next(
        (
            level
            for level in (3, 2, 1)
            if sum(words_by_level[level:]) > _MIN_ARTICLE_SHARE * sum(words_by_level)
        ),
        0,
    )
    return [
        Block(
            *fields,
            scope.block_tag in _HEADING_TAGS,
            scope.block_tag in _PARAGRAPH_TAGS,
            _classify_zone(scope, page_level),
        )
        for *fields, scope in raw_blocks
    ]


def _classify_zone(scope: _Scope, page_level: int) -> int:
    is_headline = scope.article_level > 0 and scope.block_tag in _HEADING_TAGS
    if scope.is_furniture or (scope.is_header and not is_headline):
        return FURNITURE
    if not page_level:
        return UNMARKED
    return ARTICLE if scope.article_level >= page_level else BESIDE_ARTICLE


def _extract_text_runs(page: str) -> list[list[tuple[str, _Scope]]]:
    """Group text fragments by block. A single `<br>` becomes a space; two in a row start a new block."""
    runs: list[list[tuple[str, _Scope]]] = [[]]
    scopes = [_Scope()]
    open_tag_counts = Counter()
    after_break = False

    def close_element(tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = scopes.pop().tag
            open_tag_counts[closed_tag] -= 1

    for text, _, closing_slash, tag, attributes in _TOKEN_PATTERN.findall(page):
        if text and not scopes[-1].is_hidden:
            runs[-1].append(
                (
                    (
                        html.unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text))
                        if "&" in text
                        else text
                    ),
                    scopes[-1],
                )
            )
            after_break = after_break and text.isspace()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br" and not after_break:
            runs[-1].append((" ", scopes[-1]))
            after_break = True
            continue
        is_block = tag not in _INLINE_TAGS
        if is_block and runs[-1]:
            runs.append([])
        if closing_slash:
            if open_tag_counts[tag] and (is_block or scopes[-1].tag in _INLINE_TAGS):
                close_element(tag)
        elif tag not in _VOID_TAGS:
            if is_block and open_tag_counts["p"]:
                close_element("p")
            if scopes[-1].tag == tag and tag in _IMPLICITLY_CLOSED_TAGS:
                close_element(tag)
            scopes.append(_enter_scope(scopes[-1], tag, attributes))
            open_tag_counts[tag] += 1
    return runs


def _enter_scope(parent: _Scope, tag: str, attribute_text: str) -> _Scope:
    level = _ARTICLE_LEVELS.get(tag, 0)
    is_boilerplate = tag in _BOILERPLATE_TAGS
    is_header = tag == "header"
    is_link = is_hidden = False
    if attribute_text and tag not in ("html", "body"):
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        is_link = tag == "a" and "href" in attributes
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        if names := " ".join(
            [
                attributes[name]
                for name in ("class", "id", "role", "itemprop")
                if name in attributes
            ]
        ):
            keywords = {
                word.lower()
                for word in _NAME_WORD_PATTERN.findall(
                    _IGNORED_NAME_PATTERN.sub("", names)
                )
            }
            level = level or int(not keywords.isdisjoint(_ARTICLE_KEYWORDS))
            is_boilerplate = is_boilerplate or not keywords.isdisjoint(
                _BOILERPLATE_KEYWORDS
            )
            is_header = is_header or "header" in keywords
    return _Scope(
        tag,
        parent.block_tag if tag in _INLINE_TAGS else tag,
        max(level, parent.article_level),
        tag != "main" and (is_boilerplate or parent.is_furniture),
        level < 2 and (is_header or parent.is_header),
        is_link or parent.is_link,
        is_hidden or parent.is_hidden,
    )
