"""Split an HTML page into text blocks and annotate each with its position in the DOM."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Elements that terminate the current text block.
_BREAK_TAGS = {"br", "hr"}
# Elements that hold a paragraph, a list or a table, but never a whole article.
_TEXT_BLOCK_TAGS = set(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre "
    "summary table tbody tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = set(
    "article body center details div fieldset html main section td".split()
)
# Tags, roles and class name tokens that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header label menu nav select".split()
)
_BOILERPLATE_WORDS = re.compile(
    r"ads?|adbox|adslot|adsbygoogle|advert\w*|alert\w*|banner|breadcrumbs?|comments?|commentlist|"
    r"complementary|consent|contentinfo|cookies?|copyright|dialog|disclaimer|disqus|foot|\w*footer|"
    r"gdpr|header|legal|login|masthead|\w*menu|menubar|modal|\w*nav|navbar|navigation|newsletter|"
    r"notices?|pager|pagination|popup|promos?|promotion|recommend\w*|related|replies|reply|respond|"
    r"search|share|sharing|side|sidebar|signup|social|sponsor\w*|subscribe|toolbar|topbar|widgets?"
)
# Captions that introduce an ad, a comment section or related links, in four languages.
_BOILERPLATE_CAPTIONS = re.compile(
    r"[\W\d]*(?:advertisement|sponsored|anzeige|publicité|publicidad|"
    r"(?:reader |user )?comments|(?<=1 )comment|kommentare|commentaires|comentarios|"
    r"leave a (?:comment|reply)|related (?:articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)
_HINT_ATTRIBUTES = ("class", "id", "role", "rel")
_SUBHEADING_TAGS = {"h2", "h3", "h4", "h5", "h6"}
_TABLE_PART_TAGS = {"caption", "thead", "tr", "th"}
# Elements whose text is fallback content, rendered only by browsers that do not support them.
_FALLBACK_TAGS = {
    "audio",
    "canvas",
    "datalist",
    "noembed",
    "noframes",
    "object",
    "video",
}
_CONTENT_WORDS = {"article", "content", "entry", "main", "post", "prose", "story"}
_VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr".split()
)
# Tags that each start tag implicitly closes when they are the innermost open element.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
    |(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])[^>]*+(?<!/)
        .*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as `has-sidebar` and `tag-ads` describe the page, not the element.
_MODIFIER_CLASS = re.compile(
    r"(?:^|[-_])(?:has|no|with|without)[-_]|^(?:category|tag)-"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Text length multipliers used to select the core container, keyed by the enclosing region's hint.
_HINT_WEIGHTS = {"article": 20, "content": 3}
# Additional multiplier for text that follows an `<h1>` in the same container.
_HEADLINE_WEIGHT = 6


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    cue: str = ""
    classes: str = ""
    n_blocks: int = 0
    n_plain: int = 0
    holds_anchor: bool = False
    zone: str = ""
    # Number of open inline descendants with the same tag. Their end tags must not close this one.
    n_nested: int = 0
    first_run: "_Run | None" = None
    # Nearest ancestor-or-self with a content hint, and nearest one eligible to be the core.
    region: "_Element | None" = None
    container: "_Element | None" = None


class _Run(NamedTuple):
    text: str
    n_linked: int
    element: _Element
    gap: int


class Block(NamedTuple):
    """A run of text between two block-level tags."""

    text: str
    # Number of characters inside links.
    n_linked: int
    # `core`: the container with the most prose, or its article. `near`, `outside`: inside or
    # outside the content region enclosing the core. `loose`: there is no such region. `furniture`:
    # inside boilerplate markup such as a menu, footer, ad or comment section.
    zone: str
    # DOM tree distance from the previous block.
    gap: int
    # Offset back to the previous block with the same container, zone and tag, or 0 if none.
    sibling: int


def extract_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, tolerating unclosed and unmatched tags."""
    elements, runs = _parse(html)
    _set_first_runs(runs)
    _mark_boilerplate(elements)
    _mark_zones(elements, runs)
    blocks, last_index = [], {}
    for i, (text, n_linked, element, gap) in enumerate(runs):
        sibling_key = element.container, element.zone, element.tag
        blocks.append(
            Block(text, n_linked, element.zone, gap, i - last_index.get(sibling_key, i))
        )
        last_index[sibling_key] = i
    return blocks


def _parse(html: str) -> tuple[list[_Element], list[_Run]]:
    elements = [_Element("html", None)]
    stack, n_open, runs, fragments = elements[:], Counter(), [], []
    # Tracks a hidden inline element opened mid-sentence and its descendants with the same tag.
    hidden_tags: list[str] = []
    n_linked, link_depth, last_depth, min_depth = 0, 0, 1, 1

    def flush_run() -> None:
        nonlocal n_linked, last_depth, min_depth
        if text := " ".join("".join(fragments).split()):
            gap = last_depth + len(stack) - 2 * min_depth
            runs.append(_Run(text, min(n_linked, len(text)), stack[-1], gap))
            stack[-1].n_blocks += 1
            stack[-1].n_plain += max(len(text) - n_linked, 0)
            last_depth = min_depth = len(stack)
        fragments.clear()
        hidden_tags.clear()
        n_linked = 0

    def close_innermost() -> str:
        nonlocal link_depth, min_depth
        closed_tag = stack.pop().tag
        n_open[closed_tag] -= 1
        min_depth = min(min_depth, len(stack))
        link_depth = link_depth if link_depth <= len(stack) else 0
        return closed_tag

    parts = _MARKUP.split(html)
    fragments.append(unescape(parts[0]))
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        tag = tag.lower() if tag else "meta"
        is_block = (
            tag in _TEXT_BLOCK_TAGS
            or tag in _CONTAINER_TAGS
            or tag in _BOILERPLATE_TAGS
        )
        if tag in _BREAK_TAGS:
            flush_run()
        elif closing and hidden_tags and tag == hidden_tags[-1]:
            hidden_tags.pop()
        elif closing and tag == stack[-1].tag and stack[-1].n_nested:
            stack[-1].n_nested -= 1
        elif closing and (is_block or n_open[tag]):
            flush_run()
            while n_open[tag] and close_innermost() != tag:
                pass
        elif not closing and tag not in _VOID_TAGS:
            hint, classes = _classify_element(tag, attributes)
            # An inline element is boilerplate only if it does not interrupt a sentence or code.
            is_boilerplate = hint == "hidden" or (
                hint == "furniture" and not n_open["pre"]
            )
            if is_block or (is_boilerplate and not any(map(str.strip, fragments))):
                flush_run()
                tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
                while is_block and (
                    stack[-1].tag == "p" or stack[-1].tag in tags_to_close
                ):
                    close_innermost()
                elements.append(_Element(tag, stack[-1], hint, classes))
                stack.append(elements[-1])
                n_open[tag] += 1
            elif tag in hidden_tags[:1] or (hint == "hidden" and not hidden_tags):
                hidden_tags.append(tag)
            elif tag == stack[-1].tag:
                stack[-1].n_nested += 1
        if tag == "a":
            link_depth = (
                len(stack) if not closing and "href" in attributes.lower() else 0
            )
        if text and not hidden_tags:
            fragments.append(unescape(text))
            n_linked += len(fragments[-1].strip()) if link_depth else 0
    flush_run()
    return elements, runs


def _classify_element(tag: str, attributes: str) -> tuple[str, str]:
    """Return the hint inferred from an element's tag and attributes, and its `class` value."""
    attrs, words = {}, set()
    if attributes and tag not in ("html", "body"):
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        # Heading ids are slugs of the heading text, so `side-effects` does not indicate a sidebar.
        if tag == "h1" or tag in _SUBHEADING_TAGS:
            attrs.pop("id", None)
        for name in " ".join(attrs.get(key, "") for key in _HINT_ATTRIBUTES).split():
            if not _MODIFIER_CLASS.search(name):
                words.update(map(str.lower, _NAME_PART.findall(name)))
    if tag in _TABLE_PART_TAGS:
        words.discard("header")
    if (
        tag in _FALLBACK_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        hint = "hidden"
    elif tag == "header" or "header" in words:
        hint = "header"
    elif tag in _BOILERPLATE_TAGS or any(map(_BOILERPLATE_WORDS.fullmatch, words)):
        hint = "furniture"
    elif tag == "article" or attrs.get("itemprop") == "articleBody":
        hint = "article"
    else:
        hint = "content" if tag == "main" or words & _CONTENT_WORDS else ""
    return hint, attrs.get("class", "")


def _set_first_runs(runs: list[_Run]) -> None:
    for run in runs:
        element = run.element
        while element and not element.first_run:
            element.first_run, element = run, element.parent


def _has_boilerplate_caption(element: _Element) -> bool:
    """Return whether a `div` or `section` without a hint starts with a boilerplate caption.

    The caption must be a subheading, or a label followed by at most one more block.
    """
    caption = element.first_run
    if (
        element.tag not in ("div", "section")
        or element.cue
        or element.holds_anchor
        or not caption
    ):
        return False
    node = caption.element
    is_own_caption = node is element or (
        node.parent is element and node.tag in _TEXT_BLOCK_TAGS
    )
    covers_element = node.tag in _SUBHEADING_TAGS or (
        element.n_blocks <= 2 and not node.cue
    )
    return bool(
        is_own_caption
        and covers_element
        and _BOILERPLATE_CAPTIONS.fullmatch(caption.text)
    )


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Mark boilerplate subtrees, except those that wrap most of the page, as some forms do."""
    anchors = {}
    for element in reversed(elements):
        if element.tag in ("h1", "article", "main"):
            anchors[element.tag] = element
    for element in anchors.values():
        element.holds_anchor = True
    for element in reversed(elements[1:]):
        element.parent.n_blocks += element.n_blocks
        element.parent.n_plain += element.n_plain
        element.parent.holds_anchor |= element.holds_anchor

    root = elements[0].container = elements[0]
    for element in elements[1:]:
        parent = element.parent
        hint = "furniture" if _has_boilerplate_caption(element) else element.cue
        wraps_page = element.holds_anchor and 2 * element.n_plain > root.n_plain
        is_boilerplate = hint == "hidden" or (
            hint in ("furniture", "header") and not wraps_page
        )
        if is_boilerplate or parent.zone:
            element.zone = (
                "header" if hint == "header" and not parent.zone else "furniture"
            )
            element.zone = element.zone if is_boilerplate else parent.zone
        can_be_container = element.tag not in _TEXT_BLOCK_TAGS
        in_article = parent.region is not None and parent.region.cue == "article"
        opens_region = can_be_container and hint in _HINT_WEIGHTS and not in_article
        element.region = element if opens_region else parent.region
        is_container = opens_region or (can_be_container and element.n_blocks > 1)
        element.container = element if is_container else parent.container


def _find_densest_container(root: _Element, runs: list[_Run]) -> _Element:
    scores = Counter({root: 0})
    headline_containers = set()
    for text, n_linked, element, _ in runs:
        if not element.zone:
            weight = _HINT_WEIGHTS[element.region.cue] if element.region else 1
            weight *= (
                _HEADLINE_WEIGHT if element.container in headline_containers else 1
            )
            scores[element.container] += weight * (len(text) - n_linked)
            if (
                element.tag == "h1"
                and not n_linked
                and element.container.n_plain < root.n_plain
            ):
                headline_containers.add(element.container)
    return max(scores, key=scores.get)


def _mark_zones(elements: list[_Element], runs: list[_Run]) -> None:
    core = _find_densest_container(elements[0], runs)
    region = core.region
    if region and region.cue == "article":
        core = region
    default_zone = "outside" if region else "loose"
    wrapper = _find_headline_parent(elements[0], core)

    for element in elements:
        if element.zone:
            continue
        is_wrapper_text = element.parent is wrapper and element.tag in _TEXT_BLOCK_TAGS
        if (
            element is core
            or is_wrapper_text
            or _is_content_continuation(element, core, wrapper)
        ):
            element.zone = "core"
        elif element is region:
            element.zone = "near"
        else:
            element.zone = element.parent.zone if element.parent else default_zone
    _mark_headline(runs)
    _classify_headers(elements)


def _find_headline_parent(root: _Element, core: _Element) -> _Element | None:
    """Return the core's parent if it starts with the core's headline and is not the whole page."""
    parent = core.parent
    if parent is None or parent.n_blocks == root.n_blocks or core.cue == "article":
        return None
    first_run = parent.first_run
    has_headline = first_run.element.tag == "h1" and not first_run.n_linked
    return parent if has_headline and core.first_run.element.tag != "h1" else None


def _is_content_continuation(
    element: _Element, core: _Element, wrapper: _Element | None
) -> bool:
    """Return whether the element is a sibling that continues the core's content."""
    matches_core = (element.tag, element.classes) == (core.tag, core.classes)
    if not (matches_core and element.parent is core.parent and element.first_run):
        return False
    first_tag = element.first_run.element.tag
    is_section = (
        wrapper
        and first_tag in _SUBHEADING_TAGS
        and first_tag == core.first_run.element.tag
    )
    return bool(core.classes or core.tag == "section" or is_section)


def _classify_headers(elements: list[_Element]) -> None:
    """Mark headers as boilerplate, except for subheadings in headers inside the core."""
    core_headers = set()
    for element in elements:
        if element.zone == "header":
            if element.parent.zone == "core" or element.parent in core_headers:
                core_headers.add(element)
            is_subheading = element in core_headers and element.tag in _SUBHEADING_TAGS
            element.zone = "core" if is_subheading else "furniture"


def _mark_headline(runs: list[_Run]) -> None:
    """Mark the last `<h1>` at or before the core's start as core, unless it is the site title."""
    headline = None
    for run in runs:
        element = run.element
        is_site_title = not element.region and (
            element.zone == "header" or run.n_linked
        )
        if element.tag == "h1" and element.zone != "furniture" and not is_site_title:
            headline = element
        if element.zone == "core":
            break
    if headline:
        headline.zone = "core"
