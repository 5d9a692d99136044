"""Boilerplate hints from an element's tag and attributes. Text density can override any hint except ``HIDDEN``."""

import re

from modelyard.llm.html_tree import BLOCK_TAGS

PLAIN, HIDDEN, HEADER, FURNITURE_TAG, FURNITURE_NAME = range(5)

HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6", "hgroup"])
# Controls and media, whose contents are not rendered as body text.
WIDGET_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
# Elements that HTML defines as separate from the main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Words in a class, id or role that indicate menus, page chrome, notices, ads, forms and reader comments.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header login masthead "
    "menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar".split()
)
# Words that describe position or structure. They are ignored, so "ad-slot" is still classified as an ad.
LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons container content form icons inner item items left links list "
    "main outer panel posts right section slot stories text thread top unit widget wrap wrapper".split()
)
# Words that mark a name as a modifier rather than the element's type, as in "has-sidebar" or "tag-cookies".
MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Words that mark a header as part of the article, as in "post-header".
ARTICLE_WORDS = frozenset("article entry post section story".split())
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def parse_attributes(source: str) -> dict[str, str]:
    """Parse the attributes from the source text of a start tag."""
    return {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(source)
    }


def _head_word(name: str) -> str | None:
    """Return the last non-layout word of a class, id or role, which identifies the element's type.

    For example, "reader-comments" counts as boilerplate, but "comments-open" and "related-work" do not.
    """
    words = [
        word
        for word in map(str.lower, NAME_WORD_PATTERN.findall(name))
        if word not in LAYOUT_WORDS
    ]
    if not words or MODIFIER_WORDS.intersection(words):
        return None
    return (
        "article"
        if words[-1] == "header" and ARTICLE_WORDS.intersection(words)
        else words[-1]
    )


def hint_of(tag: str, source: str) -> int:
    """Return the hint for a start tag. Class, id and role are ignored for headings and inline elements."""
    attributes = parse_attributes(source)
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if (
        is_hidden
        or tag in WIDGET_TAGS
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    ):
        return HIDDEN
    if tag in BOILERPLATE_TAGS:
        return FURNITURE_TAG
    if tag in HEADING_TAGS or tag not in BLOCK_TAGS:
        return PLAIN
    head_words = {
        _head_word(name)
        for key in ("class", "role", "id")
        for name in attributes.get(key, "").split()
    }
    if head_words & BOILERPLATE_WORDS - {"header"}:
        return FURNITURE_NAME
    return (
        HEADER
        if "header" in head_words | {tag} and "article" not in head_words
        else PLAIN
    )
