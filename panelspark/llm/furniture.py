"""Classify HTML elements as boilerplate based on their own tag and attributes."""

import re

UNMARKED = "-"
# A boilerplate keyword within a longer name, such as `has-comments` or `social-history`.
HINTED = "hinted"
# A class or, failing that, an id or label that denotes only boilerplate, such as `share-buttons`.
NAMED, NAMED_BY_ID = "named", "id"
COMMENTS, HEADER = "comments", "header"
# A semantic tag or ARIA role that indicates boilerplate.
DECLARED = "declared"
# The text of a comment section heading, such as `12 Comments`.
COMMENT_HEADING = "announcing"

# HTML tags, ARIA roles, and class and id keywords that indicate boilerplate.
TAG_MARKS = {
    **dict.fromkeys(("aside", "dialog", "footer", "menu", "nav"), DECLARED),
    "form": NAMED,
    "header": HEADER,
}
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog complementary contentinfo dialog menu navigation search".split()
)
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts".split()
)
COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())
HEADER_WORDS = frozenset("header masthead".split())
BOILERPLATE_WORDS = ADVERT_WORDS.union(
    COMMENT_WORDS,
    """alert banner breadcrumb breadcrumbs consent cookie cookies copyright footer gdpr login menu
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    search share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split(),
)
# Stop words that only describe an element's position, layout or parent.
LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons container content entry form
    icons inline item left link links list main page panel post posts reader right section site slot
    stories text thread tools top unit user wrap wrapper""".split()
)
# Stop words that accompany a comment keyword in comment section headings.
COMMENT_PROMPT_WORDS = frozenset(
    "a add all leave no one post reader readers user write your".split()
)

_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Prefixes and modifiers from CSS naming conventions: `story__comments--open`, `js-comments`.
_CLASS_PREFIX_RE = re.compile("^.*__|^(?:[bclmou]|js|ui|wp)-")
_MODIFIER_SEPARATOR = "--"
# Grid column widths, as in `col-md-8`, are the only numbers used to distinguish containers.
_COLUMN_WIDTH_RE = re.compile(
    r"\b(?:col(?:-[a-z]{2,3})?|span|small|medium|large)-?([0-9]{1,2})\b"
)
_MAX_COMMENT_HEADING_LENGTH = 40


def classify_markup(
    tag: str, classes: str, element_id: str, role: str, label: str = ""
) -> tuple[str, str]:
    """Return an element's boilerplate mark and the lowercased words of its classes, id and role.

    `label` is the element's ARIA label or microdata property name.
    """
    if not (classes or element_id or role or label):
        return TAG_MARKS.get(tag, UNMARKED), ""
    class_words = [_words(name) for name in classes.split()]
    id_words = _words(element_id)
    all_words = [
        word for words in (*class_words, id_words, _words(role)) for word in words
    ]
    boilerplate_classes = (
        []
        if BOILERPLATE_WORDS.isdisjoint(all_words)
        else _find_boilerplate_classes(classes)
    )
    is_container = tag in ("div", "section")
    if role.lower() in BOILERPLATE_ROLES:
        mark = DECLARED
    elif tag in TAG_MARKS:
        mark = TAG_MARKS[tag]
    elif boilerplate_classes:
        mark = (
            NAMED
            if all(map(COMMENT_WORDS.isdisjoint, boilerplate_classes))
            else COMMENTS
        )
    elif role.lower() == "banner":
        mark = HEADER
    elif is_container and any(
        _has_only_keywords(words, HEADER_WORDS) for words in (*class_words, id_words)
    ):
        mark = HEADER
    elif any(words and words[0] in ADVERT_WORDS for words in class_words):
        mark = NAMED
    elif any(
        _has_only_keywords(words, BOILERPLATE_WORDS)
        for words in (id_words, _words(label))
    ):
        mark = NAMED_BY_ID
    else:
        mark = UNMARKED if BOILERPLATE_WORDS.isdisjoint(all_words) else HINTED
    return mark, " ".join([*all_words, *_COLUMN_WIDTH_RE.findall(classes)])


def is_comment_heading(heading: str) -> bool:
    """Check whether a heading only introduces a comment section, optionally with a count."""
    if len(heading) > _MAX_COMMENT_HEADING_LENGTH or not heading.isascii():
        return False
    significant_words = set(_words(heading)) - COMMENT_PROMPT_WORDS
    return bool(significant_words) and significant_words <= COMMENT_WORDS


def _find_boilerplate_classes(classes: str) -> list[list[str]]:
    """Return the words of boilerplate-only classes, with or without a prefix, ignoring modifiers."""
    stems = [name.partition(_MODIFIER_SEPARATOR)[0] for name in classes.split()]
    candidates = [
        _words(name)
        for stem in stems
        for name in (stem, _CLASS_PREFIX_RE.sub("", stem))
    ]
    return [
        words for words in candidates if _has_only_keywords(words, BOILERPLATE_WORDS)
    ]


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_RE.findall(text)]


def _has_only_keywords(words: list[str], keywords: frozenset[str]) -> bool:
    significant_words = set(words) - LAYOUT_WORDS
    return bool(significant_words) and significant_words <= keywords
