"""Heuristics for classifying an HTML element by its class names, id and role."""

import re
from typing import NamedTuple

from millplan.session import register_pickle_by_value

register_pickle_by_value(__name__)


def word_set(text: str) -> frozenset[str]:
    """Split a whitespace-separated string into a set of words."""
    return frozenset(text.split())


# Keywords that indicate boilerplate around an article.
ADVERT_WORDS = word_set(
    "ad ads adbox adsbygoogle adsense adslot adunit advert adverts advertisement advertising"
)
NOISE_WORDS = ADVERT_WORDS | word_set(
    "sponsor sponsored promo banner nav navbar navigation menu menubar topbar toolbar breadcrumb breadcrumbs "
    "pagination pager footer contentinfo copyright sidebar widget complementary cookie cookies consent gdpr popup "
    "modal disclaimer newsletter subscribe signup login sharing disqus"
)
# Boilerplate keywords that also have an everyday meaning, as in "side-effects".
AMBIGUOUS_WORDS = word_set(
    "promotion skip foot side aside rail related recommended trending notice alert dialog overlay search share "
    "social reply replies respond responses discussion"
)
# Keywords for main content, layout wrappers, sidebars and menus, headers, and generic parts of compound names.
CONTENT_WORDS = word_set("article post entry story content main text prose")
LAYOUT_WORDS = word_set("layout page site wrapper wrap container row grid")
SIDE_WORDS = word_set("sidebar side aside rail nav navbar menu")
HEADER_WORDS = word_set("header masthead")
_COMPOUND_PART_WORDS = word_set(
    "area articles bar block body bottom box buttons col column form icons inner item items left link links list "
    "media panel posts right section slot stories title tools top"
)
_KNOWN_WORDS = (
    NOISE_WORDS
    | AMBIGUOUS_WORDS
    | CONTENT_WORDS
    | LAYOUT_WORDS
    | HEADER_WORDS
    | _COMPOUND_PART_WORDS
)
_COMMENT_WORD_PATTERN = re.compile(
    r"[ck]omm?ent(?:s|list|ar(?:e|er|ios?)?|aires?|[io])?"
)

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"class|\bid\b|role|itemprop|hidden|style", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier class names, which describe a state or topic rather than the element's purpose.
_MODIFIER_PATTERN = re.compile(
    r"^(?:is|tag|category)[-_].*|(?:^|[-_])(?:has|no|with)[-_].*|^(?:comments|ads?)[-_](?:open|enabled|disabled|free)$"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class ElementNames(NamedTuple):
    """The parsed names of an element. ``label`` is its first class name, falling back to its id and then its role."""

    label: str = ""
    has_class: bool = False
    words: frozenset[str] = frozenset()
    tells_noise: bool = False
    """Strong signal: a class or role unambiguously marks the element as boilerplate, such as a menu or advert."""
    hints_noise: bool = False
    """Weak signal: some name suggests boilerplate. It could also be a topic, as ids are often derived from headings."""
    is_hidden: bool = False


def parse_element_names(tag: str, attributes: str) -> ElementNames:
    """Parse the names in an element's attributes. The tag of a custom element also counts as a name."""
    if "-" not in tag and not (
        attributes and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
    ):
        return ElementNames()
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes, ids, roles, properties = (
        [
            stripped
            for name in values.get(attribute, "").split()
            if (stripped := _MODIFIER_PATTERN.sub("", name))
        ]
        for attribute in ("class", "id", "role", "itemprop")
    )
    semantic_word_sets = [
        name_words(name)
        for name in [*classes, *roles, *properties, *[tag] * ("-" in tag)]
    ]
    id_word_sets = list(map(name_words, ids))
    words = frozenset().union(*semantic_word_sets, *id_word_sets)
    is_noise = any(map(_is_all_noise, semantic_word_sets)) or any(
        map(_has_comment_word, filter(_is_all_noise, id_word_sets))
    )
    may_be_noise = (
        not words.isdisjoint(NOISE_WORDS)
        or _has_comment_word(words)
        or any(map(_is_all_noise, id_word_sets))
    )
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return ElementNames(
        next(iter(classes + ids + roles), ""),
        bool(classes),
        words,
        is_noise,
        may_be_noise,
        bool(is_hidden),
    )


def is_layout_name(words: frozenset[str]) -> bool:
    """Return whether the words may name a wrapper that merely contains a sidebar or menu, as in "content-sidebar-wrap"."""
    noise_words = words & (NOISE_WORDS | AMBIGUOUS_WORDS)
    return bool(
        noise_words
        and noise_words <= SIDE_WORDS
        and words & (LAYOUT_WORDS | CONTENT_WORDS)
    )


def name_words(name: str) -> frozenset[str]:
    """Split a name into lowercase words at delimiters and camelCase boundaries."""
    return frozenset(map(str.lower, _NAME_WORD_PATTERN.findall(name)))


def _has_comment_word(words: frozenset[str]) -> bool:
    return any(map(_COMMENT_WORD_PATTERN.fullmatch, words))


def _is_all_noise(words: frozenset[str]) -> bool:
    unknown_words = words - _KNOWN_WORDS
    return all(map(_COMMENT_WORD_PATTERN.fullmatch, unknown_words)) and bool(
        unknown_words or words & (NOISE_WORDS | AMBIGUOUS_WORDS)
    )
