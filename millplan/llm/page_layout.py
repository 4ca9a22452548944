"""Score each container in a page by how likely it is to hold the main content, using only that page's markup.

Tags and names that suggest boilerplate (menus, ads and so on) lower the scores within an element and exclude its
text from its ancestors' scores. Nothing is removed here, since a page-level wrapper can have any tag or name.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

from millplan.llm.element_names import HEADER_WORDS, name_words, is_layout_name
from millplan.llm.markup import BOILERPLATE_TAGS, HEADING_TAGS, Box, Page
from millplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Minimum number of characters for text to count as a paragraph rather than a label or a byline.
PARAGRAPH_SIZE = 80

# Weights for a container's own text and for the text of its nested containers. Article markup boosts both.
PLAIN_WEIGHTS = (1.0, 0.3)
ARTICLE_WEIGHTS = (2.2, 1.1)
# Score multipliers for possible noise (weak) and for explicitly marked noise that contains the headline (strong).
WEAK_PENALTY_FACTOR = 0.2
STRONG_PENALTY_FACTOR = 0.05

_RECORD_TAGS = ("div", "article", "li", "blockquote")


class PageLayout(Page):
    """A page with its ``containers`` in document order, the ``best`` content candidate and the likely ``headline``."""

    def __init__(self, html: str):
        super().__init__(html)
        self._find_noise()
        self._find_landmarks()
        self._weigh()
        self.containers = [box for box in self.boxes if not box.is_prose]
        best = max(
            reversed(self.containers),
            key=lambda box: (score(box), box.trust, box.is_article),
        )
        # Prefer the enclosing article element, since the headline and lead are often siblings of the body.
        self.best = next(
            (
                box
                for box in iter_self_and_ancestors(best)
                if box.tag == "article" and box.trust == best.trust
            ),
            best,
        )

    def opening(self, box: Box) -> str | None:
        """Return the tag of the heading that the box starts with, or None if it does not start with one."""
        tag = self.blocks[box.start].box.tag if box.start < box.end else None
        return tag if tag in HEADING_TAGS else None

    def runs(self, box: Box) -> list[list[Box]]:
        """Return groups of children with the same path, where each child could be a user comment."""
        children_by_path = defaultdict(list)
        for child in box.children:
            if child.tag in _RECORD_TAGS and child.size and not child.is_noise:
                children_by_path[child.path].append(child)
        return [
            group
            for group in children_by_path.values()
            if not any(map(self.opening, group))
        ]

    def has_byline(self, record: Box) -> bool:
        """Return whether the box starts or ends with a short line whose markup differs from the adjacent text."""
        if record.end - record.start < 2:
            return False
        edge_pairs = (
            self.blocks[record.start : record.start + 2],
            self.blocks[record.end - 2 : record.end][::-1],
        )
        lines = (
            line.text
            for line, neighbor in edge_pairs
            if line.box.path != neighbor.box.path
        )
        return any(
            len(text) < PARAGRAPH_SIZE and text[-1] not in ".?!" and not text.isdigit()
            for text in lines
        )

    def _find_noise(self) -> None:
        for box in self.boxes[1:]:
            names, parent = box.names, box.parent
            is_boilerplate = (
                box.tag in BOILERPLATE_TAGS
                and parent.tag not in ("blockquote", "figure")
                or self._heads_page(box)
            )
            has_noise_name = (
                names.tells_noise or names.hints_noise and not self._names_topic(box)
            )
            is_cell = box.tag in ("td", "th") and box.in_article and not box.children
            box.is_noise = (
                is_boilerplate
                or box.tag == "form"
                or names.is_hidden
                or has_noise_name
                and not is_cell
            )
            box.doubts = parent.doubts + box.is_noise
            box.in_furniture = (
                is_boilerplate or parent.in_furniture and box.tag != "article"
            )

    def _heads_page(self, box: Box) -> bool:
        """Return whether the box is the page header rather than an article, section or table header."""
        is_header = (
            box.tag == "header"
            or not box.is_prose
            and not box.names.words.isdisjoint(HEADER_WORDS)
        )
        if not is_header or box.in_article or box.parent.is_prose:
            return False
        next_box = self.blocks[box.end].box if box.end < box.parent.end else box
        return not (
            box.parent.parent
            and self.opening(box)
            and next_box.tag == "p"
            and next_box.parent is box.parent
        )

    def _is_section(self, box: Box) -> bool:
        """Return whether the box is a section element or starts with a heading, and continues with prose."""
        starts_section = box.tag == "section" or self.opening(box)
        return bool(starts_section) and all(
            child.is_prose or child.tag == "section" for child in box.children[1:2]
        )

    def _names_topic(self, box: Box) -> bool:
        """Return whether the name of a paragraph or section likely describes its topic rather than its role."""
        if box.is_prose:
            return not box.names.has_class
        is_slug = self.opening(box) and box.names.words <= name_words(
            self.blocks[box.start].text
        ) | {"section"}
        is_in_content = (
            box.in_article or box.parent.parent is not None and self.opening(box.parent)
        )
        return self._is_section(box) and bool(
            is_slug or box.tag == "section" and is_in_content
        )

    def _find_landmarks(self) -> None:
        """Clear the noise flag on page wrappers and set the ``trust`` multiplier on the remaining noise elements."""
        titles = [box for box in self.boxes if box.tag == "h1" and not box.in_furniture]
        for box in [
            box for box in titles if box.in_article and not box.doubts
        ] or titles:
            box.holds_main = box.in_article or not box.parent.names.tells_noise
        articles = [
            box for box in self.boxes if box.tag == "article" and not box.is_noise
        ]
        self.headline = self._headline()
        if landmark := self.headline or len(articles) == 1 and articles[0]:
            landmark.holds_headline = True

        for box in reversed(self.boxes[1:]):
            box.holds_main |= box.tag == "main"
            if box.is_noise:
                may_wrap = _may_wrap_page(box)
                is_flagged_by_name = not (box.in_furniture or box.names.is_hidden)
                box.is_noise = not (
                    is_flagged_by_name
                    and box.holds_main
                    or may_wrap
                    and box.holds_headline
                )
                if box.is_noise:
                    box.trust = (
                        WEAK_PENALTY_FACTOR
                        if may_wrap
                        else (
                            STRONG_PENALTY_FACTOR
                            if box.holds_headline or box.holds_main
                            else 0.0
                        )
                    )
            box.parent.holds_main |= box.holds_main and not box.is_noise
            box.parent.holds_headline |= box.holds_headline
        for box in titles:
            section = find_heading_section(box)
            section.is_article |= section.parent is not None and not box.is_noise

    def _headline(self) -> Box | None:
        """Return the highest-level heading followed by prose, breaking ties by noise depth, then document order."""
        prose_sizes, heading = Counter(), None
        for box, _, size in self.blocks:
            if box.tag in HEADING_TAGS:
                heading = box
            elif heading and not heading.in_furniture and box.doubts <= heading.doubts:
                prose_sizes[heading] += size
        candidates = (
            box
            for box, size in prose_sizes.items()
            if size >= PARAGRAPH_SIZE or box.in_article and not box.doubts
        )
        return min(candidates, key=lambda box: (box.tag, box.doubts), default=None)

    def _weigh(self) -> None:
        """Compute each box's text ``size``, excluding links and noise, and its ``weight`` for scoring."""
        for box, _, size in self.blocks:
            box.size = box.weight = box.own_weight = box.size + size
        for box in reversed(self.boxes):
            if len(box.children) > 1:
                self._compare_children(box)
            for child in box.children:
                if not child.is_noise:
                    box.size += child.size
                    box.weight += child.weight * child.trust
                    box.own_weight += (
                        child.own_weight * child.trust if child.is_prose else 0
                    )
        for box in self.boxes[1:]:
            box.trust *= box.parent.trust

    def _compare_children(self, box: Box) -> None:
        """Mark repeated text-only containers and sections as prose, and penalize repeated teasers and records."""
        sibling_groups = defaultdict(list)
        for child in box.children:
            if child.size and not (
                child.is_prose or child.is_noise or child.is_article
            ):
                if not child.children:
                    sibling_groups[child.path].append(child)
                elif self._is_section(child):
                    sibling_groups[
                        child.tag,
                        child.names.has_class and child.path,
                        self.opening(child),
                    ].append(child)
        has_heading = box.parent is not None and box.children[0].tag in HEADING_TAGS
        for children in sibling_groups.values():
            for child in children:
                child.is_prose = (
                    len(children) > 1 or has_heading and child.tag == "section"
                )
        articles = [child for child in box.children if child.tag == "article"]
        if len(articles) > 1 and self.headline and not box.holds_headline:
            for teaser in articles:
                teaser.trust *= WEAK_PENALTY_FACTOR
        for group in self.runs(box):
            if len(group) > 1 and all(map(self.has_byline, group)):
                for record in group:
                    record.is_record, record.trust = True, WEAK_PENALTY_FACTOR


def score(box: Box) -> float:
    """Return the container's main-content score. Short, penalized containers without article markup score zero."""
    if box.trust < 1 and box.size < PARAGRAPH_SIZE and not box.is_article:
        return 0.0
    own_factor, nested_factor = ARTICLE_WEIGHTS if box.is_article else PLAIN_WEIGHTS
    return box.trust * (
        own_factor * box.own_weight + nested_factor * (box.weight - box.own_weight)
    )


def iter_self_and_ancestors(box: Box | None) -> Iterator[Box]:
    """Yield the box and its ancestors, innermost first."""
    while box is not None:
        yield box
        box = box.parent


def find_heading_section(heading: Box) -> Box:
    """Return the section that a heading belongs to, skipping its header wrapper if it has one."""
    parent = heading.parent
    return (
        parent.parent
        if parent.tag in ("header", "hgroup") or parent.names.words & HEADER_WORDS
        else parent
    )


def _may_wrap_page(box: Box) -> bool:
    is_post = box.tag == "article" and box.holds_headline
    return not box.in_furniture and (
        box.tag == "form" or is_post or is_layout_name(box.names.words)
    )
