"""Generate a page's votes on its host's template, and extract its article using the aggregated results."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate, takewhile
from typing import NamedTuple

import xxhash

from millplan.llm.element_names import word_set
from millplan.llm.markup import CONTAINER_TAGS, HEADING_TAGS, PROSE_TAGS, Box
from millplan.llm.page_layout import (
    PARAGRAPH_SIZE,
    PageLayout,
    iter_self_and_ancestors,
    score,
    find_heading_section,
)
from millplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Roles that voting can assign to a path: the article container, a reader comment, and a wrapper around comments.
ARTICLE = "article"
COMMENT = "comment"
THREAD = "thread"
# Boilerplate whose text repeats across articles: an embedded box, an embedded link list, and a separate container.
INSERT, MENU, NOTICE = RECURRING = ("insert", "menu", "notice")
# A heading outside the container whose text differs between articles.
HEADLINE = "headline"

VoteResults = Mapping[tuple[int, str], tuple[int, int]]
"""Maps each accepted (path, role) to its vote count and the number of articles that contain the path."""

# Keywords in element names that indicate article content.
_BODY_TEXT_WORDS = word_set(
    "body content text prose paragraph steps faq gallery footnotes transcript"
)


class Vote(NamedTuple):
    """A vote on assigning a role to a path. ``stance`` is 1 for, -1 against and 0 to abstain."""

    path: int
    role: str
    stance: int = 0
    content: int | None = None
    """Hash of the text at the path, set for roles that depend on whether the text repeats."""


def ballot(page: PageLayout) -> tuple[int, list[Vote]]:
    """Return the hash of the article found without host results, and the page's votes (none if it has no article)."""
    indices = _find_article_block_indices(page, page.best, {})
    if not indices:
        return 0, []
    other_paths = {
        box.path for box in page.containers if box.own_weight and box.trust
    } - {page.best.path}
    votes = [
        Vote(page.best.path, ARTICLE, 1),
        *(Vote(path, ARTICLE, -1) for path in other_paths),
    ]
    votes += [
        *_generate_insert_votes(page, indices),
        *_generate_comment_votes(page, indices),
    ]
    if heading := _find_preceding_heading(page, page.best):
        votes.append(
            Vote(heading.path, HEADLINE, content=_hash_blocks(page, [heading.start]))
        )
    if headline_container := _find_headline_container(page):
        votes.append(
            Vote(
                page.best.path,
                NOTICE,
                content=_hash_blocks(page, range(page.best.start, page.best.end)),
            )
        )
        indices = [*indices, *range(headline_container.start, headline_container.end)]
    return _hash_blocks(page, indices), votes


def extract_article_text(
    page: PageLayout, vote_results: VoteResults
) -> tuple[str, bool]:
    """Return the page's article text and whether the host's vote confirmed its container."""
    best_is_notice = (page.best.path, NOTICE) in vote_results
    container = (
        best_is_notice
        and _find_headline_container(page)
        or _select_container(page, vote_results)
    )
    text = "\n\n".join(
        page.blocks[index].text
        for index in _find_article_block_indices(page, container, vote_results)
    )
    return text, (container.path, ARTICLE) in vote_results


def _find_headline_container(page: PageLayout) -> Box | None:
    """Return the headline's container if the best container is disjoint from it and was picked on size alone."""
    candidate = page.headline and find_heading_section(page.headline)
    best = page.best
    is_disjoint = (
        candidate
        and not candidate.doubts
        and (candidate.end <= best.start or best.end <= candidate.start)
    )
    return candidate if is_disjoint and not best.is_article else None


def _select_container(page: PageLayout, vote_results: VoteResults) -> Box:
    """Select the article container from the vote results, falling back to the page's best container."""

    def get_vote_count(box: Box) -> int:
        return vote_results[box.path, ARTICLE][0]

    def get_priority(box: Box) -> tuple[bool, bool]:
        return (
            2 * get_vote_count(box) > vote_results[box.path, ARTICLE][1],
            box.holds_main,
        )

    voted_boxes = sorted(
        (box for box in page.containers if (box.path, ARTICLE) in vote_results),
        key=score,
    )
    candidates = list({box.path: box for box in voted_boxes}.values())
    # The article container of one template may be just a wrapper in another.
    strong_candidates = [
        box for box in candidates if get_priority(box)[0] and box.size
    ] + [page.best] * page.best.is_article
    wrappers = {
        ancestor
        for box in strong_candidates
        for ancestor in iter_self_and_ancestors(box.parent)
        if not ancestor.own_weight
    }
    candidates = [box for box in candidates if box is page.best or box not in wrappers]
    if not candidates:
        return page.best

    top_priority = max(map(get_priority, candidates))
    top_candidates = [box for box in candidates if get_priority(box) == top_priority]
    preferred = max(top_candidates, key=lambda box: (box is page.best, score(box)))
    if top_priority[0]:
        # Each candidate won a majority where its path occurs. Comments can outscore an article but do not precede it.
        top_candidates = [
            box
            for box in top_candidates
            if box.end <= preferred.start and box.size >= PARAGRAPH_SIZE
        ]
    selected = max([preferred, *top_candidates], key=get_vote_count)
    best = page.best
    loses_title = best.is_article and best.holds_main and not selected.holds_main
    return (
        best
        if loses_title
        and best
        not in iter_self_and_ancestors(
            _find_outer_headline(page, selected, vote_results)
        )
        else selected
    )


def _find_article_block_indices(
    page: PageLayout, container: Box, vote_results: VoteResults
) -> list[int]:
    """Return the block indices of the container, matching containers the article spans, and the surrounding text.

    The surrounding text starts at a headline before the container and includes later paragraphs under that headline.
    """
    headline = _find_outer_headline(page, container, vote_results)
    label = container.names.label
    section = headline and find_heading_section(headline)
    section = (
        section
        if section in iter_self_and_ancestors(container) and section.parent
        else None
    )
    eligible_boxes = {
        *iter_self_and_ancestors(container),
        *iter_self_and_ancestors(headline),
    }
    body_boxes = {container}
    for box in page.boxes[1:]:
        matches_container = box.path == container.path and box.trust >= container.trust
        matches_container = matches_container and (
            container.tag == "section"
            or box.parent is section
            or label
            and box.names.label == label
        )
        if (
            matches_container
            or box.parent in eligible_boxes
            and not _is_voted_boilerplate(box, vote_results)
        ):
            eligible_boxes.add(box)
            is_continuation = (
                box.parent is section
                and box.is_prose
                and box.size
                and box.start >= container.end
            )
            if matches_container or is_continuation or box.parent in body_boxes:
                body_boxes.add(box)

    def is_article_block(index: int, box: Box, size: int) -> bool:
        is_lead = headline and headline.start <= index < container.start
        return box in body_boxes or bool(
            is_lead and box in eligible_boxes and (size or box.tag in HEADING_TAGS)
        )

    indices = [
        index
        for index, (box, _, size) in enumerate(page.blocks)
        if is_article_block(index, box, size)
    ]
    indices = _drop_outer_menus(page, container, indices)
    # A trailing heading belongs to the excluded content that follows it, such as comments.
    if (
        len(indices) > 1
        and indices[-1] + 1 < container.end
        and page.blocks[indices[-1]].box.tag in HEADING_TAGS
    ):
        return (
            indices if page.blocks[indices[-1] + 1].box.in_furniture else indices[:-1]
        )
    return indices


def _is_voted_boilerplate(box: Box, vote_results: VoteResults) -> bool:
    def is_comment_or_thread(child: Box) -> bool:
        return (child.path, COMMENT) in vote_results or (
            child.path,
            THREAD,
        ) in vote_results

    if box.is_noise or not vote_results:
        return box.is_noise
    if (box.path, THREAD) in vote_results:
        return (
            box.size
            - sum(child.size for child in box.children if is_comment_or_thread(child))
            < PARAGRAPH_SIZE
        )
    return (box.path, COMMENT) in vote_results or (
        box.path,
        INSERT if box.size else MENU,
    ) in vote_results


def _find_preceding_heading(page: PageLayout, container: Box) -> Box | None:
    """Return the highest-ranking preceding heading in the nearest ancestor with one that outranks the container's own."""
    opening_tag = page.opening(container)
    if opening_tag and container.tag == "article":
        return None
    scope, heading, best_tag = container, None, opening_tag or "h4"
    for box, _, _ in reversed(page.blocks[: container.start]):
        if heading and box.start < scope.start:
            break
        is_in_header = box.tag == "h1" and find_heading_section(box) is not box.parent
        if (
            box.tag in HEADING_TAGS
            and box.tag < best_tag
            and (box.trust >= container.trust or is_in_header)
        ):
            heading, best_tag = box, box.tag
            scope = next(
                ancestor
                for ancestor in iter_self_and_ancestors(scope)
                if ancestor.start <= box.start
            )
    return heading


def _find_outer_headline(
    page: PageLayout, container: Box, vote_results: VoteResults
) -> Box | None:
    """Return the heading before the container if the vote results or its position show it is not the site title."""
    heading = _find_preceding_heading(page, container)
    if not heading or (heading.path, HEADLINE) in vote_results:
        return heading
    common_ancestor = next(
        ancestor
        for ancestor in iter_self_and_ancestors(container)
        if ancestor.start <= heading.start
    )
    is_nearby = (
        heading.tag == "h1"
        and common_ancestor.parent is not None
        and not page.opening(container)
    )
    is_headline_position = heading.trust >= container.trust and (
        find_heading_section(heading) is common_ancestor or is_nearby
    )
    return (
        heading
        if is_headline_position and (heading.path, INSERT) not in vote_results
        else None
    )


def _is_link_list(page: PageLayout, box: Box) -> bool:
    """Check whether a list, table or container consists only of links."""
    has_only_links = not box.size and box.start < box.end
    return (
        has_only_links
        and box.tag != "p"
        and box.parent.tag not in PROSE_TAGS
        and not page.opening(box)
    )


def _drop_outer_menus(
    page: PageLayout, container: Box, indices: list[int]
) -> list[int]:
    """Drop link lists that precede the article, or that follow its body without an introduction."""
    link_lists = [box for box in container.children if _is_link_list(page, box)]
    if not link_lists:
        return indices
    text_indices = [
        index
        for index in indices
        if page.blocks[index].size or page.blocks[index].box.tag in HEADING_TAGS
    ]
    if not text_indices:
        return indices if container.tag == "article" else []
    first_block = page.blocks[text_indices[0]]
    last_block = page.blocks[text_indices[-1]]
    has_introduction = last_block.box.tag in HEADING_TAGS or last_block.text.endswith(
        ":"
    )
    is_body = (
        container.parent is not None
        and next(
            box for box in iter_self_and_ancestors(last_block.box) if not box.is_prose
        )
        is container
    )
    keep_leading = (
        container.tag == "article" and first_block.box.tag not in HEADING_TAGS
    )
    keep_trailing = container.tag == "article" or has_introduction or is_body
    menus = [
        box for box in link_lists if box.end <= text_indices[0] and not keep_leading
    ]
    menus += [
        box for box in link_lists if box.start > text_indices[-1] and not keep_trailing
    ]
    excluded_indices = {index for box in menus for index in range(box.start, box.end)}
    return [index for index in indices if index not in excluded_indices]


def _generate_insert_votes(page: PageLayout, indices: list[int]) -> Iterator[Vote]:
    """Yield content-hash votes for the article's small named boxes, its link lists and any headline outside it."""
    ancestors = set(iter_self_and_ancestors(page.best))
    candidate_by_box = {}
    for box in page.boxes:
        if box not in ancestors and box.path != page.best.path:
            is_named = (
                box.names.label
                and box.tag in CONTAINER_TAGS
                or box.tag == "header"
                and not box.in_article
            )
            candidate_by_box[box] = (
                box
                if is_named or _is_link_list(page, box)
                else candidate_by_box.get(box.parent)
            )
    if indices[0] < page.best.start:
        candidate_by_box[page.blocks[indices[0]].box] = page.blocks[indices[0]].box

    indices_by_candidate = defaultdict(list)
    size_by_path = Counter()
    for index in indices:
        box, _, size = page.blocks[index]
        if (candidate := candidate_by_box.get(box)) and (
            box.tag not in HEADING_TAGS or index == indices[0]
        ):
            indices_by_candidate[candidate].append(index)
            size_by_path[candidate.path] += size
    for candidate, candidate_indices in indices_by_candidate.items():
        if 2 * size_by_path[candidate.path] < page.best.size:
            yield Vote(
                candidate.path,
                INSERT if candidate.size else MENU,
                content=_hash_blocks(page, candidate_indices),
            )


def _generate_comment_votes(page: PageLayout, indices: list[int]) -> Iterator[Vote]:
    """Yield comment votes for runs of similar records after the article's last paragraph, and against other runs."""
    best, article_indices = page.best, set(indices)
    runs = [
        run
        for box in page.boxes
        if box.children and box.start >= best.start
        for run in page.runs(box)
    ]
    runs = [
        run
        for run in runs
        if run[0].start in article_indices and run[0].start > best.start
    ]
    if not runs:
        return
    sizes = [
        size * (index in article_indices and box.tag not in HEADING_TAGS)
        for index, (box, _, size) in enumerate(page.blocks)
    ]
    size_before = list(accumulate(sizes, initial=0))
    paragraphs_before = list(
        accumulate((size >= PARAGRAPH_SIZE for size in sizes), initial=0)
    )
    continuation_indices = _find_body_continuations(page, sizes)

    stances, seen_wrappers = {}, set()
    for run in runs:
        start, run_size = run[0].start, sum(record.size for record in run)
        stance = (
            0
            if size_before[start] and continuation_indices[start] < run[-1].end
            else -1
        )
        if stance == 0 and len(run) > 1:
            ancestors = takewhile(
                lambda box: box not in seen_wrappers and box is not best,
                iter_self_and_ancestors(run[0].parent),
            )
            wrappers = list(
                takewhile(
                    lambda box: box.size - run_size < PARAGRAPH_SIZE
                    and size_before[box.start],
                    ancestors,
                )
            )
            seen_wrappers.update(wrappers)
            # Similar boxes with no bylines that follow only a lead are article paragraphs, not comments.
            follows_body = (
                paragraphs_before[start] > 1
                or size_before[start] * len(run) > 2 * run_size
            )
            is_plain = run[0].tag in CONTAINER_TAGS and all(
                child.tag in ("p", "div") for child in run[0].children
            )
            has_byline = run[0].is_record and _has_non_article_names(
                [run[0], *wrappers]
            )
            stance = (
                1
                if has_byline
                or is_plain
                and follows_body
                and _has_non_article_names(wrappers)
                else -1
            )
            stances |= {(box.path, THREAD): stance for box in wrappers}
        stances[run[0].path, COMMENT] = min(
            stance, stances.get((run[0].path, COMMENT), 1)
        )
    yield from (Vote(*key, stance) for key, stance in stances.items())


def _find_body_continuations(page: PageLayout, sizes: list[int]) -> list[int]:
    """For each block, find the last paragraph that is in the container's own prose or shares a path with earlier text."""
    body_boxes = {page.best}
    for box in page.boxes:
        if box.is_prose and box.parent in body_boxes and not box.is_record:
            body_boxes.add(box)
    paragraphs = [
        (index, page.blocks[index].box)
        for index, size in enumerate(sizes)
        if size >= PARAGRAPH_SIZE
    ]
    last_body_index = max(
        (index for index, box in paragraphs if box in body_boxes), default=-1
    )
    last_index_by_path = {box.path: index for index, box in paragraphs}
    last_indices = (
        last_index_by_path.get(block.box.path, -1) if size else -1
        for block, size in zip(page.blocks, sizes)
    )
    return list(accumulate(last_indices, max, initial=last_body_index))


def _has_non_article_names(boxes: list[Box]) -> bool:
    """Check that at least one box is named and that no name indicates article content."""
    return any(box.names.label for box in boxes) and all(
        box.names.words.isdisjoint(_BODY_TEXT_WORDS) for box in boxes
    )


def _hash_blocks(page: PageLayout, indices: Iterable[int]) -> int:
    return (
        xxhash.xxh3_64_intdigest(
            " ".join(page.blocks[index].text for index in indices).encode()
        )
        >> 1
    )
