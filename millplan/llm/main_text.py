"""Extract the main text of web pages by consensus among the pages of each host.

Each page scores its containers and votes for the generalised path of the best one. Votes are compared with the
number of pages that contain the path, so a host's rare templates count as much as its common ones. The consensus
paths are then applied to all pages, including those where a long notice or comment outscores the article. The same
vote detects boilerplate inside the container: text that recurs across different articles, and threads of similar
records after the last paragraph.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millplan.llm.article import (
    ARTICLE,
    HEADLINE,
    RECURRING,
    VoteResults,
    extract_article_text,
    ballot,
)
from millplan.llm.frames import is_broadcastable
from millplan.llm.markup import Page
from millplan.llm.page_layout import PageLayout
from millplan.llm.tasks import cache_per_worker, strings
from millplan.operators.joins import join_aggregated
from millplan.session import register_pickle_by_value
from millplan.storage.scratch import materialize

register_pickle_by_value(__name__)

# Consensus requires votes from at least two distinct articles.
MIN_VOTES = 2
# Text counts as recurring if at least this many distinct articles contain it at the same path.
MIN_INSERT_ARTICLES = 3

_VOTE_TYPE = pa.struct(
    {
        "path": pa.int64(),
        "role": pa.string(),
        "stance": pa.int32(),
        "content": pa.int64(),
    }
)
_ARTICLE_VOTES_TYPE = pa.struct({"article": pa.int64(), "votes": pa.list_(_VOTE_TYPE)})
_EXTRACTION_TYPE = pa.struct({"text": pa.string(), "by_consensus": pa.bool_()})
_CONSENSUS_COLUMNS = ("path", "role", "votes", "holders")
# Memory footprint of one consensus path row as Python objects on a worker.
_CONSENSUS_ROW_BYTES = 320


def extract_main_text(pages: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Return each row's ``page_id``, ``url``, article ``text`` from its full ``html``, and a ``by_consensus`` flag.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. ``winners`` is the materialized output of :func:`find_consensus_paths` for these pages or an earlier crawl.

    A page with no host, or with none of its host's paths, falls back to its own best container; ties go to
    the innermost and then the last. Null or empty HTML gives empty text. Duplicate rows and null ids are
    preserved, empty input gives empty output, and other columns are ignored.
    """
    winners = materialize(find_consensus_paths(pages)) if winners is None else winners
    pages_with_host = pages.select("page_id", "url", "html", _host_hash().alias("host"))
    extract_fn = (
        _extract_by_broadcast
        if is_broadcastable(winners, _CONSENSUS_ROW_BYTES)
        else _extract_by_join
    )
    return extract_fn(pages_with_host, winners).select("page_id", "url", "found.*")


def find_consensus_paths(pages: DataFrame) -> DataFrame:
    """Return each ``host`` hash, ``path`` and ``role`` that reaches consensus, with its ``votes`` and ``holders``.

    ``holders`` counts the articles that contain the path and voted for or against it. Duplicate articles share
    one vote, so neither copies of a page nor a site-wide notice can reach consensus.
    """

    @F.arrow_udf(
        "article bigint, votes array<struct<path: bigint, role: string, stance: int, content: bigint>>"
    )
    def compute_votes(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [ballot(PageLayout(html)) for html in strings(html_batch)],
            _ARTICLE_VOTES_TYPE,
        )

    # Mark the UDF nondeterministic so that Spark does not parse each page a second time for the null filter.
    page_votes = pages.select(
        _host_hash().alias("host"),
        compute_votes.asNondeterministic()("html").alias("ballot"),
    ).dropna()
    distinct_votes = page_votes.select(
        "host", "ballot.article", F.inline("ballot.votes")
    ).distinct()
    group_keys = ["host", "path", "role"]
    article_count = F.col("count")
    role = F.col("role")
    fits_role = F.when(
        role.isin(*RECURRING), article_count >= MIN_INSERT_ARTICLES
    ).when(role == HEADLINE, article_count == 1)
    stance = F.when(fits_role, 1).when(~fits_role, -1).otherwise(F.col("stance"))
    vote_counts = (
        distinct_votes.groupBy(*group_keys, "stance", "content")
        .count()
        .filter(stance != 0)
        .groupBy(*group_keys)
        .agg(
            F.sum(F.when(stance > 0, article_count)).alias("votes"),
            F.sum(article_count).alias("holders"),
        )
    )
    # Keep article containers even without a majority, as a fallback for pages that have no better one.
    return vote_counts.filter(
        (F.col("votes") >= MIN_VOTES)
        & ((role == ARTICLE) | (2 * F.col("votes") > F.col("holders")))
    )


def main_text(html: str, outcome: VoteResults | None = None) -> tuple[str, bool]:
    """Return one page's article text, and whether the optional vote results in ``outcome`` selected its container."""
    return extract_article_text(PageLayout(html), outcome or {})


def _host_hash() -> Column:
    hostname = F.regexp_extract(
        F.lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return F.when(hostname != "", F.xxhash64(hostname))


def _extract_by_broadcast(hosted: DataFrame, winners: DataFrame) -> DataFrame:
    """Add the extraction result as ``found``, looking up each page's paths in the broadcast consensus paths."""
    get_host_index = cache_per_worker(
        hosted.sparkSession,
        _group_outcomes_by_host,
        winners.select("host", *_CONSENSUS_COLUMNS).toArrow(),
    )

    @F.arrow_udf("text string, by_consensus boolean")
    def extract_text(html_batch: pa.Array, hosts: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    main_text,
                    strings(html_batch),
                    map(get_host_index().get, hosts.to_pylist()),
                )
            ),
            _EXTRACTION_TYPE,
        )

    return hosted.withColumn("found", extract_text("html", "host"))


def _extract_by_join(hosted: DataFrame, winners: DataFrame) -> DataFrame:
    """Add ``found`` using a shuffle join. Each page gets only the consensus paths it contains, not all of its host's."""

    @F.arrow_udf("array<bigint>")
    def extract_paths(html_batch: pa.Array) -> pa.Array:
        paths = [
            list({box.path for box in Page(html).boxes}) for html in strings(html_batch)
        ]
        return pa.array(paths, pa.list_(pa.int64()))

    @F.arrow_udf("text string, by_consensus boolean")
    def extract_text(html_batch: pa.Array, matches: pa.Array) -> pa.Array:
        rows_per_page = (
            map(dict.values, page_matches or ()) for page_matches in matches.to_pylist()
        )
        vote_results = (
            {(path, role): (votes, holders) for path, role, votes, holders in rows}
            for rows in rows_per_page
        )
        return pa.array(
            list(map(main_text, strings(html_batch), vote_results)), _EXTRACTION_TYPE
        )

    # Ids may be null or duplicated, so join on a digest of the HTML. The salt prevents skew from duplicate pages.
    join_keys = ["host", "digest", "salt"]
    keyed_pages = hosted.withColumns(
        {"digest": F.unhex(F.sha2("html", 256)), "salt": F.hash("page_id", "url")}
    )
    matched_paths = join_aggregated(
        keyed_pages.select(*join_keys, F.explode(extract_paths("html")).alias("path")),
        winners,
        ["host", "path"],
        "inner",
    )
    matches_by_page = matched_paths.groupBy(*join_keys).agg(
        F.collect_set(F.struct(*_CONSENSUS_COLUMNS)).alias("won")
    )
    return join_aggregated(keyed_pages, matches_by_page, join_keys).withColumn(
        "found", extract_text("html", "won")
    )


def _group_outcomes_by_host(winners: pa.Table) -> dict[int, VoteResults]:
    results_by_host = {}
    for host, path, role, votes, holders in zip(
        *(column.to_pylist() for column in winners.columns)
    ):
        results_by_host.setdefault(host, {})[path, role] = votes, holders
    return results_by_host
