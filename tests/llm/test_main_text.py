"""Tests for main text extraction on pages with known articles. The pages and reader comments are synthetic."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millplan.llm import jobs
from millplan.llm.article import ballot
from millplan.llm.frames import BROADCAST_SETTING
from millplan.llm.main_text import extract_main_text, main_text, find_consensus_paths
from millplan.llm.page_layout import PageLayout
from tests.llm.corpus import generate_text, load_sample_rows, table
from tests.support import assert_same_rows, configured

SCHEMA = "page_id bigint, url string, html string"
FIRST = generate_text(1, 40)
SECOND = generate_text(2, 25)
NOISE = generate_text(3, 150)
PAGE_PARTS = {
    "title": "<h1>Title</h1>",
    "first": f"<p>{FIRST}</p>",
    "second": f"<p>{SECOND}</p>",
    "noise": NOISE,
}
LINKS = "<ul><li><a href='/a'>Home page</a><li><a href='/b'>About us</a></ul>"

TEMPLATES = [
    "<header><h1>Site</h1>{noise}</header><nav>{links}</nav><main><article><header>{title}</header>{first}"
    "<aside>{noise}</aside>{second}<footer>{noise}</footer></article>"
    "<section id=comments><article><p>{noise}</article></section></main>",
    "<div class='page has-sidebar'><div id='cookieBar'>{noise}</div><div class='post tag-ads'>{title}"
    "<div class='entry'>{first}<div class='ad-slot'>{noise}</div>{second}</div>{links}</div>"
    "<div class=sidebar><p>{noise}</p></div></div>",
    "<form id=all><table><tr><td>{links}<td>{title}{first}{second}<form><p>{noise}<input></form></table></form>",
    "{links}{title}{first}<p hidden>{noise}<div style='display: none'>{noise}</div>{second}<button>Like</button>",
    "<div><div>{title}<section>{first}</section><section>{second}</section></div><div>Tiny print</div></div>",
    "<script>document.write('<p>{noise}</p>')</script><!-- <p>{noise} --><DIV data-x='a>b'>{title}{first}"
    "<span class=advert><span>Buy</span>{noise}</span><svg><path/><text>{noise}</text></svg>{second}",
    "<script src='a.js'/><article>{title}<iframe src=x />{first}<!-->{second}<!-- {noise} --!></article>",
    "<article>{title}{first}<amp-ad>{noise}</amp-ad><cookie-banner>{noise}</cookie-banner>"
    "<ins class=adslot>{noise}</ins><story-text>{second}</story-text></article>",
    "<article>{title}{first}{second}<section class=comments><h1>Comments</h1><p>{noise}</section></article>",
    "<article class='post comments-open'><h2>Title</h2>{first}{second}</article><div>Tiny print</div>",
    "<div class='layout sidebar-right'><article><h2>Title</h2>{first}{second}</article>"
    "<div class=sidebar>{noise}</div></div><div>Tiny print</div>",
    "<div>{title}{first}{second}</div><div class='sidebar-wrapper'><article><p>{noise}</article></div>",
]


@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_only_article_text(template):
    assert (
        main_text(template.format(**PAGE_PARTS, links=LINKS))[0]
        == f"Title\n\n{FIRST}\n\n{SECOND}"
    )


def test_finds_article_without_semantic_class_names():
    boilerplate = "".join(
        f"<div class=x{n}><p>{generate_text(n, 35)}</div>" for n in range(3)
    )
    for paragraph in ("<p>{}</p>", "<div>{}</div>"):
        page = f"<div>{boilerplate}<div class=q>{paragraph.format(FIRST)}{paragraph.format(SECOND)}</div></div>"
        assert main_text(page)[0] == f"{FIRST}\n\n{SECOND}"


def test_ignores_boilerplate_keywords_in_anchors_and_code():
    page = "<article><h2 id=search-engines>Search engines</h2><p>Use <code><span class=comment># x</span></code> here"
    assert main_text(page)[0] == "Search engines\n\nUse # x here"


def test_splits_blocks_decodes_entities_and_normalizes_whitespace():
    page = (
        "<article><p> a&amp;lt;b\n\t c&#233;&#x41;<b>d<p>1 < 2<br>e<i>f</i><br> <br>g"
        "<ul><li>x<li>y</ul><p><a href=/>a link</a><pre>h\n  i</pre>tail"
    )
    assert main_text(page)[0].split("\n\n") == [
        "a&lt;b céAd",
        "1 < 2 ef",
        "g",
        "x",
        "y",
        "a link",
        "h i",
        "tail",
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <h1> <li> <td> <tr> <b> </b> <div> </div> <header> < > " = &# x'.split()
        )
    )
)
def test_malformed_html_returns_string(fragments):
    assert isinstance(main_text("".join(fragments))[0], str)


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "<a href='", "<!--", "<script>", "</i>", "9"]
)
def test_pathological_markup_parses_in_linear_time(unit):
    assert main_text("<p>kept &#" + unit * 50_000)[0].startswith("kept")


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_host_consensus_selects_article_over_longer_comments(spark, limit):
    def make_page(page_id, article, comments):
        return f"<div id=p{page_id}><div class=k1><p>{article}</div></div><div><div class=zz><p>{comments}</div></div>"

    outlier_page = make_page(77, "Short news.", NOISE)
    cases = [
        (
            n,
            f"https://news.example/{n}",
            make_page(n, generate_text(n, 80), "Nice."),
            generate_text(n, 80),
            True,
        )
        for n in range(4)
    ]
    cases += [
        (10, "HTTP://user@NEWS.example:80/x", outlier_page, "Short news.", True)
    ] * 9
    cases += [
        (11, "https://news.example/gone", make_page(5, "", NOISE), "", True),
        (12, "https://other.example/", outlier_page, NOISE, False),
        (None, None, "<p>No host.", "No host.", False),
        (13, "not a url", None, "", False),
        (14, "https://news.example/blank", "", "", False),
    ]
    with configured(spark, {BROADCAST_SETTING: limit}):
        result_df = extract_main_text(
            table(spark, [case[:3] for case in cases], SCHEMA)
        )
        assert_same_rows(result_df, [case[:2] + case[3:] for case in cases])


def test_removes_inline_boilerplate_repeated_across_articles(spark):
    def make_case(page_id):
        parts = (
            generate_text(page_id, 60),
            f"Figure {page_id}",
            "The same closing line.",
        )
        markup = "<div><p>{}<div class=u7><p>Join our club!</div><div class=cap>{}</div><p>{}</div>".format(
            *parts
        )
        return page_id, f"https://news.example/{page_id}", markup, "\n\n".join(parts)

    cases = [*map(make_case, range(4)), *[make_case(9)] * 20]
    result_df = extract_main_text(table(spark, [case[:3] for case in cases], SCHEMA))
    assert_same_rows(
        result_df.select("page_id", "text"), [(case[0], case[3]) for case in cases]
    )


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_removes_inline_boilerplate_from_every_host_template(spark, limit):
    def make_case(seed, template):
        promos = "".join(
            f"<div class=box{slot}><p>Join club {slot}!</div>" for slot in "xyz"
        )
        markup = (
            f"<div class=k{template}><p>{generate_text(seed, 60)}</p>{promos}</div>"
        )
        return None, "https://news.example/", markup, generate_text(seed, 60), True

    cases = [make_case(seed, template) for seed, template in enumerate("abcd" * 3)] * 2
    with configured(
        spark, {BROADCAST_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        result_df = extract_main_text(
            table(spark, [case[:3] for case in cases], SCHEMA)
        )
        assert_same_rows(result_df, [case[:2] + case[3:] for case in cases])


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_consensus_excludes_long_comments_for_every_host_template(spark, limit):
    def make_case(page_id, template, article, comments):
        markup = f"<div><div class=k{template}><p>{article}</div></div><div><div class=zz><p>{comments}</div></div>"
        return page_id, f"https://news.example/{page_id}", markup, article, True

    templates = "abcdefghijkl"
    cases = [
        make_case(n, template, generate_text(n, 80), "Nice.")
        for n, template in enumerate(templates * 2)
    ]
    cases += [
        make_case(n, template, "Short news.", NOISE)
        for n, template in enumerate(templates, 100)
    ]
    with configured(
        spark, {BROADCAST_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        result_df = extract_main_text(
            table(spark, [case[:3] for case in cases], SCHEMA)
        )
        assert_same_rows(result_df, [case[:2] + case[3:] for case in cases])


# Templates whose tags, class names, IDs or links could cause article text to be dropped, mapped to the expected blocks.
WHOLE_ARTICLES = {
    "<div class=content-sidebar-wrap><article><h2>{t}</h2><p>{a}<p>{b}</article><aside>{n}</aside></div>"
    "<div>Tiny print</div>": "{t}|{a}|{b}",
    "<div class=top><h1>Site</h1></div><div class=content-sidebar-wrap><div><h2>{t}</h2><p>{a}<p>{b}</div>"
    "<div class=sidebar><h2>About</h2><p>{n}</div></div>": "{t}|{a}|{b}",
    "<form><div id=nav>{n}</div><div><h2>{t}</h2><p>{a}<p>{b}</div></form><p>Tiny print": "{t}|{a}|{b}",
    "<form><p>{a}<p>{b}</form>": "{a}|{b}",
    "<div class='widget Blog'><h3>{t}</h3><div class=k><p>{a}<p>{b}</div></div><footer>{n}</footer>": "{t}|{a}|{b}",
    "<div aria-hidden=true><article><h1>{t}</h1><p>{a}</article></div><dialog>{n}</dialog>": "{t}|{a}",
    "<nav><a href=/>Home</a><article><h1>{t}</h1><p>{a}</article><footer>{n}</footer>": "{t}|{a}",
    "<article><h1>{t}</h1><section id=side-effects><p>{a}</section><section id=binary-search><p>{b}</section>"
    "<div id=related-work><p>{c}</div></article>": "{t}|{a}|{b}|{c}",
    "<div><h2>{t}</h2><section id=advertising><h3>Advertising</h3><p>{a}</section><section id=discussion>"
    "<h3>Discussion</h3><p>{b}</section></div>": "{t}|Advertising|{a}|Discussion|{b}",
    "<div class=story><h1>{t}</h1><p class=lead>{c}</p><div class=article-body><p>{a}<p>{b}</div></div>"
    "<div>Tiny print</div>": "{t}|{c}|{a}|{b}",
    "<h2>{t}</h2><p>{c}</p><div class=share>Share</div><div class=article-body><p>{a}<p>{b}</div>": "{t}|{c}|{a}|{b}",
    "<article><h2>{t}</h2><p>{c}</p><div class=k><div class=q><p>{a}</div><div class=q><p>{b}</div></div></article>": (
        "{t}|{c}|{a}|{b}"
    ),
    "<div class=k><table><tr><td><a href=/p>Paris</a></td><td>2.1</td></table><p>{a}<ul><li><a href=/t>{t}</a></ul>"
    "<p>{b}<ul><li><a href=/c>{c}</a></ul></div>": "Paris|2.1|{a}|{t}|{b}|{c}",
    "<article><p>{a}<table><tr class=header><th>{t}<tr><td class=comment>{c}</table></article>": "{a}|{t}|{c}",
    "<div class=k><header><h1>{t}</h1></header><p>{a} <span class=menu>File</span><blockquote>{b}<footer>{c}</footer>"
    "</blockquote></div>": "{t}|{a} File|{b}|{c}",
    "<article><p>{a}<p>{b}<div class=k><div class=q><h2>One</h2><p>{c}</div><div class=q><h2>Two</h2><p>{t}</div></div>"
    "</article>": "{a}|{b}|One|{c}|Two|{t}",
    "<article><p>{a}<div class=k><div class=q><b>Ann</b><p>{c}</div><div class=q><b>Bo</b><p>{t}</div></div><p>{b}"
    "</article>": "{a}|Ann|{c}|Bo|{t}|{b}",
    "<article><p>{a}<p>{b}<div class=notes><ol><li><p>{c}<li><p>{t}</ol></div></article>": "{a}|{b}|{c}|{t}",
    "<div class=story><h1>{t}</h1><div class=article-body><p>{a}<p>{b}</div><p>{c}</div>": "{t}|{a}|{b}|{c}",
    "<article><p id=cookies>{a}</p><section id=comments-in-code><h2>Comments in code</h2><p>{b}</section>"
    "<div id=social-media><h2>Social media</h2><p>{c}</div></article>": "{a}|Comments in code|{b}|Social media|{c}",
    "<article><p>{a}<ol><li><b>One</b><p>{b}<li><b>Two</b><p>{c}</ol></article>": "{a}|One|{b}|Two|{c}",
    "<div class=cookie-banner><h1>Privacy</h1><p>{n}</div><div class=main-with-ads><h2>{t}</h2><p>{a}</div>": "{t}|{a}",
    "<div class=k><h1>{t}</h1><p>{c}</div><div><article><h3>One</h3><p>{a}</article><article><h3>Two</h3><p>{b}"
    "</article></div>": "{t}|{c}",
    "<nav>{a}</nav><div class=ad>{b}</div><article></article><div class=footer><div>{n}</div></div>": "",
}
# (thread markup, comment markup) pairs whose class names and IDs give the extractor no hints.
COMMENT_TEMPLATES = [
    ("<div class=zz><h3>Stimmen</h3>{}</div>", "<div class=y><p>{text}</p></div>"),
    (
        "<section><p>3 Stimmen<ol>{}</ol></section>",
        "<li id=c{n}><cite>Reader {n}</cite><p>{text}</li>",
    ),
    ("<h3>Stimmen</h3>{}", "<div class=y><p>{text}</p><span>Reader {n}</span></div>"),
    ("<div id=zz>{}</div>", "<div>{text}</div>"),
    ("<div class=kommentare>{}</div>", "<p>{text}</p>"),
]


def render_template(template, seed):
    sizes = {"t": 4, "a": 60, "b": 45, "c": 20}
    return template.format(
        n=NOISE,
        **{part: generate_text(f"{part}{seed}", size) for part, size in sizes.items()},
    )


def render_page_with_comments(thread_template, seed, n_comments):
    wrapper, comment_template = thread_template
    comments = "".join(
        comment_template.format(n=n, text=generate_text(f"{seed}/{n}", 15 + 9 * n))
        for n in range(n_comments)
    )
    return f"{render_template('<article><h1>{t}</h1><p>{a}<p>{b}</p>', seed)}{wrapper.format(comments) * bool(n_comments)}</article>"


def run_page_texts_job(spark, data_dir, pages):
    rows = [
        (page_id, f"https://{host}.example/{page_id}", markup)
        for page_id, (host, markup) in enumerate(pages)
    ]
    table(spark, rows, SCHEMA).write.parquet(str(data_dir / "pages.parquet"))
    return [row.text for row in sorted(jobs.page_texts(spark, data_dir).collect())]


@pytest.mark.parametrize("template", WHOLE_ARTICLES)
def test_single_page_extraction_preserves_full_article(template):
    assert main_text(render_template(template, 0))[0].split("\n\n") == render_template(
        WHOLE_ARTICLES[template], 0
    ).split("|")


def test_host_consensus_preserves_full_articles(spark, tmp_path):
    cases = [
        (host, template, seed)
        for host, template in enumerate(WHOLE_ARTICLES)
        for seed in range(30)
    ]
    texts = run_page_texts_job(
        spark,
        tmp_path,
        [(host, render_template(template, seed)) for host, template, seed in cases],
    )
    assert texts == [
        render_template(WHOLE_ARTICLES[template], seed).replace("|", "\n\n")
        for _, template, seed in cases
    ]


def test_removes_comment_threads_inside_article_by_structure(spark, tmp_path):
    cases = [
        (host, thread, seed)
        for host, thread in enumerate(COMMENT_TEMPLATES)
        for seed in range(30)
    ]
    texts = run_page_texts_job(
        spark,
        tmp_path,
        [
            (host, render_page_with_comments(thread, seed, seed % 15))
            for host, thread, seed in cases
        ],
    )
    assert texts == [render_template("{t}\n\n{a}\n\n{b}", seed) for _, _, seed in cases]


def test_drops_site_wide_text_and_keeps_page_specific_text(spark, tmp_path):
    expected = {
        f"<div><div><h1>Site</h1></div><div class=article-body><p>{{a}}</p>{LINKS}<p>{{b}}</div></div>": "{a}|{b}",
        "<header><h1>Site</h1></header><div class=k><p>{a}</div>": "{a}",
        "<header><h1>{t}</h1><p>{c}</header><div class=k><p>{a}</div>": "{t}|{c}|{a}",
        "<div class=hero><h1>{t}</h1></div><div class=k><p>{a}</div>": "{t}|{a}",
        "<div class=k><h2>{t}</h2><p>{b}</div><div class=zz><p>{n}</div>": "{t}|{b}",
    }
    cases = [
        (host, template, seed)
        for host, template in enumerate(expected)
        for seed in range(5)
    ]
    texts = run_page_texts_job(
        spark,
        tmp_path,
        [(host, render_template(template, seed)) for host, template, seed in cases],
    )
    assert texts == [
        render_template(expected[template], seed).replace("|", "\n\n")
        for _, template, seed in cases
    ]


@pytest.mark.parametrize(
    "other",
    [
        "<main><div class=big><p>{a}</div></main>",
        "<div class=frame><p>{a}</div>",
        "<div class=frame><div class=k><p>{t}</div><div class=big><p>{a}</div></div>",
        "<div class=more><p>{a}</div>",
    ],
    ids=["apart", "at_the_wrapper", "with_the_path_as_a_minor_box", "at_the_teaser"],
)
def test_majority_template_does_not_affect_minority_template(spark, tmp_path, other):
    template = "<div class=frame><div class=k><p>{a}</div><div class=zz><p>%s</div></div><div class=more><p>{c}</div>"
    minority_pages = [
        render_template(
            template % (generate_text(seed, 400) if seed < 2 else "Nice."), seed
        )
        for seed in range(12)
    ]
    majority_pages = [render_template(other, seed) for seed in range(12, 1012)]
    texts = run_page_texts_job(
        spark,
        tmp_path,
        [("alone", page) for page in minority_pages]
        + [("news", page) for page in minority_pages + majority_pages],
    )
    assert texts == [
        render_template("{a}", seed) for seed in [*range(12), *range(1012)]
    ]


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_consensus_matches_reference_implementation(spark, limit):
    rng, rows = random.Random(0), []
    for page_id in range(600):
        seed = rng.randrange(150)
        promo = f"<div class=u><p>{generate_text(rng.randrange(6), 3)}</div><p>"
        article_page = render_template(rng.choice(list(WHOLE_ARTICLES)), seed)
        thread = rng.choice(COMMENT_TEMPLATES)
        markup = rng.choice(
            [article_page, render_page_with_comments(thread, seed, rng.randrange(4))]
        )
        rows.append(
            (
                page_id,
                f"//{rng.choice('aaabbc')}.example",
                markup.replace("<p>", promo, rng.randrange(2)),
            )
        )

    page_votes = ((url, *ballot(PageLayout(markup))) for _, url, markup in rows)
    distinct_votes = {
        (url, article, vote) for url, article, votes in page_votes for vote in votes
    }
    votes_for, votes_against = Counter(), Counter()
    for (url, vote), n_articles in Counter(
        (url, vote) for url, _, vote in distinct_votes
    ).items():
        matches_role = n_articles == 1 if vote.role == "headline" else n_articles >= 3
        stance = vote.stance if vote.content is None else 1 if matches_role else -1
        votes_for[url, vote.path, vote.role] += n_articles * (stance > 0)
        votes_against[url, vote.path, vote.role] += n_articles * (stance < 0)
    accepted_keys = [
        key
        for key, votes in votes_for.items()
        if votes >= 2 and (key[2] == "article" or votes > votes_against[key])
    ]
    consensus = {
        key: (votes_for[key], votes_for[key] + votes_against[key])
        for key in accepted_keys
    }
    assert {role for _, _, role in consensus} >= {
        "article",
        "insert",
        "comment",
        "thread",
    }

    def get_host_consensus(url):
        return {key[1:]: counts for key, counts in consensus.items() if key[0] == url}

    pages_df = table(spark, rows, SCHEMA)
    assert_same_rows(
        find_consensus_paths(pages_df).drop("host"),
        [(*key[1:], *counts) for key, counts in consensus.items()],
    )
    with configured(spark, {BROADCAST_SETTING: limit}):
        expected = [
            (page_id, url, *main_text(markup, get_host_consensus(url)))
            for page_id, url, markup in rows
        ]
        assert_same_rows(extract_main_text(pages_df), expected)


def test_empty_input(spark):
    assert extract_main_text(table(spark, [], SCHEMA)).collect() == []


def test_page_texts_job_on_sample_data(spark, samples):
    expected = []
    for row in load_sample_rows(samples, "pages", "sf0.01"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(
        jobs.page_texts(spark, samples / "sf0.01").drop("by_consensus"), expected
    )
