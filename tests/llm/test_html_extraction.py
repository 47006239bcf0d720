"""Tests that articles embedded in synthetic site templates are extracted unchanged."""

import html
import re
from collections.abc import Iterable

import pytest

from airloom.llm import queries
from airloom.llm.html_extraction import extract_articles, extract_main_text
from airloom.llm.html_pages import parse_page
from airloom.llm.html_templates import Template
from tests.comparison import assert_rows_equal
from tests.llm.corpus import PAGES_SCHEMA, query_duckdb, prose, table, generate_words


def article(seed: int) -> list[str]:
    """Generate a title and paragraphs. Articles with odd seeds share one common line."""
    body = [prose((seed, n), 24 + 8 * (n % 3)) for n in range(2 + seed % 4)]
    return [prose(seed, 5), *body[:1], *["As everyone knows."] * (seed % 2), *body[1:]]


def wrap_in_tags(tag: str, texts: Iterable[str]) -> str:
    return "".join(f"<{tag}>{text}</{tag.split()[0]}>" for text in texts)


def links(seed: object) -> str:
    return " ".join(f'<a href="/{word}">{word}</a>' for word in generate_words(seed, 6))


def with_telling_markup(seed: int, title: str, *body: str) -> str:
    return f"""<!doctype html><title>{title}</title><script>if (a<b) s = "</p>"</script>
        <div class="page has-sidebar"><header><h1>The Site</h1><nav>{links(seed)}</nav></header>
        <div id="cookieNotice">{prose(-seed, 30)}</div><main><article>
        <header><h1>{title}</h1><p>by {prose(-seed, 2)}</header>{wrap_in_tags("p", body[:1])}
        <div class="ad-slot">{prose(-seed, 9)}</div>{wrap_in_tags("p", body[1:])}<form>Mail: <input></form>
        <section id="comments">{wrap_in_tags("article", [prose(-seed, 400)])}</section></article></main>
        <aside>{prose(-seed, 90)}</aside><footer>&copy; The Site</footer></div>"""


def with_meaningless_names(seed: int, title: str, *body: str) -> str:
    comments = [
        wrap_in_tags("p", [prose((seed, n), 4), prose((n, seed, 0), 30)])
        for n in range(seed % 5)
    ]
    return f"""<div class="a">{links(seed)}</div><div class="b">{prose("terms", 300)}</div>
        <div class="c"><h1>{title}</h1><div class="d">{wrap_in_tags("p", body[:1])}
        <div class="e">{prose(seed % 2, 12)}</div>{wrap_in_tags("p", body[1:])}<p>Please subscribe.</p>
        <ul>{wrap_in_tags("li", [links(-seed)])}</ul></div></div>
        <div class="f"><h3>What readers say</h3>{wrap_in_tags('div class="g"', comments)}</div>
        <div class="h">Page {seed} of the site</div>"""


def as_a_table(seed: int, title: str, *body: str) -> str:
    return f"""<form><table><tr><td>{links(seed)}<td><h1>{title}</h1>{wrap_in_tags("div", body)}
        <tr><td>{prose("imprint", 200)}<td>Visitor {seed}</table></form>"""


def without_any_names(seed: int, title: str, *body: str) -> str:
    return f"""<div><h1>The Site</h1>{links(seed)}</div><div><h2>{title}</h2>{wrap_in_tags("p", body)}</div>
        <div><h2>About us</h2><p>{prose("about", 250)}</p><p>Seen {seed} times</p></div>"""


def test_removes_template_boilerplate_per_host(spark):
    renderers = [
        with_telling_markup,
        with_meaningless_names,
        as_a_table,
        without_any_names,
    ]
    page_specs = [
        (render, f"https://{render.__name__}.example/{n}")
        for render in renderers
        for n in range(20)
    ]
    page_specs += [
        (with_telling_markup, url) for url in ("http://alone.example/", "no url", None)
    ]
    pages = [
        (n, url, render(n, *article(n))) for n, (render, url) in enumerate(page_specs)
    ]
    pages += pages[:30] + [
        (900, url, markup) for markup in (None, "") for _, url in page_specs[::20]
    ]
    assert_rows_equal(
        extract_articles(table(spark, pages, PAGES_SCHEMA)),
        [
            (n, url, "\n\n".join(article(n)) if markup else "")
            for n, url, markup in pages
        ],
    )


def test_article_repeated_within_host_is_not_treated_as_boilerplate(spark):
    versions = [[*article(2), *[f"Update {n}."] * (n % 2)] for n in range(12)]
    pages = [
        (n, f"http://{host}.example/{n}", with_telling_markup(n, *blocks))
        for n, blocks in enumerate(versions)
        for host in ("all", n % 2)
    ]
    actual = (
        extract_articles(table(spark, pages, PAGES_SCHEMA))
        .select("page_id", "text")
        .distinct()
    )
    assert_rows_equal(
        actual, [(n, "\n\n".join(blocks)) for n, blocks in enumerate(versions)]
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, markup in query_duckdb(
        "SELECT page_id, url, html FROM pages", sample_dir
    ):
        parts = re.split(
            "</?(?:h1|p)>", re.search("<article>(.*)</article>", markup, re.S)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.html_extraction(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("just  text", "just text"),
        (
            "<P>a &amp;lt; b&#x21; 1 < 2<BR>c<b>d</b>\n\te<p>f",
            "a &lt; b! 1 < 2 cd e\n\nf",
        ),
        ("<p title='a>b'>x<!-- <p>y --></p>z</div></p><hr>w<style>p{}", "x\n\nz\n\nw"),
        (
            "<ul><li>one<li>two</ul><p hidden>three<p style='display: none'>four",
            "one\n\ntwo",
        ),
        ('<p>a<span class="ad"><span>b</span>c</span> d', "a d"),
        ("<p>see <a href=x>this</a> page<p><a href=y>it</a>", "see this page\n\nit"),
        ("<nav>menu</nav><footer>end</footer>", ""),
        ("<p>&#" + "9" * 5000 + ";<p cut off", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=lambda value: value[:12],
)
def test_handles_malformed_and_unusual_markup(markup, text):
    assert extract_main_text(parse_page(markup), Template(None), {}) == text


@pytest.mark.parametrize(
    "layout",
    [
        "<main><h1>{0}</h1><section><p>{1}</section><div><p>{2}</div><p>{3}</main><p>{4}",
        "<div id=content><h1>{0}</h1><p>{1}<div class=quote><p>{2}</div><p>{3}</div>",
        "<div>{4}</div><article><h1>{0}</h1><p>{1}<p>{2}<p>{3}</article><article>{4}</article>",
        "<form><div class=menu>{4}</div><div><h2>{0}</h2><p>{1}<p>{2}<p>{3}</div></form>",
        "<div class=left-sidebar><div><h2>{0}</h2><p>{1}<p>{2}<p>{3}</div><div id=sidebar>{4}",
        """<div class=content-sidebar-wrap><article class="post comments-open"><header><h1>{0}</h1>
        by me</header><p>{1}<p>{2}<p>{3}</article><div id=comments><article>{4}""",
    ],
    ids=["sections", "inner box", "teaser", "form", "layout name", "blog names"],
)
def test_extracts_common_layouts_without_template(layout):
    blocks = [prose(size, size) for size in (4, 20, 90, 21)]
    page = parse_page(layout.format(*blocks, prose("other", 400)))
    assert extract_main_text(page, Template(None), {}) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "layout",
    [
        "<nav><a href=/>Home</a><article>{0}</article><footer>{1}</footer>",
        "<div class=ad>Buy<article>{0}</article>",
        "<div class=ad-layout><article>{0}</article></div>",
        "<main><article>{0}</article><section><article>{1}</article><article>{1}</article>",
        "<article>{0}<section><h2>2 Comments</h2><div>{1}</div><div>{1}</div></section></article>",
        "<article>{0}<h2>Kommentare (1)</h2><h3>Ann</h3><p>{1}<h2>Leave a reply</h2><p>Be kind",
        "<main><div>{0}</div><div><h3>Comments:</h3><div><p>{1}</div></div></main>",
        "<article>{0}<amp-ad>Buy</amp-ad><cookie-banner><p>{1}</p></cookie-banner></article>",
        "<article>{0}<p><b hidden>x</b><a style='display:none'>y</a><label>Name</label></article>",
        "<aside><article><h1>Teaser</h1><p>{1}</article></aside><div>{0}</div>",
    ],
    ids=[
        "open menu",
        "open advert",
        "short and wrapped",
        "comments beside",
        "comments inside",
        "comments without a box",
        "plain comments last",
        "custom elements",
        "hidden words",
        "titled teaser",
    ],
)
def test_removes_unlabeled_or_unclosed_boilerplate_and_keeps_article(layout):
    page = parse_page(
        layout.format(f"<h1>Title</h1><p>{prose(1, 8)}</p>", prose("other", 200))
    )
    assert extract_main_text(page, Template(None), {}) == f"Title\n\n{prose(1, 8)}"


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<h2 id=related-work>Related work</h2><p>x", ["Related work", "x"]),
        (
            "<section id=binary-search><h2>2. Binary Search</h2><p>x",
            ["2. Binary Search", "x"],
        ),
        (
            "<h2>Comments</h2><p>x<h2>Strings</h2><p>y",
            ["Comments", "x", "Strings", "y"],
        ),
        ("<h2>3 responses to drought</h2><p>x", ["3 responses to drought", "x"]),
        (
            "<p>Write <code><span class=comment># x</span></code> here",
            ["Write # x here"],
        ),
        ("<div id=related-posts><h2>Related posts</h2><p><a href=/x>x</a></div>", []),
        ("<div id=cookie-notice><h2>Cookie notice</h2><p>x</div>", []),
    ],
    ids=["heading id", "section id", "chapter", "list", "code", "links", "notice"],
)
def test_keeps_article_content_that_resembles_boilerplate(markup, blocks):
    page = parse_page(f"<article><h1>Title</h1><p>{prose(1)}</p>{markup}</article>")
    assert extract_main_text(page, Template(None), {}).split("\n\n") == [
        "Title",
        prose(1),
        *blocks,
    ]


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<",
        "<svg>x",
        "</div>x",
        "<blockquote>x",
        "<a x=' ",
        "<h2>Comments",
        "<nav><main>",
    ],
)
def test_repetitive_markup_takes_linear_time(unit):
    assert (
        extract_main_text(
            parse_page("<article>start" + unit * 50_000), Template(None), {}
        )[:5]
        == "start"
    )


@pytest.mark.parametrize("depth", [40, 3000])
@pytest.mark.parametrize("start", ["", "<article>", "<main>"])
def test_paragraphs_in_unclosed_elements_are_kept_at_any_depth(start, depth):
    body = [*(prose(n, 24) for n in range(depth)), prose("longest", 48)]
    page = parse_page(start + "".join(f"<div>{text}" for text in body))
    assert extract_main_text(page, Template(None), {}).split("\n\n") == body


def test_extracts_article_deeply_nested_in_unclosed_nav():
    page = parse_page(f"<nav>{'<div>' * 40}<main><p>{prose(1)}</p></main>")
    assert extract_main_text(page, Template(None), {}) == prose(1)


def test_extracts_deeply_nested_blockquote_with_adjacent_paragraph():
    page = parse_page(
        f"<div><p>{prose(1, 8)}</p>{'<blockquote>' * 80}{prose(2, 200)}</div>"
    )
    assert extract_main_text(page, Template(None), {}).split("\n\n") == [
        prose(1, 8),
        prose(2, 200),
    ]


def test_template_equivalence_classes_must_be_ordered_and_nested():
    classes = {1: [10, 11, 12], 2: [20, 21], 3: [30, 31], 4: [40, 41]}
    template = Template(
        {"vector": n, "pages": 9 - n, "tokens": classes[n]} for n in classes
    )
    gaps, placements = template.match(
        [10, 30, 20, -1, 31, 21, 20, 21, 11, 40, 41, 41, 40, -2, 12]
    )
    parents = {
        token_class.vector: placement and placement[0]
        for token_class, placement in placements.items()
    }
    assert parents == {1: 0, 2: 10, 3: None, 4: None} and (gaps[3], gaps[13]) == (
        20,
        11,
    )
