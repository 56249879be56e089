"""All sites and pages in this file are synthetic."""

import re
from html import unescape

import pytest

from cartlake.llm.html_extraction import extract_main_text
from cartlake.llm.page_tree import Page
from cartlake.llm.queries import page_texts, read_table
from cartlake.session import create_local_dataframe
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import get_data_folder, values

SCHEMA = "page_id long, url string, html string"
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
TEMPLATES = {
    "marked": """<body class="has-sidebar"><header><h1>Daily Site</h1></header>
        <nav><ul>{menu}</ul></nav><div id="cookie-notice">We use cookies.</div>
        <main><article><header><h1>{title}</h1></header>{first}<div class="ad">{other}</div>{rest}
        <footer>Filed under news</footer></article>
        <section class="comments"><article><p>{other}</p></article></section></main>
        <aside><p>{other}</p></aside><form><p>Sign up</p><button>Go</button></form>""",
    "cryptic": """<div class="a1"><h1>Daily Site</h1><ul>{menu}</ul></div><div class="w">
        <div class="k"><h1>{title}</h1><div class="q">{first}
        <div class="z">Follow us, day {day}</div>{rest}</div></div>
        <div class="r"><div><b>Reader</b> {other}</div></div></div>
        <div class="e">All rights reserved. Made on day {day}.</div>""",
    "classes": """<div id="header">Daily Site</div><div role="main"><div class="post-header">
        <h1>{title}</h1></div><div class="post-body">{first}{rest}</div>
        <div id="comments"><p>{other}</div></div><div class="column">{other}</div>""",
    "blog": """<site-header>{other}</site-header><div class="page has-sidebar">
        <article class="post tag-social-media category-ads"><h2 id="share-this">{title}</h2>{first}
        <cookie-banner><p>{other}</p></cookie-banner>{rest}</article>
        <div class="sidebar">{other}</div></div>""",
    "bare": """<div>Daily Site, the best of all sites</div><div><ul>{menu}</ul></div>
        <div><h2>{title}</h2>{first}{rest}</div><div>All rights reserved.</div>""",
    "table": """<table><tr><td colspan=2>Daily Site<tr><td><ul>{menu}</ul>
        <td><h1>{title}</h1>{first}{rest}<tr><td>All rights reserved.</table>""",
}


def make_page(template: str, seed: int) -> tuple[str, str]:
    """Return a page's HTML and expected article text. All articles end with the same line."""
    title, first, *rest = [
        prose(10 * seed, 5),
        *(prose(10 * seed + i, 40) for i in (1, 2, 3)),
    ]
    rest = [*rest[: seed % 3], "Thanks for reading."]
    html = TEMPLATES[template].format(
        menu=MENU,
        title=title,
        first=f"<p>{first}</p>",
        rest="".join(f"<p>{text}" for text in rest[:-1]) + f"<h3>{rest[-1]}</h3>",
        other=prose(-seed - 1, 15),
        day=seed,
    )
    return html, "\n\n".join([title, first, *rest])


def extract_texts(spark, pages: list[tuple], **options) -> list[str]:
    pages_df = create_local_dataframe(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], SCHEMA
    )
    pages_df = with_conflicting_columns(pages_df, "text", "site", "layout", "kept")
    extracted = values(
        extract_main_text(pages_df, **options), "page_id", "text", "n_chars"
    )
    assert all(n_chars == len(text) for _, text, n_chars in extracted)
    return [text for _, text, _ in extracted]


def test_extracts_articles_from_all_site_templates(spark):
    sites = [
        (f"http://{name}.test/{seed}", name, seed)
        for name in TEMPLATES
        for seed in range(12)
    ]
    sites += [("http://alone.test", "marked", 1), (None, "marked", 2)]
    sites += [("http://copies.test", "marked", 3)] * 5
    sites += [
        ("HTTP://user@Echo.test:80/", "cryptic", max(seed, 30)) for seed in range(40)
    ]
    pages = [(url, *make_page(name, seed)) for url, name, seed in sites]
    assert extract_texts(spark, [row[:2] for row in pages]) == [
        article for *_, article in pages
    ]


def test_entropy_only_boilerplate_removal_requires_multiple_pages_per_site(spark):
    pages = [
        (f"http://site{min(seed, 1)}.test", *make_page("bare", seed))
        for seed in range(4)
    ]
    single_page_text, *multi_page_texts = extract_texts(
        spark, [row[:2] for row in pages], trust_markup=False
    )
    assert multi_page_texts == [article for *_, article in pages[1:]]
    assert (
        pages[0][2] in single_page_text and "All rights reserved." in single_page_text
    )


def test_extracts_articles_from_sample_pages(spark):
    folder, expected = get_data_folder("sf0.01"), []
    for row in read_table(spark, folder, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        blocks = filter(None, (" ".join(unescape(part).split()) for part in parts))
        expected.append((row.page_id, row.url, "\n\n".join(blocks)))
    assert values(page_texts(spark, folder), "page_id", "url", "text") == sorted(
        expected
    )


def test_handles_edge_case_pages(spark):
    long_blocks = [prose(seed, 20) for seed in range(10_000)]
    cases = {
        None: "",
        "": "",
        "<nav>menu</nav><article></article>": "",
        "just  text": "just text",
        "<div>" * 3_000 + "deep": "deep",
        "<p>".join(["", *long_blocks]): "\n\n".join(long_blocks),
        "<form><div class=nav>menu</div><h1>Title</h1><p>The whole page</form>": (
            "Title\n\nThe whole page"
        ),
    }
    assert (
        extract_texts(spark, [(None, html) for html in cases] * 2)
        == list(cases.values()) * 2
    )
    assert extract_texts(spark, []) == []


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;amp; b &#x1F600;&nbsp;&lt;p&gt;\n c", ["a &amp; b 😀 <p> c"]),
        (
            '<script>x = "</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes',
            ["yes"],
        ),
        (
            '<P title="a > b">in<b>line</b> 1 < 2<br>on<br> <br>end</P>',
            ["inline 1 < 2 on", "end"],
        ),
        (
            "<p>a <span hidden>no <span>no</span> no</span>b<svg/><button>no</button>",
            ["a b"],
        ),
        ("<div>a<p>b</div>c</div></p><ul><li>d<li>e</ul>", ["a", "b", "c", "d", "e"]),
        ("<p>cut <a href='x", ["cut"]),
        ("<p>a<script>never closed", ["a"]),
        (
            '<svg><title/><style /></svg><iframe src="x"/><p>a<script src="x"/></script>b',
            ["ab"],
        ),
        ("<!-->a<!--->b<!-- no --!>c<!---->d<!-- no -->", ["abcd"]),
        (
            'a<a href=x hidden>no</a><EM style="Display: None">no<em>no</em>no</em>b',
            ["ab"],
        ),
        ('<input type="hidden"><a href="/hidden">a</a><b class="none">b</b>', ["ab"]),
        ("<p>at <relative-time>noon</relative-time> today", ["at noon today"]),
    ],
)
def test_parses_markup_leniently(html, blocks):
    assert [text for _, text, _ in Page(html).blocks] == blocks


def test_layout_ignores_topic_specific_classes_and_ids():
    html = '<div class="post post-{0} tag-{1}"><h2 id="{1}">{1}</h2><p>text</div>'
    assert (
        Page(html.format(1, "cats")).layout
        == Page(html.format(2, "social-media")).layout
    )


def test_character_references_may_have_any_number_of_digits():
    code_points = [
        "0" * 5_000 + "65",
        "0" * 9 + "128512",
        "9" * 5_000,
        "0" * 5_000,
        "x" + "f" * 5_000,
    ]
    [(_, text, _)] = Page(
        "".join(f"&#{code_point};" for code_point in code_points)
    ).blocks
    assert text == "A😀\ufffd\ufffd\ufffd"
