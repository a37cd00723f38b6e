"""Tests for main-text extraction across a range of synthetic HTML page layouts."""

import html
import math
import re
from random import Random
from xml.etree import ElementTree

import pytest

from tests.compare import assert_rows, run_sql
from tests.llm.corpora import random_text
from tunemart.llm import html_extraction, queries
from tunemart.llm.html_extraction import extract_main_text

ONE, TWO, THREE, CHATTER = (random_text(Random(seed), 70) for seed in range(4))
STORY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
TEXT = f"Title {ONE} {TWO}"
MENU = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(8)) + "</ul>"
)
TEASERS = "<div><a href=/>Another story</a> <span>5 min</span></div>" * 6

PAGES = {
    "semantic tags": (
        f"<title>Site</title><header>Site name</header><nav>{MENU}</nav><main><article>{STORY}"
        f"</article></main><aside>{CHATTER}</aside><footer>&copy; Site</footer>",
        TEXT,
    ),
    "nothing but density to go by": (
        f"<div><div>{MENU}</div><div>Buy our fine soap today, it is cheap.</div><div>{STORY}</div>"
        f"<div>{TEASERS}</div><div>Site, 1 Some Street. <a href=/>Imprint</a></div></div>",
        TEXT,
    ),
    "a short article among unlabelled notices and comments": (
        f"{MENU}<div>{CHATTER[:90]}</div><div><h1>Title</h1><p>{ONE}</div><div>"
        + f"<div><a href=/>Ann</a><p>{CHATTER}</div>" * 3
        + f"</div><div>{CHATTER[:150]}</div>",
        f"Title {ONE}",
    ),
    "the site's name as a headline": (
        f"<div><h1>Site</h1>{MENU}<div>{CHATTER[:90]}</div>"
        f"<div><h2>Title</h2><p>{ONE}<p>{TWO}</div>",
        TEXT,
    ),
    "a layout table": (
        f"<table><tr><td>{MENU}<td>{STORY}<td>{TEASERS}<tr><td>Site</table>",
        TEXT,
    ),
    "comments longer than the article": (
        f"<div class=post>{STORY}</div><section id=readerComments>"
        + f"<article><p>{CHATTER}</p></article>" * 9,
        TEXT,
    ),
    "furniture within the article": (
        f"<article><header><h1>Title</h1></header><p>{ONE}<div class='ad-slot'>Buy soap</div>"
        f"<p hidden>unseen<p style='display: none'>unseen<p>{TWO}{MENU}<form>Sign up</form>",
        TEXT,
    ),
    "a page within a form": (
        f"<form><div class=has-sidebar>{MENU}<div>{STORY}</div>"
        f"<div class=cookie-notice>We bake cookies.</div></div></form>",
        TEXT,
    ),
    "an article in two parts": (
        f"{MENU}<div><h1>Title</h1><div><p>{ONE}<p>{TWO}</div><div>{TEASERS}</div>"
        f"<div><p>{THREE}<p>{ONE}</div></div>",
        f"{TEXT} {THREE} {ONE}",
    ),
    "inline markup, references and white space": (
        "<p> un<b>break</b>able &amp;\n\t<a href=/>linked</a>&#233;<br>next<!-- no --></p>"
        "<script>var end = '</p>';</script><style>p {}</style><p>&lt;b&gt; 1 < 2",
        "unbreakable & linkedé next <b> 1 < 2",
    ),
    "lists and tables in the article": (
        f"{MENU}<div><p>{ONE}<ul><li>first<li>second</ul><table><tr><td>a<td>b</table></div>",
        f"{ONE} first second a b",
    ),
    "stray and unknown markup": (f"</div></p><![odd[ ]]><p>{ONE}</span>", ONE),
    "very deep": ("<div>" * 20_000 + ONE, ONE),
    "very long": (
        MENU + f"<p>{ONE}" * 5000 + "<p>End",
        " ".join([ONE] * 5000 + ["End"]),
    ),
    "only furniture": (f"<nav>{MENU}</nav><footer>Site</footer>", ""),
    "plain text": ("just words", "just words"),
    "empty": ("", ""),
    None: (None, ""),
}

AD = "<div class=ad>Buy soap</div>"
LEAD = f"<h1>Title</h1><p>{ONE}</p>"
REST = f"<p>{TWO}</p><p>{THREE}</p>"
COMMENT_THREAD = "<div>" + f"<div><a href=/>Ann</a><p>{CHATTER}</div>" * 3 + "</div>"

SPLIT_ARTICLES = {
    "the headline in the first part": f"<div>{STORY}</div>{AD}<div>{REST}</div>",
    "a lead before a longer body": f"{MENU}<div>{LEAD}</div><section>{REST}</section>",
    "a body after the article element": f"{MENU}<article>{LEAD}</article>{AD}<div>{REST}</div>",
    "two article elements": f"{MENU}<article>{STORY}</article>{AD}<article>{REST}</article>",
    "the headline outside": f"{MENU}<h1>Title</h1><article><p>{ONE}</p>{REST}</article>",
    "a short last part": f"{MENU}<div>{STORY}{REST}</div>{AD}<div><p>{ONE}</p></div>",
    "loose paragraphs": f"{MENU}<div><div><div>{LEAD}</div></div><h2>More</h2>{REST}</div>",
    "running text": f"{MENU}<div><div>{LEAD}</div>{TWO} <a href=/>link</a><br>{THREE}</div>",
    "a part that opens with a link": f"{MENU}<div>{LEAD}</div><div><a href=/>Map</a>{REST}</div>",
    "comments after the parts": f"{MENU}<div>{STORY}</div>{AD}<div>{REST}</div>{COMMENT_THREAD}",
}


@pytest.mark.parametrize("page", SPLIT_ARTICLES.values(), ids=SPLIT_ARTICLES)
def test_extracts_all_parts_of_split_article(make, page):
    article = page.replace(MENU, "").replace(AD, "").replace(COMMENT_THREAD, "")
    expected = " ".join(re.sub("<[^>]*>", " ", article).split())
    assert extract_main_text(make("html string", [(page,)])).first().text == expected


def test_excludes_site_name_when_article_has_headline(make):
    article = f"<article><header><h2>Title</h2></header><p>{ONE}<p>{TWO}</article>"
    pages_df = make("html string", [(f"<h1>Site</h1>{MENU}{article}",)])
    assert extract_main_text(pages_df).first().text == TEXT


def test_handles_varied_layouts_and_edge_cases(make):
    rows = [(name, page, "to be replaced") for name, (page, _) in PAGES.items()]
    result_df = extract_main_text(
        make("name string, html string, text string", rows * 2)
    )
    assert result_df.count() == 2 * len(rows)
    for name, text in result_df.select("name", "text").collect():
        assert text == PAGES[name][1], name


BODY = f"<h2>Title</h2><p>{ONE}</p><p>{TWO}</p>"
IMPRINT = "<div>Site, 1 Some Street</div>"
MISLEADING_CLASS_PAGES = [
    f'{MENU}<article class="post category-social">{BODY}</article>{IMPRINT}',
    f'{MENU}<div class="content has-sidebar">{BODY}</div>{IMPRINT}',
    f'{MENU}<div class="sidebar-layout">{BODY}</div>{IMPRINT}',
    f"<form>{MENU}<div>{BODY}</div></form>{IMPRINT}",
    f'<article><h1>Title</h1><p>{ONE}</p><section id="related-work"><p>{TWO}</section></article>',
    f'<article><h1>Title</h1><p>{ONE}<pre><span class="hljs-comment">{TWO}</span></pre></article>',
    f"{MENU}<main><header><h1>Title</h1></header><p>{ONE}</p><p>{TWO}</p></main>",
    f"{MENU}<div><header><h1>Title</h1></header><p>{ONE}</p><p>{TWO}</p></div>",
]
BOILERPLATE_SNIPPETS = [
    "<section>" + f"<article><p>{CHATTER}</p></article>" * 3 + "</section></article>",
    '</article><ol class="commentlist">' + f"<li><p>{CHATTER}</p></li>" * 3 + "</ol>",
    "</article><div>" + f"<div><b>Ann</b><p>{CHATTER}</p></div>" * 3 + "</div>",
    "</article>" + f"<div><strong>Ann Lee</strong> {CHATTER}</div>" * 3,
    "</article><div>" + f"<p><b>Ann:</b> {CHATTER}</p>" * 3 + "</div>",
    f"<div><b>Ann</b><p>{CHATTER}</p></div>" * 2 + "</article>",
    "</article><div><h3>3 Comments</h3>" + f"<p>{CHATTER}</p>" * 3 + "</div>",
    "<h2>Comments (2)</h2>" + f"<p>{CHATTER}</p>" * 2 + "</article>",
    "<div><a href=/>Buy our fine soap today, it is cheap</a></div></article>",
]


def test_ignores_misleading_class_names_and_drops_unlabeled_comments(make):
    pages = MISLEADING_CLASS_PAGES + [
        f"{MENU}<article>{STORY}{snippet}" for snippet in BOILERPLATE_SNIPPETS
    ]
    results = extract_main_text(make("n int, html string", enumerate(pages))).collect()
    assert [row.n for row in results if row.text != TEXT] == []


def test_keeps_article_sections_that_resemble_comments():
    sections = [
        "<ul><li><b>Salt</b> a pinch<li><b>Oil</b> a spoon</ul>",
        f"<div><b>Why so?</b><p>{THREE}</div>" * 2,
        f"<p><b>Ann:</b> {THREE}</p>" * 2,
        f"<h2>Comments</h2><p>{THREE}<h2>Strings</h2><p>{ONE}",
        "<table><tr><td><a href=/>Rome</a><td>a city on the Tiber</table>",
    ]
    for section in sections:
        expected = " ".join(re.sub("<[^>]*>", " ", STORY + section).split())
        assert (
            html_extraction._extract_page_text(f"{MENU}<div>{STORY}{section}</div>")
            == expected
        )


def reference_main_text(page):
    """Return the text of the div with the highest sum of child composite text densities.

    Each density is computed from scratch. Returns None if no block clearly scores highest.
    """
    body = ElementTree.fromstring(f"<div>{page}</div>")

    def count_chars(*elements):
        return sum(len(text) for element in elements for text in element.itertext())

    def density(element):
        n_chars = count_chars(element)
        n_link_chars = count_chars(*element.iter("a"))
        n_tags, n_link_tags = (
            max(len(element.findall(f".//{tag}")), 1) for tag in "*a"
        )
        expected_link_chars = count_chars(*body.iter("a")) / count_chars(body) * n_chars
        base = math.log(
            n_chars / max(n_chars - n_link_chars, 1) * max(n_link_chars, 1)
            + expected_link_chars
            + math.e
        )
        return (
            n_chars
            / n_tags
            * math.log((n_chars + 1) / (n_link_chars + 1) * n_tags / n_link_tags, base)
        )

    best, runner_up, *_ = ranked = sorted(
        body.iter("div"), key=lambda x: -sum(map(density, x))
    )
    runner_up = ranked[2] if runner_up is body else runner_up
    is_unambiguous = best is not body and sum(map(density, best)) > 2 * sum(
        map(density, runner_up)
    )
    return " ".join(best.itertext()) if is_unambiguous else None


def test_matches_density_reference_without_semantic_markup():
    rng = Random(0)

    def make_block(class_name):
        template = rng.choice(
            ["<p>{}</p>", "<p><i>{}</i></p>", "<p>x</p><p><a>{}</a></p>"]
        )
        lines = (random_text(rng, rng.randint(1, 60)) for _ in range(rng.randint(1, 9)))
        return f'<div class="{class_name}">{"".join(map(template.format, lines))}</div>'

    pages = ["".join(map(make_block, "uvw")) for _ in range(200)]
    expected = {page: text for page in pages if (text := reference_main_text(page))}
    assert len(expected) > 80
    assert {
        page: html_extraction._extract_page_text(page) for page in expected
    } == expected


def test_density_finds_dataset_articles_without_article_tags_or_classes(
    data_dir, monkeypatch
):
    pages = [page for (page,) in run_sql("SELECT html FROM pages", data_dir)]
    expected = list(map(html_extraction._extract_page_text, pages))
    stripped_pages = (
        re.sub(r' class="\w+"', "", re.sub(r"(</?)article>", r"\1div>", x))
        for x in pages
    )
    assert list(map(html_extraction._extract_page_text, stripped_pages)) == expected
    monkeypatch.setattr(html_extraction, "_composite_density", lambda *_: 1.0)
    assert len(
        set(map(html_extraction._extract_page_text, pages)) & set(expected)
    ) < 0.75 * len(pages)


def test_empty_input(make):
    assert extract_main_text(make("html string", [])).isEmpty()


def test_main_text_query_returns_article_of_each_page(spark, data_dir):
    expected = []
    for page_id, url, page in run_sql("SELECT page_id, url, html FROM pages", data_dir):
        article = page.partition("<article>")[2].partition("</article>")[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.main_text(spark, data_dir), expected)
