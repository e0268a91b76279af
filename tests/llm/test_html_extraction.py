"""Test main text extraction on synthetic sites with known article text."""

import re
from html import unescape
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, random_text
from tillwork.llm.page_outline import PageOutline
from tillwork.llm.recipe import read_corpus_table
from tillwork.llm.style_tree import extract_main_text

MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
LEGAL_NOTICE = (
    "All rights are reserved by the owners of this site, who repeat this at length. "
    * 12
)

# Each template is rendered with a title, two paragraphs, a page number and per-page noise text.
TEMPLATES = {
    "semantic": (
        f"<header><h1>Site</h1><nav><ul>{MENU}</ul></nav></header><main><article><header>"
        "<h1>{title}</h1></header><p>{one}<div class='ad-slot'>{other}</div><p>{two}</p>"
        "<footer>{other}</footer></article><section id='comments'><article><p>{other} {other}"
        "</article></section></main><aside>{other}</aside><form><input>Search</form>"
    ),
    "bare": (
        f"<div><ul>{MENU}</ul></div><div>Cookies are used here.</div>"
        "<div><h1>{title}</h1><p>{one}</p><p>{two}</p></div>"
        f"<div><p>{LEGAL_NOTICE}</p></div><div>Visitor number {{no}}</div>"
    ),
    "obfuscated": (
        "<div class='k1'><a href='/'>{other}</a></div><div class='w'><div class='q7'>"
        "<h1>{title}</h1><div class='b'><p>{one}</p><div class='z'>Do follow us today!</div>"
        "<p>{two}</p></div></div><div class='c3'><div class='u'><p>{other}</p></div></div></div>"
    ),
    "styled": (
        "<p class='r'>Cookies are used here.</p><div class='s'><h2 id='social-side'>{title}</h2>"
        "<p class='lead'>{one}</p><p class='t'>{two}</p></div><p class='v'>{other}</p>"
    ),
    "table": (
        f"<table><tr><td>{LEGAL_NOTICE}<tr><td><ul>{MENU}</ul>"
        "<td><h1>{title}</h1>{one}<br><br>{two}<tr><td>Printed in {no}</table>"
    ),
    "wrapped": (
        "<form><div class='page with-sidebar'><div class='top'><h1>{title}</h1></div>"
        "<div class='text post-{no}{no}'>"
        "<section><p>{one}</section><section><p>{two}</section></div>"
        "<div class='sideBar'>{other}</div><div hidden>{other}</div></div></form>"
    ),
    "nested": (
        "<article><h1>{title}</h1><p>{one}</p><p>{two}</p>"
        "<article><p>{other}</p></article><article><p>{other} {other}</p></article></article>"
    ),
    "doubled": "<article><article><h2>{title}</h2><p>{one}</p><p>{two}</p></article></article>",
    "labelled": (
        "<article aria-label='Social notice'><h1>{title}</h1><p>{one}</p>"
        "<div aria-label='Advertisement'>{other}</div><div class='werbung'>{other}</div>"
        "<p>{two}</p><div itemprop='comment'><p>{other}</p></div></article>"
    ),
    "misleading": (
        "<nav>Home</nav><article class='post comments-open'><h1>{title}</h1>"
        "<div itemprop='articleBody' class='share-target'><p>{one}</p><p>{two}</p></div></article>"
        "<div id='comments'><p>{other}</p><p>{other} {other} {other}</p></div>"
    ),
    "outweighed": (
        "<div class='layout sidebar-left'><h1>{title}</h1><p>{one}</p><p>{two}</p></div>"
        "<div id='comments'><p>{other}</p><p>{other} {other} {other}</p></div>"
    ),
    "interrupted": (
        "<div class='t'>Cookies are used here.</div><div class='m'><h1>{title}</h1>"
        "<div class='x'><p>{one}</p></div><div class='y'><a href='/'>{other}</a></div>"
        "<div class='x'><p>{two}</p></div></div>"
    ),
    "unclosed": (
        "<div class='menu'><a href='/'>Home</div><a href='/top'/><svg/>"
        "<article><h1>{title}</h1><p>{one}<p>{two}</article>"
    ),
}
EDGE_CASE_PAGES = {
    "null": (None, ""),
    "empty": ("", ""),
    "no markup": ("just  some\ntext", "just some text"),
    "no article": (
        "<nav>Home</nav><footer>Bye</footer><div class=cookie-notice>OK?</div>",
        "",
    ),
    "references": (
        "<p>a&amp;lt;b&nbsp;&#x41;&eacute; <b>c</b>d &lt;p&gt;",
        "a&lt;b Aé cd <p>",
    ),
    "long codes": (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\N{REPLACEMENT CHARACTER}"),
    "broken": ("</div><p>one<![strange]><!-- <p>no --><p>two</i></span>", "one\ntwo"),
    "deep": ("<div>" * 3000 + "bottom", "bottom"),
    "long": ("<article>" + "<p>word</p>" * 20_000, "\n".join(["word"] * 20_000)),
}


def generate_site_pages(name: str, template: str, num_pages: int):
    rng = Random(name)
    for page_no in range(num_pages):
        title, first_para, second_para, noise = (
            random_text(rng, num_words) for num_words in (4, 70, 30, 60)
        )
        body = template.format(
            title=title, one=first_para, two=second_para, other=noise, no=page_no
        )
        html = f"<html><head><title>x</title><script>a='</p>'</script></head><body>{body}</body>"
        yield name, f"https://{name}.example/{page_no}", html, f"{title}\n{first_para}\n{second_para}"


def make_mixed_article(rng: Random, heading_tag: str) -> tuple[str, list[str]]:
    """Return the HTML and expected lines of an article with mixed blocks, links and numbers."""
    templates = ["<p>{}</p>"] * 7 + [
        "<h3>{}</h3>",
        "<ul><li>{}<li>{}</ul>",
        "<pre>{}</pre>",
    ]
    templates += [
        "<blockquote><p>{}</blockquote>",
        "<table><tr><th>Year<td>12.5</table>",
    ]
    templates += ["<p>See <a href='/'>this</a> too: {}</p>", "<div><div>{}</div></div>"]
    blocks = [
        f"<{heading_tag}>{{}}</{heading_tag}>",
        *templates[:2],
        *rng.sample(templates, rng.randint(0, 7)),
    ]
    html = "".join(blocks).format(
        *(random_text(rng, rng.randint(2, 50)) for _ in range(20))
    )
    return html, [
        line for line in re.split("<[^>]*>", re.sub("</?a[^>]*>", "", html)) if line
    ]


def make_non_semantic_site(use_classes: bool, heading_tag: str, comment_tag: str):
    """Yield pages with no semantic markup and comment sections longer than the article."""
    name = f"unmarked-{use_classes}-{heading_tag}-{comment_tag}"
    rng = Random(name)

    def wrap(css_class, content, tag="div"):
        return f"<{tag}{f' class={css_class}' * use_classes}>{content}</{tag}>"

    articles = [make_mixed_article(rng, heading_tag) for _ in range(11)]
    for page_no, (article, lines) in enumerate([*articles, articles[0]]):
        comments = (
            wrap("n", random_text(rng, 2)) + f"<p>{random_text(rng, 40)}</p>"
            for _ in range(page_no + 4)
        )
        parts = [
            wrap("a", "Cookies are used here.") * (page_no % 2),
            wrap("b", f"<ul>{MENU}</ul>"),
            wrap("c", random_text(rng, 12)),
            wrap("d", article),
            wrap(
                "e",
                "<h4>What readers say</h4>"
                + "".join(wrap("m", c, comment_tag) for c in comments),
            ),
            wrap(
                "f",
                "".join(f"<p><a href='/'>{random_text(rng, 9)}</a>" for _ in range(5)),
            ),
            wrap("g", f"<p>{LEGAL_NOTICE}</p>"),
        ]
        yield name, f"https://{name}.example/{page_no}", "".join(parts), "\n".join(
            lines
        )


def make_site_with_empty_page():
    """Build a site whose last page has only the non-semantic template, with no article."""
    *article_pages, (name, url, html, _) = generate_site_pages(
        "gap", TEMPLATES["bare"], 8
    )
    return [*article_pages, (name, url, re.sub("<h1>.*?(?=</div>)", "", html), "")]


PAGES = [
    page
    for name, template in TEMPLATES.items()
    for page in generate_site_pages(name, template, 6)
]
PAGES += [
    *generate_site_pages("alone", TEMPLATES["semantic"], 1),
    *generate_site_pages("alone-too", TEMPLATES["wrapped"], 1),
]
NON_SEMANTIC_VARIANTS = product([False, True], ["h1", "h2"], ["div", "li"])
PAGES += [
    page
    for variant in NON_SEMANTIC_VARIANTS
    for page in make_non_semantic_site(*variant)
]
PAGES += [*generate_site_pages("copies", TEMPLATES["semantic"], 1)] * 3
PAGES += [(name, f"x://{name}", *page) for name, page in EDGE_CASE_PAGES.items()]
PAGES += [*make_site_with_empty_page()]
PAGES += [*generate_site_pages("mostly-copies", TEMPLATES["bare"], 4)]
PAGES += [*generate_site_pages("mostly-copies", TEMPLATES["bare"], 1)] * 60
PAGES += [
    ("no url", None, *page[2:])
    for page in generate_site_pages("no url", TEMPLATES["bare"], 3)
]


@pytest.fixture(scope="module")
def extracted():
    pages_df = documents(
        [page[:3] for page in PAGES], "name string, url string, html string"
    )
    return extract_main_text(pages_df, id_col="name").collect()


@pytest.mark.parametrize("name", dict.fromkeys(page[0] for page in PAGES))
def test_extracts_only_article_text(extracted, name):
    expected = [(url, text) for site_name, url, _, text in PAGES if site_name == name]
    actual = [(row.url, row.text) for row in extracted if row.name == name]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_node_keys_are_shared_only_within_a_host():
    def get_node_keys(host, html):
        return {node.key for node in PageOutline(host, html).nodes}

    assert get_node_keys("a", "<div><p>one") == get_node_keys(
        "a", "<div><p>two<p><b>three</b></div>"
    )
    assert not get_node_keys("a", "<div><p>one") & get_node_keys("b", "<div><p>one")


def test_extracts_sample_pages_with_and_without_semantic_markup(spark, shop_dir):
    pages_df = read_corpus_table(spark, shop_dir, "pages")
    expected = {}
    for page_id, _, html in pages_df.collect():
        fragments = re.split(
            "<[^>]*>", html[html.index("<article>") : html.index("</article>")]
        )
        lines = (" ".join(unescape(fragment).split()) for fragment in fragments)
        expected[page_id] = "\n".join(filter(None, lines))
    assert dict(extract_main_text(pages_df).drop("url").collect()) == expected

    non_semantic_html = F.regexp_replace(
        "html", "<(/?)(nav|article|footer|div)[^>]*>", "<$1div>"
    )
    actual = extract_main_text(pages_df.withColumn("html", non_semantic_html)).collect()
    assert sum(row.text == expected[row.page_id] for row in actual) >= 0.98 * len(
        expected
    )
