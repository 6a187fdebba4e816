"""Tests for main-text extraction and template removal. All pages are synthetic."""

import random
from collections import Counter
from xml.etree import ElementTree

import pytest

from tapelake.llm.markup import Page
from tapelake.llm.templates import extract_main_text
from tests.builders import make_df, values
from tests.llm.corpora import prose, add_conflicting_columns


@pytest.fixture(params=[2**20, -1], ids=["broadcast", "joined"])
def extracted(request):
    def extract(*rows):
        pages_df = add_conflicting_columns(
            make_df("page_id long, url string, html string", rows)
        ).repartition(3)
        return values(
            extract_main_text(pages_df, max_broadcast_bytes=request.param),
            "page_id",
            "text",
        )

    return extract


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<title>T</title><p>a <b>b</b>c<br>d<P>e\n\t&nbsp;f &amp;lt; &#233; 1 < 2",
            "a bc d e f &lt; é 1 < 2",
        ),
        (
            "<script>x = '</p><p>no'</SCRIPT ><!-- <p>no --><style>p{}</style><p title='a > b'>yes",
            "yes",
        ),
        (
            "<nav>no</nav><div class='top ad-slot'>no</div><p>yes<form>no</form><div hidden>no</div><footer>no",
            "yes",
        ),
        (
            "<p>no<article><header><h1>A</h1></header>b<aside>no</aside><div id=comments>no</div>c</article>",
            "A b c",
        ),
        (
            "<div class=has-sidebar><div role=main>the story</div><div class=sidebar>no</div></div>",
            "the story",
        ),
        (
            "<ul><li><a href=/>no</a> | <a href=/b>no</a><li>see <a href=/c>this</a></ul>",
            "see this",
        ),
        (
            "<p class=notice>no<p class=download>yes<table><tr><td>1<td>2</table></div></b>",
            "yes 1 2",
        ),
        ("<article class='post tag-social'>yes</article>", "yes"),
        (
            "<div class='content has-sidebar'>yes</div><div class=site-footer>no</div>",
            "yes",
        ),
        (
            "<form><nav>no</nav><div>the whole story</div><label>no</label><input></form>",
            "the whole story",
        ),
        (
            "<article><h2 id=related-work>a</h2><section id=social-history>b<span class=share-price>c</span>",
            "a bc",
        ),
        (
            "<article><h2 id=navigation>a</h2><ul class=related-posts><li>no</ul></article>",
            "a",
        ),
        (
            "<main>the whole story</main><div><article>teaser</article></div>",
            "the whole story",
        ),
        (
            "<article><p>story</p><article>a reader's much longer comment</article></article>",
            "story",
        ),
        ("<article class=wrap><article>story</article></article><p>no", "story"),
        ("<nav>no</nav><div class=cookie-notice>no, not this either</div>", ""),
        ("<p>yes<!-- never closed", "yes"),
        ("yes &#" + "9" * 5000 + ";<a href='never closed", "yes �"),
        ("<div>" * 50_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_from_markup(html, text):
    assert Page(html).main_text([]) == text


def test_removes_unmarked_subtrees_only_on_the_host_that_repeats_them(extracted):
    def make_html(page_id):
        return f"<div><div><p>Welcome</p><p>Opening hours</p></div><div><p>{prose(page_id)}</p><p>Imprint</div></div>"

    same_host_rows = [
        (page_id, f"https://user@Site.example:80/{page_id}", make_html(page_id))
        for page_id in range(4)
    ]
    other_rows = [(4, "http://other.example/", make_html(4)), (5, None, make_html(5))]
    expected = [(page_id, prose(page_id)) for page_id in range(4)]
    expected += [
        (page_id, f"Welcome Opening hours {prose(page_id)} Imprint")
        for page_id in (4, 5)
    ]
    assert extracted(*same_host_rows, *other_rows) == expected


def test_removes_article_content_only_if_nearly_all_pages_repeat_it(extracted):
    quotes = ["<p>Quoted</p>"] * 12 + [""] * 12
    bodies = [
        f"<article><p>Story {i}</p>{quote}<p>Follow us</article>"
        for i, quote in enumerate(quotes)
    ]
    rows = [(i, "//a.example", body) for i, body in enumerate(bodies)]
    assert extracted(*rows) == [
        (i, f"Story {i} Quoted" if quote else f"Story {i}")
        for i, quote in enumerate(quotes)
    ]


def test_handles_edge_case_rows(extracted):
    url = "http://a.example/"
    paragraphs = [f"word {i}" for i in range(30_000)]
    rows = [
        (None, url, "<p>a"),
        (1, url, None),
        (2, "::", ""),
        *[(3, url, "<p>same")] * 20,
        (4, url, "<p>".join(paragraphs)),
    ]
    assert extracted(*rows) == [
        (None, "a"),
        (1, ""),
        (2, ""),
        *[(3, "same")] * 20,
        (4, " ".join(paragraphs)),
    ]


def test_removes_unmarked_template_from_small_section_of_large_host(extracted):
    extras = (
        ["<div>Gardening tips</div>"] * 20 + ["<div>Quoted</div>"] * 5 + [""] * 2975
    )
    rows = [
        (i, "//large.example", f"<div>Story {i}</div>{extra}")
        for i, extra in enumerate(extras)
    ]
    assert extracted(*rows) == [
        (i, f"Story {i} Quoted" if 20 <= i < 25 else f"Story {i}") for i in range(3000)
    ]


@pytest.mark.parametrize(("footer", "addresses"), [("footer", 25), ("div", 3)])
def test_duplicate_article_is_not_treated_as_template(extracted, footer, addresses):
    articles = [
        (prose(i, 30), prose(100 + i, 30)) for i in [0] * addresses + list(range(1, 48))
    ]
    html = (
        "<div>Our menu</div><div><p>{}</p><p>{}</p></div><{footer}>Page {}</{footer}>"
    )
    actual = extracted(
        *(
            (i, "//a.example", html.format(*article, i, footer=footer))
            for i, article in enumerate(articles)
        )
    )
    assert [text.removesuffix(f" Page {i}") for i, text in actual] == list(
        map(" ".join, articles)
    )


def test_unmarked_template_removal_matches_brute_force_subtree_counts(extracted):
    rng, rows = random.Random(0), []
    for page_id, host in enumerate(["a"] * 80 + ["b"] * 6 + ["c"] * 2):
        divs = [
            f"<div><p>box {rng.randrange(6)}</p><p>note {int(300 * rng.random() ** 3)}</p></div>"
            for _ in "123"
        ]
        divs.insert(rng.randrange(4), f"<div><p>{prose(page_id)}</p></div>")
        rows.append((page_id, f"//{host}", f"<body>{''.join(divs)}</body>"))
    trees = [(url, ElementTree.fromstring(html)) for _, url, html in rows]
    page_counts = Counter(
        (url, subtree)
        for url, tree in trees
        for subtree in set(map(ElementTree.tostring, tree.iter()))
    )

    def extract_texts(url, element):
        if page_counts[url, ElementTree.tostring(element)] >= 3:
            return []
        return (
            [element.text]
            if element.text
            else [text for child in element for text in extract_texts(url, child)]
        )

    assert extracted(*rows) == [
        (page_id, " ".join(extract_texts(*page))) for page_id, page in enumerate(trees)
    ]
