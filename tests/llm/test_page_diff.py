"""Tests for HTML line parsing, LCS alignment and boilerplate removal. All pages are synthetic."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwright.llm.html_lines import FURNITURE, page_lines
from feedwright.llm.page_diff import find_lcs_indices, extract_main_text
from tests.compare import assert_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
LINE_SEQUENCES = st.lists(st.integers(0, 4), max_size=14).map(tuple)


@cache
def common_length(left, right):
    if not (left and right):
        return 0
    if left[0] == right[0]:
        return 1 + common_length(left[1:], right[1:])
    return max(common_length(left[1:], right), common_length(left, right[1:]))


@settings(deadline=None)
@given(LINE_SEQUENCES, LINE_SEQUENCES)
def test_finds_longest_common_subsequence(lines, other_lines):
    indices = find_lcs_indices(lines, other_lines)
    subsequence = tuple(lines[index] for index in indices)
    assert indices == sorted(set(indices))
    assert (
        len(indices)
        == common_length(subsequence, other_lines)
        == common_length(lines, other_lines)
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p><b>a\n  b<br>c<p>d &amp;amp; &#233;<i>e</i>", ["a b c", "d &amp; ée"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        (
            "<nav><ul><li>m<li>n</ul></nav><div class='top-ad'>buy</div>a<form>f</form>",
            ["a"],
        ),
        (
            "<header>site</header><article><header><h1>a</h1>by b</header>c</article>",
            ["a", "c"],
        ),
        (
            "<div class='has-sidebar'>a<div id=comments><article><p>c</article></div></div>",
            ["a"],
        ),
        ("<form><main><p>a</p></main></form><p hidden>b</p><![odd[x]]>", ["a"]),
        ("a<div>b</div>c<hr>d<table><tr><td>e<td>f</table>", list("abcdef")),
        ("<p>1 < 2</p></arti", ["1 < 2"]),
        ('<p>a<a href="x', ["a"]),
        ("<p>a<!-- cut", ["a"]),
        pytest.param("<div>" * 20_000 + "a" + "</i>" * 20_000, ["a"], id="deep"),
    ],
)
def test_parses_html_into_lines(html, expected):
    assert [
        line.text for line in page_lines(html) if line.kind != FURNITURE
    ] == expected


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<div class=content-sidebar-wrap><main><p>a</main><div>b</div></div>", ["a"]),
        ("<header><nav>m<div role=main class=beside-menu>a</div>n", ["a"]),
        (
            "<article class='post comments-open'><p>a<div class='menu menu-open'>m",
            ["a"],
        ),
        (
            "<pre><span class=comment># a</span> b</pre>c <span class=ad>d</span>",
            ["# a b", "c"],
        ),
        ("<article><h2 id=social-history>a</h2><section id=related-work>b", ["a", "b"]),
        ("<article>a<h2 id=comments>b</h2><section id=related-posts>c", ["a"]),
        (
            "<div class=cookieBanner>c</div><div id=MainNav>m</div><p class=hasSidebar>a",
            ["a"],
        ),
        ("<div class=kAdXqZ id role>a</div>", ["a"]),
        pytest.param(
            f"<p class='{'abCd-' * 50_000} {'Ab' * 50_000}C'>a", ["a"], id="long names"
        ),
    ],
)
def test_class_and_id_rules_remove_boilerplate_and_keep_article(html, expected):
    assert [
        line.text for line in page_lines(html) if line.kind != FURNITURE
    ] == expected


def test_removes_template_without_semantic_markup(frame):
    def make_page(section, body):
        return f"<div>Home</div><div>{section} desk</div><div>{body}</div><div>Imprint</div>"

    cases = [
        (
            f"https://www.a.test/{section}/{n}",
            make_page(section, f"story {n}"),
            f"story {n}",
        )
        for section in ("arts", "sport")
        for n in range(20)
    ]
    quote_html = (
        "<article><p>A saying.</p><p>Text {}</p><div>Tell a friend</div></article>"
    )
    cases += [
        (f"http://b.test/{n}", quote_html.format(n), f"A saying.\n\nText {n}")
        for n in (1, 2)
    ]
    cases += [
        ("http://A.test:80/arts/3?print=1", make_page("arts", "story 3"), "story 3"),
        (
            "http://alone.test/",
            "<nav>Home</nav>" + "word " * 300_000,
            " ".join(["word"] * 300_000),
        ),
        ("http://c.test/1", None, ""),
        ("http://c.test/2", "", ""),
        (None, "<p>a</p><p>b</p>", "a\n\nb"),
        ("nonsense", "<p>a</p><p>c</p>", "a\n\nc"),
    ]
    rows = [(n or None, *case) for n, case in enumerate(cases)]
    rows.append(rows[5])
    pages = frame(PAGES_SCHEMA, [row[:3] for row in rows]).selectExpr(
        "*", "1 AS page", "2 AS text"
    )
    extracted = extract_main_text(pages).select("page_id", "url", "text")
    assert_rows(extracted, [(n, url, text) for n, url, _, text in rows])


def test_removes_template_from_all_duplicate_pages(frame):
    def make_case(path, body, menu=""):
        return (
            f"http://a.test/{path}",
            f"{menu}<div>Home</div><p>{body}<div>Imprint</div>",
            body,
        )

    cases = [
        make_case(f"1?source={n}", "one", "<nav>menu</nav>" * (n % 3)) for n in range(6)
    ]
    cases += [
        make_case("2", "two"),
        *(make_case(f"3?print={n}", "three") for n in range(3)),
    ]
    pages = frame(
        PAGES_SCHEMA, [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    )
    extracted = extract_main_text(pages).select("url", "text", "n_shared")
    assert_rows(extracted, [(url, text, 2) for url, _, text in cases])


def test_diff_skips_neighbours_containing_the_whole_page(frame):
    bodies = ["<p>story", *(f"<p>story<p>reply {n}" for n in range(12)), "<p>other"]
    rows = [
        (n, f"http://a.test/{n:02}", f"<div>Home</div>{body}")
        for n, body in enumerate(bodies)
    ]
    extracted = extract_main_text(frame(PAGES_SCHEMA, rows))
    assert_rows(extracted.filter("page_id = 0").select("text"), [("story",)])


def test_empty_input_returns_no_rows(frame):
    assert extract_main_text(frame(PAGES_SCHEMA, [])).collect() == []
