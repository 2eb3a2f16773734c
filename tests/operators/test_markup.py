import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablemill.operators.markup import (
    ElementSelector,
    ExtractionRule,
    _ElementExtractor,
    extract_elements,
    resolve_url,
)

BASE_URL = "http://a/b/c/d;p?q"
LINKS = {
    "links": ExtractionRule(ElementSelector(having="href"), text=True, link="href")
}


@pytest.mark.parametrize(
    ("link", "target"),
    [
        # Examples from RFC 3986, section 5.4.
        ("g:h", "g:h"),
        ("./g", "http://a/b/c/g"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q#s"),
        ("", "http://a/b/c/d;p?q"),
        (".", "http://a/b/c/"),
        ("../..", "http://a/"),
        ("../../../../g", "http://a/g"),
        ("/./g", "http://a/g"),
        ("..g", "http://a/b/c/..g"),
        ("g;x=1/../y", "http://a/b/c/y"),
        ("g?y/../x", "http://a/b/c/g?y/../x"),
        # No other URL normalization is applied.
        ("g//h?#", "http://a/b/c/g//h?#"),
        ("HTTP://X/a/../é f", "HTTP://X/é f"),
        ("//[odd", "http://[odd"),
    ],
)
def test_resolve_url_follows_rfc_3986(link, target):
    assert resolve_url(BASE_URL, link) == target


@pytest.mark.parametrize("base", [None, "", "page.html", "//host/page", "file:///page"])
def test_base_url_requires_scheme_and_host(base):
    assert resolve_url(base, "http://a/") is None


def texts(spark, html, selector):
    page_df = spark.createDataFrame([(BASE_URL, html)], "url string, html string")
    extracted_df = extract_elements(
        page_df, {"found": ExtractionRule(selector, text=True)}
    )
    return extracted_df.select("found.text").first()[0]


def test_omitted_end_tags_are_implied(spark):
    html = (
        "<table><tr><th>a<td>b<tr><td>c</table><ul><li>d<li>e</ul><p>f<p>g<div>h</div>"
    )
    assert texts(spark, html, ElementSelector(("th", "td", "li", "p"))) == list(
        "abcdefg"
    )


def test_right_after_matches_only_adjacent_sibling(spark):
    html = "<i id=x></i><br><p>no</p><i id=x><p>inner</p></i> text <!-- c --><p>yes</p><p>no</p>"
    assert texts(
        spark, html, ElementSelector(("p",), right_after=ElementSelector(id="x"))
    ) == ["yes"]


def test_extracts_links_from_malformed_html(spark):
    # Synthetic, deliberately malformed HTML.
    html = f"</b><![odd[x]]><a href=1>one</a>{'<b>' * 5000}&#{'9' * 5000};<a href=2>two</a>"
    assert texts(spark, html, ElementSelector(having="href")) == ["one", "two"]


@given(
    st.lists(
        st.sampled_from([*"<>/!-[]&#;='\" ax", "<a href=", "<script>", "<![", "</a>"])
    )
)
def test_extractor_does_not_raise_on_arbitrary_markup(fragments):
    _ElementExtractor(LINKS).pick(BASE_URL, "".join(fragments))
