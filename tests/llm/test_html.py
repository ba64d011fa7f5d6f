"""Tests for leaf block parsing, the CRF and main text extraction on unseen pages. All pages are synthetic."""

from __future__ import annotations

import re
from html import unescape
from itertools import product
from random import Random

import numpy as np
import pytest

from clicksieve.llm import html_extraction, queries
from clicksieve.llm.crf import Chains, Crf
from clicksieve.llm.html_blocks import BOILERPLATE_MASK, leaf_blocks
from clicksieve.llm.page_layouts import generate_synthetic_page
from tests.llm.corpus import evaluate_column

TITLE = "The ferry returns"
FIRST_PARAGRAPH = "After two winters in the yard, the old ferry crossed the sound again on Monday, with forty people on board."
SECOND_PARAGRAPH = "The council paid for a new engine and says that the timetable will stay as it is until the end of the summer."
PARAGRAPHS = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
BODY = f"<h1>{TITLE}</h1>{PARAGRAPHS}"
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/n'>Local news</a><li><a href='/s'>Sport</a></ul>"
USER_COMMENT = f"<p>{'I took this ferry as a child and I am glad to see it back, though the fare seems high. ' * 3}</p>"
ADVERT = "Try our new garden chairs, now at half the price."
MENU = f"<nav>{LINKS}</nav>"
FOOTER = "<footer>Printed by the Gazette.</footer>"
TEASER = f"<article><h3><a>Another story</a></h3><p>{ADVERT}</p></article>"
USER_COMMENT_WITH_AUTHOR = f"<div><b>ann</b> wrote:{USER_COMMENT}</div>"


def make_page_with_inserts(before: str, after: str) -> str:
    """Build a page with markup inserted before and after the article's shortest paragraph."""
    return f"{MENU}<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p>{before}<p>Yes.</p>{after}<p>{SECOND_PARAGRAPH}</p></article>{FOOTER}"


LAYOUTS = {
    "semantic": f"<header><h1>Gazette</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>"
    f"<section id='comments'><article>{USER_COMMENT}</article><article>{USER_COMMENT}</article></section></main>"
    f"<aside>{USER_COMMENT}</aside><footer>Printed by the Gazette.</footer>",
    "named": f"<div class='cookieBar'>We use cookies.</div><div id=menu>{LINKS}</div><div class=post-body>{BODY}</div>"
    f"<div class='comment-list'>{USER_COMMENT * 4}</div><div class=site_footer>Contact us</div>",
    "unnamed": f"<div>{LINKS}</div><div><div>{BODY}</div><div>{LINKS}</div></div><div>© Gazette</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Copyright Gazette. All rights reserved.</table>",
    "inserts": f"<article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}<div class='ad'>{USER_COMMENT}</div><p>Yes."
    f"<aside>{USER_COMMENT}</aside><p>{SECOND_PARAGRAPH}<form><p>Get our letter every week.</p></form></article>",
    "wrapped": f"<body class='has-sidebar'><form><nav>{LINKS}</nav><div id=content>{BODY}</div><footer>Us</footer>",
    "plain": BODY,
    "topics as classes": f"{MENU}<article class='post tag-social category-legal has-comments'>{BODY}</article>{FOOTER}",
    "state as a class": f"<div id=menu>{LINKS}</div><div class='entry no-sidebar'>{BODY}</div>",
    "glued names": f"<div id=topnav>Home News</div><div id=maincontent>{BODY}<div class=adbox>{ADVERT}</div></div>"
    f"<div id=rightsidebar>{USER_COMMENT * 2}</div><div id=usercomments>{USER_COMMENT * 4}</div><div id=pagefooter>Us</div>",
    "microdata": f"<div>{LINKS}</div><div itemprop=articleBody>{BODY}</div><div itemprop=comment>{USER_COMMENT * 3}</div>",
    "inline adverts": make_page_with_inserts(
        f"<span class='ad'>{ADVERT}</span>", f"<ins class='adsbygoogle'>{ADVERT}</ins>"
    ),
    "labelled adverts": make_page_with_inserts(
        f"<div aria-label=Advertisement>{ADVERT}</div>", f"<p data-ad-slot=3>{ADVERT}"
    ),
    "loose adverts": make_page_with_inserts(
        f"<p class=sponsored>{ADVERT}</p>", "<p>Advertisement</p>"
    ),
    "custom elements": make_page_with_inserts(
        f"<amp-ad><p>{ADVERT}</p></amp-ad>",
        f"<comment-list>{USER_COMMENT}</comment-list>",
    ),
    "signed comments": f"<div>{LINKS}</div><div>{BODY}</div><div><h3>3 comments</h3>{USER_COMMENT_WITH_AUTHOR * 3}</div>",
    "long comments": f"<div>{LINKS}</div><div>{BODY}</div><div><h2>Comments</h2>{USER_COMMENT * 5}</div><div>© Gazette</div>",
    "unannounced comments": f"<div>{LINKS}</div><div><div>{BODY}</div><div><h3>About us</h3>{USER_COMMENT}</div></div>"
    f"<div>{USER_COMMENT_WITH_AUTHOR * 5}</div>",
    "comments in the article": f"<div>{LINKS}</div><div>{BODY}<h3>Reader comments</h3>{USER_COMMENT * 2}</div>",
    "related links": f"{MENU}<article>{BODY}<h3>Related articles</h3>{LINKS}</article>{FOOTER}",
    "teasers": f"{MENU}<main><article>{BODY}</article><section>{TEASER * 4}</section></main>{FOOTER}",
    "boxed paragraphs": f"{MENU}<div><div><h1>{TITLE}</h1></div>"
    f"{PARAGRAPHS.replace('<p>', '<div><div><p>').replace('</p>', '</div></div>')}</div>{FOOTER}",
    "lesser title": f"{MENU}<article><header><h2>{TITLE}</h2></header>{PARAGRAPHS}</article>{FOOTER}",
    "no wrapper": f"{MENU}<div class=cookie>{ADVERT}</div>{BODY}<div class=comments>{USER_COMMENT * 3}</div>{FOOTER}",
}


@pytest.fixture(scope="module")
def model() -> Crf:
    return html_extraction.train_extractor([])


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a <b>b</b>c<p>d<br>e\n\t f&nbsp;g", ["a bc", "d e f g"]),
        (
            "<P title='>'>&lt;p&gt; &amp;amp; &#233;&#x41; &copy 1 < 2</P>",
            ["<p> &amp; éA © 1 < 2"],
        ),
        (
            "<title>t</title><script>'</p>x'</script><style>p{}</style>a<!-- <p>b -->c<?x?>",
            ["ac"],
        ),
        ("<div>a<div>b</div>c</div></div>d<hr>e", ["a", "b", "c", "d", "e"]),
        ("<p>a <svg><text>x</text></svg>b<svg/> c<button>x</button>", ["a b c"]),
        ("<div hidden>x</div>a<p style='display: none'>x", ["a"]),
        (
            "<p>a<span hidden>x<span>y</span>z</span>b<b style='display:none'>open</p>c",
            ["ab", "c"],
        ),
        ("<p>a <time-ago>b</time-ago> c<ad-slot/>d", ["a b c", "d"]),
        ("<p>a<button>never closed", ["a"]),
        ("<h2>a</h3>b<script src=x />c<script>never closed", ["a", "bc"]),
        ("a&#" + "9" * 5000 + ";<p class='cut off", ["a\ufffd"]),
    ],
)
def test_leaf_blocks(html, texts):
    assert [block.text for block in leaf_blocks(html)] == texts


@pytest.mark.parametrize(
    "html, marked",
    [
        (
            "<p>a<h3>2 Comments</h3><p>b<h4>c</h4><p>d<h3>e</h3><p>f",
            ["2 Comments", "b", "c", "d"],
        ),
        ("<div><h3>Kommentare</h3><p>a</div><p>b", ["Kommentare", "a"]),
        ("<h4><a>3 comments</a></h4><p>a<p>Comments are welcome.", ["3 comments"]),
        ("<p>a<h3>Read more:</h3><p><a>b</a><p>c", ["Read more:", "b"]),
        (
            "<p><span class=ad>a</span> <p>b <a class=comment>c</a><h2 id=legal-notice>d</h2>",
            ["a"],
        ),
    ],
)
def test_boilerplate_cue_scope_for_headings_and_inline_attributes(html, marked):
    assert [
        block.text for block in leaf_blocks(html) if block.cues & BOILERPLATE_MASK
    ] == marked


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "</div>",
        "<a b='",
        "<!--",
        "<script ",
        "<",
        "<p a=",
        "&#",
        "<script>x</script ",
        "<div><h3>Comments",
    ],
)
def test_pathological_markup_takes_linear_time(model, piece):
    assert len(html_extraction.extract([piece * 50_000], model)) == 1


def test_malformed_html_yields_ordered_subset_of_blocks(model):
    tags = "div article p h1 h3 td li span a button svg amp-ad nav".split()
    fragments = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", "<{} hidden>", "<{} class=ad>", "<{}/>")
    ]
    fragments += ["Comments", FIRST_PARAGRAPH, " ", "&nbsp;"] * 8
    pages = [
        "".join(Random(seed).choices(fragments, k=seed % 40)) for seed in range(5000)
    ]
    for page, text in zip(pages, html_extraction.extract(pages, model)):
        remaining = iter(block.text for block in leaf_blocks(page))
        assert all(block in remaining for block in filter(None, text.split("\n\n")))


def test_viterbi_and_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    lengths = [4, 0, 1, 5]
    crf = Crf(rng.normal(size=(3, 2)), rng.normal(size=(2, 2, 2)))
    chains = Chains(rng.normal(size=(10, 3)), rng.integers(2, size=10), lengths)
    labellings = np.array(list(product((0, 1), repeat=10)))
    successors = chains.followers
    scores = (chains.features @ crf.emission)[np.arange(10), labellings].sum(axis=1)
    scores += crf.transition[
        chains.links[successors],
        labellings[:, successors - 1],
        labellings[:, successors],
    ].sum(axis=1)
    assert crf.viterbi(chains).tolist() == labellings[scores.argmax()].tolist()
    assert crf.marginals(chains)[0][:, 1] == pytest.approx(
        np.exp(scores) @ labellings / np.exp(scores).sum()
    )


def test_accuracy_on_unseen_layouts(model):
    pages, labels = zip(
        *(
            html_extraction.label_by_text(*generate_synthetic_page(seed))
            for seed in range(9000, 9300)
        )
    )
    assert (
        model.viterbi(html_extraction.build_feature_chains(pages))
        == np.concatenate(labels)
    ).mean() > 0.97


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(model, layout):
    assert html_extraction.extract([LAYOUTS[layout]], model) == [
        f"{TITLE}\n\n{FIRST_PARAGRAPH}\n\nYes.\n\n{SECOND_PARAGRAPH}"
    ]


def test_fit_extractor_learns_from_custom_labels(spark):
    rows = [
        (
            f"<article><h1>{n}</h1><p>{FIRST_PARAGRAPH}<pre>{SECOND_PARAGRAPH}</pre></article>",
            f"{n}\n\n{FIRST_PARAGRAPH}",
        )
        for n in range(300)
    ]
    pages = spark.createDataFrame(
        [*rows, (None, "x"), ("x", None)], "html string, gold string"
    )
    crf = html_extraction.fit_extractor(pages, label_column="gold")
    assert html_extraction.extract([rows[0][0]], crf) == [rows[0][1]]


def test_main_text_handles_edge_case_pages(spark, model):
    pages = [
        None,
        "",
        "<html>",
        f"<nav>{LINKS}</nav><footer>{USER_COMMENT}</footer>",
        "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000,
    ]
    texts = evaluate_column(spark, pages, html_extraction.main_text("text", model))
    assert texts == ["", "", "", "", "\n\n".join([FIRST_PARAGRAPH] * 20_000)]


def test_extracts_articles_from_sample_pages(spark, sample_dir, model):
    pages = sorted(spark.read.parquet(f"{sample_dir}/pages.parquet").collect())
    expected = []
    for page_id, url, html in pages:
        blocks = re.split("<p>", re.search("(?s)<article>(.*)</article>", html)[1])
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(queries.page_texts(spark, sample_dir).collect()) == expected
    assert html_extraction.extract([page.html for page in pages], model) == [
        row[2] for row in expected
    ]
