"""Tests for main text extraction. The inline HTML pages are synthetic."""

import html
import itertools
import re

import numpy as np
import pytest

from tallyhouse.llm.crf import Chain, Crf, ChainLikelihood
from tallyhouse.llm.extraction import MainTextExtractor, build_weak_labels
from tallyhouse.llm.html_blocks import Page

TITLE = "Ferry line reopens after winter"
FIRST_PARAGRAPH = "The ferry to the northern islands sails again from Monday, the harbour office said, after repairs to the pier."
SECOND_PARAGRAPH = "Tickets cost the same as last year, and bicycles travel free on all but the first crossing of the day."
READER_COMMENT = "I took this ferry every summer as a child, and I am glad to hear that it will be running again this year."
LINKS = '<a href="/a">Home</a> | <a href="/b">World</a> | <a href="/c">Sport</a>'
LAYOUTS = {
    "semantic": f"""<header><p>The Daily Tide</p><nav>{LINKS}</nav></header><main><article><header><h1>{TITLE}</h1>
        </header><p>{FIRST_PARAGRAPH}</p><aside><p>{READER_COMMENT}</p></aside><p>Yes.</p><p>{SECOND_PARAGRAPH}</p><footer>Filed under travel.
        </footer></article><section id="comments"><h2>2 comments</h2><article><p>{READER_COMMENT * 9}</p></article><article>
        <p>{READER_COMMENT}</p></article></section></main><form><label>Your address</label></form><footer>{READER_COMMENT}</footer>""",
    "classes": f"""<body class="has-sidebar"><div id="cookieBanner">{READER_COMMENT}</div><div class="top-menu">{LINKS}</div>
        <div class="post"><h1>{TITLE}</h1><div class="entry-content"><p>{FIRST_PARAGRAPH}<div class="ad-slot">{READER_COMMENT}</div>
        <p>Yes.<p>{SECOND_PARAGRAPH}</div></div><div class="comment-list"><div><b>Sam</b><p>{READER_COMMENT * 3}</p></div></div>
        <div class="sidebar"><p>{READER_COMMENT}</p></div><div class="site-footer">Printed on the mainland.</div>""",
    "misleading": f"""<title>{TITLE} - The Daily Tide</title><div><h1>The Daily Tide</h1>{LINKS}</div><div><div>
        <p>{READER_COMMENT}<p>{READER_COMMENT * 2}<p>{READER_COMMENT}</div><div class="post has-comments"><h2>{TITLE}</h2><p>{FIRST_PARAGRAPH}<p>Yes.
        <p>{SECOND_PARAGRAPH}</div></div>""",
    "scattered": f"""<div>{LINKS}</div><div><h1>{TITLE}</h1><div class="a"><p>{FIRST_PARAGRAPH}</div><div><ul><li>{LINKS}</ul>
        </div><div class="b"><p>Yes.</div><div class="c"><p>{SECOND_PARAGRAPH}</div></div><div><p>{READER_COMMENT}</div>""",
    "table": f"""<table><tr><td colspan=2>{LINKS}<tr><td><a href="/x">Archive</a><br><a href="/y">Weather</a><td>
        <h1>{TITLE}</h1>{FIRST_PARAGRAPH}<br><br>Yes.<br><br>{SECOND_PARAGRAPH}<tr><td>© The Daily Tide. All rights reserved.</table>""",
    "unnamed": f"""<div class="x1"><div>{LINKS}</div></div><div class="x2"><div class="x3"><h1>{TITLE}</h1>
        <div>{FIRST_PARAGRAPH}</div><div>Yes.</div><div>{SECOND_PARAGRAPH}</div></div><div class="x4"><h3>Comments</h3><div class="x5">
        <div>Sam</div><p>{READER_COMMENT}</p></div><div class="x5"><div>Alex</div><p>{READER_COMMENT}</p></div></div></div>
        <div class="x6">© The Daily Tide</div>""",
}


@pytest.fixture(scope="module")
def pages(spark, sample):
    return spark.read.parquet(f"{sample}/pages.parquet")


@pytest.fixture(scope="module")
def extractor(pages):
    return MainTextExtractor.fit(build_weak_labels(pages.filter("page_id % 2 = 0")))


def score(crf, chain, labels):
    emission = sum(
        crf.weights[name]
        for features, label in zip(chain.features, labels)
        if label
        for name in features
    )
    return emission + sum(
        crf.transitions[step][a][b]
        for step, a, b in zip(chain.steps[1:], labels, labels[1:])
    )


@pytest.mark.parametrize(
    "markup, texts",
    [
        (
            "<p>a <b>b</b>c\n d&nbsp;&amp;&#x41;&lt;p&gt;<br>e</p>f",
            ["a bc d &A<p>", "e", "f"],
        ),
        (
            '<title>t</title><SCRIPT>x="</p>"</script ><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<p title="a>b">1 < 2</i></p><p hidden>x</p><i style="display: none">y</i><svg>z</svg>',
            ["1 < 2"],
        ),
        ("<ul><li hidden>a<li>b<ul><li>c</ul></ul><svg/>d<!-- open", ["b", "c", "d"]),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65;", ["\N{REPLACEMENT CHARACTER} A"]),
    ],
    ids=["text", "raw", "hidden", "implied", "numbers"],
)
def test_parses_html_into_text_blocks(markup, texts):
    assert [block.text for block in Page(markup).blocks] == texts


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_likelihood_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    chain = Chain(
        [["a", "b", "c"], *(rng.choice(["a", "b", "c"], 1).tolist() for _ in range(5))],
        [0, 1, 1, 0, 1, 0],
    )
    labels = (rng.random(6) < 0.5).tolist()
    parameters = rng.standard_normal(11)
    crf = Crf(
        dict(zip("abc", parameters[8:].tolist())),
        parameters[:8].reshape(2, 2, 2).tolist(),
    )
    scores = {
        labelling: score(crf, chain, labelling)
        for labelling in itertools.product([False, True], repeat=6)
    }
    assert score(crf, chain, crf.decode(chain)) == pytest.approx(max(scores.values()))

    likelihood = ChainLikelihood(
        [chain, Chain([], []), chain], [labels, [], labels], n_steps=2
    )
    loss, gradient = likelihood.loss(parameters)
    assert loss == pytest.approx(
        2 * (np.logaddexp.reduce(list(scores.values())) - scores[tuple(labels)])
    )
    finite_diffs = [
        (likelihood.loss(parameters + step)[0] - loss) / 1e-6
        for step in 1e-6 * np.eye(11)
    ]
    assert gradient == pytest.approx(finite_diffs, abs=1e-4)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalises_to_unseen_layouts(extractor, layout):
    assert extractor.main_text(LAYOUTS[layout]).split("\n") == [
        TITLE,
        FIRST_PARAGRAPH,
        "Yes.",
        SECOND_PARAGRAPH,
    ]


def test_extracts_exact_article_text_from_held_out_pages(extractor, pages):
    for page in extractor.extract(pages.filter("page_id % 2 = 1")).collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        assert page.text == "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )


def test_handles_edge_case_pages(spark, extractor):
    long_page = f"<article><h1>{TITLE}</h1>{f'<p>{FIRST_PARAGRAPH}' * 20_000}"
    html_pages = [
        None,
        "",
        f"<nav>{LINKS}</nav>",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        "<div>" * 20_000 + FIRST_PARAGRAPH,
        long_page,
    ]
    df = spark.createDataFrame(
        [(None, page, 1) for page in html_pages], "page_id long, html string, text int"
    )
    actual = [row.text for row in extractor.extract(df).collect()]
    assert actual[:-1] == [
        "",
        "",
        "",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
    ]
    assert actual[-1].count("\n") == 20_000


def test_handles_empty_input(pages):
    assert (
        MainTextExtractor.fit(build_weak_labels(pages.limit(0)))
        .extract(pages.limit(0))
        .collect()
        == []
    )
