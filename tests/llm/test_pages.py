"""Tests for main-text extraction. The pages are synthetic and written independently of the training layouts."""

from __future__ import annotations

from time import process_time

import numpy as np
import pytest

from duebook.llm.pages import (
    BlockLabeller,
    extract_main_text,
    features,
    lstm,
    train_block_labeller,
)
from duebook.llm.pages.blocks import split_blocks
from tests.comparison import assert_same_rows
from tests.llm.corpora import table, with_placeholder_columns
from tests.llm.memory import measure_peak_bytes

PAGE_SCHEMA = "page_id long, html string"

ARTICLE = [
    "The harbour reopens after the storm",
    "Boats returned on Tuesday, three weeks after the breakwater gave way & flooded the lower town. Engineers had "
    "worked through the nights to clear the channel, and the first ferry left on time.",
    "It was quiet.",
    "Traders say that the summer is lost, but the council expects visitors to come back once the coast road has been "
    "mended. A report on the causes is due in the autumn and will be discussed in public.",
]
BODY = "<h1>{}</h1>\n<p>{}</p>\n<p>{}</p>\n<p>{}</p>".format(*ARTICLE).replace(
    "&", "&amp;"
)
BODY = BODY.replace("the council", '<a href="/c">the\n  council</a>').replace(
    "ferry", "<em>fer</em>ry"
)
NAV_LINKS = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
)
READER_COMMENT = "<p>I have lived here for forty years and never saw the water that high. Somebody should have known.</p>"
COOKIE_NOTICE = (
    "This site stores small files on your device, and by reading on you agree to that."
)

LAYOUTS = [
    f"""<header><h1>Coast Courier</h1><nav>{NAV_LINKS}</nav></header><main><article>{BODY}</article>
    <section id="comments"><h2>Readers</h2><article>{READER_COMMENT}</article><article>{READER_COMMENT}</article></section></main>
    <aside><p>{COOKIE_NOTICE}</p></aside><footer><p>Printed by the sea.</p></footer>""",
    f"""<body class="has-sidebar"><div id="cookieBar">{COOKIE_NOTICE}</div><div class="site-nav">{NAV_LINKS}</div>
    <div class="post-content">{BODY.replace("<p>It", '<div class="ad-slot">Boats for sale, cheap.</div><p>It')}</div>
    <div class="comment-list">{READER_COMMENT * 6}</div><div class="page_footer">Printed by the sea.</div>""",
    f"""<div class="x1">{NAV_LINKS}</div><div class="x2">{COOKIE_NOTICE}</div><div class="x3"><div class="x4">{BODY}</div>
    <div class="x5"><h3>Readers</h3><div><b>kim</b>{READER_COMMENT}</div><div><b>lee</b>{READER_COMMENT}</div></div></div>
    <form><p>Get the news by mail, every morning.</p><input></form><div class="x6">Printed by the sea.</div>""",
    f"<table><tr><td colspan=2>Coast Courier<tr><td>{NAV_LINKS}<td>{BODY}<tr><td colspan=2>Printed by the sea.</table>",
    BODY,
]


@pytest.fixture(scope="module")
def labeller(spark) -> BlockLabeller:
    return train_block_labeller(table(spark, [], PAGE_SCHEMA))


def test_extracts_article_from_unseen_layouts(spark, labeller):
    extracted = extract_main_text(
        table(spark, enumerate(LAYOUTS), PAGE_SCHEMA), labeller
    ).collect()
    assert [row.text.split("\n") for row in extracted] == [ARTICLE] * len(LAYOUTS)


def test_handles_edge_case_pages(spark, labeller):
    long_page = f"<nav>{NAV_LINKS}</nav><article>{BODY}{f'<p>{ARTICLE[3]}' * 8000}</article><footer>Printed by the sea."
    blank_pages = [None, "", "<p> </p><script>alert(1)", "<![bogus", "<div>" * 20_000]
    rows = [
        *((None, html) for html in blank_pages),
        (1, long_page),
        (2, LAYOUTS[0]),
        (2, LAYOUTS[0]),
    ]
    extracted = extract_main_text(
        with_placeholder_columns(table(spark, rows, PAGE_SCHEMA), "text n_blocks url"),
        labeller,
    )
    expected = [
        *[(None, "")] * 5,
        (1, "\n".join(ARTICLE + ARTICLE[3:] * 8000)),
        *[(2, "\n".join(ARTICLE))] * 2,
    ]
    assert_same_rows(extracted.select("page_id", "text").collect(), expected)
    assert extract_main_text(table(spark, [], PAGE_SCHEMA), labeller).collect() == []


def test_learns_from_ground_truth_column(spark):
    rows = [
        (f"<article><p>story {n}</p></article><aside>gloss {n}</aside>", f"gloss {n}")
        for n in range(30)
    ]
    pages = table(spark, rows, "html string, wanted string")
    labeller = train_block_labeller(
        pages, truth="wanted", sample_pages=10, composed_pages=0, steps=30
    )
    assert all(
        row.text == row.wanted for row in extract_main_text(pages, labeller).collect()
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- c -->x",
            ["x"],
        ),
        ("<p><b>one<br><p>t<i>w</i>o</p>three", ["one", "two", "three"]),
        ("<p>\ta &lt;b&gt;&nbsp;&#x1F600;\r\n &amp;amp; </p>", ["a <b> 😀 &amp;"]),
        (
            '<p title="a>b">x<span hidden>y</span><span style="display: none">z</span>',
            ["x"],
        ),
        ("</div></span>a < b<li>c<li>d", ["a < b", "c", "d"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(6),
)
def test_splits_html_into_text_blocks(html, texts):
    assert [block.text for block in split_blocks(html)] == texts


@pytest.mark.parametrize(
    "unfinished",
    ["<a ", "<a b='", "<a b=c ", "<a b='>' ", "<!--", "</", "<?", "<script>"],
)
def test_drops_unterminated_markup_in_linear_time(unfinished):
    start_time = process_time()
    assert [block.text for block in split_blocks("<p>cut " + unfinished * 100_000)] == [
        "cut"
    ]
    assert process_time() - start_time < 5


@pytest.mark.parametrize(
    "unread",
    ["noscript", "template", "object", "video", "select", "textarea", "NOFRAMES"],
)
@pytest.mark.parametrize("tag", ["p", "li", "div"])
def test_skips_ignored_elements_without_splitting_block(unread, tag):
    html = f"<{tag}>one <{unread}><{tag}>fallback</{tag}><hr>more</{unread}>two</{tag}>three"
    assert [block.text for block in split_blocks(html)] == ["one two", "three"]


def test_trailing_slash_self_closes_tag_unless_part_of_attribute_value():
    blocks = split_blocks(
        "<p><a href=/>Home</a><p><a name='top'/>Title<svg/><script src='s' /> and<!--> more"
    )
    assert [(block.text, block.linked) for block in blocks] == [
        ("Home", 1),
        ("Title and more", 0),
    ]


def test_gradients_match_finite_differences():
    random = np.random.default_rng(0)
    model = BlockLabeller(5)
    model.weights = {
        name: weight.astype(float) for name, weight in model.weights.items()
    }
    pages = [random.normal(size=(length, 5)) for length in (3, 6, 1, 6)]
    labels = [random.random(len(page)) < 0.5 for page in pages]

    def compute_loss(name: str, weight: np.ndarray) -> float:
        model.weights[name] = weight
        scores = np.concatenate(model.probabilities(pages))
        return -np.log(np.where(np.concatenate(labels), scores, 1 - scores)).mean()

    for name, gradient in model.gradients(pages, labels).items():
        weight, perturbation = model.weights[name], 1e-7 * random.normal(
            size=gradient.shape
        )
        loss_delta = compute_loss(name, weight + perturbation) - compute_loss(
            name, weight
        )
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_batching_does_not_change_probabilities(monkeypatch):
    pages = [split_blocks(html) for html in ["", *LAYOUTS]]
    vectors = features.build_block_features(pages)
    model = BlockLabeller(vectors[0].shape[1])
    unbatched = np.concatenate(model.probabilities(vectors))
    monkeypatch.setattr(features, "_BLOCKS_PER_SLICE", 5)
    monkeypatch.setattr(lstm, "_BLOCKS_AT_ONCE", 4)
    batched = model.read_slices(
        features.iter_feature_batches(pages), np.array([len(page) for page in pages])
    )
    assert np.concatenate(batched) == pytest.approx(unbatched, abs=1e-6)


def test_peak_memory_for_large_page_is_below_feature_matrix_size(monkeypatch):
    monkeypatch.setattr(features, "_BLOCKS_PER_SLICE", 100)
    monkeypatch.setattr(lstm, "_BLOCKS_AT_ONCE", 100)
    page = split_blocks("<table>" + "<tr><td>a<td>b c" * 2500)
    (vectors,) = features.build_block_features([page])
    model = BlockLabeller(vectors.shape[1])
    assert (
        measure_peak_bytes(
            lambda: model.read_slices(
                features.iter_feature_batches([page]), np.array([len(page)])
            )
        )
        < vectors.nbytes
    )


def test_context_is_bidirectional_and_does_not_leak_across_pages():
    random = np.random.default_rng(1)
    model = BlockLabeller(5)
    page, other_page = random.normal(size=(2, 5, 5)).astype("f")
    (baseline,) = model.probabilities([page])
    assert model.probabilities([other_page[:2], page, other_page[:0], other_page])[
        1
    ] == pytest.approx(baseline, abs=1e-6)
    for modified_page in (
        np.vstack([other_page[:1], page[1:]]),
        np.vstack([page[:-1], other_page[:1]]),
    ):
        assert abs(model.probabilities([modified_page])[0][2] - baseline[2]) > 1e-5
