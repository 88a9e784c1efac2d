"""HTML extraction tests. All pages are synthetic, and some are deliberately malformed."""

import html
import re

import numpy as np
import pytest

from tallyhouse.llm.html_blocks import parse_blocks
from tallyhouse.llm.html_extraction import extract_main_text, train_block_labeller
from tallyhouse.llm.lstm import BiLstm
from tallyhouse.llm.page_layouts import generate_synthetic_page
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.sources.literals import from_rows
from tests.comparing import read_records
from tests.llm.corpus import with_conflicting_columns

ARTICLE_BLOCKS = [
    "Ferry returns to the lake",
    "After two winters in the yard, the old ferry crossed the lake again on Monday, with forty people on board.",
    "Tickets cost what they did before & are sold on deck.",
    "The council expects the line to pay for itself within five years, as long as the summers stay dry.",
]
TITLE, FIRST, SECOND, THIRD = map(html.escape, ARTICLE_BLOCKS)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">Sport</a><li><a href="/b">Culture</a></ul>'
READER_COMMENT = "I rode it as a child and cannot wait to take my own children across, well done to everybody involved."

LAYOUTS = {
    "semantic": f"""<header><h1>Lake Herald</h1><nav>{MENU_HTML}</nav></header><main><article><h1>{TITLE}</h1><p>{FIRST}
        <aside class="promo">Half price on all boots this week only.</aside><p>{SECOND}<p>{THIRD}</article>
        <section id="comments"><h2>2 comments</h2><article class="comment"><p>{READER_COMMENT}</p></article></section>
        <form><label>Your name</label><input><button>Send</button></form></main>
        <aside><h3>About us</h3><p>We have reported on the valley for ninety years.</p></aside>
        <footer>© Herald</footer>""",
    "named": f"""<div class="cookieNotice">This site stores cookies on your device to count visits.</div>
        <div id="menu">{MENU_HTML}</div><div class="wrapper"><div class="post"><h2>{TITLE}</h2><div class="entry-content">
        <p>{FIRST}</p><p>{SECOND}</p><div class="ad">Cheap flights to the sun, book today.</div><p>{THIRD}</p>
        </div></div><div class="comments"><div class="comment"><p>{READER_COMMENT}</p></div></div>
        <div class="sidebar"><p>Sign up for our weekly letter.</p></div></div><div class="footer">© Herald</div>""",
    "nameless": f"<div>{MENU_HTML}</div><div class='k2'>{ARTICLE_HTML}</div><div>{MENU_HTML}Copyright. All rights reserved.</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td class='sidebar'>{READER_COMMENT}</table>",
    "one form": f"<form id='form1'><div class='menu'>{MENU_HTML}</div><div class='article'>{ARTICLE_HTML}</div></form>",
    "stray text": f"<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><div><p>{READER_COMMENT}</p></div>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def labeller(spark, tiny_dir):
    return train_block_labeller(read_corpus_table(spark, tiny_dir, "pages"))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <b>b</b>c&nbsp;\n d<br>e<p>&lt;f&gt; &#233;&amp",
            ["a bc d e", "<f> é&"],
        ),
        (
            '<title>t</title><style>p{}</style><script>var t="</p>";</script><!-- <p>c -->a',
            ["a"],
        ),
        (
            "<div>a<div hidden><p>b</div>c<span style='display: none'>d</span><hr>e</div>",
            ["ac", "e"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        ("</div><b><p>a</b>b</p></i>c < d<![what]>e", ["ab", "c < de"]),
        ("<div>" * 20_000 + "a", ["a"]),
        (f'<p>a&#{"9" * 5000};b<div class="cut', ["a\ufffdb"]),
    ],
    ids=["inline", "unseen", "hidden", "implied ends", "broken", "deep", "cut off"],
)
def test_parses_page_into_visible_blocks(page, blocks):
    assert [block.text for block in parse_blocks(page, {})] == blocks


class TestNetwork:
    @pytest.fixture
    def case(self):
        rng = np.random.default_rng(0)
        weights = BiLstm.untrained(5, 3, rng).weights
        network = BiLstm(
            {name: 5 * value.astype(float) for name, value in weights.items()}
        )
        return (
            network,
            rng.normal(size=(9, 5)),
            np.array([0, 2, 2, 8, 9]),
            rng.integers(2, size=9),
        )

    def test_gradients_match_finite_differences(self, case):
        network, inputs, bounds, labels = case

        def compute_loss():
            logits = network.logits(network.embed(inputs), bounds)
            return np.mean(np.logaddexp(0, logits) - labels * logits)

        baseline_loss = compute_loss()
        for name, gradients in network.gradients(inputs, bounds, labels).items():
            for index, gradient in np.ndenumerate(gradients):
                network.weights[name][index] += 1e-7
                assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                    gradient, abs=1e-5
                )
                network.weights[name][index] -= 1e-7

    def test_block_affects_all_logits_of_its_own_page_only(self, case):
        network, inputs, bounds, _ = case
        baseline_logits = network.logits(network.embed(inputs), bounds)
        inputs[4] += 1
        assert np.flatnonzero(
            network.logits(network.embed(inputs), bounds) != baseline_logits
        ).tolist() == list(range(2, 8))


def test_extracts_exact_article_text_from_unseen_crawl_pages(spark, data_dir, labeller):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    extracted_df = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), labeller
    ).select("page_id", "text")
    assert dict(extracted_df.collect()) == {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_records(data_dir, "pages")
    }


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(labeller, layout):
    assert labeller.main_texts([LAYOUTS[layout]])[0].split("\n") == ARTICLE_BLOCKS


def test_generalizes_to_held_out_layouts_and_vocabulary(labeller):
    words = [f"w{i}{'.' * (i % 9 == 0)}" for i in range(5000)]
    pages, expected_texts = zip(
        *(generate_synthetic_page(words, seed) for seed in range(10_000, 10_300)),
        strict=True,
    )
    actual_lines, expected_lines = (
        {
            (page_index, line)
            for page_index, text in enumerate(texts)
            for line in text.splitlines()
        }
        for texts in (labeller.main_texts(pages), expected_texts)
    )
    assert len(actual_lines & expected_lines) > 0.97 * max(
        len(actual_lines), len(expected_lines)
    )


def test_handles_edge_case_pages_duplicates_and_conflicting_columns(spark, labeller):
    long_page = f"<nav>{MENU_HTML}</nav><article>{f'<p>{FIRST}</p>' * 10_000}</article><footer>© Herald</footer>"
    pages_df = from_rows(
        spark,
        zip([None, "", "<", "<script>a", long_page, LAYOUTS["bare"], LAYOUTS["bare"]]),
        "html string",
    )
    texts = [
        row.text
        for row in extract_main_text(
            with_conflicting_columns(pages_df, "text"), labeller
        ).collect()
    ]
    assert texts[:2] + texts[3:] == [
        "",
        "",
        "",
        "\n".join([ARTICLE_BLOCKS[1]] * 10_000),
        *["\n".join(ARTICLE_BLOCKS)] * 2,
    ]
    assert extract_main_text(pages_df.limit(0), labeller).collect() == []


def test_trains_on_gold_labels_or_synthetic_pages_alone(spark):
    rows = [
        (
            f"<article><p>Left out {n}</p></article><aside>Wanted {n}</aside>",
            f"Wanted {n}",
        )
        for n in range(9)
    ]
    pages_df = from_rows(spark, [*rows, (None, None)], "html string, gold string")
    supervised_labeller = train_block_labeller(
        pages_df, main_text="gold", practice_pages=0
    )
    assert supervised_labeller.main_texts(
        ["<article><p>One</p></article><aside>Other</aside>"]
    ) == ["Other"]
    assert train_block_labeller(pages_df.limit(0), practice_pages=200).main_texts(
        [LAYOUTS["bare"]]
    ) == ["\n".join(ARTICLE_BLOCKS)]
