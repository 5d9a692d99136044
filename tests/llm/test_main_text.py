"""Test main text extraction on synthetic pages built around a known article."""

import html
import math
import re

import pytest

from modelyard.llm import jobs
from modelyard.llm.html_tree import BLOCK_TAGS, parse
from modelyard.llm.main_text import article_of, composite_density, main_text
from modelyard.sources.small import create_local_dataframe
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import read_rows

TITLE, SHORT = "A title", "Yes."
ONE, TWO, THREE, FOUR = (prose(seed, 60) for seed in range(4))
NOISE_TEXT = prose("noise", 25)
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n + 10, 3)}</a>' for n in range(8))
    + "</ul>"
)
BODY_HTML = f"<p>{ONE}</p><p>{SHORT}</p><p>{TWO}</p><p>{THREE}</p>"
STORY = f"<h1>{TITLE}</h1>{BODY_HTML}"
ARTICLE = [TITLE, ONE, SHORT, TWO, THREE]
COMMENTS_HTML = "".join(
    f'<div><a href="/u">reader</a><p>{prose(n + 30, 20)}</p></div>' for n in range(6)
)
CASES = {
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{STORY}</article></main>"
        f"<aside><p>{NOISE_TEXT * 30}</aside><footer>{NOISE_TEXT}</footer>",
        ARTICLE,
    ),
    "no hints at all": (
        f"<div>{LINKS_HTML}</div><div>{NOISE_TEXT}</div><div><div>{STORY}</div><div><h3>More</h3>{LINKS_HTML}</div></div>"
        f"<div>{NOISE_TEXT}</div>",
        ARTICLE,
    ),
    "meaningless classes": (
        f'<div class="x1">{LINKS_HTML}</div><div class="x2"><p>{NOISE_TEXT}</p></div><div class="x3">{STORY}</div>'
        f'<div class="x4">{COMMENTS_HTML}</div><div class="x5"><p>{NOISE_TEXT}</p></div>',
        ARTICLE,
    ),
    "layout table": (
        f"<table><tr><td>{LINKS_HTML}<td>{STORY}<td>{NOISE_TEXT}<tr><td>{NOISE_TEXT}</table>",
        ARTICLE,
    ),
    "comments outweigh the article": (
        f'<div>{STORY}</div><div id="readerComments">{BODY_HTML * 5}</div>',
        ARTICLE,
    ),
    "unmarked comments outweigh a declared article": (
        f"<main><article>{STORY}</article><div>{f'<p>{NOISE_TEXT}' * 20}</div></main>",
        ARTICLE,
    ),
    "a long comment is an article too": (
        f"<article>{STORY}</article><article>{f'<p>{NOISE_TEXT}' * 20}</article>",
        ARTICLE,
    ),
    "small print outweighs the main part": (
        f"<main>{STORY}</main><div>{f'<p>{NOISE_TEXT}' * 20}</div>",
        ARTICLE,
    ),
    "only a teaser is declared": (
        f"<article><h1>Next</h1><p>Read on.</article>{LINKS_HTML}<div>{STORY}</div>",
        ARTICLE,
    ),
    "furniture inside the article": (
        f'<article><header><h1>{TITLE}</h1></header><p>{ONE}<div class="ad-slot">{NOISE_TEXT}</div><p>{SHORT}'
        f'<form><p>{NOISE_TEXT}<input></form><p hidden>{NOISE_TEXT}<p>{TWO}<div>{LINKS_HTML}</div><p style="display: none">{NOISE_TEXT}'
        f"<p>{THREE}<script>if (a<b) write('</p><p>')</script><!-- <p>{NOISE_TEXT} --></article>",
        ARTICLE,
    ),
    "title beside the body": (
        f"{LINKS_HTML}<div><h1>{TITLE}</h1><div>{BODY_HTML}</div></div><div>{NOISE_TEXT}</div>",
        ARTICLE,
    ),
    "the post's own header": (
        f'{LINKS_HTML}<div><div class="post-header"><h1>{TITLE}</h1></div>{BODY_HTML}</div>',
        ARTICLE,
    ),
    "sections": (
        f"{LINKS_HTML}<div><h1>{TITLE}</h1><section><p>{ONE}<p>{SHORT}<p>{TWO}</section><section><p>{THREE}</section></div>",
        ARTICLE,
    ),
    "wrappers with misleading names": (
        f'<form><div class="has-sidebar"><div class="sidebar-layout"><main>{STORY}</main></div></div></form>',
        ARTICLE,
    ),
    "a form around the whole page": (
        f'<form><div id="menu">{LINKS_HTML}</div><div>{STORY}</div><div id="footer"><p>{NOISE_TEXT}</div></form>',
        ARTICLE,
    ),
    "a layout named after its sidebar": (
        f'<div class="sidebar-right"><div>{STORY}</div><div class="sidebar"><p>{NOISE_TEXT}</div></div>',
        ARTICLE,
    ),
    "only a site title and its motto": (
        f'<div class="header"><h1>Site</h1><p>{NOISE_TEXT}</div>{LINKS_HTML}',
        [],
    ),
    "lists, quotes and inline markup": (
        f"{LINKS_HTML}<div><p>{ONE} <a href='a>b'>in</a><B>line</B><ul><li>{TWO}<li>b</ul>"
        f"<blockquote>{FOUR}</blockquote></div>",
        [f"{ONE} inline", TWO, "b", FOUR],
    ),
    "references and white space": (
        "<p> a &amp;amp; b&nbsp;&lt;p&gt;\n\t&#233;&#x1F642; 1 < 2 <br>c",
        ["a &amp; b <p> é🙂 1 < 2", "c"],
    ),
    "unclosed and stray tags": (
        f"</div><article><h1>{TITLE}</h1><p><b>{ONE}<br><p>{TWO}</i><p class='",
        [TITLE, ONE, TWO],
    ),
    "a remark on comments in the article's class": (
        f'{LINKS_HTML}<article class="post comments-open"><h2>{TITLE}</h2>{BODY_HTML}</article><div>{NOISE_TEXT}</div>',
        ARTICLE,
    ),
    "the article in a widget": (
        f'{LINKS_HTML}<div class="widget Blog"><h3>{TITLE}</h3>{BODY_HTML}</div>',
        ARTICLE,
    ),
    "the article in a block named like furniture": (
        f'{LINKS_HTML}<div class="sidebar"><div><h3>{TITLE}</h3>{BODY_HTML}</div><p>{FOUR}</div><div><h3>Me</h3>{NOISE_TEXT}</div>',
        [*ARTICLE, FOUR],
    ),
    "sections and headings with suspicious names": (
        f'{LINKS_HTML}<article>{STORY}<section id="related-work"><h2 class="section-header">More</h2><p>{FOUR}</section>',
        [*ARTICLE, "More", FOUR],
    ),
    "a dense block outweighs its name": (
        f'{LINKS_HTML}<div><h1>{TITLE}</h1><div id="cookies">{ONE} {FOUR}</div>{BODY_HTML}</div>',
        [TITLE, f"{ONE} {FOUR}", *ARTICLE[1:]],
    ),
    "names within a sentence": (
        f'<div>{STORY}<p>The <span class="search-term">firm</span> has <span class="share-price ad">shares</span>.',
        [*ARTICLE, "The firm has shares."],
    ),
    "a lead beside the body": (
        f'{LINKS_HTML}<div><div class="lead"><p>{NOISE_TEXT}<p>{FOUR}</div><div class="body">{BODY_HTML}</div></div>',
        [NOISE_TEXT, FOUR, *ARTICLE[1:]],
    ),
    "unmarked comments in the article": (
        f"<article>{STORY}<h3>6 replies</h3><div>{COMMENTS_HTML}</div></article>",
        ARTICLE,
    ),
    "many unmarked comments straight in the article": (
        f"{LINKS_HTML}<article>{STORY}{COMMENTS_HTML * 9}</article>",
        ARTICLE,
    ),
    "an unmarked thread outweighs the article": (
        f"{LINKS_HTML}<div>{STORY}</div><div>{COMMENTS_HTML * 9}</div>",
        ARTICLE,
    ),
    "unlinked comments": (
        f"{LINKS_HTML}<article>{STORY}{f'<div><b>reader</b><p>{NOISE_TEXT}</div>' * 3}</article>",
        ARTICLE,
    ),
    "short remarks after the end": (
        f"{LINKS_HTML}<article>{STORY}<div><p>Nice post!<p>Thanks.</div></article>",
        ARTICLE,
    ),
    "a list, a table and a short section at the end": (
        f"{LINKS_HTML}<article>{STORY}<ul><li>a<li>b</ul><div><table><tr><td>c<td>d</table></div><section><h2>e</h2><p>f",
        [*ARTICLE, *"abcdef"],
    ),
    "a title two levels above the heart": (
        f"<article><header><h1>{TITLE}</h1></header><div><section>{BODY_HTML}</section><section><p>{FOUR}</section></div>",
        [*ARTICLE, FOUR],
    ),
    "shorter than the advert": (
        f'<div class="ad">{NOISE_TEXT}</div><article><h1>a</h1><p>b</article>',
        ["a", "b"],
    ),
    "references of thousands of digits": (
        f"<p>a&#{'1' * 4_301};b&#{'0' * 5_000}65;c&#x{'f' * 5_000};",
        ["a�bAc�"],
    ),
    "plain text": (ONE, [ONE]),
    "only furniture": (
        f"<title>t</title><nav>{LINKS_HTML}</nav><footer>{NOISE_TEXT}</footer>",
        [],
    ),
    "only links": (LINKS_HTML, []),
    "deep nesting": ("<div><span>" * 20_000 + ONE + "</q>" * 20_000, [ONE]),
    "very long": ("<article>" + f"<p>{ONE}" * 5_000, [ONE] * 5_000),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, str]:
    pages_df = create_local_dataframe(
        spark,
        [(name, page) for name, (page, _) in CASES.items()] * 2,
        "name string, text string",
    )
    return dict(
        with_conflicting_columns(pages_df).select("name", main_text("text")).collect()
    )


@pytest.mark.parametrize("name", CASES)
def test_extracts_only_article_text(extracted, name):
    assert extracted[name] == "\n".join(CASES[name][1])


def test_composite_density_matches_manual_calculation():
    expected = (
        50 * math.log(10 * 2) / math.log(math.log(100 / 90 * 10 + 0.2 * 100 + math.e))
    )
    assert composite_density(100, 2, 10, 1, 0.2) == pytest.approx(expected)
    assert (
        composite_density(100, 2, 0, 0, 0.2)
        > expected
        > composite_density(100, 2, 100, 2, 0.2)
        == 0
    )


def test_page_articles_job_matches_article_tag_content(spark, medium_tables):
    def extract_article_tag_text(page: str) -> str:
        blocks = re.split(
            r"<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = [
        (row["page_id"], row["url"], extract_article_tag_text(row["html"]))
        for row in read_rows(medium_tables, "pages")
    ]
    actual = jobs.page_articles(spark, medium_tables).collect()
    assert sorted(map(tuple, actual)) == sorted((*row, len(row[2])) for row in expected)


def without_hints(page: str) -> str:
    return re.sub(r"<(/?)(?:article|footer|nav|div)\b[^>]*>", r"<\1div>", page)


def densest_subtree(page: str) -> str:
    """Return the text of the container with the highest sum of child densities (recursive reference implementation)."""

    def compute_counts(node) -> list[int]:
        if isinstance(node, str):
            return [len(node.strip()), 0, 0, 0]
        child_elements = [
            child for child in node.children if not isinstance(child, str)
        ]
        chars, tags, link_chars, links = map(
            sum, zip([0] * 4, *map(compute_counts, node.children))
        )
        links += sum(child.tag == "a" for child in child_elements)
        return [
            chars,
            tags + len(child_elements),
            chars if node.tag == "a" else link_chars,
            links,
        ]

    def extract_text(node) -> str:
        if isinstance(node, str):
            return node.replace("\n", " ")
        return ("\n{}\n" if node.tag in BLOCK_TAGS else "{}").format(
            "".join(map(extract_text, node.children))
        )

    def sum_child_densities(node) -> float:
        return sum(
            composite_density(*compute_counts(child), link_chars / chars)
            for child in node.children
        )

    nodes = parse(page)
    chars, _, link_chars, _ = compute_counts(nodes[0])
    densest_node = max(
        (node for node in reversed(nodes) if node.tag in ("article", "body", "div")),
        key=sum_child_densities,
    )
    return "\n".join(
        " ".join(line.split())
        for line in extract_text(densest_node).split("\n")
        if line.strip()
    )


def test_density_alone_identifies_articles_with_and_without_markup_hints(
    medium_tables, monkeypatch
):
    # Skip short articles: they score almost the same as the ad block, so markup hints affect the result.
    pages = [
        row["html"]
        for row in read_rows(medium_tables, "pages")
        if len(article_of(row["html"])) > 600
    ]
    articles = list(map(densest_subtree, pages))
    assert (
        len(pages) > 200
        and list(map(densest_subtree, map(without_hints, pages))) == articles
    )
    for variant in (pages, list(map(without_hints, pages))):
        assert list(map(article_of, variant)) == articles
        with monkeypatch.context() as patched:
            patched.setattr(
                "modelyard.llm.main_text.composite_density", lambda *counts: 1.0
            )
            assert list(map(article_of, variant)) != articles


def test_stored_pages_do_not_require_semantic_tags_or_classes(medium_tables):
    pages = [row["html"] for row in read_rows(medium_tables, "pages")]
    assert [article_of(without_hints(page)) for page in pages] == list(
        map(article_of, pages)
    )
