"""Test wrapper inference and main-text extraction on synthetic sites."""

from functools import reduce
from itertools import product

import pytest

from marketframe.llm.pages import extract_main_text, infer_wrappers
from marketframe.llm.pages.article import find_article_slots
from marketframe.llm.pages.markup import parse_page
from marketframe.llm.pages.wrapper import generalize
from marketframe.sources.frames import create_local_df
from tests.llm.support import collect_by_id, random_text, with_clashing_columns

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"

SEMANTIC_TEMPLATE = """<html><head><title>{title}</title><style>p {{}}</style></head><body>
<header><h1>Site</h1></header><nav>{menu}</nav><div class="cookie-notice">{stock}</div>
<div class="layout with-sidebar"><main><article><header><h1>{title}</h1></header>{body}
<div class="ad">{varying}</div><form><label>Mail</label></form></article>
<section id="comments"><article><p>{comment}</p></article></section></main><aside>{varying}</aside>
</div><script>document.write("</p>")</script><footer>&copy; {varying}</footer>"""

DIV_TEMPLATE = """<div class=a>{menu}</div><div class=b>{stock}</div><div class=c><h1>{title}</h1>
<div class=d>{body}<div class=e>{stock}</div></div></div><div class=f>{varying}</div>
<div class=g><div class=h><h4>me</h4><p>{varying}</p></div>
<div class=h><h4>you</h4><p>{varying}</div>"""

TABLE_TEMPLATE = """<form><table><tr><td class=l>{menu}<td class=m><h1>{title}</h1>{body}
<td class=r>{stock}</table></form>"""


def page(template, seed):
    """Render a page from a template and return its HTML and expected main text."""
    title = random_text(seed, 4)
    paragraphs = [random_text(seed * 9 + n, 40) for n in range(1 + seed % 4)]
    html = template.format(
        title=title,
        body="".join(f"<p>\n {text}</p>" for text in paragraphs),
        menu="".join(
            f"<li><a href='/{n}'>{random_text(seed + n, 2)}</a>" for n in range(5)
        ),
        stock=random_text(-1, 60),
        varying=random_text(-seed - 5, 25),
        comment=random_text(-seed - 500, 300),
    )
    return html, "\n".join([title, *paragraphs])


def extract_single_page_text(html):
    tree, blocks = parse_page(html, numbered=True)
    return [
        blocks[n]
        for n in sorted(n for slot in find_article_slots(tree) for n in slot.blocks)
    ]


def extract_same_host_texts(spark, htmls, **options):
    pages = create_local_df(
        spark, [(n, "//a", html) for n, html in enumerate(htmls)], PAGE_SCHEMA
    )
    result = extract_main_text(
        pages, infer_wrappers(pages, **options) if options else None
    )
    return [row.text for row in sorted(result.collect())]


def test_mismatches_become_optional_and_repeated_groups():
    pages = [
        "<h1>a</h1><dt>b<dd>c<dt>d<dd>e</dd>",
        "<h1>f</h1><h2>g</h2><dt>h<dd>i</dd><p>j<p>k",
    ]
    wrapper = reduce(generalize, (parse_page(html)[0] for html in pages))
    assert wrapper.expression() == (
        "<page><h1>#text</><h2>#text</>?(<dt>#text</><dd>#text</>)+<p>#text</>*</>"
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x1F600;\t c<b>d</b></p>", ["a&b <i> é😀 cd"]),
        (
            "<p><b>one<br><p>two<!-- <p>no --><p title='a>b'>1 < 2",
            ["one", "two", "1 < 2"],
        ),
        ("<P>kept</P></div></x><SCRIPT>never closed <p>lost", ["kept"]),
        (
            "<article><p>a</p><ul><li>b<li>c</ul><h2>d</h2><p>e</p></article>",
            list("abcde"),
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("just text", ["just text"]),
        ("<nav>only a menu</nav>", []),
        ("<a href='" * 20_000, []),
    ],
    ids=range(8),
)
def test_handles_malformed_and_minimal_html(html, blocks):
    assert extract_single_page_text(html) == blocks


def test_extracts_articles_from_every_template(spark, no_broadcasts):
    host_templates = enumerate((SEMANTIC_TEMPLATE, DIV_TEMPLATE, TABLE_TEMPLATE))
    samples = [
        (host, *page(template, n))
        for host, template in host_templates
        for n in range(40)
    ]
    samples += [(8, *page(SEMANTIC_TEMPLATE, 1))] + [
        (9, *page(SEMANTIC_TEMPLATE, 2))
    ] * 10
    rows = [
        (n, f"https://site{host}.example/{n}", html)
        for n, (host, html, _) in enumerate(samples)
    ]
    pages = with_clashing_columns(create_local_df(spark, rows, PAGE_SCHEMA))
    result = collect_by_id(extract_main_text(pages), "page_id")
    assert [result[n][2:] for n in range(len(samples))] == [
        (text, len(text)) for *_, text in samples
    ]


def test_extracts_pages_without_matching_wrapper(spark):
    html, text = page(SEMANTIC_TEMPLATE, 3)
    long_html = "".join(f"<p>{n}</p>" for n in range(30_000))
    rows = [
        (1, None, html),
        (2, "x", None),
        (None, "x", ""),
        (3, "//b", html),
        (3, "//b", html),
    ]
    pages = create_local_df(spark, [*rows, (4, "//c", long_html)], PAGE_SCHEMA)
    result = extract_main_text(pages, infer_wrappers(pages, max_nodes=2)).orderBy(
        "page_id"
    )
    long_text = "\n".join(map(str, range(30_000)))
    assert [row.text for row in result.collect()] == [
        "",
        text,
        "",
        text,
        text,
        long_text,
    ]


@pytest.mark.parametrize("max_nodes", [1000, 10])
def test_extracts_articles_from_host_with_multiple_templates(spark, max_nodes):
    common_template = "<article><h1>{title}</h1>{body}</article>"
    rare_templates = [
        "<div class=post><h1>{title}</h1>{body}</div>",
        "<div><article class=long><h1>{title}</h1>{body}</article></div>",
        "<form><div class=post><h1>{title}</h1>{body}</div></form>",
    ]
    footer = "<div class=f>{varying}</div><footer>{stock}</footer>"
    samples = [
        page(template + footer, n)
        for n, template in enumerate([common_template] * 40 + rare_templates * 2)
    ]
    htmls, texts = zip(*samples)
    # With max_nodes=10, a single wrapper cannot cover all four templates.
    assert extract_same_host_texts(spark, htmls, max_nodes=max_nodes) == list(texts)


def test_teaser_shared_by_all_templates_is_not_selected_as_main_text(spark):
    template_suffix = "><h1>{title}</h1>{body}</div><div class=f>{varying}</div>"
    samples = [
        page(f"<div class={css_class}{template_suffix}", n)
        for n, css_class in enumerate("mnopqrstu" * 5)
    ]
    htmls, texts = zip(*samples)
    assert extract_same_host_texts(spark, htmls) == list(texts)


@pytest.mark.parametrize(("copies", "edit"), [(2, ""), (50, ""), (5, " {}")])
def test_preserves_duplicate_articles_and_removes_boilerplate(spark, copies, edit):
    template = "<article><h1>{title}</h1>{body}<div class=e>{stock}</div></article><nav>{menu}</nav>"
    samples = [page(template, n) for n in range(40)]
    for copy_index in range(copies):
        blocks = [random_text(1000 + n, 12) for n in range(7)]
        blocks[1] += edit.format(copy_index)
        body = "<p>{}<h2>{}</h2><p>{}<ul><li>{}</ul><blockquote>{}</blockquote><table><tr><td>{}"
        fields = {"title": blocks[0], "body": body.format(*blocks[1:]) + "</table>"}
        samples.append(
            (
                template.format(**fields, stock=random_text(-1, 60), menu=copy_index),
                "\n".join(blocks),
            )
        )
    htmls, texts = zip(*samples)
    assert extract_same_host_texts(spark, htmls) == list(texts)


def test_preserves_duplicates_in_rare_template_and_unique_text_in_boilerplate_slot(
    spark,
):
    teaser = "<div class=f>{varying}</div>"
    common_template = (
        "<article><h1>{title}</h1>{body}<h2>Thanks for reading</h2></article>" + teaser
    )
    samples = [page(common_template, n) for n in range(40)]
    html, text = page(common_template.replace("Thanks for reading", "The moral"), 40)
    samples.append((html, f"{text}\nThe moral"))
    html, text = page("<div class=post><h1>{title}</h1>{body}</div>", 41)
    samples += [
        (html + teaser.format(varying=random_text(2000 + n, 25)), text)
        for n in range(20)
    ]
    htmls, texts = zip(*samples)
    assert extract_same_host_texts(spark, htmls) == list(texts)


def test_wrappers_do_not_depend_on_partitioning(spark):
    rows = [
        (n, "//a", page((SEMANTIC_TEMPLATE, DIV_TEMPLATE)[n % 2], n)[0])
        for n in range(60)
    ]
    pages = create_local_df(spark, rows, PAGE_SCHEMA)
    single_partition, multi_partition = (
        infer_wrappers(pages.repartition(count)).collect() for count in (1, 5)
    )
    assert single_partition == multi_partition


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_local_df(spark, [], PAGE_SCHEMA)).isEmpty()


@pytest.mark.parametrize("max_nodes", [1000, 2])
def test_removes_boilerplate_when_templates_exceed_one_wrapper(
    spark, no_broadcasts, max_nodes
):
    css_classes = ["".join(letters) for letters in product("jkqwxz", repeat=3)]
    template_suffix = "><h1>{title}</h1>{body}<div class=e>{stock}</div></article>"
    samples = [
        page(f"<article class={css_class}{template_suffix}", n)
        for n, css_class in enumerate(css_classes * 4)
    ]
    htmls, texts = zip(*samples)
    assert extract_same_host_texts(spark, htmls, max_nodes=max_nodes) == list(texts)
