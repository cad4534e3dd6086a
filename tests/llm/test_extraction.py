"""Tests for HTML main text extraction. All pages in this module are synthetic."""

import html
import random
import re

import pytest

from marketlens.llm import queries
from marketlens.llm.extraction import extract_main_text
from tests.llm.corpus import make_documents, generate_text
from tests.support import collect_sorted_tuples

PARAGRAPHS = [
    generate_text(1, 80),
    "Yes.",
    generate_text(2, 60),
    generate_text(3, 70),
    "The end.",
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE = " ".join(["Title", *PARAGRAPHS])
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
COMMENT_TEXT = generate_text(9, 300)
COMMENTS_HTML = "".join(
    f"<div><div><b>Reader {n}</b> May {n}</div><p>{COMMENT_TEXT}</p></div>"
    for n in (1, 2)
)

LAYOUTS = {
    "semantic tags": f"""<title>Site</title><script>var p = "</p><p>x";</script>
        <header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav>
        <main><article><header><h1>Title</h1><p>By someone</p></header>{BODY}
        <aside>{COMMENT_TEXT}</aside><footer>Tags</footer></article>
        <section id="comments"><article><p>{COMMENT_TEXT}</p></article></section></main>
        <form><label>Your mail</label><button>Send</button></form><footer>Imprint</footer>""",
    "class names": f"""<body class="sidebar-left"><div class="cookieBanner">{COMMENT_TEXT}</div>
        <div class="page has-sidebar"><div class="post"><h1 id="menu">Title</h1>
        <span class="ad">Buy</span><p hidden>Secret<p class="notice">Unclosed notice{BODY}</div>
        <div class="sidebar"><p>{COMMENT_TEXT}</p></div></div>""",
    "no hints at all": f"""<div><ul>{LINKS}</ul></div><div><b>Buy</b> <i>two now</i></div>
        <div><h1>Title</h1>{BODY}</div>
        <div><div><b>Ann</b><i>May 1</i></div><div>Great post, thanks a lot for it!</div></div>
        <div>We use cookies so that this site works as it should. <a href="/">More</a></div>""",
    "sections": f"""<div>Welcome</div><div><h1>Title</h1>
        <section><p>{PARAGRAPHS[0]}<p>Yes.<p>{PARAGRAPHS[2]}</section><div class="ad">Buy</div>
        <section><p>{PARAGRAPHS[3]}<p>The end.</section></div><div>Imprint</div>""",
    "table layout": f"""<table><tr><td><ul>{LINKS}</ul>
        <td><h1>Title</h1>{"<br>".join(PARAGRAPHS)}<td>Weather: fine</table>""",
    "form around it all": f"<form><nav>Home</nav><article><h1>Title</h1>{BODY}</article></form>",
    "form around plain boxes": f"""<form id="page"><nav>Home</nav><div><h1>Title</h1>{BODY}</div>
        <div class="newsletter"><p>{COMMENT_TEXT}</p></div></form>""",
    "frame named after its parts": f"""<div class="content-sidebar"><div><h1>Title</h1>{BODY}</div>
        <div class="sidebar"><p>{COMMENT_TEXT}</p></div></div><p>Imprint</p>""",
    "state in a class name": f'<article class="post comments-open"><h2>Title</h2>{BODY}</article>',
    "headline in the main header": f"<main><header><h1>Title</h1><p>By me</header>{BODY}</main>",
    "headline in a box of its own": f"""<div class="site-header"><h1>Site</h1></div>
        <div><div class="post-header"><h1>Title</h1></div><div>{BODY}</div></div>""",
    "invisible text": f'<div><h1>Title</h1><p style="visibility: hidden">Keywords</p>{BODY}</div>',
    "teaser beside it": f"""<div><h1>Title</h1>{BODY}</div>
        <div><article>Read this next</article></div>""",
    "a thread longer than it": f"<div><h1>Title</h1>{BODY}</div><div>{COMMENTS_HTML}</div>",
    "comments under a heading": f"""<article><h1>Title</h1>{BODY}
        <section><h3>Kommentare (1)</h3><p>{COMMENT_TEXT}</p></section></article>""",
    "comments as nested articles": f"""<article><h1>Title</h1>{BODY}
        <section><article><p>{COMMENT_TEXT}</p></article></section></article>""",
    "comments as further articles": f"""<main><article><h1>Title</h1>{BODY}</article>
        <article><p>{COMMENT_TEXT}</p></article><article><p>{COMMENT_TEXT}</p></article></main>""",
}

SPLIT_LAYOUTS = {
    "named boxes": """<div class="post"><h1>Title</h1><div class="intro"><p>{}</p></div>
        <div class="body"><p>{}</p></div></div>""",
    "in main": '<main><h1>Title</h1><div class="lead"><p>{}</div><div><p>{}</div></main>',
    "beside an article": "<main><h1>Title</h1><div><p>{}</div><article><p>{}</article></main>",
    "unnamed boxes": "<div><h1>Title</h1><p>{}</p></div><div><p>{}</p></div>",
    "without paragraphs": "<h1>Title</h1><div>{}</div><div>{}</div>",
    "partly in paragraphs": "<div><h1>Title</h1><div>{}</div><div><p>{}</p></div></div>",
    "around an advert": """<div><div><h1>Title</h1><p>{}</p></div></div><div class="ad">Buy</div>
        <section><div class="more"><p>{}</p></div></section>""",
}


def run_extraction(spark, pages):
    extracted_df = make_documents(spark, enumerate(pages)).select(
        "doc_id", extract_main_text("text")
    )
    return [text for _, text in collect_sorted_tuples(extracted_df)]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(spark, layout):
    assert run_extraction(spark, [LAYOUTS[layout]]) == [ARTICLE]


@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
def test_extracts_full_article_split_unevenly_across_containers(spark, layout):
    splits = [
        (generate_text(4, num_words), generate_text(5, 200 - num_words))
        for num_words in (20, 60, 140, 180)
    ]
    pages = [SPLIT_LAYOUTS[layout].format(*parts) for parts in splits]
    assert run_extraction(spark, pages) == [
        " ".join(["Title", *parts]) for parts in splits
    ]


def test_split_article_excludes_comments_and_boilerplate(spark):
    intro = generate_text(4, 50)
    ending = generate_text(5, 50)
    page = f"""<div class="intro"><h1>Title</h1><p>{intro}</p></div><div class="body">{BODY}</div>
        <div>{COMMENTS_HTML}</div><div class="sidebar"><p>{COMMENT_TEXT}</p></div>
        <div class="ending"><p>{ending}</p></div><div>We use cookies on this site.</div>"""
    assert run_extraction(spark, [page]) == [
        " ".join(["Title", intro, *PARAGRAPHS, ending])
    ]


def test_preserves_content_that_resembles_comments(spark):
    thread = f"Reader 1 May 1 {COMMENT_TEXT} Reader 2 May 2 {COMMENT_TEXT}"
    expected = {
        COMMENTS_HTML: thread,
        f"<article><h1>Title</h1>{BODY}{COMMENTS_HTML}</article>": f"{ARTICLE} {thread}",
        f"<div><h1>Title</h1>{BODY}<h2>Comments</h2><p>Use #.</div>": f"{ARTICLE} Comments Use #.",
        f"<div><div>Title</div>{BODY}</div><div><div>Ad</div><p>Buy</div><div>Imprint": ARTICLE,
        f"<article><article><h1>Title</h1>{BODY}</article></article>": ARTICLE,
    }
    assert run_extraction(spark, expected) == list(expected.values())


def test_handles_html_entities_whitespace_and_inline_markup(spark):
    page = "<p> Fish&nbsp;&amp;\n\tchips &#233;&lt;b&gt; un<b>bro</b>ken<!-- x --></p>"
    page += '<p><a href="/">A link</a></p><ul><li>one<li>two<br>lines</ul>'
    assert run_extraction(spark, [page]) == [
        "Fish & chips é<b> unbroken A link one two lines"
    ]


def test_preserves_comments_in_highlighted_source_code(spark):
    page = '<p>Try:</p><pre>x = 1 <span class="hljs-comment"># one</span></pre>'
    assert run_extraction(spark, [page]) == ["Try: x = 1 # one"]


def test_returns_empty_text_for_pages_without_article(spark):
    pages = [
        None,
        "",
        " ",
        "<html>",
        f"<ul>{LINKS}</ul><article></article><footer>Imprint",
    ]
    pages.append('<div class="header"><h1>Site</h1><p>All the news</p></div>')
    pages.append(f'<div class="comments"><h2>Talk</h2><p>{COMMENT_TEXT}</p></div>')
    assert run_extraction(spark, pages) == [""] * len(pages)
    assert run_extraction(spark, []) == []


def test_handles_long_deeply_nested_and_malformed_pages(spark):
    words = [f"word{i}" for i in range(30_000)]
    pages = [" ".join(words), "<p><b>".join(words), "<article>" + "<div>".join(words)]
    assert run_extraction(spark, pages) == [" ".join(words)] * 3
    fragments = "< > </ <! <![ <![x[ ]]> <!-- --> <? <p> </p> <a> </a> <h1> <article> &# &#x; ' a"
    malformed_pages = [
        "".join(random.Random(seed).choices(fragments.split(), k=30))
        for seed in range(500)
    ]
    assert len(run_extraction(spark, malformed_pages)) == 500


def test_extracts_exact_article_text_from_sample_pages(spark, large):
    expected = []
    for page in large.read("pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(queries.page_texts(spark, large.folder)) == sorted(
        expected
    )
