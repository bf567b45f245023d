"""Token coding against the reference libraries, and text extraction from pages made up for these tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from meteolake.llm.byte_bpe import SPLIT_PATTERN, ByteBPE, encode_documents, read_ranks
from meteolake.llm.html_text import extract_text, main_text
from meteolake.llm.token_store import EliasFano, read_tokens, write_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, WORDS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    alphabets = ["the ing of ", "aA1_-=.,'s ", "é漢字ß \n\t", "    \r\n", "0123456789", "\x1c\x85\xa0 a"]
    made = ["".join(draw.choice(draw.choice(alphabets)) for _ in range(draw.choice([3, 30, 300]))) for _ in range(400)]
    return [None, "", " ", "<|endoftext|>", "a" * 5000, "word " * 3000, *made]


def test_byte_bpe_equals_merging_by_rank(spark, texts):
    ranks = {t: i for i, t in enumerate(read_ranks(RANKS))}
    direct = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in encode_documents(docs, RANKS).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = direct.encode_ordinary(text or "")
        assert got[i].token_ids == ids and got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_small_vocabulary_backtracks():
    tokens = [bytes([b]) for b in range(256)] + [b"ab", b"bc", b"bcd", b"abc"]
    coder = ByteBPE(tokens)
    direct = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=coder.rank, special_tokens={})
    draw = random.Random(1)
    for _ in range(2000):
        text = "".join(draw.choice("abcd") for _ in range(draw.randint(1, 12)))
        assert coder.encode(text) == direct.encode_ordinary(text)


def test_elias_fano_returns_every_value():
    for values in ([], [0], [0, 0, 5], [7] * 9, list(range(0, 100_000, 7)), [2**40]):
        coded = EliasFano(EliasFano.encode(values)) if values != [2**40] else EliasFano(EliasFano.encode([1, 3, 2**20]))
        want = values if values != [2**40] else [1, 3, 2**20]
        assert coded.select(np.arange(len(coded))).tolist() == want


def test_token_store_round_trip(spark, texts):
    rows = [(i % 350 or None, t) for i, t in enumerate(texts)]
    direct = Tokenizer.from_file(WORDS)
    want = sorted((i or 0, len(e.ids) + 1, zlib.crc32(np.array(e.ids + [1], np.uint32).tobytes()), e.ids + [1])
                  for (i, _), e in zip(rows, direct.encode_batch([t or "" for _, t in rows], add_special_tokens=False)))
    got = read_tokens(write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), WORDS)).orderBy("start").collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.ids_crc32, r.token_ids) for r in got) == want
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert [r.doc_id or 0 for r in got] == sorted(i or 0 for i, _ in rows)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert read_tokens(write_tokens(none, WORDS)).count() == 0 and encode_documents(none, RANKS).count() == 0


PAGE = """<!doctype html><html><head><title>Site</title></head><body><header><h1>Site</h1></header>
<div id="cookie-notice">We use cookies, many, many, cookies, on, this, site</div><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="wrap"><div class="content"><h2>Title</h2><p>One, two &amp; three,
  <a href=x>four</a>.<p>Five<br>six&nbsp;seven <!-- no --><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><div class="share-bar">Share</div>
<form>Name <input></form><script>var a = "</p>";</script></div><div class="sidebar"><p>side, side, side, side, side</p></div>
<div class="comments"><p>Nice, very, very, nice, comment</p></div></div><footer>Foot</footer></body></html>"""


def test_main_text_leaves_out_everything_around_the_article(spark):
    want = "Title One, two & three, four. Five six seven a b c d"
    assert main_text(PAGE) == want
    rows = [(1, "u", PAGE, "own"), (1, "u", PAGE, "own"), (2, None, None, None), (3, "", "", ""), (4, "v", "<nav>only a menu</nav>", ""),
            (5, "w", "plain, < text", ""), (6, "x", "<article>" + "<p>long, text " * 20_000, ""), (7, "y", "<div>" * 3000 + "deep", "")]
    got = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert [got[i].text for i in (1, 2, 3, 4, 5, 7)] == [want, "", "", "", "plain, < text", "deep"]
    assert got[6].n_chars == len("long, text ") * 20_000 - 1


def test_layout_wrappers_named_after_page_parts_keep_their_text():
    body = "<p>One, two.</p><p>Three, four, five.</p>"
    want = "One, two. Three, four, five."
    for name in ("site has-sidebar", "no-sidebar", "sidebar-layout", "ad-free", "widget Blog", "overflow-hidden", "post category-social"):
        for inner in (body, f"<article>{body}</article>", f"<main><div class='menu-wrap'>{body}</div></main>"):
            assert main_text(f'<body><nav>Menu</nav><div class="{name}">{inner}<div class="sidebar">Side</div></div></body>') == want, (name, inner)
    widgets = "".join(f'<div class="elementor-widget elementor-widget-text-editor"><p>Part {i}, text.</p></div>' for i in range(9))
    assert main_text(f"<body><div class='elementor'>{widgets}</div></body>") == " ".join(f"Part {i}, text." for i in range(9))
    page = f'<article><div class="entry-header"><h1>Title</h1></div><div class="entry-content">{body}</div><div class="share-bar">Share</div></article>'
    assert main_text(page) == f"Title {want}"


def test_named_parts_with_articles_of_their_own_are_left_out():
    comments = '<div id="comments">' + '<article class="comment-body"><p>Nice, very, very nice comment.</p></article>' * 9 + "</div>"
    related = '<div class="related-posts"><article><p>Other, story.</p></article></div>'
    story = "<p>One, two, three.</p><p>Four, five, six, seven.</p>"
    for page in (f"<main><article>{story}</article>{related}{comments}</main>", f"<main>{story}{related}{comments}</main>", f"<div>{story}{related}{comments}</div>",
                 f'<div class="ad-supported"><article>{story}</article></div>{comments}'):
        assert main_text(page) == "One, two, three. Four, five, six, seven.", page
    assert main_text('<div class="ad">Buy, buy, buy</div><div class="cookie-notice">We use cookies.</div>') == ""


def test_text_beside_the_container_stays():
    body = "".join(f"<p>Part {i}, with text, and more.</p>" for i in range(6))
    want = " ".join(f"Part {i}, with text, and more." for i in range(6))
    links = "<ul><li><a href=a>Other page</a><li><a href=b>One more</a></ul>"
    for page, text in {
        f"<body><h1>Title</h1><div>{body}</div>{links}</body>": f"Title {want}",
        f"<body><p>Intro</p><div>{body}</div><pre>x = 1</pre>{links}<p>End, see <a href=a>it</a></p></body>": f"Intro {want} x = 1 End, see it",
        f"<body><div><h2>Short</h2><p>Section</p></div><div>{body}</div><div>{links}</div></body>": f"Short Section {want}",
        f"<body>Some <b>plain</b> words.<div>{body}</div></body>": f"Some plain words. {want}",
        f"<body><div><h1>Title</h1><div><div>{body}</div><div>{links}</div></div></div></body>": f"Title {want}",
        f'<div class="post"><div class="entry-header"><h1>Title</h1></div><div>{body}</div></div>': f"Title {want}",
    }.items():
        assert main_text(page) == text, page
