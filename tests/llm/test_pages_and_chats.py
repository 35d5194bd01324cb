"""Web archives, main text and chat examples over small, made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from orderlens.llm import main_text, warc
from orderlens.llm.files import new_folder
from orderlens.llm.sample_pages import sample_page

PAGES = "page_id long, url string, html string, digest string"


@pytest.fixture()
def small_chunks(monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 1000)


def test_archives_give_back_every_payload(spark, small_chunks):
    payloads = {5: "ä" * 60, 3: "ä" * 60, 9: "b" * 99, 2: "b" * 99, 4: None, 6: "", 7: "c\r\n\r\nWARC/1.1\r\n" * 400, 8: "d" * 3000}
    rows = [(key, None if key == 4 else f"http://a.example/{key} x\r\n", text, "x") for key, text in payloads.items()]
    files = warc.write_archives(spark.createDataFrame(rows, PAGES), new_folder(spark, "tests"))
    read = warc.read_archives(spark, files).orderBy("page_id", "chunk").collect()
    for key, text in payloads.items():
        data = (text or "").encode()
        chunks = [row for row in read if row.page_id == key]
        assert chunks[-1].payload_digest == hashlib.sha256(data).hexdigest() and chunks[-1].payload_bytes == len(data)
        assert (chunks[0].record_type, chunks[0].refers_to) == (("revisit", 3) if key == 5 else ("response", None))
        assert b"".join(row.data for row in chunks) == (b"" if key == 5 else data)
        assert all(len(row.data) <= 1000 for row in chunks)
    assert warc.write_archives(spark.createDataFrame([], PAGES), new_folder(spark, "tests")) == []


def test_pages_that_share_an_id_keep_their_payloads(spark, small_chunks):
    """Made-up pages: an id stands for a copy of another page and for a text of its own."""
    rows = [(1, "a" * 200), (2, "a" * 200), (2, "b" * 200), (2, "b" * 200), (None, "a" * 200), (None, "c" * 1500), (3, "b" * 200)]
    pages = spark.createDataFrame([(key, "u", text, "x") for key, text in rows], PAGES)
    read = warc.read_archives(spark, warc.write_archives(pages, new_folder(spark, "tests"))).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ends = sorted((str(row.page_id), row.payload_digest, row.refers_to or 0) for row in read if row.payload_digest)
    refers = {(2, "a" * 200): 1, (3, "b" * 200): 2}
    assert ends == sorted((str(key), digest(text), refers.get((key, text), 0)) for key, text in rows)
    stored = {digest(row.data.decode()) for row in read if row.record_type == "response" and row.payload_digest and row.chunk == 0}
    assert stored == {digest("a" * 200), digest("b" * 200)} and sum(len(row.data) for row in read) == 2300


def test_blocks_of_damaged_markup():
    page = ("<title>T</title><script>var a='<p>';</script><div class='x'>a&amp;b <b>c</b>d<p>e<p>f<br>g</div>"
            "<!-- no --><a href='>'>h</a> i<form>j")
    blocks = main_text.page_blocks(page)
    assert [block.text for block in blocks] == ["T", "a&b cd", "e", "f", "g", "h i", "j"]
    assert blocks[3].path == ("div", ".x", "p") and blocks[5].linked == 1
    assert main_text.page_blocks("") == []


@pytest.mark.parametrize("before", [
    "<svg-icon name='x'></svg-icon>", "<template-card>", "<style-guide></style-guide>", "<svg class='i'/>", "<svg/>",
    "<svg title='a>b' />", "<svg viewBox='0 0 1 1'><title>no</title><path d='M0'/></svg>", "<style\n>p{}</style >"])
def test_article_after_icons_and_custom_elements(before):
    blocks = main_text.page_blocks(f"<h1>T</h1>{before}<article><p>a<p>b</article>")
    assert [block.text for block in blocks] == ["T", "a", "b"]


def test_main_text_of_unseen_pages(spark):
    rng = np.random.default_rng(123)
    pages = [sample_page(rng) for _ in range(200)]
    rows = [(k, "u", page, "x") for k, (page, _) in enumerate(pages)] + [(200, None, None, None), (201, "u", "", "")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, PAGES), main_text.trained_network())
    texts = {row.page_id: row.text for row in found.collect()}
    expected = [" ".join(b.text for b in main_text.page_blocks(page) if b.text in main) for page, main in pages]
    assert np.mean([texts[k] == text for k, text in enumerate(expected)]) > 0.85
    assert texts[200] == texts[201] == ""


WRAPPERS = ("container", "grid", "page", "row", "md", "desktop", "col-md-8", "zxq", "td-ss-main", "l-main", "news-detail", "c1 c2", "lightbox")
AFTER = ("", "<h3>3 comments</h3>", "<h3>3 comments</h3><div class='comments'><p>Great piece, thanks.</p></div>",
         "<div>We use cookies. Accept all cookies</div>", "<p>Advertisement</p>")


@pytest.mark.parametrize("name", WRAPPERS)
def test_wrappers_that_say_nothing_do_not_matter(name):
    """A hand-written article in wrappers that training never saw, before notices and comments."""
    texts = ("River towns rebuild after the flood", "The water rose for three days before it reached the market square.", "Most families had left by then.",
             "What comes next", "Engineers will raise the old wall by a metre, the mayor said on Monday.")
    article = "<h1>{}</h1><p>{}</p><p>{}</p><h2>{}</h2><p>{}</p>".format(*texts)
    page = ('<body><nav><ul><li><a href="/">Home</a></li><li><a href="/a">Politics</a></li></ul></nav><div class="{}">{}</div>{}'
            "<footer>&copy; 2024 The Gazette. All rights reserved.</footer></body>")
    pages = [main_text.page_blocks(page.format(name, article, after)) for after in AFTER]
    assert [text for _, text in sorted(main_text.label_pages(main_text.trained_network(), pages))] == [" ".join(texts)] * len(AFTER)
