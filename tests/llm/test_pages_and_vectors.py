"""Pages, archives and vectors, against round trips and brute force on small rows."""

from __future__ import annotations

import gzip
import hashlib

import numpy as np
import pytest

from caseflow.llm.main_text import main_text
from caseflow.llm.neighbours import nearest_neighbours
from caseflow.llm.warc import normalise, normalise_archive, read_archives, write_archives
from pyspark.sql import functions as F

PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>"</script></head><body><header><a href=/>Site</a></header>
<nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav><div id="cookieNotice">We, like, others, use cookies, sorry.</div>
<article><h1>A &amp; B</h1><p>First,  <b>bo</b>ld
text<br>here.<p>Second.</article><aside>More, to, read, here</aside><div class="comments"><p>Nice, very, nice, post</div>
<form><p>Sign, up</form><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("html, text", [
    (PAGE, "A & B First, bold text here. Second."), (None, ""), ("", ""), ("plain &lt; text", "plain < text"), ("<p><p><p>", ""),
    ("<!-- never closed <p>x", ""), ("<div><p>One, two, three.</p><p>Four.</p></div>", "One, two, three. Four."), ("a <b", "a"),
])
def test_main_text(html, text):
    assert main_text(html) == text


LONG = "A long, plain, made up sentence that goes on, and on, for a while. " * 6


@pytest.mark.parametrize("name", ["layout has-sidebar", "no-sidebar", "content-widget", "post has-comments"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_names_on_wrappers_dont_remove_the_article(name, tag):
    page = f"<body><div class='{name}'><{tag}><p>{LONG}</p></{tag}><div class='sidebar'><p>Other, things</p></div></div></body>"
    assert main_text(page) == LONG.strip()


@pytest.mark.parametrize("tag", ["article", "div"])
def test_parts_of_an_article_stay_whatever_their_names(tag):
    kept = """<h2 id="search">The search</h2><section id="related-work"><p>Others did it first.</p></section><div class="social-history"><p>He smokes.</p></div>
    <p class="notice-period">Two weeks.</p><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p><fieldset><legend>Note</legend>Mind the gap.</fieldset>"""
    gone = """<div class="related-posts"><a href=/1>One more</a> <a href=/2>And another</a></div><div class="ad">Buy, buy, buy</div><p class="ad">Now</p>
    <div class="search-box"><input name=q>Find</div><div class="share"><a href=/s>Share this</a></div><ul class="menu"><li><a href=/m>Menu</a></ul>
    <div class="comment-list"><div class="comment"><p>First, friends!</p></div></div>"""
    text = f"The search Others did it first. He smokes. Two weeks. {LONG}So x=2 holds. Note Mind the gap."
    page = kept.replace("<p>So", f"<p>{LONG}</p><p>So")
    assert main_text(f"<body><{tag}>{page}{gone}</{tag}></body>") == text


def test_longer_comments_arent_the_article():
    assert main_text(f"<body><div><p>{LONG}</p></div><div class='comments'><p>{LONG * 3}</p></div></body>") == LONG.strip()


def test_short_parts_beside_the_longest_section_are_kept():
    page = f"""<div><section><p>It began so.</p></section><section><p>{LONG}</p><p>{LONG}</p></section><ul><li>One<li>Two</ul>
    <blockquote>Said once.</blockquote><table><tr><td>7</table><section><p>The end.</p></section><div><a href=/a>More</a> <a href=/b>Older</a></div></div>"""
    assert main_text(page) == f"It began so. {LONG}{LONG}One Two Said once. 7 The end."


def test_broken_markup_takes_linear_time():
    for part in ("<div ", '<a "', "<div>x", "<li>x<ul>", "<!--", "<"):
        main_text(part * 20_000)


def test_archives_round_trip(spark, scratch):
    """Pages made up for the test: copies large and small, a url with a line break, nulls."""
    large, small = "é<p>" * 400, "tiny"
    pages = [(1, "http://a/1", large), (2, None, large), (3, "http://a/\r\nX: y", large), (4, "u", small), (5, "u", small), (6, "u", None), (7, "u", ""), (8, "u", "\r\n\r\n" * 500)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = normalise(spark, write_archives(spark, df, f"{scratch}/streams"), f"{scratch}/records")
    rows = {r.page_id: tuple(r)[1:] for r in read_archives(archives).collect()}
    for i, _, html in pages:
        payload = (html or "").encode()
        refers = 3 if i in (1, 2) else None
        assert rows[i] == (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if refers else "response", refers)
    assert read_archives(normalise(spark, write_archives(spark, df.where("false"), f"{scratch}/none"), f"{scratch}/none2")).collect() == []


def test_every_row_is_one_record(spark, scratch):
    """Rows made up for the test: ids that repeat, with the same payload and with others, or are missing."""
    a, b = "a" * 2000, "b" * 2000
    rows = [(1, a), (1, a), (1, b), (2, a), (2, a), (2, "short"), (None, a), (None, a), (None, None), (3, b)]
    df = spark.createDataFrame([(i, None, h, "x") for i, h in rows], "page_id long, url string, html string, digest string")
    archives = normalise(spark, write_archives(spark, df, f"{scratch}/streams"), f"{scratch}/records")
    got = sorted((str(r.page_id), r.payload_bytes, r.record_type, str(r.refers_to)) for r in read_archives(archives).collect())
    full, again = ("response", "None"), ("revisit", "2")
    assert got == sorted([
        ("1", 2000, *again), ("1", 2000, *again), ("1", 2000, "revisit", "3"), ("2", 2000, *full), ("2", 2000, *full), ("2", 5, *full),
        ("None", 2000, *again), ("None", 2000, *again), ("None", 0, *full), ("3", 2000, *full),
    ])


def test_normalised_members_open_alone_and_broken_archives_fail(scratch):
    import json

    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    with gzip.open(f"{scratch}/one.warc.gz", "wb") as file:
        file.write(b"".join(record % i for i in range(5)))
    assert normalise_archive(f"{scratch}/one.warc.gz", f"{scratch}/out/two.warc.gz") == 5
    data = open(f"{scratch}/out/two.warc.gz", "rb").read()
    for i, line in enumerate(open(f"{scratch}/out/two.warc.gz.idx")):
        entry = json.loads(line)
        assert gzip.decompress(data[entry["offset"] : entry["offset"] + entry["length"]]) == record % i
    whole = open(f"{scratch}/one.warc.gz", "rb").read()
    open(f"{scratch}/cut.warc.gz", "wb").write(whole[:-20])
    with pytest.raises(EOFError):
        normalise_archive(f"{scratch}/cut.warc.gz", f"{scratch}/out/cut.warc.gz")


def test_neighbours_against_all_rows(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[500:1500] = vectors[500]  # a third of the table is one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None, 1.0]), (5200, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in nearest_neighbours(spark, df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    x = vectors.astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    assert set(found) == set(range(0, 3000, 50))
    for q, near in found.items():
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        best = np.lexsort((np.arange(len(x)), -score))[:5].tolist()
        hits += len({i for i, _ in near} & set(best))
        assert len(near) == 5 and all(abs(score[i] - s) < 1e-9 for i, s in near)
        if 500 <= q < 1500:
            assert [i for i, _ in near] == best
    assert hits >= 0.9 * 5 * len(found)
    few = nearest_neighbours(spark, df.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert nearest_neighbours(spark, df.where("false"), F.col("vec_id") == 0).collect() == []
