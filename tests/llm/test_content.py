"""Page text, fingerprints and nearest neighbours, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import time

from pyspark.sql import functions as F

from revloom.llm.html_text import main_text, with_main_text
from revloom.llm.merkle import changed_spans, edited, fingerprint, fingerprint_edits, likeness
from revloom.llm.neighbours import nearest
from tests.llm.texts import documents, sentence


def test_main_text_leaves_out_what_surrounds_an_article(spark):
    first, last = sentence(1, 60), sentence(2, 50)
    page = f"""<html><head><title>T</title><style>p {{}}</style></head><body><nav><a href=/>Home</a> <a href=/n>News</a></nav>
      <article><h1>Fish &amp; chips</h1><p>{first}<p>Short&nbsp;one.</p><aside>More</aside><p>{last} <b>bold</b>
      end</p><script>var x = "<p>no</p>"</script></article><div class="comments"><p>{sentence(3, 50)}</p></div><footer>Imprint</footer></body></html>"""
    want = f"Fish & chips\n{first}\nShort one.\n{last} bold end"
    rows = spark.createDataFrame([(1, page, "old"), (2, None, ""), (3, "", ""), (4, "<p>open <b", ""), (5, "<nav>x</nav>", "")], "page_id int, html string, text string")
    got = {r.page_id: r.text for r in with_main_text(rows).collect()}
    assert got[1] == want and got[2] == got[3] == got[5] == "" and got[4].startswith("open")
    assert main_text("</div></article>" * 50 + "<div>" * 5000 + "deep text") == "deep text"


def test_skipped_elements_end_without_end_tags():
    text = sentence(4, 40)
    for page in (
        f'<p class="notice">Note<p>{text}</p>',
        f'<p class="notice">Note<div>{text}</div>',
        f'<ul><li class="share">Share<li>{text}</ul>',
        f'<table><tr><td class="ad">Buy<td>{text}</table>',
        f'<table><tr class="ad"><td>Buy<tr><td>{text}</table>',
        f'<div><span class="ad">Buy</div><p>{text}</p>',
        f"<div><nav><a>Home</a></div><p>{text}</p>",
        f"<head><title>Title</title><body><p>{text}</p>",
    ):
        assert main_text(page) == text, page
    nested = f'<div><li class="menu"><ul><li>One<li>Two</ul>Three</li></div><div class="ad"><p>Buy</p><b>now</b></span></div><p>{text}</p>'
    assert main_text(nested) == text


def test_names_that_only_sound_like_furniture():
    text, other = sentence(5, 60), sentence(6, 30)
    for page in (
        f'<div class="container overflow-hidden"><h1>Head</h1><p>{text}</p></div>',
        f'<div class="has-sidebar"><h1>Head</h1><p>{text}</p><div class="sidebar">{other}</div></div>',
        f'<article class="post comments-open"><h1>Head</h1><p>{text}</p><div class="post-comments">{other}</div></article>',
        f'<div class="page-search-wrap"><h1>Head</h1><p>{text}</p><div id="site-footer">{other}</div></div>',
    ):
        assert main_text(page) == f"Head\n{text}", page


def test_malformed_markup_is_read_in_linear_time():
    text = sentence(7, 40)
    assert main_text(f"<p>{text}</p><![foo[ x ]]><p>{text}</p>").startswith(text)
    start = time.perf_counter()
    for part in ("<!--", "<![foo[", "<div ", "</", "<?"):
        assert main_text(f"<p>{text}</p>" + part * (1_000_000 // len(part))) == text
    assert time.perf_counter() - start < 5


def test_different_pieces_have_different_hashes():
    # Two words with one 32-bit checksum.
    assert fingerprint("plumless") != fingerprint("buckeroo") and likeness(fingerprint("plumless"), fingerprint("buckeroo")) == 0


def test_edits_are_found_and_likened(spark):
    texts = [(i, "\n".join(sentence(10 * i + j, 30) for j in range(6))) for i in range(1, 30)] + [(40, None), (41, ""), (42, "x")]
    rows = {r.key: r for r in fingerprint_edits(documents(spark, texts)).collect()}
    order = sorted(((i, t or "") for i, t in texts), reverse=True)
    for (i, text), (_, following) in zip(order, [*order[1:], order[0]], strict=True):
        new = edited(text, following)
        row = rows[i]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(new.encode()).hexdigest()
        assert row.fingerprint == fingerprint(text) and row.edited_fingerprint == fingerprint(new)
    assert max(rows[i].near_next for i in range(2, 30)) < 0.2
    assert all(0.3 < rows[i].near_edited < 0.7 for i in range(2, 30))
    assert fingerprint_edits(documents(spark, [])).count() == 0


def test_changed_spans_cover_an_edit():
    text = "\n".join(sentence(j, 30) for j in range(40))
    at = len(text) // 2
    spans = changed_spans(fingerprint(text), fingerprint(text[:at] + "EDIT" + text[at:]))
    assert spans and spans[0][0] <= at and spans[-1][1] >= at + 4 and spans[-1][1] - spans[0][0] < 400
    assert changed_spans(fingerprint(text), fingerprint(text)) == []


def test_nearest_match_brute_force(spark):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0, 1) * 10 ** (i % 4) for _ in range(16)]) for i in range(300)]
    rows += [(300 + i, [float(i % 3)] * 16) for i in range(60)]  # ties, and zero vectors
    odd = [(900, None), (901, [None] * 16), (902, [float("nan")] * 16), (903, [float("inf")] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>").withColumn("block", F.lit("x"))
    usable = [(i, v) for i, v in rows if any(v)]
    got: dict[int, list] = {}
    for r in nearest(table, F.col("vec_id") % 20 == 0, k=20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == [i for i, _ in usable if i % 20 == 0]
    for i, vector in usable:
        if i in got:
            best = sorted((-sum(a * b for a, b in zip(vector, other, strict=True)), j) for j, other in usable if j != i)[:20]
            assert [j for _, j in best] == [j for j, _ in got[i]]
            assert all(abs(s + score) <= 1e-9 * max(1, abs(s)) for (s, _), (_, score) in zip(best, got[i], strict=True))
    assert nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
