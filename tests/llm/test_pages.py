"""Main text and web archives on pages made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random
import tracemalloc

from staylytics.llm import main_text, warc

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body class="has-sidebar">
<header><h2>Site name, since 1990.</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy this, now. Really.</div>
<article><h1>Title &amp; more</h1><p>First   paragraph, with <b>bold</b> text &lt;here&gt;; it goes on, and on.<br><p>Short.</p>
<ul><li>One<li>Two</ul></article><aside>See also: things, and things.</aside><div id="comments"><p>I think, therefore, I comment. A lot, often.</p></div>
<form><label>Mail</label></form><div class="cookie-notice">We use cookies, sorry.</div><footer>&copy; 2020</footer></body></html>"""


def test_article_alone_is_kept():
    assert main_text.main_text(PAGE) == (
        "Title & more\nFirst paragraph, with bold text <here>; it goes on, and on.\nShort.\nOne\nTwo")


def test_page_without_an_article_element():
    prose = "<p>Some sentences, long enough, to count as text. They go on, and on, for a while.</p>" * 4
    page = f"<body><div><a href=a>Home</a> <a href=b>News</a></div><div><section>{prose}</section></div></body>"
    assert main_text.main_text(page).count("\n") == 3 and "Home" not in main_text.main_text(page)


def test_wrappers_named_after_a_sidebar_keep_the_article():
    aside = '<div class="sidebar"><p>Other things, many of them, and more.</p></div>'
    for tag in ("article", "div"):
        page = f'<body><div class="content-sidebar-wrap"><{tag}><p>{"A long sentence, for once. " * 9}</p></{tag}>{aside}</div></body>'
        assert main_text.main_text(page) == ("A long sentence, for once. " * 9).strip()


def test_short_items_stay_without_an_article_element():
    prose = f"<p>{'Words, and more words, in a row, of some length. ' * 6}</p>" * 3
    items = "<ul><li>Twenty-five letters here<li>Another one of this kind</ul><table><tr><td>12 rooms</table>"
    page = f"<body><div><ul><li><a href=a>Home</a></ul></div><div>{prose}{items}</div></body>"
    assert main_text.main_text(page).split("\n")[3:] == ["Twenty-five letters here", "Another one of this kind", "12 rooms"]
    assert "Home" not in main_text.main_text(page)


PROSE = "".join(f"<p>Paragraph {i}, with sentences of some length. They go on, and on, as texts of articles do; for a while.</p>" for i in range(5))


def test_comments_are_told_by_their_structure():
    """Made-up opinions of readers, without a name that says comment."""
    signed = "".join(f'<div class="entry"><b class="user">Ann {i}</b> <p>I do not agree, sorry. Not at all!</p></div>' for i in range(12))
    unsigned = signed.replace(' class="user"', "")
    steps = "".join(f'<div class="step"><p>Stir it, then wait for {i} minutes.</p></div>' for i in range(12))
    for around in ("<article>{}</article>", "<div>{}</div>", "<main><div>{}</div></main>"):
        for section in (f'<section class="user-opinions"><h2>Opinions</h2>{unsigned}</section>', f"<section>{signed}</section>", signed):
            assert main_text.main_text(f"<body>{around.format(PROSE + section)}</body>").count("\n") == 4
        assert main_text.main_text(f"<body>{around.format(PROSE + steps)}</body>").count("\n") == 16


def test_ambiguous_names_keep_their_text():
    for name, lines in (("social-studies", 6), ("share-price", 6), ("social", 5), ("share-buttons", 5)):
        page = f'<article>{PROSE}<div class="{name}"><p>The school teaches history, too; and maths, of course.</p></div></article>'
        assert len(main_text.main_text(page).split("\n")) == lines
    links = f'<article>{PROSE}<div class="social-facebook"><a href="f">Like</a></div></article>'
    assert "Like" not in main_text.main_text(links)


def test_memory_grows_with_the_page_and_not_its_depth():
    peaks = []
    for depth in (2_000, 16_000):
        tracemalloc.start()
        assert main_text.main_text("<div>some text, here" * depth).count("\n") == depth - 1
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 12 * peaks[0]


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<p"), (4, "u", "<script>x"), (5, "u", "plain & simple"), (5, "u", "a" * 100_000)]
    found = main_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r["text"][:14] for r in found] == ["", "", "", "", "plain & simple", "a" * 14]
    assert [r["n_chars"] for r in found] == [0, 0, 0, 0, 14, 100_000]


def test_archives_come_back(spark, scratch_dir):
    same, small = "<p>é" * 400, "<p>x"
    noise = "".join(random.Random(1).choices("abcdefgh", k=17_000_000))  # a length of over 16 MB
    rows = [(1, "http://a/ b", same), (7, None, same), (3, "u", same), (4, "u", small), (5, "u", small), (6, "u", None), (8, "u", noise)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/a")
    found = {r["record_id"]: r for r in warc.salvage(spark, f"{scratch_dir}/a", with_payload=True).collect()}
    assert len(found) == len(rows)
    for i, _, html in rows:
        row, payload = found[f"<urn:page:{i}>"], (html or "").encode()
        revisit = i in (1, 3)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", "<urn:page:7>") if revisit else ("response", None))
        assert row["payload"] is None if revisit else bytes(row["payload"]) == payload
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch_dir}/none")
    assert warc.salvage(spark, f"{scratch_dir}/none").count() == 0


def test_records_after_damage_are_salvaged():
    plain = [warc.record(i, "u", b"WARC/1.1\r\n page %d" % i * 50, None, "2024-01-01T00:00:00Z") for i in range(6)]
    for pack in (bytes, gzip.compress):
        parts = [pack(p) for p in plain]
        parts[1] = parts[1][: len(parts[1]) // 2]  # cut short
        parts[3] = parts[3][:-40] + b"?" * 10 + parts[3][-30:]  # overwritten
        data = b"junk" + b"".join(parts)
        found = list(warc.salvage_bytes(data))
        assert [f.record_id for f in found if f.record_type] == [f"<urn:page:{i}>" for i in (0, 2, 4, 5)]
        assert sum(f.length for f in found) == len(data) and found[0] == warc.Found(0, 4)


def test_other_digests_and_shared_members_are_read():
    """Records as other tools write them: hexadecimal, SHA-256, MD5 and unknown digests, and several records a member."""
    plain = warc.record(1, "u", b"page" * 300, None, "2024-01-01T00:00:00Z")
    block = plain.split(b"\r\n\r\n", 1)[1][:-4]
    stated = b"WARC-Block-Digest: " + warc._digest(block).encode()
    sound = [f"sha1:{hashlib.sha1(block).hexdigest()}", f"SHA-256:{hashlib.sha256(block).hexdigest()}",
             f"md5:{hashlib.md5(block).hexdigest().upper()}", "blake3:00ff", "sha1:c3RhdGVkIGluIGJhc2UgNjQ="]
    others = [plain.replace(stated, b"WARC-Block-Digest: " + d.encode()) for d in sound]
    wrong = plain.replace(stated, b"WARC-Block-Digest: sha256:" + b"0" * 64)
    assert [f.record_type for f in warc.salvage_bytes(b"".join(others))] == ["response"] * 5
    assert [f.record_type for f in warc.salvage_bytes(wrong)] == [None]
    member = gzip.compress(b"".join([*others, wrong, plain]))
    found = list(warc.salvage_bytes(b"junk" + member + gzip.compress(b"") + gzip.compress(plain)))
    assert [f.record_type for f in found] == [None, *["response"] * 5, None, "response", "response"]
    assert {(f.offset, f.length) for f in found[1:-1]} == {(4, len(member))}
