"""Page operators on small rows made up for the tests."""

import base64
import hashlib
import re
import time

import pytest
import zstandard

from marquee.llm import main_text, preferences, url_filter, warc

PAGES = "page_id long, url string, html string, host string, sha1 string"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "h", "s") for r in rows], PAGES)


def test_archives_round_trip(spark, tmp_path):
    long = "é" * 400_000
    rows = [(1, "http://a/", "x"), (2, None, "x"), (3, "http://c/ d", None), (4, "u", long), (5, "u", ""), (None, "u", "y"), (2, None, "x")]
    index = warc.write_archives(pages(spark, rows), str(tmp_path))
    found = warc.read_archives(index).collect()
    assert len(found) == len(rows)
    for r in found:
        payloads = {(h or "").encode() for i, _, h in rows if i == r.page_id}
        payload = payloads.pop()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        revisit = {1: 2, 3: 5}.get(r.page_id)
        assert (r.record_type, r.refers_to) == (("revisit", revisit) if revisit else ("response", None))
        assert bytes(r.payload) == (b"" if revisit else payload)
    entry = index.where("page_id = 4").first().asDict()
    assert warc.read_record(entry)["payload"].decode() == long
    with open(entry["file"], "rb") as f:
        whole = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
    assert whole.startswith(b"WARC/1.1") and len(list(warc.parse_records(whole))) == index.where(index.file == entry["file"]).count()


def test_archive_keeps_small_payloads_whole(spark, tmp_path):
    index = warc.write_archives(pages(spark, [(1, "u", "x"), (2, "u", "x")]), str(tmp_path), smallest_revisit=2)
    assert {r.record_type for r in warc.read_archives(index).collect()} == {"response"}
    assert warc.read_archives(warc.write_archives(pages(spark, []), f"{tmp_path}/none")).count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site name</header>
<nav><ul><li><a href=/a>Menu one<li><a href=/b>Menu two</ul></nav><!-- <p>no --><script>"</p>"</script>
<div class="cookie-notice">We use cookies</div>
<div class=wrap><article><h1>The  title</h1><p>First &amp; <b>bold</b>est paragraph of some length, with words.
<p>Second&nbsp;paragraph<br>of the article, which also has a <a href=x>link</a> in it.</p>
<div class="share">Share this</div></article>
<section id="comments"><p>Reader says: a long opinion that is not the article at all.</p></section></div>
<footer>All rights</footer>"""


def test_main_text_of_a_page(spark):
    text = (
        "The title First & boldest paragraph of some length, with words. "
        "Second paragraph of the article, which also has a link in it."
    )
    rows = [(1, "u", PAGE), (2, "u", None), (3, None, ""), (4, "u", "plain text < 5"), (5, "u", "<p" * 50_000), (6, "u", "<div>" * 3000 + "deep")]
    found = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(pages(spark, rows)).collect()}
    assert found[1] == (text, len(text))
    assert found[2] == found[3] == ("", 0) and found[4][0] == "plain text < 5" and found[6][0] == "deep"


def test_main_text_keeps_headings_and_short_parts():
    body = "".join(f"<p>Paragraph {i} tells a good deal more about the matter, in many plain words.</p>" for i in range(10))
    text = " ".join(re.findall("<p>(.*?)</p>", body))
    inner = f"<h1>Title</h1><p>A short lead.</p><div>{body}</div><section><p>The end.</p></section>"
    for name in ("article", "main"):
        assert main_text.main_text(f"<body><div><{name}>{inner}</{name}></div></body>") == f"Title A short lead. {text} The end."
    assert main_text.main_text(f"<body><div><h1>Title</h1><div>{body}</div></div></body>") == f"Title {text}"


def test_main_text_in_elements_named_like_boilerplate():
    body = "".join(f"<p>Paragraph {i} tells a good deal more about the matter, in many plain words.</p>" for i in range(10))
    text = " ".join(re.findall("<p>(.*?)</p>", body))
    side = "<div class=sidebar><p>Beside the matter.</p></div>"
    for wrapper in ("class='site-content has-sidebar'", "class=elementor-widget-container", "id=social"):
        for inner, found in ((f"<article>{body}</article>", text), (f"<h1>Title</h1>{body}", f"Title {text}"), (body, text)):
            assert main_text.main_text(f"<body><div {wrapper}>{inner}{side}</div></body>") == found
    comments = f"<div class=comments><article class=comment>{body * 2}</article></div>"
    assert main_text.main_text(f"<body><article>{body}</article>{comments}</body>") == text
    assert main_text.main_text(f"<body><article>{body}<p>On<span class=ad>ad</span>ly.</p></article></body>") == f"{text} Only."


def test_urls_are_judged_by_the_longest_rule(spark):
    rules = [("net", "/", "block"), ("example.net", "/en", "allow"), ("Example.net", "/en/x", "block"), (None, "/", "block")]
    urls = {
        "http://A.Example.NET/english": ("a.example.net", "/english", "example.net/en", "allow"),
        "https://example.net/en/x?q": ("example.net", "/en/x", "example.net/en/x", "block"),
        "http://other.net/": ("other.net", "/", "net/", "block"),
        "http://other.net": ("other.net", "", None, "allow"),
        "http://notnet/#a": ("notnet", "/", None, "allow"),
        "net/": ("", "", None, "allow"),
        "x://net/a\n?b": ("net", "/a\n", "net/", "block"),
    }
    rows = [(i, url, None) for i, url in enumerate([*urls, None])]
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages(spark, rows), listed).collect()}
    assert found == dict(enumerate([*urls.values(), ("", "", None, "allow")]))
    assert url_filter.judge_urls(pages(spark, rows), listed.limit(0)).where("verdict = 'allow'").count() == len(rows)
    assert url_filter.judge_urls(pages(spark, []), listed).count() == 0


def test_preference_pairs_share_their_prompt(spark):
    # Made-up chat turns.
    ddl = "conv_id long, turn int, role string, text string, n int"
    chosen = [(1, 0, "user", "hi", 0), (1, 1, "assistant", "good", 0), (1, 2, "user", "ok", 0), (2, 0, "user", None, 0), (3, 0, None, "x", 0)]
    rejected = [(1, 1, "assistant", "bad!", 0), (1, 0, "user", "hi", 0), (2, 0, "user", None, 0)]
    pairs = preferences.preference_pairs(spark.createDataFrame(chosen, ddl), spark.createDataFrame(rejected, ddl))
    found = {r.conv_id: r for r in pairs.collect()}
    assert found.keys() == {1, 2}
    one = found[1]
    assert one.n_shared_turns == 1 and one.prompt == "<|user|>\nhi<|end|>\n"
    assert [one.chosen[s.start : s.end] for s in one.chosen_trained] == ["good<|end|>\n"]
    assert [one.rejected[s.start : s.end] for s in one.rejected_trained] == ["bad!<|end|>\n"]
    assert (found[2].chosen, found[2].rejected, found[2].n_shared_turns) == ("", "", 1)


STORY = "The council met on Monday and voted for the new bridge over the river, which many had asked for. " * 6


@pytest.mark.parametrize(
    "page",
    [
        f"<form action='/x'><div class=menu><a href=/>Home</a></div><div><h1>Bridge</h1><p>{STORY}</p></div></form>",
        f"<body><article><h1 title=it's>Bridge</h1><p data-x=don't>{STORY}</p></article></body>",
        f"<article><h1>Bridge</h1><p>{STORY}</p></article>"
        f"<section id=comments><article class=comment><p>{'I like it a lot. ' * 9}</p></article><article><p>No!</p></article></section>",
        f"<article><h1>Bridge</h1><p>{STORY}</p><form><label>Your mail</label><input><button>Send</button></form></article>",
    ],
)
def test_wrapped_and_commented_pages_keep_the_article_alone(page):
    assert main_text.main_text(page) == f"Bridge {STORY}".strip()


@pytest.mark.parametrize("tags", ["<div>", "<b>", "<p><table><div>", "<li><span>"])
def test_unclosed_tags_take_little_time(tags):
    start = time.process_time()
    main_text.main_text(tags * 50_000 + STORY)
    assert time.process_time() - start < 10


def test_archives_are_read_by_a_task_for_each_bundle(spark, tmp_path):
    pages = spark.range(0, 40, 1, 8).selectExpr("id as page_id", "'u' as url", "if(id < 4, 'same', repeat(cast(id as string), 50)) as html")
    index = warc.write_archives(pages, str(tmp_path / "archive"))
    records = warc.read_archives(index)
    assert records.rdd.getNumPartitions() == index.select("file").distinct().count() > 1
    assert {(r.page_id, r.record_type, r.refers_to) for r in records.collect()} == {
        (i, "revisit" if i < 3 else "response", 3 if i < 3 else None) for i in range(40)
    }
