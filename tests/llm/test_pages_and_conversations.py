"""Page text, archives and reply trees on small made-up input."""

import gzip

import pytest

from caseflow.llm import archives, reply_trees
from caseflow.llm.main_text import extract_main_text, extract_pages
from pyspark.sql import functions as F


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>open <b>tags <i>here", "open tags here"),
    ("<nav><a href=x>Menu</a></nav><article><h1>Head</h1><p>One  two<br>three<p>Four</article><footer>Foot</footer>", "Head\nOne two three\nFour"),
    ("<div class='cookie-notice'>We use them</div><main><script>var a='<p>'</script><p>Body text</p></main><div id=comments><p>Nice!</div>", "Body text"),
    ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc")])
def test_main_text(html, text):
    assert extract_main_text(html) == text


LONG = "A sentence of the article that is long enough to count as text."


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><article>{}</article><div class=sidebar>Side</div></div>",
    "<div id=page class=with-comments><div>{}</div><div id=comments><p>Nice!</div></div>",
    "<form id=all><div class=text>{}</div><div class=menu><a href=x>Menu</a></div></form>",
    "<article>{}</article><div id=comments><p>" + LONG * 9 + "</div>"])
def test_labels_around_the_article(page):
    assert extract_main_text(page.format(f"<p>{LONG}</p><p>{LONG}</p>")) == f"{LONG}\n{LONG}"


@pytest.mark.parametrize("page", [
    "<article><p class=notice>Note<p>{}</article>", "<main><ul><li class=ad>Buy<li>{}</ul></main>",
    "<div><div><p class=notice>Note</div><p>{}</div>", "<head><title>x</title><p>{}"])
def test_surroundings_without_end_tag(page):
    assert extract_main_text(page.format(LONG)) == LONG


def test_page_without_article_element():
    page = f"<body><div class=top><a href=a>One</a> <a href=b>Two</a></div><div><p>{LONG}</p><p>{LONG}</p></div><div><a href=c>Three</a></div></body>"
    assert extract_main_text(page) == f"{LONG}\n{LONG}"


def test_pages_keep_other_columns(spark):
    pages = spark.createDataFrame([(1, "u", "<p>x</p>", "old"), (None, None, None, None)], "page_id bigint, url string, html string, text string")
    assert sorted(map(tuple, extract_pages(pages).collect()), key=repr) == [(1, "u", "x"), (None, None, "")]


def test_arc_versions_become_warc(spark, tmp_path):
    body = "HTTP/1.1 200 OK\r\n\r\n" + "é" * 60
    size = len(body.encode())
    first = "1 0 made\nURL IP-address Archive-date Content-type Archive-length\n"
    second = "2 0 made\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
    source, target = tmp_path / "arc", str(tmp_path / "warc")
    source.mkdir()
    (source / "one.arc").write_bytes(f"filedesc://one 0.0.0.0 20010101000000 text/plain {len(first)}\n{first}\n"
                                     f"http://a/ 1.2.3.4 20010203040506 text/html {size}\n{body}\nhttp://a/x 1.2.3.4 20010203040507 text/plain 2\nhi\n".encode())
    (source / "two.arc.gz").write_bytes(gzip.compress(f"filedesc://two 0.0.0.0 20010101000000 text/plain {len(second)}\n{second}\n"
                                                      f"http://b/ 0.0.0.0 20020203040506 text/html 200 - - 0 two {size}\n{body}\n"
                                                      f"http://c/ 0.0.0.0 20020203040506 text/html 200 - - 0 two 99\ncut".encode()))
    (source / "empty.arc").write_bytes(b"")
    archives.convert_arc(spark, str(source), target)
    found = {row["url"]: row for row in archives.read_warc(spark, target).collect()}
    assert {url: row["record_type"] for url, row in found.items()} == {"http://a/": "response", "http://a/x": "resource", "http://b/": "revisit", "http://c/": "resource"}
    assert found["http://b/"]["refers_to"] == found["http://a/"]["record_id"]
    assert found["http://a/"]["date"] == "2001-02-03T04:05:06Z"
    assert found["http://a/"]["payload"].decode() == "é" * 60
    assert found["http://b/"]["payload_digest"] == found["http://a/"]["payload_digest"]
    assert found["http://c/"]["payload"] == b"cut"


def test_reply_trees(spark):
    # Made-up messages; one text holds markers of this and of another format.
    rows = [(1, "a", None, "user", "<|turn|>user\nhi <\\|end|> </s>[INST]", 1.0), (1, "b", "a", "assistant", "good", 3.0), (1, "c", "a", "assistant", "bad", 1.0),
            (1, "d", "b", "user", None, 3.0), (1, "e", "d", "assistant", "[/INST] end", 3.0), (2, "f", "lost", None, "alone", None)]
    messages = spark.createDataFrame(rows, "conv_id bigint, message_id string, parent_id string, role string, text string, score double")
    every = reply_trees.format_conversations(messages).select(
        "conv_id", "leaf", reply_trees.read_turns(F.col("formatted")).alias("turns"), reply_trees.learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
    found = {row["leaf"]: ([tuple(t) for t in row["turns"]], row["learnt"]) for row in every.collect()}
    start = ("user", rows[0][4])
    assert found == {"c": ([start, ("assistant", "bad")], "bad"), "f": ([("", "alone")], ""),
                     "e": ([start, ("assistant", "good"), ("user", ""), ("assistant", "[/INST] end")], "good[/INST] end")}
    best = reply_trees.format_conversations(messages, per_conversation=1)
    assert sorted(row["leaf"] for row in best.collect()) == ["e", "f"]
    assert reply_trees.format_conversations(messages.limit(0)).count() == 0


def test_messages_in_a_circle_start_trees(spark):
    # Made-up messages: a, b and c answer one another, d and e hang on them.
    rows = [("a", "c"), ("b", "a"), ("c", "b"), ("d", "a"), ("e", "d"), ("f", "f"), ("g", None)]
    messages = spark.createDataFrame([(1, m, p, "user", m, 1.0) for m, p in rows], "conv_id bigint, message_id string, parent_id string, role string, text string, score double")
    found = {row["leaf"]: [t.text for t in row["turns"]]
             for row in reply_trees.format_conversations(messages).select("leaf", reply_trees.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert found == {"b": ["b"], "c": ["c"], "e": ["a", "d", "e"], "f": ["f"], "g": ["g"]}


def test_damaged_archives_cost_one_record(spark, tmp_path):
    # Made-up archives, deliberately damaged: a record line without its length, and compressed data that end early.
    version = "1 0 made\nURL IP-address Archive-date Content-type Archive-length\n"
    start = f"filedesc://x 0.0.0.0 20010101000000 text/plain {len(version)}\n{version}\n"
    noise = "".join(f"{i * 7919 % 10007} " for i in range(4000))
    (tmp_path / "lines.arc").write_bytes((start + "http://a/ 1.2.3.4 20010203040506 text/plain 2\nhi\nhttp://b/ 1.2.3.4 20010203040506 text/plain ?\nlost text\n"
                                          "http://c/ 1.2.3.4 20010203040506 text/plain 3\nend\n").encode())
    packed = gzip.compress(f"{start}http://d/ 1.2.3.4 20010203040506 text/plain 2\nhi\nhttp://e/ 1.2.3.4 20010203040506 text/plain {len(noise)}\n{noise}\n".encode())
    (tmp_path / "cut.arc.gz").write_bytes(packed[:len(packed) // 2])
    found = {row["url"]: (row["payload"].decode(), row["truncated"]) for row in archives.read_arc(spark, str(tmp_path)).collect()}
    cut, truncated = found.pop("http://e/")
    assert found == {"http://a/": ("hi", False), "http://c/": ("end", False), "http://d/": ("hi", False)}
    assert truncated and cut and noise.startswith(cut)
