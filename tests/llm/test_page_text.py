"""The pages are made up for the tests, some of them deliberately malformed."""

from __future__ import annotations

from airmart.llm.page_text import main_texts, parse

SCHEMA = "page_id bigint, url string, html string, host string, templates string, text string"


def text(html: str | None) -> str:
    return parse(html)[0]


def test_article_without_its_surroundings():
    assert text("""<!DOCTYPE html><html><head><title>T</title><style>p{}</style><body class="has-sidebar">
      <header>Site</header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">Accept</div>
      <article><header><h1>Head &amp; tail</h1></header><p>One\n  two<br>three <b>four</b>&nbsp;!
      <p>Five<div class="ad">Buy</div><p hidden>No<p>Six<aside>Side</aside><form>Name <input></form>
      <script>var x = "</p>";</script><section id="comments"><article>Reader</article></section>
      </article><footer>&copy; Us</footer></body></html>""") == (
        "Head & tail\n\nOne two three four !\n\nFive\n\nSix")


def test_pages_without_article_and_malformed_pages():
    assert text("<body><div id=siteMenu>x</div><div>A<div>B</div>C</div></p></div>D") == "A\n\nB\n\nC\n\nD"
    assert text("""<div>Top</div><div role="main"><header><h1>Title</h1></header><p>Body
      <p style="display: none">Hidden</div><p>Bottom""") == "Title\n\nBody"
    assert text("plain &lt;text&gt;") == "plain <text>"
    assert text("<p>open <i>never closed <table><tr><td>1<td>2") == "open never closed\n\n1\n\n2"
    assert text("<head><meta charset=x><body>seen") == "seen"
    assert [text(x) for x in (None, "", "  ", "<", "<p></p>")][:3] == ["", "", ""]


def test_left_out_words_do_not_end_a_block():
    assert text("<p>Hello <script>x</script>world<input><button><div>Buy</div></button>!</p>") == "Hello world!"
    assert text("<p>One <span class=share>Share</span>two<svg/> three") == "One two three"
    assert text("<p>Never <span class=share>closed</p><p>Next</p>") == "Never\n\nNext"
    assert text("<div>A<script>1</script><p>B</p><select><option>C</select>D</div>") == "A\n\nB\n\nD"


def test_a_form_around_the_page_is_kept():
    assert text("<form>Log in<article><p>Story<form>Vote</form></article>Send</form>") == "Story"
    assert text("<form>Log in<input></form><p>Story") == "Story"
    assert text("<section id=comments><form><article>Reader</article></form></section><p>Story") == "Story"


def test_recurring_boxes_are_removed_per_host(spark):
    def page(i: int, host: str) -> tuple:
        box = "<div><p>Our other offers</p></div>"
        shared = "<blockquote>A quotation</blockquote>"
        return (i, f"https://{host}/{i}", f"<div><p>Story {i}</p>{shared if i % 7 == 0 else ''}</div>{box}",
                "h", "t", "x")

    rows = [page(i, "Big.example") for i in range(20)] + [page(i, "small.example") for i in (50, 51)]
    # Copies of one page are no evidence for a template.
    rows += [(60 + i, f"http://copies.example/{i}", "<div>Whole</div><div>story</div>", "h", "t", "x")
             for i in range(9)]
    rows += [(90, None, "<div>No address</div>", "h", "t", "x"), (91, "x", None, "h", "t", "x"), rows[0]]
    pages = spark.createDataFrame(rows, SCHEMA)
    found = main_texts(pages, min_pages=5)
    assert found.columns == ["page_id", "url", "text"]
    got = {r.page_id: r.text for r in found.collect()}
    assert found.count() == len(rows)
    assert got[3] == "Story 3" and got[7] == "Story 7\n\nA quotation"
    assert got[50] == "Story 50\n\nOur other offers"
    assert got[60] == "Whole\n\nstory" and got[90] == "No address" and got[91] == ""
    assert main_texts(pages.limit(0)).count() == 0
