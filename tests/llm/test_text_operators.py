"""Extraction, repeats, quality, credentials and licences on small rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from varlake.llm import credentials, decontaminate, licenses, pu_classifier, sentence_spans, templates, weak_supervision
from varlake.llm.html_blocks import parse
from varlake.llm.measures import with_measures

SCHEMA = "doc_id bigint, text string, row string"


def prose(seed: int, words: int = 60) -> str:
    r = random.Random(seed)
    out = ["".join(r.choice("abcdefghiklmnoprstuw") for _ in range(r.randint(2, 8))) for _ in range(words)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(out))


def docs(spark, rows):
    """Documents with one extra column whose name clashes with the operators' own."""
    return spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)


ODD = [(None, None), (None, "a b"), (1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "same text"), (5, "same text"), (6, "z" * 50_000)]


def html(i: int, body: str) -> str:
    return (
        f'<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><div class="sidebar">Side {i}</div>'
        f"<article><h1>Title {i}</h1>{body}<p>Read more on our site</p></article>"
        f'<div id="comments"><p>Nice, reader {i}!</p></div><footer>&copy; us</footer></body></html>'
    )


def test_page_text_without_template_texts(spark):
    rows = [(i, "http://a.example/x", html(i, f"<p>{prose(i)}<br>A &amp; B</p><script>'</p>'</script>")) for i in range(12)]
    rows += [(20, "http://b.example/", "<p>Only <b>bo</b>ld<p>Two  &lt;"), (21, None, None), (22, "x", ""), (23, "http://b.example", "1 < 2 <3")]
    found = {r.page_id: r for r in templates.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found[3].text == f"Title 3\n{prose(3)} A & B"
    assert found[3].n_chars == len(found[3].text)
    assert found[20].text == "Only bold\nTwo <"
    assert found[21].text == found[22].text == ""
    assert found[23].text == "1 < 2 <3"


@pytest.mark.parametrize("body", ["single no-sidebar", "sidebar", "sticky header"])
@pytest.mark.parametrize("around", ["content with-sidebar", "share", "nav wrapper"])
@pytest.mark.parametrize("article", ["", "post has-nav", "post share"])
def test_names_around_the_article_do_not_hide_it(body, around, article):
    page = html(1, f"<p>{prose(1)}</p>").replace("<body>", f'<body class="{body}">').replace("<article>", f'<div class="{around}"><article class="{article}">')
    page = page.replace("</article>", '</article><div class="comments"><article class="comment"><p>Reader text</p></article></div></div>')
    assert templates.main_text(parse(page)[0], set()) == f"Title 1\n{prose(1)}\nRead more on our site"


@pytest.mark.parametrize(
    "before,after",
    [
        ('<h2 id="related-work">', "</h2>"),
        ('<h2 id="social-security">', "</h2>"),
        ('<section id="related-work">', "</section>"),
        ('<div class="table-widget">', "</div>"),
        ("<p><math><mi>", "</mi></math></p>"),
    ],
)
def test_names_made_from_headings_do_not_hide_article_text(before, after):
    page = html(1, f"<p>{prose(1)}</p>{before}Own words{after}")
    assert templates.main_text(parse(page)[0], set()) == f"Title 1\n{prose(1)}\nOwn words\nRead more on our site"


@pytest.mark.parametrize("aside", ['div class="share-buttons"', 'div id="related-posts"', 'section class="newsletter"', "form", 'div class="ad"', 'section id="comments"', 'div class="post-navigation"'])
def test_asides_inside_an_article_are_left_out(aside):
    page = html(1, f"<p>{prose(1)}</p><{aside}><p>Not the article</p></{aside.split()[0]}>")
    assert templates.main_text(parse(page)[0], set()) == f"Title 1\n{prose(1)}\nRead more on our site"


def test_a_form_around_the_whole_page_keeps_its_article():
    page = html(1, f"<p>{prose(1)}</p><form>Your mail</form>").replace("<body>", '<body><form id="aspnet">').replace("</body>", "</form></body>")
    assert templates.main_text(parse(page)[0], set()) == f"Title 1\n{prose(1)}\nRead more on our site"
    old = f'<form><div class="menu">Home</div><div class="content"><p>{prose(2)}</p></div></form>'
    assert templates.main_text(parse(old)[0], set()) == prose(2)
    assert parse("<form><p>Name</p></form>")[0] == []


def test_copies_on_one_host_keep_their_text(spark):
    rows = [(i, "http://a.example/x", html(1, f"<p>{prose(1)}</p>")) for i in range(12)]
    found = templates.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.text for r in found} == {f"Title 1\n{prose(1)}\nRead more on our site"}


def test_repeated_passage_stays_at_its_first_place(spark):
    passage = prose(99, 54)
    rows = [(1, f"{prose(1)}\n{passage} {prose(2)}"), (2, f"{prose(3)}\n{passage} {prose(4)}"), (3, prose(5))]
    found = {r.doc_id: r for r in sentence_spans.without_repeats(docs(spark, rows)).collect()}
    assert found[1].text == rows[0][1] and found[3].text == rows[2][1]
    assert found[2].text == f"{prose(3)}\n{prose(4)}"
    odd = sentence_spans.without_repeats(docs(spark, ODD)).collect()
    assert Counter((r.doc_id, r.text) for r in odd) == Counter(ODD)


def test_repeated_sentence_as_long_as_a_passage_is_removed(spark):
    long = prose(7, 40).replace(".", "")
    rows = [(1, long), (2, long), (3, f"{prose(8, 54)} {long}.\n{prose(9)}"), (4, f"{prose(10, 54)} {long}.\n{prose(11)}"), (5, "a b c."), (6, "a b c.")]
    found = {r.doc_id: r for r in sentence_spans.without_repeats(docs(spark, rows)).collect()}
    assert (found[1].text, found[2].text, found[3].text) == (long, "", rows[2][1])
    assert long not in found[4].text and found[4].text.endswith(prose(11))
    assert found[5].text == found[6].text == "a b c."


def test_repeated_passage_without_blanks_between_words_is_removed(spark):
    def han(seed: int, sentences: int) -> str:
        r = random.Random(seed)
        return "".join("".join(chr(r.randrange(0x4E00, 0x9F00)) for _ in range(15)) + "。" for _ in range(sentences))

    r = random.Random(5)
    thai = "".join(chr(r.randrange(0x0E01, 0x0E2E)) for _ in range(120))
    rows = [(1, han(1, 6)), (2, han(1, 6)), (3, han(2, 2) + han(3, 4) + han(4, 2)), (4, han(5, 2) + han(3, 4) + han(6, 2)), (5, thai), (6, thai)]
    rows += [(7, han(7, 2)), (8, han(7, 2))]
    found = {r.doc_id: r.text for r in sentence_spans.without_repeats(docs(spark, rows)).collect()}
    assert found == dict(rows) | {2: "", 4: han(5, 2) + han(6, 2), 6: ""}


def test_measures_count_repeated_words(spark):
    text = "a b c d e f a b c d e g\nx y\nx y\n#$"
    row = with_measures(docs(spark, [(1, text)])).first()
    assert (row.n_words, row.n_repeat_words, row.n_dup_lines, row.n_symbols) == (17, 10, 1, 2)


def test_quality_rules_reject_junk_and_keep_prose(spark):
    good = [(i, prose(i)) for i in range(60)]
    junk = [(100 + i, " ".join(w + "$$$" for w in prose(200 + i).split())) for i in range(10)]
    found = {r.doc_id: r for r in weak_supervision.judged(docs(spark, good + junk)).collect()}
    assert all(found[i].kept for i, _ in good) and not any(found[i].kept for i, _ in junk)
    kept = weak_supervision.good_documents(docs(spark, good + junk))
    assert kept.columns == ["doc_id", "text", "row"] and kept.count() == len(good)
    assert not any(r.kept for r in weak_supervision.judged(docs(spark, ODD)).collect())
    assert weak_supervision.judged(docs(spark, ODD).limit(0)).count() == 0


def test_classifier_on_held_out_labels(spark):
    rows = [(i, prose(i) if i % 4 else " ".join(w + " |" for w in prose(i).split())) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 2)], "doc_id bigint, quality int")
    found = [r for r in pu_classifier.scored(docs(spark, rows), labels).collect() if r.held_out]
    assert len(found) > 50
    assert sum(r.predicted == int(r.doc_id % 4 > 0) for r in found) >= 0.95 * len(found)
    assert pu_classifier.scored(docs(spark, ODD), labels.limit(0)).select("score").distinct().first().score == 0.5


@pytest.mark.parametrize("edits", [0, 3])
def test_benchmark_item_is_found_despite_edits(spark, edits):
    item = prose(7, 40)
    text = list(item)
    for k in range(edits):
        text[20 + 60 * k] = "q"
    rows = [(1, f"{prose(1)} {''.join(text)} {prose(2)}"), (2, prose(3)), (3, item[: len(item) // 2])]
    items = spark.createDataFrame([(5, item), (6, None), (7, "short")], "item_id int, text string")
    found = decontaminate.contaminated(docs(spark, rows + ODD), items).collect()
    assert [(r.doc_id, r.item_id, r.edits) for r in found] == [(1, 5, edits)]
    assert decontaminate.contaminated(docs(spark, rows), items.limit(0)).count() == 0


def test_benchmark_items_of_one_wording_are_found(spark):
    wording = prose(7, 40)
    items = [(i, f"{wording} {i}{i}") for i in range(10, 22)] + [(i, prose(8, 40)) for i in range(30, 42)]
    edited = wording[:50] + "q" + wording[51:110] + "q" + wording[111:]
    rows = [(1, f"{prose(1)} {edited} 1515 {prose(2)}"), (2, f"{prose(3)} {prose(8, 40)} {prose(4)}")]
    found = decontaminate.contaminated(docs(spark, rows), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert (1, 15, 2) in {(r.doc_id, r.item_id, r.edits) for r in found}
    assert sorted((r.item_id, r.edits) for r in found if r.doc_id == 2) == [(i, 0) for i in range(30, 42)]


def test_benchmark_item_with_words_lost_or_added_at_the_ends_of_a_document(spark):
    item = prose(7, 40)
    words = item.split()
    less, more = " ".join(words[:3] + words[4:]), " ".join([*words[:36], "qq", *words[36:]])
    texts = [f(t) for t in (less, more) for f in (str, lambda t: f"{t} {prose(1)}", lambda t: f"{prose(2)} {t}")]
    items = spark.createDataFrame([(5, item)], "item_id int, text string")
    found = decontaminate.contaminated(docs(spark, list(enumerate(texts))), items).collect()
    lost = len(words[3].strip(".")) + 1
    assert {r.doc_id: r.edits for r in found} == {0: lost, 1: lost, 2: lost, 3: 3, 4: 3, 5: 3}


def test_short_benchmark_items_are_found_as_whole_words(spark):
    items = [(1, "What is the capital of Australia?"), (2, "二加二等于几"), (3, "2 + 2"), (4, "澳大利亚的首都是哪一座城市请回答"), (5, "?!")]
    rows = [
        (1, f"{prose(1)} What is the capital of Australia? {prose(2)}"),
        (2, "请问二加二等于几呢"),
        (3, "2 + 2"),
        (4, "12 + 2 and 2 + 23, somewhat is the capital of Australia"),
        (5, "问题澳大利亚的首都是哪一座城市请回答吧"),
        (6, "What is the capital of Austria?"),
    ]
    found = decontaminate.contaminated(docs(spark, rows), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 1, 0), (2, 2, 0), (3, 3, 0), (5, 4, 0)]


def test_credentials_need_their_other_part(spark):
    # Made-up credentials.
    value = "aB3dE5gH7jK9mN1pQ3sT5vW7"
    rows = [(1, f"user = bob\n{value}"), (2, value), (3, "user = bob"), (4, 'api_key: "abcabcabcabc" x'), (5, "password: secret: abcdefghijklmnop")]
    found = {r.doc_id: r for r in credentials.credentials(docs(spark, rows)).collect()}
    assert found[1].spans == "user:0:10,opaque:11:35"
    assert found[2].spans == found[3].spans == found[5].spans == ""
    assert (found[4].n_assign, found[4].spans) == (1, "assign:0:22")
    clean = {r.doc_id: r.text for r in credentials.without_credentials(docs(spark, rows)).collect()}
    assert clean[4] == '[credential]" x' and clean[3] == rows[2][1]
    assert credentials.without_credentials(docs(spark, ODD)).exceptAll(docs(spark, ODD)).count() == 0


def test_usual_notice_gives_version_and_places(spark):
    notice = (
        "GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or "
        "(at your option) any later version."
    )
    rows = [(1, notice.format("", 3)), (2, notice.format("Lesser ", "2.1")), (3, "x y " + notice.format("", 2).split(" of the")[0]), (4, "CC BY a b. " * 3)]
    found = {r.doc_id: r for r in licenses.license_notices(docs(spark, rows)).collect()}
    assert [found[i].labels for i in (1, 2, 3)] == ["gpl,gpl-3.0-or-later", "gpl,lgpl-2.1-or-later", "gpl,gpl-2.0"]
    assert [(found[i].n_base, found[i].first_word, found[i].last_word) for i in (1, 2, 3, 4)] == [(1, 1, 1), (1, 2, 2), (1, 3, 3), (3, 0, 8)]


def test_licence_inside_another_is_dropped(spark):
    rows = [(1, "Under the GNU General Public License, version 3 or later. All rights reserved"), (2, "cc-by CC BY-NC 4.0"), (3, None)]
    found = {r.doc_id: r for r in licenses.license_notices(docs(spark, rows)).collect()}
    assert (found[1].labels, found[1].first_word, found[1].last_word) == ("gpl,gpl-3.0-or-later,reserved", 3, 10)
    assert (found[2].n_words, found[2].n_base, found[2].labels) == (7, 2, "cc-by,cc-by-nc-4.0")
    assert (found[3].n_words, found[3].first_word, found[3].score) == (0, None, 0.0)
    assert licenses.license_notices(docs(spark, ODD)).where(F.col("labels") != "").count() == 0
