"""Secrets, benchmark leaks, line rules, quality scores and page text.

Every credential here is made up for the test.
"""

import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from commitlake.llm import lines, pages, quality, secrets, templates
from tests.llm.rows import collected, documents, key


def test_scan_equals_plain_expressions_over_the_whole_text():
    pick = random.Random(1)
    bits = ["token", "Api_Key", "secret", "passwd", "=", ":", " ", '"', "AKIA", "AKIAABCDEFGH", "0123", "deadbeefdeadbeef", "é", "\n", "abc123", "secretoken"]
    for _ in range(4000):
        text = "".join(pick.choice(bits) for _ in range(pick.randrange(25)))
        wanted = [(m.start(), "assign", m.end()) for m in secrets._ASSIGN.finditer(text) if len(m[2]) >= 6]
        wanted += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        wanted += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert secrets.scan(text) == sorted(wanted, key=lambda s: (s[0], secrets.KINDS.index(s[1])))


def test_tokens_with_a_checksum_count_only_if_it_fits(spark):
    body = "a1B2c3D4e5" * 3
    good, bad = f"ghp_{body}{secrets.checksum(body)}", f"npm_{body}000000"
    docs = spark.createDataFrame([(1, f"x {good} y {bad}", 9), (2, None, None), (3, "", 0)], "doc_id long, text string, n_chars int")
    assert {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in secrets.find_secrets(docs).collect()} == {1: ["github"], 2: [], 3: []}
    assert secrets.redact(docs).where("doc_id = 1").first()["text"] == f"x [secret] y {bad}"


def test_questions_with_other_values_are_found_if_the_values_correspond(spark):
    ask = "Well: {0} has {1} kg of apples and gives {2} 3 kg of them, so how much does {3} keep?"
    texts = [ask.format("Tom", 12, "Ann", "Tom"), ask.format("Tom", 12, "Ann", "Bob"), "Tom has apples", None, ""]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)] + [(None, texts[0], 0)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, ask.format("Max", 5, "Eve", "Max")), (8, None), (9, "too short")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in templates.find_contaminated(docs, items).collect()} == {(0, 7), (None, 7)}
    kept = templates.drop_contaminated(docs, items)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 4] and kept.columns == docs.columns
    assert templates.find_contaminated(docs, items.limit(0)).count() == templates.find_contaminated(docs.limit(0), items).count() == 0


def test_copies_are_found_whatever_single_word_was_changed(spark):
    first = "The river runs past 9 old mills and under a stone bridge before it turns"
    item = f"{first} north. The valley then opens to a wide plain with 9 farms and some orchards"
    texts = [item.replace("The valley", "This valley"), item.replace("9 farms", "10 farms"), f"{first} south"]
    short = "The river runs past old mills and The valley opens to a wide green plain below"
    texts += [short.replace("The valley", "This valley")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = templates.find_contaminated(docs, spark.createDataFrame([(1, item), (2, short)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["n_changed"]) for r in found} == {(0, 1, 1), (1, 1, 1), (2, 1, 0), (3, 2, 1)}


def test_questions_with_longer_names_are_found(spark):
    ask = "On one day {0} picks {1} ripe apples from the old tree and then {2} gives {3} of them away to a friend"
    docs = spark.createDataFrame([(1, ask.format("Mary Ann", 9, "Mary Ann", 4)), (2, ask.format("Mary Ann", 9, "Eve Lee", 4))], "doc_id long, text string")
    items = spark.createDataFrame([(7, ask.format("Tom", 12, "Tom", 5)), (8, "Old Mill Road Is Closed from now on for Heavy Trucks And Buses")], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in templates.find_contaminated(docs, items).collect()] == [(1, 7)]
    title = docs.limit(1).selectExpr("3L AS doc_id", "'Old Mill Road Is Closed from now on for Heavy Trucks And Buses' AS text")
    assert [(r["doc_id"], r["item_id"], r["n_words"]) for r in templates.find_contaminated(title, items).collect()] == [(3, 8, 13)]


def test_items_of_any_length_are_found_word_for_word(spark):
    items = ["What is the capital of ancient Lydia?", "Ann Lee met Bob Ray on 5 May 1999 in Rome Italy", "Sardis", "Why?", "...", ""]
    texts = [
        "They asked: what is the capital of ancient Lydia? Sardis.",
        "What is the capital of modern Lydia?",
        "So Ann Lee met Bob Ray on 5 May 1999 in Rome Italy again",
        "So Ann Lee met Bob Ray on 6 May 1999 in Rome Italy again",
        "why",
    ]

    def plain(text):
        return [w for w in (w.strip(".?:").lower() for w in text.split()) if w]

    wanted = {
        (d, i)
        for d, text in enumerate(map(plain, texts))
        for i, item in enumerate(map(plain, items))
        if item and any(text[k : k + len(item)] == item for k in range(len(text)))
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in templates.find_contaminated(docs, table).collect()} == wanted
    assert sorted(r["doc_id"] for r in templates.drop_contaminated(docs, table).collect()) == [1, 3, 4]


def line_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    filled = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    times = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    again = {j for k in range(len(words) - 2) if times[tuple(words[k : k + 3])] > 1 for j in range(k, k + 3)}
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(filled) - len(set(filled)), len(again), failed


def test_line_statistics_equal_brute_force(spark):
    docs = documents(spark)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = lines.clean_lines(docs).select("doc_id", *names).collect()
    assert Counter((key(r[0]), *r[1:]) for r in got) == Counter((i, *line_statistics(t)) for i, t in collected(docs))


def test_navigation_and_notices_go_and_prose_stays(spark):
    prose = " ".join(f"Word{k} goes{k} on to thing{k} number {k * 7}." for k in range(12))
    menu = "\n".join(f"Home{k} | About{k} | Products{k} | Contact{k} | News{k}" for k in range(20))
    docs = spark.createDataFrame([(1, prose + "\nAll rights reserved."), (2, menu + "\n" + prose[:60])], "doc_id long, text string")
    first, second = lines.clean_lines(docs).orderBy("doc_id").collect()
    assert first["kept"] and first["cleaned"] == prose and not second["kept"] and not second["base_failed"]


def test_only_whole_notices_and_links_are_boilerplate(spark):
    stay = ["A new design in oak", "The catalog in room 3", "She baked a cookie.", "A mill powered by water.", "They sign in ink.", "NASA MET ESA AGAIN."]
    go = ["Sign in", "Log in / Sign up", "Alle Rechte vorbehalten.", "© 2020 Tous droits réservés", "Leer más »", "This site uses cookies.", "Released under the MIT License.", "BUY IT NOW!!"]
    rows = spark.createDataFrame([(x,) for x in stay + go], "line string")
    assert {r["line"] for r in rows.where(lines.line_fails(F.col("line"))).collect()} == set(go)


def test_plain_menu_lines_go_and_headings_stay(spark):
    menu = "\n".join(f"Our offers for winter{k}\nPlaces near town{k}\nnews" for k in range(20))
    prose = "A heading\nAnd one below it\n" + "\n".join(f"Word{k} goes{k} on to thing{k}, and number {k * 7} is last." for k in range(12))
    thai = "\n".join(f"\u0e2a\u0e27\u0e31\u0e2a\u0e14\u0e35{k} \u0e04\u0e23\u0e31\u0e1a{k} \u0e44\u0e17\u0e22{k}" for k in range(20))
    docs = spark.createDataFrame([(1, menu), (2, prose), (3, thai), (4, prose + "\n" + "\n".join(menu.split("\n")[:4]))], "doc_id long, text string")
    got = {r["doc_id"]: r for r in lines.clean_lines(docs).collect()}
    assert {k: (r["base_failed"], r["kept"]) for k, r in got.items()} == {1: (False, False), 2: (False, True), 3: (False, True), 4: (False, True)}
    assert got[1]["cleaned"] == "" and got[2]["cleaned"] == got[4]["cleaned"] == prose


def test_quality_is_learned_and_holds_on_unseen_documents(spark):
    pick = random.Random(3)
    words = "river stone walks under green light where old trees bend".split()
    rows = []
    for k in range(400):
        good = k % 4 > 0
        text = " ".join(pick.choice(words) + ("" if good else pick.choice(["###", "$$$"])) for _ in range(pick.randrange(20, 80)))
        rows.append((k, text, 1 if good else 0))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", 1)], "doc_id long, text string, quality int")
    model = quality.train(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    unseen = quality.score(table, model).join(table, "doc_id").where(quality.held_out(F.col("doc_id")) & (F.col("doc_id") < 900)).collect()
    assert len(unseen) > 40 and all((r["score"] >= 0.3) == (r["quality"] == 1) for r in unseen)
    assert quality.keep_good(table, model).columns == table.columns and quality.score(table, model).count() == 402
    assert 0 <= quality.score(table, quality.train(table, table.limit(0))).first()["score"] <= 1


def test_page_text_is_the_article_without_template_text(spark):
    page = (
        '<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We set cookies</div>'
        '<article><h1>Title {0} &amp; more</h1><p class="by">Written by our staff</p><p>Body\n <b>of</b> page&nbsp;{0}<br>goes on<form>Your name</form>'
        '<section id="comments"><p>Nice!</p></section></article><aside>Other</aside><footer>F</footer></body></html>'
    )
    rows = [(k, f"http://a.example/{k}", page.format(k)) for k in range(12)] + [(50, "http://b.example/", page.format(50)), (51, None, None), (52, "no url", "plain &lt;text&gt;")]
    got = {r["page_id"]: r["text"] for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title 3 & more\nBody of page 3 goes on"
    assert got[50] == "Title 50 & more\nWritten by our staff\nBody of page 50 goes on"
    assert got[51] == "" and got[52] == "plain <text>"


def test_wrappers_and_closed_icons_hide_no_article():
    article, teaser = "<article><p>The whole long story</p></article>", "<article><p>Teaser</p></article>"
    for around in ("<div class='site has-sidebar'>{}</div>", "<div class='sidebar-right'>{}</div>", "<form>{}</form>", "<svg class='icon' />{}<svg></svg>"):
        assert pages.main_text(pages.parse(around.format(article))[0]) == "The whole long story"
        assert pages.main_text(pages.parse(around.format("<main>Main part</main>"))[0]) == "Main part"
    assert pages.main_text(pages.parse("<div class='no-sidebar'><p>Text</p><div class='sidebar'>Links</div></div>")[0]) == "Text"
    assert pages.main_text(pages.parse(f"<aside>{teaser}</aside><div>A story in a plain element</div>")[0]) == "A story in a plain element"
    assert pages.main_text(pages.parse(f"<aside>{teaser}</aside>{article}")[0]) == "The whole long story"


def test_only_names_of_furniture_hide_text():
    parts = "<div class='post-header'><h1>Title</h1></div><div class='share-price'>Up</div><div class='comment-on-law'>Law</div>"
    article = f"<article>{parts}<div class='comments-list'>Nice!</div><div class='share-box'>Send</div></article>"
    assert pages.main_text(pages.parse(article)[0]) == "Title\nUp\nLaw"


PLAIN = (
    "<body><div class='a'><p>Home</p></div><div class='x'><p>Recent: {1}</p></div><div class='b'><h1>Title {0}</h1></div><div class='c'><p>By staff {0}</p></div>"
    "<div id='post-{0}'>{2}</div><div class='y'>{3}</div></body>"
)


def plain_page(k):
    story = "".join(f"<p>Part {n} of the long story {k}</p>" for n in range(1 + k % 3))
    return PLAIN.format(k, "ever so new " * (k % 2 + 1), story, "".join(f"<div class='z'>said reader {k} {n}</div>" for n in range(k % 3)))


@pytest.mark.parametrize("count", [2, 5, 14])
def test_plain_hosts_lose_side_columns_and_comments(spark, count):
    rows = [(k, f"http://c.example/{k}", plain_page(k)) for k in range(count)]
    got = {r["page_id"]: r["text"] for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: "\n".join([f"Title {k}", f"By staff {k}", *(f"Part {n} of the long story {k}" for n in range(1 + k % 3))]) for k in range(count)}


def test_templates_equal_those_of_whole_occurrence_vectors(spark):
    rows = [(h, plain_page(k)) for h, some in (("a", range(3)), ("b", range(12)), ("c", [1]), ("d", [1, 1]), ("e", [])) for k in some]
    wanted = {}
    for host in "abcde":
        parsed = [pages.parse(x) for x in {page for h, page in rows if h == host}]
        vectors = {}
        for k, (blocks, elements) in enumerate(parsed):
            for token in [("text", b.token) for b in blocks] + [("section" if s else "leaf", e) for e, s in elements]:
                vectors.setdefault(token, [0] * len(parsed))[k] += 1
        filled = {tuple(v) for (kind, _), v in vectors.items() if kind != "text"}
        root = (1,) * len(parsed)
        valid = {t: tuple(v) for t, v in vectors.items() if tuple(v) == root or (sum(v) >= 10 and tuple(v) in filled)}
        if len(parsed) > 1:
            texts = {t for (kind, t), v in valid.items() if kind == "text" and sum(v) >= 10}
            fixed = {t for (kind, t), v in valid.items() if kind == "text" and v == root}
            wanted[host] = (texts, fixed, {t for (kind, t) in valid if kind == "section"})
    found = pages.site_templates(spark.createDataFrame(rows, "host string, html string")).collect()
    assert {r["host"]: (set(r["texts"]), set(r["fixed"]), set(r["sections"])) for r in found} == wanted


def test_an_empty_table_has_no_page_text(spark):
    assert pages.extract(spark.createDataFrame([], "page_id long, url string, html string, host string, slot long")).count() == 0


@pytest.mark.parametrize("part", ["<td>", "<div>x", "</div>", "<b ", "<div x='", '<p a="', "<!x", "<?", "</", "<", "<a href='x\">", "<script>", "</script ", "class=", "id='"])
def test_malformed_pages_take_time_in_proportion(part):
    begun = time.process_time()
    pages.parse("<div><p>Text</p>" + part * (500_000 // len(part)))
    assert time.process_time() - begun < 5


def test_a_stray_quote_stays_in_its_tag():
    blocks, _ = pages.parse("<p don't>One</p><p title=\"a>b\">Two</p>")
    assert [b.text for b in blocks] == ["One", "Two"]
