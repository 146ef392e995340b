"""Quality, language, main text, duplicates and leaks on small documents made up for the tests."""

from __future__ import annotations

import gzip
import json
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from leadscope.llm.bag_minhash import flat_bags, near_duplicates, parity_sketch, shingle_bags, signatures
from leadscope.llm.language_filters import identify_languages, learn_filter
from leadscope.llm.line_rules import apply_line_rules, without_lines
from leadscope.llm.page_text import Page, extract_main_text
from leadscope.llm.pairwise_quality import rank_quality
from leadscope.llm.spaced_seeds import find_leaks, tolerant_overlap
from leadscope.llm.warc_derivatives import build_derivatives, derive

WORDS = [a + b for a in "ba co du fe gi ho ju ka".split() for b in "lan mer nis pot rus tev".split()]


def prose(seed: int, count: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(count))


def changed(text: str, places: list[int]) -> str:
    words = text.split()
    for place in places:
        words[place] = "other"
    return " ".join(words)


def bag(text: str) -> Counter:
    words = text.lower().split()
    return Counter(tuple(words[n : n + 5]) for n in range(len(words) - 4))


def test_bags_and_signatures_estimate_weighted_similarity():
    left = prose(1) + " again and again" * 20
    right = changed(left, [5, 60])
    both, all_ = sum((bag(left) & bag(right)).values()), sum((bag(left) | bag(right)).values())
    a, b = (set(x.tolist()) for x in flat_bags([left, right], 5))
    assert len(a & b) / len(a | b) == both / all_
    one, two = signatures(*shingle_bags([left, right], 5), 2, 2000)
    assert abs(np.mean(one == two) - both / all_) < 0.05


def test_near_copies_share_a_class(spark):
    base = prose(1)
    rows = [(n, changed(base, [n]), "x") for n in range(10, 40)]
    rows += [(1, base.upper(), "x"), (1, base.upper(), "x"), (2, prose(2), "x"), (3, None, "x"), (4, "", "x"), (5, "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    classes = {row["doc_id"]: row["class_id"] for row in near_duplicates(docs).collect()}
    assert classes == {**{n: 1 for n in range(10, 40)}, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5}
    assert near_duplicates(docs.limit(0)).isEmpty()


def test_sketches_never_overstate_a_difference():
    base = prose(5)
    bags = flat_bags([base, changed(base, [3]), changed(base, [3, 60]), base + base, prose(6), "a b", None], 5)
    for one in bags:
        for two in bags:
            bits = sum(int(x).bit_count() for x in (parity_sketch(one) ^ parity_sketch(two)).view(np.uint64))
            assert bits <= len(set(one.tolist()) ^ set(two.tolist()))


def test_classes_equal_those_of_all_pairs(spark):
    """Copies changed in places of their own are around the threshold to each other."""
    draw, base = random.Random(8), prose(7)
    words = len(base.split())
    texts = [changed(base, draw.sample(range(words), draw.randrange(1, 1 + words // 20))) for _ in range(60)]
    bags = [set(bag.tolist()) for bag in flat_bags(texts, 5)]
    expected = list(range(60))
    for one in range(60):
        for two in range(one):
            if len(bags[one] & bags[two]) >= 0.8 * len(bags[one] | bags[two]):
                low, high = sorted((expected[one], expected[two]))
                expected = [low if x == high else x for x in expected]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row["class_id"] for row in near_duplicates(docs, bands=60, rows=3).collect()}
    assert 1 < len(set(expected)) < 60
    assert found == dict(enumerate(expected))


def test_shared_lines_are_removed_and_copies_are_not(spark):
    notice = "All rights are reserved by the owner"
    rows = [(n, f"{notice}\n{prose(n)}", "h") for n in range(30)]
    rows += [(100 + n, prose(999), "h") for n in range(30)]
    rows += [(200, f"{notice}\n" * 8 + "end", "h"), (201, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string")
    verdicts = apply_line_rules(docs)
    found = {row["doc_id"]: row for row in verdicts.collect()}
    assert all(found[n]["kept"] and found[n]["removed_words"] == 7 for n in range(30))
    assert all(found[100 + n]["kept"] and not found[100 + n]["removed_words"] for n in range(30))
    assert not found[200]["kept"] and found[201]["n_words"] == 0 and not found[201]["kept"]
    cleaned = {row["doc_id"]: row["text"] for row in without_lines(docs, verdicts).collect()}
    assert cleaned[3] == prose(3) and cleaned[100] == prose(999) and cleaned[201] is None


def test_boilerplate_is_told_from_copies_whatever_their_shares(spark):
    menu = "\n".join(prose(2000 + n, 20) for n in range(9))
    page = [prose(3000 + n, 20) for n in range(6)]
    notice = prose(4000, 10)
    rows = [(n, f"{menu}\n{prose(n, 20)}", "mostly menu") for n in range(40)]
    rows += [(100 + n, f"{notice}\n{prose(n, 80)}", "copies") for n in range(30)]
    for n in range(120):
        lines = list(page)
        lines[n % 6] = changed(lines[n % 6], [n // 6])
        rows.append((200 + n, "\n".join([notice, *lines]), "copies"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string")
    found = {row["doc_id"]: (row["kept"], row["removed_words"]) for row in apply_line_rules(docs, copies_once=True).collect()}
    assert all(found[n] == (False, 180) for n in range(40))
    assert all(found[n] == (True, 10) for n in range(100, 130))
    assert all(found[n] == (True, 10) for n in range(200, 320))


def test_line_rules_equal_plain_counts(spark):
    draw = random.Random(4)
    menu = ["Home News About us", "Contact", "a  B c", "<b>|$"]
    texts = []
    for n in range(160):
        lines = [prose(draw.randrange(10**6), draw.choice([3, 5, 30])) for _ in range(draw.randrange(1, 5))]
        lines += draw.choices(menu, k=draw.randrange(6)) + lines[: draw.randrange(2)]
        draw.shuffle(lines)
        texts.append("\n".join(lines))
    rows = [(n, text, draw.choice(["h", "h", "g", None])) for n, text in enumerate([*texts, *texts[:40], "", None])]
    holders = {}
    for _, text, host in rows:
        for line in (text or "").split("\n"):
            holders.setdefault((host, " ".join(line.lower().split())), set()).add(text)
    want = {}
    for doc_id, text, host in rows:
        words = (text or "").split()
        lines = [line for line in (text or "").split("\n") if line.strip()]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
        removed = sum(len(line.split()) for line in lines if len(holders[host, " ".join(line.lower().split())]) > 20)
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        measures = len(words), sum(map(len, words)), sum((text or "").count(x) for x in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)
        want[doc_id] = (*measures, failed, not failed and len(words) - removed >= 0.2 * len(words), removed)
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string")
    found = {row["doc_id"]: tuple(row)[1:9] for row in apply_line_rules(docs).collect()}
    assert found == want
    assert any(removed for *_, removed in want.values()) and apply_line_rules(docs.limit(0)).count() == 0


def test_ranking_learns_from_pairs(spark):
    rows = [(n, prose(n) if n % 2 else prose(n).upper() + "!!!" * 30) for n in range(200)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.range(100).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality"))
    accepted = {row["doc_id"]: row["accepted"] for row in rank_quality(docs, labels).collect()}
    assert all(accepted[n] == bool(n % 2) for n in range(200)) and len(accepted) == 202
    assert rank_quality(docs, labels.limit(0)).where("accepted").count() == 202


def test_languages_and_undetermined_texts(spark):
    rows = [(n, prose(n), "aa") for n in range(20)] + [(50 + n, prose(n)[::-1], "bb") for n in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, prose(77)), (2, prose(77)[::-1]), (3, None), (4, "12 !")], "doc_id long, text string")
    found = {row["doc_id"]: row["lang_pred"] for row in identify_languages(asked, learn_filter(docs)).collect()}
    assert found == {1: "aa", 2: "bb", 3: "und", 4: "und"}


def test_rare_languages_are_learned_from_all_their_documents(spark):
    rows = [(n, prose(n), "aa") for n in range(600)] + [(1000 + n, prose(n)[::-1], "bb") for n in range(10)]
    learned = learn_filter(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most_learned=20)
    asked = spark.createDataFrame([(1, prose(77)), (2, prose(77)[::-1])], "doc_id long, text string")
    assert {row["doc_id"]: row["lang_pred"] for row in identify_languages(asked, learned).collect()} == {1: "aa", 2: "bb"}


def test_leaks_are_found_despite_changed_words(spark):
    item = prose(5, 30)
    rows = [(1, f"{prose(1)} {item} {prose(2)}"), (2, f"{prose(3)} {changed(item, [4, 13, 22])}"), (3, prose(4)), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]): row for row in find_leaks(docs, items).collect()}
    assert set(found) == {(1, 7), (2, 7)}
    assert (found[1, 7]["doc_word"], found[1, 7]["words"], found[2, 7]["same"]) == (120, 30, 27)
    assert find_leaks(docs, items.limit(0)).isEmpty()


def test_short_items_are_found_with_a_change_near_either_end(spark):
    cases = [(size, place) for size in (8, 13, 15, 17, 20) for place in (0, 2, size - 3, size - 1)]
    items = [(n, prose(300 + n, size)) for n, (size, _) in enumerate(cases)]
    docs = [(n, f"{prose(500 + n)} {changed(items[n][1], [place])} {prose(700 + n)}") for n, (_, place) in enumerate(cases)]
    found = find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(row["doc_id"], row["item_id"]): (row["words"], row["same"]) for row in found} == {
        (n, n): (size, size - 1) for n, (size, _) in enumerate(cases)
    }


def test_passages_are_the_longest_allowed():
    draw = np.random.default_rng(4)
    for _ in range(300):
        item = np.arange(draw.integers(1, 30))
        document = np.where(draw.random(len(item)) < 0.3, -1, item)
        same = document == item
        allowed = [
            end - start
            for start in range(len(item))
            for end in range(start + 1, len(item) + 1)
            if 5 * int((~same[start:end]).sum()) <= end - start
            and (same[start] and same[end - 1] or end - start == len(item))
        ]
        at, length, equal = tolerant_overlap(document, item, 0, 0.2)
        assert length == max(allowed, default=0) and equal == same[at : at + length].sum()


PAGE = (
    "<html><head><title>T</title></head><body class='with-sidebar'><nav><a href='/x'>Menu</a></nav>"
    "<div id='content'><h1>Head &amp; line</h1><p>First  part\nof it.<script>var a='</p>'</script><p>Second <b>part</b>.</div>"
    "<div class='comments'><p>I disagree with all of this.</p></div><footer>Foot</footer></body></html>"
)


def test_main_text_leaves_side_matter_out(spark):
    assert Page(PAGE).main_text() == "Head & line\nFirst part of it.\nSecond part."
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", "<p>broken")], "page_id long, url string, html string")
    texts = {row["page_id"]: row["text"] for row in extract_main_text(pages).collect()}
    assert texts[2] == "" and texts[3] == "broken"


def test_names_alone_drop_no_article_text():
    lines = [prose(n, 40) for n in range(5)]
    start = f"<h1>Head</h1><p>{lines[0]}</p><p>{lines[1]}</p><h2 id='related-work'>Related work</h2><p>{lines[2]}</p>"
    named = f"<section id='search-methods'><h2>Search methods</h2><p class='notice'>{lines[3]}</p></section>"
    links = "<div class='share'><a href='/a'>Send</a> <a href='/b'>Print</a></div>"
    expected = "\n".join(["Head", *lines[:2], "Related work", lines[2], "Search methods", lines[3], lines[4]])
    for tag in ("article", "main", "div"):
        page = f"<body><nav><a href='/'>Menu</a></nav><{tag}>{start}{named}{links}<p>{lines[4]}</p></{tag}></body>"
        assert Page(page).main_text() == expected


def test_articles_are_found_by_density_and_joined():
    lines = [prose(n, 60) for n in range(6)]
    first, second = ("".join(f"<p>{line}</p>" for line in part) for part in (lines[:4], lines[4:]))
    teaser = "<div><a href='/x'>Another page</a> <a href='/y'>And one more</a></div>"
    split = f"<main><article>{first}</article><article><h2>Part two</h2>{second}</article>{teaser}</main>"
    assert Page(split).main_text() == "\n".join([*lines[:4], "Part two", *lines[4:]])
    plain = f"<body>{teaser}<div><div>{first}</div></div>{teaser}</body>"
    assert Page(plain).main_text() == "\n".join(lines[:4])
    assert Page(f"<main>{teaser}<div>{first}</div></main>").main_text() == "\n".join(lines[:4])


def test_derived_records_refer_to_their_response(spark):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + PAGE.encode()
    record = (
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Payload-Digest: sha1:ABC\r\n"
        + f"Content-Length: {len(http)}\r\n\r\n".encode() + http + b"\r\n\r\n"
    )
    about, text = derive(record)
    assert dict(text["headers"])["WARC-Refers-To"] == "<urn:uuid:1>"
    assert dict(text["headers"])["WARC-Payload-Digest"] == "sha1:ABC"
    assert '"links": ["/x"]' in about["content"] and "Menu" in text["content"]
    responses = spark.createDataFrame([(bytearray(record),), (None,), (bytearray(b"junk"),)], "record binary")
    assert build_derivatives(responses).count() == 2


def test_repeated_headers_and_all_gzip_members_are_kept():
    """The cookies are made up for the test."""
    body = gzip.compress(b"<p>First part</p>") + gzip.compress(b"<p>Second part</p>")
    http = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n\r\n" + body
    head = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Concurrent-To: <urn:x:1>\r\nWARC-Concurrent-To: <urn:x:2>\r\n"
    about, text = derive(f"{head}Content-Length: {len(http)}\r\n\r\n".encode() + http + b"\r\n\r\n")
    found = json.loads(about["content"])
    assert [value for name, value in found["http_headers"] if name == "Set-Cookie"] == ["a=1", "b=2"]
    assert [value for name, value in found["source_headers"] if name == "WARC-Concurrent-To"] == ["<urn:x:1>", "<urn:x:2>"]
    assert text["content"] == "First part\nSecond part"


def test_comments_notices_and_adverts_within_the_article_are_dropped_by_name():
    part = "".join(f"<p>Sentence {n} of this made-up article is about as long as the others.</p>" for n in range(6))
    remark = "<p>A remark that was made up for the test and is as long as a paragraph.</p>" * 3

    def keeps(start, end):
        text = Page(f"<body><article class='post has-comments'>{part}<{start}>{remark}</{end}>{part}</article>").main_text()
        assert text.count("Sentence") == 12
        return "remark" in text

    assert not keeps("div class='comments-area'", "div")
    assert not keeps("section id='cookie-notice'", "section")
    assert not keeps("div class='wide ad-slot-1'", "div")
    assert not keeps("article class='comment'", "article")
    # Ids made from headings name topics.
    assert keeps("section id='notice-periods'", "section")
    assert keeps("section id='search-methods'", "section")
