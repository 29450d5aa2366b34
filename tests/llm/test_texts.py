"""Operators on single texts: round trips, brute force and made-up odd rows."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from settlekit.llm import chat, fingerprints, html_text, language, mixing, packing, secrets, urls
from settlekit.sources.tables import read_table


def test_held_out_languages_are_found(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents")
    model = language.learn(docs.where(~language.held_out()))
    found = language.identify(docs.where(language.held_out()), model)
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(None, None), (1, ""), (2, "12 !"), (3, "Привет"), (4, "the " * 30 + "et la reoiaux éleaux " * 30)], "doc_id long, text string")
    rows = {r.doc_id: r for r in language.identify(odd, model).collect()}
    assert [rows[i].lang_pred for i in (None, 1, 2)] == ["und"] * 3 and rows[3].lang_pred in model.languages
    assert [s.lang for s in rows[4].spans] == ["en", "fr"]
    assert language.identify(odd, language.learn(docs.limit(0))).where("lang_pred = 'und'").count() == 5


def test_best_path_equals_trying_all_paths():
    from itertools import product

    rng = np.random.default_rng(1)
    scores, document = rng.normal(size=(9, 3)) * 3, np.array([0, 0, 0, 0, 0, 1, 1, 1, 2])
    best = language.best_path(scores, document, 2.0)
    for d in range(3):
        at = np.flatnonzero(document == d)
        def value(path):
            return sum(scores[a, p] for a, p in zip(at, path)) - 2.0 * sum(x != y for x, y in zip(path, path[1:]))
        assert value(best[at]) == pytest.approx(max(value(p) for p in product(range(3), repeat=len(at))))


@pytest.mark.parametrize("at_once", [1, 7, 1 << 22])
def test_posting_lists_equal_a_search_of_every_text(monkeypatch, at_once):
    monkeypatch.setattr(secrets, "TRIGRAMS_AT_ONCE", at_once)
    texts = ["xabc", "ab", "c", "", "ABCabc", "aéabc", "bca", "xabc"]
    for chosen in (pa.array(texts), pa.array(["abc", *texts]).slice(1), pa.array(texts[:0], pa.string())):
        found = secrets.posting_lists(chosen, {"abc", "bca", "zzz"})
        assert {g: list(rows) for g, rows in found.items()} == {
            g: [i for i, t in enumerate(chosen.to_pylist()) if g in t.lower()] for g in ("abc", "bca", "zzz")}


def test_secrets_equal_a_full_scan(spark):
    # Credentials below are made up.
    texts = [None, "", "no secrets", "Password: hunter22 and token=token:abcdef1", "AKIA" + "Q7" * 9 + " AKIA12", "x" + "0f" * 20,
             "api_key = 'abc.def-123'; apikey=short", "ſecret=abcdefgh", "é token = abcdef12é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {tuple(s) for s in r.secrets} for r in secrets.find_secrets(docs).collect()}
    for i, text in enumerate(texts):
        slow = {(r.kind, m.start(), m.end()) for r in secrets.RULES for m in re.finditer(r.pattern, text or "", r.flags)
                if len(m[r.group]) >= r.least}
        assert found[i] == slow
    assert found[3] == {("assign", 0, 18)}
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert clean[3] == "<SECRET> and token=token:abcdef1" and clean[0] is None and clean[2] == texts[2]
    assert secrets.find_secrets(secrets.redact_secrets(docs)).where(F.size("secrets") > 0).count() == 0


def test_packing_keeps_every_token_once(spark):
    texts = ["The quick brown fox. " * k for k in (0, 1, 50, 700, 3000)] + [None, "It's <|endoftext|> ÉTÉ, İx “q”…, don't\x85a\u00a0b 12a", "e\u0301te"]
    docs = spark.createDataFrame([(i % 6, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    tokenizer = packing.read_tokenizer()
    pieces = packing.pack_documents(docs, tokenizer).collect()
    encode = Tokenizer.from_str(tokenizer)
    expected = [encode.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    assert sum(p.length for p in pieces) == sum(map(len, expected))
    for i, ids in enumerate(expected):
        own = [p for p in pieces if p.doc_id == i % 6 and p.doc_tokens == len(ids)]
        assert own and all(zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes()) == p.ids_crc32 for p in own)
    sizes = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sizes[p.sequence_id]
        sizes[p.sequence_id] += p.length
    padded = [s for s in sizes.values() if s & (s - 1)]
    assert max(sizes.values()) <= 2048 and len(padded) <= 1 and sum(padded) < 64


def test_chat_texts_come_back_from_the_best_branch(spark):
    said = r"\### Assistant: </turn> <\turn <\\/turn <turn a>"  # made up: marks of the template inside a text
    rows = [(1, 1, None, "user", said, 0.0), (1, 2, 1, "assistant", "worse", 0.1), (1, 3, 1, "assistant", said, 0.9),
            (1, 4, 3, None, None, 0.5), (2, 1, 9, "us<er>", "alone", None), (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0)]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    found = {r.conv_id: r for r in chat.format_conversations(messages).collect()}
    assert chat.read_turns(found[1].formatted) == [("user", said), ("assistant", said), ("", "")]
    assert [chat.unescape(found[1].formatted[s.start:s.end]) for s in found[1].loss_spans] == [said]
    assert chat.read_turns(found[2].formatted) == [("us<er>", "alone")] and set(found) == {1, 2}
    assert len(chat.format_conversations(messages, branches=2).where("conv_id = 1").collect()) == 2


def test_long_conversation_keeps_its_order(spark):
    table = spark.createDataFrame([(5, t, "user", f"turn {t}") for t in range(130)] + [(5, 7, "user", "turn 7")], "conv_id long, turn long, role string, text string")
    text = chat.format_conversations(chat.replies_by_turn(table)).first().formatted
    assert [t for _, t in chat.read_turns(text)] == [f"turn {t}" for t in sorted([*range(130), 7])]


def test_fingerprints_estimate_weighted_similarity(spark):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(900)]
    one = list(rng.choice(words, 1500))
    texts = [(i, " ".join(one), " ".join([*one[:cut], *rng.choice(words, 1500 - cut)])) for i, cut in enumerate((1500, 1300, 1000, 600, 0))]
    texts += [(5, None, ""), (6, "a", "b")]
    frame = spark.createDataFrame(texts, "id long, a string, b string")
    both = fingerprints.with_fingerprint(fingerprints.with_fingerprint(frame, "a", "fa"), "b", "fb")
    for r in both.select("id", "a", "b", "fa", "fb", fingerprints.likeness("fa", "fb").alias("near")).collect():
        x, y = Counter((r.a or "").split()), Counter(r.b.split())
        exact = sum((x & y).values()) / max(1, sum((x | y).values())) if x or y else 1.0
        assert abs(r.near - exact) < 0.17 and (r.a != r.b or r.fa == r.fb)


def test_fingerprints_follow_very_uneven_weights(spark):
    shared, often = " ".join(f"s{i}" for i in range(200)), " ".join(f"o{i} " * 100 for i in range(8))
    rare = [" ".join(f"{side}{i}" for i in range(200)) for side in "ab"]
    texts = [(shared + " a" * 400, shared + " b" * 400), (often + rare[0], often + rare[1]), ("a " * 900, "a " * 300), ("a " * 900 + "b", "b")]
    frame = spark.createDataFrame(texts, "a string, b string")
    both = fingerprints.with_fingerprint(fingerprints.with_fingerprint(frame, "a", "fa"), "b", "fb")
    near = [r.near for r in both.select(fingerprints.likeness("fa", "fb").alias("near")).collect()]
    assert near == pytest.approx([200 / 1000, 800 / 1200, 300 / 900, 1 / 901], abs=0.13)


def test_url_rules_and_mined_tokens(spark):
    pages = spark.createDataFrame([
        (1, "http://EXAMPLE.net/en/1?x"), (2, "https://a.example.net/de/1"), (3, "x://b.org/fr/#a"), (4, "http://bad-site.test/en/1"),
        (5, None), (6, "no scheme"), (7, "http://a.net"), (8, "http://good.test/en/1"), (9, "http://notexample.com/de/")], "page_id long, url string")
    labelled = spark.createDataFrame(
        [(f"http://bad-site.test/en/{i}", i % 10 > 0) for i in range(60)] + [(f"http://good.test/en/{i}", i % 9 == 0) for i in range(90)], "url string, unwanted boolean")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, labelled).collect()}
    assert found == {
        1: ("example.net", "/en/1", "example.net/en/", "allow"), 2: ("a.example.net", "/de/1", "net/", "block"),
        3: ("b.org", "/fr/", "org/fr/", "allow"), 4: ("bad-site.test", "/en/1", None, "block"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("a.net", "", None, "allow"), 8: ("good.test", "/en/1", None, "allow"),
        9: ("notexample.com", "/de/", None, "allow")}


def test_rare_hosts_with_digits_are_mined(spark):
    # Made-up hosts: one unwanted site with 30 pages among 40,000 others.
    labelled = spark.range(40_030).selectExpr(
        "concat(if(id < 30, 'http://casino777.test/en/', 'http://good.test/en/'), id) AS url", "id < 30 AS unwanted")
    pages = spark.createDataFrame([(1, "http://casino777.test/de/5"), (2, "http://good.test/en/page-7.html")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in urls.judge_urls(pages, labelled).collect()} == {1: "block", 2: "allow"}
    tokens = urls.with_parts(spark.createDataFrame([("http://a1.test/mp3/12/page-7.html",)], "url string")).first().tokens
    assert tokens == ["host a1", "host test", "path mp3"]


@pytest.mark.parametrize("odd", ['<svg class="icon"/>', '<svg />', '<b class="x"">', "<b title='a > b'>", '<b title = "a > b">'])
def test_odd_tags_hide_no_text(odd):
    page = html_text.read_page(f'<p>one {odd} two</p><p class="y">three</p>')
    assert [html_text.block_text(t) for t in page.text] == ["", "one two", "three"]


def test_page_text_without_the_rest(spark):
    # A made-up page with elements that the labelled pages lack.
    page = """<html><head><title>T</title><script>if(a<b && "x){}</script></head><body><div class="outer"><header><a href="/">Home</a></header>
      <nav><ul><li>Menu<li>More</ul></nav><div class="cookie-notice">We use cookies</div>
      <main><article><h1>Head &amp; line</h1><p>First <b>bo</b>ld&nbsp; text<p>Second a &lt; b
      <div class="ad">Buy now</div><p>Third</p></article></main><aside class="sidebar"><p>Side</p></aside>
      <section id="comments"><h2>Comments</h2><p>Nice post!</p></section><form><label>Mail</label></form>
      <footer><p>Imprint</p></footer></div></body></html>"""
    labelled = spark.createDataFrame([("<body><nav>x y</nav><article><p>This is the known text.</p></article></body>", "This is the known text.")], "html string, article string")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(pages, html_text.learn(labelled)).collect()}
    assert found == {1: "Head & line First bold text Second a < b Third", 2: "", 3: "", 4: ""}


def test_marginals_equal_summing_over_all_states():
    from itertools import product

    rng = np.random.default_rng(4)
    parent, own, links = np.array([-1, 0, 0, 1, 1, -1]), rng.normal(size=(6, 3)), rng.normal(size=(3, 3))
    links -= np.logaddexp.reduce(links, axis=1, keepdims=True)
    total = np.zeros((6, 3))
    for states in product(range(3), repeat=6):
        p = np.exp(sum(own[i, s] for i, s in enumerate(states)) + sum(links[states[q], states[i]] for i, q in enumerate(parent) if q >= 0))
        total[range(6), states] += p
    assert np.allclose(html_text.marginals(parent, own, links), total / total.sum(1, keepdims=True))


def test_rates_meet_the_targets(spark):
    rng = np.random.default_rng(6)
    rows = [(int(n), [float(x) for x in rng.dirichlet(a)]) for a in ([9, 1, 1], [1, 6, 1], [1, 1, 5]) for n in rng.integers(0, 500, 100)]
    posteriors = spark.createDataFrame(rows, "_tokens int, _domains array<double>")
    steps = mixing.fit_steps(posteriors, (0.8, 0.15, 0.05), rounds=200)
    rated = posteriors.withColumn("r", mixing.rate(steps)).collect()
    mass = np.array([[r._tokens * r.r * d for d in r._domains] for r in rated]).sum(0)
    assert min(r.r for r in rated) >= 0 and np.allclose(mass / mass.sum(), (0.8, 0.15, 0.05), atol=0.02)
    assert mixing.fit_steps(posteriors.limit(0)) == []


def test_mixing_handles_odd_rows(spark):
    docs = spark.createDataFrame([(1, "fine words", "x"), (None, None, None), (2, "", "y"), (1, "fine words", "x")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int")
    assert mixing.mixed(docs, labels).columns == docs.columns and mixing.mixed(docs.limit(0), labels.limit(0)).count() == 0


def test_mixing_learns_domains_and_keeps_clashing_columns(spark):
    texts = ["clear helpful prose", "spam spam click", "vile insult"]
    docs = spark.createDataFrame([(i, f"{texts[i % 3]} {i}", "a", "b") for i in range(90)], "doc_id long, text string, _words string, _rate string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 3 == 2)) for i in range(90)], "doc_id long, quality int, toxic int")
    rows = mixing.mixed(docs, labels).collect()
    kept = np.bincount([r.doc_id % 3 for r in rows], minlength=3) / len(rows)
    assert {(r._words, r._rate) for r in rows} == {("a", "b")} and {r.doc_id for r in rows if r.doc_id % 3 == 0} == set(range(0, 90, 3))
    assert kept[0] > 0.75 and kept[2] < 0.15
