"""All addresses, numbers and credentials here are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from lexitrend.llm.personal_data import VOTES, find_personal_data, mask_personal_data, reliabilities
from lexitrend.llm.secrets import find_secrets
from lexitrend.llm.spans import SPAN, apart, span_list
from tests.llm.builders import documents, odd_texts

KEY = "AKIA" + "QWERTY123456UIOP"
TEXTS = [
    f"é😀 {KEY} and password = 'hunter22' then token:abc", "a" * 40 + " api-key api_key=" + "f" * 30,
    "id a.b@mail.example.org_c@d.ee. 1.2.3.4.5.6.7.8 999.1.1.1 10.0.0.1", "@a.b a@b a@b.c" + "x" * 30_000,
    "4111 1111 1111 1111 and 4111-1111-1111-1112 +1 (555) 010-9999 +1 2", "0" * 16 + " 1 2 3", None, "",
]


def digits(match):
    return re.sub("[^0-9]", "", match[0])


def luhn(number):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


SECRETS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
     lambda m: len(m[2]) >= 6),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]
PRIVATE = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]


def expected(text, forms):
    found = sorted((m.start(), rank, m.end(), kind) for rank, (kind, pattern, holds) in enumerate(forms)
                   for m in re.finditer(pattern, text or "") if holds(m))
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in found)


def test_certain_spans_equal_a_plain_search(spark):
    texts = TEXTS + [t for t in odd_texts() if t is None or len(t) < 25_000]
    docs = documents(spark, texts)
    for found, forms, doc_id in ((find_secrets(docs), SECRETS, "doc_id"), (find_personal_data(docs), PRIVATE, "doc.doc_id")):
        rows = found.select(F.col(doc_id).alias("i"), span_list(F.col("certain")).alias("spans")).collect()
        assert len(rows) == len(texts)
        assert {r.i: r.spans for r in rows} == {i: expected(t, forms) for i, t in enumerate(texts)}


def test_weak_parts_count_only_together(spark):
    text_key = hashlib.sha256(b"made up").hexdigest().upper()
    texts = [f"login: someone then {text_key}", f"alone {text_key} stands", "login: someone alone",
             f"login: someone {'pad ' * 100} {text_key}", f"https://db.example.org/x {text_key}"]
    rows = {r.doc_id: {s.kind for s in r.linked} for r in find_secrets(documents(spark, texts)).collect()}
    assert rows == {0: {"identifier", "key_text"}, 1: set(), 2: set(), 3: set(), 4: {"endpoint", "key_text"}}


def test_part_of_an_address_is_no_key(spark):
    # Made-up addresses and keys.
    link, key = "https://example.com/news/2017/05/12/worldwidestoryaboutthemarket", "Zz9" * 12
    texts = [link, f"{link} {key}", f"login: {key}"]
    rows = {r.doc_id: {s.kind for s in r.linked} for r in find_secrets(documents(spark, texts)).collect()}
    assert rows == {0: set(), 1: {"endpoint", "key_text"}, 2: set()}


def test_reach_is_measured_across_the_gap(spark):
    # Made-up tokens and addresses. The secret is longer than the reach; the gap is 1, 200 or 201 characters.
    token, link = "token=" + "aZ9." * 100, "https://db.example.org/" + "x" * 300
    texts = [f"{token} {link}", f"{link} {token}", f"{token}{' ' * 200}{link}", f"{token}{' ' * 201}{link}",
             f"{link}{' ' * 200}{token}", f"{link}{' ' * 201}{token}"]
    rows = {r.doc_id: [s.kind for s in r.linked] for r in find_secrets(documents(spark, texts)).collect()}
    assert rows == {i: [] if i in (3, 5) else ["endpoint"] for i in range(6)}


def test_many_matches_in_one_text(spark):
    # 3,000 made-up addresses; a loose number in every tenth place, and some that overlap an address.
    parts = [f"10.0.{i % 250}.{i % 7}" + (" call 212-555-0147" if i % 10 == 0 else "") + "é" * (i % 3) for i in range(3000)]
    text = " ".join(parts)
    docs = documents(spark, [text, "1.2.3.4", "x"])
    row = next(r for r in find_personal_data(docs).collect() if r.doc.doc_id == 0)
    found = [(s.start, s.end) for s in row.certain if s.kind == "ip"]
    assert found == [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text)]
    out = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert out[1] == "[IP]" and out[2] == "x"
    assert re.sub("10[.][0-9.]+", "[IP]", text) in (out[0], out[0].replace("[LOCAL_PHONE]", "212-555-0147"))


def test_spans_apart_from_others(spark):
    rng = random.Random(14)

    def spans(n, width):
        starts = sorted(rng.sample(range(2000), n))
        return [(s, 0, s + rng.randint(1, width), "k", "v", "b") for s in starts]

    rows = [(i, spans(rng.choice((0, 3, 90)), 12), spans(rng.choice((0, 3, 90)), 30)) for i in range(40)]
    table = spark.createDataFrame(rows, f"id int, a array<{SPAN}>, b array<{SPAN}>")
    for r in table.select("id", apart(F.col("a"), F.col("b")).alias("left")).collect():
        _, own, others = rows[r.id]
        assert [tuple(s) for s in r.left] == [s for s in own if all(s[2] <= o[0] or o[2] <= s[0] for o in others)]


def test_masking_keeps_the_rest(spark):
    docs = documents(spark, ["write to me@mail.example.org now", None, "call phone 212-555-0147 today", "plain"])
    out = mask_personal_data(docs)
    assert out.columns == docs.columns
    texts = {r.doc_id: r.text for r in out.collect()}
    assert texts[0] == "write to [EMAIL] now" and texts[1] is None and texts[3] == "plain"
    assert mask_personal_data(docs.where("false")).count() == 0


def test_reliabilities_find_the_useless_labeler():
    yes, no = (True, True), (False, False)
    patterns = [((*v, last), n) for v, n in ((yes, 400), (no, 600)) for last in (True, False)]
    chance = reliabilities(patterns)
    assert len(VOTES) == 3
    assert min(chance[(*yes, False)], chance[(*yes, True)]) > 0.9 > 0.1 > max(chance[(*no, True)], chance[(*no, False)])


def test_empty_table(spark):
    assert find_secrets(documents(spark, ["x"]).where("false")).count() == 0
