import math
import random
from importlib import import_module

from corpus_pipeline import keep_one_copy
from lexitrend.llm.components import connected
from lexitrend.llm.decontamination import MASKS, passages, without_passages
from lexitrend.llm.near_copies import least_matches, near_copies
from lexitrend.settings import stored
from tests.llm.builders import documents, odd_texts, sentence


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = sentence(rng, 1) + "q"
    return " ".join(words)


def test_groups_equal_brute_force(spark):
    rng = random.Random(8)
    bases = [sentence(rng, 150) for _ in range(4)]
    texts = odd_texts() + [edited(rng, base, rng.randint(0, 6)) for base in bases for _ in range(40)]
    rng.shuffle(texts)
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= 85 * len(a | b)]
    expected = smallest_reachable(range(len(texts)), links)
    rows = {r.doc_id: r for r in near_copies(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, own in enumerate(sets):
        assert (rows[i].n_shingles, rows[i].component_id) == (len(own), expected[i])
        assert rows[i].kept == (expected[i] == i)


def test_training_data_keeps_one_of_texts_four_fifths_alike(spark):
    rng = random.Random(12)
    texts = []
    for _ in range(20):
        words = sentence(rng, 204).split()
        texts += [" ".join(words), " ".join(words[:182] + sentence(rng, 22).split())]
    alike = [len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) for a, b in zip(texts[::2], texts[1::2])]
    assert all(0.8 <= share < 0.85 for share in alike)
    kept = keep_one_copy(spark, documents(spark, texts), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 40, 2))


def test_training_data_keeps_one_of_repeated_rows(spark):
    docs = documents(spark, ["a text that stands twice with one id", "another text"])
    kept = keep_one_copy(spark, docs.union(docs), "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_few_pairs_at_the_threshold_are_passed_over():
    assert [least_matches(p) for p in (80, 85, 100)] == [25, 29, 48]


def test_rows_without_id_and_empty_table(spark):
    text = "a text that two rows share word for word"
    rows = near_copies(documents(spark, [text, text, None], [None, 7, None])).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in rows} == {(7, 7, True), (None, 7, False), (None, None, True)}
    assert near_copies(documents(spark, [text]).where("false")).count() == 0


def test_components_of_chains_and_rings(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(i, (i + 1) % 9) for i in range(9)]
    links += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)] + [(5, 5)]
    expected = smallest_reachable({n for link in links for n in link}, links)
    found = {r.node: r.component for r in connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {n: c for n, c in expected.items() if n in found}
    assert set(found) >= {a for a, b in links if a != b}


def test_passages_survive_replaced_words(spark):
    rng = random.Random(3)
    items = [sentence(rng, n) for n in (20, 35, 60)] + ["too short", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    clean = [sentence(rng, 200) for _ in range(20)] + odd_texts()
    replaced = items[1].split()
    for at in (3, 12, 20, 29):
        replaced[at] = "other"
    leaks = [sentence(rng, 50) + " " + items[0].upper() + ". " + sentence(rng, 50), " ".join(replaced), items[2]]
    docs = documents(spark, clean + leaks + leaks[:1])
    found = {(r.doc_id, r.item_id) for r in passages(docs, benchmark).collect()}
    n = len(clean)
    assert found == {(n, 0), (n + 1, 1), (n + 2, 2), (n + 3, 0)}
    kept = without_passages(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(n))
    assert without_passages(docs, benchmark.where("false")).count() == docs.count()


def test_long_items_are_found_only_where_a_passage_leaked(spark):
    rng = random.Random(15)
    common = sentence(rng, 400).split()  # made-up language of few words, so that single words often agree

    def text(n):
        return " ".join(rng.choice(common) for _ in range(n))

    item = text(3000).split()
    clean = []
    for _ in range(20):
        at = rng.randrange(2900)
        clean.append(" ".join([text(1500), *item[at:at + 6], text(1500)]))
    part = item[700:740]
    part[5] = part[11] = part[22] = "other"
    leaks = [text(300) + " " + " ".join(part) + " " + text(300), " ".join(item[-30:]) + " " + text(50)]
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, "one two three four five"), (2, "six seven")], "item_id bigint, text string")
    docs = documents(spark, clean + leaks + ["zero one two three four five six seven", "one two three four", item[-1]])
    found = {(r.doc_id, r.item_id, r.matched >= r.needed) for r in passages(docs, benchmark).collect()}
    assert found == {(20, 0, True), (21, 0, True), (22, 1, True)}


def test_passages_equal_a_comparison_at_every_place(spark):
    rng = random.Random(16)
    common = sentence(rng, 30).split()
    items = [[rng.choice(common) for _ in range(n)] for n in (8, 12, 30, 45)]
    texts = []
    for _ in range(60):
        own = rng.choice(items)
        at = rng.randrange(len(own) - 7)
        part = [w if rng.random() > 0.12 else "new" for w in own[at:at + rng.randint(7, 40)]]
        texts.append([rng.choice(common) for _ in range(rng.randint(0, 20))] + part + ["end"] * rng.randint(0, 9))

    def seeded(a):
        return any(all(i + m < len(a) and a[i + m] for m in mask) for i in range(len(a)) for mask in MASKS)

    expected = set()
    for d, own in enumerate(texts):
        for n, item in enumerate(items):
            for shift in range(-len(item) + 1, len(own)):
                same = [0 <= i + shift < len(own) and own[i + shift] == w for i, w in enumerate(item)]
                best = max(sum(same[i:i + 25]) for i in range(len(same)))
                if best >= math.ceil(0.8 * min(25, len(item))) and seeded(same):
                    expected.add((d, n))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string")
    found = passages(documents(spark, [" ".join(t) for t in texts]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(expected) > 15


def test_exploded_signatures_are_never_broadcast(spark, monkeypatch):
    by_signature, plans = import_module("lexitrend.llm.near_copies"), []

    def planned(df, name):
        plans.append((name, df._jdf.queryExecution().executedPlan().toString()))
        return stored(df, name)

    monkeypatch.setattr(by_signature, "stored", planned)
    rows = [(i, [i // 2] * by_signature.COORDINATES) for i in range(4)]
    classes = stored(spark.createDataFrame(rows, "node bigint, signature array<int>"), "classes")  # a table of known size
    found = by_signature.families(classes, 30)
    assert {tuple(r) for r in found.collect()} == {(0, 0), (1, 0), (2, 2), (3, 2)}
    assert "Broadcast" not in dict(plans)["postings"]
