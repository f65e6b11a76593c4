"""Near-duplicates, fingerprints, boilerplate and benchmark leaks against brute force on small texts."""

from __future__ import annotations

import random
from collections import Counter
from difflib import SequenceMatcher
from hashlib import sha256
from pathlib import Path

import pytest

from tests.llm.conftest import prose
from txrisk.llm import corpus, decontaminate, fingerprints, line_templates, near_dedup


def edit(text: str, every: int) -> str:
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split()))


def test_near_duplicate_classes(spark, odd_docs, no_docs):
    texts = [prose(200, 1), edit(prose(200, 1), 60), prose(200, 1), prose(200, 3), edit(prose(200, 3), 3), edit(prose(200, 1), 50), "one two", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts, 10)), "doc_id long, text string")
    classes = {r.doc_id: (r.class_id, r.copies) for r in near_dedup.near_duplicates(docs).collect()}
    assert classes == {10: (10, 4), 11: (10, 4), 12: (10, 4), 15: (10, 4), 13: (13, 1), 14: (14, 1), 16: (16, 2), 17: (16, 2)}
    assert sorted(r.doc_id for r in near_dedup.one_of_each(docs).collect()) == [10, 13, 14, 16]
    found = near_dedup.near_duplicates(odd_docs)
    assert found.count() == odd_docs.count()
    assert near_dedup.near_duplicates(no_docs).count() == 0
    assert near_dedup.one_of_each(odd_docs).columns == odd_docs.columns


def same_sketch_other_text(words: list[str], i: int) -> str:
    """The two word runs behind a text's sketch ``i``, alone: that sketch is the same, the text is not."""
    wanted = near_dedup.sketches(" ".join(words))[i]

    def holds(part: list[str]) -> bool:
        return near_dedup.sketches(" ".join(part))[i] == wanted

    first = max(s for s in range(len(words) - 5) if holds(words[s:]))
    end = min(e for e in range(first + 6, len(words) + 1) if holds(words[first:e]))
    return " ".join(words[first : first + 5] + words[max(end - 5, first + 5) : end])


def test_copies_are_found_behind_unlike_texts_in_every_bucket(spark):
    text = prose(300, 8)
    copy = text + " more"
    shared = [i for i, (a, b) in enumerate(zip(near_dedup.sketches(text), near_dedup.sketches(copy), strict=True)) if a == b]
    others = [same_sketch_other_text(text.split(), i) for i in shared]
    assert all(near_dedup.sketches(o)[i] == near_dedup.sketches(text)[i] for i, o in zip(shared, others, strict=True))
    docs = spark.createDataFrame(list(enumerate([*others, text, copy])), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    n = len(others)
    assert classes[n] == classes[n + 1] == n


def test_each_step_reads_only_the_texts_it_compares(spark, monkeypatch):
    text, steps, links = prose(300, 8), [], near_dedup.links

    def watched(pairs, texts, similarity):
        compared = {i for pair in pairs.collect() for i in pair}
        steps.append(len(compared))
        assert {r.doc_id for r in texts.collect()} == compared
        return links(pairs, texts, similarity)

    monkeypatch.setattr(near_dedup, "links", watched)
    others = [same_sketch_other_text(text.split(), i) for i in range(near_dedup.SKETCHES)]
    far = prose(200, 9)
    docs = spark.createDataFrame(list(enumerate([*others, text, text + " more", far, far + " more"])), "doc_id long, text string")
    near_dedup.near_duplicates(docs)
    assert len(steps) > 1 and steps[-1] < steps[0]


def test_texts_that_grow_by_additions_are_one_class(spark):
    def shared(a: str, b: str) -> set[int]:
        return {i for i, (x, y) in enumerate(zip(near_dedup.sketches(a), near_dedup.sketches(b), strict=True)) if x == y}

    # Texts whose second and third version share sketches only where the first one has them too.
    grown = ([prose(300, s), f"{prose(300, s)} {prose(50, s + 1)}", f"{prose(300, s)} {prose(50, s + 1)} {prose(50, s + 2)}"] for s in range(1000, 4000, 3))
    texts = next(t for t in grown if shared(t[1], t[2]) and shared(t[1], t[2]) <= shared(t[0], t[1]))
    assert near_dedup.aligned_share(texts[0].split(), texts[2].split()) < near_dedup.SIMILARITY
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.class_id for r in near_dedup.near_duplicates(docs).collect()} == {0}


def classes_of(n: int, linked) -> list[int]:
    """The least number that each of ``n`` texts is linked with, directly or not, by comparing all pairs."""
    label = list(range(n))
    for a in range(n):
        for b in range(a):
            if label[a] != label[b] and linked(a, b):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return label


def test_classes_against_all_pairs(spark):
    rng = random.Random(6)
    texts = [prose(rng.randint(30, 250), i) for i in range(12)]
    while len(texts) < 90:  # each one an edited version of an earlier one
        words = rng.choice(texts).split()
        for _ in range(rng.choice([1, 1, 2, 5, 20])):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 2)] = prose(rng.randint(0, 2), rng.randrange(10**6)).split()
        texts.append(" ".join(words))
    words = [t.split() for t in texts]
    runs = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in words]
    close = classes_of(len(texts), lambda a, b: len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]))
    aligned = classes_of(len(texts), lambda a, b: near_dedup.aligned_share(words[a], words[b]) >= 0.8)
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert len(set(close)) < 60
    # Texts that share 0.8 of their runs are together, and only texts linked by alignment are.
    assert all(found[i] == found[close[i]] for i in found)
    assert all(aligned[i] == aligned[found[i]] for i in found)


def test_an_empty_text_may_come_first(monkeypatch):
    monkeypatch.setattr(corpus, "_POWERS", {})
    assert near_dedup.sketches("") == []


def test_inner_tables_are_removed(spark, odd_docs):
    folder = Path(spark.conf.get("spark.checkpoint.dir"))
    before = {p.name for p in folder.iterdir()}
    near_dedup.near_duplicates(odd_docs).collect()
    left = [p.name.split("-")[0] for p in folder.iterdir() if p.name not in before and any(p.glob("*.parquet"))]
    assert left == ["classes"]


def test_long_chains_of_links_are_one_class(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.label for r in near_dedup.components(links).collect()} == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_alignment_counts_words_in_common_order():
    a = prose(120, 5).split()
    assert near_dedup.aligned_share(a, a[::-1]) < 0.2
    for every in (9, 20, 40):
        b = edit(" ".join(a), every).split()
        same = sum(m.size for m in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks())
        assert near_dedup.aligned_share(a, b) == same / len(a)


def test_fingerprints(spark, odd_docs, no_docs):
    docs = [(i, prose(60 * i, i)) for i in range(1, 30)]
    rows = fingerprints.fingerprint_documents(spark.createDataFrame(docs[::-1], "doc_id long, text string")).orderBy("doc_id").collect()
    for i, (row, (doc_id, text)) in enumerate(zip(rows, docs, strict=True)):
        following = docs[(i + 1) % len(docs)][1]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (row.doc_id, row.n_chars, row.edited_sha256) == (doc_id, len(text), sha256(edited.encode()).hexdigest())
        assert row.near_edited > row.near_next
    assert fingerprints.fingerprint_documents(odd_docs).count() == odd_docs.count()
    assert fingerprints.fingerprint_documents(no_docs).count() == 0


def test_fingerprints_merge_and_estimate():
    a, b = prose(900, 1), prose(900, 2)
    whole, parts = fingerprints.fingerprint(a), [fingerprints.fingerprint(t) for t in (a[:3000], a[3000 - fingerprints.WIDTH + 1 :])]
    assert (fingerprints.merge(*parts) == whole).all()
    assert (fingerprints.from_text(fingerprints.as_text(whole)) == whole).all()
    shingles = len({a[i : i + fingerprints.WIDTH] for i in range(len(a) - fingerprints.WIDTH + 1)})
    assert abs(fingerprints.distinct_shingles(whole) / shingles - 1) < 0.5
    assert fingerprints.containment(parts[0], whole) > 0.8 > 0.3 > fingerprints.containment(whole, fingerprints.fingerprint(b))


def test_recurring_passages_go_and_the_rest_stays(spark, odd_docs, no_docs):
    passage = "Subscribe to our weekly letter today. Page 3 of 9 was printed on demand. All other terms remain in force here."
    docs = [(i, prose(150, i) + ".\n" + passage.replace("3", str(i)) + " " + prose(60, 50 + i)) for i in range(6)]
    copies = [(i, prose(150, 99)) for i in range(10, 15)]
    out = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(docs + copies, "doc_id long, text string")).collect()}
    for i, text in docs:
        assert out[i].text == text.replace(passage.replace("3", str(i)) + " ", "") and out[i].n_dropped == 3
    for i, text in copies:
        assert out[i].text == text
    same = line_templates.drop_recurring_lines(odd_docs)
    assert sorted(map(str, same.drop("n_dropped").collect())) == sorted(map(str, odd_docs.collect()))
    assert line_templates.drop_recurring_lines(no_docs).count() == 0


def test_short_lines_go_where_they_recur(spark):
    footer = "All rights reserved.\nThis letter was sent to all members. Read more.\n"
    docs = [(i, f"{prose(60, i)}\n\n{footer}{i * 7}\nOwn line {'abcdef'[i]}\n{prose(40, 70 + i)} Read more.") for i in range(6)]
    out = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for i, text in docs:
        assert out[i].text == text.replace(footer, "") and out[i].n_dropped == 3


def test_lines_that_differ_in_a_plain_name_go_and_ordinary_sentences_stay(spark):
    names = ["alice", "bob", "carol", "dave", "erin", "frank", "grace", "heidi"]
    own = ["It was cold at the sea.", "It was dark in the old house.", "We saw that the boats had left early.", "We saw how the children had left late."]
    docs = [(i, f"{prose(60, i)}\nPosted by {name} to the general forum\n{own[i % 4]} {prose(30, 50 + i)}") for i, name in enumerate(names)]
    out = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for i, text in docs:
        assert out[i].text == text.replace(f"Posted by {names[i]} to the general forum\n", "") and out[i].n_dropped == 1


def plain_tree(texts: list[str], min_documents: int) -> dict[str, set[int]]:
    """The units that go from each text of sentences of 5 words or more, one on each line, without digits."""
    def template(line: str) -> tuple:
        tokens = line.split(" ")
        field = len(tokens) // 6
        return len(tokens), *tokens[:2], None, *tokens[2 + field :]

    n = Counter(t for text in set(texts) for t in {template(line) for line in text.split("\n")})
    out = {}
    for text in set(texts):
        often = [n[template(line)] for line in text.split("\n")]
        found = sorted(often)
        usual = max(found[len(found) // 2], 1) if found[len(found) // 2] >= min_documents else 1
        out[text] = {i for i, times in enumerate(often) if times >= min_documents and times >= 2 * usual}
    return out


def test_templates_equal_a_plain_tree(spark):
    rng = random.Random(4)
    word = [*"abcdefghij"]

    def line() -> str:
        start = rng.choice(["aa bb", "cc dd"])
        return " ".join([start, *(rng.choice(word) for _ in range(rng.choice([1, 2]))), *rng.choice([["x", "y", "z"], ["x", "y", "w", "v"], [rng.choice(word) for _ in range(5)]])])

    texts = ["\n".join(line() for _ in range(rng.randrange(1, 9))) for _ in range(80)]
    texts += texts[:10]
    want = plain_tree(texts, 3)
    out = line_templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sum(map(len, want.values())) > 50
    for row in out:
        lines = texts[row.doc_id].split("\n")
        assert row.n_dropped == len(want[texts[row.doc_id]])
        assert row.text.split() == " ".join(own for i, own in enumerate(lines) if i not in want[texts[row.doc_id]]).split()


def test_columns_of_any_name_stay(spark):
    rows = [(i, f"{prose(40, i)}\nAll rights reserved to us here.", i, "c", "t", 7) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cut int, units string, _text string, n_dropped int")
    out = line_templates.drop_recurring_lines(docs, count=None)
    assert out.columns == docs.columns
    assert {tuple(r)[2:] for r in out.collect()} == {r[2:] for r in rows}
    assert {r.n_dropped for r in line_templates.drop_recurring_lines(docs).collect()} == {1}


def test_copies_do_not_hide_a_shared_passage(spark):
    passage = "Subscribe to our weekly letter today."
    texts = [f"{prose(80, i)}\n{passage}\n{prose(80, 50 + i)}" for i in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:1] * 30)), "doc_id long, text string")
    out = line_templates.drop_recurring_lines(docs).collect()
    assert len(out) == 35
    for row in out:
        assert row.text == (texts + texts[:1] * 30)[row.doc_id].replace(passage + "\n", "")


def test_benchmark_items_are_found_wherever_they_stand(spark, odd_docs, no_docs):
    items = [(i, prose(20 + i, 500 + i), prose(1 + i % 5, 700 + i)) for i in range(60)] + [(60, "", ""), (61, None, "")]
    docs = [(i, f"{prose(37 * i, i)} {items[i][1]} {items[i][2]} {prose(90, 40 + i)}" if i % 3 else prose(400, i)) for i in range(30)]
    bench = spark.createDataFrame(items, "item_id long, question string, answer string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()}
    assert found == {(i, i) for i in range(30) if i % 3}
    # Searched in several parts, the benchmark gives the same items with the same scores.
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    whole, split = (sorted(map(tuple, decontaminate.contaminated(docs, bench, size).collect())) for size in (decontaminate.MAX_CHARS, 4000))
    assert [r[:2] for r in split] == [r[:2] for r in whole]
    assert [r[2:] for r in split] == [pytest.approx(r[2:]) for r in whole]
    assert decontaminate.clean_documents(docs, bench, 4000).count() == 10
    assert decontaminate.contaminated(odd_docs, bench).count() == decontaminate.contaminated(no_docs, bench).count() == 0
    assert decontaminate.contaminated(odd_docs, bench.limit(0)).count() == 0


def test_search_finds_what_scoring_every_item_finds():
    index = decontaminate.BenchmarkIndex([(i, prose(12, i % 37) + " " + prose(10, i), "") for i in range(200)])
    for i in range(100):
        passage = set(decontaminate.WORD.findall((prose(12, i) + " " + prose(6, 3 * i)).lower()))
        scores = {n: sum(x for w, x in share.items() if w in passage) for n, share in enumerate(index.shares)}
        assert {n for n, _ in index.search(passage)} == {n for n, s in scores.items() if s >= index.least}
