"""Quality rules, site lines, source mixing and toxicity on small tables made up for the tests."""

import re
from collections import Counter

from shelfspark.llm.boilerplate import drop_boilerplate
from shelfspark.llm.mixture import mix
from shelfspark.llm.quality import BASE, POLICIES, ablation, fails, ledger
from shelfspark.llm.toxicity import build_index, drop_toxic, nearest_examples, score_toxicity


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, covered = Counter(zip(words, words[1:], words[2:])), set()
    for i in range(len(words) - 2):
        if seen[tuple(words[i : i + 3])] > 1:
            covered.update((i, i + 1, i + 2))
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_measures_match_a_plain_count(docs_of, texts):
    cases = [None, "", " \n ", "a b c a b c", "a a a a", "x\ny\nx\n\n", "é# ü* | ok", texts(0, 900), texts(0, 40) + "\n" + texts(0, 40)]
    docs = docs_of(*enumerate(cases), (3, "a b c a b c"))
    rows = ledger(docs).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter((r.doc_id, *(r[n] for n in names)) for r in rows) == Counter(
        (i, *measured(t)) for i, t in [*enumerate(cases), (3, "a b c a b c")]
    )
    assert ledger(docs.limit(0)).count() == 0


def test_policies_and_ablation_read_the_same_bits(docs_of, texts):
    stored = ledger(docs_of((1, texts(0, 60)), (2, "short"), (3, " ".join(["a|b"] * 60)))).cache()
    assert [r.doc_id for r in stored.where(~fails(POLICIES[2])).collect()] == [1]
    found = {r.rule: (r.n_failed, r.n_only) for r in ablation(stored, BASE).collect()}
    assert found == {"too_few_words": (1, 1), "repeated_words": (1, 1)}


def test_lines_common_on_their_site_go_and_others_stay(docs_of):
    site = [(i, f"Menu \nstory {i}\n\nend", "a") for i in range(6)]
    other = [(10 + i, f"tale {i}" + ("\nMenu" if i == 0 else ""), "b") for i in range(6)]
    docs = docs_of(*site, *other, (20, None, "a"), (21, "Menu", None))
    out = {r.doc_id: (r.text, r.n_dropped) for r in drop_boilerplate(docs, ratio=0.5).collect()}
    assert out[3] == ("story 3\n", 2) and out[10] == ("tale 0\nMenu", 0)
    assert out[20] == (None, 0) and out[21] == ("Menu", 0) and len(out) == 14


def test_near_copies_of_a_page_keep_their_lines(docs_of, texts):
    story = [texts(50 * i, 12) for i in range(10)]
    copies = [(i, "\n".join(["Menu", *story, f"changed {i} here"]), "a") for i in range(8)]
    others = [(100 + i, f"Menu\n{texts(1000 + 50 * i, 30)}", "a") for i in range(100)]
    docs = docs_of(*copies, *others)
    out = {r.doc_id: r.text for r in drop_boilerplate(docs).collect()}
    assert out == {i: t.removeprefix("Menu\n") for i, t, _ in [*copies, *others]}
    assert drop_boilerplate(docs.limit(0)).collect() == []


def test_each_source_gives_its_budget(spark):
    rows = [(i, "abc"[i % 3] if i % 10 else None, i % 7) for i in range(5000)]
    sizes = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    out = mix(sizes, weights=(3, 1, 2), share=1.5).collect()
    assert len(out) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in out)
    taken, targets = Counter(), {}
    for r in out:
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert abs(sum(targets.values()) - 1.5 * sum(r[2] for r in rows)) < 1
    assert sorted(out) == sorted(mix(sizes, weights=(3, 1, 2), share=1.5).collect())
    assert mix(sizes.limit(0), weights=(1,), share=1.0).count() == 0


def test_toxicity_is_learned_and_explained(spark, docs_of, texts):
    # "grumbly" stands for an insult here.
    docs = docs_of(*[(i, texts(i * 50, 30) + (" grumbly!" if i % 4 == 0 else "")) for i in range(200)], (900, None), (901, ""))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)] + [(150, None)], "doc_id bigint, toxic int")
    index = nearest_examples(docs, labels)
    out = {r.doc_id: r for r in score_toxicity(docs, index).collect()}
    assert all(out[i].predicted == int(i % 4 == 0) for i in range(200)) and out[900].predicted == out[901].predicted == 0
    assert out[104].evidence[0].toxic == 1
    assert drop_toxic(docs, index).count() == 152
    assert score_toxicity(docs, nearest_examples(docs, labels.limit(0))).where("predicted = 1").count() == 0


def test_nearest_examples_are_exact():
    words = ["aa", "bb", "cc", "dd", "ee"]
    examples = [(i, " ".join(words[j] for j in range(5) if i >> j & 1), i % 2) for i in range(1, 32)] * 10
    index = build_index([(n, t, y) for n, (_, t, y) in enumerate(examples)], [(w, 16) for w in words])
    at, w = index.vector("aa cc cc")
    near, sims = index.nearest(at, w, 7)
    assert sorted(sims, reverse=True) == list(sims)
    assert abs(sims - sorted(w @ index.weights[at], reverse=True)[:7]).max() < 1e-12


def test_toxicity_examples_may_hold_no_letters(spark, docs_of):
    insults = [(i, f"you made up insult {i}" if i % 2 else f"nice day {i}") for i in range(40)]
    docs = docs_of(*insults, (40, ""), (41, "12 34"), (42, None)).coalesce(1)
    labels = spark.createDataFrame([(i, i % 2 if i < 40 else 0) for i in range(43)], "doc_id bigint, toxic int")
    kept = drop_toxic(docs, nearest_examples(docs, labels))
    assert {r.doc_id for r in kept.collect()} == {*range(0, 40, 2), 40, 41, 42}
