"""Hard negatives, source mixing and spelling variants against plain versions."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from carescore.llm.hard_negatives import hard_negatives, product
from carescore.llm.source_mix import mix_plan, mix_rules, mixed_documents
from carescore.llm.spelling_variants import spelling_variants

from .corpus import frame, odd_texts, sentence

EMBEDDING = "vec_id bigint, embedding array<float>, label int, score string, anchor_group int, positives string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (100, 67, 129), (65, 200, 40)])
def test_strassen_product_is_exact(shape):
    made = np.random.default_rng(3)
    a, b = made.integers(-(2**20), 2**20, shape[:2]), made.integers(-(2**20), 2**20, shape[1:])
    assert (product(a, b) == a @ b).all()


def plain_negatives(rows):
    usable = {}
    for vec_id, vector, label in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[vec_id] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    out = []
    for anchor, (label, vector) in usable.items():
        if anchor % 100:
            continue
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in usable.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if usable[i][0] == label][:5]:
            near = [i for i in order if usable[i][0] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(anchor, p, rank, i, score[p], score[i]) for rank, i in enumerate(near[:5], 1)]
    return sorted(out)


def embedding_frame(spark, rows):
    return spark.createDataFrame([(*row, None, None, None) for row in rows], EMBEDDING)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    made = np.random.default_rng(11)
    centres = made.normal(size=(4, 12))
    rows = []
    for i in range(900):
        label = int(made.integers(0, 4)) if i % 3 else 1  # one label holds more than a third
        # coarse steps give many equal scores
        rows.append((i, (np.round((centres[i % 4] + made.normal(size=12)) * 4) / 64).tolist(), label))
    rows += [(1000, [0.1] * 5, 2), (1001, [], 2), (1100, None, 2), (1200, [0.1] * 12, None), (None, [0.1], 1)]
    rows += [(1300, [float("nan")] * 12, 1), (1400, [0.1, None], 1), (1500, [math.inf], 1), (1600, [-0.5] * 12, 9)]
    got = sorted(map(tuple, hard_negatives(embedding_frame(spark, rows + rows[:150])).collect()))
    assert got == plain_negatives(rows) and len(got) > 100
    # the same from many small groups and tiles
    for name, size in {"ANCHORS_PER_GROUP": 4, "CANDIDATES_PER_GROUP": 300, "ANCHORS_PER_TILE": 2, "CANDIDATES_PER_TILE": 50}.items():
        monkeypatch.setattr(f"carescore.llm.hard_negatives.{name}", size)
    assert sorted(map(tuple, hard_negatives(embedding_frame(spark, rows)).collect())) == got


def test_hard_negatives_without_rows_or_anchors(spark):
    assert hard_negatives(embedding_frame(spark, [])).count() == 0
    assert hard_negatives(embedding_frame(spark, [(1, [0.5], 1), (2, [0.5], 2)])).count() == 0


def plain_targets(sizes, weights=(5, 2, 1)):
    """Share all words by weight; whatever exceeds three times a source's size goes to the others."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        total = sum(w for s, w in weight.items() if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / total for s in sizes}
        above = {s for s in sizes if target[s] > 3 * sizes[s]}
        if not above:
            return target
        full |= above


def source_frame(spark, rows):
    return spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id bigint, text string, source string, size int, place int")


def test_sources_are_mixed_to_their_targets(spark):
    lengths = {"a": (300, 40), "b": (30, 500), "É": (200, 10), "z": (3, 9), None: (50, 200), "hot": (900, 60)}
    made = np.random.default_rng(2)
    rows = []
    for source, (documents, words) in lengths.items():
        rows += [(len(rows) + i, "w\x0b " * int(made.integers(1, 2 * words)), source) for i in range(documents)]
    rows += [(9001, "long " * 30_000, "hot"), (9002, None, "a"), (9003, "", "a"), (9004, " \n", "b"), (None, "x y", "b"), (9005, "x y", "a"), (9005, "x y", "a")]
    table = source_frame(spark, rows)
    plan = mix_plan(table)
    got = plan.collect()
    assert sorted(got, key=str) == sorted(mix_plan(table.repartition(5)).collect(), key=str)
    assert len(got) == len(rows) and all(r.copies <= 3 and (r.size or not r.copies) for r in got)
    words, source_of = Counter(), {doc_id: source for doc_id, _, source in rows}
    taken, target = Counter(), {}
    for _, text, source in rows:
        words[source] += len((text or "").split())
    for r in got:
        source = source_of[r.doc_id]
        taken[source] += r.size * r.copies
        target[source] = r.target
        assert r.source_size == words[source]
    wanted = plain_targets(words)
    for source, target_words in wanted.items():
        assert target[source] == pytest.approx(target_words)
        left_out = min((r.size for r in got if r.size and source_of[r.doc_id] == source and r.copies < 3), default=1)
        assert 0 <= target_words - taken[source] <= max(0.001 * target_words, left_out)
    mixed = mixed_documents(table, mix_rules(table))
    assert mixed.columns == table.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: n for i, n in _copies(got).items() if n})


def _copies(plan):
    copies = Counter()
    for r in plan:
        copies[r.doc_id] += r.copies
    return copies


def test_greater_budgets_keep_what_was_taken(spark):
    rows = [(i, "w " * (5 + i % 7), "ab"[i % 2]) for i in range(800)]
    small, large = ({r.doc_id: r.copies for r in mix_plan(source_frame(spark, rows), w).collect()} for w in ((2, 5), (3, 5)))
    assert all(small[i] <= large[i] for i in small if i % 2 == 0)


def test_mix_of_nothing(spark):
    assert mix_plan(source_frame(spark, [])).count() == 0
    assert [r.copies for r in mix_plan(source_frame(spark, [(1, None, None), (2, "", "a")])).collect()] == [0, 0]


def plain_variants(texts):
    counts = Counter(
        w.translate({c: c + 32 for c in range(65, 91)}) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    )
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    near = defaultdict(set)
    long = [w for w in n if len(w) > 100]
    for a in long:
        near[a] = {b for b in long if a == b + a[-1] or b == a + b[-1]}
    for a in n.keys() - set(long):
        edits = {a[:i] + a[i + 1 :] for i in range(len(a))}
        edits |= {a[:i] + chr(c) + a[i + 1 :] for i in range(len(a)) for c in (*range(97, 123), *range(192, 256)) if chr(c) != a[i]}
        for b in edits & n.keys():
            near[a].add(b)
            near[b].add(a)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda b: (-n[b], b))
        if n[best] >= 5 * n[w]:
            form[w] = best
    def root(w):
        return root(form[w]) if w in form else w
    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    made = np.random.default_rng(8)
    base = sentence(5, 60).split() + ["Élégance", "naïveté", "aaaaaaa", "ÿÿÿÿÿÿÿ", "conversation"]
    words = []
    for word in base:
        # a word, rarer misspellings, and yet rarer misspellings of one of these
        times, spelling = 400, word
        for _ in range(3):
            words += [spelling] * times
            for _ in range(4):
                i, letter = int(made.integers(0, len(spelling))), "abéÀz"[int(made.integers(0, 5))]
                other = [spelling[:i] + spelling[i + 1 :], spelling[:i] + letter + spelling[i:], spelling[:i] + letter + spelling[i + 1 :]]
                words += [other[int(made.integers(0, 3))]] * max(5, times // int(made.integers(2, 12)))
            spelling, times = words[-1], times // 8
    words += ["conversations"] * 4 + ["x" * 3_000] * 5 + ["x" * 2_999] * 30
    order = made.permutation(len(words)).tolist()
    texts = [" ,".join(words[i] for i in order[k::50]) for k in range(50)] + [t for _, t in odd_texts()]
    table = frame(spark, list(enumerate(texts)))
    expected = plain_variants(texts)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(table).collect()}
    assert got.keys() == expected.keys()
    assert not [(w[:20], got[w], expected[w]) for w in got if got[w] != expected[w]]
    assert sum(1 for form, root, *_ in got.values() if form and form != root) > 5
    monkeypatch.setattr("carescore.llm.spelling_variants.WORDS_PER_PASS", 100)  # several passes
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(table).collect()} == expected


def test_spelling_variants_without_words(spark):
    assert spelling_variants(frame(spark, [])).count() == 0
    assert spelling_variants(frame(spark, [(1, None), (2, "short ones 123")])).count() == 0
