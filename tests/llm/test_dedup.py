import itertools

import numpy as np

from carescore.llm.components import connected_components
from carescore.llm.line_dedup import BYTES_PER_WORD, LEAST_WORDS, fingerprints, without_repeated_lines
from carescore.llm.near_duplicates import COUNTERS, _shared_rarest, near_duplicates, rarest
from carescore.llm.repeated_passages import chunk_ends, repeated_passages, without_passages
from carescore.llm.text import shingle_set

from .corpus import frame, odd_texts, sentence


def edited(text: str, places: list[int]) -> str:
    words = text.split()
    for place in places:
        words[place] = f"edit{place}"
    return " ".join(words)


def plain_groups(rows: list[tuple[int, str]]) -> dict[int, int]:
    """Least reachable id by comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        words = text.lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if v == old else v for k, v in group.items()}
    return group


def test_near_duplicates_equal_brute_force(spark):
    rows = [(i, sentence(i, 20 + 7 * i)) for i in range(20)]
    rows += [(100 + i, edited(rows[i % 20][1], [3 * j for j in range(i % 4)])) for i in range(60)]
    # a group of many near copies, a line that all of them share, and very short texts
    rows += [(300 + i, "shared opening line of every page\n" + edited(sentence(99, 90), [i % 80, (i * 7) % 80])) for i in range(60)]
    rows += [(500, "A b"), (501, "a B"), (502, "a b c")]
    got = {r.doc_id: r for r in near_duplicates(frame(spark, rows)).collect()}
    assert {i: r.component_id for i, r in got.items()} == plain_groups(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())
    assert got[500].n_shingles == 1 and got[0].n_shingles == 16


def test_near_duplicates_around_the_sketch_size(spark):
    """Texts of 60-64 shingles and copies with so many words added that three quarters are still shared."""
    rows = []
    for i in range(100):
        shingles = 60 + i % 5
        text = sentence(i, shingles + 4)
        rows += [(i, text), (1000 + i, f"{text} {sentence(5000 + i, shingles * 4 // 3 - shingles)}")]
    got = {r.doc_id: r for r in near_duplicates(frame(spark, rows)).collect()}
    assert {got[i].n_shingles for i in range(100)} == set(range(60, 65)) and got[1004].n_shingles == 85
    assert {i: r.component_id for i, r in got.items()} == {i: i % 1000 for i, _ in rows}


def test_links_among_many_less_typical_documents(spark):
    """Chains of edits that lead away from one text: only neighbours in a chain are similar, and some chains have a gap."""
    base = sentence(7, 90)
    rows = []
    for chain in range(14):
        places = [(6 * step + 11 * chain) % 90 for step in range(12)]
        depths = [d for d in range(1, 13) if chain % 2 or d not in (4, 5, 6)]
        rows += [(100 * (14 - chain) + d, edited(base, places[:d]).replace("edit", f"v{chain}x")) for d in depths]
    expected = plain_groups(rows)
    assert len(set(expected.values())) > 5
    assert {r.doc_id: r.component_id for r in near_duplicates(frame(spark, rows)).collect()} == expected


def test_pages_of_one_template_are_only_compared_if_similar(spark):
    """Half of every page is a template; some pages have an edited copy."""
    template = sentence(1, 60)
    rows = [(i, f"{template} {sentence(100 + i, 60)}") for i in range(300)]
    rows += [(1000 + i, edited(rows[i][1], [70, 90])) for i in range(0, 300, 30)]
    assert {r.doc_id: r.component_id for r in near_duplicates(frame(spark, rows)).collect()} == {i: i % 1000 for i, _ in rows}
    sets = spark.createDataFrame(
        [(i, len(s), i, bytearray(s.tobytes())) for i, s in ((i, shingle_set(t.encode())) for i, t in rows)],
        "doc_id bigint, n_shingles bigint, component bigint, shingles binary",
    )
    families = {}
    for r in _shared_rarest(sets, 75).collect():
        families.setdefault(r.family, set()).add(r.doc_id)
    assert all(any({i, 1000 + i} <= members for members in families.values()) for i in range(0, 300, 30))
    assert sum(map(len, families.values())) < 60


def test_similar_sets_share_one_of_their_rarest_shingles():
    random = np.random.default_rng(5)
    for _ in range(300):
        size = int(random.integers(1, 200))
        common = random.integers(0, 2**63, size, np.uint64)
        small, large = (np.unique(np.append(common, random.integers(0, 2**63, int(random.integers(0, 1 + size // 6)), np.uint64))) for _ in "ab")
        small, large = sorted((small, large), key=len)
        if 100 * len(np.intersect1d(small, large)) >= 75 * len(np.union1d(small, large)):
            frequencies = random.integers(0, 4, COUNTERS)
            (few, n), (more, _) = rarest(small, frequencies, 75), rarest(large, frequencies, 75)
            assert len(np.intersect1d(few[:n], more))


def test_near_duplicates_of_odd_rows(spark):
    got = near_duplicates(frame(spark, odd_texts())).collect()
    assert len(got) == len(odd_texts())
    group = {r.doc_id: r.component_id for r in got}
    assert group[1] == 1 and group[2] == 2 and group[3] == 3
    assert group[5] == 4 and group[9] == 8 and group[None] is None
    assert near_duplicates(frame(spark, [])).count() == 0


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(60, 59), (60, 60)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {60: 59}


def test_passages_over_fifty_words_are_found_after_shifts(spark):
    passages = [sentence(1000 + i, 55) for i in range(40)]
    docs = {i: sentence(i, 40 + i) + " " + passages[i] + " " + sentence(500 + i, 30) for i in range(40)}
    docs |= {100 + i: "é" * i + sentence(2000 + i, 33) + " " + passages[i] for i in range(40)}
    docs |= {200 + i: sentence(3000 + i, 100) + "\nReleased under a license of its own." for i in range(20)}
    table = frame(spark, docs)
    found = repeated_passages(table)
    rows = found.collect()
    assert {r.doc_id for r in rows} == set(range(100, 140))
    for row in rows:
        span = docs[row.doc_id].encode()[row.start : row.start + row.length]
        assert row.first_doc_ids == [row.doc_id - 100] and span.decode() in docs[row.doc_id - 100]
    left = {r.doc_id: r.text for r in without_passages(table, found).collect()}
    assert left[5] == docs[5] and len(left[105]) < len(docs[105]) - 100


def test_repeated_rows_leave_passages_whole(spark):
    passage = sentence(77, 200)
    docs = [(1, f"{sentence(1)} {passage} {sentence(2)}"), (2, f"{sentence(3, 20)} {passage} {sentence(4)}")]
    once = repeated_passages(frame(spark, docs)).collect()
    assert len(once) == 1 and once[0].length > len(passage) - 200
    assert repeated_passages(frame(spark, docs + docs[1:] * 2 + docs)).collect() == once


def test_passages_equal_comparing_all_chunks(spark):
    made = np.random.default_rng(3)
    pool = [sentence(i, 80) for i in range(12)]
    docs = {i: " ".join([sentence(100 + i, 30), *[pool[j] for j in made.integers(0, 12, 3)], sentence(200 + i, 30)]) for i in range(30)}
    first, expected = {}, {}
    for doc_id, text in docs.items():
        data, start, runs, seen = text.encode(), 0, [], set()
        for end in chunk_ends(data).tolist():
            chunk = data[start:end]
            if first.setdefault(chunk, doc_id) < doc_id or chunk in seen:
                if runs and runs[-1][1] == start:
                    runs[-1][1] = end
                else:
                    runs.append([start, end])
            seen.add(chunk)
            start = end
        expected |= {(doc_id, a): b - a for a, b in runs if b - a >= 100}
    assert {(r.doc_id, r.start): r.length for r in repeated_passages(frame(spark, docs)).collect()} == expected
    assert len(expected) > 20


def test_passages_of_odd_rows(spark):
    found = repeated_passages(frame(spark, odd_texts())).collect()
    assert {9} <= {r.doc_id for r in found} <= {7, 9, 11}
    assert repeated_passages(frame(spark, [])).count() == 0


def test_chunk_ends_depend_on_nearby_text_only():
    text = sentence(4, 400).encode()
    shifted = b"inserted words " + text
    ends, moved = set(chunk_ends(text).tolist()), {e - 15 for e in chunk_ends(shifted).tolist()}
    assert {e for e in ends if e > 40} == {e for e in moved if e > 40}
    assert np.diff(chunk_ends(b"z" * 5000), prepend=0).max() <= 1024


def plain_line_dedup(docs: dict[int, str]) -> dict[int, str]:
    """Compare every line of every document with every earlier line, and extend each match as far as it goes."""
    lines = {i: [x.encode().strip() for x in t.split("\n") if x.strip()] for i, t in sorted(docs.items())}
    order = [(i, p) for i in lines for p in range(len(lines[i]))]
    gone = {i: set() for i in lines}
    for later, (i, p) in enumerate(order):
        for j, q in order[:later]:
            length = 0
            while p + length < len(lines[i]) and q + length < len(lines[j]) and lines[i][p + length] == lines[j][q + length]:
                length += 1
            if sum(max(len(x.split()), len(x) // BYTES_PER_WORD) for x in lines[i][p : p + length]) >= LEAST_WORDS:
                gone[i] |= set(range(p, p + length))
    out = {}
    for i, text in docs.items():
        kept, number = [], 0
        for line in text.split("\n"):
            if not line.strip() or number not in gone[i]:
                kept.append(line)
            number += bool(line.strip())
        if not gone[i] or any(map(str.strip, kept)):
            out[i] = "\n".join(kept)
    return out


def test_line_dedup_equals_comparing_all_runs(spark):
    made = np.random.default_rng(5)
    lines = [sentence(i, int(n)) for i, n in enumerate(made.choice([1, 2, 3, 5, 9, 10, 30], 60))] + ["\u65e5\u672c\u8a9e" * 20, ""]
    docs = {}
    for i in range(120):
        parts = []
        for _ in range(int(made.integers(1, 5))):
            start = int(made.integers(0, len(lines)))
            parts += lines[start : start + int(made.integers(1, 8))] + [f"own {i} {len(parts)}"] * int(made.integers(0, 2))
        docs[i] = "\n".join(parts)
    got = {r.doc_id: r.text for r in without_repeated_lines(frame(spark, docs)).collect()}
    assert got == plain_line_dedup(docs)
    assert 0 < len(got) < len(docs)


def test_shared_runs_have_a_shared_fingerprint():
    made = np.random.default_rng(5)

    def some(count):
        return made.integers(0, 2**63, count).astype(np.uint64), made.integers(1, 8, count)

    for _ in range(200):
        run, words = some(7)
        run, words = run[: np.searchsorted(np.cumsum(words), LEAST_WORDS) + 1], words[: np.searchsorted(np.cumsum(words), LEAST_WORDS) + 1]
        chosen = []
        for _ in range(2):
            (before, a), (after, b) = some(made.integers(0, 6)), some(made.integers(0, 6))
            lines = np.concatenate([before, run, after])
            chosen.append(set(lines[fingerprints(lines, np.concatenate([a, words, b]))].tolist()))
        assert chosen[0] & chosen[1] & set(run.tolist())


def test_later_runs_of_lines_go(spark):
    lines = [sentence(i, 8) for i in range(40)]
    docs = {
        1: "\n".join(lines[:10]),
        2: "\n".join(["own start", "", *lines[3:8], "own end"]),
        3: "\n".join(lines[2:6]),  # a copy of a part: nothing is left
        4: "\n".join([lines[0], "between", lines[5]]),  # single short lines stay
        5: "\n".join([*lines[20:24], "middle", *lines[20:24]]),
        6: "\n".join(["own", sentence(50, 10), "end"]),
        7: "\n".join(["other", sentence(50, 10), "other end"]),  # a long line goes between new neighbours
    }
    got = {r.doc_id: r.text for r in without_repeated_lines(frame(spark, docs)).collect()}
    assert got == {
        1: docs[1], 2: "own start\n\nown end", 4: docs[4], 5: "\n".join([*lines[20:24], "middle"]), 6: docs[6], 7: "other\nother end",
    }


def test_line_dedup_of_odd_rows(spark):
    table = frame(spark, odd_texts())
    got = without_repeated_lines(table)
    assert got.columns == table.columns
    texts = [(r.doc_id, r.text) for r in got.collect()]
    # document 9 is a copy of 8, and 11 repeats one line
    expected = [(i, "same line here\n" if i == 11 else t) for i, t in odd_texts() if i != 9]
    assert sorted(texts, key=str) == sorted(expected, key=str)
    assert without_repeated_lines(frame(spark, [])).count() == 0
