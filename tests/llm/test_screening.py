import re
from collections import Counter

from pyspark.sql import functions as F

from carescore.llm import decontamination
from carescore.llm.chat_format import PART, format_conversations, read_back, text_part
from carescore.llm.decontamination import benchmark_passages
from carescore.llm.license_scan import license_notices
from carescore.llm.license_texts import BSD_CONDITIONS, BSD_DISCLAIMER, BSD_NAMES, NOTICES
from carescore.llm.quality_rules import good_documents, quality_verdicts

from .corpus import frame, odd_texts, sentence


def items(spark, texts):
    return spark.createDataFrame(list(texts.items()), "item_id bigint, text string")


def test_benchmark_passages_are_found_anywhere(spark):
    bench = {i: sentence(700 + i, 9 + 4 * i) for i in range(14)} | {50: "too short", 51: None, 52: ""}
    docs = {i: f"{sentence(i, 30 + i)} {bench[i].upper()}, {sentence(40 + i, 20)}" for i in range(14)}
    docs |= {20 + i: sentence(200 + i, 150) for i in range(20)}
    words = bench[13].split()
    docs[60] = " ".join(["before", *words[:30], "edited", *words[31:], "behind"])
    found = benchmark_passages(frame(spark, docs), items(spark, bench)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(14)} | {(60, 13)}
    assert all(r.first_word == 30 + r.doc_id and r.similarity == 1 for r in found if r.doc_id < 14)


def test_benchmark_items_that_lack_words_are_found_at_either_end_of_a_document(spark):
    bench = {i: sentence(700 + i, 38) for i in range(200)}
    docs = {}
    for i, text in bench.items():
        words, missing = text.split(), i % 9
        docs[2 * i] = " ".join([*words[missing:], sentence(2000 + i, 40 + i % 7)])
        docs[2 * i + 1] = " ".join([sentence(3000 + i, 40 + i % 7), *words[: 38 - missing]])
    found = benchmark_passages(frame(spark, docs).coalesce(1), items(spark, bench)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(2 * i + end, i) for i in bench for end in (0, 1)}


def test_benchmark_passages_equal_comparing_every_place(spark):
    """Items with up to six replaced words, around the least similarity, against a plain search of every place."""
    bench = {i: sentence(700 + i, 30 + i % 50) for i in range(120)}
    docs = {}
    for i, text in bench.items():
        words = text.split()
        for edit in range(i % 7):
            words[(edit + 1) * len(words) // (i % 7 + 1)] = f"edit{edit}"
        docs[i] = " ".join([sentence(2000 + i, 25), *words, sentence(3000 + i, 25)])

    def weights(words):
        return Counter(zip(*(words[place:] for place in range(5))))

    want = set()
    for doc_id, document in docs.items():
        words = document.split()
        for item_id, text in bench.items():
            item = text.split()
            mine = weights(item)
            if not mine.keys() & weights(words).keys():
                continue
            for start in range(len(words) - 4):
                other = weights(words[start : start + len(item)])
                if (mine & other).total() >= 0.75 * (mine | other).total():
                    want.add((doc_id, item_id))
    assert 30 < len(want) < len(bench)
    found = benchmark_passages(frame(spark, docs), items(spark, bench)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want


def test_large_benchmarks_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BYTES_PER_PASS", 700)
    bench = {i: sentence(700 + i, 30) for i in range(8)} | {8: sentence(708, 200)}
    assert [len(block) for block in decontamination._blocks((i, t.encode()) for i, t in bench.items())][-1] == 1
    docs = {i: f"{sentence(i, 30)} {text}" for i, text in bench.items()}
    found = benchmark_passages(frame(spark, docs), items(spark, bench)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in bench]


def test_benchmark_passages_of_odd_rows(spark):
    assert benchmark_passages(frame(spark, odd_texts()), items(spark, {1: sentence(10)})).count() == 2
    assert benchmark_passages(frame(spark, odd_texts()), items(spark, {1: None})).count() == 0
    assert benchmark_passages(frame(spark, []), items(spark, {1: sentence(10)})).count() == 0


def test_license_notices(spark):
    docs = {
        1: sentence(1) + "\nReleased under the MIT License.",
        2: "licensed under the apache license version 2.0 " + sentence(2, 300),
        3: sentence(3) + " This work is licensed under the GNU General Public License, version 3. " + sentence(4),
        4: "The MIT license is mentioned, and nothing is released under it.",
        5: f"{sentence(5)} {BSD_CONDITIONS.replace('or without', 'or without any')} {BSD_NAMES} {BSD_DISCLAIMER} {sentence(6)}",
    }
    got = {(r.doc_id, r.license) for r in license_notices(frame(spark, docs), percent=60).collect()}
    assert got == {(1, "MIT"), (2, "Apache-2.0"), (3, "GPL-3.0-only"), (5, "BSD-3-Clause")}
    assert license_notices(frame(spark, odd_texts())).count() == 0
    assert license_notices(frame(spark, [])).count() == 0


def plain_licenses(text: str, percent: int = 75) -> set[str]:
    """Compare every template with every stretch of the text of twice to four times its size, by five-word shingles."""

    def shingles(some: str) -> list[tuple]:
        words = re.sub(r"[\s!-/:-@\[-`{-~]+", " ", some.lower()).split()
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    known, found, places = [(name, set(shingles(t))) for name, t in NOTICES], set(), shingles(text)
    for name, template in known:
        step = 1 << (len(template) - 1).bit_length()
        for start in range(0, len(places), step):
            window = set(places[start : start + 2 * step])
            told = all(
                2 * len((template - other) & window) >= len(template - other) for n, other in known if n != name and template & other
            )
            if told and 100 * len(template & window) >= percent * len(template):
                found.add(name)
    return found


def test_similar_licenses_are_told_apart(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    texts = {
        "GPL-2.0-or-later": gnu.format("", ";", 2), "GPL-3.0-or-later": gnu.format("", ",", 3), "LGPL-3.0-or-later": gnu.format("Lesser ", ",", 3),
        "LGPL-2.1-or-later": gnu.format("Lesser ", ";", 2.1), "AGPL-3.0-or-later": gnu.format("Affero ", ",", 3),
        "BSD-2-Clause": f"{BSD_CONDITIONS} {BSD_DISCLAIMER}", "BSD-3-Clause": f"{BSD_CONDITIONS} {BSD_NAMES} {BSD_DISCLAIMER}",
    }
    cases = [(name, f"{sentence(i, 37 * i)} {text} {sentence(50 + i)}") for i, (name, text) in enumerate(texts.items())]
    cases += [(name, f"{sentence(80 + i, 11 * i)} {text} {sentence(50 + i)}") for i, (name, text) in enumerate(NOTICES)]
    found = {}
    for r in license_notices(frame(spark, {i: text for i, (_, text) in enumerate(cases)})).collect():
        found.setdefault(r.doc_id, set()).add(r.license)
    assert found == {i: {name} for i, (name, _) in enumerate(cases)}
    assert found == {i: plain_licenses(text) for i, (_, text) in enumerate(cases)}


def plain_measures(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), n < 20 or 100 * len(repeated) > 30 * n)


def test_quality_measures_equal_plain_python(spark):
    rows = odd_texts() + [(30, sentence(1, 9) + " # " + sentence(1, 9) + " " + sentence(2, 40)), (31, "a b " * 30)]
    got = quality_verdicts(frame(spark, rows)).collect()
    assert sorted((tuple(r)[:7] for r in got), key=str) == sorted(((i, *plain_measures(t)) for i, t in rows), key=str)
    assert not any(r.kept and r.base_failed for r in got)


def test_quality_thresholds_follow_the_group(spark):
    rows = [(i, sentence(i, 50 + i)) for i in range(60)]
    junk = [(100 + i, " ".join(w + "$%&" for w in sentence(i, 60).split())) for i in range(3)]
    marked = [(200 + i, " ".join(w + "#" for w in sentence(i, 60).split())) for i in range(60)]  # usual for its source
    table = frame(spark, rows + junk + marked).withColumn("source", F.when(F.col("doc_id") >= 200, None).otherwise("web"))
    kept = {r.doc_id for r in good_documents(table).collect()}
    assert kept == {i for i, _ in rows + marked}
    assert good_documents(frame(spark, [])).count() == 0


def test_repeats_are_judged_by_the_group(spark):
    """A fifth of the words repeated is unusual among texts without repeats, and usual among texts like it."""
    def repeating(i):
        return f"{sentence(i, 10)} {sentence(1000 + i, 80)} {sentence(i, 10)}"

    rows = [(i, sentence(i, 100)) for i in range(60)] + [(i, repeating(i)) for i in [100, *range(200, 260)]]
    table = frame(spark, rows).withColumn("source", F.when(F.col("doc_id") >= 200, "forms").otherwise("web"))
    verdicts = {r.doc_id: r for r in quality_verdicts(table).collect()}
    assert verdicts[100].n_repeat_words == 20 and not verdicts[100].base_failed
    assert [i for i, r in verdicts.items() if not r.kept] == [100]


def test_conversations_read_back(spark):
    # made-up turns, some of which look like markers of chat templates
    turns = [(1, 0, "system", "a"), (1, 1, "user", "x < y \\l \\b \\"), (1, 2, "assistant", "</turn><turn>"),
             (1, 3, "assistant", None), (2, 0, "assistant", "é\U0001f600\\### Assistant:"), (3, None, None, "")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in read_back(format_conversations(table.withColumn("parts", text_part(F.col("text"))))).collect()}
    assert got[1].turns_text == "system\na\nuser\nx < y \\l \\b \\\nassistant\n</turn><turn>\nassistant\n\n"
    assert got[1].loss_text == "</turn><turn>" and got[1].n_turns == 4
    assert got[2].loss_text == "é\U0001f600\\### Assistant:" and got[3].turns_text == "\n\n"


def test_conversations_with_repeated_turns_and_clashing_columns(spark):
    # made-up turns; a repeated row is a turn of its own, and other columns are ignored
    turns = [(1, 0, "user", "hi", "x", 1), (1, 0, "user", "hi", "x", 1), (1, 1, "assistant", "yes", None, None)]
    schema = "conv_id bigint, turn bigint, role string, text string, formatted string, attachments int"
    table = spark.createDataFrame(turns, schema).withColumn("parts", text_part(F.col("text")))
    row = read_back(format_conversations(table)).collect()[0]
    assert (row.turns_text, row.loss_text, row.n_turns) == ("user\nhi\nuser\nhi\nassistant\nyes\n", "yes", 3)
    assert read_back(format_conversations(table.limit(0))).isEmpty()


def test_attachments_are_recorded_in_order(spark):
    parts = [("text", "see <this>", None, None), ("image", None, "s3://a", 2.0), (None, " and ", None, None),
             ("audio", None, "s3://b", 1.5), ("sketch", None, "s3://c", 3.0)]
    table = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id int, turn int, role string, parts array<{PART}>")
    row = format_conversations(table).collect()[0]
    assert row.formatted == "<turn>user<text>see \\lthis><@image> and <@audio><@sketch></turn><turn>assistant<text></turn>"
    assert [tuple(a) for a in row.attachments] == [("image", "s3://a", 512), ("audio", "s3://b", 38), ("sketch", "s3://c", 0)]
    assert row.attachment_tokens == 550
