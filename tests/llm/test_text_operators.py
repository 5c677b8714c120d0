"""The text operators against brute-force versions, on small tables made up for these tests."""

import random
import re
import textwrap
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnwise.llm import (
    decontamination, license_scan, mixing, near_duplicates, quality, repeated_lines, repeated_passages, secret_scan,
)

SCHEMA = "doc_id long, text string, lang string, source string, size string, kept string"
BLANK = "[^\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda found: found[0].lower(), text)


@pytest.fixture(scope="module")
def rows():
    """Invented prose with copies, edits, shared passages, odd texts and repeated rows."""
    pick = random.Random(5)
    vocabulary = ["the", "of", "und", "É", "x1"] + ["".join(pick.choices("abcdeé", k=pick.randint(2, 7))) for _ in range(400)]
    prose = lambda n: pick.choices(vocabulary, k=n)
    base, passage = prose(300), prose(45)
    texts = [" ".join(prose(pick.randint(1, 250))) for _ in range(40)]
    for i in range(30):
        copy = list(base)
        for _ in range(i % 7):
            copy[pick.randrange(300)] = f"new{pick.random()}"
        texts.append(" ".join(copy))
    texts += [" ".join(prose(30) + passage + prose(30)) for _ in range(10)]
    texts += ["a " * 200, "A a a", "one two three four", "One two three four", "", None, " \n\t", "b c " * 60, "ß" * 5000]
    rows = [(i, text, pick.choice(["en", "xx", None]), pick.choice(["a", "b", "é", None]), "s", None) for i, text in enumerate(texts)]
    return rows + [rows[3], rows[45]]  # repeated rows


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_groups(documents, rows, nothing):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(BLANK, lower(text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    found = near_duplicates.near_duplicate_groups(documents).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == {(d, len(s), group[d], group[d] == d) for d, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0
    left = near_duplicates.without_near_duplicates(documents)
    assert left.columns == documents.columns
    assert {r.doc_id for r in left.collect()} == {d for d in group if group[d] == d}


def test_corpus_keeps_one_of_two_documents_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(200)]
    edited = ["new" if i in (20, 60, 100, 140) else word for i, word in enumerate(words)]  # 176 of 216 shingles are shared
    pair = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, pair, "").collect()] == [1]
    assert near_duplicates.without_near_duplicates(pair, similarity=85).count() == 2


def test_texts_that_share_an_id_are_judged_apart(spark, nothing):
    words = lambda n: " ".join(f"{n}{i}" for i in range(200))
    texts = [(1, words("a")), (2, words("a")), (2, words("b")), (3, words("b") + " x"), (4, words("c")), (4, words("c")), (5, None), (5, None), (None, "z")]
    rows = [(doc_id, text, 7, "k") for doc_id, text in texts]
    table = spark.createDataFrame(rows, "doc_id long, text string, _part int, key string")
    left = near_duplicates.without_near_duplicates(table)
    assert left.columns == table.columns
    assert Counter(map(tuple, left.collect())) == Counter(rows[i] for i in (0, 2, 4, 6, 8))
    assert near_duplicates.without_near_duplicates(nothing).count() == 0


def test_crowded_bands_are_split_without_loss(documents, monkeypatch):
    rows = lambda: Counter(map(tuple, near_duplicates.near_duplicate_groups(documents).collect()))
    expected = rows()
    monkeypatch.setattr(near_duplicates, "_SHARE", 3)
    assert rows() == expected


def test_repeated_passages(documents, rows, nothing):
    words = [re.findall(BLANK, row[1] or "") for row in rows]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = []
    for row, own in zip(rows, words):
        gone = {j for i in range(len(own) - 34) if seen[tuple(own[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected.append((row[0], len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone)))
    assert Counter(map(tuple, repeated_passages.remove_repeated_passages(documents).collect())) == Counter(expected)
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_crowded_minimisers_are_split_without_loss(documents):
    texts = documents.selectExpr("xxhash64(doc_id, text) as row_key", "text")
    places = lambda hot: {
        (r.row_key, i) for r in repeated_passages.repeated_stretches(texts, hot=hot).collect() for i in range(r.begin, r.last + 1)
    }
    assert places(0) == places(10**9)


def test_benchmark_overlap(spark, documents, rows, nothing):
    word = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = [(100, rows[70][1]), (7, "Three, four!"), (8, ""), (9, None), (11, "zz " + (rows[45][1] or "")[:200]), (7, "Three, four!")]
    windows = defaultdict(set)
    for item_id, text in items:
        words = re.findall(word, lower(text or ""))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i : i + size])].add(str(item_id))
    expected = []
    for row in rows:
        words, hit, found = re.findall(word, lower(row[1] or "")), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    found |= own
                    hit |= set(range(i, i + size))
        expected.append((row[0], len(words), len(hit), len(found), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r) for r in decontamination.benchmark_overlap(documents, benchmark).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
    assert decontamination.benchmark_overlap(nothing, benchmark).count() == 0
    assert decontamination.benchmark_overlap(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0
    clean = decontamination.without_benchmark_passages(documents, benchmark)
    assert Counter(r.doc_id for r in clean.collect()) == Counter(x[0] for x in expected if not x[2])


def test_quality_measures(documents, rows, nothing):
    expected = []
    for row in rows:
        text = row[1] or ""
        words = re.findall(BLANK, text)
        phrases = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {j for i in range(len(words) - 2) if phrases[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if re.search(BLANK, line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected.append((
            row[0], len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed,
        ))
    report = quality.quality_report(documents).collect()
    assert Counter(tuple(r)[:7] for r in report) == Counter(expected)
    assert not any(r.kept for r in report if r.base_failed)
    assert quality.quality_report(nothing).count() == 0


def test_unusual_characters_fail(spark):
    prose = "the house of the old man and the sea was in that part of town " * 3
    plain = [(i, " ".join(random.Random(i).sample((prose * 3).split(), 120)), "en") for i in range(30)]
    rows = plain + [(99, "#$% &&& ||| <<>> 12 " * 30 + " ".join(f"*{i}" for i in range(200)), "en")]
    report = {r.doc_id: r for r in quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert report[99].class_distance > max(report[i].class_distance for i in range(30)) and not report[99].kept


def test_a_text_does_not_vouch_for_itself(spark):
    vocabulary = ("the house of the old man and the sea was in that part of town " * 9).split()
    rows = [(i, " ".join(random.Random(i).sample(vocabulary, 110)), "en") for i in range(quality.FEWEST_REFERENCES)]
    rows += [(1000, " ".join(f"{i * 7919 % 10007}-{i}" for i in range(200)), "fr"), (1001, rows[0][1], "fr")]
    report = quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id: r.kept for r in report.where("doc_id >= 1000").collect()} == {1000: False, 1001: True}


def test_columns_may_have_any_name(documents):
    table = documents.select("*", *[F.lit(1).alias(name) for name in ("_part", "_target", "_size", "key", "maybe", "row")])
    assert mixing.mixed(table).columns == table.columns and mixing.mixed(table).count() > 0
    assert quality.sound_documents(table).columns == table.columns and quality.sound_documents(table).count() > 0


def test_mix_meets_targets(spark, documents, nothing):
    pick = random.Random(2)
    rows = [(i, "w " * pick.randint(0, 40), pick.choice(["a"] * 9 + ["b", "c", None])) for i in range(3000)]
    report = mixing.mix_report(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    names, taken, targets, sizes = {r[0]: r[2] for r in rows}, Counter(), {}, Counter()
    for row in report:
        assert row.taken <= 3 * row["size"]
        taken[names[row.doc_id]] += row.taken
        sizes[names[row.doc_id]] += row["size"]
        targets[names[row.doc_id]] = row.target
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    # Of the small sources only the last one, which weighs most, reaches three times its size.
    rest = sum(sizes.values()) - 3 * sizes[None]
    assert targets == pytest.approx({None: 3 * sizes[None], "a": rest * 5 / 8, "b": rest * 2 / 8, "c": rest / 8})
    assert all(abs(taken[name] - targets[name]) <= 40 for name in targets)
    assert mixing.mix_report(nothing).count() == 0
    mixed = mixing.mixed(documents)
    assert mixed.columns == documents.columns
    assert sum(len(re.findall(BLANK, r.text or "")) for r in mixed.collect()) == sum(r.taken for r in mixing.mix_report(documents).collect())


def test_secrets_by_form_and_by_model(spark, documents, nothing):
    # All credentials here are made up for the test.
    texts = [
        "x password = hunter2x, API_KEY:\"abcdef\" token=abc", "é AKIA" + "Q" * 16 + " " + "0f" * 12, "password=token:abcdefg", "", None,
        "see aGVsbG8gd29ybGQgMTIzNDU2Nzg5MGFiY2Q here", "abteilung_und_verwaltung_der_stadt",
    ]
    samples = secret_scan.random_samples(spark, 400)
    words = ["abteilung", "verwaltung", "international", "administration", "und_der_stadt", "description_of_the", "configuration"]
    ordinary = [("".join(random.Random(i).sample(words, 2)), 0) for i in range(400)]
    data = samples.union(spark.createDataFrame(ordinary, "string string, is_random int")).union(secret_scan.name_samples(spark, 400))
    held_out = "pmod(hash(string), 4) = 0"
    weights = secret_scan.train_weights(data.where(f"not {held_out}"))
    judged = data.where(held_out).where("length(string) >= 20")
    wrong = judged.where((secret_scan.evidence(judged.string, weights) >= secret_scan.LEAST_EVIDENCE) != (judged.is_random == 1))
    assert wrong.count() <= 0.05 * judged.count()
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.begin : s.end]) for s in r.spans] for r in secret_scan.find_secrets(table, weights).collect()}
    assert found[0] == [("assign", "password = hunter2x"), ("assign", 'API_KEY:"abcdef')]
    assert found[1] == [("access", "AKIA" + "Q" * 16), ("hex", "0f" * 12)]
    assert found[2] == [] and found[3] == [] and found[4] == [] and found[6] == []
    assert found[5] == [("random", "aGVsbG8gd29ybGQgMTIzNDU2Nzg5MGFiY2Q")]
    assert secret_scan.scan(nothing).count() == 0


def test_licenses(spark):
    mit = "Permission is hereby granted, free of charge, to any person"
    texts = [
        "Some text.\nReleased under the MIT License.\nMore", "Licensed under CC BY-NC 4.0.", "The license was lost.", None, "",
        license_scan.SENTENCES["bsd-grant"] + ":\n\n1. " + license_scan.SENTENCES["bsd-source"] + ".\n2. " + license_scan.SENTENCES["bsd-binary"] + ".",
        license_scan.SENTENCES["mit-notice"] + ". " + license_scan.SENTENCES["mit-grant"] + ".", mit,
    ]
    found = license_scan.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.licenses for r in found} == {0: ["MIT"], 1: ["CC-BY-NC-4.0"], 2: [], 3: [], 4: [], 5: ["BSD-2-Clause"], 6: [], 7: []}
    assert all(re.search(license_scan.SIGNS, sentence) for sentence in license_scan.SENTENCES.values())


def test_paths_and_numbered_names_are_no_secrets(spark, documents):
    names = [
        "usr/local/share/applications", "article/2024/05/news-of-the-day", "invoice-number-2024-000123",
        "wp-content/uploads/2019/11/header-image-1024x768", "customer_id_000012345678",
    ]
    secret = "q7Rz/K2vX9+bLw4TnE8sYc1G"  # made up for the test
    text = " ".join([*names, secret])
    table = documents.select("doc_id", "text").union(spark.createDataFrame([(1000, text)], "doc_id long, text string"))
    spans = secret_scan.scan(table).where("doc_id = 1000").first().spans
    assert [text[s.begin : s.end] for s in spans] == [secret]


#: Licence notices as published, a paragraph each.
NOTICES = [
    ("Apache-2.0", [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at',
        "http://www.apache.org/licenses/LICENSE-2.0",
    ]),
    ("BSD-2-Clause", BSD := [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    ]),
    ("BSD-3-Clause", BSD + [
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ]),
    ("CC-BY-4.0", ["This work is licensed under a Creative Commons Attribution 4.0 International License."]),
    ("CC-BY-NC-4.0", ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."]),
    ("GPL-3.0-only", ["This work is licensed under the GNU General Public License, version 3."]),
    ("GPL-3.0-or-later", [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
    ]),
    ("CC-BY-SA-4.0", ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."]),
    ("CC-BY-SA-4.0", ["Licensed under CC BY-SA 4.0."]),
    ("CC0-1.0", ["To the extent possible under law, Jane Doe has waived all copyright and related or neighboring rights to this work."]),
    ("CC0-1.0", [
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide. This software is distributed without any warranty.",
    ]),
    ("ISC", [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ]),
    ("MPL-2.0", [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ]),
    *((name, [
        f"This {work} is free software{stop} you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the Free Software Foundation{end} either version {version} of the License, or (at your option) any later version.",
        f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more details.",
    ]) for name, work, kind, version, stop, end in [
        ("GPL-2.0-or-later", "program", "General", "2", ";", ";"),
        ("LGPL-2.1-or-later", "library", "Lesser General", "2.1", ";", ";"),
        ("LGPL-3.0-or-later", "program", "Lesser General", "3", ":", ","),
        ("AGPL-3.0-or-later", "program", "Affero General", "3", ":", ","),
    ]),
    ("GPL-2.0-only", [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    ]),
    ("MIT", [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ]),
]


def test_published_notices_are_found_however_they_are_wrapped(spark):
    texts = []
    for name, paragraphs in NOTICES:
        for width in (25, 40, 57, 72, 80, 1000):
            lines = "\n\n".join(textwrap.fill(p, width) for p in paragraphs).split("\n")
            texts.append((name, "Copyright 2024 Somebody\n\n" + "\n".join(lines)))
            texts.append((name, "int a;\n/*\n" + "\n".join(f" * {line}".rstrip() for line in lines) + "\n */\nint b;"))
            texts += [(name, "\n".join(f"{mark} {line}".rstrip() for line in lines)) for mark in ("#", "//", "--")]
    found = license_scan.find_licenses(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string"))
    assert [(texts[r.doc_id], r.licenses) for r in found.collect() if r.licenses != [texts[r.doc_id][0]]] == []


def test_everyday_notices(spark):
    notices = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT", "Distributed under the MIT License.": "MIT",
        "MIT License": "MIT", "SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "This software is licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": "CC-BY-3.0",
        "Text is available under the Creative Commons Attribution-ShareAlike License.": "CC-BY-SA", "Photo: Jane Doe, under CC BY-NC-SA 2.0.": None,
        "Published under CC BY-NC-SA 2.0, a free license.": "CC-BY-NC-SA-2.0", "Licensed under the MIT license.": "MIT",
        "The license of MIT was under review.": None, "We met under the apache license plate.": None, "Its driving license fell under a car.": None,
    }
    rows = list(enumerate("Intro.\n\n" + text + "\n\nMore." for text in notices))
    found = {r.doc_id: r.licenses for r in license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {text: found[i] for i, text in enumerate(notices)} == {text: [name] if name else [] for text, name in notices.items()}


def test_starred_items_outside_comments_are_sentences(spark):
    items = [license_scan.SENTENCES[name].replace(" ", "\n  ", 9) for name in ("bsd-grant", "bsd-source", "bsd-binary")]
    table = spark.createDataFrame([(1, "see src/*\n* " + "\n* ".join(items))], "doc_id long, text string")
    assert license_scan.find_licenses(table).first().licenses == ["BSD-2-Clause"]


def test_removed_lines_of_random_texts(spark):
    pick = random.Random(8)
    rows = [(i, "\n".join(pick.choices(["a", " b", "c ", "", "\t", "d"], k=pick.randint(0, 40)))) for i in range(25)]
    seen, expected = set(), []
    for doc_id, text in rows:
        lines, gone = text.split("\n"), set()
        places = [i for i, line in enumerate(lines) if line.strip()]
        for i in range(len(places) - 2):
            window = tuple(lines[j].strip() for j in places[i : i + 3])
            gone |= set(places[i : i + 3]) if window in seen else set()
            seen.add(window)
        expected.append((doc_id, len(places), len(gone), "\n".join(line for i, line in enumerate(lines) if i not in gone)))
    found = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == expected


def test_repeated_lines(spark, nothing):
    texts = ["a\nb\nc\nd", "x\n\na\n b\nc \nd\ny", "a\nb", None, "p\nq\nr\np\nq\nr"]
    rows = list(enumerate(texts)) + [(0, texts[0])]
    found = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [
        (0, 4, 0, texts[0]), (0, 4, 0, texts[0]), (1, 6, 4, "x\n\ny"), (2, 2, 0, "a\nb"), (3, 0, 0, ""), (4, 6, 3, "p\nq\nr"),
    ]
    assert repeated_lines.remove_repeated_lines(nothing).count() == 0
