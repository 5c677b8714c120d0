"""Lexical search, infilling and packing against brute-force versions and exact round trips, on made-up texts."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnwise.llm import fill_middle, lexical_search, packing
from churnwise.llm.token_files import Encoder

TERM = "[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UNIT = "[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


def best_documents(documents, items, best):
    terms = lambda text: Counter(re.findall(TERM, re.sub("[A-Z]", lambda found: found[0].lower(), text or "")))
    counted = [(doc_id, c) for doc_id, text in documents if (c := terms(text))]
    n, total = len(counted), sum(c.total() for _, c in counted)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, own in counted:
            m = 25 + 75 * own.total() * n // total
            weight = lambda term: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for _, c in counted) + 1)))
            score = sum(k * weight(t) * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t, k in terms(text).items())
            scores.append((-score, doc_id))
        found += [(item_id, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:best]) if s < 0]
    return found


def test_search(spark, monkeypatch):
    pick = random.Random(4)
    vocabulary = ["the", "The", "é", "x1", "a-b"] + [f"w{int(pick.paretovariate(0.6)) % 300}" for _ in range(600)]
    texts = [" ".join(pick.choices(vocabulary, k=pick.choice([0, 1, 9, 60, 60, 400]))) for _ in range(120)]
    texts += [None, "", " .,", texts[5], texts[5], "rare " * 400 + "word", "rare word", "rare " * 300]
    documents = list(enumerate(texts))
    items = [(7, "rare the X1 rare"), (8, ""), (9, None), (10, "unseen"), (11, texts[5]), (12, "é a-b w1 w2 w3")]
    index = lexical_search.index_documents(spark.createDataFrame(documents, "doc_id long, text string").repartition(3))
    queries = spark.createDataFrame(items + items[:1], "item_id long, text string")
    for block, first, cells in ((256, 16, 1 << 22), (2, 1, 200)):
        monkeypatch.setattr(lexical_search, "QUERIES", block)
        monkeypatch.setattr(lexical_search, "_FIRST", first)
        monkeypatch.setattr(lexical_search, "_CELLS", cells)
        found = lexical_search.search(index, queries, best=4).collect()
        assert sorted(map(tuple, found)) == sorted(best_documents(documents, items, 4))
    assert lexical_search.search(index, queries.limit(0)).count() == 0
    nothing = lexical_search.index_documents(spark.createDataFrame([(1, None)], "doc_id long, text string"))
    assert lexical_search.search(nothing, queries).count() == 0


def test_cuts_fall_between_words(monkeypatch):
    pick, counts = random.Random(3), fill_middle.WordCounts()
    for length in [0, 1, 2, 3, 30, 300, 3000] * 20 + [9000]:
        text = "".join(pick.choices(["ab", "é", " ", "\n", "x", "yz. ", "  ", " "], k=length)) if length < 9000 else "a" * 9000
        units, data = re.findall(UNIT, text), text.encode()
        n, chunks = counts.of(data)
        assert n == len(units)
        for unit in {0, n, pick.randint(0, n), pick.randint(0, n)}:
            assert data[: counts.end_of(data, unit, n, chunks)].decode() == "".join(units[:unit])
    text = bytes(pick.choices(range(97, 123), k=20_000))
    ends = fill_middle.chunk_ends(text)
    monkeypatch.setattr(fill_middle, "_BLOCK", 999)
    assert fill_middle.chunk_ends(text) == ends and len(ends) > 30


def test_infilling_reads_back(spark):
    texts = ["one two three four five", "", None, "has <S> inside", "a<", "<P", "  \n", "é " * 700, "S>x <M P>"]
    rows = [(i, texts[i % len(texts)], "x") for i in range(180)] + [(None, "a b c", "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = fill_middle.fill_in_middle(table).collect()
    assert Counter(r.form for r in found).keys() == {"plain", "psm", "spm"} and len(found) == len(rows)
    for row in found:
        text = texts[row.doc_id % len(texts)] or "" if row.doc_id is not None else "a b c"
        assert fill_middle.restore(row.text, row.form) == text and row.n == len(re.findall(UNIT, text))
        if row.form == "plain":
            assert row.text == text and row.prefix_chars is None
        else:
            start = row.prefix_chars
            assert row.text.endswith("<M>" + text[start : start + row.middle_chars]) and "<P>" + text[:start] in row.text
    assert fill_middle.fill_in_middle(table.limit(0)).count() == 0
    assert fill_middle.fill_in_middle(table, rate=0).where("form != 'plain'").count() == 0


@pytest.mark.parametrize("counts", [
    {2048: 5}, {1: 5000}, {700: 10**9, 1300: 10**8, 48: 5}, {1025: 7, 1023: 7}, {length: length % 13 + 1 for length in range(1, 2049, 3)},
])
def test_plans_pack_everything_tightly(counts):
    plan, packed = packing.plan_sequences(counts), Counter()
    for n, pieces in plan:
        assert n > 0 and sum(length * times for length, times in pieces.items()) <= 2048
        packed.update({length: n * times for length, times in pieces.items()})
    assert packed == counts
    used, fewest = sum(n for n, _ in plan), math.ceil(sum(length * n for length, n in counts.items()) / 2048)
    if 1300 in counts:  # a long piece takes one of the others with it, which else go in pairs
        fewest = 10**8 + 9 * 10**8 // 2
    assert used <= 1.002 * fewest + 3


def test_packed_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, pick = Tokenizer.from_file(path), random.Random(1)
    texts = [" ".join(pick.choices(["house", "é", "x\n", "İt's"], k=pick.choice([0, 3, 20, 90]))) for _ in range(150)] + [None, None, "", "a " * 300]
    rows = list(enumerate(texts)) + [(5, texts[5]), (None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    sequences, found = packing.packed_sequences(table, path, end_id=0, capacity=100).collect(), defaultdict(list)
    assert len({s.sequence_id for s in sequences}) == len(sequences)
    for sequence in sequences:
        ids, at = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        assert 0 < len(ids) <= 100
        for piece in sequence.pieces:
            assert piece.offset == at
            at += piece.length
            found[piece.doc_id].append((piece.start, piece.piece, ids[piece.offset : at]))
        assert at == len(ids)
    expected = Counter()
    for doc_id, text in rows:
        expected[doc_id, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids + [0])] += 1
    for (doc_id, ids), times in expected.items():
        pieces = sorted(found[doc_id])
        assert [i for _, _, part in pieces[::times] for i in part] == list(ids)
        assert all(len(part) == 100 for _, number, part in pieces if number) and len(pieces[0][2]) == (len(ids) - 1) % 100 + 1
    assert sum(sorted(len(s.ids) // 4 for s in sequences)[:2]) > 100  # no two of them fit into one
    assert packing.packed_sequences(table.limit(0), path, end_id=0).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_give_the_tokenizers_ids(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        encoder, pick = Encoder(file.read()), random.Random(1)
    parts = ["a", "é", "b'll", " ", " ", "\n", "\t", " ", "　", "<|endoftext|>", ".", "1", "\x1c", "\x85", "İ", "T̈"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(4000)]
    whole = [np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert encoder.encode_all([text.encode() for text in texts]) == whole
    # New words are told apart by a mark, which words may hold themselves.
    marked = ["a|b", "|", "||", " | x|", "x |\n| y", "<|endoftext|>|z", "q" * 300 + " |r"]
    whole = [np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in marked]
    assert encoder.encode_all([text.encode() for text in marked]) == whole
