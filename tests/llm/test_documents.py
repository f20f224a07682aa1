"""Operators on documents, against brute force on small rows made up for each test."""

from __future__ import annotations

import json
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from caseflow.llm import language_id, toxicity
from caseflow.llm import repeated_passages as passages
from caseflow.llm.decontamination import find_leaks
from caseflow.llm.language_model import _blocks, _log_probabilities, _pair_hash, _store_pairs, score, score_held_out, train
from caseflow.llm.near_duplicates import NearDuplicates, near_duplicates
from caseflow.llm.packing import pack, token_pieces
from caseflow.llm.repeated_passages import repeated_passages, without_repeats
from caseflow.llm.words import PUNCTUATION, cut_words, word_hash
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, block long"  # 'block' clashes with a column in use inside


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "made up", 0) for i, t in texts], SCHEMA)


def _words(rng, n, kinds=400):
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


def _near_copies(seed: int) -> list[tuple[int, str | None]]:
    """Families of edited copies, exact copies, and odd rows."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "one two", "ONE  Two", "x " * 3000]
    for _ in range(12):
        base = _words(rng, rng.choice([4, 30, 120]))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 9))):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += [" ".join(_words(rng, 60))] * 40
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, size):
    texts = _near_copies(size)
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    component = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    rows = near_duplicates(spark, _docs(spark, texts), NearDuplicates(shingle=size)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), component[i]) for i in sets}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark, _docs(spark, [])).collect() == []


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_packing_places_every_piece_without_gaps(spark, ranks):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(1)
    texts = [(i, " ".join(_words(rng, rng.choice([1, 5, 20, 60])))) for i in range(300)] + [(300, None), (301, ""), (302, "long " * 500), (302, "é漢 ' s")]
    rows = pack(spark, token_pieces(_docs(spark, texts), ranks, capacity=128), capacity=128, group_size=150).collect()
    want, total = Counter(), 0
    for i, t in texts:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        ends = list(range(len(ids), 0, -128))[::-1]  # whole pieces at the end, what is left over first
        for piece, (a, b) in enumerate(zip([0, *ends], ends)):
            want[i, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    at: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0)
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values()) <= 128
    assert len(at) <= math.ceil(total / 128) * 1.05 + 3
    assert pack(spark, token_pieces(_docs(spark, []), ranks)).collect() == []


def test_language_model_counts_and_beats_single_words(spark):
    rng = random.Random(2)
    line = ["the cat sat on the mat", "a dog ran in the park", "the dog sat in the park", "a cat ran on a mat"]
    texts = [(i, " ".join(rng.choice(line) for _ in range(rng.randrange(1, 9)))) for i in range(140)] + [(140, None), (141, ""), (142, "Unseen WORDS")]
    rows = score_held_out(spark, _docs(spark, texts), lambda i: i % 7 == 2).collect()
    counts = Counter(w for i, t in texts if i % 7 != 2 for w in [*(t or "").lower().split(), None])
    total = sum(counts.values())
    for r, (i, t) in zip(sorted(rows), texts):
        tokens = [*(t or "").lower().split(), None]
        assert (r.doc_id, r.n_tokens, r.n_known, r.train_tokens) == (i, len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens))
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def _kneser_ney(training: list[list], asked: list[list]) -> list[float]:
    """log10 probabilities of texts under an interpolated modified Kneser-Ney model of word pairs, counted plainly."""
    pairs = Counter(p for words in training for p in zip(["<begin>", *words], words))
    follows = Counter(b for _, b in pairs)
    vocabulary = len({w for words in training for w in words})

    def discounts(counts):
        n = [max(1, sum(c == k for c in counts)) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        found = [1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]]
        return [min(max(d, 0.05), k) for d, k in zip(found, (0.95, 1.9, 2.9))]

    high, low = discounts(pairs.values()), discounts(follows.values())
    off = lambda n, d: d[min(n, 3) - 1] if n else 0
    spare_low = sum(off(n, low) for n in follows.values()) / len(pairs)

    def probability(a, b):
        lower = (follows[b] - off(follows[b], low)) / len(pairs) + spare_low / (vocabulary + 1)
        after = [n for (x, _), n in pairs.items() if x == a]
        if not after:
            return lower
        return (pairs[a, b] - off(pairs[a, b], high) + sum(off(n, high) for n in after) * lower) / sum(after)

    return [sum(math.log10(probability(a, b)) for a, b in zip(["<begin>", *words], words)) for words in asked]


@pytest.mark.parametrize("shard_bytes", [50, 8 << 20])
def test_language_model_equals_plain_counts(spark, shard_bytes):
    rng = random.Random(7)
    texts = [" ".join(rng.choice(["a", "B", "c", "d", "ee", "f"][: rng.randrange(1, 7)]) for _ in range(rng.randrange(30))) for _ in range(60)]
    texts += [None, "", "never seen a", "a " * 500]
    tokens = [[*(t or "").lower().split(), "<end>"] for t in texts]
    model = train(spark, _docs(spark, list(enumerate(texts[:50]))), shard_bytes)
    got = [r.score for r in score(_docs(spark, list(enumerate(texts))), model).orderBy("doc_id").collect()]
    assert got == pytest.approx(_kneser_ney(tokens[:50], tokens))


def test_language_model_keeps_counts_beyond_32_bits(spark):
    model = train(spark, _docs(spark, [(1, "a b"), (2, "a b a b")]))
    pair = _pair_hash(*(np.array([word_hash(w)], np.uint64) for w in "ab"))
    blocks = _blocks("pairs", pair, 1, *(np.array([v], np.uint64) for v in (word_hash("a"), word_hash("b"), 2**32 + 5)))
    described = next(_store_pairs(model["folder"], 1)(iter([blocks])))
    assert json.loads(described.column("block")[0].as_py())["large"] == [[int(pair[0]), 2**32 + 5]]
    model["large"] = [[int(pair[0]), 2**32 + 5]]
    logs, _ = _log_probabilities(model, np.array([word_hash("a")], np.uint64), np.array([word_hash("b")], np.uint64))
    assert logs[0] > 9  # the count is read in full; the sum over pairs is that of the two texts


def test_language_model_of_nothing(spark):
    assert score_held_out(spark, _docs(spark, []), lambda i: i % 7 == 2).collect() == []
    rows = score_held_out(spark, _docs(spark, [(2, "all held out")]), lambda i: i % 7 == 2).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [(4, 0, 0)]


def test_shared_passages_are_found_and_cut_once(spark):
    rng = random.Random(3)
    fresh = lambda n: _words(rng, n, 10**6)
    passage = fresh(70)
    edited = list(passage)
    edited[20], edited[45] = "changed", "too"
    texts = [
        (1, " ".join([*fresh(30), *passage, *fresh(20)])), (2, " ".join([*fresh(9), *passage])), (3, " ".join([*edited, *fresh(40)])),
        (4, " ".join(fresh(200))), (5, None), (6, ""), (7, " ".join(passage[:30])), (8, "again and again " * 200), (9, " ".join(passage)),
    ]
    docs = _docs(spark, texts)
    rows = {r.doc_id: r for r in repeated_passages(spark, docs).collect()}
    assert set(rows) == {2, 3, 9}
    assert all(r.other_id == 1 for r in rows.values())
    assert (rows[2].first_word, rows[2].n_words, rows[2].agreeing) == (9, 70, 70)
    assert (rows[3].first_word, rows[3].n_words, rows[3].agreeing) == (0, 70, 68)
    cut = {r.doc_id: r.text for r in without_repeats(spark, docs).collect()}
    assert cut[2] == " ".join(texts[1][1].split()[:9]) and cut[3] == " ".join(texts[2][1].split()[70:]) and cut[9] == ""
    assert all(cut[i] == t for i, t in texts if i not in (2, 3, 9))
    assert without_repeats(spark, docs).schema == docs.schema
    assert repeated_passages(spark, _docs(spark, [])).collect() == []


def test_passages_are_those_of_one_earlier_document(spark):
    """Made-up words: earlier documents that hold parts of a passage neither hide it nor make one up."""
    rng = random.Random(12)
    fresh = lambda n: _words(rng, n, 10**6)
    passage = fresh(80)
    texts = [(i, " ".join([*fresh(10), *passage[8 * i : 8 * i + 15], *fresh(10)])) for i in range(9)]
    texts += [(100, " ".join([*fresh(20), *passage])), (200, " ".join([*passage, *fresh(20)]))]
    a, b = fresh(30), fresh(30)
    texts += [(301, " ".join([*fresh(9), *a])), (302, " ".join([*b, *fresh(9)])), (303, " ".join([*a, *b]))]
    docs = _docs(spark, texts)
    rows = [tuple(r) for r in repeated_passages(spark, docs).collect()]
    assert rows == [(200, 100, 0, 80, 80)]
    cut = {r.doc_id: r.text for r in without_repeats(spark, docs).collect()}
    assert {i for i, t in texts if cut[i] != t} == {200} and cut[200].split() == texts[10][1].split()[80:]


def test_passages_of_common_lines_are_found_in_any_earlier_document(spark):
    """Made-up lines that many documents have one of; one document in their midst has the passage of them all, with two words changed."""
    rng = random.Random(5)
    fresh = lambda n: _words(rng, n, 10**6)
    lines = [fresh(25) for _ in range(4)]
    texts = [(i, " ".join([*fresh(50), *lines[i % 4], *fresh(50)])) for i in range(200) if i != 100]
    passage = sum(lines, [])
    edited = list(passage)
    edited[30], edited[80] = "changed", "too"
    texts += [(100, " ".join([*fresh(20), *edited])), (300, " ".join([*passage, *fresh(20)]))]
    rows = [tuple(r) for r in repeated_passages(spark, _docs(spark, texts)).collect()]
    assert rows == [(300, 100, 0, 100, 98)]


def test_documents_with_a_common_line_are_not_all_compared(spark, monkeypatch):
    """Made-up texts with one line that is nearly a passage; in two of them some words beside it are the same too."""
    rng = random.Random(8)
    fresh = lambda n: _words(rng, n, 10**6)
    line, before, after = fresh(45), fresh(3), fresh(3)
    texts = [(i, " ".join([*fresh(30), *(before if i in (150, 290) else fresh(3)), *line, *(after if i in (150, 290) else fresh(3)), *fresh(30)])) for i in range(300)]
    docs = _docs(spark, texts)
    assert [tuple(r) for r in repeated_passages(spark, docs).collect()] == [(290, 150, 30, 51, 51)]

    compared = set()
    with_partners = passages._with_partners

    def counted(words, index, how, at, link):
        compared.update(zip(words.text[at].tolist(), link["doc"].tolist()))
        return with_partners(words, index, how, at, link)

    monkeypatch.setattr(passages, "_with_partners", counted)
    index = passages.index_seeds(spark, docs)
    for words in cut_words(pa.array([t for _, t in texts]), PUNCTUATION):
        passages._passages(words, np.arange(300), index, passages.Passages())
    assert len(compared) < 10 * len(texts)


def test_benchmark_questions_are_found_with_other_values(spark):
    item = "A farmer in Ohio sold 12 crates of apples to Maria for 30 dollars each and then bought 12 more crates from Tom"
    other = item.replace("12", "15").replace("30", "41").replace("Ohio", "Texas").replace("Maria", "Lena").replace("Tom", "Bob")
    mixed = "A farmer in Ohio sold 12 crates of apples to Maria for 30 dollars each and then bought 99 more crates from Tom"
    texts = [(1, f"Intro. {item} End."), (2, other), (3, item[:35]), (4, None), (5, ""), (6, "the farmer sold no apples " * 30), (7, mixed)]
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.consistency for r in find_leaks(_docs(spark, texts), items).collect()}
    assert found[1, 1] == found[2, 1] == 1 and found[7, 1] < 1 and len(found) == 3
    assert find_leaks(_docs(spark, texts), items.where("item_id > 9")).collect() == []


def test_a_leak_beside_others_of_its_template_is_found(spark):
    """A made-up worksheet: the item word for word among copies with other values."""
    task = "A farmer from {} sells {} baskets of apples and then buys {} sacks of corn for the winter, how much is left?"
    item = task.format("Leeds", 12, 7)
    others = [task.format(name, 20 + 3 * i, 90 - i) for i, name in enumerate(["York", "New Haven", "Bath", "Hull"])]
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = [(1, " ".join([*others[:2], item, *others[2:]])), (2, item), (3, "nothing of that kind is sold here, " * 9)]
    found = {r.doc_id: r for r in find_leaks(_docs(spark, texts), items).collect()}
    assert set(found) == {1, 2} and found[1].consistency == found[1].share == 1


def test_short_and_number_dense_items_are_found_word_for_word(spark):
    """The items are made up."""
    texts = ["Find the median of 3 7 9 12 15 21", "What is the capital of France?", "Anna Bob Carl Dora Emil Fritz Gerda Hans Ida", "Add 5 and 6", "Is it true that all of the 9 planets move?"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = [(i, f"some words before, 3) {text} and then some after") for i, text in enumerate(texts)]
    docs += [(9, "What is the capital of Spain? Find the median of 4 8 9 12 15 21")]
    assert {(r.doc_id, r.item_id) for r in find_leaks(_docs(spark, docs), items).collect()} == {(i, i) for i in range(len(texts))}


def test_toxic_words_are_found_in_disguise(spark):
    """The labelled texts are made up; the lexicon has to learn which word marks the toxic ones."""
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(400):
        words = _words(rng, 30, 80)
        if toxic := i % 5 == 0:
            words.insert(rng.randrange(30), "moron")
        texts.append((i, " ".join(words)))
        labels.append((i, int(toxic) if i % 17 else None))
    lexicon = toxicity.learn(_docs(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert set(lexicon.shares) == {"moron"}
    cases = ["you moron", "you m0r0n!", "a m o r o n here", "MOOOORON", "m.o.r.o.n", "nice w12 day", "", None, "w1 " * 5000]
    rows = toxicity.score_toxicity(_docs(spark, list(enumerate(cases))), lexicon).orderBy("doc_id").collect()
    assert [r.predicted for r in rows] == [1, 1, 1, 1, 1, 0, 0, 0, 0]
    assert all(0 <= r.score <= 1 for r in rows) and rows[0].source == "made up"
    empty = toxicity.learn(_docs(spark, []), spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(_docs(spark, [(1, "moron")]), empty).first().predicted == 0


def test_disguises_of_every_shape_reach_the_decoder(spark):
    """The labelled texts and the marked words in them are made up."""
    rng = random.Random(6)
    marked = ["idiot", "stupid", "ass", "imbécile"]
    rows = []
    for i in range(1600):
        words = _words(rng, 30) + (["as", "good", "will", "rap"] if i % 10 else [])
        rng.shuffle(words)
        rows.append((i, " ".join([*words[:9], marked[i // 10 % 4], *words[9:]] if i % 10 == 0 else words)))
    lexicon = toxicity.learn(_docs(spark, rows), spark.createDataFrame([(i, int(i % 10 == 0)) for i, _ in rows], "doc_id long, toxic int"))
    assert set(lexicon.shares) == set(marked)
    bad = ["idio+", "a$$", "!diot", "(!diot)", "stuupid", "StUupid!", "st" + "u" * 90 + "pid", "i m b é c i l e", "imbéécile", "1d1ot", "$tup!d,"]
    fine = ["good", "(as", "will!", "as $5", "$455", "+---+---+", "(rap)", "x" * 5000, "a1b2" * 3000, "c o o l"]
    found = toxicity.score_toxicity(_docs(spark, list(enumerate(f"w1 {t} w2" for t in bad + fine))), lexicon).orderBy("doc_id").collect()
    assert [(t, r.predicted) for t, r in zip(bad + fine, found)] == [(t, 1) for t in bad] + [(t, 0) for t in fine]


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(5)
    parts = {"aa": ["th", "ing", "and", "er", "ly"], "bb": ["sch", "ung", "ü", "keit", "ein"], "cc": ["ção", "que", "os", "ar", "lh"]}
    rows = []
    for i in range(240):
        lang = rng.choice(list(parts))
        words = ["".join(rng.choice(parts[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(rng.choice([5, 40, 300]))]
        rows.append((i, " ".join(words), lang if i % 9 else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 180"))
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    right = [found[i].lang_pred == lang for i, _, lang in rows[180:] if lang]
    assert sum(right) >= 0.95 * len(right) and all(0 <= r.score <= 1 for r in found.values())
    odd = language_id.identify(_docs(spark, [(1, None), (2, ""), (3, "12 - 34"), (4, "é")]), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False]
    assert language_id.train(docs.where(F.col("lang") == "zz")) is None
