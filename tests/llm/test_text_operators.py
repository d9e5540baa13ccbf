"""Text operators against plain versions of what they compute. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
import time
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from candlewick.llm import (
    components, decontamination, line_templates, markov, packing, pseudonyms, quality_classifier, quality_rules,
    repeated_text, simhash, toxicity,
)

DDL = "doc_id bigint, text string, length string, fingerprint int, hits string, words string, document string, n_dropped int"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents(spark, texts, first=0):
    """Rows with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, "x", "x", "x", 2) for i, t in enumerate(texts, first)], DDL)


def prose(seed, words, vocabulary=60):
    random.seed(seed)
    return " ".join(random.choice("Aä b7 Cde fgh ijkl, mno".split()) + str(random.randrange(vocabulary)) for _ in range(words))


ODD = [None, "", " \n\t ", "one", "É é", "a " * 3000, "same text here", "same text here", "x" * 5000, *(prose(k, 40) for k in range(6))]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a row that is there twice, and rows without an id."""
    rows = documents(spark, ODD)
    return rows.unionAll(rows.where("doc_id = 9")).unionAll(documents(spark, [None, "no id"]).withColumn("doc_id", F.lit(None).cast("bigint"))).cache()


def labels(spark):
    return spark.createDataFrame([(k, k % 2) for k in range(len(ODD))] + [(None, 1), (3, None)], "doc_id bigint, label int")


OPERATORS = {
    "rules": lambda s, d: quality_rules.judged(d),
    "hits": lambda s, d: decontamination.contamination_report(decontamination.benchmark_hits(s, d, benchmark(s))),
    "packing": lambda s, d: packing.packed_documents(s, d).where("piece = 0"),
    "grades": lambda s, d: quality_classifier.graded(d, labels(s), grades=2),
    "pseudonyms": lambda s, d: pseudonyms.pseudonymised(d, b"key"),
    "likelihoods": lambda s, d: markov.likelihoods(s, d, d),
    "near_duplicates": lambda s, d: simhash.near_duplicates(s, d),
    "repeats": lambda s, d: repeated_text.without_repeats(s, d, 40),
    "boilerplate": lambda s, d: line_templates.without_boilerplate(d, min_documents=2),
    "toxicity": lambda s, d: toxicity.toxicity(d, labels(s)),
}


def benchmark(spark):
    items = [("q1", prose(1, 25)), ("q2", "one"), ("q3", None), (None, prose(2, 12)), ("q1", prose(1, 25)), ("q4", "...")]
    return spark.createDataFrame(items, "item_id string, text string")


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, odd, name):
    ids = Counter(r.doc_id for r in OPERATORS[name](spark, odd).collect())
    assert ids == Counter(r.doc_id for r in odd.select("doc_id").collect())
    assert OPERATORS[name](spark, odd.limit(0)).count() == 0


def test_quality_measures(spark):
    texts = [*ODD, "p q r s t u p q r s t\nz\nz\n \n", "# a|b <c>\n# a|b <c>"]
    got = {r.doc_id: r for r in quality_rules.judged(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words, lines = SPACED.findall(text or ""), [x for x in (text or "").split("\n") if SPACED.search(x)]
        seen, inside = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4)), set()
        for i in range(len(words) - 4):
            if seen[tuple(words[i : i + 5])] > 1:
                inside |= set(range(i, i + 5))
        r, symbols = got[k], len(re.findall(r"[#*$%&|<>]", text or ""))
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), symbols)
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 100])
def test_benchmark_hits(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    passage = prose(1, 25)
    texts = [*ODD, "start " + passage.upper().replace("Ä", "ä") + "! end", " ".join(passage.split()[:6]), "He is the one."]
    rows, items = documents(spark, texts), benchmark(spark)
    got = {r.doc_id: r for r in decontamination.contamination_report(decontamination.benchmark_hits(spark, rows, items)).collect()}
    n = len(ODD)
    assert (got[n].n_words - got[n].n_hit, got[n].n_items, got[n].items_sha256) == (2, 1, hashlib.sha256(b"q1").hexdigest())
    assert not got[n + 1].contaminated and got[n + 2].n_hit == 1
    kept = {r.doc_id for r in decontamination.without_contaminated(spark, rows, items).collect()}
    assert kept == {k for k, r in got.items() if not r.contaminated}
    cut = {r.doc_id: r.text for r in decontamination.without_spans(spark, rows, items).collect()}
    assert cut[n] == "start ! end" and cut[n + 2] == "He is the ." and cut[0] is None


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    random.seed(5)
    texts = [*ODD, "a <|endoftext|> b", "<|endoftext|><|endoftext|>", "a  <|endoftext|>\n x", *("".join(random.choice(["a", "'s", " ", "  ", "\n", " ", "9", "é", "!", "\x1c"]) for _ in range(60)) for _ in range(300))]
    pieces = packing.token_pieces(documents(spark, texts), folder, capacity=64).checkpoint()
    placed = packing.pack(pieces, capacity=64)
    whole = {r.sequence_id: bytes(r.ids) for r in packing.sequences(placed).collect()}
    rows, found = placed.collect(), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(found.get(r.doc_id, b"")) // 4 and (r.piece == 0 or r.length == 64)
        found[r.doc_id] = found.get(r.doc_id, b"") + whole[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)]
    for k, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(found[k], "<u4").tolist() == ids
    assert sum(map(len, whole.values())) == 4 * sum(r.length for r in rows) and max(map(len, whole.values())) <= 256
    rooms = []  # first fit, longest first
    for length in sorted((r.length for r in rows), reverse=True):
        k = next((k for k, room in enumerate(rooms) if room >= length), len(rooms))
        rooms[k:] = [(rooms[k] if k < len(rooms) else 64) - length, *rooms[k + 1 :]]
    assert len(whole) <= len(rooms)


def test_fullest_combination():
    assert packing.fullest(10, {7: 1, 6: 1, 3: 1, 2: 1}) == {7: 1, 3: 1}
    assert packing.fullest(10, {4: 5}) == {4: 2} and packing.fullest(3, {4: 1}) == {}


def test_near_duplicate_components(spark):
    base = prose(3, 400, 10_000).split()
    texts = [*ODD, *(" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(0, 400, 9))]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark, documents(spark, texts)).collect()}
    marks = []
    for text in texts:
        words = SPACED.findall(lower(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        marks.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (marks[i] ^ marks[j]).bit_count() <= 2) for i in range(len(texts))]
    assert [(got[k].fingerprint, got[k].component_id) for k in range(len(texts))] == [(f"{m:016x}", g) for m, g in zip(marks, group)]
    kept = simhash.without_near_duplicates(spark, documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(group))


def test_close_pairs_in_a_large_group(spark):
    random.seed(1)
    values, value = {0}, 0
    while len(values) < 3000:  # a long chain of single changed bits, so that trees have to split
        value ^= 1 << random.randrange(64)
        values.add(value)
    points = np.array(sorted(values), np.uint64)
    root = simhash._forest(len(points), simhash.tree_links(points, 2))
    assert set(root) == {0}
    frame = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint bigint")
    found = components.connected_components(simhash.close_pairs(frame)).agg(F.count("*"), F.countDistinct("component")).first()
    assert tuple(found) == (3000, 1)


@pytest.mark.parametrize("shard_windows", [repeated_text.SHARD_WINDOWS, 1])
def test_repeated_strings(spark, monkeypatch, shard_windows):
    monkeypatch.setattr(repeated_text.repeated_spans, "__defaults__", (repeated_text.LENGTH, shard_windows))
    random.seed(2)
    shared = ["".join(random.choice("abc é") for _ in range(n)) for n in (30, 45, 90)]
    texts = ["".join(random.choice([*shared, prose(random.random(), 3)]) for _ in range(6)) for _ in range(40)]
    texts += [None, "", "a" * 39, "b" * 41, "xy" * 80, texts[0]]
    length, seen = 40, Counter()
    data = [(t or "").encode() for t in texts]
    for text in data:
        seen.update(text[i : i + length] for i in range(len(text) - length + 1))
    for r in repeated_text.without_repeats(spark, documents(spark, texts), length).collect():
        text, gone = data[r.doc_id], set()
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone |= set(range(i, i + length))
        runs = len(gone) and 1 + sum(b - a > 1 for a, b in pairwise(sorted(gone)))
        assert bytes(r.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), len(gone), runs)


def test_likelihoods(spark):
    texts = [*ODD, *(prose(k, 80) for k in range(100, 140))]
    rows = documents(spark, texts)
    training = [t for k, t in enumerate(texts) if k % 3]
    tokens = lambda t: [*SPACED.findall(lower(t)), None]
    counts = Counter(w for t in training for w in tokens(t))
    total = sum(counts.values())
    for r in markov.likelihoods(spark, rows, rows.where("doc_id % 3 > 0")).collect():
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert r.base_score == pytest.approx(base) and r.score < 0
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)


def test_forward_recursion_sums_over_all_paths():
    random_ = np.random.default_rng(1)
    start, moves, emissions = (x / x.sum(-1, keepdims=True) for x in (random_.random(2), random_.random((2, 2)), random_.random((2, 3))))
    model = markov.HiddenMarkovModel(np.zeros(0, np.uint64), None, None, start, moves, emissions.T)
    seen = [0, 2, 1, 1]
    paths = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        p = start[path[0]] * emissions[path[0], seen[0]]
        for t in range(1, 4):
            p *= moves[path[t - 1], path[t]] * emissions[path[t], seen[t]]
        paths += p
    assert model.log_likelihoods(np.array([1, *seen]), np.array([0, 1, 5]))[1] == pytest.approx(math.log10(paths))
    assert model.expected(np.array(seen), np.array([0, 4]))[2].sum() == pytest.approx(4)


@pytest.mark.parametrize("piece", [1, 2, 3, 100])
def test_training_counts_equal_sums_over_all_paths_however_texts_are_cut(piece, monkeypatch):
    monkeypatch.setattr(markov, "PIECE", piece)
    random_ = np.random.default_rng(2)
    start, moves, emissions = (x / x.sum(-1, keepdims=True) for x in (random_.random(2), random_.random((2, 2)), random_.random((2, 3))))
    model = markov.HiddenMarkovModel(np.zeros(0, np.uint64), None, None, start, moves, emissions.T)
    texts = [[2, 0, 1, 1, 2, 0, 0], [1], [0, 2, 2], [1, 0, 2, 1]]
    starts, moved, emitted = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))
    for words in texts:
        paths = {}
        for path in np.ndindex(*[2] * len(words)):
            p = start[path[0]] * emissions[path[0], words[0]]
            for t in range(1, len(words)):
                p *= moves[path[t - 1], path[t]] * emissions[path[t], words[t]]
            paths[path] = p
        whole = sum(paths.values())
        for path, p in paths.items():
            starts[path[0]] += p / whole
            for t, state in enumerate(path):
                emitted[words[t], state] += p / whole
                if t:
                    moved[path[t - 1], state] += p / whole
    bounds = np.cumsum([0, *map(len, texts)])
    found = model.expected(np.array(sum(texts, [])), bounds)
    for got, wanted in zip(found, (starts, moved, emitted)):
        assert got == pytest.approx(wanted)


def test_last_training_steps_count_all_texts_alike(spark, monkeypatch):
    seen, updated = [], markov.HiddenMarkovModel.updated
    monkeypatch.setattr(markov.HiddenMarkovModel, "updated", lambda *a: seen.append(a[3].sum()) or updated(*a))
    rows = documents(spark, [prose(k, 20) for k in range(40)]).select("doc_id", "text")
    markov.train(rows, markov.token_counts(rows))
    assert seen[-2:] == pytest.approx([40 * 21] * 2)


def test_boilerplate_lines(spark):
    letters = lambda seed: re.sub(r"\d", lambda m: "zyxwvutsrq"[int(m[0])], prose(seed, 9))
    texts = [f"{letters(k)}\nPage {k} of our big book\n{letters(k + 50)}" for k in range(12)]
    copies = ["only copies\nhold this very line\nand that one"] * 12
    got = {r.doc_id: r for r in line_templates.without_boilerplate(documents(spark, [*texts, *copies, None])).collect()}
    assert got[0].text == texts[0] and got[24].text is None
    assert all(got[k].text == "\n".join(texts[k].split("\n")[::2]) for k in range(1, 12))
    assert all(got[k].text == copies[0] for k in range(12, 24))


def test_boilerplate_of_several_lines(spark):
    footer = "about this site\nall of our terms\nwrite to the editors"
    texts = [f"{chr(97 + k) * 4} has its own story\n\n{footer}" for k in range(12)]
    got = {r.doc_id: r.text for r in line_templates.without_boilerplate(documents(spark, texts)).collect()}
    assert got == {k: text if k == 0 else text.removesuffix(f"\n{footer}") for k, text in enumerate(texts)}


def test_long_passages_recur_from_two_documents_on(spark):
    letters = lambda seed: re.sub(r"\d", lambda m: "zyxwvutsrq"[int(m[0])], prose(seed, 60))
    texts = [f"{letters(k)}\nHome\n}}\n{k} 7 7 7 7 7 7 7 7 7 7\n{letters(99 if k < 2 else k + 50)}" for k in range(12)]
    got = {r.doc_id: r.text.split("\n") for r in line_templates.without_boilerplate(documents(spark, texts)).collect()}
    lines = [text.split("\n") for text in texts]
    assert got[0] == lines[0]
    assert got[1] == [lines[1][0], *lines[1][2:4]]
    assert all(got[k] == [lines[k][0], *lines[k][2:]] for k in range(2, 12))


def test_words_that_vary_are_fields(spark):
    word = lambda k: chr(97 + k) * 5
    texts = [f"Posted by {word(k)} in {word(k % 7)}\nIt was {word(k)} and {word(k + 1)} {word(k + 2)}\nIt is {word(k)}" for k in range(14)]
    got = {r.doc_id: r.text for r in line_templates.without_boilerplate(documents(spark, texts)).collect()}
    assert got == {k: text if k == 0 else text.split("\n", 1)[1] for k, text in enumerate(texts)}


def test_pseudonyms_keep_format_and_links():
    text = "Card 4337166598464399, joe.1@mail.example.com, 10.2.3.4, 2024-02-29, 31/12/1999, 123-45-6789, +1 (386) 555-3733"
    new, kinds = pseudonyms.replaced(text, b"key")
    assert kinds == ["card", "email", "address", "date", "date", "security", "phone"]
    assert pseudonyms.replaced(new, b"key", back=True)[0] == text
    card = re.search(r"\d{16}", new)[0]
    assert card != "4337166598464399" and pseudonyms.check_digit(card[:-1]) == card[-1]
    assert card in pseudonyms.replaced("again 4337166598464399.", b"key")[0]
    for plain in ("4337166598464398", "1.2.3.400", "2023-02-29", "version 1.2.3", "000-12-3456"):
        assert pseudonyms.replaced(plain, b"key") == (plain, [])
    assert sorted(pseudonyms.permuted(k, 37, b"key", "x") for k in range(37)) == list(range(37))


def test_secrets_of_any_case():
    # Secrets made up for this test.
    for secret in ("9233A8ECF7C51B0D", "9233a8ecf7c51b0d", "9233A8ecf7c51b0D"):
        new, kinds = pseudonyms.replaced(f'TOKEN = "{secret}"', b"key")
        assert kinds == ["hex"] and secret not in new and (new.isupper() == secret.isupper())
        assert pseudonyms.replaced(new, b"key", back=True)[0] == f'TOKEN = "{secret}"'


def test_cards_next_to_other_numbers():
    # Card numbers made up for this test.
    card = "4337166598464399"
    new = pseudonyms.replaced(card, b"key")[0]
    for text in ("{} 12/25", "{} 123", "order 12 {}", "{} {}", "{} 2024", "no. 7-{}"):
        assert pseudonyms.replaced(text.replace("{}", card), b"key")[0] == text.replace("{}", new)
    assert pseudonyms.replaced(f"{card} 2024-02-29", b"key")[1] == ["card", "date"]


def test_international_telephone_numbers():
    # Telephone numbers made up for this test.
    for code, number in (("+33 ", "6 12 34 56 78"), ("+49 ", "30 1234567"), ("+44 ", "20 7946 0958"), ("+1", "5551234567")):
        new, kinds = pseudonyms.replaced(f"call {code}{number}.", b"key")
        assert kinds == ["international"] and new.startswith(f"call {code}") and number not in new
        assert pseudonyms.replaced(new, b"key", back=True)[0] == f"call {code}{number}."


@pytest.mark.parametrize("kind, value, gone", [
    # Personal data made up for this test.
    ("email", "jörg.weiß@firma.de", "jörg"), ("email", "müller@firma.de", "mü"), ("email", ".x@firma.de", "x@"),
    ("date", "12/31/1999", "12/31"), ("date", "2024/02/29", "02/29"), ("date", "31.12.1999", "31.12"),
    ("national", "0151 23456789", "23456789"), ("national", "06 12 34 56 78", "12 34"),
    ("account", "DE89 3704 0044 0532 0130 00", "3704"), ("account", "GB82WEST12345698765432", "WEST"),
    ("ipv6", "2001:db8:85a3::8a2e:370:7334", "85a3"), ("secret", "password: hunter2!x", "hunter"),
])
def test_more_kinds_of_personal_data(kind, value, gone):
    text = f"see {value}, and so on" if kind != "secret" else f"see {value} and so on"
    new, kinds = pseudonyms.replaced(text, b"key")
    assert kinds == [kind] and gone not in new and len(new) == len(text)
    assert pseudonyms.replaced(new, b"key", back=True)[0] == text


def test_ordinary_text_stays():
    text = "key: the 12 rules; 10:30:45; std::vector a::b; 0 1 2 3; 007 12; DE12 3456 7890 1234 5678 90; token: words follow"
    assert pseudonyms.replaced(text, b"key") == (text, [])


@pytest.mark.parametrize("word", ["a", "a1", "a.", "1", "é", "a@", "a:", "0 ", "A1", "1-"])
def test_long_words_take_linear_time(word):
    began = time.process_time()
    pseudonyms.replaced(word * (1_000_000 // len(word)) + " x@y.de", b"key")
    assert time.process_time() - began < 20


def test_classifiers_on_held_out_texts(spark):
    texts = [prose(k, 30) + (" you fool" if k % 3 == 0 else " my friend") + (" !!!" * 20 if k % 5 == 0 else "") for k in range(600)]
    rows, known = documents(spark, texts), spark.range(400)
    toxic = known.select(F.col("id").alias("doc_id"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    right = [r.predicted == (r.doc_id % 3 == 0) for r in toxicity.toxicity(rows, toxic).collect()]
    assert sum(right) > 0.95 * len(right)
    grade = F.when(F.col("id") % 5 == 0, 0).when(F.col("id") % 3 == 0, 1).otherwise(2)
    graded = quality_classifier.graded(rows, known.select(F.col("id").alias("doc_id"), grade.alias("label")), 3).collect()
    right = [round(r.expected_grade) == (0 if r.doc_id % 5 == 0 else 1 if r.doc_id % 3 == 0 else 2) for r in graded]
    assert sum(right) > 0.9 * len(right)
    assert sum(r.kept == (r.doc_id % 5 > 0) for r in graded) > 0.9 * len(graded)
