"""Word divergence of sources against a plain version. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from candlewick.llm import divergence

DDL = "doc_id bigint, text string, lang string, source string, n bigint, term string, value string, total int"


def plain(rows, min_documents, ranks):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups.add((lang, source))
        counts[lang, source].update(words)
        documents[lang].update(set(words))
    out = []
    for lang in {lang for lang, _ in groups}:
        sources = [s for own, s in groups if own == lang]
        terms = [t for t, n in documents[lang].items() if n >= min_documents]

        def shares(of):
            total = sum(of[t] for t in terms) + 2 * len(terms)
            return {t: 1 + 10**9 * (of[t] + 2) // total for t in terms}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        every = shares(sum((counts[lang, s] for s in sources), Counter()))
        share = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            own = share[s]
            pairs = [(-sum(apart(own[t], share[o][t]) for t in terms), o.encode()) for o in sources if o != s]
            marked = [(-apart(own[t], every[t]), t.encode()) for t in terms if counts[lang, s][t] and own[t] > every[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marked)[:ranks])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def table(spark, rows):
    """Rows with columns whose names the operator uses itself."""
    return spark.createDataFrame([(1, *row, 3, "x", "x", 4) for row in rows], DDL)


def test_source_divergence(spark, monkeypatch):
    monkeypatch.setattr(divergence, "_TABLE", 50)
    random.seed(5)
    words = [*"a b É é ß Zz zZ 😀 x1y ﬀ don't A_B".split(), *(f"w{chr(97 + k)}" for k in range(26))]
    rows = [(None, None, None), ("", "en", "empty"), ("a b", "xx", "alone"), ("once only", "yy", "p"), (None, "yy", "q")]
    for k in range(120):
        some = random.sample(words, 12)
        rows.append((" ".join(random.choices(some, k=30)), random.choice(["en", "de", None]), random.choice(["s", "t", "ü", "", None])))
    rows += [rows[9]] * 30 + [("tie " + "aa ab ac ad ae af ag ah ai aj ak al".upper() * 1, "en", "ties")] * 6
    found = divergence.source_divergence(table(spark, rows), 6, 10).select("lang", "source", "part", "item", "value", "rank")
    assert sorted(map(tuple, found.collect())) == plain(rows, 6, 10)


def test_no_documents(spark):
    assert divergence.source_divergence(table(spark, []).limit(0)).count() == 0
