"""Personal data, source divergence, conversation repair and repeated ids against plain Python.

All texts, addresses, numbers and conversations here are made up for the tests.
"""

import hashlib
import heapq
import random
import re
import time
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from spokewise.llm import conversations, divergence, privacy, repeats, secrets

RNG = random.Random(9)


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(reversed(digits))) % 10 == 0


def identifiers(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    found = []
    for kind, pattern, valid in ((0, r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
                                 (1, r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
                                 (2, r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
                                 (3, r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text or "") if valid(m[0])]
    return sorted(found)


def test_identifiers_on_odd_strings(spark):
    texts = [None, "", "a@b.c%x@d.e é😀 1.2.3.4.5.6.7.8 999.1.1.1.2 x@y +1 (523) 555-1055- 4111 1111 1111 1111 4111-1111-1111-1112", "foo@bar@baz.qux.com.",
             "+12345678901234567890 0001.2.3.255 1.2.3.256", "+1 2 3 4 5 6 7 8 9 0 x 12345678901234", "a@" + "b." * 20_000 + "c"]
    texts += ["".join(RNG.choice("ab1.5@-+ ()7é%0") for _ in range(RNG.randint(5, 120))) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in privacy.with_identifiers(docs).select("doc.doc_id", "base").collect():
        assert [(s["start"], s["kind"], s["end"]) for s in r["base"]] == identifiers(texts[r["doc_id"]])


def test_words_that_give_an_address_away(spark):
    words = ["".join(RNG.choices("abcdefgh", k=6)) for _ in range(1500)]
    some = lambda n: " ".join(RNG.choices(words, k=n))
    rows = [(i, f"{some(30)} Quillon wrote from quill@x.org about {some(30)}") for i in range(8)]
    rows += [(i, f"{some(30)} wrote about from {some(30)}") for i in range(10, 60)]
    copied = f"{some(20)} only Copied texts say zebra@x.org {some(20)}"
    near_copy = lambda: " ".join(w if RNG.random() > 0.05 or "@" in w else some(1) for w in copied.split())
    rows += [(i, copied if i < 75 else near_copy()) for i in range(60, 90)] + [(100, "Then Quillon alone"), (101, None), (101, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    found = privacy.with_personal_data(docs).collect()
    told = {(r["doc"]["doc_id"], s["match"]) for r in found for s in r["spans"] if s["kind"] == 4}
    assert told == {(i, "Quillon") for i in (*range(8), 100)}
    clean = privacy.hide_personal_data(docs)
    assert clean.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert texts[100] == "Then  alone" and "[email]" in texts[0] and "Quillon" not in texts[0] and texts[60] == copied.replace("zebra@x.org", "[email]")
    assert sum(r["text"] is None for r in clean.collect()) == 1
    assert privacy.with_personal_data(docs.limit(0)).count() == 0


def test_long_texts_take_linear_time(spark):
    """An unbroken token, addresses without end, and a text full of secrets."""
    def seconds(n):
        token = "".join(RNG.choices("ABCDEFGHabcdefgh0123456789", k=n))
        digests = " ".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(n // 65))
        docs = spark.createDataFrame([(1, token), (2, digests), (3, "a" * n), (4, "1." * (n // 2))], "doc_id long, text string").coalesce(1)
        ratios = secrets.train_ratios(secrets.labelled_tokens(docs.filter("doc_id = 5")))
        begun = time.time()
        clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs, ratios).collect()}
        assert clean[2] == " ".join(["[SECRET]"] * (n // 65))
        privacy.with_identifiers(docs).collect()
        return time.time() - begun
    seconds(1000)
    assert seconds(400_000) < 12 * max(1.0, seconds(50_000))


def test_source_divergence(spark):
    words = ["bike", "Bike", "dock", "été", "rain", "Ünder", "a1b", "x-y", "sea"]
    rows = [(RNG.choice(["en", "de", None]), RNG.choice(["s1", "s2", "s3", "", None]), " ".join(RNG.choices(words, k=RNG.randint(0, 9)))) for _ in range(80)]
    rows += [("fr", "s1", None), ("fr", "s2", "seul")]
    letters, counts, in_docs = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = letters.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(found)
        in_docs[lang or ""].update(set(found))
    want = []
    for lang, source in counts:
        kept = [t for t, n in in_docs[lang].items() if n >= 3]
        others = [s for other, s in counts if other == lang]

        def shares(*sources):
            n = {t: sum(counts[lang, s][t] for s in sources) for t in kept}
            return {t: 1 + 10**9 * (n[t] + 1) // (sum(n.values()) + len(kept)) for t in kept}
        own, whole, stray = shares(source), shares(*others), lambda p, q: (p - q) ** 2 // q
        pairs = [(-sum(stray(own[t], shares(s)[t]) for t in kept), s) for s in others if s != source]
        terms = [(-stray(own[t], whole[t]), t.encode(), t) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
        want += [(lang, source, "pair", s, -v, i) for i, (v, s) in enumerate(sorted(pairs), 1)]
        want += [(lang, source, "term", t, -v, i) for i, (v, _, t) in enumerate(sorted(terms), 1)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, n long")
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == sorted(want)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_terms_are_counted_by_source():
    texts = ["", "Ab ab\x00AB\tÄb", " 12 ", "\n\v\x1cé\u00a0x it's x\u0085", "ab it", "ab"]
    langs, sources = ["en", "en", "en", "de", "en", "en"], ["a", "a", "b", "a", "b", "a"]
    want = Counter(), Counter()
    for lang, source, text in zip(langs, sources, texts):
        terms = Counter(re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)))
        want[0].update({(lang, source, t): n for t, n in terms.items()})
        want[1].update((lang, source, t) for t in terms)
    got = divergence.counted(*(pa.array(c, pa.large_string()) for c in (langs, sources, texts))).to_pylist()
    assert len(got) == len(want[0])
    assert {(r["lang"], r["source"], r["term"]): (r["n"], r["docs"]) for r in got} == {k: (n, want[1][k]) for k, n in want[0].items()}


def cheapest(turns):
    """Cost, audit and lines of the cheapest repair, by a search over all edits."""
    heap, done = [(0, "", 0, "^", [])], set()
    seen, faults = set(), []
    for role, text in turns:
        body = text.rstrip(" \t\n\x0b\f\r")
        faults.append("lost" if not body or (role, text) in seen else "cut" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    while True:
        cost, audit, i, state, lines = heapq.heappop(heap)
        if i == len(turns) and state in "^a":
            return cost, audit, lines
        if (i, state) in done:
            continue
        done.add((i, state))
        other = "assistant" if state == "u" else "user"
        heapq.heappush(heap, (cost + 3, audit + "I", i, other[0], [*lines, (other, "")]))
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state, lines))
            if faults[i] != "lost":
                extra = 3 * (faults[i] == "cut")
                if role[:1] == other[0] or (state == "^" and role[:1] == "s"):
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role[0], [*lines, (role, text)]))
                heapq.heappush(heap, (cost + 3 + extra, audit + "R", i + 1, other[0], [*lines, (other, text)]))


def test_conversation_repair(spark):
    made = {None: [("user", "Hello."), ("assistant", "Hi.")]}
    for conv in range(300):
        made[conv] = [(RNG.choice(["system", "user", "user", "assistant", "assistant", "", "tool"]), RNG.choice(["Yes.", "No", "", " \n", f"{i}.", f"{i}?", f"{i}"]))
                      for i in range(RNG.randint(1, 9))]
    made[900] = [("user" if i % 2 else "assistant", f"{i}.") for i in range(9000)]
    rows = [(conv, turn, role, text, "x") for conv, turns in made.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    audit, repaired = conversations.repair_conversations(turns)
    lines = defaultdict(list)
    for r in repaired.orderBy("place", "step").collect():
        lines[r["conv_id"]].append((r["role"], r["text"]))
    found = {r["conv_id"]: r for r in audit.collect()}
    assert set(found) == set(made)
    for conv, turns_of in made.items():
        if conv == 900:
            assert (found[conv]["cost"], found[conv]["audit"], len(lines[conv])) == (6, "I" + "K" * 9000 + "I", 9002)
            continue
        assert (found[conv]["cost"], found[conv]["audit"], lines[conv]) == cheapest(turns_of), turns_of
    digests = {r["conv_id"]: r["sha256"] for r in conversations.transcript_digests(repaired).collect()}
    assert digests == {conv: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in found_lines).encode()).hexdigest() for conv, found_lines in lines.items() if found_lines}
    for part in conversations.repair_conversations(turns.limit(0)):
        assert part.count() == 0


def test_conversation_with_nulls_and_repeated_rows(spark):
    rows = [(1, None, None, None), (1, 5, "user", "A."), (1, 5, "user", "A."), (1, 9, "assistant", "B.")]
    audit, repaired = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert audit.first().asDict() == {"conv_id": 1, "gaps": 3, "blank": 1, "duplicate": 1, "truncated": 0, "illegal": 2, "cost": 8, "audit": "DKDK"}
    assert [(r["role"], r["text"]) for r in repaired.orderBy("place").collect()] == [("user", "A."), ("assistant", "B.")]


@pytest.mark.parametrize("shared_id", [1, None])
def test_repeats_with_repeated_ids(spark, shared_id):
    """A unit found in one row isn't cut out of another row with the same id."""
    passage = "This passage about bikes and docks stands in three documents and has more than enough words to count."
    other = "Quite another text that nobody else has anywhere in this table, and it repeats nothing at all, whatever its id may be."
    rows = [(0, passage), (shared_id, f"{passage} Short end."), (shared_id, other), (2, f"Start. {passage}")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r["text"] != other and other[:20] not in r["text"] for r in found)
    kept = {None: None} if shared_id is None else {0: 0}
    assert {s["kept_doc_id"] for r in found for s in r["removed"]} == set(kept)
