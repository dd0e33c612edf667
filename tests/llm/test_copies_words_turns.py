"""Exact copies, spelling variants and repair of conversations, against plain versions.

All texts and chat turns here are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from marginkit.llm import exact_dedup, spelling, turn_repair


# Exact copies ------------------------------------------------------------------

TEXTS = [None, "", "  \t", " ", "a b", "a\n\x0b b", "a b ", "b", "x" * 50_000, "a b", "a b", "Größe"]


def expected_copies(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256(re.sub("[\x20\x09-\x0d]+", " ", text or "").encode()).hexdigest()].append(doc_id)
    return sorted((i, min(ids), len(ids), i == min(ids), digest) for digest, ids in groups.items() for i in ids)


def test_copies_equal_a_plain_grouping(spark):
    rows = [(i, TEXTS[i % len(TEXTS)] if i % 3 else "very common") for i in range(3000)] + [(0, "very common")]
    docs = spark.createDataFrame([(i, t, 1, "old") for i, t in rows], "doc_id int, text string, digest int, keep_id string")
    found = exact_dedup.exact_copies(docs.repartition(7))
    assert sorted(map(tuple, found.collect())) == expected_copies(rows)


def test_no_documents_have_no_copies(spark):
    assert exact_dedup.exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_index_follows_additions_and_removals(spark):
    def digests(rows):
        return exact_dedup.digests_of(spark.createDataFrame(rows, "doc_id long, text string"))

    first = [(i, f"text {i % 40}") for i in range(100)]
    index = exact_dedup.update_index(None, digests(first))
    added = [(i, f"text {i % 60}") for i in range(100, 160)]
    gone = [r for r in first if r[0] < 30 or r[1] == "text 39"]
    left = [r for r in first if r not in gone] + added
    index = exact_dedup.update_index(index, digests(added), digests([*gone, (7, "never added")]), digests(left))
    assert sorted(map(tuple, exact_dedup.copies_of(digests(left), index).collect())) == expected_copies(left)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.integers(0, 300)), max_size=600))
def test_cuckoo_index_keeps_live_digests_only(changes):
    index, live = exact_dedup.CuckooIndex(buckets=2), Counter()
    for add, number in changes:
        digest = hashlib.sha256(str(number % 200).encode()).digest()
        if add or live[digest]:
            live[digest] += 1 if add else -1
        index.change(digest, number, 1 if add else -1)
        index = exact_dedup.CuckooIndex.unpacked(*index.packed()) if number == 0 else index
    for number in range(200):
        digest = hashlib.sha256(str(number).encode()).digest()
        slot = index.slot_of(digest)
        assert (slot is not None) == (live[digest] > 0)
        assert slot is None or index.counts[index.rows[slot]] == live[digest]


def test_equal_fingerprints_are_told_apart_by_their_keys():
    index = exact_dedup.CuckooIndex()
    twins = [b"\x01" * 8 + bytes([i]) * 24 for i in range(8)]
    for i, digest in enumerate(twins):
        index.change(digest, i, 1)
    assert [index.firsts[index.rows[index.slot_of(d)]] for d in twins] == list(range(8))
    assert index.slot_of(b"\x01" * 8 + bytes([9]) * 24) is None


# Spelling variants -------------------------------------------------------------

def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_variants(words):
    n = {w: c for w, c in Counter(w for w in words if w).items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_letter_apart(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w], 0)) for w in n)


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    words = [None, "", "über", "größer"] * 4
    for size in (3, 3, 3, 5, 6, 7, 12, 30):
        for _ in range(25):
            words += ["".join(rng.choices("aabé", k=rng.choice((5, 5, 6, 7))))] * size
    words += ["a" * k for k in range(4, 12) for _ in range(3 ** (k - 3))]
    rng.shuffle(words)
    found = spelling.group_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(5))
    got = sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in found.collect())
    assert got == expected_variants(words)


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Don't SCHÖNE schöne_Worte42abcdefg"), (2, None), (3, ""), (4, "z" * 40_000)], "doc_id long, text string")
    found = sorted((r["doc_id"], r["word"]) for r in spelling.words_of(docs).collect())
    assert found == [(1, "abcdefg"), (1, "schÖne"), (1, "schöne"), (1, "worte"), (4, "z" * 40_000)]
    nothing = spelling.group_variants(spelling.words_of(docs.limit(0)))
    assert nothing.collect() == []


# Conversations -------------------------------------------------------------------

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user:", "a": "assistant:"}


def with_insertions(ways):
    out = dict(ways)
    for _ in range(3):
        for last, (cost, edits, lines) in list(out.items()):
            way = (cost + 3, edits + "I", lines + (NAMES[NEXT[last]],))
            out[NEXT[last]] = min(out.get(NEXT[last], way), way)
    return out


def expected_repair(turns):
    """Cost, edits and lines, with the whole edits of every state carried along."""
    ways, seen = {"": (0, "", ())}, set()
    for role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        lost = not said or (role, text) in seen
        seen.add((role, text))
        extra = 0 if said[-1:] in (".", "!", "?") else 3
        after = {}
        for last, (cost, edits, lines) in with_insertions(ways).items():
            options = [(last, (cost + 4, edits + "D", lines))]
            if not lost:
                options.append((NEXT[last], (cost + 3 + extra, edits + "R", lines + (NAMES[NEXT[last]] + text,))))
                if role[:1] == NEXT[last] or (role[:1] == "s" and not last):
                    options.append((role[:1], (cost + extra, edits + "K", lines + (f"{role}:{text}",))))
            for state, way in options:
                after[state] = min(after.get(state, way), way)
        ways = after
    return min(way for last, way in with_insertions(ways).items() if last in ("", "a"))


def test_repairs_are_the_cheapest_and_first_in_order(spark):
    rng = random.Random(12)
    rows = []
    for conv in range(400):
        for turn in range(rng.choice((1, 2, 5, 9, 200 if conv % 100 == 0 else 3))):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            rows.append((conv, turn, role, rng.choice(["Yes.", "No", "a?", "b! ", "", " \n", None, f"{turn}.", f"{turn}"])))
    rows += [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hello."), (401, None, "assistant", "Hello."), (401, 7, "user", "Hi."), (401, 4, "user", "Hi?")]
    data = spark.createDataFrame([(*r, "x") for r in rows], "conv_id int, turn int, role string, text string, audit string")
    found = {r["conv_id"]: r for r in turn_repair.repair_conversations(data.repartition(6)).collect()}
    by_conv = defaultdict(list)
    for conv, turn, role, text in rows:
        by_conv[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    assert found.keys() == by_conv.keys()
    for conv, turns in by_conv.items():
        cost, edits, lines = expected_repair([t[2:] for t in sorted(turns)])
        row = found[conv]
        assert (row["cost"], row["audit"]) == (cost, edits)
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found[401]["gaps"] == 2


def test_faults_are_counted_once_a_turn(spark):
    turns = [("user", "Hi."), ("user", "Hi."), ("assistant", " "), ("assistant", "and"), ("assistant", "and"), ("user", "Bye!")]
    data = spark.createDataFrame([("c", 2 * i, *t) for i, t in enumerate(turns)], "conv_id string, turn long, role string, text string")
    row = turn_repair.repair_conversations(data).first()
    assert (row["gaps"], row["blank"], row["duplicate"], row["truncated"], row["illegal"]) == (5, 1, 2, 1, 3)
    assert turn_repair.repair_conversations(data.limit(0)).collect() == []
