import hashlib
import itertools
import random
import re

from trailsight.llm import conversations
from trailsight.llm.conversations import repair_conversations

WHOLE = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, message int, blank string"


def brute_force(rows):
    """The least edits by trying all, with up to two messages put in at any place."""
    seen, options = set(), []
    for role, text in rows:
        blank, again = not text.strip(" \t\n\v\f\r"), (role, text) in seen
        seen.add((role, text))
        more = 0 if text.rstrip(" \t\n\v\f\r")[-1:] in tuple(".!?") else 3
        fates = [(4, "D", [])]
        if not (blank or again):
            fates += [(more, "K", [(role, text)])] + [(more + 3, "R", [(r, text)]) for r in ("user", "assistant")]
        options.append(fates)
    inserts = [(0, "", [])] + [(3, "I", [(r, "")]) for r in ("user", "assistant")]
    inserts += [(6, "II", [("user", ""), ("assistant", "")]), (6, "II", [("assistant", ""), ("user", "")])]
    steps = [inserts]
    for fates in options:
        steps += [fates, inserts]
    best = None
    for way in itertools.product(*steps):
        messages = [m for _, _, out in way for m in out]
        if WHOLE.fullmatch("".join(role[:1] or "-" for role, _ in messages)):
            found = sum(c for c, _, _ in way), "".join(e for _, e, _ in way), messages
            best = found if best is None else min(best, found)
    return best


def test_repairs_match_brute_force(spark):
    rng = random.Random(4)
    talks = {}
    for conv in range(60):  # invented messages
        talks[conv] = [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), rng.choice(["Hi.", "So?", "cut o", " ", "Yes!", "a.\n"]))
                       for _ in range(rng.randint(1, 4))]
    rows = [(c, t, role, text, 0, "x") for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == talks.keys()
    for conv, talk in talks.items():
        cost, audit, messages = brute_force(talk)
        assert (got[conv].cost, got[conv].audit, [tuple(m) for m in got[conv].repaired]) == (cost, audit, messages), talk


def test_faults_nulls_and_empty_conversations(spark):
    rows = [  # invented messages
        (1, 4, "assistant", "Yes.", 0, ""), (1, 0, "user", "Really?", 0, ""), (1, 0, "user", "Really?", 0, ""), (1, 7, "user", None, 0, ""),
        (1, None, None, "Lost.", 0, ""), (None, None, "user", "Hello", 0, ""), (2, 3, "assistant", "\t", 0, ""),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    names = spark.createDataFrame([(1,), (3,), (3,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(df, conversations=names, digests=True).collect()}
    assert tuple(got[1])[:8] == (1, 5, 1, 1, 0, 2, 12, "DKDKD")
    assert got[1].repaired == hashlib.sha256(b"user:Really?\nassistant:Yes.").hexdigest()
    assert (got[None].truncated, got[None].cost, got[None].audit, got[None].gaps) == (1, 4, "D", 0)
    assert (got[2].blank, got[2].audit, got[2].cost) == (1, "D", 4)
    assert tuple(got[3]) == (3, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert repair_conversations(df.limit(0)).collect() == []


def test_long_conversations_keep_their_audit(monkeypatch):
    """Putting edits away, at any length, changes no result."""
    rng = random.Random(5)
    talk = [(rng.choice(["user", "user", "assistant"]), f"{i}.", False, rng.random() < 0.2) for i in range(600)]
    results = []
    for recent in (1, 7, 10_000):
        monkeypatch.setattr(conversations, "RECENT", recent)
        repair = conversations.Repair(conversations._digest)
        for message in talk:
            repair.add(*message)
        cost, audit, written = repair.result()
        results.append((cost, audit, written.hexdigest()))
    assert results[0] == results[1] == results[2]
