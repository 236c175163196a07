import hashlib
import random
from heapq import heappop, heappush

from shopflow.llm import repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def plain_answer(turns):
    """Counts, and the first of the cheapest edits from a search over all of them."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.strip(repair.WHITE_SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", [])], set()
    while True:
        cost, audit, i, last, lines = heappop(heap)
        if i == len(turns) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        for new in set("ua") & set(FOLLOWS[last]):
            heappush(heap, (cost + 5, audit + "I", i, new, [*lines, NAMES[new] + ":"]))
        if i < len(turns):
            _, role, text = turns[i]
            heappush(heap, (cost + 2, audit + "D", i + 1, last, lines))
            if faults[i] in ("", "truncated"):
                more = 5 if faults[i] else 0
                if role and role[0] in FOLLOWS[last]:
                    heappush(heap, (cost + more, audit + "K", i + 1, role[0], [*lines, f"{role}:{text}"]))
                for new in set("ua") & set(FOLLOWS[last]):
                    heappush(heap, (cost + more + 1, audit + "R", i + 1, new, [*lines, f"{NAMES[new]}:{text}"]))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_turns(rng, n):
    """Turns invented for the test, with odd roles, nulls, blanks and repeats."""
    roles = ["system", "user", "user", "user", "assistant", "assistant", "assistant", "tool", "", None]
    texts = ["Fine.", "Why?", "cut of", " \n", "", None, "é!", "3.5 "]
    return [(rng.choice([None, i, i, i, i + 3]), rng.choice(roles), rng.choice(texts) and f"{rng.choice(texts)}{rng.choice(texts)}") for i in range(n)]


def test_the_cheapest_edits_of_short_conversations(spark):
    rng = random.Random(4)
    conversations = {i: made_up_turns(rng, rng.randint(1, 9)) for i in range(400)} | {None: made_up_turns(rng, 5)}
    rows = [(i, *turn, "p") for i, turns in conversations.items() for turn in turns]
    got = {r[0]: tuple(r)[1:] for r in repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: plain_answer(turns) for i, turns in conversations.items()}


def test_a_long_conversation_over_many_tasks(spark):
    rng = random.Random(8)
    turns = [(i, rng.choice(["user", "assistant"]), f"{rng.randint(0, 3000)}{rng.choice('.?x')}") for i in range(9000)]
    df = spark.createDataFrame([(1, *t, None) for t in turns], SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert repair.marked_turns(df).selectExpr("shiftright(place, 33)").distinct().count() > 2
        assert tuple(repair.repair_report(df).first())[1:] == plain_answer(turns)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_edited_turns_and_an_empty_table(spark):
    turns = [(1, 0, "assistant", "Hello.", ""), (1, 1, "user", "Bye.", "")]
    marked = repair.marked_turns(spark.createDataFrame(turns, SCHEMA))
    edits = repair.repaired_turns(marked, repair.repair_plans(marked)).orderBy("place", "step").collect()
    assert [(r.edit, r.role, r.text) for r in edits] == [("R", "user", "Hello."), ("R", "assistant", "Bye.")]
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
