"""Conversation repair against a search over all edits. All turns are made up."""

import itertools
import random
import re

from playlake.llm import conversations

GRAMMAR = re.compile("(s?(ua)+)?")


def _search(turns):
    """The cheapest edits that give a legal order of roles, trying all, with the turns they leave."""
    best = None
    choices = []
    seen = set()
    for role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        extra = 1 if said and said[-1] not in ".!?" else 0
        options = [(3, "D", [])]
        if said and (role, text) not in seen:
            options += [(extra, "K", [(role, text)])]
            options += [(2 + extra, "R", [(r, text)]) for r in ("user", "assistant")]
        seen.add((role, text))
        choices.append(options)
    inserts = [[(2 * n, "I" * n, list(zip(r, [""] * n, strict=True))) for r in itertools.product(("user", "assistant"), repeat=n)] for n in range(3)]
    inserts = sum(inserts, [])
    states = {(): (0, "")}
    for options in [inserts, *itertools.chain.from_iterable([[c, inserts] for c in choices])]:
        after = {}
        for kept, (cost, edits) in states.items():
            for more, letters, added in options:
                key = (*kept, *added)
                new = (cost + more, edits + letters)
                if new < after.get(key, (99, "")) and new[0] <= 3 * len(turns):
                    after[key] = new
        states = after
    best = min((v, k) for k, v in states.items() if GRAMMAR.fullmatch("".join(r[:1] for r, _ in k)))
    return best[0][0], best[0][1], list(best[1])


def test_repairs_are_the_cheapest():
    rng = random.Random(4)
    texts = ["Yes.", "No", " ", "", "Why?", "Well,"]
    for _ in range(250):
        turns = [(rng.choice(["user", "assistant", "system", "tool", " "]), rng.choice(texts)) for _ in range(rng.randint(0, 4))]
        got = conversations.repaired(turns)
        assert (got["cost"], got["edits"], [(t["role"], t["text"]) for t in got["turns"]]) == _search(turns)


def test_long_conversations_keep_all_edits():
    turns = [("user", f"{i}?") if i % 2 == 0 else ("assistant", f"{i}.") for i in range(5001)]
    got = conversations.repaired(turns)
    assert got["edits"] == "K" * 5001 + "I"
    assert len(got["turns"]) == 5002


def test_faults_gaps_and_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hello?", 7), (1, 1, "assistant", "Hello.", 7), (1, 4, "assistant", "Hello.", 7), (1, 5, "user", "And", 7),
        (2, None, None, None, 7), (None, 3, "user", "Who?", 7), (None, 2, "system", "Be kind.", 7),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int")
    got = {r.conv_id: r for r in conversations.repair(table).collect()}
    assert [got[1][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [2, 0, 1, 1, 1]
    assert (got[1].cost, got[1].edits) == (6, "KKDD")
    assert (got[2].blank, got[2].edits, got[2].turns) == (1, "D", [])
    assert [t.role for t in got[None].turns] == ["system", "user", "assistant"]
    assert conversations.repair(table.limit(0)).count() == 0
