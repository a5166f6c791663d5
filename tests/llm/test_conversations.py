"""Repairs of conversations, against a search through all repairs.  All turns are made up for these tests."""

import hashlib
import random
from functools import cache

import pytest

from wordtally.llm import conversations
from wordtally.llm.conversations import BLANKS, Turn, edits, repair_reports, repaired_turns, reports

TURNS = "conv_id long, turn long, role string, text string, place string"
ROLES = ["user", "assistant", "system", "tool", " "]
TEXTS = ["", " \n", "yes.", "no", "why?", "so", "Go!"]


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        end = text.rstrip(BLANKS)[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """Cost, letters and repaired turns of the best repair, looking at all of them from the last turn on."""
    fault = faults(rows)

    @cache
    def best(i, last, added):
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        if i < len(rows):
            _, role, text = rows[i]
            cost, letters, turns = best(i + 1, last, 0)
            found.append((cost + 4, "D" + letters, turns))
            if fault[i] in (None, "truncated"):
                for letter, name, price in (("K", role, 0), ("R", "user", 3), ("R", "assistant", 3)):
                    if last + name[:1] in ("s", "u", "su", "ua", "au"):
                        cost, letters, turns = best(i + 1, name[:1], 0)
                        found.append((cost + price + 3 * bool(fault[i]), letter + letters, ((name, text), *turns)))
        for name in ("user", "assistant") if added < 3 else ():
            if last + name[0] in ("u", "su", "ua", "au"):
                cost, letters, turns = best(i, name[0], added + 1)
                found.append((cost + 3, "I" + letters, ((name, ""), *turns)))
        return min(found, default=(10**6, "", ()))

    return best(0, "", 0)


def expected(rows):
    cost, letters, turns = cheapest(rows)
    numbers, found = [t for t, *_ in rows if t is not None], faults(rows)
    initials = [role[:1] for _, role, _ in rows]
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        *(found.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        letters,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest(),
    )


def made_up(seed: int, most: int) -> tuple:
    pick = random.Random(seed)
    return tuple((k + k // 3, pick.choice(ROLES), pick.choice(TEXTS)) for k in range(pick.randint(1, most)))


@pytest.mark.parametrize("segment", [1, 2, 5, 4096])
def test_streamed_repairs_are_the_cheapest(monkeypatch, segment):
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", segment)
    monkeypatch.setattr(conversations, "SEGMENTS_IN_MEMORY", 1)
    for seed in range(400):
        rows = made_up(seed, 10)
        turns = [Turn(seed, *row, fault) for row, fault in zip(rows, faults(rows))]
        (report,) = reports(edits(iter(turns)))
        assert report[1:] == expected(rows), rows


def test_turns_wait_in_a_scratch_file_while_their_edits_are_open(monkeypatch):
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", 8)
    turns = [Turn(1, k, "tool", f"{k}.", None) for k in range(999)] + [Turn(1, 999, "user", "end.", None)]
    found = list(edits(iter(turns)))
    assert [e.text for e in found if e.edit != "I"] == [t.text for t in turns]
    assert sum(conversations.COSTS[e.edit] for e in found) == 1000 * 3
    assert [e.role for e in found] == ["user", "assistant"] * (len(found) // 2)


def test_reports_of_a_table_with_odd_rows(spark):
    rows = {k: made_up(k, 12) for k in range(60)} | {100: ((None, "user", "a."), (None, "user", "a."), (4, " ", " "))}
    table = [(k, t, r if r != " " else None, x if x != " " else None, "x") for k, own in rows.items() for t, r, x in own]
    df = spark.createDataFrame(random.Random(0).sample(table, len(table)), TURNS)
    wanted = spark.createDataFrame([(100,), (100,), (999,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_reports(df).collect()}
    assert found == {k: expected(own) for k, own in rows.items()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    asked = {r.conv_id: tuple(r)[1:] for r in repair_reports(df, wanted).collect()}
    assert asked == {100: found[100], 999: nothing}
    assert repair_reports(df.limit(0)).count() == 0


def test_repaired_turns_hold_every_turn_once(spark):
    rows = made_up(7, 12)
    long = "word " * 1_000_000
    df = spark.createDataFrame([(1, *row, "x") for row in rows] + [(2, 0, "user", long, "x")], TURNS)
    found = repaired_turns(df).orderBy("conv_id", "place").collect()
    own = [r for r in found if r.conv_id == 1]
    assert [(r.turn, r.given_role, r.text) for r in own if r.edit != "I"] == list(rows)
    assert [(r.role, r.text) for r in own if r.edit != "D"] == list(cheapest(rows)[2])
    assert [(r.edit, r.fault, r.text) for r in found if r.conv_id == 2] == [("D", "truncated", long)]
