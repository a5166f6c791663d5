"""Repair the turn structure of conversations at the least cost.

A well-formed conversation has the roles ``s?(ua)+``: at most one system turn,
then user and assistant in turn, the assistant last.  Four edits lead there:

======  ==================================================  ====
letter  edit                                                cost
======  ==================================================  ====
``K``   keep the turn                                       0
``R``   make it a turn of the user or the assistant         3
``D``   delete it; a blank or repeated turn must go         4
``I``   add an empty turn of the user or the assistant      3
======  ==================================================  ====

A turn that breaks off and stays costs 3 more.  Of equally cheap repairs, the
one whose letters come first in the alphabet counts.

Conversations are partitioned by id and sorted by turn, and each task reads
them as a stream.  For every role that the repaired conversation may end with,
it remembers the cheapest repair so far.  These few costs follow from the ones
before and from the role and fault of the next turn, so each step is worked out
once and then looked up.  A turn leaves behind the number of its step, from
which its edit is read back.  Turns are passed on as soon as no later turn can
change their edits; if very many have to wait, they move to a scratch file.

NULL roles and texts count as one space.  Turns without a number come first,
and turns with the same number are ordered by role and text.  A conversation of
any length, or with very long texts, is read in segments.  An empty table gives
no rows.  Columns other than ``conv_id, turn, role, text`` are left out.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

BLANKS = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
#: Last role so far and the role that follows, for turns that stay as they are.
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
#: The only role that an added or changed turn can take after each last role.
FITTING = {"": "u", "s": "u", "u": "a", "a": "u"}
#: What it takes to end after each last role.
ENDINGS = {"": "", "a": "", "u": "I", "s": "II"}
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3
#: A repair that costs this much more than another can no longer catch up: two added turns let any one go on like any other.
HOPELESS = 6

SEGMENT_TURNS = 4096
SEGMENT_CHARS = 4 << 20
SEGMENTS_IN_MEMORY = 4


class Turn(NamedTuple):
    conv_id: object
    turn: object
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """One turn of a conversation with what became of it; ``given_role`` is NULL for an added turn."""

    conv_id: object
    place: int
    turn: object
    edit: str
    fault: str | None
    given_role: str | None
    role: str
    text: str


class Path(NamedTuple):
    """The cheapest repair so far that ends with ``last``; ``rank`` orders the letters of all such repairs."""

    last: str
    cost: int
    rank: str


START = (Path("", 0, "0"),)


class _Steps:
    """What a turn does to the cheapest repairs: worked out once for each combination met, then looked up by number."""

    def __init__(self):
        self.known: dict[tuple, tuple[tuple[Path, ...], int]] = {}
        #: By the role that a repair ends with: the one it ended with before, and the letters it has added.
        self.added: list[dict[str, tuple[str, str]]] = []

    def take(self, paths: tuple[Path, ...], role: str, fault: str | None) -> tuple[tuple[Path, ...], int]:
        """All repairs carried on over one turn, and the number of this step."""
        key = (paths, role, fault)
        if key not in self.known:
            self.known[key] = self._work_out(*key), len(self.added) - 1
        return self.known[key]

    def _work_out(self, paths: tuple[Path, ...], role: str, fault: str | None) -> tuple[Path, ...]:
        best: dict[str, tuple[int, str, str, str]] = {}
        for last, cost, rank in paths:
            before, letters = last, ""
            for _ in range(3):  # with no, one or two turns added in front
                options = [("D", before, 0)]
                if fault not in ("blank", "duplicate"):
                    extra = TRUNCATED_COST if fault else 0
                    options.append(("R", FITTING[before], extra))
                    if (before, role) in FOLLOWS:
                        options.append(("K", role, extra))
                for letter, after, extra in options:
                    offer = (cost + COSTS[letter] + extra, rank + letters + letter, last, letters + letter)
                    best[after] = min(best.get(after, offer), offer)
                before, letters, cost = FITTING[before], letters + "I", cost + COSTS["I"]
        least = min(cost for cost, *_ in best.values())
        best = {last: b for last, b in best.items() if b[0] - least <= HOPELESS}
        order = sorted(b[1] for b in best.values())
        self.added.append({last: (before, letters) for last, (_, _, before, letters) in best.items()})
        return tuple(Path(last, b[0] - least, str(order.index(b[1]))) for last, b in sorted(best.items()))

    def back(self, steps: Sequence[int], last: str) -> tuple[str, list[str]]:
        """The role before a segment and the letters for each of its turns, if the repair ends the segment with ``last``."""
        letters = []
        for step in reversed(steps):
            last, added = self.added[step][last]
            letters.append(added)
        return last, letters[::-1]


class _Waiting:
    """Segments whose edits may still change.  All but the first few wait in a scratch file, steps apart from turns."""

    def __init__(self, known: _Steps):
        self.known, self.memory, self.places, self.file = known, [], [], None

    def add(self, turns: list[Turn], steps: Sequence[int]) -> None:
        if len(self.memory) < SEGMENTS_IN_MEMORY:
            self.memory.append((steps, turns))
            return
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        places = []
        for part in (steps, [tuple(t) for t in turns]):
            places.append(self.file.tell())
            pickle.dump(part, self.file)
        self.places.append(places)

    def _part(self, segment: int, part: int) -> list:
        if segment < len(self.memory):
            return self.memory[segment][part]
        self.file.seek(self.places[segment - len(self.memory)][part])
        return pickle.load(self.file)

    def edited(self, last: str) -> Iterator[tuple[Turn, str]]:
        """Every turn with its letters, given the role that the repair ends with."""
        lasts = []
        for k in reversed(range(len(self.memory) + len(self.places))):
            lasts.append(last)
            last, _ = self.known.back(self._part(k, 0), last)
        for k, last in enumerate(reversed(lasts)):
            _, letters = self.known.back(self._part(k, 0), last)
            yield from zip((Turn(*t) for t in self._part(k, 1)), letters, strict=True)


def _initial(role: str) -> str:
    """The first letter of a role, or nothing if no repaired conversation can have it."""
    return role[:1] if role[:1] in FITTING else ""


def _segments(turns: Iterable[Turn]) -> Iterator[list[Turn]]:
    segment, chars = [], 0
    for turn in turns:
        segment.append(turn)
        chars += len(turn.text)
        if len(segment) >= SEGMENT_TURNS or chars >= SEGMENT_CHARS:
            yield segment
            segment, chars = [], 0
    if segment:
        yield segment


def _letters(turns: Iterable[Turn], known: _Steps) -> Iterator[tuple[Turn | None, str]]:
    """The turns of one conversation, each with the letters of its edits; at the end the letters of turns added there."""
    paths, settled, open_, origin = START, _Waiting(known), _Waiting(known), {"": ""}
    for segment in _segments(turns):
        steps = array("H")
        for turn in segment:
            paths, step = known.take(paths, _initial(turn.role), turn.fault)
            steps.append(step)
        origin = {p.last: origin[known.back(steps, p.last)[0]] for p in paths}
        open_.add(segment, steps)
        if len(set(origin.values())) == 1:  # all repairs agree on everything before the open segments
            yield from settled.edited(next(iter(origin.values())))
            settled, open_, origin = open_, _Waiting(known), {p.last: p.last for p in paths}
    end = min(paths, key=lambda p: (p.cost + COSTS["I"] * len(ENDINGS[p.last]), p.rank + ENDINGS[p.last]))
    yield from settled.edited(origin[end.last])
    yield from open_.edited(end.last)
    yield None, ENDINGS[end.last]


def edits(turns: Iterable[Turn]) -> Iterator[Edit]:
    """Repair a stream of turns, ordered by conversation and turn."""
    known = _Steps()
    for conv_id, own in groupby(turns, key=lambda t: t.conv_id):
        last, place = "", 0
        for turn, letters in _letters(own, known):
            for letter in letters:
                if letter == "I":
                    last = FITTING[last]
                    yield Edit(conv_id, place, None, "I", None, None, ROLES[last], "")
                else:
                    role = turn.role
                    if letter == "R":
                        role = ROLES[FITTING[last]]
                    if letter != "D":
                        last = role[:1]
                    yield Edit(conv_id, place, turn.turn, letter, turn.fault, turn.role, role, turn.text)
                place += 1


class Report(NamedTuple):
    """What was wrong with a conversation, what its repair costs, and a checksum of the repaired ``role:text`` lines."""

    conv_id: object
    gaps: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str
    repaired_sha256: str


def reports(repaired: Iterable[Edit]) -> Iterator[Report]:
    """One report for each conversation of a stream of edits."""
    for conv_id, own in groupby(repaired, key=lambda e: e.conv_id):
        faults, audit, digest = dict.fromkeys(("blank", "duplicate", "truncated"), 0), bytearray(), hashlib.sha256()
        first = turn = before = None
        missing = illegal = cost = kept = 0
        for e in own:
            audit += e.edit.encode()
            cost += COSTS[e.edit]
            if e.edit != "I":
                if e.turn is not None:
                    missing += e.turn - turn - 1 if first is not None and e.turn > turn else 0
                    first, turn = e.turn if first is None else first, e.turn
                illegal += before is not None and before + e.given_role[:1] not in ("su", "ua", "au")
                before = e.given_role[:1]
                if e.fault:
                    faults[e.fault] += 1
            if e.edit != "D":
                cost += TRUNCATED_COST if e.fault else 0
                digest.update(("\n" * bool(kept) + f"{e.role}:{e.text}").encode())
                kept += 1
        yield Report(conv_id, missing, *faults.values(), illegal, cost, audit.decode(), digest.hexdigest())


def _ordered(turns: DataFrame) -> DataFrame:
    """The columns of :class:`Turn`, whole conversations to a partition and in order; only one shuffle."""
    text = F.coalesce(F.col("text"), F.lit(" "))
    known = turns.select("conv_id", "turn", F.coalesce(F.col("role"), F.lit(" ")).alias("role"), text.alias("text"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    ending = F.right(F.rtrim(F.col("text"), F.lit(BLANKS)), F.lit(1))
    fault = (
        F.when(ending == "", "blank").when(F.col("earlier"), "duplicate").when(~ending.isin(".", "!", "?"), "truncated")
    )
    return (
        known.repartition("conv_id")
        .withColumn("earlier", earlier)
        .select("conv_id", "turn", "role", "text", fault.alias("fault"))
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )


def _turns(batches: Iterable[pa.RecordBatch]) -> Iterator[Turn]:
    for batch in batches:
        for part in range(0, batch.num_rows, 1024):
            yield from map(Turn, *(column.to_pylist() for column in batch.slice(part, 1024).columns))


def _packed(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of at most a few thousand rows and, single long texts aside, a few million characters."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[-1])
        if len(held) >= SEGMENT_TURNS or chars >= SEGMENT_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _arrow(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (``conv_id, turn, role, text``) with its edit, and the turns added.

    ``place`` orders the turns of a conversation.  Turns with edit ``D`` are to
    go; the others, in order, are the repaired conversation.
    """
    ids, numbers = turns.schema["conv_id"], turns.schema["turn"]
    rest = StructType.fromDDL("edit string, fault string, given_role string, role string, text string")
    schema = StructType([ids, StructField("place", StructType.fromDDL("p long")["p"].dataType), numbers, *rest.fields])
    arrow = _arrow(schema)
    return _ordered(turns).mapInArrow(lambda batches: _packed(edits(_turns(batches)), arrow), schema)


def repair_reports(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """One :class:`Report` for each conversation of ``turns``.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbouring turns whose roles do not follow each other.
    ``expected`` may name conversations (``conv_id``) that are reported even if
    no turn of them is left: zeros, no edits, and the checksum of nothing.
    """
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    schema = StructType(
        [turns.schema["conv_id"], *StructType.fromDDL(f"{counts}, audit string, repaired_sha256 string").fields]
    )
    arrow = _arrow(schema)
    found = _ordered(turns).mapInArrow(lambda batches: _packed(reports(edits(_turns(batches))), arrow), schema)
    if expected is None:
        return found
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return expected.select("conv_id").distinct().join(found, "conv_id", "left").fillna(0).fillna(nothing)
