"""Repairs the structure of chat transcripts at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Lost, repeated, emptied or cut turns and wrong speakers break
this. Each conversation gets the cheapest list of edits that restores it:

| Edit | Cost |
| --- | --- |
| `K` keep a turn | 0 |
| `R` give a turn to the user or the assistant | 3 |
| `I` insert an empty turn of the user or the assistant | 3 |
| `D` delete a turn; blank and duplicate ones must go | 4 |

A turn that stays although its text is cut off adds 3. Of equally cheap lists the one
whose letters come first wins.

The list is found by iterative-deepening A*: a depth-first search in the order of the
letters under a rising cost bound. Positions that failed keep the cost that was proven
too low for them, so no later pass enters them in vain, and the first list found is the
answer. Long conversations are searched from their last stretch to their first, so that
each search meets known costs after SEARCHED_TURNS turns.

Spark sends a few bytes per turn to the search. The texts are shuffled once, each
conversation behind its list of edits, and stream through a task turn by turn; no
conversation's texts are held together.

Defined results: turns are taken in ascending order, nulls first, turns with equal
numbers in a fixed order; a null role or text is one space; rows with a null conv_id are
one conversation; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.words import store_step
from hotgrid.sources.storage import fresh_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
SEARCHED_TURNS = 16
DELETE_COST, INSERT_COST, REROLE_COST, CUT_TEXT_COST = 4, 3, 3, 3

# Who may speak after whom; "-" is the beginning. The last one listed is who gets an inserted or reassigned turn.
MAY_FOLLOW = {"-": "su", "s": "u", "u": "a", "a": "u"}
MAY_END = "-a"
ROLES = {"u": "user", "a": "assistant"}
AUDIT_SCHEMA = "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class EditSearch:
    """Searches the cheapest edits of turns given by `speakers` (initials) and `faults`: 'x' must go, 't' is cut off, '.' is sound."""

    def __init__(self, speakers: str, faults: str):
        self.speakers, self.faults = speakers, faults
        self.forced = [0]
        for fault in reversed(faults):
            self.forced.append(self.forced[-1] + {"x": DELETE_COST, "t": CUT_TEXT_COST, ".": 0}[fault])
        self.forced.reverse()
        self.proven: dict[tuple[int, str], int] = {}

    def least(self, turn: int, after: str) -> int:
        """No list of edits from here to the end costs less."""
        return self.proven.get((turn, after), self.forced[turn])

    def edits(self, turn: int, after: str) -> list[tuple[str, int, int, str]]:
        """Possible edits in alphabetical order: letter, cost, next turn, who has spoken then."""
        follower = MAY_FOLLOW[after][-1]
        out = [("I", INSERT_COST, turn, follower)]
        if turn < len(self.speakers):
            out.insert(0, ("D", DELETE_COST, turn + 1, after))
            if self.faults[turn] != "x":
                cut = CUT_TEXT_COST if self.faults[turn] == "t" else 0
                if self.speakers[turn] in MAY_FOLLOW[after]:
                    out.append(("K", cut, turn + 1, self.speakers[turn]))
                out.append(("R", REROLE_COST + cut, turn + 1, follower))
        return out

    def within(self, bound: int, first: int, after: str, last: int) -> str | None:
        """The first list of edits from turn `first` to turn `last` that leads to an end at a cost of at most `bound`."""
        path: list[str] = []
        open_positions = [(first, after, 0, iter(self.edits(first, after)))]
        while open_positions:
            turn, after, spent, untried = open_positions[-1]
            if turn == last and (last < len(self.speakers) or after in MAY_END):
                return "".join(path)
            for letter, cost, next_turn, then in untried:
                if spent + cost + self.least(next_turn, then) <= bound:
                    path.append(letter)
                    open_positions.append((next_turn, then, spent + cost, iter(self.edits(next_turn, then))))
                    break
            else:
                self.proven[turn, after] = min(cost + self.least(t, then) for _, cost, t, then in self.edits(turn, after))
                open_positions.pop()
                if path:
                    path.pop()
        return None

    def deepen(self, first: int, after: str, last: int) -> str:
        while (path := self.within(self.least(first, after), first, after, last)) is None:
            pass
        return path

    def cheapest(self) -> tuple[int, str]:
        """The least cost and its list of edits."""
        last = len(self.speakers)
        for first in range(last - SEARCHED_TURNS, 0, -SEARCHED_TURNS):
            for after in MAY_FOLLOW:
                self.deepen(first, after, last)
                self.proven[first, after] = self.least(first, after)
            last = first
        path = self.deepen(0, "-", len(self.speakers))
        return self.least(0, "-"), path


@lru_cache(maxsize=10_000)
def _cheapest_of_short(speakers: str, faults: str) -> tuple[int, str]:
    return EditSearch(speakers, faults).cheapest()


def cheapest_edits(speakers: str, faults: str) -> tuple[int, str]:
    """The least cost and its list of edits; short conversations break in few ways, so their answers are remembered."""
    search = _cheapest_of_short if len(speakers) <= SEARCHED_TURNS else _cheapest_of_short.__wrapped__
    return search(speakers, faults)


def _audit(conv: str | None, gaps: int, digests: list[str], speakers: list[str], faults: str) -> tuple:
    seen: set[str] = set()
    found = []
    for digest, fault in zip(digests, faults, strict=True):
        found.append("d" if fault != "b" and digest in seen else fault)
        seen.add(digest)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(speakers, speakers[1:], strict=False))
    # Only speakers that a sound conversation knows can be kept, so all others look alike.
    known = "".join(s if s in MAY_FOLLOW and s else "-" for s in speakers)
    cost, edits = cheapest_edits(known, "".join({"b": "x", "d": "x"}.get(f, f) for f in found))
    return conv, gaps, found.count("b"), found.count("d"), found.count("t"), illegal, cost, edits


def _audit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in AUDIT_SCHEMA.split(", ")]
    for batch in batches:
        yield pd.DataFrame([_audit(*row) for row in batch.itertuples(index=False)], columns=columns)


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with the digest that orders equal turn numbers and finds repeated turns."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    turns = conversations.select(F.col("conv_id").cast("string").alias("conv"), F.col("turn").cast("long").alias("turn"), role, text)
    return turns.withColumn("digest", F.md5(F.concat("role", F.lit("\0"), "text").cast("binary")))


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in `conversations` (conv_id, turn, role, text).

    Returns `conv` (conv_id as text), `gaps` (turn numbers missing between the first and
    the last), turns that are `blank`, `duplicate` or `truncated` (each counts once, in
    this order), `illegal` changes of speaker, `cost` and `audit`, the letters of the edits.
    """
    ending = F.substring(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), -1, 1)
    fault = F.when(ending == "", "b").when(ending.isin(".", "!", "?"), ".").otherwise("t")
    turn = F.struct("turn", "digest", F.substring("role", 1, 1).alias("speaker"), fault.alias("fault"))
    grouped = _turns(conversations).groupBy("conv").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def number(c: Column) -> Column:
        return c.cast("decimal(20,0)")

    used = F.array_compact("turns.turn")
    missing = number(F.array_max(used)) - number(F.array_min(used)) + 1 - F.size(F.array_distinct(used))
    return grouped.select(
        "conv",
        F.coalesce(missing.try_cast("long"), F.lit(0)).alias("gaps"),
        F.col("turns.digest").alias("digests"),
        F.col("turns.speaker").alias("speakers"),
        F.array_join("turns.fault", "").alias("faults"),
    ).mapInPandas(_audit_batches, AUDIT_SCHEMA)


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple[str | None, int, str, str]]]:
    """Repaired turns as `conv, nth, role, text`, from rows where each conversation's audit comes before its turns."""
    conv, edits, at, nth, after = None, "", 0, 0, "-"
    for batch in batches:
        out = []

        def say(role: str, text: str) -> None:
            nonlocal nth, after
            out.append((conv, nth, role, text))
            nth, after = nth + 1, role[:1]

        def insert() -> None:
            nonlocal at
            while edits[at : at + 1] == "I":
                say(ROLES[MAY_FOLLOW[after][-1]], "")
                at += 1

        for row in batch.itertuples(index=False):
            if row.audit is not None:
                conv, edits, at, nth, after = row.conv, row.audit, 0, 0, "-"
            else:
                edit = edits[at]
                at += 1
                if edit == "K":
                    say(row.role, row.text)
                elif edit == "R":
                    say(ROLES[MAY_FOLLOW[after][-1]], row.text)
            insert()
        yield out


def _write_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in _repair(batches):
        yield pd.DataFrame(rows, columns=["conv", "nth", "role", "text"])


def _digest_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for conv, turns in groupby(chain.from_iterable(_repair(batches)), key=lambda t: t[0]):
        digest = sha256()
        for _, nth, role, text in turns:
            digest.update((f"\n{role}:{text}" if nth else f"{role}:{text}").encode("utf-8", "replace"))
        yield pd.DataFrame({"conv": [conv], "repaired_sha256": [digest.hexdigest()]})


def _edited_turns(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    turns = _turns(conversations).select("conv", F.lit(None).cast("string").alias("audit"), "turn", "digest", "role", "text")
    nothing = [F.lit(None).cast(turns.schema[c].dataType).alias(c) for c in ("turn", "digest", "role", "text")]
    both = turns.unionByName(audits.select("conv", "audit", *nothing))
    return both.repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), "turn", "digest")


def repaired_turns(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits in `audits`: `conv`, `nth` from 0, `role` and `text`."""
    return _edited_turns(conversations, audits).mapInPandas(_write_turns, "conv string, nth long, role string, text string")


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """`audit_conversations` with conv_id in its own type and `repaired_sha256`, over `role:text` of the repaired turns.

    `conversations` (conv_id) may name conversations that have no turn left; they are
    reported as empty ones.
    """
    conv_id = turns.schema["conv_id"].dataType
    audits = store_step(audit_conversations(turns), f"{fresh_dir(turns.sparkSession, 'repair')}/audits")
    digests = _edited_turns(turns, audits).mapInPandas(_digest_turns, "conv string, repaired_sha256 string")
    joined = audits.alias("a").join(digests.alias("d"), F.col("a.conv").eqNullSafe(F.col("d.conv")), "left").select("a.*", "repaired_sha256")
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("string").alias("name")).distinct()
        joined = named.join(joined, F.col("name").eqNullSafe(F.col("conv")), "left").drop("conv").withColumnRenamed("name", "conv")
    return joined.select(
        F.col("conv").cast(conv_id).alias("conv_id"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
