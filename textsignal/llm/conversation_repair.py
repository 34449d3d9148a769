"""Repair of conversations whose turns are missing, repeated, empty or out of order.

A sound conversation may open with a system turn; then user and assistant take turns, and the assistant has the last
word. The cheapest edits that lead there are a shortest path: states are
the last role seen, steps are turns. Costs are worked out backwards, from the end of a conversation to its start, and
then the path is followed forwards, taking the first letter in the alphabet where edits cost the same.

A conversation can be longer than a task should hold, so it is cut into
segments that are worked on at the same time (Maleki, Musuvathi and
Mytkowicz, 2014). A segment doesn't know the costs behind it and starts
from a guess. Later passes repeat it with the costs its successor found, until these differ from what it
used by a constant only: that changes no decision. Most guesses hold after a few turns, so one or two passes do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsignal.llm.shared import stored
from textsignal.session import ship_package

SEGMENT = 4_096
WHITE_SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1   # costs of the edits, and of leaving a text cut off

# States: nothing yet, or the last role.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)                 # who speaks next, but for an opening system turn
NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
FAR = 10 ** 9

# A turn as one number: its role's state (START: no known role), and its first fault.
BLANK, DUPLICATE, TRUNCATED = 4, 8, 16
ROLE = 3


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs from each state if turns may be inserted first."""
    one = [min(c, INSERT + costs[FOLLOWS[s]]) for s, c in enumerate(costs)]
    return tuple(min(c, INSERT + one[FOLLOWS[s]]) for s, c in enumerate(one))


THE_END = with_inserts([0, FAR, FAR, 0])
GUESS = (0, 0, 0, 0)


def kept_state(state: int, role: int) -> int | None:
    """The state after keeping a turn as it is, or None where its role may not stand."""
    if role == SYSTEM:
        return SYSTEM if state == START else None
    return role if role == FOLLOWS[state] else None


def level(costs: tuple[int, ...]) -> tuple[int, ...]:
    """The same costs less their smallest: equal for costs that differ by a constant."""
    least = min(costs)
    return tuple(c - least for c in costs)


def backward(turns: bytes, after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Costs from each state before each turn, and after the last one."""
    out = [tuple(after)]
    for turn in reversed(turns):
        if turn & (BLANK | DUPLICATE):
            costs = [DELETE + c for c in after]
        else:
            extra, role = (CUT_OFF if turn & TRUNCATED else 0), turn & ROLE
            costs = []
            for state in range(4):
                kept = kept_state(state, role)
                costs.append(min(DELETE + after[state], REROLE + extra + after[FOLLOWS[state]],
                                 FAR if kept is None else KEEP + extra + after[kept]))
        after = with_inserts(costs)
        out.append(after)
    return out[::-1]


def follow(turns: bytes, costs: list[tuple[int, ...]], state: int, is_last: bool) -> tuple[str, list[int], list[int], int]:
    """The first cheapest edits in alphabetical order from a state on.

    Returns their letters, the turn that each belongs to, the role each leaves, and the state after the last.
    """
    letters, places, roles = [], [], []
    at = 0
    while at < len(turns) or (is_last and costs[at][state] > 0):
        left, after = costs[at][state], None
        if at < len(turns):
            turn, after = turns[at], costs[at + 1]
        if after and DELETE + after[state] == left:
            letter, to = "D", state
        elif INSERT + costs[at][FOLLOWS[state]] == left:
            letter, to = "I", FOLLOWS[state]
        else:
            extra, kept = (CUT_OFF if turn & TRUNCATED else 0), kept_state(state, turn & ROLE)
            keeps = kept is not None and KEEP + extra + after[kept] == left
            letter, to = ("K", kept) if keeps else ("R", FOLLOWS[state])
        letters.append(letter)
        places.append(at)
        roles.append(START if letter == "D" else to)
        state, at = to, at + (letter != "I")
    return "".join(letters), places, roles, state


def in_order(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """All turns with a position that grows along each conversation (stored).

    A conversation may lie across several partitions, so a very long one is no single task's load.
    """
    blank = F.lit(" ")
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col).cast("string"), blank).alias("role"),
                        F.coalesce(F.col(text_col).cast("string"), blank).alias("text"))
    # Equal digests mean equal role and text.
    rows = rows.withColumn("digest", F.md5(F.concat(F.md5("role"), F.col("text")).cast("binary")))
    order = ["conv_id", "turn", "role", F.left("text", F.lit(64)), "digest"]
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("position", F.monotonically_increasing_id()), "turns")


def turn_code(role: Column, text: Column) -> Column:
    """Role and fault of a turn as one number, but for repeats."""
    body = F.rtrim(text, F.lit(WHITE_SPACE))
    initial = F.left(role, F.lit(1))
    state = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)
    fault = F.when(body == "", BLANK).when(~F.right(body, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(0)
    return (state + fault).cast("int")


def segments(rows: DataFrame) -> DataFrame:
    """Up to ``SEGMENT`` turns of a conversation in a row, as ``codes`` with their ``positions``, and the next segment."""
    first = rows.groupBy("conv_id", "digest").agg(F.min("position").alias("position"))
    marks = rows.select("conv_id", "position", turn_code(F.col("role"), F.col("text")).alias("code")).unionAll(
        first.select("conv_id", "position", F.lit(-1)))
    # Each turn has its code; the first of its kind has a second row, which sorts before it.
    cut = marks.groupBy("conv_id", F.floor(F.col("position") / SEGMENT).alias("segment")).agg(
        F.array_sort(F.collect_list(F.struct("position", "code"))).alias("marks"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = batch["marks"]
            fields, ends = marked.flatten(), np.diff(marked.offsets.to_numpy()).cumsum()
            position = fields.field("position").to_numpy()
            code = fields.field("code").to_numpy(zero_copy_only=False)
            is_turn = code >= 0
            # A turn is new if the row before it is the mark of the same position.
            fresh = np.zeros(len(code), bool)
            fresh[1:] = ~is_turn[:-1] & (position[1:] == position[:-1])
            code = np.where(is_turn & ~fresh & (code & BLANK == 0), code & ROLE | DUPLICATE, code)
            codes, positions = [], []
            for start, end in zip(np.concatenate([[0], ends[:-1]]), ends):
                mine = is_turn[start:end]
                codes.append(code[start:end][mine].astype(np.uint8).tobytes())
                positions.append(position[start:end][mine])
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["segment"], pa.array(codes, pa.binary()), pa.array(positions, pa.list_(pa.int64()))],
                names=["conv_id", "segment", "codes", "positions"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    packed = cut.mapInArrow(pack, f"conv_id {kind}, segment long, codes binary, positions array<long>")
    along = Window.partitionBy("conv_id").orderBy("segment")
    return stored(packed.withColumns({"next": F.lead("segment").over(along), "before": F.lag("segment").over(along),
                                      "next_code": F.lead(F.substring("codes", 1, 1)).over(along)}), "segments")


def settled(parts: DataFrame) -> DataFrame:
    """Costs behind each segment that isn't its conversation's last, as ``conv_id``, ``segment`` and ``after``."""
    def heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            after = [THE_END if a is None else tuple(map(int, a)) for a in rows["after"]]
            rows["head"] = [list(level(backward(c, a)[0])) for c, a in zip(rows["codes"], after)]
            yield rows[["conv_id", "segment", "after", "head"]]

    kind = parts.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, segment long, after array<int>, head array<int>"
    long = parts.where("next IS NOT NULL OR before IS NOT NULL").select("conv_id", "segment", "next", "codes")
    guess = F.when(F.col("next").isNotNull(), F.array(*map(F.lit, GUESS)))
    state = stored(long.withColumn("after", guess).select("conv_id", "segment", "codes", "after")
                   .mapInPandas(heads, schema), "costs")
    while True:
        found = state.select("conv_id", F.col("segment").alias("next"), F.col("head").alias("found"))
        compared = state.join(long, ["conv_id", "segment"]).join(found, ["conv_id", "next"], "left")
        stale = F.col("found").isNotNull() & (F.col("found") != F.col("after"))
        if compared.where(stale).isEmpty():
            return state.where("after IS NOT NULL").select("conv_id", "segment", "after")
        again = compared.where(stale).select("conv_id", "segment", "codes", F.col("found").alias("after"))
        state = stored(compared.where(~stale).select("conv_id", "segment", "after", "head")
                       .unionAll(again.mapInPandas(heads, schema)), "costs")


def entered(parts: DataFrame, after: DataFrame) -> DataFrame:
    """The state in which each segment but a conversation's first begins."""
    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            costs = [backward(c, tuple(a)) for c, a in zip(rows["codes"], rows["after"])]
            rows["ends"] = [[follow(c, b, state, False)[3] for state in range(4)] for c, b in zip(rows["codes"], costs)]
            yield rows[["conv_id", "segment", "next", "ends"]]

    def chain(rows: pd.DataFrame) -> pd.DataFrame:
        rows, state, states = rows.sort_values("segment"), START, []
        for way in rows["ends"]:
            state = way[state]
            states.append(state)
        return pd.DataFrame({"conv_id": rows["conv_id"], "segment": rows["next"], "state": states})

    kind = parts.schema["conv_id"].dataType.simpleString()
    # One small row per segment: a conversation of a billion turns has a quarter of a million.
    return (parts.select("conv_id", "segment", "next", "codes").join(after, ["conv_id", "segment"])
            .mapInPandas(ends, f"conv_id {kind}, segment long, next long, ends array<int>")
            .groupBy("conv_id").applyInPandas(chain, f"conv_id {kind}, segment long, state int"))


def edited(parts: DataFrame) -> DataFrame:
    """The edits of each segment, its faults and its cost (stored)."""
    after = settled(parts)
    states = entered(parts, after)

    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for codes, positions, behind, state, following in zip(
                    rows["codes"], rows["positions"], rows["after"], rows["state"], rows["next_code"]):
                is_last = behind is None
                costs = backward(codes, THE_END if is_last else tuple(map(int, behind)))
                letters, places, roles, _ = follow(codes, costs, START if pd.isna(state) else int(state), is_last)
                said = [c & ROLE for c in codes] + ([] if following is None else [following[0] & ROLE])
                wrong = sum(b == START or b == SYSTEM or b != FOLLOWS[a] or a == START for a, b in zip(said, said[1:]))
                left_cut = sum(bool(codes[p] & TRUNCATED) for p, e in zip(places, letters) if e in "KR")
                spent = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}
                out.append((letters, [int(positions[min(p, len(codes) - 1)]) for p in places], roles,
                            sum(bool(c & BLANK) for c in codes), sum(bool(c & DUPLICATE) for c in codes),
                            sum(bool(c & TRUNCATED) for c in codes), wrong,
                            sum(letters.count(e) * c for e, c in spent.items()) + CUT_OFF * left_cut))
            names = ["edits", "at", "roles", "blank", "duplicate", "truncated", "illegal", "cost"]
            yield pd.concat([rows[["conv_id", "segment"]].reset_index(drop=True), pd.DataFrame(out, columns=names)], axis=1)

    kind = parts.schema["conv_id"].dataType.simpleString()
    joined = (parts.join(after, ["conv_id", "segment"], "left").join(states, ["conv_id", "segment"], "left")
              .select("conv_id", "segment", "codes", "positions", "after", "state", "next_code"))
    return stored(joined.mapInPandas(edit, f"conv_id {kind}, segment long, edits string, at array<long>, roles array<int>, "
                                           "blank long, duplicate long, truncated long, illegal long, cost long"), "edits")


class Repair:
    """Faults and cheapest edits of a table of conversations.

    A turn's first fault counts: ``blank`` (nothing but white space), ``duplicate`` (role and text stood earlier in the
    conversation) or ``truncated`` (doesn't end in ``.``, ``!`` or ``?``). Blank and
    repeated turns are deleted. The other edits keep a turn, give it
    another role, or insert an empty turn, whichever costs least in all. Among equal costs the first in the
    alphabet wins: D(elete), I(nsert), K(eep), R(erole).

    Turns are taken by number, nulls first, and those with equal numbers by role, text and a hash of both. Roles
    count by their first letter; a null role or text is one blank. A null
    conversation id is left out, and an empty table gives empty results.
    """

    def __init__(self, turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text"):
        ship_package(turns.sparkSession)
        self.rows = in_order(turns.where(F.col(id_col).isNotNull()), id_col, turn_col, role_col, text_col)
        self.edits = edited(segments(self.rows))

    def report(self) -> DataFrame:
        """Per conversation its missing turn numbers, faults, wrong role changes, cost, and edits in order."""
        numbers = self.rows.select("conv_id", "turn").distinct().groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
        sums = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
        letters = F.array_sort(F.collect_list(F.struct("segment", "edits")))
        return numbers.join(self.edits.groupBy("conv_id").agg(
            *sums, F.array_join(F.transform(letters, lambda s: s["edits"]), "").alias("audit")), "conv_id")

    def repaired(self) -> DataFrame:
        """The repaired turns: ``conv_id``, ``step``, ``edit``, ``role`` and ``text``.

        Each conversation lies in one partition, its turns in order. They
        pass through a task one batch after the other and are never held together.
        """
        edits = self.edits.withColumn("edit", F.split("edits", "")).select(
            "conv_id", F.posexplode(F.arrays_zip("at", "roles", "edit")).alias("n", "e")).select(
            "conv_id", F.col("e.at").alias("position"), "n", F.col("e.edit").alias("edit"),
            F.element_at(F.array(*map(F.lit, ["", "system", "user", "assistant"])), F.col("e.roles") + 1).alias("new_role"),
            F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text")).where("edit <> 'D'")
        texts = self.rows.select("conv_id", "position", F.lit(-1).alias("n"), F.lit("").alias("edit"),
                                 F.lit(None).cast("string").alias("new_role"), "role", "text")
        order = ["conv_id", "position", "n"]
        kind = self.rows.schema["conv_id"].dataType.simpleString()
        return (edits.unionAll(texts).repartition("conv_id").sortWithinPartitions(*order)
                .mapInPandas(put_together, f"conv_id {kind}, step long, edit string, role string, text string"))


def put_together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Give each edit the text of its turn, which comes right before it, and number the results."""
    conversation, step, role, text = None, 0, "", ""
    for rows in batches:
        out = []
        for conv_id, edit, new_role, own_role, own_text in zip(
                rows["conv_id"], rows["edit"], rows["new_role"], rows["role"], rows["text"]):
            if conv_id != conversation:
                conversation, step = conv_id, 0
            if edit == "":
                role, text = own_role, own_text
                continue
            step += 1
            out.append((conv_id, step, edit, role if edit == "K" else new_role, "" if edit == "I" else text))
        yield pd.DataFrame(out, columns=["conv_id", "step", "edit", "role", "text"])


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, for rows as ``Repair.repaired`` returns them."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, running = None, None
        for rows in batches:
            out = []
            for conv_id, role, text in zip(rows["conv_id"], rows["role"], rows["text"]):
                if running is None or conv_id != conversation:
                    if running is not None:
                        out.append((conversation, running.hexdigest()))
                    conversation, running, line = conv_id, hashlib.sha256(), f"{role}:{text}"
                else:
                    line = f"\n{role}:{text}"
                running.update(line.encode())
            yield pd.DataFrame(out, columns=["conv_id", "repaired_sha256"])
        if running is not None:
            yield pd.DataFrame([(conversation, running.hexdigest())], columns=["conv_id", "repaired_sha256"])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "role", "text").mapInPandas(read, f"conv_id {kind}, repaired_sha256 string")
