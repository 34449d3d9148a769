"""Conversation repair against a search over all edits. All chat turns here are made up for the test."""

import hashlib
import random

import pytest

from textsignal.llm import conversation_repair as repair

COLUMNS = "conv_id long, turn long, role string, text string"


def all_repairs(turns, most):
    """Every way to edit ``turns`` (initial, must_go, cut_off) into a sound conversation for at most ``most``."""
    def go(at, said, edits, cost):
        if cost > most:
            return
        if at == len(turns):
            body = said[1:] if said[:1] == "s" else said
            if said == "" or (body and len(body) % 2 == 0 and body == "ua" * (len(body) // 2)):
                yield cost, edits, said
        else:
            role, must_go, cut_off = turns[at]
            yield from go(at + 1, said, edits + "D", cost + 3)
            if not must_go:
                yield from go(at + 1, said + role, edits + "K", cost + cut_off)
                for other in "ua":
                    yield from go(at + 1, said + other, edits + "R", cost + cut_off + 2)
        for new in "ua":
            yield from go(at, said + new, edits + "I", cost + 2)
    return go(0, "", "", 0)


def expected(rows):
    """Report and digest of one conversation by trying all edits."""
    seen, turns, counts, texts = set(), [], [0, 0, 0], []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = 0 if not body else 1 if (role, text) in seen else 2 if body[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        turns.append((role[:1], fault in (0, 1), int(fault == 2)))
        texts.append((role, text))
    most = 0
    while not (found := list(all_repairs(turns, most))):
        most += 1
    cost, edits, said = min(found, key=lambda f: (f[0], f[1]))
    lines, source, left = [], iter(texts), iter(said)
    for edit in edits:
        role, text = next(source) if edit != "I" else ("", "")
        if edit != "D":
            initial = next(left)
            lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[initial]}:{text}")
    initials = "".join(t[0] for t in turns)
    illegal = sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))
    numbers = [r[0] for r in rows if r[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return (gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def results(spark, rows):
    done = repair.Repair(spark.createDataFrame(rows, COLUMNS))
    report = done.report().join(repair.transcript_digests(done.repaired()), "conv_id", "left").collect()
    return {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"],
                           r["repaired_sha256"] or hashlib.sha256(b"").hexdigest()) for r in report}


@pytest.mark.parametrize("segment", [2, 4096])
def test_equals_a_search_over_all_edits(spark, monkeypatch, segment):
    """Segments of two turns make most conversations span several, with costs guessed and put right."""
    monkeypatch.setattr(repair, "SEGMENT", segment)
    rng = random.Random(segment)
    texts = ["Yes.", "Why?", "cut o", " ", "", "No!\n", "Well. \t", "Ünd?", "\x0b", "so"]
    conversations = {i: sorted((rng.randrange(9), rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]),
                                rng.choice(texts)) for _ in range(rng.randrange(1, 6))) for i in range(40)}
    rows = [(i, *turn) for i, turns in conversations.items() for turn in turns]
    rng.shuffle(rows)
    got = results(spark, rows)
    assert got == {i: expected(turns) for i, turns in conversations.items()}


def test_long_conversation_in_segments_equals_one_piece(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(1, i, rng.choice(["user", "assistant", "system"]), rng.choice(["A.", "b", f"{i}?", ""])) for i in range(700)]
    whole = results(spark, rows)
    monkeypatch.setattr(repair, "SEGMENT", 16)
    assert results(spark, rows) == whole


def test_nulls_and_empty_tables(spark):
    got = results(spark, [(1, None, None, None), (None, 1, "user", "Hi."), (2, None, "user", "Hi."), (2, 5, "assistant", "Ho.")])
    assert got[1][:7] == (0, 1, 0, 0, 0, 3, "D")
    assert got[2] == (0, 0, 0, 0, 0, 0, "KK", hashlib.sha256(b"user:Hi.\nassistant:Ho.").hexdigest())
    assert set(got) == {1, 2}
    assert results(spark, []) == {}
