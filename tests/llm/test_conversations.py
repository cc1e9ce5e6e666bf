"""Chat formatting and conversation repair. All conversations are made up."""

import heapq
import json
import random

from pyspark.sql import functions as F
from washlens.llm import chats, repair

SCHEMA = "conv_id long, turn long, role string, text string, record string"


def search(turns, found):
    """The cheapest edits by trying lists in order of cost and letters."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, last = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, letters
        follows = repair.NEXT[last][0]
        heapq.heappush(queue, (cost + 2, letters + "I", i, follows))
        if i < len(turns):
            heapq.heappush(queue, (cost + 3, letters + "D", i + 1, last))
            if found[i] not in ("blank", "duplicate"):
                more, initial = int(found[i] == "truncated"), turns[i][0][:1]
                heapq.heappush(queue, (cost + 2 + more, letters + "R", i + 1, follows))
                if initial == follows or (initial == "s" and last == ""):
                    heapq.heappush(queue, (cost + more, letters + "K", i + 1, initial))


def made_conversations(n=400):
    rnd = random.Random(5)
    texts = ["One.", "Two!", "cut", " ", "", "Three? \n", "four, and"]
    return [[(rnd.choice(["user", "assistant", "system", "tool", ""]), rnd.choice(texts) or f"Text {rnd.random()}.") for _ in range(rnd.randrange(12))] for _ in range(n)]


def test_edits_equal_a_search_by_cost():
    for turns in made_conversations():
        found = repair.faults(turns)
        assert repair.cheapest_edits(turns, found) == search(turns, found)


def test_colliding_hashes_change_nothing(monkeypatch):
    monkeypatch.setattr(repair, "PRIME", 3)
    test_edits_equal_a_search_by_cost()


def test_repair(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello"), (1, 4, "assistant", "Hello"), (1, 5, "user", None),
        (2, None, "user", "Why?"), (2, None, None, "So."), (3, 7, "user", "  \t"),
    ]
    rows = {r.conv_id: r for r in repair.repair_conversations(spark.createDataFrame([(*t, "x") for t in turns], SCHEMA)).collect()}
    assert tuple(rows[1])[1:8] == (2, 1, 1, 1, 1, 7, "KKKDD")
    assert [tuple(t) for t in rows[1].repaired] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello")]
    assert tuple(rows[2])[1:8] == (0, 0, 0, 0, 1, 4, "RR")
    assert (rows[3].blank, rows[3].cost, rows[3].audit, rows[3].repaired) == (1, 3, "D", [])
    assert repair.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversations_take_time_in_proportion():
    turns = [("user", f"Text {k}.") for k in range(20_000)]
    cost, letters = repair.cheapest_edits(turns, repair.faults(turns))
    assert cost == 20_000 and len(letters) >= 20_000


def test_layouts_give_the_same_turns():
    turns = [("user", "Add 1\n\n2"), ("assistant", "3")]
    records = {
        "messages": {"id": 7, "messages": [{"role": "user", "content": "Add 1\n\n2", "score": None}, {"role": "assistant", "content": "3"}]},
        "conversations": {"conversations": [{"from": "human", "value": "Add 1\n\n2"}, {"from": "gpt", "value": "3"}]},
        "instruction": {"instruction": "Add 1", "input": "2", "output": 3, "source": {"name": "x"}},
        "prompt and response": {"response": "3", "prompt": "Add 1\n\n2"},
        "prompt and completion": {"completion": "3", "prompt": "Add 1\n\n2"},
        "question": {"context": "Add 1", "question": "2", "answer": "3"},
    }
    assert {name: chats.turns_of(json.dumps(record)) for name, record in records.items()} == {name: (name, turns) for name in records}
    for odd in (None, "", "[1]", "{", '{"prompt": "x"}', '{"messages": []}', "3"):
        assert chats.turns_of(odd) == (None, [])


def test_control_strings_are_escaped_and_read_back(spark):
    rnd = random.Random(6)
    parts = ["<", "[", "\\", "/", "s>", "</s>", "[INST]", "[/INST]", "<|end|>", "<|turn|>", "<|says|>", "<<SYS>>", "|", "end", "|>", "é\U0001f600", "\n", " "]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(30))) for _ in range(2000)] + [None, "", "y" * 300_000]
    rows = [(k // 5, k % 5 or None, ["assistant", "user", rnd.choice(parts)][k % 3], t, "x") for k, t in enumerate(texts)]
    formatted = chats.format_chats(chats.chat_records(spark.createDataFrame(rows, SCHEMA)))
    assert formatted.where(F.col("formatted").rlike(r"</s>|\[/?INST\]|<<SYS>>")).count() == 0
    read = {r.conv_id: r for r in chats.read_chats(formatted).collect()}
    assert len(read) == len(texts) // 5 + 1
    for conv_id, found in read.items():
        turns = [(role, text or "") for c, _, role, text, _ in sorted((r for r in rows if r[0] == conv_id), key=lambda r: r[1] or 0)]
        assert [tuple(t) for t in found.turns] == turns
        assert found.learned == "".join(text for role, text in turns if role == "assistant")
    empty = spark.createDataFrame([], SCHEMA)
    assert chats.read_chats(chats.format_chats(chats.chat_records(empty))).count() == 0
    assert [tuple(r) for r in chats.format_chats(spark.createDataFrame([(1, None)], "conv_id long, record string")).collect()] == [(1, None, "", [])]
