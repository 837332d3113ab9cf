import hashlib
import random

import pytest

from loanlens.llm.conversation_trie import prefix_trie


def trie_by_hand(conversations: dict) -> list[tuple]:
    """The rows of prefix_trie for {id: [(role, text), ...]}, found by comparing all prefixes."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children, leaves, saved = ({prefix: 0 for prefix in members} for _ in range(3))
    for prefix, ids in members.items():
        if prefix:
            children[prefix[:-1]] += 1
    for prefix, ids in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += children[prefix] == 0
            saved[prefix[:depth]] += (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
    known = lambda ids: min((i for i in ids if i is not None), default=None)
    rows = []
    for prefix, ids in members.items():
        ends = sorted(i for i in ids if i is not None and len(conversations[i]) == len(prefix))
        rows.append((known(ids), len(prefix), known(members[prefix[:-1]]) if prefix else None, len(ids), children[prefix],
                     leaves[prefix], saved[prefix], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=repr)


def rows_of(trie) -> list[tuple]:
    return sorted(map(tuple, trie.collect()), key=repr)


@pytest.mark.parametrize("band", [2, 3, 16])
def test_trie_equals_comparing_all_prefixes(spark, band):
    draw = random.Random(band)
    conversations = {None: [("user", "a"), ("user", "b")], -3: [], 9000: []}
    for conv_id in [*range(40), *range(8190, 8200)]:  # ids in several chunks of a list
        start = conversations[draw.choice([i for i in conversations if i is not None])]
        conversations[conv_id] = start[:draw.randint(0, 20)] + [(draw.choice(["user", "assistant"]), draw.choice(["a", "é", "", "ab"]))
                                                               for _ in range(draw.choice([0, 1, 3, 12]))]
    turns = [(i, None if at == 0 else at, role, text or None, "x", "y") for i, said in conversations.items() for at, (role, text) in enumerate(said)]
    draw.shuffle(turns)
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, node string, depth string")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert rows_of(prefix_trie(table, ids, band=band)) == trie_by_hand(conversations)


def test_repeated_and_missing_turns(spark):
    rows = [(1, 0, "user", "same"), (1, 0, "user", "same"), (2, None, None, None), (2, 0, "user", "same")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert rows_of(prefix_trie(table)) == trie_by_hand({1: [("user", "same")] * 2, 2: [("", ""), ("user", "same")]})
    assert prefix_trie(table.where("false")).count() == 0
