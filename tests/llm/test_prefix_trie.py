"""The trie of shared beginnings against one that is built turn by turn."""

import hashlib
import random

import pytest

from meridian.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(rows, heads):
    """The same nodes from whole lists of turns."""
    own = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own.setdefault(conv, []).append((role or "", text or ""))
    rebuilt = {c: tuple(own.get(heads[c][0], [])[:heads[c][1]] + turns[heads[c][1]:] if c in heads else turns) for c, turns in own.items()}
    nodes = {}
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append(c)
    out = []
    for node, members in nodes.items():
        below = [other for other in nodes if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[:-1] == x for y in nodes)]
        saved = sum((len(nodes[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        ends = ",".join(map(str, sorted(c for c in members if len(rebuilt[c]) == len(node))))
        out.append((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), len(children), len(leaves),
                    saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def found(df):
    return sorted((tuple(r[c] for c in COLUMNS) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def talks():
    """Invented turns: many equal beginnings, null and empty values, one long conversation, turn numbers with gaps."""
    draw, rows = random.Random(4), []
    for conv in range(60):
        rows += [(conv, 3 * t if t else None, draw.choice(["user", None]), draw.choice(["hello there", "a b  c", "", None, "x" * 3000]))
                 for t in range(draw.randrange(1, 6))]
    rows += [(70, t, "user", f"word {t % 7}") for t in range(300)] + [(71, t, "user", f"word {t % 7}") for t in range(200)]
    return rows


@pytest.fixture(scope="module")
def frame(spark, talks):
    # The extra columns have names that the operator uses itself.
    return spark.createDataFrame([(*r, 1, "x", None) for r in talks],
                                 "conv_id long, turn long, role string, text string, depth int, words string, source string")


def test_nodes_equal_those_of_whole_texts(spark, talks, frame, monkeypatch):
    heads = {c: (b, h) for c, b, h in [(1, 0, 2), (2, 70, 3), (3, 71, 250), (4, 999, 2), (5, 6, 0), (70, 71, 150), (7, 7, 1), (71, 8, 199)]}
    table = spark.createDataFrame([(c, b, h) for c, (b, h) in heads.items()] + [(None, 1, 1), (9, None, 1)], "conv_id long, base_id long, head_turns int")
    want = {None: sorted(plain_trie(talks, {}), key=repr), table: sorted(plain_trie(talks, heads), key=repr)}
    assert found(prefix_trie.prefix_trie(frame)) == want[None]
    assert found(prefix_trie.prefix_trie(frame, table)) == want[table]
    monkeypatch.setattr(prefix_trie, "CHUNK", 8)
    assert found(prefix_trie.prefix_trie(frame, table)) == want[table]


def test_equal_fingerprints_of_different_turns_are_noticed(talks, frame):
    assert found(prefix_trie.prefix_trie(frame, prime=7)) == sorted(plain_trie(talks, {}), key=repr)


def test_rows_without_conversation_and_empty_tables(spark, frame):
    odd = spark.createDataFrame([(None, 1, "user", "x"), (5, 1, "user", "a b"), (5, 1, "user", "a b")], "conv_id long, turn long, role string, text string")
    assert [r[:6] for r in found(prefix_trie.prefix_trie(odd))] == [(5, 0, None, 1, 1, 1), (5, 1, 5, 1, 1, 1), (5, 2, 5, 1, 0, 1)]
    assert prefix_trie.prefix_trie(frame.where("false")).count() == 0
