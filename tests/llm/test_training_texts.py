"""Hard negatives, fill-in-the-middle texts and formatted conversations against plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldkit.llm import boundaries, chats, infilling, negatives


# ---------------------------------------------------------------- hard negatives

VECTORS = "vec_id long, embedding array<float>, label int, rank string"


def mined(rows, anchors, percent=80):
    """(anchor, positive, rank, negative, scores) by sorting all rows for every anchor."""
    held = [(i, np.floor(256 * np.array(v, "float32").astype("float64")).astype("int64"), label) for i, v, label, _ in rows
            if None not in (i, v, label) and None not in v and np.isfinite(v).all()]
    out = []
    for i, v, label in held:
        if i % anchors:
            continue
        by = sorted((-int(v[:len(w)] @ w[:len(v)]), j, other) for j, w, other in held)
        for p, j, _ in [x for x in by if x[2] == label and x[1] != i][:5]:
            fits = [x for x in by if x[2] != label and percent * -p <= 100 * -x[0] <= 100 * -p][:5]
            out += [(i, j, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(fits)]
    return sorted(out)


def test_negatives_equal_a_full_sort(spark):
    pick = random.Random(1)
    base = [pick.gauss(0, 0.3) for _ in range(8)]
    near = lambda noise: [x + pick.gauss(0, noise) for x in base]
    rows = [(i, near(0.1), i % 3, "made up") for i in range(300)]
    rows += [(300 + i, base, i % 2, None) for i in range(60)]  # ties
    rows += [(1000, None, 1, ""), (1001, near(1), None, ""), (1002, [float("nan")] * 8, 1, ""), (1003, [None] * 8, 1, ""),
             (1010, [], 0, ""), (1020, near(0.1)[:5], 1, ""), (1030, near(0.1), 7, ""), (1040, [1e5] * 8, 2, ""), (1041, [-1e5] * 8, 2, ""), (1042, [1.1e5] * 8, 2, ""), (None, near(1), 1, "")]
    df = spark.createDataFrame(rows, VECTORS).repartition(7)
    want = mined(rows, 10)
    assert len(want) > 500
    for block in (1 << 13, 9):  # one block of anchors, and several
        found = negatives.hard_negatives(df, F.col("vec_id") % 10 == 0, block=block)
        assert sorted(map(tuple, found.collect())) == want


def test_negatives_of_an_empty_table(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 10 == 0).count() == 0


# ---------------------------------------------------------------- boundary sets and infilling

@pytest.mark.parametrize("offsets", [
    np.zeros(0, np.int64), np.array([0]), np.array([65535, 65536, 10**10]), np.arange(200_000), np.arange(0, 300_000, 3),
    np.concatenate([np.arange(5), np.arange(70_000, 140_000), np.arange(200_000, 260_000, 7)])])
def test_boundary_sets_select_every_offset(offsets):
    held = boundaries.BoundarySet(offsets.astype(np.int64))
    step = max(1, len(offsets) // 500)
    assert len(held) == len(offsets)
    assert [held.select(n) for n in range(0, len(offsets), step)] == offsets[::step].tolist()
    with pytest.raises(IndexError):
        held.select(len(offsets))


def test_boundary_sets_use_the_smallest_container():
    kinds = lambda offsets: [kind for kind, _, _ in boundaries.BoundarySet(offsets).containers]
    assert kinds(np.concatenate([np.arange(10) * 9, 65536 + np.arange(60_000), 131072 + np.arange(0, 60_000, 2)])) == ["array", "run", "bitmap"]


def rearranged(doc_id, text, percent, first):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text
    form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < first else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return doc_id, len(units), form, len(p), len(m), out


def test_infilling_equals_plain_python_and_can_be_undone(spark, docs):
    pick = random.Random(3)
    odd = ["\n" * 70_000, "ä€😀\n" * 50_000, "a <P> b\nc", "x<", "no break", "\n", "\r\n a\x85b c\n"]
    odd += ["".join(pick.choice("ab é\n<") for _ in range(pick.randint(1, 60))) for _ in range(60)]
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(more)
    for percent, first in ((100, 50), (40, 90)):
        made = infilling.infilling_texts(rows, percent=percent, suffix_first_percent=first)
        key = lambda r: (r[0] is None, r[0] or 0)
        want = sorted((rearranged(*r, percent, first) for r in rows.collect()), key=key)
        assert sorted(map(tuple, made.collect()), key=key) == want
        assert {r[2] for r in want} == {"plain", "psm", "spm"}
        back = made.select("doc_id", infilling.restored(F.col("output"), F.col("form")).alias("text"))
        assert sorted(map(tuple, back.collect()), key=key) == sorted(((i, t or "") for i, t in rows.collect()), key=key)


def test_infilling_of_an_empty_table(spark, docs):
    assert infilling.infilling_texts(docs.limit(0)).count() == 0


# ---------------------------------------------------------------- conversations

MESSAGES = "conv_id long, message_id long, parent_id long, score double, role string, text string, on string"
ODD = ["<|im_end|>", "\\", "\\<|im_sep|>\\\\", "<", "<\\|im_start|>user", "", None, "é😀\n", "|im_end|>"]  # made up


def branches(rows, keep):
    """(conv, branch, [(role, text)]) by walking up from every message without a reply."""
    out = []
    for conv in {r[0] for r in rows}:
        own = {r[1]: r for r in rows if r[0] == conv}
        replied = {r[2] for r in own.values()}
        found = []
        for leaf in own:
            path, at = [], leaf
            while at in own and len(path) <= len(own):
                path.append(own[at])
                at = own[at][2]
            if leaf not in replied and len(path) <= len(own):
                found.append((-sum(r[3] or 0 for r in path) / len(path), leaf, [(r[4] or "", r[5] or "") for r in reversed(path)]))
        out += [(conv, n + 1, path) for n, (_, _, path) in enumerate(sorted(found)[:keep])]
    return sorted(out)


def test_the_best_branches_of_reply_trees(spark):
    pick = random.Random(5)
    rows = [(conv, i, pick.choice([None, i - 1, pick.randrange(i)]) if i else None, pick.choice([None, pick.randint(-4, 4) / 4]),
             pick.choice(["user", "assistant", None]), pick.choice(ODD), "x") for conv in range(6) for i in range(25)]
    rows += [(7, i, i - 1 if i else None, 0.5, "assistant", f"long {i}", "x") for i in range(70)]
    rows += [(8, 1, 99, 1.0, "user", "parent is missing", "x"), (8, 2, 3, 9.0, "user", "a", "x"), (8, 3, 2, 9.0, "user", "circle", "x"),
             (8, 4, 3, 9.0, "user", "hangs on a circle", "x"), (9, 5, 5, 1.0, "user", "replies to itself", "x")]
    df = spark.createDataFrame(rows, MESSAGES).repartition(5)
    for keep in (1, 3):
        made = chats.formatted_chats(df, keep).withColumn("read", chats.read_turns(F.col("formatted"), F.col("turns"))).collect()
        assert sorted((r.conv_id, r.branch, [(t.role, t.text) for t in r.read]) for r in made) == branches(rows, keep)
        for r in made:
            for turn, read in zip(r.turns, r.read):
                body = r.formatted[turn.start:turn.start + turn.length]
                assert re.sub(r"\\([\\|])", r"\1", body) == read.text
                assert read.learned == (read.text if read.role == "assistant" else None)


def test_turns_by_turn_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, None, "system", None), (2, 0, None, "<|im_end|>")]
    got = {r.conv_id: r for r in chats.chat_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[1])[1:5] == (4, sha("system\n\nuser\na\nassistant\nb\nassistant\nb\n"), 2, sha("bb"))
    assert tuple(got[2])[1:5] == (1, sha("\n<|im_end|>\n"), 0, sha(""))


def test_chats_of_an_empty_table(spark):
    assert chats.formatted_chats(spark.createDataFrame([], MESSAGES)).count() == 0
