"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np

from quarry.llm.hard_negatives import bit_planes, mine_hard_negatives, scores, whole_numbers

SCHEMA = "vec_id long, embedding array<double>, label int, rank string, score int"


def expected(rows, anchor_ids, positives, negatives):
    usable = {r[0]: (r[2], [math.floor(256 * x) for x in r[1]]) for r in rows if r[0] is not None and r[2] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])}
    out = []
    for anchor in sorted(anchor_ids & usable.keys()):
        label, vector = usable[anchor]
        scored = [(-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in usable.items() if i != anchor and len(v) == len(vector)]
        scored = [(max(min(-s, 2**63 - 1), 1 - 2**63), i, other) for s, i, other in scored]
        scored.sort(key=lambda x: (-x[0], x[1]))
        for p, positive, _ in [x for x in scored if x[2] == label][:positives]:
            near = [x for x in scored if x[2] != label and 80 * p <= 100 * x[0] <= 100 * p][:negatives]
            out += [(anchor, positive, rank, i, p, s) for rank, (s, i, _) in enumerate(near, 1)]
    return out


def test_equals_a_search_over_all_pairs(spark):
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-1, 1) + 0.7 for _ in range(11)], rng.randrange(3), "x", 1) for i in range(400)]
    rows += [(i, rows[7][1], rng.randrange(3), "x", 1) for i in range(400, 500)]  # copies, which tie
    rows += [(500, None, 1, "x", 1), (501, [1.0, None], 1, "x", 1), (502, [float("nan")] * 11, 1, "x", 1), (503, [0.5] * 11, None, "x", 1), (None, [0.5] * 11, 1, "x", 1)]
    rows += [(504, [], 0, "x", 1), (505, [], 0, "x", 1), (506, [], 1, "x", 1), (507, [0.0] * 11, 1, "x", 1), (508, [2.0] * 3, 1, "x", 1)]
    rows += [(510, [1e9] * 11, 1, "x", 1), (511, [1e9] * 11, 1, "x", 1), (512, [-3e17] * 11, 2, "x", 1), (513, [0.9e9] * 11, 2, "x", 1)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    anchors = vectors.where("vec_id % 20 = 0 or vec_id >= 500")
    got = [tuple(r) for r in mine_hard_negatives(vectors, anchors, positives=4, negatives=3).collect()]
    wanted = expected(rows, {r[0] for r in rows if r[0] is not None and (r[0] % 20 == 0 or r[0] >= 500)}, 4, 3)
    assert sorted(got) == sorted(wanted)
    assert mine_hard_negatives(vectors.limit(0), anchors).count() == 0
    assert mine_hard_negatives(vectors, anchors.limit(0)).count() == 0


def test_lookups_give_inner_products():
    values = np.array([[0.5, -0.25, 3.0, 1.0, 0.0, 0.1, -7.0, 2.0, 9.0], [1e30, -1e30, 0.1, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0]])
    for rows in (values[:1], values):
        numbers = whole_numbers(rows)
        exact = [[max(min(sum(int(a) * int(b) for a, b in zip(x, y)), 2**63 - 1), 1 - 2**63) for y in numbers] for x in numbers]
        assert scores(numbers, bit_planes(numbers)).tolist() == exact
