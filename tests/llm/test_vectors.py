"""Exact products, vector codes and hard negatives against plain versions on made-up vectors."""

import random

import numpy as np
import pytest

from quarry.llm import codes, exact, negatives

# Extra columns bear names that the operators use themselves.
VECTORS = "vec_id bigint, embedding array<double>, label int, score string, slice int, block int, codes string, error int"


def made_up_vectors(seed=3, n=300, length=32, hot=0.4):
    """Vectors around few centres, with ties, copies, repeated ids, unusable rows and one frequent label."""
    rnd = random.Random(seed)
    centres = [[rnd.uniform(-1, 1) for _ in range(length)] for _ in range(6)]
    rows = []
    for i in range(n):
        vector = [round(c + rnd.gauss(0, 0.2), 1) for c in rnd.choice(centres)]
        rows.append((i, vector, 0 if rnd.random() < hot else rnd.randrange(4)))
    rows += [rows[0], rows[20], (20, rows[5][1], 3), (n, None, 1), (n + 1, [None] * length, 1), (n + 2, rows[1][1], None),
             (n + 3, [float("nan")] * length, 1), (n + 4, [float("inf")] * length, 1), (n + 5, [0.0] * length, 1),
             (n + 6, rows[2][1][:10], 2), (n + 7, [], 2)]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2, "y", 3) for r in rows], VECTORS).repartition(5)


def is_usable(vector):
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector)


def whole(vector, length):
    return np.array([int(np.floor(256 * x)) for x in vector] + [0] * (length - len(vector)), dtype=np.int64)


@pytest.mark.parametrize("size", [100, 2**24, 2**27])
def test_products_are_exact(size):
    rnd = np.random.default_rng(size)
    a, b = rnd.integers(-size, size, (20, 64)), rnd.integers(-size, size, (30, 64))
    expected = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]
    assert exact.products(a, b).tolist() == expected


def test_too_large_components_raise():
    import pyarrow as pa
    with pytest.raises(ValueError):
        exact.integer_matrix(pa.array([[1e30, 0.0]]), 256)


def plain_negatives(rows, every, positives=5, negatives=5, percent=80):
    unique = {}
    for i, v, label in rows:
        if is_usable(v) and label is not None and (i not in unique or (label, v) < unique[i]):
            unique[i] = (label, v)
    score = {}
    for a in unique:
        if a % every == 0:
            own = whole(unique[a][1], 40)
            score[a] = {b: int(own @ whole(v, 40)) for b, (_, v) in unique.items()}
    out = set()
    for a, scores in score.items():
        order = sorted(scores, key=lambda b: (-scores[b], b))
        alike = [b for b in order if unique[b][0] == unique[a][0] and b != a][:positives]
        for p in alike:
            found = [b for b in order if unique[b][0] != unique[a][0]
                     and percent * scores[p] <= 100 * scores[b] <= 100 * scores[p]][:negatives]
            out |= {(a, p, k, b, scores[p], scores[b]) for k, b in enumerate(found, 1)}
    return out


def test_hard_negatives_equal_the_plain_version(spark, monkeypatch):
    monkeypatch.setattr(negatives, "CELL_VECTORS", 60)
    monkeypatch.setattr(negatives, "CELL_ANCHORS", 13)
    rows = made_up_vectors()
    got = [tuple(r) for r in negatives.hard_negatives(frame(spark, rows), "vec_id % 5 = 0").collect()]
    assert len(got) == len(set(got)) > 500 and set(got) == plain_negatives(rows, 5)


def test_hard_negatives_of_empty_tables_and_single_labels(spark):
    assert negatives.hard_negatives(frame(spark, []), "vec_id % 5 = 0").count() == 0
    one_label = [(i, [1.0, 2.0], 1) for i in range(20)]
    assert negatives.hard_negatives(frame(spark, one_label), "vec_id % 5 = 0").count() == 0
    assert negatives.hard_negatives(frame(spark, one_label), "vec_id < 0").count() == 0


def plain_codes(rows, parts, entries, rounds):
    kept = [(i, v, label) for i, v, label in rows if is_usable(v)]
    length = max(len(v) for _, v, _ in kept)
    size = -(-length // parts)
    vectors = [whole(v, size * parts).tolist() for _, v, _ in kept]
    first = {}
    for (i, v, _), w in zip(kept, vectors):
        if i not in first or v < first[i][0]:
            first[i] = (v, w)
    books = [[first[i][1][p * size:(p + 1) * size] for i in sorted(first)[:entries]] for p in range(parts)]

    def assign():
        out = []
        for w in vectors:
            best = []
            for p in range(parts):
                own = w[p * size:(p + 1) * size]
                distances = [sum((x - y) ** 2 for x, y in zip(own, entry)) for entry in books[p]]
                best.append((min(distances), distances.index(min(distances))))
            out.append(best)
        return out

    for _ in range(rounds):
        coded = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                own = [w[p * size:(p + 1) * size] for w, best in zip(vectors, coded) if best[p][1] == e]
                if own:
                    books[p][e] = [sum(column) // len(own) for column in zip(*own)]
    return sorted((i, label is None, label, [c for _, c in best], sum(d for d, _ in best))
                  for (i, _, label), best in zip(kept, assign())), books


@pytest.mark.parametrize("parts", [8, 5])
def test_codes_equal_the_plain_version(spark, parts):
    rows = made_up_vectors(n=120)
    coded, books = codes.compress(frame(spark, rows), parts=parts, entries=10)
    expected, expected_books = plain_codes(rows, parts, 10, codes.ROUNDS)
    assert books.tolist() == expected_books
    found = coded.collect()
    assert sorted((r.vec_id, r.label is None, r.label, r.codes, r.error) for r in found) == expected
    totals = {}
    for r in found:
        totals[r.label] = totals.get(r.label, 0) + r.error
    with_totals = codes.with_label_error(coded).collect()
    assert len(with_totals) == len(found) and all(r.label_error == totals[r.label] for r in with_totals)


def test_codes_of_tables_without_usable_vectors(spark):
    for rows in ([], [(1, None, 1), (2, [float("nan")], 1)]):
        assert codes.compress(frame(spark, rows))[0].count() == 0
