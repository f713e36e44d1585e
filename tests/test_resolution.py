import random

import pytest

from quarry.plans.resolution import resolve


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def plain_entities(records):
    names = {r: (d, n and n.replace(" ", "").lower()) for r, n, d in records}
    entity = {r: r for r in names}

    def first(r):
        while entity[r] != r:
            r = entity[r]
        return r

    order = sorted(names)
    for i, r in enumerate(order):
        for o in order[:i]:
            (d, n), (e, m) = names[r], names[o]
            if None not in (d, n, m) and d == e and abs(len(n) - len(m)) <= 2:
                edits = distance(n, m)
                if edits <= 2 and 5 * edits <= max(len(n), len(m)):
                    low, high = sorted((first(r), first(o)))
                    entity[high] = low
    found = {r: first(r) for r in order}
    members = list(found.values())
    return {r: (e, members.count(e)) for r, e in found.items()}


def edited(rnd, name, edits, letters):
    for _ in range(edits):
        i = rnd.randrange(len(name) + 1)
        name = rnd.choice([name[:i] + rnd.choice(letters) + name[i:], name[:i] + name[i + 1:],
                           name[:i] + rnd.choice(letters) + name[i + 1:]])
    return name


@pytest.mark.parametrize("lengths,letters", [((0, 12), "ab"), ((4, 11), "abcdé"), ((8, 20), "abc "), ((38, 50), "ab"),
                                             ((90, 104), "abc"), ((180, 200), "AB")])
def test_entities_equal_the_plain_version(spark, lengths, letters):
    """Random names of few letters with up to three edits, so that many are just near enough or just not."""
    rnd = random.Random(sum(lengths))
    records = []
    for i in range(90):
        name = "".join(rnd.choice(letters) for _ in range(rnd.randint(*lengths)))
        records += [(f"{i}.{k}", edited(rnd, name, k, letters), rnd.choice(["1990-01-01", "1990-01-01", "1990-01-02"]))
                    for k in (0, 1, 2, 3) if rnd.random() < 0.6]
    records += [("n1", None, "1990-01-01"), ("n2", None, "1990-01-01"), ("d1", "same name", None), ("d2", "same name", None)]
    df = spark.createDataFrame(records, "record string, name string, birthdate string").selectExpr(
        "record", "name", "cast(birthdate as date) as birthdate")
    got = {r.record: (r.entity, r.records) for r in resolve(df).collect()}
    assert got == plain_entities(records)


def test_no_records(spark):
    assert resolve(spark.createDataFrame([], "record string, name string, birthdate date")).count() == 0
