import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quarry.plans import feeds
from quarry.plans.entities import ENTITY_COLUMNS
from quarry.sources import batches as bt
from quarry.sources.versions import read_versions
from tests.compare import assert_same_rows

ENTITIES = ("id bigint, tin string, entity_type string, legal_name string, email string, phone string, birthdate date, "
            "street_address string, city string, state string, zip_code string, create_ts timestamp_ntz")


def made_up_feeds(spark, seed, n=120):
    """Entities invented for the test: few identifiers over six months, some rows without a phone."""
    rnd = random.Random(seed)
    rows = [(i, None if rnd.random() < 0.1 else f"10000{rnd.randrange(40):04d}", rnd.randint(1, 6),
             None if rnd.random() < 0.3 else "5125550100") for i in range(n)]
    df = spark.createDataFrame(rows, "id bigint, tin string, month int, phone string").select(
        "id", "tin", F.lit("I").alias("entity_type"), F.lit("A B").alias("legal_name"), F.lit("a@example.com").alias("email"),
        "phone", F.lit("1990-01-01").cast("date").alias("birthdate"), F.lit("1 Main St").alias("street_address"),
        F.lit("Austin").alias("city"), F.lit("TX").alias("state"), F.lit("78701").alias("zip_code"),
        F.expr("cast(make_date(2026, month, 7) as timestamp_ntz)").alias("create_ts"))
    return rows, df


def plain_loads(rows):
    held, out = {}, {}
    for month in sorted({m for _, _, m, _ in rows}):
        feed = [r for r in rows if r[2] == month]
        tins = [t for _, t, _, _ in feed]
        new = {}
        for i, tin, _, phone in feed:
            loaded = tin is not None and phone is not None and tins.count(tin) == 1 and tin not in held
            out[i] = (loaded, tin in held)
            if loaded:
                new[tin] = i
        held.update(new)
    return out


def test_successive_loads_match_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert assert_same_rows(feeds.entity_successive_loads(spark, root), root, feeds.ENTITY_SUCCESSIVE_LOADS_SQL) > 0


@pytest.mark.parametrize("seed", [1, 2])
def test_feeds_load_as_in_a_plain_loop_and_only_once(spark, tmp_path, seed):
    rows, staged = made_up_feeds(spark, seed)
    expected = plain_loads(rows)
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    # The first three months, all months with the first three again, then everything again.
    early = feeds.load_feeds(staged.where("create_ts < '2026-04-01'"), table, quarantine).collect()
    later = feeds.load_feeds(staged, table, quarantine).collect()
    assert {r.id: (r.loaded, r.tin_held) for r in early + later} == expected
    assert len(early) + len(later) == len(rows) and all(r.feed.month > 3 for r in later)
    assert feeds.load_feeds(staged, table, quarantine).count() == 0
    stored, refused = read_versions(spark, table), read_versions(spark, quarantine)
    assert sorted(r.id for r in stored.collect()) == sorted(i for i, (loaded, _) in expected.items() if loaded)
    assert refused.where("size(problems) = 0").count() == 0 and refused.count() + stored.count() == len(rows)
    assert stored.columns == ENTITY_COLUMNS


def test_a_row_late_for_its_feed_takes_no_stored_identifier(spark, tmp_path):
    _, staged = made_up_feeds(spark, 1, n=1)
    row = staged.select(F.lit(1).cast("bigint").alias("id"), F.lit("123456789").alias("tin"), *staged.columns[2:]).withColumn(
        "phone", F.lit("5125550100"))
    march, february = (row.withColumn("create_ts", F.lit(day).cast("timestamp_ntz")) for day in ("2026-03-01", "2026-02-01"))
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    assert feeds.load_feeds(march, table, quarantine).first().loaded
    late = feeds.load_feeds(february.withColumn("id", F.lit(2).cast("bigint")), table, quarantine).first()
    assert (late.loaded, late.tin_held) == (False, False)


def test_batches_commit_on_their_own(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = spark.range(1_030).withColumn("v", F.col("id") * 2)
    batches = bt.in_batches(rows, "id", 100)
    # The seventh batch fails at one of its rows; batches before it may or may not be there.
    failing = batches.withColumn("v", F.when(F.col("id") == 650, F.raise_error(F.lit("made to fail")).cast("bigint"))
                                 .otherwise(F.col("v")))
    with pytest.raises(PySparkException):
        bt.commit_each(failing, table, 1)
    left = bt.read_batches(spark, table)
    kept = {} if left is None else {r.batch_no: r.rows for r in bt.committed_batches(spark, table).collect()}
    assert 7 not in kept and all(n == (30 if b == 11 else 100) for b, n in kept.items())
    done = bt.append_in_batches(rows, table, "id", 100)
    assert sorted((r.id, r.v) for r in done.collect()) == [(i, 2 * i) for i in range(1_030)]
    runs = {r.batch_no: r.run for r in bt.committed_batches(spark, table).collect()}
    assert all(runs[b] == 1 for b in kept)
    assert bt.append_in_batches(rows, table, "id", 100).count() == 1_030


def test_no_rows(spark, tmp_path):
    table = str(tmp_path / "t")
    assert bt.append_in_batches(spark.range(0), table, "id").count() == 0
    assert bt.append_in_batches(spark.range(3), table, "id").count() == 3
