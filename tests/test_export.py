import datetime as dt
from decimal import Decimal
from pathlib import Path

from quarry.plans import export as ex
from quarry.sources.files import read_csv
from tests.compare import assert_same_rows

USERS = "ret_unique_id bigint, username string, email string"
ORDERS = "order_id bigint, ret_unique_id bigint, order_date date, amount decimal(18,2)"
ADDRS = "address_id bigint, ret_unique_id bigint, city string, street string"


def _small(spark):
    # Made-up users, orders and addresses for the test, with awkward text on purpose.
    users = spark.createDataFrame([(1, "ann", "a@example.com"), (2, "bo", "b@example.com"),
                                   (3, "", None), (4, "  pad ", "x\ny")], USERS)
    orders = spark.createDataFrame([(10, 1, dt.date(2025, 1, 5), Decimal("9.50")),
                                    (11, 1, dt.date(2025, 1, 2), Decimal("20.00")),
                                    (12, 3, None, None), (13, 9, dt.date(2025, 1, 1), Decimal("1.00")),
                                    (14, None, None, Decimal("-3.10"))], ORDERS)
    addrs = spark.createDataFrame([(7, 1, "Oslo", '1 Main St, "A"')], ADDRS)
    return users, orders, addrs


def test_export_lines_small(spark):
    lines = dict(ex.export_lines(ex.export_users(*_small(spark))).collect())
    assert lines[1] == '1,ann,a@example.com,11,2025-01-02,20.00,7,Oslo,"1 Main St, ""A"""'
    assert lines[2] == "2,bo,b@example.com,,,,,,"
    assert lines[3] == "3,,,12,,,,,"
    assert lines[4] == '4,  pad ,"x\ny",,,,,,'
    assert set(lines) == {1, 2, 3, 4}


def test_spark_csv_writer_matches_lines(spark, tmp_path):
    from quarry.sources.files import write_csv
    exported = ex.export_users(*_small(spark))
    out = str(tmp_path / "csv")
    write_csv(exported, out)
    header = ",".join(ex.EXPORT_COLUMNS) + "\n"
    body = ""
    for part in sorted((tmp_path / "csv").glob("part-*.csv")):
        text = part.read_text()
        assert text.startswith(header)
        body += text[len(header):]
    expected = sorted(r.line for r in ex.export_lines(exported).collect())
    for line in expected:
        assert line + "\n" in body
    assert len(body) == sum(len(line) + 1 for line in expected)
    back = read_csv(spark, out, ", ".join(f"{c} {t}" for c, t in [
        ("ret_unique_id", "bigint"), ("username", "string"), ("email", "string"),
        ("order_id", "bigint"), ("order_date", "date"), ("amount", "decimal(18,2)"),
        ("address_id", "bigint"), ("city", "string"), ("street", "string")]))
    assert back.count() == 4


def test_export_file_has_one_header(spark, tmp_path):
    exported = ex.export_users(*_small(spark)).repartition(3)
    out = tmp_path / "export"
    ex.write_export(exported, str(out))
    text = "".join(p.read_text() for p in sorted(out.glob("part-*")))
    header = ",".join(ex.EXPORT_COLUMNS) + "\n"
    assert text.startswith(header) and text.count(header) == 1
    expected = sorted(r.line for r in ex.export_lines(exported).collect())
    body = text[len(header):]
    for line in expected:
        assert line + "\n" in body
    assert len(body) == sum(len(line) + 1 for line in expected)


def test_user_export_matches_sql(spark, sf001, tmp_path):
    df = ex.user_export(spark, sf001, str(tmp_path / "out"))
    n = assert_same_rows(df, sf001, ex.USER_EXPORT_SQL)
    users = spark.read.parquet(sf001 + "/export_users.parquet").count()
    assert n == users
    text = "".join(p.read_text() for p in sorted(Path(ex.current_export(spark, str(tmp_path / "out"))).glob("part-*")))
    header = ",".join(ex.EXPORT_COLUMNS) + "\n"
    assert text.startswith(header) and text.count(header) == 1
    lines = sorted(r.line for r in ex.user_export_csv_lines(spark, sf001).collect())
    assert len(text) - len(header) == sum(len(line) + 1 for line in lines)


def test_csv_lines_match_sql(spark, sf001):
    assert_same_rows(ex.user_export_csv_lines(spark, sf001), sf001, ex.USER_EXPORT_CSV_LINES_SQL)


def test_children_and_latest(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same_rows(ex.latest_order_per_user(spark, root), root, ex.LATEST_ORDER_PER_USER_SQL)
        assert_same_rows(ex.latest_address_per_user(spark, root), root, ex.LATEST_ADDRESS_PER_USER_SQL)
        assert_same_rows(ex.orders_of_known_users(spark, root), root, ex.ORDERS_OF_KNOWN_USERS_SQL)
        assert_same_rows(ex.ranged_user_read(spark, root), root, ex.RANGED_USER_READ_SQL)


def test_ranged_empty(spark):
    from quarry.sources.ranged import assign_ranges
    empty = spark.createDataFrame([], USERS)
    assert assign_ranges(empty, "ret_unique_id", 4).count() == 0
    ids = spark.range(1, 11).withColumnRenamed("id", "k")
    got = sorted({r.range_no for r in assign_ranges(ids, "k", 4).collect()})
    assert got == [0, 1, 2, 3, 4]


def test_orphan_children(spark, sf001, odd):
    for root in (sf001, odd):
        assert assert_same_rows(ex.orphan_children(spark, root), root, ex.ORPHAN_CHILDREN_SQL) > 0
