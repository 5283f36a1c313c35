"""File and database source helpers on made-up inputs."""

from pyspark.sql import functions as F

from ordertide.operators.star import lookup_users
from ordertide.schemas import USER_LOOKUP
from ordertide.sources.files import read_lookup_csv, read_orders_json_lines


def test_lookup_csv_by_header_name(spark, tmp_path):
    # Made-up lookup file: columns in another order, an extra column, doubled
    # quotes, an embedded newline, padding and missing-value tokens.
    text = (
        'country,user_id,extra,email,created_at\n'
        'NA,u_1,x,"a ""quoted"" name@example.com",2024-01-01\n'
        ' us,u_2,y,"line\nbreak@example.com",\n'
        'null,u_3,z,N/A,not available\n'
    )
    path = tmp_path / "users.csv"
    path.write_text(text)
    rows = {r["user_id"]: r for r in lookup_users(read_lookup_csv(spark, str(path), USER_LOOKUP)).collect()}
    assert list(rows["u_1"].asDict()) == ["user_id", "email", "created_at", "country"]
    assert rows["u_1"]["email"] == 'a "quoted" name@example.com' and rows["u_1"]["country"] is None
    assert rows["u_2"]["email"] == "line\nbreak@example.com" and rows["u_2"]["country"] == " us"
    assert rows["u_2"]["created_at"] is None
    assert rows["u_3"]["email"] is None and rows["u_3"]["country"] is None
    assert rows["u_3"]["created_at"] == "not available"


def test_lines_of_a_split_file_are_numbered_in_order(spark, tmp_path):
    # Made-up lines that hold their own number, some of them long.
    for name, n in (("a", 500), ("b", 3)):
        (tmp_path / f"{name}.jsonl").write_text("".join(f'{{"k": {k}}}{" " * (k % 90)}\n' for k in range(n)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        found = read_orders_json_lines(spark, str(tmp_path))
        rows = found.select("line_no", F.get_json_object("body", "$.k").cast("int").alias("k")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 503 and all(r.line_no == r.k for r in rows)
