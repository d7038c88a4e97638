"""Edge cases of the generic operators on small tables built here."""

import pytest
from pyspark.sql import functions as F

from quarry.functions import capitalize_first, parse_currency, split_list, threshold_flag
from quarry.operators import aggregates as agg
from quarry.operators import columns, joins, ordering, sets, windows
from quarry.operators.udfs import apply_scalar, register_nth_highest
from quarry.sources.delimited import read_delimited, write_delimited


def test_concat_and_joins(spark):
    # keys with no match, one match and several, and a null key
    left = spark.createDataFrame([(1, "p"), (2, "q"), (2, "r"), (None, "s")], "k int, name string")
    right = spark.createDataFrame([(2, "x"), (2, "y"), (3, "z"), (None, "n")], "k int, name string")
    assert sets.concat_rows(left, right).count() == 8
    inner = joins.inner_join(left, right, ["k"])
    assert sorted((r.k, r.name_x, r.name_y) for r in inner.collect()) == [(2, "q", "x"), (2, "q", "y"), (2, "r", "x"), (2, "r", "y")]
    assert joins.outer_join(left, right, ["k"]).count() == 8
    side = joins.concat_columns(left, right.toDF("k2", "name2"), ["k", "name"], ["k2", "name2"])
    assert side.count() == 4 and len(side.columns) == 5  # position plus four columns


def test_null_safe_join(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v bigint")
    right = spark.createDataFrame([(None, 10), ("a", 20)], "k string, w bigint")
    assert joins.inner_join(left, right, ["k"]).count() == 1
    assert joins.inner_join(left, right, ["k"], null_safe=True).count() == 2


def test_anti_and_parent_joins(spark):
    # made-up customers and staff for the test
    customers = spark.createDataFrame([(1, "Joe"), (2, "Henry"), (3, "Sam"), (4, "Max")], "id bigint, name string")
    orders = spark.createDataFrame([(3,), (1,), (None,)], "customerId bigint")
    never = joins.anti_join(customers, orders, left_on=["id"], right_on=["customerId"])
    assert sorted(r.name for r in never.collect()) == ["Henry", "Max"]
    staff = spark.createDataFrame(
        [(1, "Joe", 70000, 3), (2, "Henry", 80000, 4), (3, "Sam", 60000, None), (4, "Max", 90000, None), (5, "Ann", None, 4)],
        "id bigint, name string, salary bigint, manager_id bigint",
    )
    richer = joins.compare_to_parent(staff, "id", "manager_id", "salary")
    assert [r.name for r in richer.collect()] == ["Joe"]


def test_swap_adjacent(spark):
    seats = spark.createDataFrame([(i, s) for i, s in zip(range(1, 6), "abcde")], "id bigint, student string")
    swapped = joins.swap_adjacent(seats, ["id"]).orderBy("new_seat")
    assert [r.student for r in swapped.collect()] == ["b", "a", "d", "c", "e"]


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [("$2.39 ", "[Salsa, [Rice, Beans]], []", "at_home oFFice", 17), ("$1,002.39", None, None, 18), (None, "", " teacher", None)],
        "price string, choices string, job string, age bigint",
    )
    out = df.select(
        parse_currency("price").alias("p"),
        split_list("choices").alias("c"),
        capitalize_first("job").alias("j"),
        threshold_flag("age", 17).alias("adult"),
    ).collect()
    assert [float(r.p) if r.p is not None else None for r in out] == [2.39, None, None]
    assert out[0].c == ["Salsa", "Rice", "Beans", ""]
    assert out[1].c is None and out[2].c == [""]
    assert [r.j for r in out] == ["At_home office", None, " teacher"]
    assert [r.adult for r in out] == [False, True, False]
    with pytest.raises(Exception):
        df.select(parse_currency("price", lenient=False)).collect()


def test_count_unique_argmax_and_frequency(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "v string")
    assert agg.count_unique(df, "v").collect()[0][0] == 1
    assert agg.count_unique(df, "v", include_null=True).collect()[0][0] == 2
    totals = spark.createDataFrame([("b", 2), ("a", 1), ("a", 1), (None, 9)], "k string, v bigint")
    top = agg.argmax_group(totals, "k", "v").collect()
    assert [(r.k, r.total) for r in top] == [("a", 2)]
    assert agg.most_frequent(totals, "k").collect()[0]["k"] == "a"


def test_describe_and_quantiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "x bigint")
    d = agg.describe(df, "x").collect()[0]
    assert d["count"] == 4 and d["mean"] == 4.0 and round(d["std"], 4) == 4.0825
    assert (d["q25"], d["median"], d["q75"], d["min"], d["max"]) == (1.75, 2.5, 4.75, 1, 10)
    assert agg.median(df, "x").collect()[0][0] == 2.5
    one = agg.describe(spark.createDataFrame([(5,)], "x bigint"), "x").collect()[0]
    assert one["std"] is None and one["median"] == 5.0
    at_min = columns.rows_at_statistic(df, "x", "min").collect()
    assert [r.x for r in at_min] == [1]
    assert columns.rows_at_statistic(df, "x", "median").count() == 0


def test_correlation_with_constant_column(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (1.0, 3.0, None), (1.0, 4.0, 7.0)], "a double, b double, c double")
    r = {(x.col_a, x.col_b): x.r for x in agg.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r[("a", "b")] is None and r[("a", "a")] is None
    assert r[("b", "c")] == pytest.approx(1.0) and r[("c", "b")] == pytest.approx(1.0)
    assert len(r) == 9


def test_dense_rank_and_nth_highest(spark):
    scores = spark.createDataFrame([(1, 4.0), (2, 4.0), (3, 3.5), (4, 3.0), (5, None)], "id bigint, score double")
    ranks = {r.id: r.rank for r in windows.dense_rank(scores, "score").collect()}
    assert ranks == {1: 1, 2: 1, 3: 2, 4: 3}
    sal = spark.createDataFrame([(300,), (300,), (200,), (None,)], "salary bigint")
    got = [ordering.nth_highest(sal, "salary", n).collect() for n in (2, 3, 0, -1)]
    assert [len(g) for g in got] == [1, 1, 1, 1]
    assert [g[0][0] for g in got] == [200, None, None, None]
    assert ordering.second_highest(sal, "salary").collect()[0][0] == 200
    sal.createOrReplaceTempView("salaries")
    fn = register_nth_highest(spark, "salaries", "salary")
    assert spark.sql(f"SELECT {fn}(1), {fn}(2), {fn}(3)").collect()[0] == (300, 200, None)


def test_consecutive_values(spark):
    broken = spark.createDataFrame([(1, 7), (2, 7), (4, 7)], "id bigint, num bigint")
    assert windows.consecutive_values(broken, "id", "num").count() == 0
    run = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (4, None)], "id bigint, num bigint")
    assert [r.num for r in windows.consecutive_values(run, "id", "num").collect()] == [7]


def test_top_per_group_keeps_ties_and_first_row(spark):
    df = spark.createDataFrame([(1, "x", 5), (1, "y", 5), (1, "z", 3), (2, "w", 1), (None, "n", 9)], "g bigint, who string, v bigint")
    top = sorted((r.g, r.who) for r in windows.top_per_group(df, ["g"], "v").collect())
    assert top == [(1, "x"), (1, "y"), (2, "w")]
    first = {r.g: r.who for r in windows.dedup_keep_first(df, ["g"], ["v", "who"]).collect()}
    assert first == {None: "n", 1: "z", 2: "w"}
    shares = {(r.g, r.who): r.share for r in windows.share_within_group(df, ["g"], "who").collect()}
    assert shares[(1, "x")] == pytest.approx(1 / 3)


def test_row_index_head_tail(spark):
    df = spark.createDataFrame([(k, g) for k, g in zip([50, 10, 40, 20, 30, 60], "aabbab")], "k bigint, g string")
    idx = {r.k: r.row_index for r in ordering.with_row_index(df, ["k"], num_buckets=3).collect()}
    assert idx == {10: 0, 20: 1, 30: 2, 40: 3, 50: 4, 60: 5}
    per = {r.k: r.row_index for r in ordering.with_row_index(df, ["k"], partition_by=["g"], start=1).collect()}
    assert per == {10: 1, 40: 2, 50: 3, 20: 1, 30: 2, 60: 3}
    desc = {r.k: r.row_index for r in ordering.with_row_index(df, [F.col("k").desc()]).collect()}
    assert desc[60] == 0 and desc[10] == 5
    assert [r.k for r in ordering.head(df, ["k"], 2).orderBy("pos").collect()] == [10, 20]
    assert [r.k for r in ordering.tail(df, ["k"], 2).orderBy("pos").collect()] == [50, 60]
    copies = df.unionByName(df)
    assert [r.k for r in ordering.first_n_distinct(copies, "k", 3).orderBy("pos").collect()] == [10, 20, 30]


def test_column_operators(spark):
    df = spark.createDataFrame([(1, "a", 2.5, True, 3)], "i int, s string, d double, b boolean, j bigint")
    assert columns.slice_columns(df, "s", "b").columns == ["s", "d", "b"]
    scaled = columns.scale_columns(df, 10).collect()[0]
    assert (scaled.i, scaled.d, scaled.j, scaled.b) == (10, 2.5, 30, True)
    assert dict(columns.scale_columns(df, 10).dtypes)["i"] == "bigint"
    with pytest.raises(KeyError):
        columns.drop_columns(df, ["nope"])
    prof = {r.column: r for r in agg.profile(df).collect()}
    assert prof["i"].type == "int" and prof["s"].non_null == 1 and prof["b"].columns == 5


def test_token_counts_keep_empty(spark):
    df = spark.createDataFrame([("[Salsa, [Rice, Beans]], []",), ("[Salsa]",), (None,)], "c string")
    counts = {r.token: r["count"] for r in agg.token_counts(df, "c").collect()}
    assert counts == {"Salsa": 2, "Rice": 1, "Beans": 1, "": 1}


def test_apply_scalar(spark):
    df = spark.createDataFrame([("at_home",), (None,)], "job string")
    out = [r.result for r in apply_scalar(df, "job", lambda s: s.upper(), "string", out="result").collect()]
    assert out == ["AT_HOME", None]


@pytest.mark.parametrize("sep", ["\t", "|", ","])
def test_delimited_round_trip(spark, tmp_path, sep):
    # made-up rows with separators, quotes, blanks, empty strings and NULL tokens
    rows = [(1, " lead", "N/A", "a|b,c\td"), (2, "", None, 'say "hi"'), (3, "NULL", "x", "")]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string")
    path = str(tmp_path / "out")
    write_delimited(df, path, sep=sep)
    back = read_delimited(spark, path, sep=sep, schema="id bigint, a string, b string, c string")
    assert sorted(back.collect()) == sorted(df.collect())
    nulled = read_delimited(spark, path, sep=sep, schema="id bigint, a string, b string, c string", na_values=["NULL", "N/A"])
    got = {r.id: r for r in nulled.collect()}
    assert got[1].b is None and got[3].a is None
    inferred = read_delimited(spark, path, sep=sep)
    assert dict(inferred.dtypes)["id"] in ("int", "bigint")


def test_file_position_numbers_rows_in_stored_order(spark, tmp_path):
    from quarry.sources.tables import with_file_position

    path = str(tmp_path / "t")
    spark.createDataFrame([(v,) for v in [30, 10, 20, 50, 40]], "v bigint").coalesce(1).write.parquet(path)
    positioned = with_file_position(spark.read.parquet(path))
    idx = ordering.with_row_index(positioned, ["file_path", "file_row"], name="i")
    assert [r.v for r in idx.orderBy("i").collect()] == [30, 10, 20, 50, 40]
