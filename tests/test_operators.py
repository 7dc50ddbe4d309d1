"""Literal cases of the key-value, set and layout operators, on small rows the tests build."""

import os
import tempfile

from pyspark.sql import functions as F

from adpulse.functions.remark import remark_by_group
from adpulse.functions.text import cut_lines, split_words
from adpulse.operators import grouping, layout, setops
from adpulse.plans import corpus, people
from adpulse.sources import files
from tests.conftest import rows_of


def ints(spark, values, bucket=None):
    rows = [(v, (bucket[i] if bucket else 0)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "v bigint, b int")


def test_bucket_aggregates(spark):
    df = ints(spark, [1, 2, 3, 4], bucket=[0, 0, 1, 1])
    assert sorted((r.b, r.max) for r in grouping.max_per_bucket(df, "b", "v").collect()) == [(0, 2), (1, 4)]
    assert grouping.sum_of_bucket_max(df, "b", "v").first().total == 6
    assert sorted((r.b, r["values"]) for r in grouping.collect_bucket(df, "b", "v").collect()) == [(0, [1, 2]), (1, [3, 4])]


def test_two_level_aggregate_and_zero_fold(spark):
    df = spark.createDataFrame([("a", 1, 0), ("a", 2, 0), ("a", 3, 1), ("a", 4, 1), ("n", -5, 0), ("n", -2, 1)], "k string, v bigint, b int")
    got = {r.k: r.v for r in grouping.aggregate_two_level(df, ["k"], "b", "v").collect()}
    assert got == {"a": 6, "n": 0}
    folded = {r.k: r.m for r in df.groupBy("k").agg(grouping.fold_max("v").alias("m")).collect()}
    assert folded == {"a": 4, "n": 0}


def test_cogroup_keeps_keys_of_either_side(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("d", 10)], "k string, v bigint")
    right = spark.createDataFrame([("a", 4), ("b", 5), ("c", 6), ("c", 600)], "k string, v bigint")
    got = {r.k: (r.left_values, r.right_values) for r in grouping.cogroup(left, right, "k", "v", "v").collect()}
    assert got == {"a": ([1], [4]), "b": ([2], [5]), "c": ([3], [6, 600]), "d": ([10], [])}


def test_subtract_keeps_duplicates_of_the_rest(spark):
    left = ints(spark, [1, 1, 2, 2]).select("v")
    right = ints(spark, [2]).select("v")
    assert sorted(r.v for r in setops.subtract_rows(left, right).collect()) == [1, 1]
    a, b = ints(spark, [1, 2, 3, 4]).select("v"), ints(spark, [3, 4, 5, 6]).select("v")
    assert sorted(r.v for r in setops.subtract_rows(a, b).collect()) == [1, 2]
    assert sorted(r.v for r in a.intersect(b).collect()) == [3, 4]


def test_zip_pairs_rows_by_position(spark):
    a, b = ints(spark, [1, 2, 3, 4]).select("v"), ints(spark, [3, 4, 5, 6]).select("v")
    got = sorted((r.left_v, r.right_v) for r in setops.zip_by_position(a, b, [F.col("v")], [F.col("v")]).collect())
    assert got == [(1, 3), (2, 4), (3, 5), (4, 6)]


def test_positions_cover_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    placed = setops.with_position(df, [F.col("v")]).collect()
    assert sorted((r.position, r.v) for r in placed) == [(i + 1, i) for i in range(5000)]


def test_partition_placement(spark):
    keys = spark.createDataFrame([(1,), (2,), (3,), (4,)], "k bigint")
    placed = layout.with_partition_id(layout.partition_by_key_mod(keys, "k", 2)).collect()
    assert sorted((r.partition_id, r.k) for r in placed) == [(0, 2), (0, 4), (1, 1), (1, 3)]
    teams = spark.createDataFrame([("NBA",), ("cNBA",), ("wNBA",), ("NBA",)], "t string")
    route = F.when(F.col("t") == "NBA", 0).when(F.col("t") == "cNBA", 1).otherwise(2)
    routed = layout.with_partition_id(layout.partition_by_rule(teams, route, 3)).collect()
    assert sorted((r.t, r.partition_id) for r in routed) == [("NBA", 0), ("NBA", 0), ("cNBA", 1), ("wNBA", 2)]
    assert sorted(r.rows for r in layout.partition_profile(layout.partition_by_rule(teams, route, 3)).collect()) == [1, 1, 2]


def test_tokens_by_case_and_word_splitting(spark):
    mixed = spark.createDataFrame([("Hello World", None), (None, 100), ("Hello Scala", None)], "text string, number int")
    assert [r.token for r in grouping.tokens_by_case(mixed, "text", "number").collect()] == ["Hello", "World", "100", "Hello", "Scala"]
    lines = spark.createDataFrame([("",), ("   ",), (" a  b  ",), ("x\ty",)], "line string")
    got = [r.w for r in lines.select(split_words(F.col("line")).alias("w")).collect()]
    assert got == [[""], [], ["", "a", "", "b"], ["x\ty"]]
    texts = spark.createDataFrame([("",), ("a\r\nb\n",), ("a\rb",), ("x\n\n",)], "content string")
    got = [r.l for r in texts.select(cut_lines(F.col("content")).alias("l")).collect()]
    assert got == [[], ["a", "b"], ["a\rb"], ["x", ""]]


def test_word_count_of_the_two_line_example(spark):
    files_df = spark.createDataFrame([("f", "Hello Spark\nHello Scala")], "path string, content string")
    assert rows_of(corpus.count_words(files_df)) == rows_of(spark.createDataFrame([("Hello", 2), ("Spark", 1), ("Scala", 1)], "word string, n bigint"))


def test_share_remarks(spark):
    counts = spark.createDataFrame(
        [("g1", "A", 4), ("g2", "A", 2), ("g2", "B", 1), ("g3", "A", 1), ("g3", "B", 1), ("g3", "C", 1)],
        "g string, city string, n bigint",
    )
    got = {r.g: r.city_remark for r in remark_by_group(counts, ["g"], "city").collect()}
    assert got == {"g1": "A 100%", "g2": "A 66%,B 33%", "g3": "A 33%,B 33%,其他 34%"}


def test_people_functions_from_sql(spark):
    people.register_people_functions(spark)
    # Made-up people rows for the test.
    spark.createDataFrame([("ann", 18), ("bo", 180), ("cy", 118), ("dee", 198), (None, None)], "username string, age bigint").createOrReplaceTempView("people_t")
    assert spark.sql("SELECT avg_age(age) AS a FROM people_t").first().a == 128
    assert spark.sql("SELECT sum(age) div count(age) AS a FROM people_t").first().a == 128
    names = sorted(r.n for r in spark.sql("SELECT prefix_name(username) AS n FROM people_t").collect())
    assert names == ["NAME-ann", "NAME-bo", "NAME-cy", "NAME-dee", "NAME-null"]
    assert spark.sql("SELECT count(*) AS c FROM people_t WHERE age > 100").first().c == 3


def test_corpus_round_trips_through_a_text_folder(spark, sf001):
    table = corpus.corpus(spark, sf001)
    folder = tempfile.mkdtemp(prefix="adpulse-corpus-")
    for i, row in enumerate(table.collect()):
        with open(os.path.join(folder, f"doc-{i:05d}.txt"), "w", encoding="utf-8", newline="") as out:
            out.write(row.content)
    back = files.read_whole_files(spark, folder)
    assert sorted(r.content for r in back.collect()) == sorted(r.content for r in table.collect())
    assert rows_of(corpus.count_words_in_folder(spark, folder)) == rows_of(corpus.count_words(table))
    assert files.read_lines(spark, os.path.join(folder, "*")).count() > 0


def test_truncated_mean_over_whole_records(spark):
    # Made-up people records for the test.
    users = spark.createDataFrame([(1, "a", 18), (2, "b", 180), (3, "c", 118), (4, "d", 198)], "id int, name string, age int")
    records = users.select(F.struct("id", "name", "age").alias("person"))
    assert records.select(people.truncated_mean("person.age").alias("m")).first().m == 128
    negative = spark.createDataFrame([(-2,), (-3,)], "age bigint")
    assert negative.select(people.truncated_mean("age").alias("m")).first().m == -2
