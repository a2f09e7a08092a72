"""Tables that are stored in between: same rows, read from files alone."""

from pyspark.sql import functions as F

from rankstats.session import saved


def test_saved_table_has_the_same_rows_and_no_further_lineage(spark):
    rows = spark.range(100).select((F.col("id") % 7).alias("k"), F.array("id").alias("members")).groupBy("k").agg(F.max("members").alias("members"))
    copy = saved(rows, "test")
    assert copy.schema.simpleString() == rows.schema.simpleString()
    assert sorted(copy.collect()) == sorted(rows.collect())
    assert copy.inputFiles() and "Aggregate" not in copy._jdf.queryExecution().toString()
