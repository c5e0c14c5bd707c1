"""Tests for the MLlib random forest used as a baseline for tuned models."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import spark_partition_id

from paysieve.plans import modelling


def test_baseline_fits_all_training_rows_with_bounded_partition_size(
    spark, tmp_path, monkeypatch
):
    transactions = spark.range(0, 500, 1, 1).selectExpr(
        "id AS transactionid", "id AS transactiondt", "id % 7 AS c1"
    )
    for split, df in {
        "train": transactions.selectExpr("*", "int(c1 = 0) AS isfraud"),
        "test": transactions,
    }.items():
        df.write.parquet(f"{tmp_path}/{split}_transaction.parquet")
        df.select("transactionid").limit(1).write.parquet(
            f"{tmp_path}/{split}_identity.parquet"
        )
    partition_sizes = []
    original_fit = RandomForestClassifier.fit

    def spy_fit(estimator, train_df):
        partition_sizes.extend(
            count
            for _, count in train_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    monkeypatch.setattr(modelling, "MLLIB_VALUES_PER_TASK", 200)
    assert modelling.mllib_baseline(spark, str(tmp_path)).count() == 100
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 250
