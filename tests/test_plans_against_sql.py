"""Compare every job that has a SQL equivalent with DuckDB, on both sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from paysieve.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    loading,
    loading_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    shaping,
    shaping_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

TABLE_SETS = ["sample_tables", "awkward_tables"]

CASES = [
    (loading.csv_scan, loading_sql.TYPED_EXPORT_ROWS),
    (loading.csv_infer_schema, loading_sql.INFERRED_EXPORT_TYPES),
    (loading.validate_sources, loading_sql.SOURCE_CHECKS),
    (loading.merge_transaction_feed, loading_sql.MERGED_PAYMENTS),
    (loading.submission_table, loading_sql.SUBMISSION),
    (loading.submission_preview, loading_sql.SUBMISSION_PREVIEW),
    (loading.device_report, loading_sql.DEVICE_REPORT),
    (shaping.left_join, shaping_sql.PAYMENTS_WITH_IDENTITY),
    (shaping.left_join_repeated_keys, shaping_sql.JOINED_RAW_MESSAGES),
    (shaping.union_by_name, shaping_sql.UNIONED_IDENTITIES),
    (shaping.split_by_origin, shaping_sql.ALIGNED_TEST_IDENTITIES),
    (shaping.filter_label, shaping_sql.FRAUDULENT_PAYMENTS),
    (shaping.drop_columns, shaping_sql.PAYMENTS_WITHOUT_KEY_AND_LABEL),
    (shaping.features_and_label, shaping_sql.LABELS),
    (shaping.select_by_type, shaping_sql.TEXT_BLOCK),
    (shaping.combine_columns, shaping_sql.IMPUTED_IDENTITIES),
    (shaping.attach_label, shaping_sql.LABELLED_IDENTITIES),
    (shaping.row_count, shaping_sql.ROWS_PER_ORIGIN),
    (shaping.hour_and_log_amount, shaping_sql.HOURS_AND_LOG_AMOUNTS),
    (shaping.hour_of_day, shaping_sql.HOURS),
    (shaping.log_amount, shaping_sql.LOG_AMOUNTS),
    (exploration.class_balance, exploration_sql.CLASS_BALANCE),
    (exploration.category_counts, exploration_sql.DEVICE_TYPE_COUNTS),
    (exploration.category_label_counts, exploration_sql.CATEGORY_LABEL_COUNTS),
    (exploration.rate_by_hour, exploration_sql.RATE_BY_HOUR),
    (exploration.hour_histogram, exploration_sql.HOUR_HISTOGRAM),
    (exploration.density_histogram, exploration_sql.DENSITY_HISTOGRAM),
    (exploration.kernel_density, exploration_sql.KERNEL_DENSITY),
    (exploration.value_range, exploration_sql.LOG_AMOUNT_RANGE),
    (exploration.top_domains, exploration_sql.TOP_DOMAINS),
    (exploration.top_domain_label_counts, exploration_sql.TOP_DOMAIN_LABEL_COUNTS),
    (exploration.fraud_rate_by_level, exploration_sql.FRAUD_RATE_BY_LEVEL),
    (exploration.card_fraud_profile, exploration_sql.CARD_FRAUD_PROFILE),
    (exploration.exploration_report, exploration_sql.EXPLORATION_FIGURES),
    (profiling.null_profile, profiling_sql.NULL_PROFILE),
    (profiling.column_means, profiling_sql.COLUMN_MEANS),
    (profiling.column_modes, profiling_sql.COLUMN_MODES),
    (profiling.category_levels, profiling_sql.CATEGORY_LEVELS),
    (profiling.unseen_levels, profiling_sql.UNSEEN_LEVELS),
    (profiling.column_profile_by_label, profiling_sql.COLUMN_PROFILE_BY_LABEL),
    (profiling.train_test_drift, profiling_sql.TRAIN_TEST_DRIFT),
    (preparation.drop_sparse_columns, preparation_sql.DENSE_COLUMNS),
    (preparation.impute_mean, preparation_sql.MEAN_IMPUTED_PAYMENTS),
    (preparation.impute_mode, preparation_sql.MODE_IMPUTED_PAYMENTS),
    (preparation.one_hot, preparation_sql.ACTIVE_INDICATORS),
    (preparation.assemble_features, preparation_sql.FEATURE_VECTORS),
    (preparation.prepare_features, preparation_sql.PREPARED_FEATURES),
    (preparation.prepare_features_leak_free, preparation_sql.LEAK_FREE_FEATURES),
    (preparation.sort_by_time, preparation_sql.TIME_ORDER),
    (preparation.time_split, preparation_sql.TIME_SPLIT),
    (preparation.stratified_folds, preparation_sql.STRATIFIED_FOLDS),
    (preparation.split_summary, preparation_sql.SPLIT_SUMMARY),
    (evaluation.threshold_predict, evaluation_sql.DECISIONS),
    (evaluation.accuracy, evaluation_sql.ACCURACY),
    (evaluation.log_loss, evaluation_sql.LOG_LOSS),
    (evaluation.confusion_matrix, evaluation_sql.CONFUSION_MATRIX),
    (evaluation.threshold_sweep, evaluation_sql.THRESHOLD_SWEEP),
    (evaluation.best_threshold, evaluation_sql.BEST_THRESHOLD),
    (evaluation.score_calibration, evaluation_sql.SCORE_CALIBRATION),
    (evaluation.roc_auc, evaluation_sql.ROC_AUC),
    (evaluation.roc_curve, evaluation_sql.ROC_CURVE),
    (evaluation.operating_points, evaluation_sql.OPERATING_POINTS),
    (evaluation.weekly_metrics, evaluation_sql.WEEKLY_METRICS),
    (evaluation.auc_by_card, evaluation_sql.AUC_BY_CARD),
    (evaluation.paired_scorer_test, evaluation_sql.PAIRED_AUCS),
    (streams.hourly_fraud_rate, streams_sql.HOURLY_FRAUD_RATE),
    (streams.fill_statistics, streams_sql.FILL_STATISTICS),
    (streams.daily_confusion, streams_sql.DAILY_CONFUSION),
    (streams.upsert_transactions, loading_sql.LATEST_MESSAGES),
    (streams.identity_join, streams_sql.MESSAGES_WITH_DEVICES),
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since running them serially would leave most cores idle."""

    def compare(job, sql, data_dir):
        assert_matches_sql(job(spark, data_dir), sql, data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {name: request.getfixturevalue(name) for name in TABLE_SETS}
    pool = ThreadPoolExecutor(5)
    yield {
        (case["job"], case["table_set"]): pool.submit(
            compare, case["job"], case["sql"], data_dirs[case["table_set"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize(("job", "sql"), CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(comparisons, job, sql, table_set):
    comparisons[job, table_set].result()
