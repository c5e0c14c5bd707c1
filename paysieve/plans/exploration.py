"""Jobs that compute the data for the exploratory figures from raw training rows, without imputation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from paysieve.functions.scalars import hour_of_day, log_amount
from paysieve.names import AMOUNT, LABEL, TIME, TRAIN
from paysieve.operators import counts, distributions
from paysieve.operators.relational import union_all
from paysieve.sources.outputs import OutputFolder
from paysieve.sources.payments import PaymentTables, read_source

EMAIL_DOMAIN = "p_emaildomain"
CELLS_PER_BANDWIDTH = 64


def _read_train_payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "train_transaction")


def _select_hour_and_label(payments_df: DataFrame) -> DataFrame:
    return payments_df.select(hour_of_day(TIME).alias("hours"), LABEL)


def _log_amounts_by_population(payments_df: DataFrame) -> DataFrame:
    """Return log amounts for two overlapping populations: 'all' payments and the 'fraud' subset."""
    populations = when(col(LABEL) == 1, lit(["all", "fraud"])).otherwise(lit(["all"]))
    return payments_df.select(
        explode(populations).alias("population"), log_amount(AMOUNT).alias("log_amount")
    )


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count fraudulent and legitimate payments."""
    return counts.class_balance(_read_train_payments(spark, folder))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count identity records per device type, including those with no matching transaction."""
    return counts.category_counts(
        read_source(spark, folder, "train_identity"), "devicetype"
    )


def category_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count payments per label for each product code and each card network."""
    return counts.category_label_counts(
        _read_train_payments(spark, folder), ["productcd", "card4"]
    )


def rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute payment volume and fraud rate by hour of day."""
    return counts.rate_by_group(
        _select_hour_and_label(_read_train_payments(spark, folder)), ["hours"]
    )


def hour_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count payments by hour of day in 24 equal-width bins."""
    return distributions.histogram(
        _select_hour_and_label(_read_train_payments(spark, folder)), "hours", bins=24
    )


def density_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute automatically binned density histograms of log amount, for all payments and for fraud."""
    return distributions.density_histogram(
        _log_amounts_by_population(_read_train_payments(spark, folder)),
        "log_amount",
        ["population"],
    )


def kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact kernel density estimate (KDE) of log amount, for all payments and for fraud."""
    return distributions.kernel_density(
        _log_amounts_by_population(_read_train_payments(spark, folder)),
        "log_amount",
        ["population"],
    )


def approx_kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the KDE of log amount per product code and label, with error within 1% of each curve's peak."""
    payments_df = _read_train_payments(spark, folder).where(
        col("productcd").isNotNull()
    )
    amounts_df = payments_df.select(
        "productcd", LABEL, log_amount(AMOUNT).alias("log_amount")
    )
    density_df = distributions.kernel_density(
        amounts_df,
        "log_amount",
        ["productcd", LABEL],
        cells_per_bandwidth=CELLS_PER_BANDWIDTH,
    )
    return density_df.drop("bandwidth").withColumnRenamed("density", "density_estimate")


def value_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum and maximum log amount, for all payments and for fraud."""
    return distributions.value_range(
        _log_amounts_by_population(_read_train_payments(spark, folder)),
        "log_amount",
        ["population"],
    )


def top_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six most frequent purchaser email domains."""
    return counts.top_k_categories(_read_train_payments(spark, folder), EMAIL_DOMAIN)


def top_domain_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count payments per label for the six most frequent purchaser email domains."""
    return counts.top_k_label_counts(
        _read_train_payments(spark, folder), EMAIL_DOMAIN
    ).withColumnRenamed("level_count", "domain_count")


def fraud_rate_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Compute volume, fraud rate and lift for every level of each categorical column."""
    tables = PaymentTables.read(spark, folder, [TRAIN])
    return counts.rate_by_level(tables.blocks())


def card_fraud_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraud rate, median amount and most frequent email domain per card account."""
    profile_df = counts.account_profile(
        _read_train_payments(spark, folder), "card1", AMOUNT, EMAIL_DOMAIN
    )
    return profile_df.withColumnRenamed("usual_level", "usual_domain")


def exploration_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the data for all seven figures and return summary metrics by ``figure``, ``series`` and ``item``."""
    payments_df = _read_train_payments(spark, folder).select(
        LABEL, TIME, AMOUNT, "productcd", "card4", EMAIL_DOMAIN
    )
    amounts_df = _log_amounts_by_population(payments_df)
    hours_df = _select_hour_and_label(payments_df)
    tables = {
        "log_amount_bars": distributions.density_histogram(
            amounts_df, "log_amount", ["population"]
        ),
        "log_amount_curves": distributions.kernel_density(
            amounts_df, "log_amount", ["population"]
        ),
        "log_amount_range": distributions.value_range(
            amounts_df, "log_amount", ["population"]
        ),
        "hours": counts.rate_by_group(hours_df, ["hours"]),
        "hours_bins": distributions.histogram(hours_df, "hours", bins=24),
        "target": counts.class_balance(payments_df),
        "productcd": counts.category_counts(payments_df, "productcd", by=[LABEL]),
        "card4": counts.category_counts(payments_df, "card4", by=[LABEL]),
        EMAIL_DOMAIN: counts.top_k_label_counts(payments_df, EMAIL_DOMAIN),
        "devicetype": counts.category_counts(
            read_source(spark, folder, "train_identity"), "devicetype"
        ),
    }
    with OutputFolder.given_or_new(spark, output, "exploration").publish() as version:
        saved_tables = version.write_all(tables)

    def select_figure_data(
        figure: str,
        table: str,
        series: Column | str,
        item: Column | str,
        value_col: str,
    ) -> DataFrame:
        figure_df = (
            saved_tables[table]
            .select(lit(figure), series, item, value_col)
            .toDF("figure", "series", "item", "value")
        )
        return figure_df.selectExpr(
            "figure",
            "string(series) AS series",
            "string(item) AS item",
            "double(value) AS value",
        )

    return union_all(
        [
            select_figure_data(
                "target", "target", lit("all"), "class_name", "row_count"
            ),
            *[
                select_figure_data(column, column, LABEL, column, "row_count")
                for column in ("productcd", "card4", EMAIL_DOMAIN)
            ],
            select_figure_data(
                "devicetype", "devicetype", lit("all"), "devicetype", "row_count"
            ),
            select_figure_data("hours", "hours", lit("count"), "hours", "row_count"),
            select_figure_data(
                "hours", "hours", lit("fraud_rate"), "hours", "fraud_rate"
            ),
            *[
                select_figure_data(
                    "log_amount",
                    "log_amount_range",
                    "population",
                    lit(stat),
                    f"{stat}_log_amount",
                )
                for stat in ("min", "max")
            ],
        ]
    )
