"""Convert raw payment columns to numeric features: drop sparse columns, impute, encode and assemble.

Fitting collects one statistic per column and a bounded number of levels. The fitted transform is a
single projection, so it needs no shuffle and supports streaming DataFrames.
"""

from __future__ import annotations

import warnings
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    lit,
    nanvl,
    size,
    sort_array,
    zip_with,
)

from paysieve.functions.columns import (
    constant_array,
    feature_columns,
    named,
    numeric_columns,
    quoted,
    text_columns,
    text_literal,
)
from paysieve.names import FEATURES, KEY
from paysieve.operators.profile import (
    MAX_MISSING_FRACTION,
    column_means,
    column_modes,
    column_statistics,
    level_counts,
)
from paysieve.operators.relational import union_all

MAX_LEVELS = 10_000


def get_dense_column_stats(
    blocks: Sequence[DataFrame], max_missing: float = MAX_MISSING_FRACTION
) -> DataFrame:
    """Return statistics for columns whose missing fraction is at most ``max_missing``.

    ``blocks`` are column subsets of the same rows; pass a single table as one block.
    """
    return union_all(map(column_statistics, blocks)).where(
        col("missing_fraction") <= max_missing
    )


def drop_sparse_columns(
    df: DataFrame, max_missing: float = MAX_MISSING_FRACTION
) -> DataFrame:
    """Drop feature columns whose missing fraction is strictly greater than ``max_missing``."""
    dense_columns = {
        name
        for (name,) in get_dense_column_stats([df], max_missing)
        .select("column_name")
        .collect()
    }
    return df.drop(*[name for name in feature_columns(df) if name not in dense_columns])


def impute_mean(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast numeric columns to double and impute missing values with the mean. All-null columns stay null."""
    means = dict(
        column_means(df, columns).select("column_name", "mean_value").collect()
    )

    def build_impute_expr(name: str) -> str:
        mean = "NULL" if means[name] is None else f"double('{means[name]!r}')"
        return (
            f"coalesce(nanvl(double({quoted(name)}), NULL), {mean}) AS {quoted(name)}"
        )

    return df.selectExpr(
        *[
            build_impute_expr(name) if name in means else quoted(name)
            for name in df.columns
        ]
    )


def impute_mode(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Impute missing values in text columns with the mode. All-null columns stay null."""
    modes = column_modes(df, columns).select("column_name", "mode_value").collect()
    types = dict(df.dtypes)
    return df.withColumns(
        {
            name: coalesce(named(name), lit(mode).cast(types[name]))
            for name, mode in modes
        }
    )


def collect_level_counts(
    counts: DataFrame, max_levels: int = MAX_LEVELS
) -> dict[str, dict[str, int]]:
    """Collect ``level_counts`` per column, sorted by level. Raise above ``max_levels`` in total to limit row width."""
    rows = counts.orderBy("column_name", "level").limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        highest_cardinality = (
            counts.groupBy("column_name").count().orderBy(desc("count")).first()
        )
        raise ValueError(
            f"One-hot encoding needs more than {max_levels} indicators; {highest_cardinality.column_name} alone has "
            f"{highest_cardinality['count']} levels. Drop or group that column, or raise max_levels."
        )
    levels = defaultdict(dict)
    for row in rows:
        levels[row.column_name][row.level] = row.row_count
    return dict(levels)


@dataclass(frozen=True)
class Indicator:
    """A 0/1 column for one level. ``stored_name`` is ``name``, sanitized and made unique for Spark if needed."""

    column: str
    level: str
    name: str
    stored_name: str


def one_hot(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    drop_first: bool = True,
    max_levels: int = MAX_LEVELS,
) -> tuple[DataFrame, list[Indicator]]:
    """Replace text columns with one-hot ``<column>_<level>`` indicators, dropping the first sorted level by default.

    Spark column names are case-insensitive, so colliding indicators are stored with the suffix ``~2``, ``~3``...
    """
    columns = text_columns(df) if columns is None else columns
    levels = collect_level_counts(level_counts(df, columns), max_levels)
    passthrough = [name for name in df.columns if name not in columns]
    used_names = {name.casefold() for name in passthrough}
    indicators = [
        Indicator(
            column,
            level,
            f"{column}_{level}",
            _reserve_unique_name(f"{column}_{level}", used_names),
        )
        for column in columns
        for level in list(levels.get(column, ()))[drop_first:]
    ]
    indicator_exprs = [
        f"int(string({quoted(indicator.column)}) <=> {text_literal(indicator.level)}) AS {quoted(indicator.stored_name)}"
        for indicator in indicators
    ]
    return df.selectExpr(*map(quoted, passthrough), *indicator_exprs), indicators


def _reserve_unique_name(
    name: str, used_names: set[str], normalize: Callable[[str], str] = str.casefold
) -> str:
    # Levels come from the data, and both Spark and Hadoop would substitute a config value for ${...}.
    candidate = sanitized = name.replace("${", "$_{")
    suffix = 1
    while normalize(candidate) in used_names:
        suffix += 1
        candidate = f"{sanitized}~{suffix}"
    used_names.add(normalize(candidate))
    return candidate


def unpivot_active_indicators(
    encoded: DataFrame, indicators: Sequence[Indicator], keep: Sequence[str]
) -> DataFrame:
    """Unpivot ``one_hot`` output to one row with ``column_name`` and ``indicator_name`` per indicator equal to 1."""
    branches_by_column = defaultdict(list)
    for position, indicator in enumerate(indicators):
        branches_by_column[indicator.column].append(
            f"WHEN {quoted(indicator.stored_name)} = 1 THEN {position}"
        )
    case_exprs = ", ".join(
        f"CASE {' '.join(branches)} END" for branches in branches_by_column.values()
    )
    names = constant_array(
        [
            {"column_name": indicator.column, "indicator_name": indicator.name}
            for indicator in indicators
        ],
        "struct<column_name: string, indicator_name: string>",
    )
    active = encoded.select(
        *keep, expr(f"array({case_exprs})").cast("array<int>").alias("hits")
    )
    active = active.select(*keep, explode("hits").alias("position")).where(
        col("position").isNotNull()
    )
    return active.select(*keep, names[col("position")].alias("indicator")).select(
        *keep, "indicator.*"
    )


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Fitted state for converting raw rows to features: the selected columns, their imputation values and levels.

    Features are the unscaled numeric columns, followed by one-hot indicators for each text column with the first
    sorted level dropped. ``types`` holds the raw column types, so later CSV files can be read with the same schema.
    """

    means: Mapping[str, float]
    modes: Mapping[str, str]
    levels: Mapping[str, Sequence[str]]
    types: Mapping[str, str]

    @classmethod
    def learn(
        cls,
        blocks: Sequence[DataFrame],
        column_order: Sequence[str] | None = None,
        max_missing: float = MAX_MISSING_FRACTION,
        max_levels: int = MAX_LEVELS,
    ) -> FeaturePreprocessor:
        """Fit on ``blocks``, which are column subsets of the same rows. Columns follow ``column_order``."""
        for block in blocks:
            unsupported = set(feature_columns(block)) - {
                *numeric_columns(block),
                *text_columns(block),
            }
            if unsupported:
                raise ValueError(
                    f"Features must be numbers, text or booleans; convert or drop {sorted(unsupported)}."
                )
        column_order = column_order or [
            name for block in blocks for name in feature_columns(block)
        ]
        statistics = union_all(map(column_statistics, blocks))
        stats_rows = statistics.select(
            "column_name", "row_count", "missing_fraction", "mean_value"
        ).collect()
        if len({row.row_count for row in stats_rows}) > 1:
            raise ValueError(
                "The column blocks differ in their number of rows. Does an identity table repeat a key?"
            )
        means = {
            name: mean
            for name, _, missing, mean in stats_rows
            if mean is not None and missing <= max_missing
        }
        to_encode = [
            (block, [name for name in text_columns(block) if name in means])
            for block in blocks
        ]
        counts = [
            level_counts(block, columns) for block, columns in to_encode if columns
        ]
        levels = collect_level_counts(union_all(counts), max_levels) if counts else {}
        return cls(
            means={
                name: means[name]
                for name in column_order
                if name in means and name not in levels
            },
            modes={
                name: max(levels[name], key=levels[name].get)
                for name in column_order
                if name in levels
            },
            levels={
                name: list(levels[name]) for name in column_order if name in levels
            },
            types={
                name: dtype
                for block in blocks
                for name, dtype in block.dtypes
                if name in means or name == KEY
            },
        )

    @property
    def columns(self) -> list[str]:
        """The raw input columns used to build the features."""
        return [*self.means, *self.levels]

    @property
    def feature_names(self) -> list[str]:
        """The name of each feature, in order."""
        return [
            *self.means,
            *(
                f"{name}_{level}"
                for name, levels in self.levels.items()
                for level in levels[1:]
            ),
        ]

    @property
    def feature_sources(self) -> list[str]:
        """The source column of each feature, in order."""
        return [
            *self.means,
            *(name for name, levels in self.levels.items() for _ in levels[1:]),
        ]

    def transform(self, df: DataFrame, keep: Sequence[Column | str]) -> DataFrame:
        """Select ``keep`` and the ``features`` array. Absent columns are imputed; unseen levels encode as all zeros."""
        available = {name.lower() for name in df.columns}
        if absent := [name for name in self.columns if name.lower() not in available]:
            warnings.warn(
                f"Filling the absent column(s) {', '.join(absent)} with their learnt values.",
                stacklevel=2,
            )

        def column_or_null(name: str) -> str:
            return quoted(name) if name.lower() in available else "NULL"

        # Impute all numeric columns with one lambda. An expression per column is five times slower, because the
        # generated method grows too large for the JVM to compile.
        cast_exprs = ", ".join(
            f"try_cast({column_or_null(name)} AS DOUBLE)" for name in self.means
        )
        values = expr(f"array({cast_exprs})").cast("array<double>")
        means = constant_array(self.means.values(), "double")
        feature_arrays = [
            zip_with(
                values, means, lambda value, mean: coalesce(nanvl(value, mean), mean)
            )
        ]
        for name, levels in self.levels.items():
            imputed = coalesce(
                expr(f"string({column_or_null(name)})"), lit(self.modes[name])
            )
            feature_arrays.append(_indicator_array(imputed, levels[1:]))
        return df.select(*keep, concat(*feature_arrays).alias(FEATURES))

    def named_features(self, df: DataFrame) -> DataFrame:
        """Replace the ``features`` array with one column per feature, after the other columns.

        Columns are named from ``feature_names``. A name that collides with an earlier one gets the suffix
        ``~2``, ``~3``... Enable ``spark.sql.caseSensitive`` to avoid suffixes on levels that differ only in case.
        """
        passthrough = [name for name in df.columns if name != FEATURES]
        normalize = (
            str
            if df.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"
            else str.casefold
        )
        used_names = set(map(normalize, passthrough))
        names = [
            _reserve_unique_name(name, used_names, normalize)
            for name in self.feature_names
        ]
        expanded = df.selectExpr(
            *map(quoted, passthrough),
            *[f"{FEATURES}[{index}]" for index in range(len(names))],
        )
        return expanded.toDF(*passthrough, *names)

    def describe(self, features_col: str = FEATURES) -> list[Column]:
        """Summarise a feature array as ``feature_count``, ``numeric_sum`` and the names of active ``indicators``."""
        start, active_names = len(self.means) + 1, []
        for name, (_, *levels) in self.levels.items():
            position = array_position(F.slice(features_col, start, len(levels)), 1.0)
            active_names.append(
                constant_array(
                    [None, *(f"{name}_{level}" for level in levels)], "string"
                )[position]
            )
            start += len(levels)
        numeric_features = F.slice(features_col, 1, len(self.means))
        return [
            size(features_col).alias("feature_count"),
            aggregate(
                numeric_features, lit(0.0), lambda total, value: total + value
            ).alias("numeric_sum"),
            array_join(
                sort_array(array(*active_names).cast("array<string>")), "|"
            ).alias("indicators"),
        ]

    def to_dict(self) -> dict:
        """Return a JSON-serializable dict, including the explicit feature order for external consumers."""
        return {**asdict(self), "feature_names": self.feature_names}

    @classmethod
    def from_dict(cls, data: Mapping) -> FeaturePreprocessor:
        """Restore a preprocessor from the output of ``to_dict``."""
        return cls(data["means"], data["modes"], data["levels"], data["types"])


def _indicator_array(value: Column, levels: Sequence[str]) -> Column:
    """One-hot encode ``value`` by slicing a constant array with a single 1, keeping the expression size fixed."""
    width = len(levels)
    template = constant_array([0.0] * width + [1.0] + [0.0] * width, "double")
    position = array_position(constant_array(levels, "string"), value).cast("int")
    return F.slice(template, width + 2 - position, width)
