"""Input tables for training jobs: labelled and unlabelled transactions, each with optional identity records."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from paysieve.functions.columns import feature_columns, quoted, require_columns
from paysieve.names import (
    NON_FEATURE_COLUMNS,
    KEY,
    LABEL,
    ORIGIN,
    SPLIT,
    TEST,
    TIME,
    TRAIN,
)
from paysieve.operators.joins import suffix_shared_columns
from paysieve.operators.relational import union_by_name
from paysieve.operators.splits import FIT_FRACTION, split_column
from paysieve.sources import files
from paysieve.sources.csv_files import (
    NUMERIC_TYPES,
    apply_schema,
    resolve_common_schema,
    infer_column_types,
    read_csv_text,
)
from paysieve.sources.tables import read_table
from paysieve.workspace import run_concurrently, stored

REQUIRED_COLUMNS = {
    "train_transaction": (KEY, TIME, LABEL),
    "train_identity": (KEY,),
    "test_transaction": (KEY, TIME),
    "test_identity": (KEY,),
}


def normalise_source(df: DataFrame, name: str) -> DataFrame:
    """Check for missing or reserved columns, and lowercase the key, time and label column names."""
    require_columns(df, REQUIRED_COLUMNS[name], name)
    reserved = [column for column in df.columns if column.lower() in (ORIGIN, SPLIT)]
    if reserved:
        raise ValueError(
            f"{name} uses the reserved column name(s): {', '.join(reserved)}"
        )
    canonical = (KEY, TIME, LABEL)
    renames = {
        column: column.lower()
        for column in df.columns
        if column.lower() in canonical and column not in canonical
    }
    return df.withColumnsRenamed(renames) if renames else df


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, falling back to ``<name>.csv``."""
    return read_sources(spark, folder, [name])[name]


def read_sources(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] = tuple(REQUIRED_COLUMNS),
    learnt_types: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Read each ``<name>.parquet``, falling back to ``<name>.csv`` via ``parse_csv_sources``.

    CSV is parsed once into a scratch table, because jobs repeatedly scan a small subset of the columns.
    """
    csv_names = [
        name for name in names if not files.exists(spark, f"{folder}/{name}.parquet")
    ]
    for name in csv_names:
        if not files.exists(spark, f"{folder}/{name}.csv"):
            raise FileNotFoundError(
                f"{folder} holds neither {name}.parquet nor {name}.csv."
            )
    parsed = parse_csv_sources(spark, folder, csv_names, learnt_types=learnt_types)

    def load_source(name: str) -> DataFrame:
        return (
            stored(parsed[name], name)
            if name in parsed
            else normalise_source(read_table(spark, folder, name), name)
        )

    return _map_concurrently(spark, names, load_source)


def parse_csv_sources(
    spark: SparkSession,
    folder: str,
    names: Sequence[str],
    schemas: Mapping[str, StructType] | None = None,
    learnt_types: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Parse each ``<name>.csv`` (a CSV file with a header, or a folder of them) into a typed DataFrame.

    Column types are inferred jointly across all sources without an entry in ``schemas``, so a code like ``02``
    stays a string in all of them if any has non-numeric text in that column.

    Passing ``learnt_types`` disables inference, so no row affects how another is parsed. Integer features are
    then read as doubles, and columns missing from ``learnt_types`` as strings.
    """
    schemas = schemas or {}
    raw_dfs = _map_concurrently(
        spark, names, lambda name: read_csv_text(spark, f"{folder}/{name}.csv")
    )
    if learnt_types is None:
        names_to_infer = [name for name in names if name not in schemas]
        observed_types, default_type = (
            _map_concurrently(
                spark, names_to_infer, lambda name: infer_column_types(raw_dfs[name])
            ).values(),
            "double",
        )
    else:
        numeric_cols = [
            name
            for name, dtype in learnt_types.items()
            if dtype in NUMERIC_TYPES and name not in (KEY, TIME)
        ]
        observed_types, default_type = [
            learnt_types,
            dict.fromkeys(numeric_cols, "double"),
        ], "string"

    def parse_source(name: str) -> DataFrame:
        schema = schemas.get(name) or resolve_common_schema(
            raw_dfs[name].columns, observed_types, default_type
        )
        return normalise_source(
            apply_schema(raw_dfs[name], schema, f"{folder}/{name}.csv"), name
        )

    return {name: parse_source(name) for name in names}


def _map_concurrently[R](
    spark: SparkSession, names: Sequence[str], action: Callable[[str], R]
) -> dict[str, R]:
    return dict(
        zip(names, run_concurrently(spark, [partial(action, name) for name in names]))
    )


def read_transactions(
    spark: SparkSession, folder: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read and union the labelled and unlabelled transactions, optionally limiting the features to ``columns``."""
    train_df, test_df = read_sources(
        spark, folder, ["train_transaction", "test_transaction"]
    ).values()
    return union_by_name(
        {
            TRAIN: _prune_features(train_df, columns),
            TEST: _prune_features(test_df, columns),
        }
    )


def _prune_features(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """Drop feature columns not listed in ``columns``. Listed columns that ``df`` lacks are ignored."""
    if columns is None:
        return df
    selected_cols = {name.lower() for name in (*NON_FEATURE_COLUMNS, *columns)}
    return df.selectExpr(
        *[quoted(name) for name in df.columns if name.lower() in selected_cols]
    )


@dataclass(frozen=True)
class PaymentTables:
    """Transactions and identity records by origin. The key must be unique within each table.

    Logically this is one denormalised table (see ``stack``): each transaction table left-joined to its identity
    table, and the results unioned by name. Physically the join runs only for the columns that need it, because
    shuffling hundreds of transaction columns would be the most expensive step of every job.
    """

    transactions: Mapping[str, DataFrame]
    identities: Mapping[str, DataFrame]

    @classmethod
    def of(
        cls, tables_by_origin: Mapping[str, tuple[DataFrame, DataFrame]]
    ) -> PaymentTables:
        """Build from a (transactions, identities) pair per origin."""
        disambiguated = {
            origin: suffix_shared_columns(*pair)
            for origin, pair in tables_by_origin.items()
        }
        return cls(
            *[
                {origin: pair[index] for origin, pair in disambiguated.items()}
                for index in (0, 1)
            ]
        )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        origins: Sequence[str] = (TRAIN, TEST),
        leak_free: bool = False,
    ) -> PaymentTables:
        """Read ``<origin>_transaction`` and ``<origin>_identity`` for each origin.

        With ``leak_free``, CSV column types are inferred from the first origin only.
        """
        names = [
            f"{origin}_{kind}"
            for origin in origins
            for kind in ("transaction", "identity")
        ]
        tables = read_sources(spark, folder, names[:2] if leak_free else names)
        if remaining := names[len(tables) :]:
            tables |= read_sources(
                spark,
                folder,
                remaining,
                dict(pair for df in tables.values() for pair in df.dtypes),
            )
        return cls.of(
            {
                origin: (tables[f"{origin}_transaction"], tables[f"{origin}_identity"])
                for origin in origins
            }
        )

    @property
    def spark(self) -> SparkSession:
        """The session that the tables belong to."""
        return next(iter(self.transactions.values())).sparkSession

    @property
    def columns(self) -> list[str]:
        """The feature columns of all tables, in order of first appearance."""
        dfs = [
            tables[origin]
            for origin in self.transactions
            for tables in (self.transactions, self.identities)
        ]
        return list(dict.fromkeys(name for df in dfs for name in feature_columns(df)))

    def stack(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return one row per transaction with its origin, key, label and ``columns`` (all features by default).

        Identity tables are never broadcast: they grow with payment volume and are far larger in memory than on disk.
        """

        def join_identities(origin: str) -> DataFrame:
            transactions = _prune_features(self.transactions[origin], columns)
            identities = _prune_features(self.identities[origin], columns)
            if not feature_columns(identities):
                return transactions
            return transactions.join(identities.hint("merge"), KEY, "left")

        return union_by_name(
            {origin: join_identities(origin) for origin in self.transactions}
        )

    def blocks(self) -> list[DataFrame]:
        """Return ``stack`` as two column blocks: a wide one that needs no join, and a narrow one that does."""
        identity_cols = {
            name for df in self.identities.values() for name in feature_columns(df)
        }
        return [
            self.stack(
                [name for name in self.columns if (name in identity_cols) == needs_join]
            )
            for needs_join in (False, True)
        ]

    def blocks_within(self, max_missing: float) -> list[DataFrame]:
        """Return ``blocks``, omitting the identity block if row counts show all its columns exceed ``max_missing``."""
        dfs = [*self.transactions.values(), *self.identities.values()]
        counts = run_concurrently(self.spark, [df.count for df in dfs])
        payment_count = sum(counts[: len(self.transactions)])
        identity_count = sum(counts[len(self.transactions) :])
        transaction_cols = {
            name for df in self.transactions.values() for name in feature_columns(df)
        }
        is_disjoint = transaction_cols.isdisjoint(
            name for df in self.identities.values() for name in feature_columns(df)
        )
        if (
            is_disjoint
            and payment_count
            and (payment_count - identity_count) / payment_count > max_missing
        ):
            return [self.stack(list(transaction_cols))]
        return self.blocks()

    def with_split(
        self, fit_fraction: Fraction | float = FIT_FRACTION
    ) -> PaymentTables:
        """Add ``split``: 'fit' for the earliest ``fit_fraction`` of the labelled rows, else 'validation' or 'test'."""
        split = split_column(self.transactions[TRAIN], fit_share=fit_fraction)
        return self._map(
            lambda origin, df: df.withColumn(
                SPLIT, split if origin == TRAIN else lit(TEST)
            )
        )

    def where(self, condition: Column) -> PaymentTables:
        """Filter the transactions by ``condition``."""
        return self._map(lambda _, df: df.where(condition))

    def _map(self, transform: Callable[[str, DataFrame], DataFrame]) -> PaymentTables:
        return replace(
            self,
            transactions={
                origin: transform(origin, df)
                for origin, df in self.transactions.items()
            },
        )
