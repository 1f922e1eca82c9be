"""Encode categorical columns as one-hot columns, label indexes or sparse vectors."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerwood.errors import SizeLimitExceededError
from ledgerwood.functions.names import one_hot_name, quoted
from ledgerwood.operators.impute import impute
from ledgerwood.operators.vocabulary import fit_vocabulary
from ledgerwood.schema import CATEGORICAL_COLUMNS, DECLARED_LABELS, NUMBER_COLUMNS
from ledgerwood.storage.scratch import materialize

MAX_ONE_HOT_LABELS = 10_000


@dataclass(frozen=True)
class OneHotEncoding:
    """Maps each categorical column to its one-hot column names and the labels each one encodes."""

    columns: Mapping[str, Mapping[str, Sequence[str]]]

    @classmethod
    def of_labels(cls, labels: Mapping[str, Iterable[str]]) -> "OneHotEncoding":
        """Build an encoding with one column per label. Labels whose names collide share a column."""
        columns = {column: {} for column in labels}
        for column, column_labels in labels.items():
            for label in column_labels:
                columns[column].setdefault(one_hot_name(column, label), []).append(
                    label
                )
        return cls(columns)

    @classmethod
    def fit(cls, df: DataFrame) -> "OneHotEncoding":
        """Fit an encoding on `df`, dropping the least frequent label in each column."""
        return cls.of_vocabulary(fit_vocabulary(df))

    @classmethod
    def of_vocabulary(cls, vocabulary: DataFrame) -> "OneHotEncoding":
        """Build an encoding from a fitted or saved vocabulary."""
        return cls._of_entries(vocabulary.take(MAX_ONE_HOT_LABELS + 1))

    @classmethod
    def fit_each(
        cls, df: DataFrame, group_column: str
    ) -> Iterator[tuple[Any, "OneHotEncoding"]]:
        """Fit one encoding per group in a single pass, fetching the results incrementally."""
        entries = (
            materialize(fit_vocabulary(df, [group_column]))
            .orderBy(group_column)
            .toLocalIterator()
        )
        for group_key, group_entries in groupby(
            entries, lambda entry: entry[group_column]
        ):
            yield group_key, cls._of_entries(
                list(islice(group_entries, MAX_ONE_HOT_LABELS + 1))
            )

    @classmethod
    def _of_entries(cls, entries: Sequence[Row]) -> "OneHotEncoding":
        check_label_count(len(entries))
        labels = {column: [] for column in CATEGORICAL_COLUMNS}
        for entry in sorted(entries, key=lambda entry: entry.label_index):
            if entry.is_kept:
                labels[entry.column_name].append(entry.label)
        return cls.of_labels(labels)

    @property
    def names(self) -> list[str]:
        """The names of all one-hot columns."""
        return [name for names in self.columns.values() for name in names]

    @property
    def needs_exact_case(self) -> bool:
        """Whether any two column names differ only in the case of a non-ASCII letter."""
        return len({name.upper().lower() for name in self.names}) < len(self.names)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace categorical columns with one-hot columns. Unmapped labels encode as all zeros."""
        indicators = (
            F.when(F.col(column).isin(list(labels)), 1).otherwise(0).alias(name)
            for column, labels_by_name in self.columns.items()
            for name, labels in labels_by_name.items()
        )
        return df.select("*", *indicators).drop(*self.columns)

    def set_column(self, column: str) -> Column:
        """Return the name of the active one-hot column for `column`, or null if none is set."""
        candidates = (
            F.when(F.col(quoted(name)) == 1, F.lit(name))
            for name in self.columns[column]
        )
        return F.coalesce(*candidates, F.lit(None).cast("string"))


DECLARED_ENCODING = OneHotEncoding.of_labels(DECLARED_LABELS)


def encode_declared(raw_df: DataFrame) -> DataFrame:
    """Impute raw rows and encode them into exactly the columns that the feature group declares."""
    return DECLARED_ENCODING.apply(impute(raw_df))


def check_label_count(count: int) -> None:
    """Raise if there are too many labels for an encoder that every task must hold in memory."""
    if count > MAX_ONE_HOT_LABELS:
        raise SizeLimitExceededError(
            f"more than {MAX_ONE_HOT_LABELS} labels can't each be a column: "
            "check that the files' columns are in order, or use sparse vectors"
        )


def count_labels(vocabulary: DataFrame) -> dict[str, int]:
    """Return the number of vocabulary labels for each categorical column."""
    counts = (
        F.count_if(F.col("column_name") == column).alias(column)
        for column in CATEGORICAL_COLUMNS
    )
    return vocabulary.agg(*counts).first().asDict()


def index_labels(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add `COLUMN_index` for each categorical column, and `unseen_count`.

    Out-of-vocabulary labels get a reserved index, one past the column's last index.
    """
    unseen_indexes = {
        f"{column}_index": count for column, count in count_labels(vocabulary).items()
    }
    unseen_count_sql = " + ".join(
        f"int({index_column} IS NULL)" for index_column in unseen_indexes
    )
    return (
        _join_label_indexes(df, vocabulary)
        .withColumn("unseen_count", F.expr(unseen_count_sql))
        .fillna(unseen_indexes)
    )


def with_sparse_vectors(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add a sparse feature vector to each raw row: `vector_size`, non-zero `positions`, `entries`.

    Numeric features come first, followed by one block per categorical column with a position for
    each vocabulary label. An unseen label leaves its block all zeros.
    """
    element_exprs = [
        f"struct({position} AS position, double({column}) AS entry)"
        for position, column in enumerate(NUMBER_COLUMNS)
    ]
    vector_size = len(NUMBER_COLUMNS)
    for column, count in count_labels(vocabulary).items():
        element_exprs.append(
            f"struct({vector_size} + {column}_index AS position, 1D AS entry)"
        )
        vector_size += count
    nonzero_elements = F.filter(
        F.expr(f"array({', '.join(element_exprs)})"),
        lambda element: element["position"].isNotNull() & (element["entry"] != 0),
    )
    return (
        _join_label_indexes(df, vocabulary)
        .withColumn("cells", nonzero_elements)
        .select(
            *df.columns,
            F.lit(vector_size).alias("vector_size"),
            F.col("cells.position").alias("positions"),
            F.col("cells.entry").alias("entries"),
        )
    )


def _join_label_indexes(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Left-join the label indexes. Spark broadcasts a saved vocabulary if its files are small."""
    df = impute(df, CATEGORICAL_COLUMNS)
    for column in CATEGORICAL_COLUMNS:
        indexes = vocabulary.filter(F.col("column_name") == column).selectExpr(
            f"label AS {column}", f"label_index AS {column}_index"
        )
        df = df.join(indexes, column, "left")
    return df
