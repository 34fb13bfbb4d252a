"""Categorical encoders that are fitted once and then applied to any batch or streaming DataFrame."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, column, columns, deduplicate_names
from tablewright.functions.numeric import class_at, class_index
from tablewright.functions.text import normalize_category
from tablewright.operators.cleaning import value_or_null
from tablewright.operators.joins import salted_join
from tablewright.operators.ranking import rank_rows
from tablewright.runtime import collect_bounded
from tablewright.sources.workspace import checkpoint
from tablewright.stages import Fitted, Learner

log = logging.getLogger(__name__)

MAX_CLASSES = 10_000
MAX_INLINE_CODES = 500


def _cells(df: DataFrame, names: Sequence[str], *passthrough_cols: Column) -> DataFrame:
    """Unpivot to one row per cell, with the column index in ``number`` and the string value in ``value``."""
    string_cols = [value_or_null(df, name).cast("string") for name in names]
    return df.select(
        F.posexplode(F.array(*string_cols)).alias("number", "value"), *passthrough_cols
    )


def _collect_top_n_per_column(
    values_df: DataFrame, order_col: str, n: int
) -> list[dict]:
    """Collect the first ``n`` rows per source column. Spark applies the limit in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("number").orderBy(order_col))
    top_n_df = values_df.withColumn("place", row_number).filter(F.col("place") <= n)
    return collect_bounded(top_n_df, "category values").sort_by("place").to_pylist()


class IndicatorColumn(NamedTuple):
    """A 0/1 indicator column. ``stored_as`` differs from ``name`` only on a case-insensitive name collision."""

    source: str
    level: str
    name: str
    stored_as: str


@dataclass(eq=False)
class OneHotModel(Fitted):
    """Fitted one-hot encoder, holding each column's sorted levels and the skipped high-cardinality columns."""

    levels: dict[str, list[str]]
    skipped: list[str]
    normalize: bool

    @property
    def indicators(self) -> list[IndicatorColumn]:
        """One ``<column>_dummy_<level>`` indicator per fitted level."""
        specs = [
            (name, level, f"{name}_dummy_{level}")
            for name, levels in self.levels.items()
            for level in levels
        ]
        unique_names = deduplicate_names(name for *_, name in specs)
        return [
            IndicatorColumn(*spec, stored_as)
            for spec, stored_as in zip(specs, unique_names)
        ]

    def level_of(self, name: str) -> Column:
        """Return the column's category level, whether or not it was seen at fit time."""
        return (
            normalize_category(name) if self.normalize else column(name).cast("string")
        )

    def indicator_columns(self) -> list[Column]:
        """Build the indicator expressions. Null and unseen values are encoded as all zeros."""
        level_exprs = {name: self.level_of(name) for name in self.levels}
        return [
            level_exprs[i.source].eqNullSafe(i.level).cast("int").alias(i.stored_as)
            for i in self.indicators
        ]

    def active_names(self, separator: str = "|") -> Column:
        """Concatenate the sorted names of the indicators set to 1 in each row of an encoded DataFrame."""
        sorted_indicators = sorted(
            self.indicators, key=lambda indicator: indicator.name
        )
        return F.concat_ws(
            separator,
            *[F.when(column(i.stored_as) == 1, i.name) for i in sorted_indicators],
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.select("*", *self.indicator_columns())


@dataclass(eq=False)
class OneHotEncoder(Learner):
    """One-hot encode the columns with strictly fewer than ``max_categories`` distinct raw values.

    ``normalize`` lowercases levels and replaces their spaces, which can merge values. ``drop_first``
    drops each column's first level, as required for regression with an intercept.
    """

    names: Sequence[str]
    max_categories: int = 5
    normalize: bool = True
    drop_first: bool = False

    def _fit(self, df: DataFrame) -> OneHotModel:
        if not self.names:
            return OneHotModel({}, [], self.normalize)
        values_df = _cells(df, self.names).dropna(subset="value").distinct()
        values_df = values_df.withColumn(
            "level", normalize_category("value") if self.normalize else F.col("value")
        )
        category_rows = _collect_top_n_per_column(
            values_df, "value", self.max_categories
        )

        levels, skipped = {}, []
        for col_index, name in enumerate(self.names):
            observed_levels = [
                row["level"] for row in category_rows if row["number"] == col_index
            ]
            if len(observed_levels) < self.max_categories:
                levels[name] = sorted(set(observed_levels))[self.drop_first :]
            else:
                skipped.append(name)
        if skipped:
            log.info(
                "Not encoded, having %d or more values: %s",
                self.max_categories,
                ", ".join(skipped),
            )
        return OneHotModel(levels, skipped, self.normalize)


@dataclass(eq=False)
class OrdinalModel(Fitted):
    """Fitted ordinal encoder.

    Each column maps to a list of values in code order or, if its cardinality may be high,
    to a lookup DataFrame of ``value`` and ``code``.
    """

    codes: dict[str, list[str | None] | DataFrame]
    dropped: list[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        df = df.drop(*self.dropped)
        for name, categories in self.codes.items():
            string_col = value_or_null(df, name).cast("string")
            if isinstance(categories, DataFrame):
                keyed_df = df.withColumn("_text", string_col)
                lookup_df = categories.toDF("_value", "_code")
                joined_df = salted_join(
                    keyed_df,
                    lookup_df,
                    ["_text"],
                    ["_value"],
                    "left",
                    unique=(False, True),
                )
                df = joined_df.withColumn(name, F.col("_code")).select(
                    columns(df.columns)
                )
            else:
                code = (
                    F.nullifzero(
                        F.array_position(
                            F.lit(categories).cast("array<string>"), string_col
                        )
                    )
                    - 1
                )
                null_code = categories.index(None) if None in categories else None
                df = df.withColumn(
                    name,
                    F.when(string_col.isNull(), null_code).otherwise(code).cast("long"),
                )
        return df


@dataclass(eq=False)
class OrdinalEncoder(Learner):
    """Replace values with zero-based codes, in order of first appearance by the unique ``order_col``.

    Missing values are treated as their own category, and values unseen at fit time become null. Columns with
    more than ``max_categories`` distinct non-missing values are dropped; None disables the limit.
    """

    names: Sequence[str]
    order_col: str
    max_categories: int | None = 20

    def _fit(self, df: DataFrame) -> OrdinalModel:
        unpivoted_df = _cells(df, self.names, column(self.order_col).alias("seen"))
        values_df = unpivoted_df.groupBy("number", "value").agg(
            F.min("seen").alias("seen")
        )
        if self.max_categories is not None and self.max_categories <= MAX_INLINE_CODES:
            codes, cardinalities = self._inline_codes(values_df)
        else:
            codes, cardinalities = self._code_tables(values_df)
        limit = float("inf") if self.max_categories is None else self.max_categories
        dropped = [name for name in self.names if cardinalities[name] > limit]
        if dropped:
            log.info(
                "Dropped, having more than %d values: %s", limit, ", ".join(dropped)
            )
        return OrdinalModel(
            {name: codes[name] for name in self.names if name not in dropped}, dropped
        )

    def _inline_codes(self, values_df: DataFrame) -> tuple[dict, dict[str, int]]:
        # Collect two extra values: one to detect that the limit is exceeded, and one for a possible null.
        category_rows = _collect_top_n_per_column(
            values_df, "seen", self.max_categories + 2
        )
        codes = {
            name: [r["value"] for r in category_rows if r["number"] == i]
            for i, name in enumerate(self.names)
        }
        return codes, {
            name: len(categories) - categories.count(None)
            for name, categories in codes.items()
        }

    def _code_tables(self, values_df: DataFrame) -> tuple[dict, dict[str, int]]:
        ranked_df = rank_rows(checkpoint(values_df), ["seen"], by=["number"]).rows
        cardinalities = dict(
            ranked_df.groupBy("number").agg(F.count("value")).collect()
        )
        codes = {
            name: ranked_df.filter(F.col("number") == col_index).select(
                "value", (F.col("rank") - 1).alias("code")
            )
            for col_index, name in enumerate(self.names)
        }
        return codes, {
            name: cardinalities.get(col_index, 0)
            for col_index, name in enumerate(self.names)
        }


@dataclass(eq=False)
class LabelEncoderModel(Fitted):
    """Fitted label encoder with sorted classes. Adds ``label_index`` and ``side``, both null for unseen labels."""

    label_col: str
    classes: list

    def index(self) -> Column:
        """Return the label's zero-based class index."""
        return class_index(self.label_col, self.classes)

    def side(self) -> Column:
        """Return the signed binary label: -1 for the first class in sort order and +1 for all other classes."""
        return F.when(self.index() == 0, -1).when(self.index() > 0, 1)

    def decode(self, index: ColumnOrName) -> Column:
        """Map a class index back to its original label."""
        return class_at(index, self.classes)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({"label_index": self.index(), "side": self.side()})


@dataclass(eq=False)
class LabelEncoder(Learner):
    """Learn the classes of a label column, sorted by its native type so that 2 comes before 10.

    The model stores at most :data:`MAX_CLASSES` classes in a list; use :func:`encode_labels` for more.
    """

    label_col: str = "label"

    def _fit(self, df: DataFrame) -> LabelEncoderModel:
        labels_df = (
            df.select(value_or_null(df, self.label_col).alias("label"))
            .dropna()
            .distinct()
        )
        return LabelEncoderModel(
            self.label_col,
            sorted(
                collect_bounded(labels_df, "classes", MAX_CLASSES)["label"].to_pylist()
            ),
        )


def encode_labels(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``label_index`` and ``side`` as :class:`LabelEncoderModel` does, plus the class label as ``decoded``.

    The classes are ranked and joined as a DataFrame, so there is no cardinality limit.
    """
    labels_df = (
        df.select(value_or_null(df, label_col).alias("decoded")).dropna().distinct()
    )
    ranking = rank_rows(checkpoint(labels_df), ["decoded"])
    label_index = (F.col("rank") - 1).cast("int")
    signed_label = F.when(label_index == 0, -1).otherwise(1)
    classes_df = ranking.rows.select(
        label_index.alias("label_index"), signed_label.alias("side"), "decoded"
    )
    base_df = df.drop(*classes_df.columns)
    if sum(ranking.sizes.values()) <= MAX_CLASSES:
        return base_df.join(
            F.broadcast(classes_df), column(label_col) == F.col("decoded"), "left"
        )
    return salted_join(
        base_df, classes_df, [label_col], ["decoded"], "left", unique=(False, True)
    )
