"""Fit reusable cleaning rules that transform raw data into model-ready features and a target."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import column, columns
from tablewright.functions.text import days_before, extract_number, parse_number
from tablewright.operators import cleaning
from tablewright.operators.encoding import OneHotEncoder, OneHotModel
from tablewright.runtime import run_concurrently
from tablewright.sources.workspace import checkpoint
from tablewright.stages import Fitted, Learner

LABEL = "label"


@dataclass(eq=False)
class CleaningRules(Fitted):
    """A fitted model whose fixed columns, levels and as-of date give consistent features in batch and streaming.

    ``transform`` drops duplicate and sparse rows and returns the id, the features and ``label``. On streaming
    input it is stateless and does not deduplicate; use ``streaming.distinct.append_cleaned`` for that.
    """

    id_col: str
    target: str
    how: str
    min_filled: int | None
    source_types: dict[str, str]
    unchanged: list[str]
    dates: list[str]
    as_of: datetime
    one_hot: OneHotModel
    numeric_text: list[str]
    embedded_numbers: list[str]
    number_position: int

    def reduce_rows(self, df: DataFrame) -> DataFrame:
        """Drop sparse rows. For batch input, also deduplicate and select only the id and required source columns."""
        data_cols = [name for name in df.columns if name != self.id_col]
        filtered_df = cleaning.drop_sparse_rows(
            df, data_cols, self.how, self.min_filled
        )
        if df.isStreaming:
            filtered_df = cleaning.nan_to_null(filtered_df)
        else:
            filtered_df = cleaning.drop_duplicates(
                filtered_df, self.id_col, keep=list(self.source_types)
            )
        return filtered_df

    def derive_features(self, df: DataFrame) -> DataFrame:
        """Select the id, features and label in a single projection. Missing source columns are treated as null."""
        missing_cols = {
            name: F.lit(None).cast(dtype)
            for name, dtype in self.source_types.items()
            if name not in df.columns
        }
        return df.withColumns(missing_cols).select(
            *columns([self.id_col, *self.unchanged]),
            *[days_before(name, self.as_of).alias(name) for name in self.dates],
            *self.one_hot.indicator_columns(),
            *[parse_number(name).alias(name) for name in self.numeric_text],
            *[
                extract_number(name, self.number_position).alias(name)
                for name in self.embedded_numbers
            ],
            column(self.target).alias(LABEL),
        )

    def split_target(self, cleaned_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the cleaned data into feature and target DataFrames, both keyed by the id."""
        return cleaned_df.drop(LABEL), cleaned_df.select(column(self.id_col), LABEL)

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.derive_features(self.reduce_rows(df))


@dataclass(eq=False)
class TableCleaner(Learner):
    """Fit :class:`CleaningRules` on a DataFrame whose rows are identified and ordered by ``id_col``.

    Numeric, declared categorical and date columns are inferred from the schema. Explicitly assigned roles
    take precedence, and columns with no role are dropped.

    Attributes:
        categorical: Columns to pass through unchanged, in addition to those marked categorical in the schema.
        dates: Columns to convert to days before ``as_of``. Defaults to all date and timestamp columns.
        as_of: Reference time for date features. Defaults to the time of fitting, in UTC.
        one_hot: Columns to one-hot encode if they have fewer than ``max_categories`` distinct values.
        numeric_text: String columns to parse as numbers.
        embedded_numbers: String columns from which to extract the number at ``number_position``.
        how, min_filled: Threshold for dropping sparse rows, then columns; see ``cleaning.resolve_min_non_null``.
        drop_target: Whether to exclude the target, and anything derived from it, from the features.
    """

    id_col: str
    target: str
    categorical: Sequence[str] = ()
    dates: Sequence[str] | None = None
    as_of: datetime | None = None
    one_hot: Sequence[str] = ()
    max_categories: int = 5
    normalize_levels: bool = False
    drop_first_level: bool = True
    numeric_text: Sequence[str] = ()
    embedded_numbers: Sequence[str] = ()
    number_position: int = 0
    how: str = "all"
    min_filled: int | None = None
    drop_target: bool = True

    def _roles(self, df: DataFrame) -> dict[str, list[str]]:
        explicit_roles = {
            "categorical": self.categorical,
            "one_hot": self.one_hot,
            "numeric_text": self.numeric_text,
            "embedded_numbers": self.embedded_numbers,
        }
        role_counts = Counter(
            name for names in explicit_roles.values() for name in names
        )
        if missing_cols := {
            self.id_col,
            self.target,
            *role_counts,
            *(self.dates or ()),
        } - set(df.columns):
            raise ValueError(f"The table has no column {sorted(missing_cols)}")
        if conflicting_cols := [
            name for name, count in role_counts.items() if count > 1
        ]:
            raise ValueError(f"A column can have only one role: {conflicting_cols}")

        categorical_cols = {
            *self.categorical,
            *(
                name
                for name in cleaning.categorical_columns(df)
                if name not in role_counts
            ),
        }
        datetime_cols = [
            name
            for name in cleaning.columns_of_type(df, cleaning.TIME_TYPES)
            if name not in role_counts
        ]
        roles = explicit_roles | {
            "numeric": [
                name for name in cleaning.columns_of_type(df) if name not in role_counts
            ],
            "categorical": [name for name in df.columns if name in categorical_cols],
            "dates": [
                name
                for name in datetime_cols
                if self.dates is None or name in self.dates
            ],
        }
        excluded_cols = (
            {self.id_col, self.target} if self.drop_target else {self.id_col}
        )
        return {
            role: [name for name in names if name not in excluded_cols]
            for role, names in roles.items()
        }

    def _fit(self, df: DataFrame) -> CleaningRules:
        roles = self._roles(df)
        candidate_cols = [name for names in roles.values() for name in names]
        if LABEL in map(str.lower, candidate_cols):
            raise ValueError(
                f"Rename the feature {LABEL!r}; the target is returned under that name"
            )

        training_df = df
        # With the default threshold, dropping rows affects neither the selected columns nor their levels.
        if (self.how, self.min_filled) != ("all", None):
            data_cols = [name for name in df.columns if name != self.id_col]
            training_df = cleaning.drop_sparse_rows(
                df, data_cols, self.how, self.min_filled
            )
            training_df = checkpoint(
                cleaning.drop_duplicates(training_df, self.id_col, keep=candidate_cols)
            )
        encoder = OneHotEncoder(
            roles["one_hot"],
            self.max_categories,
            self.normalize_levels,
            self.drop_first_level,
        )
        (n_rows, non_null_counts), one_hot = run_concurrently(
            df.sparkSession,
            lambda: cleaning.count_filled(training_df, candidate_cols),
            lambda: encoder.fit(training_df),
        )

        min_non_null = cleaning.resolve_min_non_null(self.how, self.min_filled, n_rows)
        selected_cols = {
            role: [name for name in names if non_null_counts[name] >= min_non_null]
            for role, names in roles.items()
        }
        selected_cols["one_hot"] = [
            name for name in selected_cols["one_hot"] if name in one_hot.levels
        ]
        source_cols = {
            self.target,
            *(name for names in selected_cols.values() for name in names),
        }
        return CleaningRules(
            id_col=self.id_col,
            target=self.target,
            how=self.how,
            min_filled=self.min_filled,
            source_types={
                name: dtype for name, dtype in df.dtypes if name in source_cols
            },
            unchanged=selected_cols["numeric"] + selected_cols["categorical"],
            dates=selected_cols["dates"],
            as_of=self.as_of or datetime.now(UTC).replace(tzinfo=None),
            one_hot=OneHotModel(
                {name: one_hot.levels[name] for name in selected_cols["one_hot"]},
                one_hot.skipped,
                one_hot.normalize,
            ),
            numeric_text=selected_cols["numeric_text"],
            embedded_numbers=selected_cols["embedded_numbers"],
            number_position=self.number_position,
        )
