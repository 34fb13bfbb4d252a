"""Parse raw feed records into posts. All functions support both batch and streaming DataFrames.

A feed has a ``payload`` column with the raw text and an optional ``seq`` column, a unique number in arrival order.
Each payload is parsed once against an explicit schema, and invalid records get a rejection ``reason``.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tablewright.functions.names import column
from tablewright.functions.numeric import prevent_inlining
from tablewright.functions.text import (
    contains_all_words,
    parse_post_instant,
    parse_post_time,
)
from tablewright.sources.tables import parse_ddl_schema

SEQ, PAYLOAD, REASON = "seq", "payload", "reason"
POST_COLUMNS = ("posted_at", "username", "tweet")
POST_DAY_COL = "post_day"
PAYLOAD_END_MARKER = "_end_of_payload"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def normalize_feed(df: DataFrame) -> DataFrame:
    """Select ``payload`` and, if present, ``seq``. The payload falls back to ``value`` or to the only column."""
    candidates = [
        name for name in (PAYLOAD, "value") if name in df.columns
    ] or df.columns
    if len(candidates) > 1 and candidates[0] != PAYLOAD:
        raise ValueError(
            f"Name the column of raw records {PAYLOAD!r} or 'value'; the feed has {df.columns}"
        )
    return df.select(
        *{SEQ} & set(df.columns), column(candidates[0]).cast("string").alias(PAYLOAD)
    )


class _JsonFields:
    """Extracts JSON fields by dotted path. Each is parsed as a variant to preserve its JSON type."""

    def __init__(self, paths: Sequence[str]) -> None:
        self.paths = paths
        self.schema = self._declare([path.split(".") for path in paths]).add(
            PAYLOAD_END_MARKER, "string"
        )

    def _declare(self, paths: list[list[str]]) -> DataType:
        # Variants reject duplicate keys, so parse an object as a variant only if the whole object is requested.
        if [] in paths:
            return VariantType()
        children = {
            name: [path[1:] for path in paths if path[0] == name] for name, *_ in paths
        }
        return StructType(
            [
                StructField(name, self._declare(subpaths))
                for name, subpaths in children.items()
            ]
        )

    def parse(self, feed: DataFrame) -> DataFrame:
        """Add ``_record``, which is null unless the payload is one complete JSON object."""
        # from_json ignores trailing content after the first value. To detect it, wrap the payload in an array and
        # require the next element to be a random sentinel that no payload can forge.
        sentinel = secrets.token_hex(16)
        wrapped = F.concat(
            F.lit("["),
            F.col(PAYLOAD),
            F.lit(f',{{"{PAYLOAD_END_MARKER}":"{sentinel}"}}]'),
        )

        def parse_payload(schema: StructType) -> Column:
            parsed = F.array(
                F.from_json(wrapped, ArrayType(schema), STRICT_JSON_OPTIONS)
            )
            return F.transform(
                parsed,
                lambda arr: F.when(
                    F.get(arr, 1)[PAYLOAD_END_MARKER] == sentinel, F.get(arr, 0)
                ),
            )[0]

        # Malformed JSON inside a declared field can parse as null, so recheck the syntax only if a field is null.
        has_null_field = reduce(
            or_, [self._variant(path)[0].isNull() for path in self.paths]
        )
        is_malformed = (
            F.isnotnull("_record")
            & has_null_field
            & parse_payload(StructType([self.schema[PAYLOAD_END_MARKER]])).isNull()
        )
        parsed_df = feed.withColumn(
            "_record", prevent_inlining(parse_payload(self.schema))
        )
        return parsed_df.withColumn(
            "_record", prevent_inlining(F.when(~is_malformed, F.col("_record")))
        )

    def _variant(self, path: str) -> tuple[Column, list[str]]:
        """Return the variant in ``_record`` that contains a field, and the field's remaining path within it."""
        field = F.col("_record")
        schema = self.schema
        keys = path.split(".")
        while isinstance(schema, StructType):
            field = field[keys[0]]
            schema = schema[keys[0]].dataType
            keys = keys[1:]
        return field, keys

    def value(self, path: str, data_type: str) -> Column:
        """Return a field of ``_record`` cast to ``data_type``, or null if it is missing or the cast fails."""
        variant, keys = self._variant(path)
        return F.try_variant_get(
            variant, "$" + "".join(f'["{key}"]' for key in keys), data_type
        )

    def text(self, path: str) -> Column:
        """Return a field only if it is a JSON string. Any JSON value casts to string, but only strings to binary."""
        return self.value(path, "binary").cast("string")


def _get_parse_failure_reason() -> Column:
    is_blank = F.coalesce(F.col(PAYLOAD), F.lit("")).rlike(r"\A[ \t\r\n]*+\z")
    return F.when(
        F.isnull("_record"), F.when(is_blank, "blank").otherwise("not_object")
    )


def parse_posts(feed: DataFrame) -> DataFrame:
    """Add ``posted_at`` in UTC, ``username``, ``tweet`` and ``reason``, which is null for a valid post.

    Rejection reasons, in order of precedence: 'blank', 'not_object', 'missing_field' (``text``,
    ``created_at`` or ``user.screen_name`` is missing or not a string) and 'bad_time'.
    """
    aliases = {"created_at": "_time", "user.screen_name": "username", "text": "tweet"}
    fields = _JsonFields(list(aliases))
    text_fields = F.struct(
        *[fields.text(path).alias(name) for path, name in aliases.items()]
    )
    parsed_df = fields.parse(feed).select("*", F.inline(F.array(text_fields)))
    is_incomplete = F.isnull("_time") | F.isnull("username") | F.isnull("tweet")
    reason = (
        _get_parse_failure_reason()
        .when(is_incomplete, "missing_field")
        .when(F.isnull("posted_at"), "bad_time")
    )
    timestamped_df = parsed_df.withColumn(
        "posted_at", prevent_inlining(parse_post_time("_time"))
    )
    return timestamped_df.withColumn(REASON, reason).drop("_record", "_time")


@dataclass(frozen=True)
class FieldMapping:
    """Maps JSON fields to the columns of a DDL schema by position.

    Nested fields use dotted paths, such as 'user.screen_name'. A field that is missing or cannot be cast to
    its column's type becomes null; if that column is ``required``, the record is malformed instead.
    """

    fields: Sequence[str]
    columns: str
    required: Sequence[str] = ()

    def __post_init__(self) -> None:
        names = parse_ddl_schema(self.columns).names if self.columns else []
        if not names or len(names) != len(self.fields):
            raise ValueError(
                f"Every field needs one column and the reverse, but got {list(self.fields)} and {names}"
            )
        if unknown := set(self.required) - set(names):
            raise ValueError(f"The required columns {sorted(unknown)} are not declared")
        if reserved := {SEQ, PAYLOAD, REASON} & set(names):
            raise ValueError(f"The column names {sorted(reserved)} belong to the feed")


def _cast_field(fields: _JsonFields, path: str, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampNTZType):
        return parse_post_time(fields.text(path))
    if isinstance(data_type, TimestampType):
        return parse_post_instant(fields.text(path))
    if isinstance(data_type, IntegralType):
        # Cast via string so that 1.5 and true become null instead of being coerced to 1.
        return fields.value(path, "string").try_cast(data_type)
    return fields.value(path, data_type.simpleString())


def project_fields(
    feed: DataFrame, mapping: FieldMapping, text_col: str | None = None
) -> DataFrame:
    """Add the mapped columns, and a ``reason`` for records that are not JSON objects or lack a required field.

    ``text_col`` names an extra column for the record's top-level text, used for phrase matching.
    """
    schema = parse_ddl_schema(mapping.columns)
    fields = _JsonFields([*mapping.fields, "text"] if text_col else mapping.fields)
    values = [
        _cast_field(fields, path, col.dataType).alias(col.name)
        for path, col in zip(mapping.fields, schema)
    ]
    if text_col:
        values.append(fields.text("text").alias(text_col))
    parsed_df = fields.parse(feed.drop(*schema.names))
    is_incomplete = reduce(
        or_, [column(name).isNull() for name in mapping.required], F.lit(False)
    )
    reason = _get_parse_failure_reason().when(is_incomplete, "missing_field")
    return (
        parsed_df.select("*", F.inline(F.array(F.struct(*values))))
        .withColumn(REASON, reason)
        .drop("_record")
    )


def matches_any_phrase(text_col: str, phrases: Sequence[str] | None) -> Column:
    """Return whether the text contains all words of any tracked phrase. Always true if ``phrases`` is None."""
    if phrases is None:
        return F.lit(True)
    return F.coalesce(
        reduce(or_, [contains_all_words(text_col, p) for p in phrases], F.lit(False)),
        F.lit(False),
    )


def explode_matching_phrases(posts: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Explode the valid posts from :func:`parse_posts` into one row per matching ``phrase``."""
    matches = [
        F.when(contains_all_words("tweet", phrase), phrase)
        for phrase in dict.fromkeys(phrases)
    ]
    return (
        posts.filter(F.isnull(REASON))
        .withColumn("phrase", F.explode(F.array(*matches)))
        .dropna(subset="phrase")
    )
