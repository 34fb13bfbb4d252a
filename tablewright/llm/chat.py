"""Format conversations as training text with a loss mask and parse them back, using only Spark expressions."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Turns per section. Appending to a string copies it, so conversations are formatted in sections to limit copying.
SECTION_TURNS = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``start``, role, ``body``, text, ``end``. Merged turns are delimited by ``separator``.

    The control strings are these four markers plus ``reserved``, the special tokens of common tokenizers. A control
    string inside a role or text is escaped by inserting a backslash after its first character, even if there are
    already backslashes at that position. This makes escaping reversible and leaves all other text unchanged.
    """

    start: str = "<|turn|>"
    body: str = "<|text|>"
    separator: str = "<|more|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        if {control[0] for control in self.controls} & set(
            "".join(control[1:] for control in self.controls)
        ):
            raise ValueError(
                "A character that opens a control string may not occur inside one"
            )
        if any(
            control.startswith(prefix)
            for prefix, control in permutations(self.controls, 2)
        ):
            raise ValueError("No control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.body, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        patterns = [
            rf"\Q{control[0]}\E(?=\\*+\Q{control[1:]}\E)" for control in self.controls
        ]
        return F.regexp_replace(text, "|".join(patterns), r"$0\\")

    def unescape(self, text: Column) -> Column:
        lookarounds = [
            rf"(?<=\Q{control[0]}\E\\)(?=\\*+\Q{control[1:]}\E)"
            for control in self.controls
        ]
        return F.regexp_replace(text, rf"\\(?:{'|'.join(lookarounds)})", "")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one training text per conversation.

    Returns ``conv_id``, ``part``, ``formatted``, ``n_messages`` and ``loss_spans``. Consecutive turns with the same
    role are merged into one message. Spans are zero-based ``(start, length)`` pairs in UTF-8 bytes that cover exactly
    the text of the ``loss_role`` turns. Each conversation must fit in a single output row; set ``turns_per_part``
    to split conversations by turn number into parts that are grouped and formatted independently.

    A null role or text is treated as an empty string. Null turn numbers sort last, ties are broken by role and then
    text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other columns are ignored,
    and empty input produces empty output.
    """
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    grouped_df = turns_df.groupBy("conv_id", part.alias("part")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    empty_spans = F.array().cast("array<struct<start int, length int>>")

    def escape_turn(turn: Column) -> Column:
        return turn.withField("text", template.escape(turn["text"]))

    def append_turn(section: Column, turn: Column) -> Column:
        """Merge the turn into the current message if the roles match; otherwise close it and start a new one."""
        same_role = turn["role"].eqNullSafe(section["role"])
        end_marker = F.when(section["role"].isNull(), "").otherwise(template.end)
        boundary = F.concat(
            end_marker,
            F.lit(template.start),
            template.escape(turn["role"]),
            F.lit(template.body),
        )
        prefix = F.when(same_role, template.separator).otherwise(boundary)
        start = F.octet_length(section["text"]) + F.octet_length(prefix)
        span = F.struct(
            start.alias("start"), F.octet_length(turn["text"]).alias("length")
        )
        spans = F.when(
            turn["role"] == loss_role, F.array_append(section["spans"], span)
        ).otherwise(section["spans"])
        return F.struct(
            turn["role"].alias("role"),
            F.concat(section["text"], prefix, turn["text"]).alias("text"),
            spans.alias("spans"),
            (section["messages"] + (~same_role).cast("int")).alias("messages"),
        )

    def format_section(start_pos: Column) -> Column:
        prev_role = F.get("turns", start_pos - 2)["role"].alias("role")
        initial = F.struct(
            prev_role,
            F.lit("").alias("text"),
            empty_spans.alias("spans"),
            F.lit(0).alias("messages"),
        )
        return F.aggregate(
            F.transform(F.slice("turns", start_pos, SECTION_TURNS), escape_turn),
            initial,
            append_turn,
        )

    def append_spans(acc: Column, section: Column) -> Column:
        shifted = F.transform(
            section["spans"],
            lambda span: span.withField("start", acc["bytes"] + span["start"]),
        )
        n_bytes = acc["bytes"] + F.octet_length(section["text"])
        return F.struct(
            n_bytes.alias("bytes"), F.concat(acc["spans"], shifted).alias("spans")
        )

    section_starts = F.sequence(F.lit(1), F.size("turns"), F.lit(SECTION_TURNS))
    loss_mask = F.aggregate(
        "sections",
        F.struct(F.lit(0).alias("bytes"), empty_spans.alias("spans")),
        append_spans,
    )
    return grouped_df.withColumn(
        "sections", F.transform(section_starts, format_section)
    ).select(
        "conv_id",
        "part",
        F.concat(F.array_join("sections.text", ""), F.lit(template.end)).alias(
            "formatted"
        ),
        F.aggregate(
            "sections.messages", F.lit(0), lambda acc, count: acc + count
        ).alias("n_messages"),
        loss_mask["spans"].alias("loss_spans"),
    )


def parse_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of :func:`format_conversations`, using only the ``formatted`` and ``loss_spans`` columns.

    Adds ``turns``, an array of ``(role, text)`` with merged turns split back out, and ``loss_text``, the concatenated
    text of all loss spans. Both are unescaped.
    """

    def split_turns(message: Column) -> Column:
        texts = F.split(message[1], rf"\Q{template.separator}\E")
        return F.transform(
            texts,
            lambda text: F.struct(
                template.unescape(message[0]).alias("role"),
                template.unescape(text).alias("text"),
            ),
        )

    def extract_loss_texts(utf8_bytes: Column) -> Column:
        return F.transform(
            "loss_spans",
            lambda span: template.unescape(
                F.substring(utf8_bytes, span["start"] + 1, span["length"]).cast(
                    "string"
                )
            ),
        )

    messages = F.regexp_extract_all(
        "formatted", F.lit(rf"(?s)\Q{template.start}\E(.*?)\Q{template.end}\E"), 1
    )
    role_text_pairs = F.transform(
        messages, lambda message: F.split(message, rf"\Q{template.body}\E")
    )
    loss_texts = F.transform(
        F.array(F.col("formatted").cast("binary")), extract_loss_texts
    )[0]
    return formatted_df.withColumns(
        {
            "turns": F.flatten(F.transform(role_text_pairs, split_turns)),
            "loss_text": F.array_join(loss_texts, ""),
        }
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask over the assistant turns."""
    return format_conversations(
        spark.read.parquet(f"{data_dir}/conversations.parquet")
    ).drop("part")
