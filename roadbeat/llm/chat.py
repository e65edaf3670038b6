"""Convert conversations into training examples, one per assistant reply.

Each example contains all turns up to and including the reply, and the loss mask covers only the
reply itself. A turn is formatted as::

    <|im_start|>role
    text<|im_end|>

In roles and texts, ``<|`` is escaped by inserting a backslash between the two characters, even if
backslashes already separate them. Content therefore cannot be mistaken for a special token, and
the escaping is fully reversible. This module uses only DataFrame expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ASSISTANT = "assistant"

_ROLE_NEWLINE_ESCAPE = "<|newline|>"
# Output size is quadratic in conversation length, so long conversations are split across tasks.
_TURNS_PER_BLOCK = 32


def escape(text: Column) -> Column:
    """Escape special token delimiters in the text."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def expand_replies(turns: DataFrame, trained_role: str = ASSISTANT) -> DataFrame:
    """Build training examples from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, ``n_turns``, ``text``, and a loss mask given by the zero-based
    code point offsets ``loss_start`` and ``loss_end`` (exclusive). ``is_complete`` marks the
    example containing the full conversation. If the last turn is not a reply, this is an extra
    example with ``trainable`` false and an empty mask, so no turn is lost. Conversations are
    expanded in the partition that aggregated them, except ``is_long`` ones, which are repartitioned.

    Null roles and texts are treated as empty strings. Rows are sorted by ``turn`` (nulls last),
    role and text, and duplicates count as separate turns. Rows with a null ``conv_id`` form one
    conversation. A conversation must fit in one string because its last example contains all of
    it. Other columns are ignored regardless of name, and empty input produces no examples.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    sort_key = struct(
        isnull("turn").alias("last"), "turn", role.alias("role"), text.alias("text")
    )
    conversations = turns.groupBy("conv_id").agg(
        sort_array(collect_list(sort_key)).alias("turns")
    )
    is_long = size("turns") > _TURNS_PER_BLOCK
    columns = (
        "conv_id",
        size("turns").alias("total"),
        transform("turns", _format_turn),
    )
    short_convs, long_convs = (
        conversations.filter(condition)
        .select(*columns)
        .toDF("conv_id", "total", "turns")
        for condition in (~is_long, is_long)
    )
    short_blocks = short_convs.withColumns({"first": lit(1), "is_long": lit(False)})
    blocks = short_blocks.unionByName(
        _split_into_blocks(long_convs).withColumn("is_long", lit(True))
    )
    prefixes = blocks.withColumn("n_turns", explode(sequence("first", size("turns"))))

    target = element_at("turns", col("n_turns"))
    flagged = prefixes.withColumns(
        {
            "trainable": target["role"] == trained_role,
            "is_complete": expr("n_turns = total"),
        }
    )
    examples = flagged.filter("trainable OR is_complete").select(
        "conv_id",
        col("n_turns").cast("long"),
        array_join(F.slice("turns", 1, col("n_turns"))["written"], "").alias("text"),
        when(col("trainable"), target["text_chars"]).otherwise(0).alias("loss_chars"),
        "trainable",
        "is_complete",
        "is_long",
    )
    loss_end = length("text") - len(TURN_END)
    return examples.select(
        "conv_id",
        "n_turns",
        "text",
        (loss_end - col("loss_chars")).alias("loss_start"),
        loss_end.alias("loss_end"),
        "trainable",
        "is_complete",
        "is_long",
    )


def _split_into_blocks(conversations: DataFrame) -> DataFrame:
    """Return one row per block, with its start index ``first`` and all ``turns`` up to its end."""
    block_start = explode(sequence(lit(1), "total", lit(_TURNS_PER_BLOCK)))
    prefix = F.slice("turns", 1, col("first") + _TURNS_PER_BLOCK - 1)
    blocks = conversations.withColumn("first", block_start).withColumn("turns", prefix)
    return blocks.repartition("conv_id", "first")


def _format_turn(turn: Column) -> Column:
    role = replace(escape(turn["role"]), lit("\n"), lit(_ROLE_NEWLINE_ESCAPE))
    text = escape(turn["text"])
    formatted = concat(lit(TURN_START), role, lit("\n"), text, lit(TURN_END))
    return struct(
        turn["role"].alias("role"),
        formatted.alias("written"),
        length(text).alias("text_chars"),
    )


def parse_turns(example: Column) -> Column:
    """Parse an example's text into an array of turns with ``role`` and ``text`` fields."""
    pattern = r"(?s)<\|im_start\|>(.*?)<\|im_end\|>\n"

    def parse_turn(body: Column) -> Column:
        header = substring_index(body, "\n", 1)
        role = unescape(replace(header, lit(_ROLE_NEWLINE_ESCAPE), lit("\n")))
        text = unescape(substr(body, length(header) + 2))
        return struct(role.alias("role"), text.alias("text"))

    return transform(regexp_extract_all(example, lit(pattern), 1), parse_turn)


def digest_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation checksums and counts to audit examples against their source.

    ``turns_sha256`` hashes the newline-terminated role and text of each of the ``n_turns`` turns.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text within the loss masks, in order.
    ``formatted_chars`` is the total length of all ``n_examples`` examples.
    """
    # Short conversations are already co-located, so aggregating them separately avoids a shuffle.
    return _compute_digests(examples.filter("NOT is_long")).union(
        _compute_digests(examples.filter("is_long"))
    )


def _compute_digests(examples: DataFrame) -> DataFrame:
    loss_text = substr(
        "text", col("loss_start") + 1, col("loss_end") - col("loss_start")
    )
    parsed = examples.select(
        "conv_id",
        struct("n_turns", unescape(loss_text).alias("text")).alias("reply"),
        length("text").alias("chars"),
        when(col("is_complete"), parse_turns(col("text"))).alias("turns"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    totals = parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        array_join(sort_array(collect_list("reply"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return totals.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
