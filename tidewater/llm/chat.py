"""Chat transcripts as single training texts, built by Spark expressions only.

Layout of one formatted conversation::

    <|user|>first text<|&|>second text of the same role<|/|><|assistant|>...<|/|>

Adjacent turns of one role merge into one block, joined by ``<|&|>`` so that
reading back still tells them apart; ``<|/|>`` ends a block.  Roles are URL-encoded,
so no role can look like a control string.  Texts may hold control strings
themselves: wherever ``<``, any number of backslashes and ``|`` follow each
other, one more backslash is put before the ``|``.  An escaped text therefore
never contains ``<|``, and taking the backslash away restores it exactly.

``loss_runs`` is the loss mask in run lengths, one entry per turn: ``skip`` code
points of the formatted text without loss, then ``train`` code points with it.
Only what follows the last run, the final ``<|/|>``, is not covered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JOINT, END = "<|&|>", "<|/|>"
HEAD = r"^<\|([^|]*)\|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_runs``.

    Rows of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) are ordered
    by turn, then role and text, so ties and repeated rows have one order.  A
    NULL text or role counts as empty, a NULL turn comes first, and a NULL
    ``conv_id`` is a conversation of its own.  No rows give no conversations.  A
    conversation becomes one string and so has to fit Spark's limit of 2 GB for a value.
    """
    row = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("text")
    )
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    # Each turn meets the role before it by position, so the work grows with the number of turns alone.
    earlier = F.concat(F.array(F.lit(None).cast("string")), F.slice("turns.role", F.lit(1), F.size("turns") - 1))

    def piece(turn: Column, role_before: Column) -> Column:
        head = F.concat(F.lit("<|"), F.url_encode(turn.role), F.lit("|>"))
        control = (
            F.when(role_before.isNull(), head).when(role_before == turn.role, JOINT).otherwise(F.concat(F.lit(END), head))
        )
        return F.struct(control.alias("control"), turn.text.alias("text"), (turn.role == trained_role).alias("trained"))

    def run(part: Column) -> Column:
        control, text = F.length(part.control), F.length(part.text)
        return F.struct(
            F.when(part.trained, control).otherwise(control + text).alias("skip"),
            F.when(part.trained, text).otherwise(0).alias("train"),
        )

    pieces = chats.select("conv_id", F.zip_with("turns", earlier, piece).alias("pieces"))
    whole = F.array_join(F.transform("pieces", lambda part: F.concat(part.control, part.text)), "")
    return pieces.select(
        "conv_id", F.concat(whole, F.lit(END)).alias("formatted"), F.transform("pieces", run).alias("loss_runs")
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Turns and trained texts as the formatted text and its loss mask give them.

    Adds ``turns``, an array of (role, text) with one entry per original row,
    and ``trained_text``, all text under the mask without its escapes.
    """
    blocks = F.filter(F.split("formatted", r"<\|/\|>"), lambda block: block != "")
    split_blocks = F.transform(blocks, lambda block: F.struct(
        F.url_decode(F.regexp_extract(block, HEAD, 1)).alias("role"),
        F.split(F.regexp_replace(block, HEAD, ""), r"<\|&\|>").alias("texts"),
    ))
    turns = F.flatten(F.transform(split_blocks, lambda block: F.transform(
        block.texts, lambda text: F.struct(block.role.alias("role"), unescaped(text).alias("text"))
    )))
    # Every run begins at a control string, so cutting there spares a count from the start of the text.
    parts = F.split("formatted", r"(?=<\|[&/]\|>)")
    under = F.zip_with(parts, "loss_runs", lambda part, run: unescaped(F.substring(part, run.skip + 1, run.train)))
    return formatted.withColumns({"turns": turns, "trained_text": F.array_join(under, "")})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, read the result back and condense it per conversation."""
    read = read_conversations(format_conversations(turns))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained_text").cast("long").alias("loss_chars"),
        F.sha2("trained_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
