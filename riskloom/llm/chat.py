"""Format conversations as training text with a loss flag on every segment.

A template declares the marks around a turn, the roles whose text is learned
and a finite-state machine over roles that says which turn orders are valid.
Everything is a column expression: conversations never leave the JVM.

Control strings inside a text or role are escaped, so that only the template
writes marks: ``&`` becomes ``&amp;`` and the control string number *i* becomes
``&i;``.  ``unescape`` restores the text exactly.

Defined results: null texts and roles are empty strings; rows with equal turn
numbers follow the order of role and text, and repeated rows are repeated
turns; null is a conversation id of its own; an invalid order of roles is
formatted too and marked ``valid = false``; an empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    open_turn: str = "<|im_start|>"
    after_role: str = "\n"
    close_turn: str = "<|im_end|>\n"
    learned_roles: tuple[str, ...] = ("assistant",)
    #: Marks of this template and of other common chat formats.
    control_strings: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
                                        "<<SYS>>", "<</SYS>>")
    #: (state, role) -> next state; a missing pair is an invalid turn.
    transitions: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "asked to begin", ("start", "user"): "question", ("asked to begin", "user"): "question",
        ("question", "assistant"): "answer", ("answer", "user"): "question",
    })
    accepting: tuple[str, ...] = ("answer",)


CHAT_TEMPLATE = ChatTemplate()


def escape(text: Column, template: ChatTemplate = CHAT_TEMPLATE) -> Column:
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for i, control in enumerate(template.control_strings):
        text = F.replace(text, F.lit(control), F.lit(f"&{i};"))
    return text


def unescape(text: Column, template: ChatTemplate = CHAT_TEMPLATE) -> Column:
    for i, control in enumerate(template.control_strings):
        text = F.replace(text, F.lit(f"&{i};"), F.lit(control))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def _escape_role(role: Column, template: ChatTemplate) -> Column:
    return F.replace(escape(role, template), F.lit(template.after_role), F.lit("&role;"))


def _unescape_role(role: Column, template: ChatTemplate) -> Column:
    return unescape(F.replace(role, F.lit("&role;"), F.lit(template.after_role)), template)


def format_conversations(turns: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """One row per conversation: ``conv_id, valid, segments, formatted``.

    ``turns`` needs ``conv_id, turn, role, text``.  ``segments`` is an array
    of ``(text, loss)``; ``formatted`` is their texts joined.
    """
    empty = F.lit("")
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))).alias("turns"))
    moves = F.create_map(*[F.lit(x) for (state, role), to in template.transitions.items() for x in (f"{state}\n{role}", to)])
    end = F.aggregate("turns", F.lit("start"),
                      lambda state, turn: F.coalesce(F.try_element_at(moves, F.concat(state, F.lit("\n"), turn.role)), F.lit("invalid")))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda turn: F.array(
        segment(F.concat(F.lit(template.open_turn), _escape_role(turn.role, template), F.lit(template.after_role)), F.lit(False)),
        segment(escape(turn.text, template), turn.role.isin(*template.learned_roles)),
        segment(F.lit(template.close_turn), F.lit(False)))))
    return (ordered.select("conv_id", end.isin(*template.accepting).alias("valid"), segments.alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), "")))


def read_turns(formatted: Column, template: ChatTemplate = CHAT_TEMPLATE) -> Column:
    """The array of ``(role, text)`` that a formatted conversation holds."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, template.after_role, 1)
        start = F.length(role) + len(template.after_role) + 1
        text = F.substr(piece, start, F.length(piece) - start + 1 - len(template.close_turn))
        return F.struct(_unescape_role(role, template).alias("role"), unescape(text, template).alias("text"))

    pieces = F.split(formatted, "\\Q" + template.open_turn + "\\E", -1)
    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """Format every conversation, read it back from the formatted text, and digest what was read."""
    formatted = format_conversations(turns, template)
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text, template)), "")
    back = formatted.select("conv_id", "valid", read_turns(F.col("formatted"), template).alias("turns"), learned.alias("learned"),
                            F.length("formatted").cast("long").alias("formatted_chars"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       "formatted_chars", "valid")
