"""Conversations as training text, from a declarative template.

A template names the strings around each turn, the roles to learn from and which role
may follow which. Its own strings are escaped where they occur inside a text, so
the turns can always be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A turn reads `before_role` role `before_text` text `after_text`.

    The strings around a text begin with a line break, so no text can run into them. `guarded` are
    further control strings that must not appear unescaped. Control strings have two characters or more. `follows` is the state
    machine: the roles allowed after each role, "" being the start.
    """

    before_role: str = "<s>"
    before_text: str = "\n[INST]\n"
    after_text: str = "\n</s>\n"
    guarded: tuple[str, ...] = ("[/INST]",)
    learn: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def controls(self, between: str = "") -> str:
        """Pattern that finds `between` behind the first character of each control string, before any backslashes there."""
        held = {s.strip() for s in (self.before_role, self.before_text, self.after_text, *self.guarded)}
        return "|".join(rf"(?<={re.escape(s[0])}){between}(?=\\*{re.escape(s[1:])})" for s in sorted(held))

    @property
    def turn(self) -> str:
        """Pattern for one turn, with its role and text."""
        return f"(?s){re.escape(self.before_role)}(.*?){re.escape(self.before_text)}(.*?){re.escape(self.after_text)}"


def escape(text: Column, template: Template) -> Column:
    """Break each control string by a backslash behind its first character, one more if it has some there."""
    return F.regexp_replace(text, template.controls(), r"\\")


def unescape(text: Column, template: Template) -> Column:
    return F.regexp_replace(text, template.controls(r"\\"), "")


def _filled(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def _frame(text: Column) -> Column:
    """A segment that the template adds."""
    return F.struct(text.alias("text"), F.lit(False).alias("learn"))


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """(conv_id, valid, segments, formatted) for each conversation in `turns` (conv_id, turn, role, text).

    `segments` holds the text in order, each piece with `learn`: only the texts of learned roles have it.
    `valid` tells whether the roles follow the state machine; other conversations are formatted too.
    Null roles and texts count as empty. Turns with one number are ordered by role and text, and repeated rows stay.
    A conversation becomes one row, so it must fit into a task's memory.
    """
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("turn", _filled("role").alias("role"), _filled("text").alias("text")))).alias("turns"))
    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        _frame(F.concat(F.lit(template.before_role), escape(t["role"], template), F.lit(template.before_text))),
        F.struct(escape(t["text"], template).alias("text"), t["role"].isin(*template.learn).alias("learn")),
        _frame(F.lit(template.after_text)))))
    allowed = F.array(*(F.array(F.lit(a), F.lit(b)) for a, after in template.follows.items() for b in after))
    roles = F.transform("turns", lambda t: t["role"])
    steps = F.zip_with(F.concat(F.array(F.lit("")), F.slice(roles, 1, F.size(roles) - 1)), roles, lambda a, b: F.array(a, b))
    return (ordered.select("conv_id", (F.size(F.array_except(steps, allowed)) == 0).alias("valid"), pieces.alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    roles, texts = (F.regexp_extract_all(formatted, F.lit(template.turn), F.lit(group)) for group in (1, 2))
    return F.zip_with(roles, texts, lambda role, text: F.struct(
        unescape(role, template).alias("role"), unescape(text, template).alias("text")))


def learned_text(segments: Column, template: Template = Template()) -> Column:
    """All text to learn from, in order, without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"], template)), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and describes what can be read back from the result."""
    made = format_conversations(turns).withColumn("read", read_turns(F.col("formatted"))).withColumn("learned", learned_text(F.col("segments")))
    together = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select("conv_id", F.size("read").cast("bigint").alias("n_turns"), F.sha2(together, 256).alias("turns_sha256"),
                       F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"), "valid")
