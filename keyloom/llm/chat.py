"""Format conversations as training text. A template defines a state machine over roles and each state's output.

Turns are rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Null text is treated
as empty, and rows with a null ``conv_id`` form one conversation. Empty input yields empty output.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.corpus import text_or_empty
from keyloom.operators.relational import null_safe_join

# The Unicode escape symbol, rare in real text. Followed by 0 it is a literal; followed by 1 it escapes a marker.
ESCAPE = "␛"

# The state machine starts in state 0 and enters state n after a turn of the template's n-th role.
_START, _REJECTED = 0, -1

_OUTPUT_COLUMNS = ("valid", "error_turn", "segments", "formatted")


@dataclass(frozen=True)
class Role:
    """A role's turn markers, allowed next roles, and loss mask flags for its text and closing marker."""

    opening: str
    closing: str
    followed_by: tuple[str, ...]
    may_end: bool = True
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format defined by its ``roles``, the roles allowed ``first``, and the start marker ``begin``.

    Turns with an unknown or null role are rendered with the three ``other`` markers around the role and text.
    """

    roles: Mapping[str, Role]
    first: tuple[str, ...]
    begin: str
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")

    def __post_init__(self) -> None:
        if unknown_roles := set(self.first).union(
            *(role.followed_by for role in self.roles.values())
        ) - set(self.roles):
            raise ValueError(
                f"The template does not define the roles {sorted(unknown_roles)}"
            )
        opening_markers = [
            self.begin,
            self.other[0],
            *(role.opening for role in self.roles.values()),
        ]
        if len(set(opening_markers)) < len(opening_markers):
            raise ValueError("Every role needs an opening marker of its own")
        for marker, other_marker in product(self.markers, repeat=2):
            overlaps = any(
                other_marker.startswith(marker[i:]) for i in range(1, len(marker))
            )
            if (
                len(marker) < 2
                or marker[0] in "01"
                or ESCAPE in marker
                or overlaps
                or other_marker != marker in other_marker
            ):
                raise ValueError(
                    f"The marker {marker!r} could not be told apart from text or other markers"
                )

    @property
    def markers(self) -> list[str]:
        """All distinct control strings in the template."""
        role_markers = [
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        ]
        return list(dict.fromkeys([self.begin, *role_markers, *self.other]))

    def format(self, turns: DataFrame) -> DataFrame:
        """Return ``conv_id``, the ``validate`` columns, ``segments`` and ``formatted`` text for each conversation.

        Invalid conversations are also formatted. Turns are sorted by ``turn`` (nulls last), then by role and
        text. Duplicate rows are preserved. Use ``format_blocks`` for conversations too large for a single value.
        """
        validated_df = _collect_turns(turns).join(self._validate(turns), "key")
        return self._written(validated_df, F.lit(True)).select(
            "key.conv_id", *_OUTPUT_COLUMNS
        )

    def format_blocks(self, turns: DataFrame, block_turns: int = 1024) -> DataFrame:
        """Format one row per ``block`` of ``block_turns`` turn numbers, so no task holds a whole conversation.

        Concatenating the rows in ``block`` order, with the null block of unnumbered turns last, reproduces
        the output of ``format``. Each row includes the validation result for its whole conversation.
        """
        blocks_df = _collect_turns(
            turns, _block_index(F.col("turn").cast("long"), block_turns)
        )
        validated_df = null_safe_join(
            blocks_df, self._validate(turns, block_turns), ["key"], "inner"
        )
        return self._written(validated_df, F.expr("block <=> first_block")).select(
            "key.conv_id", "block", *_OUTPUT_COLUMNS
        )

    def segments(self, turns: DataFrame) -> DataFrame:
        """Return ``conv_id``, ``turn``, ``position``, ``text`` and ``loss`` per turn segment, without a shuffle."""
        exploded = F.posexplode(self._emit(turns["role"], text_or_empty(turns))).alias(
            "position", "segment"
        )
        return turns.select("conv_id", "turn", exploded).select(
            "conv_id", "turn", "position", "segment.*"
        )

    def validate(self, turns: DataFrame, block_turns: int = 1024) -> DataFrame:
        """Return ``conv_id``, ``valid`` and, if validation fails, the ``error_turn`` for each conversation.

        Validation fails at the first unknown or out-of-order role, null or duplicate turn number, or final
        turn whose role cannot end a conversation. Gaps in turn numbers are allowed.
        """
        return self._validate(turns, block_turns).select(
            "key.conv_id", "valid", "error_turn"
        )

    def escape(self, text: Column) -> Column:
        """Escape every marker in the text by inserting an escape sequence after its first character."""
        first_chars = "".join({re.escape(marker[0]) for marker in self.markers})
        escaped = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE + "0"))
        return F.regexp_replace(
            escaped, f"(?s)(?=[{first_chars}])(?={self._any_marker}).", f"$0{ESCAPE}1"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        """Restore the original text from the output of ``escape``."""
        return F.replace(
            F.replace(text, F.lit(ESCAPE + "1")), F.lit(ESCAPE + "0"), F.lit(ESCAPE)
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into each turn's ``role`` and ``text``. A null role is parsed as an empty string."""
        delimiters = [(role.opening, role.closing) for role in self.roles.values()] + [
            self.other[::2]
        ]
        turn_pattern = "|".join(
            f"{re.escape(opening)}.*?{re.escape(closing)}"
            for opening, closing in delimiters
        )

        def parse_turn(formatted_turn: Column) -> Column:
            fields = F.split(formatted_turn, self._any_marker)
            role_matches = [
                F.when(formatted_turn.startswith(role.opening), name)
                for name, role in self.roles.items()
            ]
            text = self.unescape(F.element_at(fields, -2))
            return F.struct(
                F.coalesce(*role_matches, self.unescape(fields[1])).alias("role"),
                text.alias("text"),
            )

        return F.transform(
            F.regexp_extract_all(formatted, F.lit(f"(?s){turn_pattern}"), 0), parse_turn
        )

    @property
    def _any_marker(self) -> str:
        return "|".join(map(re.escape, self.markers))

    def _state_of(self, role: Column) -> Column:
        """Return the state for a role, or 0 if the role is unknown."""
        return F.coalesce(
            F.array_position(F.lit(list(self.roles)), role), F.lit(0)
        ).cast("int")

    def _emit(self, role: Column, text: Column) -> Column:
        """Build a turn's three segments: opening marker, escaped text and closing marker."""
        fallback_opening = F.concat(
            F.lit(self.other[0]),
            self.escape(F.coalesce(role, F.lit(""))),
            F.lit(self.other[1]),
        )
        role_specs = [Role("", self.other[2], ()), *self.roles.values()]
        state = self._state_of(role)
        opening, closing, loss, closing_loss = (
            F.lit([getattr(spec, name) for spec in role_specs])[state]
            for name in ("opening", "closing", "loss", "closing_loss")
        )
        opening = F.when(state == 0, fallback_opening).otherwise(opening)
        return F.array(
            _segment(opening),
            _segment(self.escape(text), loss),
            _segment(closing, closing_loss),
        )

    def _written(self, grouped_df: DataFrame, is_start: Column) -> DataFrame:
        """Render ``turns`` as ``segments`` and ``formatted``, prepending the start marker where ``is_start``."""
        turn_segments = F.flatten(
            F.transform("turns", lambda turn: self._emit(turn["role"], turn["text"]))
        )
        segments = F.concat(
            F.when(is_start, F.array(_segment(self.begin))).otherwise(F.array()),
            turn_segments,
        )
        return grouped_df.withColumn("segments", segments).withColumn(
            "formatted", F.array_join("segments.text", "")
        )

    def _validate(self, turns: DataFrame, block_turns: int = 1024) -> DataFrame:
        """Run the state machine on each block of turns from every state, then compose the results in order.

        This distributes validation of arbitrarily long conversations, so no single task holds all their turns.
        """
        successors = [self.first, *(role.followed_by for role in self.roles.values())]
        transitions = F.lit(
            [[False, *(name in names for name in self.roles)] for names in successors]
        )

        def advance_unless_rejected(acc: Column, next_state: Column) -> Column:
            return F.when(acc["state"] == _REJECTED, acc).otherwise(next_state)

        def apply_turn(acc: Column, turn: Column) -> Column:
            state = F.when(
                transitions[acc["state"]][turn["state"]], turn["state"]
            ).otherwise(_REJECTED)
            return advance_unless_rejected(acc, _state_struct(state, turn["turn"]))

        def apply_block(acc: Column, block: Column) -> Column:
            return advance_unless_rejected(acc, block["outcomes"][acc["state"]])

        turn_state = F.when(
            F.count("turn") == 1, F.max(self._state_of(F.col("role")))
        ).otherwise(0)
        states_df = turns.groupBy(
            _conversation_key(), F.col("turn").cast("long").alias("number")
        ).agg(turn_state.alias("state"))
        blocks_df = states_df.groupBy(
            "key", _block_index(F.col("number"), block_turns)
        ).agg(
            F.sort_array(
                F.collect_list(F.struct(F.col("number").alias("turn"), "state"))
            ).alias("said")
        )
        outcomes = F.array(
            *[
                F.aggregate("said", _state_struct(state), apply_turn)
                for state in range(len(successors))
            ]
        )
        block = F.struct(
            F.isnull("block").alias("unnumbered"), "block", outcomes.alias("outcomes")
        )
        final_states_df = blocks_df.groupBy("key").agg(
            F.aggregate(
                F.sort_array(F.collect_list(block)), _state_struct(_START), apply_block
            ).alias("end"),
            F.min("block").alias("first_block"),
        )
        is_valid = F.col("end.state").isin(
            [state for state, role in enumerate(self.roles.values(), 1) if role.may_end]
        )
        return final_states_df.withColumns(
            {"valid": is_valid, "error_turn": F.when(~is_valid, F.col("end.turn"))}
        ).drop("end")


def _conversation_key() -> Column:
    """Wrap ``conv_id`` in a struct to make a null-safe join key."""
    return F.struct("conv_id").alias("key")


def _block_index(turn_number: Column, block_turns: int) -> Column:
    return F.floor(turn_number / block_turns).alias("block")


def _collect_turns(turns: DataFrame, *block_cols: Column) -> DataFrame:
    """Collect a sorted ``turns`` array per conversation, or per block if ``block_cols`` are given."""
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        "role",
        text_or_empty(turns).alias("text"),
    )
    return turns.groupBy(_conversation_key(), *block_cols).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )


def _segment(text: Column | str, loss: Column | bool = False) -> Column:
    return F.struct(F.lit(text).alias("text"), F.lit(loss).alias("loss"))


def _state_struct(state: Column | int, turn: Column | None = None) -> Column:
    return F.struct(F.lit(state).alias("state"), F.lit(turn).cast("long").alias("turn"))


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", followed_by=("user",), may_end=False),
        "user": Role("[INST]", "[/INST]", followed_by=("assistant",)),
        "assistant": Role("[REPLY]", "</s>", followed_by=("user",), loss=True),
    },
    first=("system", "user"),
    begin="<s>",
)
