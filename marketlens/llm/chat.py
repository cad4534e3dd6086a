"""Format conversations for fine-tuning and parse formatted text back into turns.

Each conversation is processed by a finite-state machine whose state is the previous role. For each
turn, it validates the role transition against the template and emits the turn's segments, each
with a loss mask flag.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import ColumnOrName, as_column, first_match

# The initial state, before the first turn.
START = None

# Allowed next roles for each state.
DEFAULT_ROLE_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant", "tool"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `opening`, role, `divider`, text, `closing` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of any marker, so message content cannot inject template markers.
    """

    opening: str = "<turn>"
    divider: str = "<says>"
    closing: str = "</turn>"
    transitions: Mapping[str | None, tuple[str, ...]] = field(
        default_factory=DEFAULT_ROLE_TRANSITIONS.copy
    )
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_closing: bool = False

    def __post_init__(self) -> None:
        markers = self._markers
        suffixes = "".join(marker[1:] for marker in markers)
        if any(
            len(m) < 2 or m[0] in suffixes or "\\" in m or "\n" in m for m in markers
        ):
            raise ValueError(
                "a marker's first character may not recur, and none be \\ or a break"
            )
        if any(marker.startswith(other) for marker, other in permutations(markers, 2)):
            raise ValueError("no marker may begin with another")

    def allows(self, state: Column, role: Column) -> Column:
        transitions = self.transitions.items()
        return first_match(
            (
                (state.eqNullSafe(source), role.isin(*targets))
                for source, targets in transitions
            ),
            False,
        )

    def emit(self, role: Column, text: Column) -> Column:
        """Render one turn as an array of (`text`, `loss`) segments."""
        is_learned_role = role.isin(*self.learned_roles)
        header = F.concat(F.lit(self.opening), self._escape(role), F.lit(self.divider))
        segments = [
            (header, F.lit(False)),
            (self._escape(text), is_learned_role),
            (F.lit(self.closing), is_learned_role & F.lit(self.learn_closing)),
            (F.lit("\n"), F.lit(False)),
        ]
        return F.array(
            *(F.struct(t.alias("text"), loss.alias("loss")) for t, loss in segments)
        )

    def read_turns(self, formatted: ColumnOrName) -> Column:
        """Parse formatted text into the original `role` and `text` of each turn."""
        raw_turns = F.split(formatted, re.escape(self.opening))
        delimiter_pattern = f"{re.escape(self.divider)}|{re.escape(self.closing)}"
        fields = F.transform(
            F.filter(raw_turns, lambda t: t != ""),
            lambda t: F.split(t, delimiter_pattern),
        )
        return F.transform(
            fields,
            lambda f: F.struct(
                _unescape(f[0]).alias("role"), _unescape(f[1]).alias("text")
            ),
        )

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.opening, self.divider, self.closing

    def _escape(self, text: Column) -> Column:
        marker_start_patterns = (
            f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in self._markers
        )
        return F.regexp_replace(
            text, "|".join([r"\\", *marker_start_patterns]), r"$0\\"
        )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 512
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role`, `text` into `segments` per `conv_id` and `part`.

    A conversation with turn numbers from 0 to `turns_per_part` - 1 produces one row with `is_whole`
    set. Longer conversations are split across tasks into rows of at most that many turns, to be
    read in ascending `part` order. Turns with an invalid role transition are still formatted, and
    are counted in `n_out_of_order`.

    Null texts and roles are treated as empty. Null turn numbers sort first, and ties are broken by
    role, then text. Duplicate rows are kept as separate turns. Rows with a null id form a single
    conversation. Other columns are ignored.
    """
    turns = turns.select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_part).alias("block"),
        F.lit(True).alias("is_turn"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        "is_turn", "turn", "role", "text"
    )
    turn_states = (
        turns.unionByName(
            _get_preceding_roles(turns, turns_per_part), allowMissingColumns=True
        )
        .withColumn("state", F.lag("role").over(block_window))
        .withColumn("is_whole", F.first("is_turn").over(block_window))
        .filter("is_turn")
        .withColumn("position", F.row_number().over(block_window) - 1)
    )
    rendered_turn = F.struct(
        "position", template.emit(turn_states.role, turn_states.text).alias("segments")
    )
    piece_index = F.floor(turn_states.position / turns_per_part).alias("piece")
    parts = turn_states.groupBy("conv_id", "block", piece_index, "is_whole").agg(
        F.flatten(F.sort_array(F.collect_list(rendered_turn)).segments).alias(
            "segments"
        ),
        F.count_if(~template.allows(turn_states.state, turn_states.role)).alias(
            "n_out_of_order"
        ),
    )
    part = F.struct("block", "piece").alias("part")
    return parts.select("conv_id", part, "is_whole", "segments", "n_out_of_order")


def formatted_text(segments: ColumnOrName) -> Column:
    """Concatenate the segments into the model's input text."""
    return F.array_join(as_column(segments).text, "")


def loss_text(segments: ColumnOrName) -> Column:
    """Return the unescaped text of the segments included in the loss."""
    return _unescape(formatted_text(F.filter(segments, lambda segment: segment.loss)))


def _get_preceding_roles(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return one row per block of a multi-part conversation, with the previous block's last role."""
    blocks = turns.groupBy("conv_id", "block").agg(
        F.max(F.struct("turn", "role")).role.alias("last_role"),
        F.count("*").alias("n_turns"),
    )
    conversation_window = Window.partitionBy("conv_id")
    is_split = (F.count("*").over(conversation_window) > 1) | (
        blocks.n_turns > turns_per_part
    )
    previous_role = F.lag("last_role").over(conversation_window.orderBy("block"))
    return (
        blocks.withColumns({"role": previous_role, "is_split": is_split})
        .filter("is_split")
        .select("conv_id", "block", "role", F.lit(False).alias("is_turn"))
    )


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")
