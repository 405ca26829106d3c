"""Format conversations for fine-tuning with a finite-state machine over their roles.

A chat template defines the state machine: each role's markers, whether its text counts towards the
loss, and which roles are allowed in each state. Every turn emits segments with a loss flag, and a
conversation is valid if it ends in an accepting state. Markers inside a text are escaped, so no
text can inject a turn, and :func:`parse_turns` recovers the input exactly.

Long conversations are split into parts by turn number. Each part is evaluated from every state, and
only the resulting small transition maps are composed, section by section. No task therefore needs a
whole conversation, and the texts are shuffled once. A conversation with too many duplicate turn
numbers to split is sorted and renumbered first.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    isnull,
    lit,
    map_from_arrays,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from fareloom.llm.frames import broadcast_if_small, text_or_empty
from fareloom.llm.ordering import with_ordered_id
from fareloom.workspace import materialize_as_parquet

ESCAPE = "\\"
TURNS_PER_PART = 256
MAX_ROWS_PER_PART = 1024
PARTS_PER_SECTION = 4096
START, REJECTED = "start", "rejected"


@dataclass(frozen=True)
class Role:
    """A role's turn markers, and whether its text and closing marker count towards the loss."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class Template:
    """Chat template in which ``transitions[state][role]`` gives the next state.

    The initial state is ``start``, and an undefined transition rejects the conversation. A role not
    in ``roles`` uses the ``other`` markers, with its name written out and ended by ``name_end``.
    """

    roles: Mapping[str, Role]
    transitions: Mapping[str, Mapping[str, str]]
    accepting: tuple[str, ...]
    beginning: str = "<s>"
    other: Role = Role("[ROLE]", "[/ROLE]")
    name_end: str = "[SAYS]"

    def __post_init__(self) -> None:
        openings = [role.opening for role in (*self.roles.values(), self.other)]
        if any(self.markers.count(opening) > 1 for opening in openings):
            raise ValueError("every role needs an opening that marks nothing else")
        for first, second in product(self.markers, repeat=2):
            overlap = any(second.startswith(first[n:]) for n in range(1, len(first)))
            if (
                len(first) < 2
                or ESCAPE in first
                or overlap
                or first != second
                and first in second
            ):
                raise ValueError(
                    f"the markers {first!r} and {second!r} cannot be read back safely"
                )

    @property
    def markers(self) -> list[str]:
        """All control strings used by the template."""
        roles = *self.roles.values(), self.other
        role_markers = [
            marker for role in roles for marker in (role.opening, role.closing)
        ]
        return [self.beginning, self.name_end, *role_markers]


INSTRUCT = Template(
    roles={
        "system": Role("[SYS]", "[/SYS]"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("[ANSWER]", "</s>", loss=True),
    },
    transitions={
        START: {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    accepting=("answered",),
)


def format_parts(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Return ``n_parts`` and the ``segments`` (text, loss flag) for each ``conv_id`` and ``part``.

    ``valid`` flags whether the whole conversation follows the template's role order; invalid ones
    are still formatted. The input columns are ``conv_id``, ``turn``, ``role`` and ``text``.

    Null texts and roles are treated as empty, and texts are never truncated. Null turn numbers sort
    last, ties are broken by role and then text, and duplicate rows are kept as separate turns. Rows
    with a null ``conv_id`` form one conversation. Empty input returns no rows.
    """
    role = coalesce("role", lit("")).alias("role")
    turns, max_abs_part = _normalise_turn_numbers(
        turns.select("conv_id", "turn", role, text_or_empty().alias("text"))
    )
    sort_keys = isnull("turn").alias("unnumbered"), "turn", "role"
    parts = turns.withColumn("place", struct("conv_id", _part_index())).groupBy("place")

    def collect_turns(*fields: Column | str) -> DataFrame:
        return parts.agg(sort_array(collect_list(struct(*fields))).alias("turns"))

    segments = flatten(
        transform("turns", lambda turn: _build_turn_segments(turn, template))
    )
    with_bos = array_prepend(segments, _build_segment(lit(template.beginning), False))
    segments = when(col("is_first"), with_bos).otherwise(segments).alias("segments")
    validated = collect_turns(*sort_keys, "text").join(
        _validate_conversations(collect_turns(*sort_keys), max_abs_part, template),
        "place",
    )
    return validated.select("place.*", "n_parts", "valid", segments)


def format_conversations(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Return one example per conversation: ``conv_id``, ``valid``, ``segments`` and ``text``.

    Use :func:`format_parts` if a conversation may be too long for one row.
    """
    parts = format_parts(turns, template)
    merged_segments = flatten(_collect_sorted_by_part("segments")["segments"]).alias(
        "segments"
    )
    multipart = (
        parts.filter("n_parts > 1").groupBy("conv_id", "valid").agg(merged_segments)
    )
    conversations = (
        parts.filter("n_parts = 1").select(multipart.columns).union(multipart)
    )
    return conversations.withColumn("text", array_join("segments.text", ""))


def parse_turns(formatted: Column, template: Template = INSTRUCT) -> Column:
    """Parse a formatted conversation, or one part of it, into each turn's ``role`` and ``text``."""
    openings = [role.opening for role in (*template.roles.values(), template.other)]

    def parse_turn(turn: Column) -> Column:
        fields = transform(split(turn, _marker_pattern(template.markers)), unescape)
        parsed = struct(fields[1].alias("role"), fields[2].alias("text"))
        for name, role in template.roles.items():
            known_role_turn = struct(lit(name).alias("role"), fields[1].alias("text"))
            parsed = when(turn.startswith(role.opening), known_role_turn).otherwise(
                parsed
            )
        return parsed

    chunks = split(formatted, f"(?={_marker_pattern(openings)})")
    turns = F.filter(
        chunks, lambda chunk: chunk.rlike(f"^(?:{_marker_pattern(openings)})")
    )
    return transform(turns, parse_turn)


def extract_trainable_text(segments: Column) -> Column:
    """Concatenate and unescape the text of the segments that count towards the loss."""
    trainable = F.filter(segments, lambda segment: segment["loss"])
    return unescape(array_join(trainable["text"], ""))


def escape(text: Column, template: Template = INSTRUCT) -> Column:
    """Double every backslash, then insert a backslash after the first character of each marker."""
    escaped = replace(text, lit(ESCAPE), lit(2 * ESCAPE))
    return regexp_replace(
        escaped, f"(?s)(?={_marker_pattern(template.markers)}).", r"$0\\"
    )


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _part_index() -> Column:
    return expr(f"turn DIV {TURNS_PER_PART}").alias("part")


def _normalise_turn_numbers(turns: DataFrame) -> tuple[DataFrame, int]:
    """Return the turns, renumbered as needed to bound part size, and the max absolute part index."""
    part_sizes = turns.groupBy("conv_id", _part_index()).agg(count("*").alias("n"))
    max_part_size, max_abs_part = part_sizes.agg(
        F.max("n"), F.max(F.abs("part"))
    ).first()
    if (max_part_size or 0) <= MAX_ROWS_PER_PART:
        return turns, max_abs_part or 0
    ids = part_sizes.filter(col("n") > MAX_ROWS_PER_PART).selectExpr(
        "conv_id AS crowded_id"
    )
    skewed_ids = broadcast_if_small(
        materialize_as_parquet(ids.distinct(), "crowded-conversations")
    )
    join_condition = col("conv_id").eqNullSafe(col("crowded_id"))
    renumbered = with_ordered_id(
        turns.join(skewed_ids, join_condition, "left_semi"), "turn"
    )
    return _normalise_turn_numbers(
        turns.join(skewed_ids, join_condition, "left_anti").unionByName(renumbered)
    )


def _validate_conversations(
    parts: DataFrame, max_abs_part: int, template: Template
) -> DataFrame:
    """Return ``is_first`` and the conversation's ``n_parts`` and ``valid`` for each ``place`` key."""

    def apply_turn(state: Column, role: Column) -> Column:
        next_state = lit(REJECTED)
        for source, transitions in template.transitions.items():
            for name, target in transitions.items():
                next_state = when((state == source) & (role == name), target).otherwise(
                    next_state
                )
        return next_state

    end_states = _end_states("turns.role", apply_turn, template)
    return _compose_transitions(
        parts.select("place.*", end_states, lit(1).alias("size")),
        max_abs_part,
        template,
    )


def _compose_transitions(
    transition_maps: DataFrame, max_abs_part: int, template: Template
) -> DataFrame:
    """Recursively compose transition maps by section, then propagate validity back to each part."""

    def apply_part(state: Column, part: Column) -> Column:
        return coalesce(part["ends"][state], lit(REJECTED))

    agg_exprs = _collect_sorted_by_part("ends").alias("chain"), F.sum("size").alias(
        "size"
    )
    if max_abs_part < PARTS_PER_SECTION:
        is_valid = aggregate("chain", lit(START), apply_part).isin(*template.accepting)
        result_cols = {"valid": is_valid, "n_parts": col("size"), "is_first": lit(True)}
        validated = (
            transition_maps.groupBy("conv_id").agg(*agg_exprs).withColumns(result_cols)
        )
    else:
        section_key = expr(
            f"struct(conv_id, part DIV {PARTS_PER_SECTION} AS part) AS place"
        )
        sections = materialize_as_parquet(
            transition_maps.groupBy(section_key).agg(*agg_exprs),
            "conversation-sections",
        )
        section_maps = sections.select(
            "place.*", _end_states("chain", apply_part, template), "size"
        )
        section_results = _compose_transitions(
            section_maps, max_abs_part // PARTS_PER_SECTION, template
        )
        validated = sections.join(section_results, "place").withColumn(
            "conv_id", col("place.conv_id")
        )
    return validated.selectExpr(
        "*", "posexplode(chain.part) AS (number, part)"
    ).selectExpr(
        "struct(conv_id, part) AS place",
        "is_first AND number = 0 AS is_first",
        "n_parts",
        "valid",
    )


def _end_states(
    steps_col: str, transition: Callable[[Column, Column], Column], template: Template
) -> Column:
    """Map each state to the end state reached by folding ``transition`` over array ``steps_col``."""
    states = lit(list(template.transitions))
    end_states = transform(
        states, lambda state: aggregate(steps_col, state, transition)
    )
    return map_from_arrays(states, end_states).alias("ends")


def _collect_sorted_by_part(name: str) -> Column:
    return array_sort(
        collect_list(struct("part", name)),
        lambda a, b: when(b["part"].isNull() | (a["part"] < b["part"]), -1).otherwise(
            1
        ),
    )


def _build_turn_segments(turn: Column, template: Template) -> Column:
    def wrap_with_markers(role: Role, opening: Column) -> Column:
        return array(
            _build_segment(opening, False),
            _build_segment(escape(turn["text"], template), role.loss),
            _build_segment(lit(role.closing), role.closing_loss),
        )

    escaped_role = escape(turn["role"], template)
    segments = wrap_with_markers(
        template.other,
        concat(lit(template.other.opening), escaped_role, lit(template.name_end)),
    )
    for name, role in template.roles.items():
        role_segments = wrap_with_markers(role, lit(role.opening))
        segments = when(turn["role"] == name, role_segments).otherwise(segments)
    return segments


def _build_segment(text: Column, loss: bool) -> Column:
    return struct(text.alias("text"), lit(loss).alias("loss"))


def _marker_pattern(markers: list[str]) -> str:
    """Build a regex that matches any marker, with each character escaped as a code point."""
    return "|".join(
        "".join(rf"\x{{{ord(char):x}}}" for char in marker) for marker in markers
    )
