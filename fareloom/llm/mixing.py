"""Mix data sources according to target weights that can vary during training.

Training progress is a position from 0 to 1, and each source has a weight schedule over that range.
The schedule's integral sets the source's target word count, and its cumulative integral sets when
those words are used. A source's documents are put in a deterministic random order and repeated
until the target is met. Each copy's position is found by inverting the cumulative integral at the
document's midpoint. Once sorted by position, any interval of the mix follows the schedules.

Planning shuffles only word counts, and large sources and duplicate rows are spread across tasks.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    isnull,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from fareloom.config import SEED
from fareloom.llm.frames import WORD, let, literal_table, text_or_empty
from fareloom.operators.keys import DUPLICATE_INDEX, with_duplicate_index
from fareloom.session import get_shuffle_partitions
from fareloom.workspace import materialize_as_parquet

# The plan has one row per source and is broadcast, so inputs with more sources are rejected.
MAX_SOURCES = 100_000
LANES_PER_PARTITION = 8
# To avoid skew, duplicate rows are joined to their text in salted groups (runs) of this size.
ROWS_PER_RUN = 10_000

CONTENT = ("row_hash", "id_hash")

PLAN_SCHEMA = (
    "source: string, source_number: int, source_size: long, target: double, n_lanes: int, "
    "phases: array<struct<position: double, demand: double, rate: double, slope: double>>"
)


@dataclass(frozen=True)
class Schedule:
    """A source's piecewise-linear weight schedule, with weights at evenly spaced positions.

    ``Schedule((3,))`` is constant, and ``Schedule((0, 0, 4))`` ramps up over the second half.
    """

    weights: tuple[float, ...]

    def __post_init__(self) -> None:
        if not any(self.weights) or not all(
            0 <= weight < math.inf for weight in self.weights
        ):
            raise ValueError("weights must be finite, not negative, and not all zero")

    @property
    def _lines(self) -> list[tuple[float, float]]:
        return list(pairwise(self.weights)) or [(self.weights[0], self.weights[0])]

    @property
    def integral(self) -> float:
        """The source's weight integrated over all of training."""
        return sum(start + end for start, end in self._lines) / (2 * len(self._lines))

    def phases(self) -> list[dict[str, float]]:
        """Return the position, cumulative word share, rate and slope at each segment's start."""
        width, total = 1 / len(self._lines), self.integral
        areas = [(start + end) * width / (2 * total) for start, end in self._lines]
        return [
            {
                "position": index * width,
                "demand": cumulative_share,
                "rate": start / total,
                "slope": (end - start) / (total * width),
            }
            for index, ((start, end), cumulative_share) in enumerate(
                zip(self._lines, accumulate(areas, initial=0.0))
            )
        ]


@dataclass(frozen=True)
class Curriculum:
    """Configuration for a data mix.

    ``schedule_of`` is called with each source's index and name. Sources are indexed from 0 in
    code point order, with the null source last. The mix has ``budget`` times the word count of
    the corpus, and no source or document is used more than ``max_epochs`` times.
    """

    schedule_of: Callable[[int, str | None], Schedule]
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = SEED

    def __post_init__(self) -> None:
        if not self.budget > 0 or self.max_epochs < 1:
            raise ValueError("the budget must be positive and max_epochs at least 1")


def allocate_by_weight(
    total: float, weights: Sequence[float], limits: Sequence[float]
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess over a limit proportionally."""
    allocations = [0.0] * len(weights)
    saturation_order = sorted(range(len(weights)), key=lambda i: limits[i] / weights[i])
    remaining_weights = list(accumulate(weights[i] for i in reversed(saturation_order)))
    for i in saturation_order:
        allocations[i] = float(
            min(limits[i], total * weights[i] / remaining_weights.pop())
        )
        total -= allocations[i]
    return allocations


def plan_mix(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Compute how many times each row is sampled, and at which training positions.

    The columns are ``doc_id``, its ``size`` in words, its source's ``source_size`` and ``target``,
    the words ``taken`` including repeats, and the ``positions`` of its copies. Documents are never
    split, regardless of length, so a source misses its target by at most half a document. Rows
    are range-sorted by their first position, with unsampled rows last.

    A null source is treated as a regular source. Texts that are null or have no words are never
    sampled. Ids may be null or duplicated; every row is counted. Empty input returns no rows. The
    result depends only on the rows and the seed, not on row order or partitioning.
    """
    plan_df = _with_positions(_compute_document_sizes(docs, curriculum), curriculum)
    return plan_df.orderBy(get("positions", 0).asc_nulls_last(), "ticket").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * n_copies AS taken",
        "positions",
    )


def mix_sources(
    docs: DataFrame, curriculum: Curriculum, position: str | None = None
) -> DataFrame:
    """Build the mix described by :func:`plan_mix`: one row per copy, range-sorted by position.

    All input columns are preserved. If ``position`` is given, the position is added as a column of
    that name. Rows with the same id, source and text are all represented by one of those rows.
    """
    sizes_df = _compute_document_sizes(docs, curriculum)
    copies_df = _with_positions(sizes_df, curriculum).select(
        *CONTENT, "run", explode("positions").alias("position")
    )
    deduped_df = docs.select(
        struct("*").alias("doc"), *_content_hashes(curriculum)
    ).dropDuplicates(CONTENT)
    mixed_df = deduped_df.join(copies_df.filter("run = 0"), list(CONTENT))
    skewed_keys_df = sizes_df.filter("run > 0").select(*CONTENT, "run")
    if not skewed_keys_df.isEmpty():
        salted_df = deduped_df.join(
            skewed_keys_df.distinct(), list(CONTENT)
        ).repartition(
            get_shuffle_partitions(docs.sparkSession), *skewed_keys_df.columns
        )
        mixed_df = mixed_df.unionByName(
            salted_df.join(copies_df, skewed_keys_df.columns)
        )
    sorted_df = mixed_df.orderBy("position", *CONTENT)
    doc_cols = [
        name
        for name in docs.columns
        if position is None or name.lower() != position.lower()
    ]
    position_cols = [] if position is None else [col("position").alias(position)]
    return sorted_df.select(
        *(col("doc")[name].alias(name) for name in doc_cols), *position_cols
    )


def _content_hashes(curriculum: Curriculum) -> list[Column]:
    """Return two hash columns that form a join key for rows with the same id, source and text."""
    hash_inputs = (
        lit(curriculum.seed),
        "doc_id",
        isnull("source"),
        "source",
        text_or_empty(),
    )
    return [
        xxhash64(*hash_inputs).alias("row_hash"),
        xxhash64("doc_id").alias("id_hash"),
    ]


def _compute_document_sizes(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Materialize each row's id, source, word count, ticket and run, so words are counted once.

    ``ticket`` is a deterministic random sort key within a source. Duplicate rows get different
    keys, which spreads them across tasks and training positions.
    """
    source = col("source").cast("string").alias("source")
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size")
    counts_df = materialize_as_parquet(
        docs.select("doc_id", source, word_count, *_content_hashes(curriculum)),
        "word-counts",
    )
    sort_key = f"if({DUPLICATE_INDEX} = 0, row_hash, xxhash64(row_hash, {DUPLICATE_INDEX})) AS ticket"
    salt = f"{DUPLICATE_INDEX} DIV {ROWS_PER_RUN} AS run"
    return materialize_as_parquet(
        with_duplicate_index(counts_df).selectExpr(*counts_df.columns, sort_key, salt),
        "tickets",
    )


def _with_positions(sizes_df: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Sample each copy whose midpoint is below the source's target, and add its position."""
    plan_df = _build_source_plan(sizes_df, curriculum)
    joined_df = sizes_df.join(
        broadcast(plan_df), sizes_df.source.eqNullSafe(plan_df.source)
    )
    n_copies = (
        "if(size = 0, 0, greatest(0, ceil((target - before - size / 2) / source_size)))"
    )
    cumulative_share = "(epoch * source_size + before + size / 2) / target"
    position = let("due", cumulative_share, _schedule_position_sql("due"))
    positions = (
        f"transform(array_repeat(0, int(n_copies)), (zero, epoch) -> {position})"
    )
    return (
        _with_word_offsets(joined_df)
        .withColumn("n_copies", expr(n_copies))
        .withColumn("positions", expr(positions))
    )


def _schedule_position_sql(share: str) -> str:
    """Build SQL for the position at which a source reaches a positive cumulative word ``share``."""
    remainder = f"({share} - phase.demand)"
    # Solve rate * t + slope * t^2 / 2 = remainder in a form that is also valid for a zero slope.
    root = (
        f"sqrt(greatest(0D, phase.rate * phase.rate + 2 * phase.slope * {remainder}))"
    )
    position = f"least(1D, phase.position + 2 * {remainder} / (phase.rate + {root}))"
    return let(
        "phase", f"element_at(filter(phases, p -> p.demand < {share}), -1)", position
    )


def _with_word_offsets(df: DataFrame) -> DataFrame:
    """Add ``before``, each row's word offset within its source, using a bucketed prefix sum.

    Each bucket (``lane``) is a range of the ``ticket`` sort key. Sources get buckets in proportion
    to their row counts, so the bucket table grows only with the number of shuffle partitions plus
    the number of sources.
    """
    bucket = expr("shiftright((shiftright(ticket, 32) + 2147483648) * n_lanes, 32)")
    bucketed_df = df.withColumn("lane", bucket)
    source_window = Window.partitionBy("source_number").orderBy("lane")
    bucket_offsets_df = (
        bucketed_df.groupBy("source_number", "lane")
        .agg(F.sum("size").alias("words"))
        .repartition(1)
        .withColumn("before_lane", F.sum("words").over(source_window) - col("words"))
    )
    bucket_window = Window.partitionBy("source_number", "lane").orderBy(
        "ticket", "size"
    )
    running_total = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed_df.join(
        broadcast(bucket_offsets_df), ["source_number", "lane"]
    ).withColumn("before", col("before_lane") + running_total - col("size"))


def _build_source_plan(sizes_df: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Build a table of each source's target word count, schedule and bucket count."""
    sources = _collect_source_totals(sizes_df)
    schedules = [
        curriculum.schedule_of(index, row.source) for index, row in enumerate(sources)
    ]
    targets = allocate_by_weight(
        curriculum.budget * sum(row.words for row in sources),
        [schedule.integral for schedule in schedules],
        [curriculum.max_epochs * row.words for row in sources],
    )
    n_buckets = LANES_PER_PARTITION * get_shuffle_partitions(sizes_df.sparkSession)
    n_rows = sum(row.n_rows for row in sources)
    plan = [
        {
            "source": row.source,
            "source_number": index,
            "source_size": row.words,
            "target": target,
            "n_lanes": math.ceil(n_buckets * row.n_rows / n_rows),
            "phases": schedule.phases(),
        }
        for index, (row, schedule, target) in enumerate(
            zip(sources, schedules, targets)
        )
    ]
    return literal_table(sizes_df.sparkSession, plan, PLAN_SCHEMA)


def _collect_source_totals(sizes_df: DataFrame) -> list[Row]:
    totals_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("words"), count("*").alias("n_rows")
    )
    sources = totals_df.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"a mix can have at most {MAX_SOURCES} sources; group them first"
        )
    return sources
