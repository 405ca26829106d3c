import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from fareloom.llm.fingerprints import (
    compare_fingerprints,
    compare_texts,
    fingerprint,
    paragraph_digests,
)
from fareloom.llm.lookup_sketch import Entries, Sketches
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.samples import df_from_columns


def count_paragraphs(text):
    return Counter(line for line in (text or "").split("\n") if line)


def make_entries(digests):
    digests = np.array(digests, np.uint64)
    return Entries(np.zeros(len(digests), int), digests, np.ones(len(digests), int))


def test_fingerprint_comparison_recovers_exact_paragraph_diff(spark):
    rng = random.Random(0)
    texts = [text for _, text in make_edge_case_rows()]
    pairs = [
        *zip(texts, texts),
        *zip(texts, texts[1:]),
        ("a\nb", "b\n\na"),
        ("a\n" * 500, "a"),
    ]
    for size in [*rng.choices([1, 3, 10, 40], k=300), 20_000]:
        lines, keep_prob = [
            str(rng.randrange(2 * size)) for _ in range(size)
        ], rng.random()
        edited = [
            line if rng.random() < keep_prob else rng.choice(["", f"{line}!"])
            for line in lines
        ]
        pairs.append(("\n".join(lines), "\n".join(edited)))

    versions = with_conflicting_columns(
        df_from_columns(spark, **dict(zip(("old", "new"), zip(*pairs))))
    )
    fingerprinted = versions.withColumns(
        {"before": fingerprint("old"), "after": fingerprint("new")}
    )
    compared = fingerprinted.withColumn(
        "stored", compare_fingerprints("before", "after")
    )
    rows = compared.withColumn("fresh", compare_texts("old", "new")).collect()
    assert len(rows) == len(pairs)
    for row in rows:
        old = count_paragraphs(row.old)
        new = count_paragraphs(row.new)
        assert (
            Counter(map(paragraph_digests(row.old or "").get, row.stored.removed))
            == old - new
        )
        assert (
            Counter(map(paragraph_digests(row.new or "").get, row.stored.added))
            == new - old
        )
        union_size = (old | new).total()
        assert row.stored.likeness == (
            (old & new).total() / union_size if union_size else 1
        )
        assert (row.before == row.after) == (old == new)
        assert tuple(row.fresh) == (row.before, row.after, *row.stored)


def test_folded_sketches_recover_small_difference_between_large_sets():
    indices, widths = np.array([0]), np.array([8])
    old, new = (
        Sketches.wide_enough_for(make_entries(range(n, 5000 + n)), 1) for n in (0, 2)
    )
    old = old.folded(indices, widths)
    new = new.folded(indices, widths)
    assert np.array_equal(
        old.columns, Sketches.of(make_entries(range(5000)), widths).columns
    )
    recovered, fully_decoded = Sketches(old.columns - new.columns, widths).peel()
    assert fully_decoded.all()
    assert sorted(zip(recovered.digest, recovered.sign)) == [
        (0, 1),
        (1, 1),
        (5000, -1),
        (5001, -1),
    ]


def test_undecodable_sketch_is_rebuilt_with_larger_width():
    entries = make_entries(range(3 * 32))
    assert not Sketches.of(entries, np.array([32])).peel()[1].any()
    recovered, fully_decoded = Sketches.wide_enough_for(entries, 1).peel()
    assert fully_decoded.all()
    assert sorted(recovered.digest) == list(range(3 * 32))


def test_null_fingerprint_is_treated_as_empty_and_corrupt_fingerprint_raises(spark):
    # The second fingerprint is deliberately truncated.
    fingerprints = df_from_columns(spark, old=[None, "AAAA"], new=["", ""])
    similarity = compare_fingerprints("old", "new")["likeness"]
    assert fingerprints.filter("old IS NULL").select(similarity).first()[0] == 1
    with pytest.raises(PythonException, match="damaged"):
        fingerprints.select(similarity).collect()


def test_handles_empty_input(spark):
    assert make_documents_df(spark, []).select(fingerprint("text")).collect() == []
