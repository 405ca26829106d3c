"""Settings shared by the predefined queries and the corpus pipeline."""

import os

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32

from fareloom.llm.mixing import Curriculum, Schedule
from fareloom.llm.tokens import Vocabulary

QUALITY_THRESHOLD = 0.3
DEDUP_WINDOW_WORDS = 20

SEQUENCE_TOKENS = 4096
VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1

# Assigned to sources round-robin. The weights start equal and average 3, 1 and 2 over training.
SCHEDULES = (Schedule((1.5, 4.5)), Schedule((1.5, 0.5)), Schedule((1.5, 2.5)))
CURRICULUM = Curriculum(
    lambda index, source: SCHEDULES[index % len(SCHEDULES)], budget=1.5, max_epochs=2
)


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return Vocabulary.from_file(path, END_ID, by_word=True)


def held_out_from_language_model() -> Column:
    """Return a predicate for the 25% of documents held out from language ID training."""
    return _in_fold(2, n_folds=4)


def held_out_from_quality_model() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from the ranker."""
    return _in_fold(0, n_folds=5)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
