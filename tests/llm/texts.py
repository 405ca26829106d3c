"""Small test corpora. All words and documents are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "xa": ("ka", "lo", "mi", "nu", "pe", "ta", "ri", "so"),
    "xb": ("zür", "sch", "öb", "gäh", "wex", "dyf"),
    "xc": ("да", "не", "ко", "ли", "жу"),
}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "doc key range run content split leads kept keep_id size ticket turn position positions target "
    "lane text_hash class_id home bucket score lang_pred lot count measures piece start length ids "
    "offset tie runs spans redacted span value digits n s f odd.name"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(n_words, seed, lang="xa"):
    rng = random.Random(f"{lang}{seed}")
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)) for _ in range(n_words))
    return " ".join(map("".join, words))


def perturb_text(text, n_changes, seed):
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"changed{rng.random()}"
    return " ".join(words)


def make_edge_case_rows():
    """Return rows with nulls, empty and blank texts, a very long text and word, and duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, "🚕 é 荷物\x0bx\0y"),
        (9005, generate_text(60_000, "long")),
        (9006, "w" * 50_000),
        *[(9007, generate_text(40, "twice"))] * 2,
        (9007, generate_text(40, "same id")),
        (None, generate_text(40, "twice")),
        (None, generate_text(40, "nameless")),
        (-9008, generate_text(30, "negative")),
    ]


def make_documents_df(spark, rows, n_partitions=3):
    """Build a DataFrame from (doc_id, text, lang, source) tuples; omitted trailing fields are null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def with_conflicting_columns(df):
    names = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.select("*", *(lit("mine").alias(name) for name in names))


def stored(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
