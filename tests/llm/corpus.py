"""Small synthetic corpora for the operator tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattloom.sources.inputs import create_local_dataframe

# Names that collide with operator output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key size length start counts Kept score spans n_words n_lines turns chat words label "
    "run keep_id component_id license a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ñandú sigue junto \x1c\x85 \x00 終わり 🙂",
    "x" * 100_000,
    " ".join(f"w{i}" for i in range(60_000)),
]


def generate_text(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    """Generate seeded random text with nine words per sentence."""
    rng = random.Random(str(seed))
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    words = (
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(n_words)
    )
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text with new words."""
    words = text.split()
    for i in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace only."""
    return [word.decode() for word in (text or "").encode().split()]


def with_edge_case_rows(texts: list[str | None]) -> list[tuple]:
    """Assign IDs to `texts` and the edge-case texts, then add a duplicate row and a null-ID row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, generate_text("nameless", 50))]


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples and add `CONFLICTING_COLUMNS`."""
    records = (dict(zip(("doc_id", "text", "source"), row)) for row in rows)
    docs = create_local_dataframe(
        spark, records, "doc_id bigint, text string, source string"
    )
    return docs.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    ).repartition(n_partitions)


def get_final_plan(df: DataFrame) -> str:
    """Return the final physical plan. The DataFrame must already have been collected."""
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
